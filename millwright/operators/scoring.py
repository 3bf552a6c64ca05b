"""Rule-based health, confidence and readiness scores.

The rules are data: each is a measure and a list of (threshold, points)
tiers, highest first; only the first tier met counts. A null measure (or a
null or zero rated limit) costs nothing. Every score is one projection over
a feature row, so scoring adds no shuffle to a plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.columns import clamp_score, round_half_even, row_mean, safe_ratio


@dataclass(frozen=True)
class TierRule:
    name: str
    measure: str
    limit: str | None
    tiers: tuple[tuple[float, int], ...]
    strict: bool = True

    def measure_col(self) -> Column:
        if self.limit is None:
            return F.col(self.measure)
        return safe_ratio(self.measure, self.limit)

    def points(self) -> Column:
        m = self.measure_col()
        expr = None
        for threshold, pts in self.tiers:
            cond = m > F.lit(threshold) if self.strict else m >= F.lit(threshold)
            expr = F.when(cond, F.lit(pts)) if expr is None else expr.when(cond, F.lit(pts))
        return expr.otherwise(F.lit(0)).cast("int")


# Health penalties: (ratio or minutes threshold, points off), strict comparisons.
HEALTH_RULES = (
    TierRule("avg_temperature_penalty", "avg_temperature_c", "rated_max_temp_c", ((1.05, 25), (1.00, 15), (0.90, 8))),
    TierRule("avg_vibration_penalty", "avg_vibration_mm_s", "rated_max_vibration_mm_s", ((1.05, 30), (1.00, 20), (0.85, 10))),
    TierRule("temperature_spike_penalty", "max_temperature_c", "rated_max_temp_c", ((1.30, 10), (1.10, 5))),
    TierRule("vibration_spike_penalty", "max_vibration_mm_s", "rated_max_vibration_mm_s", ((1.30, 10), (1.10, 5))),
    TierRule("service_overdue_penalty", "max_days_since_service", "service_interval_days", ((1.5, 15), (1.0, 8))),
    TierRule("downtime_penalty", "total_downtime_minutes", None, ((1500, 10), (750, 6), (300, 3))),
)

CONFIDENCE_COLUMNS = ("avg_sensor_confidence", "avg_vendor_b_confidence", "avg_manual_confidence")

# Readiness points for having data: (column, points, condition).
AVAILABILITY_POINTS = (
    ("avg_temperature_c", 15, "present"),
    ("avg_vibration_mm_s", 15, "present"),
    ("avg_power_kw", 10, "present"),
    ("maintenance_count", 15, "positive"),
    ("max_days_since_service", 10, "present"),
)
VENDOR_COUNT_COLUMNS = ("vendor_a_event_count", "vendor_b_alert_count", "vendor_c_record_count")
POINTS_PER_VENDOR = 5
# Readiness points by mean confidence (inclusive bounds); no confidence gives 0.
CONFIDENCE_TIERS = ((80, 20), (60, 15), (40, 10))
CONFIDENCE_FLOOR_POINTS = 5

# Status bands on the health score, inclusive lower bounds, best first.
STATUS_BANDS = ((80, "Healthy"), (60, "Monitor"), (40, "Attention Required"))
WORST_STATUS = "Critical"


def mean_confidence() -> Column:
    return row_mean(list(CONFIDENCE_COLUMNS))


def availability_points() -> Column:
    total = F.lit(0)
    for col, pts, cond in AVAILABILITY_POINTS:
        ok = F.col(col).isNotNull() if cond == "present" else F.coalesce(F.col(col) > 0, F.lit(False))
        total = total + F.when(ok, F.lit(pts)).otherwise(F.lit(0))
    return total.cast("int")


def vendor_coverage() -> Column:
    total = F.lit(0)
    for col in VENDOR_COUNT_COLUMNS:
        total = total + F.when(F.coalesce(F.col(col) > 0, F.lit(False)), F.lit(1)).otherwise(F.lit(0))
    return total.cast("int")


def confidence_tier_points() -> Column:
    c = mean_confidence()
    expr = F.when(c.isNull(), F.lit(0))
    for threshold, pts in CONFIDENCE_TIERS:
        expr = expr.when(c >= F.lit(threshold), F.lit(pts))
    return expr.otherwise(F.lit(CONFIDENCE_FLOOR_POINTS)).cast("int")


def health_score() -> Column:
    penalties = sum((rule.points() for rule in HEALTH_RULES), F.lit(0))
    return clamp_score(F.lit(100) - penalties).cast("int")


def confidence_score() -> Column:
    return round_half_even(clamp_score(mean_confidence()), 2)


def readiness_score() -> Column:
    raw = availability_points() + F.lit(POINTS_PER_VENDOR) * vendor_coverage() + confidence_tier_points()
    return clamp_score(raw).cast("int")


def status_of(score: Column | str) -> Column:
    s = F.col(score) if isinstance(score, str) else score
    expr = None
    for bound, label in STATUS_BANDS:
        expr = F.when(s >= F.lit(bound), F.lit(label)) if expr is None else expr.when(s >= F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(WORST_STATUS))


def score_machines(features: DataFrame) -> DataFrame:
    """Append health_score, confidence_score, readiness_score and status."""
    scored = features.withColumns(
        {
            "health_score": health_score(),
            "confidence_score": confidence_score(),
            "readiness_score": readiness_score(),
        }
    )
    return scored.withColumn("status", status_of("health_score"))


def penalty_breakdown(features: DataFrame) -> DataFrame:
    """The points of every rule, one column each, beside machine_id."""
    return features.select(
        "machine_id",
        *[rule.points().alias(rule.name) for rule in HEALTH_RULES],
        availability_points().alias("availability_points"),
        vendor_coverage().alias("vendor_coverage"),
        confidence_tier_points().alias("confidence_tier_points"),
    )


REPORT_COLUMNS = [
    "machine_id",
    "plant_id",
    "line_id",
    "machine_type",
    "criticality",
    "health_score",
    "confidence_score",
    "readiness_score",
    "status",
]
