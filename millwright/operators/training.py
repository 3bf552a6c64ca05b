"""Training sets: look-back features before each labelled outcome.

The training path reads the raw feeds without the register filter or
deduplication (every delivered row is evidence). The four sources are
stacked into one sparse event table so that one windowed aggregate computes
all fifteen features, instead of four joins.

Repeated outcome rows share their window, so features are computed once per
distinct (machine, window start, outcome time) and joined back to every
outcome row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.columns import (
    epoch_ms_to_timestamp,
    fahrenheit_to_celsius,
    parse_number,
    parse_utc_timestamp,
)
from millwright.operators.lookback import windowed_aggregates
from millwright.operators.normalize import labelled_outcomes

SENSOR_MODEL_FEATURES = [
    "avg_temperature_c",
    "max_temperature_c",
    "avg_vibration_mm_s",
    "max_vibration_mm_s",
    "avg_sensor_confidence",
    "event_count",
]

MULTIVENDOR_FEATURES = [
    "a_avg_temp",
    "a_max_temp",
    "a_avg_vibration",
    "a_max_vibration",
    "a_avg_confidence",
    "a_event_count",
    "b_avg_temp",
    "b_max_temp",
    "b_avg_power",
    "b_avg_confidence",
    "b_alert_count",
    "c_avg_days_since_service",
    "c_record_count",
    "maintenance_count",
    "maintenance_downtime",
]
COUNT_FEATURES = ["a_event_count", "b_alert_count", "c_record_count", "maintenance_count"]

EVENT_VALUES = ["a_temp", "a_vib", "a_conf", "b_temp", "b_power", "b_conf", "c_days", "m_downtime"]
WINDOW_KEYS = ["machine_id", "window_start", "outcome_time"]


def _events(df: DataFrame, src: str, key: str, time: object, values: dict[str, object]) -> DataFrame:
    cols = [F.col(key).alias("machine_id"), time.alias("event_time_ts"), F.lit(src).alias("src")]
    for name in EVENT_VALUES:
        cols.append((values[name] if name in values else F.lit(None)).cast("double").alias(name))
    return df.select(*cols).where(F.col("machine_id").isNotNull() & F.col("event_time_ts").isNotNull())


def sensor_events_for_lookback(sensor_events: DataFrame) -> DataFrame:
    return _events(
        sensor_events,
        "A",
        "machine_id",
        parse_utc_timestamp("event_time"),
        {
            "a_temp": parse_number("temperature_c"),
            "a_vib": parse_number("vibration_mm_s"),
            "a_conf": F.col("confidence"),
        },
    )


def lookback_events(
    sensor_events: DataFrame, alert_readings: DataFrame, inspections: DataFrame, work_orders: DataFrame
) -> DataFrame:
    """Raw rows of all four sources as (machine_id, event_time_ts, src, values...)."""
    a = sensor_events_for_lookback(sensor_events)
    b = _events(
        alert_readings,
        "B",
        "assetCode",
        epoch_ms_to_timestamp("timestampMs"),
        {
            "b_temp": fahrenheit_to_celsius(parse_number("temperature_f")),
            "b_power": parse_number("power_kw"),
            "b_conf": F.col("vendorConfidencePct"),
        },
    )
    c = _events(
        inspections,
        "C",
        "machine_ref",
        parse_utc_timestamp("recorded_at"),
        {"c_days": parse_number("days_since_last_service")},
    )
    m = _events(work_orders, "M", "machine_id", parse_utc_timestamp("opened_at"), {"m_downtime": F.col("downtime_minutes")})
    return a.unionByName(b).unionByName(c).unionByName(m)


def window_features(anchors: DataFrame, events: DataFrame) -> DataFrame:
    """The fifteen look-back features per distinct (machine, start, end) window.

    Sums, counts and maxima over each window come from whole days, hours,
    minutes and seconds of pre-aggregated events plus the raw events of its
    sub-second ends, so the work grows linearly even for a machine holding a
    large share of both events and outcomes. Only windows with at least one
    matching event get a row; callers join back with a left join and fill the
    counts with 0.
    """
    windows = anchors.select(*WINDOW_KEYS).distinct()
    src = F.col("src")
    measures = {}
    for name in ("a_temp", "a_vib", "a_conf", "b_temp", "b_power", "b_conf", "c_days", "m_downtime"):
        measures[f"{name}_sum"] = ("sum", F.col(name))
        measures[f"{name}_n"] = ("count", F.col(name))
    for name in ("a_temp", "a_vib", "b_temp"):
        measures[f"{name}_max"] = ("max", F.col(name))
    for code in ("A", "B", "C", "M"):
        measures[f"rows_{code}"] = ("sum", F.when(src == code, F.lit(1)).otherwise(F.lit(0)))
    agg = windowed_aggregates(
        windows, WINDOW_KEYS, "machine_id", "window_start", "outcome_time", events, "event_time_ts", measures
    )

    def mean(name):
        return F.when(F.col(f"{name}_n") > 0, F.col(f"{name}_sum") / F.col(f"{name}_n"))

    return agg.select(
        *WINDOW_KEYS,
        mean("a_temp").alias("a_avg_temp"),
        F.col("a_temp_max").alias("a_max_temp"),
        mean("a_vib").alias("a_avg_vibration"),
        F.col("a_vib_max").alias("a_max_vibration"),
        mean("a_conf").alias("a_avg_confidence"),
        F.col("rows_A").cast("long").alias("a_event_count"),
        mean("b_temp").alias("b_avg_temp"),
        F.col("b_temp_max").alias("b_max_temp"),
        mean("b_power").alias("b_avg_power"),
        mean("b_conf").alias("b_avg_confidence"),
        F.col("rows_B").cast("long").alias("b_alert_count"),
        mean("c_days").alias("c_avg_days_since_service"),
        F.col("rows_C").cast("long").alias("c_record_count"),
        F.col("rows_M").cast("long").alias("maintenance_count"),
        F.when(F.col("m_downtime_n") > 0, F.col("m_downtime_sum")).alias("maintenance_downtime"),
    )


def attach_window_features(anchors: DataFrame, features: DataFrame) -> DataFrame:
    """Left-join window features onto anchor rows; empty windows get zero counts."""
    joined = anchors.join(features, on=WINDOW_KEYS, how="left")
    fills = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in COUNT_FEATURES}
    fills["maintenance_downtime"] = F.coalesce(F.col("maintenance_downtime"), F.lit(0.0))
    return joined.withColumns(fills)


def outcome_anchors(outcomes: DataFrame) -> DataFrame:
    """Every outcome row with its window and label."""
    return labelled_outcomes(outcomes)


def multivendor_training_set(
    outcomes: DataFrame,
    sensor_events: DataFrame,
    alert_readings: DataFrame,
    inspections: DataFrame,
    work_orders: DataFrame,
    keep: list[str] | None = None,
) -> DataFrame:
    """One row per outcome row with the fifteen features and the target."""
    anchors = outcome_anchors(outcomes)
    events = lookback_events(sensor_events, alert_readings, inspections, work_orders)
    rows = attach_window_features(anchors, window_features(anchors, events))
    return rows.select("outcome_id", "machine_id", "outcome_time", *MULTIVENDOR_FEATURES, "target", *(keep or []))


def sensor_training_set(outcomes: DataFrame, sensor_events: DataFrame) -> DataFrame:
    """One row per outcome row with vendor A history in its window (others dropped)."""
    anchors = outcome_anchors(outcomes)
    windows = anchors.select(*WINDOW_KEYS).distinct()
    events = sensor_events_for_lookback(sensor_events)
    measures = {
        "t_sum": ("sum", F.col("a_temp")), "t_n": ("count", F.col("a_temp")), "t_max": ("max", F.col("a_temp")),
        "v_sum": ("sum", F.col("a_vib")), "v_n": ("count", F.col("a_vib")), "v_max": ("max", F.col("a_vib")),
        "c_sum": ("sum", F.col("a_conf")), "c_n": ("count", F.col("a_conf")), "rows": ("count", F.lit(1)),
    }
    agg = windowed_aggregates(
        windows, WINDOW_KEYS, "machine_id", "window_start", "outcome_time", events, "event_time_ts", measures
    )

    def mean(total, n):
        return F.when(F.col(n) > 0, F.col(total) / F.col(n))

    feats = agg.select(
        *WINDOW_KEYS,
        mean("t_sum", "t_n").alias("avg_temperature_c"),
        F.col("t_max").alias("max_temperature_c"),
        mean("v_sum", "v_n").alias("avg_vibration_mm_s"),
        F.col("v_max").alias("max_vibration_mm_s"),
        mean("c_sum", "c_n").alias("avg_sensor_confidence"),
        F.col("rows").cast("long").alias("event_count"),
    )
    rows = anchors.hint("merge").join(feats, on=WINDOW_KEYS, how="inner")
    return rows.select("outcome_id", "machine_id", "outcome_time", *SENSOR_MODEL_FEATURES, "target")
