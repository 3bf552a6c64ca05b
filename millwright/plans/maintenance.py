"""Work-order, outcome and inspection analytics."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BooleanType

from millwright.functions.columns import (
    days_between,
    epoch_ms_to_timestamp,
    hours_between,
    minutes_between,
    parse_number,
    parse_utc_timestamp,
    utc_day,
)
from millwright.operators import sequences as SQ
from millwright.operators.lookback import windowed_aggregates
from millwright.operators.normalize import distinct_register, labelled_outcomes, typed_work_orders
from millwright.plans import sql_fragments as S
from millwright.plans.common import Feeds
from millwright.sources.readers import Tables

HOUR = 3_600_000_000


def first_opened_order(opened: str = "opened_ts"):
    """Order key picking a work order's first export: earliest opening, then
    its other fields, so exports opened at the same instant resolve the same
    way every run."""
    key = F.struct(
        F.col(opened),
        F.coalesce("machine_id", F.lit("")),
        F.coalesce("plant_id", F.lit("")),
        F.coalesce("maintenance_type", F.lit("")),
        F.coalesce("downtime_minutes", F.lit(-1.0)),
    )
    # A null key is skipped by min_by, so exports without an opening time never win.
    return F.when(F.col(opened).isNotNull(), key)


def _shift(ts: str, micros: int):
    return F.timestamp_micros(F.unix_micros(F.col(ts)) + F.lit(micros))


def maintenance_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature and vibration in the day before a closed order opened and the day after it closed."""
    f = Feeds.open(spark, data_dir)
    orders = typed_work_orders(f.work_orders).where(
        (F.col("status") == "closed") & F.col("opened_ts").isNotNull() & F.col("closed_ts").isNotNull()
    )
    # The latest export wins; exports closed at the same instant are ordered
    # by their other fields so the choice never depends on row order.
    tie_break = F.struct(
        "closed_ts",
        F.coalesce("machine_id", F.lit("")),
        F.coalesce("maintenance_type", F.lit("")),
        "opened_ts",
    )
    latest = orders.groupBy("work_order_id").agg(
        F.max_by(F.struct("machine_id", "maintenance_type", "opened_ts", "closed_ts"), tie_break).alias("o")
    ).select("work_order_id", "o.*")
    readings = f.sensor.where(F.col("event_timestamp").isNotNull()).select(
        "machine_id", F.col("event_timestamp").alias("__t"), "temperature_c", "vibration_value"
    )

    def window(start, end, start_inc, end_inc, prefix):
        anchors = latest.select("work_order_id", "machine_id", start.alias("__start"), end.alias("__end"))
        measures = {
            "t_sum": ("sum", F.col("temperature_c")), "t_n": ("count", F.col("temperature_c")),
            "v_sum": ("sum", F.col("vibration_value")), "v_n": ("count", F.col("vibration_value")),
            "n": ("count", F.lit(1)),
        }
        agg = windowed_aggregates(
            anchors, ["work_order_id"], "machine_id", "__start", "__end", readings, "__t", measures, start_inc, end_inc
        )
        return agg.select(
            "work_order_id",
            F.when(F.col("t_n") > 0, F.col("t_sum") / F.col("t_n")).alias(f"{prefix}_avg_temp"),
            F.when(F.col("v_n") > 0, F.col("v_sum") / F.col("v_n")).alias(f"{prefix}_avg_vibration"),
            F.col("n").alias(f"{prefix}_readings"),
        )

    before = window(_shift("opened_ts", -24 * HOUR), F.col("opened_ts"), True, False, "before")
    after = window(F.col("closed_ts"), _shift("closed_ts", 24 * HOUR), False, True, "after")
    out = latest.join(before, "work_order_id", "left").join(after, "work_order_id", "left")
    return out.select(
        "work_order_id", "machine_id", "maintenance_type", "before_avg_temp", "after_avg_temp",
        "before_avg_vibration", "after_avg_vibration",
        F.coalesce("before_readings", F.lit(0)).alias("before_readings"),
        F.coalesce("after_readings", F.lit(0)).alias("after_readings"),
        (F.col("after_avg_temp") - F.col("before_avg_temp")).alias("temp_change"),
    )


REPEAT_TYPES = ["corrective", "emergency"]


def repeat_maintenance(spark: SparkSession, data_dir: str, within_days: float = 7.0) -> DataFrame:
    """Corrective or emergency orders that follow another such order on the same machine within a week."""
    raw = Tables(spark, data_dir).work_orders
    wo = raw.withColumn("opened_ts", parse_utc_timestamp("opened_at")).where(F.col("opened_ts").isNotNull())
    first = wo.groupBy("work_order_id").agg(
        F.min_by(F.struct("machine_id", "maintenance_type", "opened_ts"), first_opened_order()).alias("o")
    ).select("work_order_id", "o.*")
    orders = first.where(F.col("machine_id").isNotNull() & F.col("maintenance_type").isin(REPEAT_TYPES))
    # The latest other such order at or before each one (an as-of lookup per
    # machine and day), kept when it lies within the week before.
    found = SQ.latest_other_at_or_before(orders, "machine_id", "opened_ts", "work_order_id")
    since = hours_between("opened_ts", F.col("previous.t"))
    return found.where(F.col("previous").isNotNull() & (since <= F.lit(within_days * 24.0))).select(
        "work_order_id",
        "machine_id",
        F.col("opened_ts").alias("opened_at"),
        F.col("previous.id").alias("previous_work_order_id"),
        since.alias("hours_since_previous"),
    )


def mean_time_between_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine: adverse outcomes, first and last, and the mean hours between them."""
    lo = labelled_outcomes(Tables(spark, data_dir).outcomes).dropDuplicates(["outcome_id"])
    adverse = lo.where((F.col("target") == 1) & F.col("machine_id").isNotNull() & F.col("outcome_time").isNotNull())
    per = adverse.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("adverse_outcomes"),
        F.min("outcome_time").alias("first_failure"),
        F.max("outcome_time").alias("last_failure"),
    )
    mtbf = F.when(
        F.col("adverse_outcomes") > 1,
        hours_between("last_failure", "first_failure") / (F.col("adverse_outcomes") - 1),
    )
    return per.withColumn("mtbf_hours", mtbf)


def failure_survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaplan-Meier survival per machine type: the chance to run some days after a failure without the next.

    A run lasts from one failure to the machine's next; the last one is
    unfinished and lasts until the latest outcome. Machines missing in the
    register form the type null.
    """
    t = Tables(spark, data_dir)
    outcomes = labelled_outcomes(t.outcomes)
    failures = outcomes.where((F.col("target") == 1) & F.col("machine_id").isNotNull() & F.col("outcome_time").isNotNull())
    ended = SQ.gaps(failures, "machine_id", "outcome_time", 0)
    last = failures.groupBy("machine_id").agg(F.max("outcome_time").alias("gap_start"))
    latest = outcomes.agg(F.max("outcome_time")).scalar()
    runs = ended.withColumn("failed", F.lit(1)).unionByName(last.select("*", latest.alias("gap_end"), F.lit(0).alias("failed")))
    run_days = F.floor(days_between("gap_end", "gap_start")).cast("long").alias("run_days")
    runs = runs.groupBy("machine_id", run_days).agg(F.count(F.lit(1)).alias("runs"), F.sum("failed").alias("failures"))
    types = distinct_register(t.asset_register).select("machine_id", "machine_type")
    per_length = runs.join(types, "machine_id", "left").groupBy("machine_type", "run_days").agg(
        F.sum("runs").alias("runs"), F.sum("failures").alias("failures")
    )
    by_length = Window.partitionBy("machine_type").orderBy("run_days")
    at_risk = F.sum("runs").over(by_length.rowsBetween(0, Window.unboundedFollowing))
    curve = per_length.withColumn("at_risk", at_risk)
    survival = F.product(1 - F.col("failures") / F.col("at_risk")).over(by_length.rowsBetween(Window.unboundedPreceding, 0))
    curve = curve.withColumn("survival", survival).where(F.col("failures") > 0)
    return curve.select("machine_type", "run_days", "at_risk", "failures", "survival")


SAME_CHANCE = 1e-9  # chances closer than this are equal but for rounding


def remaining_useful_life(spark: SparkSession, data_dir: str, horizon_days: int = 7) -> DataFrame:
    """How long each machine will run until its next failure, given how long it has run since the last.

    Reads the survival curve of the machine's type from the days already run:
    ``failure_chance`` is the chance of a failure within ``horizon_days``, and
    ``median_days_left`` the days after which half of such machines have
    failed, null if the curve ends before.
    """
    t = Tables(spark, data_dir)
    outcomes = labelled_outcomes(t.outcomes)
    failed = outcomes.where((F.col("target") == 1) & F.col("machine_id").isNotNull())
    last = failed.groupBy("machine_id").agg(F.max("outcome_time").alias("last_failure")).where(F.col("last_failure").isNotNull())
    days = F.floor(days_between(outcomes.agg(F.max("outcome_time")).scalar(), "last_failure")).cast("long")
    machines = last.withColumn("days_since_failure", days)
    machines = machines.join(distinct_register(t.asset_register).select("machine_id", "machine_type"), "machine_id", "left")
    # A curve has at most one point a day, so it fits in a row.
    curves = failure_survival_curves(spark, data_dir).groupBy(F.col("machine_type").alias("type")).agg(
        F.array_sort(F.collect_list(F.struct("run_days", "survival"))).alias("curve")
    )
    known = machines.join(curves, F.col("machine_type").eqNullSafe(F.col("type")), "left")

    def survival(day):
        reached = F.filter("curve", lambda point: point.run_days <= day)
        return F.coalesce(F.get(reached, F.size(reached) - 1).survival, F.lit(1.0))

    run = F.col("days_since_failure")
    known = known.withColumns({"now": survival(run), "then": survival(run + horizon_days)})
    halved = F.filter("curve", lambda point: (point.run_days > run) & (point.survival - F.col("now") / 2 < SAME_CHANCE))
    return known.select(
        "machine_id", "machine_type", "last_failure", "days_since_failure",
        (1 - F.col("then") / F.col("now")).alias("failure_chance"),
        (F.get(halved, F.lit(0)).run_days - run).alias("median_days_left"),
    )


OPEN_STATUSES = ["open", "in_progress"]
DONE_STATUSES = ["closed", "cancelled"]


def open_work_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open and in-progress orders per plant with their age at the latest open time seen."""
    wo = Tables(spark, data_dir).work_orders.withColumn("__opened", parse_utc_timestamp("opened_at"))
    st = F.col("status")
    per_id = wo.groupBy("work_order_id").agg(
        F.bool_or(st.isin(DONE_STATUSES)).alias("__done"),
        F.bool_or(st.isin(OPEN_STATUSES)).alias("__open"),
        F.min_by(F.struct("plant_id", "maintenance_type", "__opened"), first_opened_order("__opened")).alias("o"),
        F.min("__opened").alias("__first_opened"),
    )
    open_ids = per_id.where(~F.col("__done") & F.col("__open") & F.col("__first_opened").isNotNull())
    latest = wo.agg(F.max("__opened")).scalar()  # a scalar subquery, computed once
    aged = open_ids.select("o.*", latest.alias("__T"))
    age = days_between("__T", "__opened")
    return aged.groupBy("plant_id").agg(
        F.count(F.lit(1)).alias("open_orders"),
        F.count_if(F.col("maintenance_type") == "emergency").alias("emergency_orders"),
        F.max(age).alias("oldest_age_days"),
        F.avg(age).alias("avg_age_days"),
    )


def work_order_downtime_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order volume, downtime and repair time by machine type and maintenance type."""
    t = Tables(spark, data_dir)
    wo = typed_work_orders(t.work_orders.dropDuplicates())
    types = distinct_register(t.asset_register).select("machine_id", "machine_type")
    joined = wo.join(types, "machine_id", "left")
    return joined.groupBy("machine_type", "maintenance_type").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("downtime_minutes"), F.lit(0.0)).alias("total_downtime"),
        F.avg("downtime_minutes").alias("avg_downtime"),
        F.avg("repair_minutes").alias("avg_repair_minutes"),
        (F.count_if(F.col("status") == "closed") / F.count(F.lit(1))).alias("closed_share"),
    )


def last_reading_before_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each outcome's machine's latest vendor A reading strictly before the outcome start."""
    t = Tables(spark, data_dir)
    outcomes = labelled_outcomes(t.outcomes).dropDuplicates(["outcome_id"])
    readings = t.sensor_events.select(
        "machine_id",
        "event_id",
        parse_utc_timestamp("event_time").alias("event_ts"),
        parse_number("temperature_c").alias("temperature_c"),
        parse_number("vibration_mm_s").alias("vibration_mm_s"),
    )
    found = SQ.latest_before(
        outcomes, readings, "machine_id", "outcome_time", "outcome_id", "event_ts", "event_id",
        ["event_id", "event_ts", "temperature_c", "vibration_mm_s"],
    )
    out = outcomes.join(found, "outcome_id", "left")
    return out.select(
        "outcome_id",
        "machine_id",
        "outcome_time",
        F.col("last.event_id").alias("last_event_id"),
        F.col("last.event_ts").alias("last_event_time"),
        F.col("last.temperature_c").alias("last_temperature_c"),
        F.col("last.vibration_mm_s").alias("last_vibration_mm_s"),
        minutes_between("outcome_time", F.col("last.event_ts")).alias("minutes_before"),
    )


def service_overdue_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machines whose latest inspection shows service overdue against their interval."""
    f = Feeds.open(spark, data_dir)
    ins = f.inspections.where(F.col("event_timestamp").isNotNull() & F.col("days_since_last_service").isNotNull())
    latest = ins.groupBy("machine_id").agg(
        F.max_by(
            F.struct("event_timestamp", "days_since_last_service"), F.struct("event_timestamp", "days_since_last_service")
        ).alias("l")
    )
    reg = distinct_register(f.register).select("machine_id", "plant_id", "service_interval_days").where(
        F.col("service_interval_days").isNotNull() & (F.col("service_interval_days") > 0)
    )
    joined = latest.join(reg, "machine_id").select(
        "machine_id",
        "plant_id",
        F.col("l.event_timestamp").alias("latest_recorded_at"),
        F.col("l.days_since_last_service").alias("latest_days_since_service"),
        "service_interval_days",
        (F.col("l.days_since_last_service") / F.col("service_interval_days")).alias("overdue_ratio"),
    )
    return joined.where(F.col("overdue_ratio") > 1.0)


def outcome_rates_by_machine_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome counts, shares and downtime per machine type and outcome type."""
    t = Tables(spark, data_dir)
    outcomes = t.outcomes.dropDuplicates(["outcome_id"])
    types = distinct_register(t.asset_register).select("machine_id", "machine_type")
    joined = outcomes.join(types, "machine_id", "left")
    per = joined.groupBy("machine_type", "outcome_type").agg(
        F.count(F.lit(1)).alias("outcomes"),
        F.avg("downtime_minutes").alias("avg_downtime_minutes"),
        F.avg("defect_rate_pct").alias("avg_defect_rate_pct"),
    )
    totals = per.groupBy(F.col("machine_type").alias("__mt")).agg(F.sum("outcomes").alias("__n"))
    return per.join(totals, F.col("machine_type").eqNullSafe(F.col("__mt"))).select(
        "machine_type", "outcome_type", "outcomes", (F.col("outcomes") / F.col("__n")).alias("share_of_type"),
        "avg_downtime_minutes", "avg_defect_rate_pct",
    )


def line_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily alerts, work orders, downtime and adverse outcomes per plant and line, with subtotals."""
    f = Feeds.open(spark, data_dir)
    t = f.tables
    sensor, alerts, _ = f.unmatched
    zero = F.lit(0).cast("long")
    facts_a = sensor.where(F.col("event_timestamp").isNotNull() & (F.col("event_type") != "ROUTINE")).select(
        "machine_id", utc_day("event_timestamp").alias("day"), F.lit(1).alias("a"), zero.alias("b"), zero.alias("w"),
        F.lit(0.0).alias("dt"), zero.alias("o"),
    )
    facts_b = alerts.where(F.col("event_timestamp").isNotNull() & (F.col("alertCode") != "OK")).select(
        "machine_id", utc_day("event_timestamp").alias("day"), zero.alias("a"), F.lit(1).alias("b"), zero.alias("w"),
        F.lit(0.0).alias("dt"), zero.alias("o"),
    )
    wo = t.work_orders.withColumn("opened_ts", parse_utc_timestamp("opened_at")).where(F.col("opened_ts").isNotNull())
    first_wo = wo.groupBy("work_order_id").agg(
        F.min_by(F.struct("machine_id", "opened_ts", "downtime_minutes"), first_opened_order()).alias("x")
    ).select("x.*")
    facts_w = first_wo.select(
        "machine_id", utc_day("opened_ts").alias("day"), zero.alias("a"), zero.alias("b"), F.lit(1).alias("w"),
        F.coalesce(F.col("downtime_minutes"), F.lit(0.0)).alias("dt"), zero.alias("o"),
    )
    lo = labelled_outcomes(t.outcomes).dropDuplicates(["outcome_id"])
    facts_o = lo.where((F.col("target") == 1) & F.col("outcome_time").isNotNull()).select(
        "machine_id", utc_day("outcome_time").alias("day"), zero.alias("a"), zero.alias("b"), zero.alias("w"),
        F.lit(0.0).alias("dt"), F.lit(1).alias("o"),
    )
    facts = facts_a.unionByName(facts_b).unionByName(facts_w).unionByName(facts_o)
    measures = ["a", "b", "w", "dt", "o"]
    facts = facts.groupBy("machine_id", "day").agg(*[F.sum(c).alias(c) for c in measures])
    where = distinct_register(t.asset_register).select("machine_id", "plant_id", "line_id")
    located = facts.join(where, "machine_id")
    grouped = located.groupingSets(
        [["day", "plant_id", "line_id"], ["day", "plant_id"], ["day"]], "day", "plant_id", "line_id"
    ).agg(
        F.grouping_id().alias("__gid"),
        F.sum("a").cast("long").alias("a_alerts"),
        F.sum("b").cast("long").alias("b_alerts"),
        F.sum("w").cast("long").alias("work_orders"),
        F.sum("dt").alias("downtime_minutes"),
        F.sum("o").cast("long").alias("adverse_outcomes"),
    )
    level = F.when(F.col("__gid") == 0, 2).when(F.col("__gid") == 1, 1).otherwise(0).cast("int")
    busy = (F.col("a_alerts") + F.col("b_alerts") + F.col("work_orders") + F.col("adverse_outcomes")) > 0
    return grouped.where(busy).select(
        "day", "plant_id", "line_id", level.alias("level"), "a_alerts", "b_alerts", "work_orders", "downtime_minutes",
        "adverse_outcomes",
    )


def ingestion_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and day of event time: rows, late rows, median, 95th percentile and max lag in seconds."""
    t = Tables(spark, data_dir)
    a = t.sensor_events.select(
        F.lit("sensor_events").alias("feed"),
        parse_utc_timestamp("event_time").alias("__event"),
        F.floor(
            (F.unix_micros(parse_utc_timestamp("ingestion_time")) - F.unix_micros(parse_utc_timestamp("event_time")))
            / F.lit(1_000_000)
        ).cast("long").alias("lag"),
    )
    ev = epoch_ms_to_timestamp("timestampMs")
    b = t.alert_readings.select(
        F.lit("alert_readings").alias("feed"),
        ev.alias("__event"),
        F.when(ev.isNotNull() & epoch_ms_to_timestamp("receivedAtEpochMs").isNotNull(), F.floor((F.col("receivedAtEpochMs") - F.col("timestampMs")) / F.lit(1000)))
        .cast("long")
        .alias("lag"),
    )
    lags = a.unionByName(b).where(F.col("__event").isNotNull() & F.col("lag").isNotNull())
    lags = lags.withColumn("day", utc_day("__event"))
    # Exact nearest-rank percentiles: count each distinct lag per day, then a
    # running count over the day's distinct lags only.
    counts = lags.groupBy("feed", "day", "lag").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("feed", "day").orderBy("lag").rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumns({"cum": F.sum("n").over(w), "total": F.sum("n").over(Window.partitionBy("feed", "day"))})
    return cum.groupBy("feed", "day").agg(
        F.first("total").alias("rows"),
        F.sum(F.when(F.col("lag") > 3600, F.col("n")).otherwise(0)).alias("late_rows"),
        F.min(F.when(F.col("cum") * 100 >= F.col("total") * 50, F.col("lag"))).alias("p50_lag"),
        F.min(F.when(F.col("cum") * 100 >= F.col("total") * 95, F.col("lag"))).alias("p95_lag"),
        F.max("lag").alias("max_lag"),
    ).select("feed", "day", F.col("rows").cast("long"), F.col("late_rows").cast("long"), "p50_lag", "p95_lag", "max_lag")


# Text made only of ASCII characters.
ASCII_ONLY = r"^[\x00-\x7F]*$"


def _casefold_contains(needle: str):
    """Vectorized test: note contains ``needle`` after Unicode case folding."""
    folded = needle.casefold()

    @pandas_udf(BooleanType())
    def contains(notes: pd.Series) -> pd.Series:
        return notes.str.casefold().str.contains(folded, regex=False).fillna(False).astype(bool)

    return contains


def note_keyword_search(spark: SparkSession, data_dir: str, keyword: str = "bearing") -> DataFrame:
    """Notes mentioning a keyword (Unicode case folded), per source and raw machine key."""
    t = Tables(spark, data_dir)
    contains = _casefold_contains(keyword)
    notes = t.inspections.dropDuplicates().select(
        F.lit("inspection").alias("source"), F.col("machine_ref").alias("machine_key"), F.col("technician_note").alias("note")
    ).unionByName(
        t.work_orders.dropDuplicates().select(
            F.lit("work_order").alias("source"), F.col("machine_id").alias("machine_key"), F.col("notes").alias("note")
        )
    )
    present = notes.where(F.col("note").isNotNull())
    # Case folding of ASCII text is plain lower-casing, so ASCII notes are
    # matched inside the JVM; only the others go through the Arrow UDF.
    if keyword.isascii():
        ascii_note = F.col("note").rlike(ASCII_ONLY)
        in_jvm = present.where(ascii_note).withColumn(
            "__hit", F.lower(F.col("note")).contains(F.lit(keyword.lower()))
        )
        in_python = present.where(~ascii_note).withColumn("__hit", contains(F.col("note")))
        flagged = in_jvm.unionByName(in_python)
    else:
        flagged = present.withColumn("__hit", contains(F.col("note")))
    per = flagged.groupBy("source", "machine_key").agg(
        F.count_if(F.col("__hit")).alias("matches"), F.count(F.lit(1)).alias("notes")
    )
    return per.where(F.col("matches") > 0)


STATUS_RANK = {"open": 1, "in_progress": 2, "cancelled": 3, "closed": 3}


def work_order_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per work order, merging repeated exports.

    A later export moves an order forward (open, in progress, then closed or
    cancelled) and may add a closing time. The current row is the export with
    the most advanced status, then the latest parsed closing time, then the
    latest opening time; exports are otherwise identical copies.
    """
    wo = Tables(spark, data_dir).work_orders
    expr = None
    for status, r in STATUS_RANK.items():
        expr = F.when(F.col("status") == status, r) if expr is None else expr.when(F.col("status") == status, r)
    rank = expr.otherwise(0)
    ordered = wo.withColumns(
        {
            "__rank": rank,
            "__closed": parse_utc_timestamp("closed_at"),
            "__opened": parse_utc_timestamp("opened_at"),
        }
    )
    cols = [c for c in wo.columns if c != "work_order_id"]
    key = F.struct(
        "__rank",
        F.coalesce(F.unix_micros("__closed"), F.lit(-(2**62))),
        F.coalesce(F.unix_micros("__opened"), F.lit(-(2**62))),
        # Exports that still tie differ in these columns or not at all.
        *cols,
    )
    current = ordered.groupBy("work_order_id").agg(
        F.max_by(F.struct(*cols), key).alias("r"), F.count(F.lit(1)).alias("exports")
    )
    typed = current.select("work_order_id", "r.*", "exports")
    return typed.withColumns(
        {
            "opened_ts": parse_utc_timestamp("opened_at"),
            "closed_ts": parse_utc_timestamp("closed_at"),
        }
    ).withColumn(
        "repair_minutes",
        F.when(F.col("opened_ts").isNotNull() & F.col("closed_ts").isNotNull(), minutes_between("closed_ts", "opened_ts")),
    )



# DuckDB statements of what the jobs above return, used as test oracles.
_REG1 = "reg1 AS (SELECT * FROM asset_register WHERE machine_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY machine_id) = 1)"
_WO = f"""wo AS (SELECT *, {S.ts('opened_at')} AS o_ts, {S.ts('closed_at')} AS c_ts FROM work_orders)"""
_LO = f"""lo AS (SELECT outcome_id, machine_id, outcome_type, {S.ts('outcome_start_at')} AS outcome_time,
    CASE WHEN outcome_type IS NOT DISTINCT FROM 'no_issue' THEN 0 ELSE 1 END AS target
  FROM outcomes QUALIFY row_number() OVER (PARTITION BY outcome_id) = 1)"""

MAINTENANCE_EFFECTIVENESS_SQL = f"""{S.NORMALIZED}, {_WO},
o AS (SELECT work_order_id, machine_id, maintenance_type, o_ts, c_ts FROM wo
  WHERE status = 'closed' AND o_ts IS NOT NULL AND c_ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY work_order_id ORDER BY c_ts DESC, coalesce(machine_id, '') DESC,
    coalesce(maintenance_type, '') DESC, o_ts DESC) = 1),
r AS (SELECT machine_id, event_timestamp AS t, temperature_c, vibration_value FROM na WHERE event_timestamp IS NOT NULL)
SELECT o.work_order_id, o.machine_id, o.maintenance_type, b.before_avg_temp, a.after_avg_temp, b.before_avg_vibration,
  a.after_avg_vibration, b.before_readings, a.after_readings, a.after_avg_temp - b.before_avg_temp AS temp_change
FROM o
LEFT JOIN LATERAL (SELECT avg(temperature_c) AS before_avg_temp, avg(vibration_value) AS before_avg_vibration,
    count(*) AS before_readings FROM r WHERE r.machine_id = o.machine_id AND r.t >= o.o_ts - INTERVAL 24 HOUR AND r.t < o.o_ts) b ON true
LEFT JOIN LATERAL (SELECT avg(temperature_c) AS after_avg_temp, avg(vibration_value) AS after_avg_vibration,
    count(*) AS after_readings FROM r WHERE r.machine_id = o.machine_id AND r.t > o.c_ts AND r.t <= o.c_ts + INTERVAL 24 HOUR) a ON true"""

REPEAT_MAINTENANCE_SQL = f"""WITH {_WO},
f AS (SELECT work_order_id, machine_id, maintenance_type, o_ts FROM wo WHERE o_ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY work_order_id ORDER BY o_ts, coalesce(machine_id, ''), coalesce(plant_id, ''), coalesce(maintenance_type, ''), coalesce(downtime_minutes, -1.0)) = 1),
o AS (SELECT * FROM f WHERE machine_id IS NOT NULL AND maintenance_type IN ('corrective', 'emergency')),
p AS (SELECT b.work_order_id, b.machine_id, b.o_ts AS opened_at, a.work_order_id AS previous_work_order_id,
    (epoch_us(b.o_ts) - epoch_us(a.o_ts)) / 3600000000.0 AS hours_since_previous
  FROM o b JOIN o a ON a.machine_id = b.machine_id AND a.work_order_id <> b.work_order_id
    AND a.o_ts <= b.o_ts AND a.o_ts >= b.o_ts - INTERVAL 7 DAY
  QUALIFY row_number() OVER (PARTITION BY b.work_order_id ORDER BY a.o_ts DESC, a.work_order_id DESC) = 1)
SELECT * FROM p"""

MEAN_TIME_BETWEEN_FAILURES_SQL = f"""WITH {_LO}
SELECT machine_id, count(*) AS adverse_outcomes, min(outcome_time) AS first_failure, max(outcome_time) AS last_failure,
  CASE WHEN count(*) > 1 THEN (epoch_us(max(outcome_time)) - epoch_us(min(outcome_time))) / 3600000000.0 / (count(*) - 1) END AS mtbf_hours
FROM lo WHERE target = 1 AND machine_id IS NOT NULL AND outcome_time IS NOT NULL GROUP BY machine_id"""

FAILURE_SURVIVAL_CURVES_SQL = f"""WITH {_LO},
f AS (SELECT DISTINCT machine_id, outcome_time AS t FROM lo WHERE target = 1 AND machine_id IS NOT NULL AND outcome_time IS NOT NULL),
r AS (SELECT machine_id, t, lead(t) OVER (PARTITION BY machine_id ORDER BY t) AS nt FROM f),
d AS (SELECT (SELECT any_value(machine_type) FROM asset_register a WHERE a.machine_id = r.machine_id) AS machine_type, nt IS NOT NULL AS failed,
  (epoch_us(coalesce(nt, (SELECT max(outcome_time) FROM lo))) - epoch_us(t)) // 86400000000 AS run_days FROM r),
g AS (SELECT machine_type, run_days, count(*) AS n, count(*) FILTER (WHERE failed) AS failures FROM d GROUP BY ALL),
c AS (SELECT *, sum(n) OVER (PARTITION BY machine_type ORDER BY run_days DESC)::BIGINT AS at_risk FROM g)
SELECT machine_type, run_days, at_risk, failures,
  (SELECT product(1 - b.failures / b.at_risk) FROM c b WHERE b.machine_type IS NOT DISTINCT FROM c.machine_type AND b.run_days <= c.run_days) AS survival
FROM c WHERE failures > 0"""

REMAINING_USEFUL_LIFE_SQL = f"""WITH curve AS ({FAILURE_SURVIVAL_CURVES_SQL}), {_LO},
f AS (SELECT machine_id, max(outcome_time) AS last_failure FROM lo WHERE target = 1 AND machine_id IS NOT NULL AND outcome_time IS NOT NULL GROUP BY machine_id),
d AS (SELECT machine_id, (SELECT any_value(machine_type) FROM asset_register a WHERE a.machine_id = f.machine_id) AS machine_type, last_failure,
  (epoch_us((SELECT max(outcome_time) FROM lo)) - epoch_us(last_failure)) // 86400000000 AS days_since_failure FROM f),
s AS (SELECT *,
  coalesce((SELECT min(survival) FROM curve c WHERE c.machine_type IS NOT DISTINCT FROM d.machine_type AND run_days <= days_since_failure), 1) AS s0,
  coalesce((SELECT min(survival) FROM curve c WHERE c.machine_type IS NOT DISTINCT FROM d.machine_type AND run_days <= days_since_failure + 7), 1) AS s7 FROM d)
SELECT machine_id, machine_type, last_failure, days_since_failure, 1 - s7 / s0 AS failure_chance,
  (SELECT min(run_days) FROM curve c WHERE c.machine_type IS NOT DISTINCT FROM s.machine_type AND run_days > days_since_failure
    AND survival < s0 / 2 + 1e-9) - days_since_failure AS median_days_left FROM s"""

OPEN_WORK_ORDER_BACKLOG_SQL = f"""WITH {_WO},
t AS (SELECT max(o_ts) AS latest FROM wo),
ids AS (SELECT work_order_id FROM wo GROUP BY work_order_id
  HAVING NOT bool_or(coalesce(status IN ('closed', 'cancelled'), false)) AND bool_or(coalesce(status IN ('open', 'in_progress'), false))
    AND min(o_ts) IS NOT NULL),
f AS (SELECT * FROM wo WHERE work_order_id IN (SELECT work_order_id FROM ids) AND o_ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY work_order_id ORDER BY o_ts, coalesce(machine_id, ''), coalesce(plant_id, ''), coalesce(maintenance_type, ''), coalesce(downtime_minutes, -1.0)) = 1)
SELECT plant_id, count(*) AS open_orders, count(*) FILTER (WHERE maintenance_type = 'emergency') AS emergency_orders,
  max((epoch_us(t.latest) - epoch_us(o_ts)) / 86400000000.0) AS oldest_age_days,
  avg((epoch_us(t.latest) - epoch_us(o_ts)) / 86400000000.0) AS avg_age_days
FROM f, t GROUP BY plant_id"""

WORK_ORDER_DOWNTIME_BY_TYPE_SQL = f"""WITH {_REG1},
w AS (SELECT *, {S.ts('opened_at')} AS o_ts, {S.ts('closed_at')} AS c_ts FROM (SELECT DISTINCT * FROM work_orders))
SELECT r.machine_type, w.maintenance_type, count(*) AS orders, coalesce(sum(downtime_minutes), 0) AS total_downtime,
  avg(downtime_minutes) AS avg_downtime, avg((epoch_us(c_ts) - epoch_us(o_ts)) / 60000000.0) AS avg_repair_minutes,
  count(*) FILTER (WHERE status = 'closed') / count(*) AS closed_share
FROM w LEFT JOIN reg1 r USING (machine_id) GROUP BY ALL"""

LAST_READING_BEFORE_OUTCOME_SQL = f"""WITH {_LO},
r AS (SELECT machine_id, event_id, {S.ts('event_time')} AS t, {S.num('temperature_c')} AS temp, {S.num('vibration_mm_s')} AS vib
  FROM sensor_events),
best AS (SELECT lo.outcome_id, r.event_id, r.t, r.temp, r.vib FROM lo JOIN r ON r.machine_id = lo.machine_id AND r.t < lo.outcome_time
  QUALIFY row_number() OVER (PARTITION BY lo.outcome_id ORDER BY r.t DESC, r.event_id) = 1)
SELECT lo.outcome_id, lo.machine_id, lo.outcome_time, best.event_id AS last_event_id, best.t AS last_event_time,
  best.temp AS last_temperature_c, best.vib AS last_vibration_mm_s,
  (epoch_us(lo.outcome_time) - epoch_us(best.t)) / 60000000.0 AS minutes_before
FROM lo LEFT JOIN best USING (outcome_id)"""

SERVICE_OVERDUE_MACHINES_SQL = f"""{S.NORMALIZED}, {_REG1},
l AS (SELECT machine_id, event_timestamp, days_since_last_service FROM nc
  WHERE event_timestamp IS NOT NULL AND days_since_last_service IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY event_timestamp DESC, days_since_last_service DESC) = 1)
SELECT l.machine_id, r.plant_id, l.event_timestamp AS latest_recorded_at, l.days_since_last_service AS latest_days_since_service,
  r.service_interval_days, l.days_since_last_service / r.service_interval_days AS overdue_ratio
FROM l JOIN reg1 r USING (machine_id)
WHERE r.service_interval_days > 0 AND l.days_since_last_service / r.service_interval_days > 1.0"""

OUTCOME_RATES_BY_MACHINE_TYPE_SQL = f"""WITH {_REG1},
o AS (SELECT * FROM outcomes QUALIFY row_number() OVER (PARTITION BY outcome_id) = 1),
g AS (SELECT r.machine_type, o.outcome_type, count(*) AS outcomes, avg(o.downtime_minutes) AS avg_downtime_minutes,
    avg(o.defect_rate_pct) AS avg_defect_rate_pct FROM o LEFT JOIN reg1 r USING (machine_id) GROUP BY ALL)
SELECT machine_type, outcome_type, outcomes, outcomes / sum(outcomes) OVER (PARTITION BY machine_type) AS share_of_type,
  avg_downtime_minutes, avg_defect_rate_pct FROM g"""

LINE_DAILY_KPIS_SQL = f"""{S.NORMALIZED}, {_REG1}, {_WO}, {_LO},
fw AS (SELECT machine_id, o_ts, downtime_minutes FROM wo WHERE o_ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY work_order_id ORDER BY o_ts, coalesce(machine_id, ''), coalesce(plant_id, ''), coalesce(maintenance_type, ''), coalesce(downtime_minutes, -1.0)) = 1),
facts AS (
  SELECT machine_id, CAST(event_timestamp AS DATE) AS day, 1 AS a, 0 AS b, 0 AS w, 0.0 AS dt, 0 AS o FROM na
    WHERE event_timestamp IS NOT NULL AND event_type <> 'ROUTINE'
  UNION ALL SELECT machine_id, CAST(event_timestamp AS DATE), 0, 1, 0, 0.0, 0 FROM nb
    WHERE event_timestamp IS NOT NULL AND alertCode <> 'OK'
  UNION ALL SELECT machine_id, CAST(o_ts AS DATE), 0, 0, 1, coalesce(downtime_minutes, 0.0), 0 FROM fw
  UNION ALL SELECT machine_id, CAST(outcome_time AS DATE), 0, 0, 0, 0.0, 1 FROM lo WHERE target = 1 AND outcome_time IS NOT NULL),
located AS (SELECT f.*, r.plant_id, r.line_id FROM facts f JOIN reg1 r USING (machine_id)),
g AS (SELECT day, plant_id, line_id, grouping(day, plant_id, line_id) AS gid, sum(a) AS a_alerts, sum(b) AS b_alerts,
    sum(w) AS work_orders, sum(dt) AS downtime_minutes, sum(o) AS adverse_outcomes
  FROM located GROUP BY GROUPING SETS ((day, plant_id, line_id), (day, plant_id), (day)))
SELECT day, plant_id, line_id, CAST(CASE gid WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS INTEGER) AS level,
  a_alerts, b_alerts, work_orders, downtime_minutes, adverse_outcomes
FROM g WHERE a_alerts + b_alerts + work_orders + adverse_outcomes > 0"""

INGESTION_LATENCY_REPORT_SQL = f"""WITH lags AS (
  SELECT 'sensor_events' AS feed, CAST({S.ts('event_time')} AS DATE) AS day,
    CAST(floor((epoch_us({S.ts('ingestion_time')}) - epoch_us({S.ts('event_time')})) / 1000000.0) AS BIGINT) AS lag
  FROM sensor_events
  UNION ALL SELECT 'alert_readings', CAST({S.epoch('timestampMs')} AS DATE),
    CASE WHEN {S.epoch('timestampMs')} IS NOT NULL THEN CAST(floor((receivedAtEpochMs - timestampMs) / 1000.0) AS BIGINT) END
  FROM alert_readings)
SELECT feed, day, count(*) AS rows, count(*) FILTER (WHERE lag > 3600) AS late_rows,
  quantile_disc(lag, 0.5) AS p50_lag, quantile_disc(lag, 0.95) AS p95_lag, max(lag) AS max_lag
FROM lags WHERE day IS NOT NULL AND lag IS NOT NULL GROUP BY feed, day"""
