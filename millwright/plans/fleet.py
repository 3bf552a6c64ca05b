"""Fleet views built on the health scores: gaps, summaries, rankings, history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.functions.columns import epoch_ms_to_timestamp, parse_utc_timestamp, utc_day, xxhash_bucket
from millwright.operators import features as FE
from millwright.operators import scoring as SC
from millwright.operators.normalize import distinct_register
from millwright.operators.ranking import global_positions
from millwright.plans import sql_fragments as S
from millwright.plans.common import Feeds, output_dir
from millwright.plans.health import build_health_report, build_machine_features
from millwright.plans.maintenance import OPEN_STATUSES, work_order_current_state
from millwright.plans.sensors import unique_readings


def missing_sources():
    """Each source the readiness score rewards and the condition marking it missing."""
    return (
        ("vendor_a", F.col("avg_temperature_c").isNull() | F.col("avg_vibration_mm_s").isNull()),
        ("vendor_b", F.col("avg_power_kw").isNull()),
        ("vendor_c", F.col("max_days_since_service").isNull()),
        ("work_orders", F.coalesce(F.col("maintenance_count"), F.lit(0)) == 0),
    )


def data_gap_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machines lacking a source the readiness score rewards, naming the sources."""
    features = build_machine_features(Feeds.open(spark, data_dir)).dropDuplicates(["machine_id"])
    missing = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in missing_sources()]))
    out = features.select("machine_id", missing.alias("missing"), SC.readiness_score().alias("readiness_score"))
    return out.where(F.size("missing") > 0)


def fleet_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machine counts and mean scores by plant, line and status, with subtotals."""
    report = build_health_report(Feeds.open(spark, data_dir))
    grouped = report.groupingSets(
        [["plant_id", "line_id", "status"], ["plant_id", "status"], ["status"], []], "plant_id", "line_id", "status"
    ).agg(
        F.grouping_id().alias("__gid"),
        F.count(F.lit(1)).alias("machines"),
        F.avg("health_score").alias("avg_health"),
        F.avg("readiness_score").alias("avg_readiness"),
    )
    # grouping_id bits: plant_id 4, line_id 2, status 1 (set when not grouped).
    level = F.when(F.col("__gid") == 0, 3).when(F.col("__gid") == 2, 2).when(F.col("__gid") == 6, 1).otherwise(0)
    return grouped.select(
        "plant_id", "line_id", "status", level.cast("int").alias("level"), "machines", "avg_health", "avg_readiness"
    )


def top_k_per_group(df: DataFrame, group: list[str], order: list, k: int, spread: int = 64) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, plus ``rank`` (1-based).

    Groups may be very large (a plant's machines), so rows are first spread
    over ``spread`` sub-groups by a hash; each sub-group keeps its own best
    k, and only those survivors are ranked per group. The result is exact.
    """
    sub = df.withColumn("__spread", xxhash_bucket(df.columns, spread))
    local = Window.partitionBy(*group, "__spread").orderBy(*order)
    survivors = sub.withColumn("__r", F.row_number().over(local)).where(F.col("__r") <= k)
    final = Window.partitionBy(*group).orderBy(*order)
    ranked = survivors.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k)
    return ranked.drop("__spread", "__r")


def worst_machines_per_plant(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """The five lowest-health machines of each plant."""
    report = build_health_report(Feeds.open(spark, data_dir))
    machines = report.where(F.col("machine_id").isNotNull() & F.col("plant_id").isNotNull()).dropDuplicates(
        ["machine_id"]
    )
    order = [F.col("health_score").asc(), F.col("readiness_score").asc(), F.col("machine_id").asc()]
    ranked = top_k_per_group(machines, ["plant_id"], order, top)
    return ranked.select(
        "plant_id", F.col("rank").cast("int").alias("rank"), "machine_id", "machine_type", "criticality",
        "health_score", "readiness_score", "status",
    )


def build_daily_machine_health(feeds: Feeds) -> DataFrame:
    """Scores per known machine and UTC day from that day's rows only."""
    day = F.col("__day")
    dated = [feed.where(F.col("event_timestamp").isNotNull()).withColumn("__day", utc_day("event_timestamp")) for feed in feeds.unmatched]
    work = feeds.work_orders.withColumn("__day", utc_day(parse_utc_timestamp("opened_at"))).where(day.isNotNull())
    keys = ["machine_id", "__day"]
    parts = [
        FE.sensor_features(dated[0], keys),
        FE.alert_features(dated[1], keys),
        FE.inspection_features(dated[2], keys),
        FE.maintenance_features(work, keys),
    ]
    # Each part has one row per machine and day; stacked, one grouping puts them side by side.
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    names = [name for part in parts for name in part.columns if name not in keys]
    features = stacked.groupBy(*keys).agg(*[F.max(name).alias(name) for name in names])
    limits = distinct_register(feeds.register).select(
        "machine_id", "rated_max_temp_c", "rated_max_vibration_mm_s", "service_interval_days"
    )
    scored = SC.score_machines(features.join(limits, "machine_id"))
    return scored.select(
        "machine_id", F.col("__day").alias("day"), "health_score", "confidence_score", "readiness_score", "status"
    )


def daily_machine_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """A health history: every machine scored for each UTC day on which it has data."""
    return build_daily_machine_health(Feeds.open(spark, data_dir))


def daily_health_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machine days whose health changed after the day had ended, because readings arrived late.

    Compares the scores from the rows that had arrived by the end of the day
    with those from all rows, so that reports already sent can be corrected. A
    reading without an arrival time counts as late; a day that nothing had
    been received for has no published score.
    """
    final, published = Feeds.open(spark, data_dir), Feeds.open(spark, data_dir)
    feeds = {
        "sensor_events": ("machine_id", parse_utc_timestamp("event_time"), parse_utc_timestamp("ingestion_time")),
        "alert_readings": ("assetCode", epoch_ms_to_timestamp("timestampMs"), epoch_ms_to_timestamp("receivedAtEpochMs")),
    }
    late = []
    for name, (machine, event, arrival) in feeds.items():
        rows = getattr(final.tables, name)
        in_time = F.coalesce(utc_day(arrival) <= utc_day(event), F.lit(False))
        setattr(published.tables, name, rows.where(in_time))
        late.append(rows.where(~in_time & event.isNotNull()).select(F.col(machine).alias("machine_id"), utc_day(event).alias("day")))
    late_rows = late[0].unionByName(late[1]).groupBy("machine_id", "day").agg(F.count(F.lit(1)).alias("late_rows"))
    before, after = (
        build_daily_machine_health(f).select("machine_id", "day", F.col("health_score").alias(f"{name}_health"), F.col("status").alias(f"{name}_status"))
        for f, name in ((published, "published"), (final, "final"))
    )
    days = after.join(late_rows, ["machine_id", "day"]).join(before, ["machine_id", "day"], "left")
    return days.where(~F.col("published_health").eqNullSafe(F.col("final_health"))).select(
        "machine_id", "day", "published_health", "published_status", "final_health", "final_status", "late_rows"
    )


def health_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a machine's daily status changed, with the previous status."""
    daily = build_daily_machine_health(Feeds.open(spark, data_dir))
    # One row per machine and scored day, so a machine's window is bounded by the days in the data.
    w = Window.partitionBy("machine_id").orderBy("day")
    prev = daily.withColumns(
        {
            "previous_day": F.lag("day").over(w),
            "previous_status": F.lag("status").over(w),
            "previous_health_score": F.lag("health_score").over(w),
        }
    )
    changed = prev.where(F.col("previous_day").isNotNull() & (F.col("status") != F.col("previous_status")))
    return changed.select(
        "machine_id", "day", "previous_day", "previous_status", "status", "health_score", "previous_health_score"
    )


def machine_overview(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One JSON document per machine for a backend to serve: status, reasons, latest reading and open work orders.

    Returns the documents as read back. ``reasons`` names the rules that cost
    the machine health points. A value missing in the latest reading stays
    missing, and lists are empty, never null.
    """
    f = Feeds.open(spark, data_dir)
    machines = build_machine_features(f).where(F.col("machine_id").isNotNull()).dropDuplicates(["machine_id"])
    rules = sorted(SC.HEALTH_RULES, key=lambda rule: rule.name)
    reasons = F.array_compact(F.array(*[F.when(rule.points() != 0, F.lit(rule.name)) for rule in rules]))
    scored = SC.score_machines(machines.withColumn("reasons", reasons))
    sensor = f.unmatched[0].select("event_id", "machine_id", "event_timestamp", "temperature_c", "vibration_value", "ingestion_ts")
    latest = unique_readings(sensor).groupBy("machine_id").agg(
        F.max_by(F.struct("event_timestamp", "temperature_c", "vibration_value"), F.struct("event_timestamp", "event_id")).alias("last")
    )
    orders = work_order_current_state(spark, data_dir).where(F.col("status").isin(OPEN_STATUSES))
    orders = orders.groupBy("machine_id").agg(F.array_sort(F.collect_list("work_order_id")).alias("open_orders"))
    documents = scored.join(latest, "machine_id", "left").join(orders, "machine_id", "left").select(
        "machine_id", "plant_id", "health_score", "confidence_score", "readiness_score", "status", "reasons",
        F.col("last.event_timestamp").alias("last_reading_at"),
        F.col("last.temperature_c").alias("last_temperature_c"),
        F.col("last.vibration_value").alias("last_vibration_mm_s"),
        F.coalesce("open_orders", F.array().cast("array<string>")).alias("open_orders"),
    )
    path = output_dir(spark, "machine_overview", out)
    micros = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    documents.write.option("ignoreNullFields", False).option("timestampFormat", micros).json(path)
    return spark.read.schema(documents.schema).option("timestampFormat", micros).json(path)


# DuckDB statements of what the jobs above return, used as test oracles.

DATA_GAP_MACHINES_SQL = f"""{S.NORMALIZED},
{S.MACHINE_FEATURES_CTE},
m AS (SELECT * FROM mf QUALIFY row_number() OVER (PARTITION BY machine_id) = 1),
g AS (SELECT machine_id, list_filter([
    CASE WHEN avg_temperature_c IS NULL OR avg_vibration_mm_s IS NULL THEN 'vendor_a' END,
    CASE WHEN avg_power_kw IS NULL THEN 'vendor_b' END,
    CASE WHEN max_days_since_service IS NULL THEN 'vendor_c' END,
    CASE WHEN coalesce(maintenance_count, 0) = 0 THEN 'work_orders' END], lambda x: x IS NOT NULL) AS missing,
    {S.READINESS_EXPR} AS readiness_score FROM m)
SELECT * FROM g WHERE len(missing) > 0"""

_REPORT = f"""{S.NORMALIZED},
{S.MACHINE_FEATURES_CTE},
{S.SCORED_CTE},
report AS (SELECT machine_id, plant_id, line_id, machine_type, criticality, health_score, confidence_score,
    readiness_score, {S.status_expr('health_score')} AS status FROM scored)"""

FLEET_STATUS_SUMMARY_SQL = f"""{_REPORT},
g AS (SELECT plant_id, line_id, status, grouping(plant_id, line_id, status) AS gid, count(*) AS machines,
    avg(health_score) AS avg_health, avg(readiness_score) AS avg_readiness
  FROM report GROUP BY GROUPING SETS ((plant_id, line_id, status), (plant_id, status), (status), ()))
SELECT plant_id, line_id, status, CAST(CASE gid WHEN 0 THEN 3 WHEN 2 THEN 2 WHEN 6 THEN 1 ELSE 0 END AS INTEGER) AS level,
  machines, avg_health, avg_readiness FROM g"""

WORST_MACHINES_PER_PLANT_SQL = f"""{_REPORT},
m AS (SELECT * FROM report WHERE machine_id IS NOT NULL AND plant_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY machine_id) = 1),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY plant_id ORDER BY health_score, readiness_score, machine_id) AS INTEGER) AS rank FROM m)
SELECT plant_id, rank, machine_id, machine_type, criticality, health_score, readiness_score, status FROM r WHERE rank <= 5"""

_DAILY = f"""{S.NORMALIZED},
fa AS (SELECT machine_id, CAST(event_timestamp AS DATE) AS day, avg(temperature_c) AS avg_temperature_c,
    max(temperature_c) AS max_temperature_c, avg(vibration_value) AS avg_vibration_mm_s, max(vibration_value) AS max_vibration_mm_s,
    avg(confidence_pct) AS avg_sensor_confidence, count(event_id) AS vendor_a_event_count
  FROM na WHERE event_timestamp IS NOT NULL GROUP BY ALL),
fb AS (SELECT machine_id, CAST(event_timestamp AS DATE) AS day, avg(power_kw) AS avg_power_kw,
    avg(confidence_pct) AS avg_vendor_b_confidence, count(readingId) AS vendor_b_alert_count
  FROM nb WHERE event_timestamp IS NOT NULL GROUP BY ALL),
fc AS (SELECT machine_id, CAST(event_timestamp AS DATE) AS day, max(days_since_last_service) AS max_days_since_service,
    avg(confidence_score) AS avg_manual_confidence, count(record_id) AS vendor_c_record_count
  FROM nc WHERE event_timestamp IS NOT NULL GROUP BY ALL),
fm AS (SELECT machine_id, CAST({S.ts('opened_at')} AS DATE) AS day, count(work_order_id) AS maintenance_count,
    coalesce(sum(downtime_minutes), 0) AS total_downtime_minutes
  FROM work_orders WHERE machine_id IS NOT NULL AND {S.ts('opened_at')} IS NOT NULL GROUP BY ALL),
keys AS (SELECT machine_id, day FROM fa UNION SELECT machine_id, day FROM fb UNION SELECT machine_id, day FROM fc
  UNION SELECT machine_id, day FROM fm),
reg1 AS (SELECT * FROM asset_register WHERE machine_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY machine_id) = 1),
mf AS (SELECT k.machine_id, k.day, r.rated_max_temp_c, r.rated_max_vibration_mm_s, r.service_interval_days,
    fa.* EXCLUDE (machine_id, day), fb.* EXCLUDE (machine_id, day), fc.* EXCLUDE (machine_id, day), fm.* EXCLUDE (machine_id, day)
  FROM keys k JOIN reg1 r USING (machine_id)
  LEFT JOIN fa USING (machine_id, day) LEFT JOIN fb USING (machine_id, day) LEFT JOIN fc USING (machine_id, day)
  LEFT JOIN fm USING (machine_id, day)),
{S.SCORED_CTE.replace('scored AS', 'scored AS', 1)},
daily AS (SELECT machine_id, day, health_score, confidence_score, readiness_score, {S.status_expr('health_score')} AS status
  FROM scored)"""

DAILY_MACHINE_HEALTH_SQL = f"{_DAILY}\nSELECT * FROM daily"

_LATE_A = f"coalesce(CAST({S.ts('ingestion_time')} AS DATE) > CAST({S.ts('event_time')} AS DATE), true)"
_LATE_B = f"coalesce(CAST({S.epoch('receivedAtEpochMs')} AS DATE) > CAST({S.epoch('timestampMs')} AS DATE), true)"
_PUBLISHED_SQL = DAILY_MACHINE_HEALTH_SQL.replace("FROM sensor_events WHERE", f"FROM sensor_events WHERE NOT {_LATE_A} AND").replace(
    "FROM alert_readings WHERE", f"FROM alert_readings WHERE NOT {_LATE_B} AND"
)
DAILY_HEALTH_RESTATEMENTS_SQL = f"""WITH final AS ({DAILY_MACHINE_HEALTH_SQL}), published AS ({_PUBLISHED_SQL}),
late AS (SELECT machine_id, day, count(*) AS late_rows FROM (
    SELECT machine_id, CAST({S.ts('event_time')} AS DATE) AS day FROM sensor_events WHERE {_LATE_A}
    UNION ALL SELECT assetCode, CAST({S.epoch('timestampMs')} AS DATE) FROM alert_readings WHERE {_LATE_B}) GROUP BY ALL)
SELECT f.machine_id, f.day, p.health_score AS published_health, p.status AS published_status, f.health_score AS final_health,
  f.status AS final_status, late_rows
FROM final f LEFT JOIN published p USING (machine_id, day) LEFT JOIN late USING (machine_id, day)
WHERE p.health_score IS DISTINCT FROM f.health_score"""

HEALTH_STATUS_TRANSITIONS_SQL = f"""{_DAILY},
l AS (SELECT *, lag(day) OVER w AS previous_day, lag(status) OVER w AS previous_status,
    lag(health_score) OVER w AS previous_health_score FROM daily WINDOW w AS (PARTITION BY machine_id ORDER BY day))
SELECT machine_id, day, previous_day, previous_status, status, health_score, previous_health_score
FROM l WHERE previous_day IS NOT NULL AND status <> previous_status"""


TREND_DAYS = 30


def machine_health_trend(spark: SparkSession, data_dir: str, days: int = TREND_DAYS) -> DataFrame:
    """How fast each machine's daily health is changing: the least-squares
    slope of health_score per day over its last ``days`` scored days.

    Columns: machine_id, scored_days, first_day, last_day, mean_health,
    slope_per_day (null with fewer than two scored days), latest_health.
    Machines are ranked by ``trend_rank`` from the steepest decline.
    """
    daily = build_daily_machine_health(Feeds.open(spark, data_dir))
    # One row per machine and scored day, so each machine's window is bounded by the days in the data.
    recent = daily.withColumn(
        "__n", F.row_number().over(Window.partitionBy("machine_id").orderBy(F.col("day").desc()))
    ).where(F.col("__n") <= days)
    x = F.datediff(F.col("day"), F.lit("1970-01-01")).cast("double")
    y = F.col("health_score").cast("double")
    per = recent.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("scored_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.avg(y).alias("mean_health"),
        F.regr_slope(y, x).alias("slope_per_day"),
        F.max_by("health_score", "day").alias("latest_health"),
    )
    ranked = global_positions(
        per,
        bucket=F.floor(F.col("slope_per_day") * F.lit(100)),
        order=[F.col("slope_per_day").asc_nulls_last(), F.col("machine_id").asc()],
        name="trend_rank",
    )
    return ranked.withColumn("trend_rank", F.col("trend_rank") + 1).drop("__total")


MACHINE_HEALTH_TREND_SQL = f"""{_DAILY},
r AS (SELECT * FROM daily QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY day DESC) <= {TREND_DAYS}),
p AS (SELECT machine_id, count(*) AS scored_days, min(day) AS first_day, max(day) AS last_day,
    avg(health_score) AS mean_health,
    regr_slope(CAST(health_score AS DOUBLE), CAST(day - DATE '1970-01-01' AS DOUBLE)) AS slope_per_day,
    arg_max(health_score, day) AS latest_health
  FROM r GROUP BY machine_id)
SELECT *, row_number() OVER (ORDER BY slope_per_day ASC NULLS LAST, machine_id) AS trend_rank FROM p"""

MACHINE_OVERVIEW_SQL = f"""{S.NORMALIZED},
{S.MACHINE_FEATURES_CTE},
{S.SCORED_CTE},
h AS (SELECT machine_id, plant_id, health_score, confidence_score, readiness_score, {S.status_expr('health_score')} AS status
  FROM scored QUALIFY row_number() OVER (PARTITION BY machine_id) = 1),
p AS (SELECT machine_id, list_filter([{', '.join(f"CASE WHEN {e} <> 0 THEN '{n}' END" for n, e in sorted(S.PENALTY_EXPRS.items()))}],
    lambda x: x IS NOT NULL) AS reasons FROM mf QUALIFY row_number() OVER (PARTITION BY machine_id) = 1),
ur AS (SELECT * FROM na WHERE event_timestamp IS NOT NULL QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingestion_ts) = 1),
l AS (SELECT * FROM ur QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY event_timestamp DESC, event_id DESC) = 1),
w AS (SELECT machine_id, work_order_id, status FROM work_orders QUALIFY row_number() OVER (PARTITION BY work_order_id
  ORDER BY CASE status WHEN 'open' THEN 1 WHEN 'in_progress' THEN 2 WHEN 'cancelled' THEN 3 WHEN 'closed' THEN 3 ELSE 0 END DESC,
    {S.ts('closed_at')} DESC NULLS LAST, {S.ts('opened_at')} DESC NULLS LAST, machine_id DESC NULLS LAST) = 1),
o AS (SELECT machine_id, list(work_order_id ORDER BY work_order_id) AS open_orders FROM w WHERE status IN ('open', 'in_progress') GROUP BY machine_id)
SELECT h.*, p.reasons, l.event_timestamp AS last_reading_at, l.temperature_c AS last_temperature_c,
  l.vibration_value AS last_vibration_mm_s, coalesce(o.open_orders, []) AS open_orders
FROM h JOIN p USING (machine_id) LEFT JOIN l USING (machine_id) LEFT JOIN o USING (machine_id)"""
