"""Sensor analytics over the normalized vendor A and B readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.functions.columns import (
    MICROS_PER_DAY,
    epoch_ms_to_timestamp,
    hours_between,
    minutes_between,
    utc_day,
    utc_hour,
)
from millwright.operators import sequences as SQ
from millwright.operators import sketches as SK
from millwright.operators.levels import THRESHOLD, level_history
from millwright.operators.normalize import distinct_register, normalize_sensor_events
from millwright.plans import sql_fragments as S
from millwright.plans.common import Feeds
from millwright.session import scratch_path
from millwright.sources.sinks import write_table

HOUR_MICROS = 3_600_000_000


def unique_readings(sensor: DataFrame) -> DataFrame:
    """Normalized vendor A readings with a time, one per event_id: the copy
    delivered first (re-deliveries carry the same content), without ``ingestion_ts``.

    Select the needed columns first; all of them are shuffled."""
    timed = sensor.where(F.col("event_timestamp").isNotNull())
    cols = [c for c in timed.columns if c not in ("event_id", "ingestion_ts")]
    first = timed.groupBy("event_id").agg(F.min_by(F.struct(*cols), "ingestion_ts").alias("r"))
    return first.select("event_id", "r.*")


def sensor_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine and UTC hour: readings, temperature and vibration, alert readings."""
    f = Feeds.open(spark, data_dir)
    sensor = normalize_sensor_events(f.tables.sensor_events.dropDuplicates(), f.register)
    timed = sensor.where(F.col("event_timestamp").isNotNull())
    return timed.groupBy("machine_id", utc_hour("event_timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("temperature_c").alias("avg_temperature_c"),
        F.max("temperature_c").alias("max_temperature_c"),
        F.avg("vibration_value").alias("avg_vibration_mm_s"),
        F.max("vibration_value").alias("max_vibration_mm_s"),
        F.count_if(F.col("event_type") != "ROUTINE").alias("alert_readings"),
    )


def rolling_sensor_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's machine trailing 24-hour mean temperature and its deviation."""
    f = Feeds.open(spark, data_dir)
    readings = unique_readings(f.sensor.select("event_id", "machine_id", "event_timestamp", "temperature_c", "ingestion_ts"))
    out = SQ.trailing_mean(
        readings, "machine_id", "event_timestamp", "temperature_c", MICROS_PER_DAY, "trailing_avg_temp", "trailing_count"
    )
    return out.select(
        "event_id",
        "machine_id",
        "event_timestamp",
        "temperature_c",
        "trailing_avg_temp",
        F.col("trailing_count").cast("long").alias("trailing_count"),
        (F.col("temperature_c") - F.col("trailing_avg_temp")).alias("deviation"),
    )


def stoppage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive readings reporting the machine stopped, with duration."""
    f = Feeds.open(spark, data_dir)
    sensor = normalize_sensor_events(f.tables.sensor_events, f.register, extra=["machine_status"])
    readings = unique_readings(sensor.select("event_id", "machine_id", "event_timestamp", "machine_status", "ingestion_ts"))
    runs = SQ.label_runs(readings, "machine_id", "event_timestamp", "event_id", F.col("machine_status") == "STOPPED")
    order = F.struct("event_timestamp", "event_id")
    episodes = runs.where(F.col("__f")).groupBy("machine_id", "run_start").agg(
        F.count(F.lit(1)).alias("readings"), F.max_by("next_ts", order).alias("stop_end")
    )
    return episodes.select(
        "machine_id",
        F.col("run_start.event_timestamp").alias("stop_start"),
        "stop_end",
        "readings",
        minutes_between("stop_end", F.col("run_start.event_timestamp")).alias("duration_minutes"),
    )


def limit_exceedance_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive readings above the machine's rated temperature."""
    f = Feeds.open(spark, data_dir)
    readings = unique_readings(f.sensor.select("event_id", "machine_id", "event_timestamp", "temperature_c", "ingestion_ts"))
    readings = readings.where(F.col("temperature_c").isNotNull())
    limits = distinct_register(f.register).select("machine_id", "rated_max_temp_c").where(
        F.col("rated_max_temp_c").isNotNull() & (F.col("rated_max_temp_c") != 0)
    )
    readings = readings.select("event_id", "machine_id", "event_timestamp", "temperature_c").join(limits, "machine_id")
    runs = SQ.label_runs(
        readings, "machine_id", "event_timestamp", "event_id", F.col("temperature_c") > F.col("rated_max_temp_c")
    )
    episodes = runs.where(F.col("__f")).groupBy("machine_id", "run_start").agg(
        F.max("event_timestamp").alias("episode_end"),
        F.count(F.lit(1)).alias("readings"),
        F.max("temperature_c").alias("peak_temperature_c"),
        F.first("rated_max_temp_c").alias("__limit"),
    )
    return episodes.select(
        "machine_id",
        F.col("run_start.event_timestamp").alias("episode_start"),
        "episode_end",
        "readings",
        "peak_temperature_c",
        (F.col("peak_temperature_c") / F.col("__limit")).alias("peak_ratio"),
    )


def sensor_dropouts(spark: SparkSession, data_dir: str, min_gap_hours: float = 6.0) -> DataFrame:
    """Gaps of more than six hours between consecutive readings of a machine."""
    f = Feeds.open(spark, data_dir)
    found = SQ.gaps(f.sensor, "machine_id", "event_timestamp", int(min_gap_hours * HOUR_MICROS))
    return found.select("machine_id", "gap_start", "gap_end", hours_between("gap_end", "gap_start").alias("gap_hours"))


def alert_incidents(spark: SparkSession, data_dir: str, gap_hours: float = 6.0) -> DataFrame:
    """Alerts of vendors A and B joined into incidents per machine.

    An alert at most ``gap_hours`` after the machine's previous one belongs to
    the same incident. Alerts that share a slice of that length always do, so
    they are aggregated per slice first; only slices are put in order.
    """
    f = Feeds.open(spark, data_dir)
    sensor, alerts, _ = f.unmatched
    a = unique_readings(sensor.select("event_id", "machine_id", "event_timestamp", "event_type", "ingestion_ts"))
    b = alerts.dropDuplicates(["readingId"])
    a = a.where(F.col("event_type") != "ROUTINE").select(
        "machine_id", "event_timestamp", F.col("event_type").alias("code"), F.lit(1).alias("a"), F.lit(0).alias("b")
    )
    b = b.where(F.col("event_timestamp").isNotNull() & (F.col("alertCode") != "OK")).select(
        "machine_id", "event_timestamp", F.col("alertCode").alias("code"), F.lit(0).alias("a"), F.lit(1).alias("b")
    )
    gap = int(gap_hours * HOUR_MICROS)
    time = F.unix_micros("event_timestamp")
    slices = a.unionByName(b).groupBy("machine_id", F.floor(time / F.lit(gap)).alias("slice")).agg(
        F.min("event_timestamp").alias("first"), F.max("event_timestamp").alias("last"),
        F.sum("a").alias("a"), F.sum("b").alias("b"), F.collect_set("code").alias("codes"),
    )
    slices = slices.join(distinct_register(f.register).select("machine_id"), "machine_id", "left_semi")
    in_order = Window.partitionBy("machine_id").orderBy("slice")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    starts = slices.withColumn("starts", F.when(pause <= gap, 0).otherwise(1))
    numbered = starts.withColumn("incident", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("machine_id", "incident").agg(
        F.min("first").alias("incident_start"), F.max("last").alias("incident_end"),
        F.sum("a").alias("a_alerts"), F.sum("b").alias("b_alerts"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("codes")))).alias("codes"),
    ).drop("incident")


def sensor_anomaly_flags(spark: SparkSession, data_dir: str, z_limit: float = 3.0) -> DataFrame:
    """Readings more than three standard deviations from their machine's mean."""
    f = Feeds.open(spark, data_dir)
    readings = unique_readings(f.sensor.select("event_id", "machine_id", "event_timestamp", "temperature_c", "vibration_value", "ingestion_ts"))
    stats = readings.groupBy("machine_id").agg(
        F.avg("temperature_c").alias("__tm"),
        F.stddev_pop("temperature_c").alias("__ts"),
        F.avg("vibration_value").alias("__vm"),
        F.stddev_pop("vibration_value").alias("__vs"),
    )
    joined = readings.join(stats, "machine_id")
    tz = F.when(F.col("__ts") != 0, (F.col("temperature_c") - F.col("__tm")) / F.col("__ts"))
    vz = F.when(F.col("__vs") != 0, (F.col("vibration_value") - F.col("__vm")) / F.col("__vs"))
    scored = joined.withColumns({"temp_z": tz, "vibration_z": vz})
    t_hit = F.coalesce(F.abs("temp_z") > z_limit, F.lit(False))
    v_hit = F.coalesce(F.abs("vibration_z") > z_limit, F.lit(False))
    label = F.when(t_hit & v_hit, "both").when(t_hit, "temperature").when(v_hit, "vibration")
    return scored.where(t_hit | v_hit).select(
        "event_id", "machine_id", "event_timestamp", "temp_z", "vibration_z", label.alias("anomaly")
    )


def sensor_level_history(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """The levels of each machine's temperature and vibration: when they began and ended, and their means.

    A machine that moved to a new level has worn, was repaired or runs another
    load. A higher ``threshold`` keeps only clearer moves.
    """
    f = Feeds.open(spark, data_dir)
    readings = unique_readings(f.sensor.select("event_id", "machine_id", "event_timestamp", "temperature_c", "vibration_value", "ingestion_ts"))
    measures = readings.withColumnsRenamed({"temperature_c": "temperature", "vibration_value": "vibration"})
    values = measures.unpivot(["machine_id", "event_id", "event_timestamp"], ["temperature", "vibration"], "measure", "value")
    return level_history(values, ["machine_id", "measure"], "event_timestamp", "event_id", "value", threshold)


def cross_vendor_temperature_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor A against vendor B temperature (both Celsius) per machine and hour."""
    f = Feeds.open(spark, data_dir)

    def hourly(df: DataFrame, prefix: str) -> DataFrame:
        valid = df.where(F.col("event_timestamp").isNotNull() & F.col("temperature_c").isNotNull())
        return valid.groupBy("machine_id", utc_hour("event_timestamp").alias("hour_start")).agg(
            F.avg("temperature_c").alias(f"{prefix}_avg_temp_c"), F.count(F.lit(1)).alias(f"{prefix}_readings")
        )

    both = hourly(f.sensor, "a").join(hourly(f.alerts, "b"), ["machine_id", "hour_start"])
    return both.select(
        "machine_id", "hour_start", "a_avg_temp_c", "b_avg_temp_c", "a_readings", "b_readings",
        (F.col("b_avg_temp_c") - F.col("a_avg_temp_c")).alias("difference"),
    )


def power_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean vendor B power per machine against its register baseline."""
    f = Feeds.open(spark, data_dir)
    valid = f.alerts.where(F.col("event_timestamp").isNotNull() & F.col("power_kw").isNotNull())
    daily = valid.groupBy("machine_id", utc_day("event_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("power_kw").alias("avg_power_kw")
    )
    base = distinct_register(f.register).select("machine_id", "baseline_power_kw")
    joined = daily.join(base, "machine_id", "left")
    ratio = F.when(F.col("baseline_power_kw") != 0, F.col("avg_power_kw") / F.col("baseline_power_kw"))
    return joined.select("machine_id", "day", "readings", "avg_power_kw", "baseline_power_kw", ratio.alias("power_ratio"))


def top_alerting_machines(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The machines with the most vendor B alerts other than OK."""
    f = Feeds.open(spark, data_dir)
    alerts = f.alerts.dropDuplicates(["readingId"]).where(F.col("alertCode").isNotNull() & (F.col("alertCode") != "OK"))
    per_machine = alerts.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("alerts"), F.count_if(F.col("level") >= 4).alias("critical_alerts")
    )
    # A top-k report: Spark takes the k best rows per partition, then merges them.
    best = per_machine.orderBy(F.col("alerts").desc(), F.col("machine_id").asc()).limit(top)
    ranked = best.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("alerts").desc(), F.col("machine_id").asc()))
    )
    types = distinct_register(f.register).select("machine_id", "machine_type")
    return ranked.join(types, "machine_id", "left").select(
        F.col("rank").cast("int").alias("rank"), "machine_id", "machine_type", "alerts", "critical_alerts"
    )


def alert_code_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor B readings per UTC day, alert code and level."""
    raw = Feeds.open(spark, data_dir).tables.alert_readings.dropDuplicates(["readingId"])
    timed = raw.withColumn("__t", epoch_ms_to_timestamp("timestampMs")).where(F.col("__t").isNotNull())
    return timed.groupBy(utc_day("__t").alias("day"), "alertCode", "level").agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("assetCode").alias("machines")
    )


def approx_temperature_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Sketch estimates of each machine's median, 95th and 99th percentile temperature."""
    f = Feeds.open(spark, data_dir)
    temps = f.sensor.where(F.col("temperature_c").isNotNull())
    q = F.percentile_approx("temperature_c", [0.5, 0.95, 0.99], accuracy)
    return temps.groupBy("machine_id").agg(F.count(F.lit(1)).alias("readings"), q.alias("q")).select(
        "machine_id", "readings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99")
    )


def store_daily_temperatures(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write a small summary of every machine's vendor A temperatures for each UTC day as the new table ``path``."""
    summaries = SK.daily_summaries(Feeds.open(spark, data_dir).sensor, "temperature_c")
    # Days stand together, so reading a range of them skips the rest.
    write_table(summaries.repartitionByRange("day", "machine_id").sortWithinPartitions("day"), path)


def temperature_percentiles(
    spark: SparkSession, path: str, first: dt.date | None = None, last: dt.date | None = None, by: list[Column] | None = None
) -> DataFrame:
    """Median, 95th and 99th percentile of each machine over the days ``first`` to ``last``, from stored summaries alone.

    ``by`` splits the range further, for example by month.
    """
    days = spark.read.parquet(path)
    days = days.where(F.col("day") >= F.lit(first)) if first else days
    days = days.where(F.col("day") <= F.lit(last)) if last else days
    return SK.merged_percentiles(days, [F.col("machine_id"), *(by or [])], [0.5, 0.95, 0.99])


def stored_temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each machine's temperature percentiles for every month, read from stored daily summaries."""
    path = scratch_path(spark, "daily-temperatures")
    store_daily_temperatures(spark, data_dir, path)
    months = temperature_percentiles(spark, path, by=[F.trunc("day", "month").alias("month")])
    return months.select("machine_id", "month", "readings", "p50", "p95", "p99")


def approx_active_machines_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimates of distinct machines reporting per plant and UTC day."""
    f = Feeds.open(spark, data_dir)
    seen = [df.select("machine_id", utc_day("event_timestamp").alias("day")) for df in f.unmatched]
    days = seen[0].unionByName(seen[1]).unionByName(seen[2]).where(F.col("day").isNotNull()).distinct()
    plants = distinct_register(f.register).select("machine_id", "plant_id")
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg("machine_id", SK.HLL_LG_K))
    return days.join(plants, "machine_id").groupBy("plant_id", "day").agg(sketch.cast("long").alias("active_machines"))


def approx_heavy_hitter_machines(
    spark: SparkSession, data_dir: str, min_share: float = 0.01, max_overcount: float = 0.001
) -> DataFrame:
    """Machines producing at least one percent of all vendor A and B readings."""
    t = Feeds.open(spark, data_dir).tables
    keys = t.sensor_events.select(F.col("machine_id").alias("key")).unionByName(
        t.alert_readings.select(F.col("assetCode").alias("key"))
    )
    found = SK.heavy_hitters(keys, min_share, max_overcount)
    return found.select(F.col("key").alias("machine_id"), "est_rows", "share")


def daily_vendor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine and UTC day, rows per vendor and how many vendors reported."""
    f = Feeds.open(spark, data_dir)
    rows = (
        f.sensor.select("machine_id", "vendor", "event_timestamp")
        .unionByName(f.alerts.select("machine_id", "vendor", "event_timestamp"))
        .unionByName(f.inspections.select("machine_id", "vendor", "event_timestamp"))
        .where(F.col("event_timestamp").isNotNull())
    )
    v = F.col("vendor")
    daily = rows.groupBy("machine_id", utc_day("event_timestamp").alias("day")).agg(
        F.count_if(v == "Vendor_A").alias("a_rows"),
        F.count_if(v == "Vendor_B").alias("b_rows"),
        F.count_if(v == "Vendor_C").alias("c_rows"),
    )
    reporting = sum((F.when(F.col(c) > 0, 1).otherwise(0) for c in ("a_rows", "b_rows", "c_rows")), F.lit(0))
    return daily.withColumn("vendors_reporting", reporting.cast("int"))


def silent_machines(spark: SparkSession, data_dir: str, quiet_days: float = 7.0) -> DataFrame:
    """Register machines with no vendor data in the final days of the data."""
    f = Feeds.open(spark, data_dir)
    rows = (
        f.sensor.select("machine_id", "event_timestamp")
        .unionByName(f.alerts.select("machine_id", "event_timestamp"))
        .unionByName(f.inspections.select("machine_id", "event_timestamp"))
        .where(F.col("event_timestamp").isNotNull())
    )
    last_seen = rows.groupBy("machine_id").agg(F.max("event_timestamp").alias("last_seen"))
    latest = last_seen.agg(F.max("last_seen")).scalar()  # a scalar subquery, computed once
    machines = distinct_register(f.register).select("machine_id", "asset_status", latest.alias("__latest"))
    joined = machines.join(last_seen, "machine_id", "left")
    cutoff = F.timestamp_micros(F.unix_micros("__latest") - F.lit(int(quiet_days * MICROS_PER_DAY)))
    silent = F.col("last_seen").isNull() | (F.col("last_seen") <= cutoff)
    return joined.where(silent).select("machine_id", "asset_status", "last_seen")


# DuckDB statements of what the exact jobs above return, used as test oracles.
_UR = "ur AS (SELECT * FROM na WHERE event_timestamp IS NOT NULL QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingestion_ts) = 1)"
_REG1 = "reg1 AS (SELECT * FROM asset_register WHERE machine_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY machine_id) = 1)"

SENSOR_HOURLY_ROLLUP_SQL = f"""{S.NORMALIZED.replace('FROM sensor_events', 'FROM (SELECT DISTINCT * FROM sensor_events)')}
SELECT machine_id, date_trunc('hour', event_timestamp) AS hour_start, count(*) AS readings,
  avg(temperature_c) AS avg_temperature_c, max(temperature_c) AS max_temperature_c,
  avg(vibration_value) AS avg_vibration_mm_s, max(vibration_value) AS max_vibration_mm_s,
  count(*) FILTER (WHERE event_type <> 'ROUTINE') AS alert_readings
FROM na WHERE event_timestamp IS NOT NULL GROUP BY ALL"""

ROLLING_SENSOR_BASELINE_SQL = f"""{S.NORMALIZED}, {_UR}
SELECT event_id, machine_id, event_timestamp, temperature_c, avg(temperature_c) OVER w AS trailing_avg_temp,
  count(temperature_c) OVER w AS trailing_count, temperature_c - avg(temperature_c) OVER w AS deviation
FROM ur WINDOW w AS (PARTITION BY machine_id ORDER BY epoch_us(event_timestamp) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)"""

STOPPAGE_EPISODES_SQL = f"""{S.NORMALIZED}, {_UR},
r AS (SELECT machine_id, event_id, event_timestamp AS t, coalesce(machine_status = 'STOPPED', false) AS f,
    lead(event_timestamp) OVER w AS nt, row_number() OVER w AS rn
  FROM ur WINDOW w AS (PARTITION BY machine_id ORDER BY event_timestamp, event_id)),
g AS (SELECT *, rn - row_number() OVER (PARTITION BY machine_id, f ORDER BY t, event_id) AS grp FROM r)
SELECT machine_id, min(t) AS stop_start, list(nt ORDER BY rn DESC)[1] AS stop_end, count(*) AS readings,
  (epoch_us(list(nt ORDER BY rn DESC)[1]) - epoch_us(min(t))) / 60000000.0 AS duration_minutes
FROM g WHERE f GROUP BY machine_id, grp"""

LIMIT_EXCEEDANCE_EPISODES_SQL = f"""{S.NORMALIZED}, {_UR}, {_REG1},
r AS (SELECT ur.machine_id, event_id, event_timestamp AS t, temperature_c, rated_max_temp_c AS lim,
    temperature_c > rated_max_temp_c AS f, row_number() OVER w AS rn
  FROM ur JOIN reg1 USING (machine_id) WHERE temperature_c IS NOT NULL AND rated_max_temp_c IS NOT NULL AND rated_max_temp_c <> 0
  WINDOW w AS (PARTITION BY ur.machine_id ORDER BY event_timestamp, event_id)),
g AS (SELECT *, rn - row_number() OVER (PARTITION BY machine_id, f ORDER BY t, event_id) AS grp FROM r)
SELECT machine_id, min(t) AS episode_start, max(t) AS episode_end, count(*) AS readings,
  max(temperature_c) AS peak_temperature_c, max(temperature_c) / any_value(lim) AS peak_ratio
FROM g WHERE f GROUP BY machine_id, grp"""

SENSOR_DROPOUTS_SQL = f"""{S.NORMALIZED},
d AS (SELECT DISTINCT machine_id, event_timestamp AS t FROM na WHERE event_timestamp IS NOT NULL),
l AS (SELECT machine_id, lag(t) OVER (PARTITION BY machine_id ORDER BY t) AS gap_start, t AS gap_end FROM d)
SELECT machine_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 AS gap_hours
FROM l WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 21600000000"""

ALERT_INCIDENTS_SQL = f"""{S.NORMALIZED}, {_UR},
al AS (SELECT machine_id, event_timestamp AS t, event_type AS code, 1 AS a, 0 AS b FROM ur WHERE event_type <> 'ROUTINE'
  UNION ALL SELECT machine_id, event_timestamp, alertCode, 0, 1
  FROM (SELECT * FROM nb QUALIFY row_number() OVER (PARTITION BY readingId) = 1) WHERE event_timestamp IS NOT NULL AND alertCode <> 'OK'),
st AS (SELECT *, coalesce(epoch_us(t) - epoch_us(lag(t) OVER (PARTITION BY machine_id ORDER BY t)) <= 21600000000, false) AS goes_on FROM al),
nr AS (SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END) OVER (PARTITION BY machine_id ORDER BY t RANGE UNBOUNDED PRECEDING) AS i FROM st)
SELECT machine_id, min(t) AS incident_start, max(t) AS incident_end, sum(a)::BIGINT AS a_alerts, sum(b)::BIGINT AS b_alerts,
  list_sort(list(DISTINCT code)) AS codes FROM nr GROUP BY machine_id, i"""

SENSOR_ANOMALY_FLAGS_SQL = f"""{S.NORMALIZED}, {_UR},
s AS (SELECT *, avg(temperature_c) OVER m AS tm, stddev_pop(temperature_c) OVER m AS tsd,
    avg(vibration_value) OVER m AS vm, stddev_pop(vibration_value) OVER m AS vsd FROM ur WINDOW m AS (PARTITION BY machine_id)),
z AS (SELECT event_id, machine_id, event_timestamp,
    CASE WHEN tsd <> 0 THEN (temperature_c - tm) / tsd END AS temp_z,
    CASE WHEN vsd <> 0 THEN (vibration_value - vm) / vsd END AS vibration_z FROM s)
SELECT *, CASE WHEN abs(temp_z) > 3 AND abs(vibration_z) > 3 THEN 'both' WHEN abs(temp_z) > 3 THEN 'temperature'
  ELSE 'vibration' END AS anomaly
FROM z WHERE abs(temp_z) > 3 OR abs(vibration_z) > 3"""

CROSS_VENDOR_TEMPERATURE_AGREEMENT_SQL = f"""{S.NORMALIZED},
a AS (SELECT machine_id, date_trunc('hour', event_timestamp) AS hour_start, avg(temperature_c) AS a_avg_temp_c, count(*) AS a_readings
  FROM na WHERE event_timestamp IS NOT NULL AND temperature_c IS NOT NULL GROUP BY ALL),
b AS (SELECT machine_id, date_trunc('hour', event_timestamp) AS hour_start, avg(temperature_c) AS b_avg_temp_c, count(*) AS b_readings
  FROM nb WHERE event_timestamp IS NOT NULL AND temperature_c IS NOT NULL GROUP BY ALL)
SELECT machine_id, hour_start, a_avg_temp_c, b_avg_temp_c, a_readings, b_readings, b_avg_temp_c - a_avg_temp_c AS difference
FROM a JOIN b USING (machine_id, hour_start)"""

POWER_VS_BASELINE_SQL = f"""{S.NORMALIZED}, {_REG1},
d AS (SELECT machine_id, CAST(event_timestamp AS DATE) AS day, count(*) AS readings, avg(power_kw) AS avg_power_kw
  FROM nb WHERE event_timestamp IS NOT NULL AND power_kw IS NOT NULL GROUP BY ALL)
SELECT d.machine_id, day, readings, avg_power_kw, baseline_power_kw,
  CASE WHEN baseline_power_kw <> 0 THEN avg_power_kw / baseline_power_kw END AS power_ratio
FROM d LEFT JOIN reg1 USING (machine_id)"""

TOP_ALERTING_MACHINES_SQL = f"""{S.NORMALIZED}, {_REG1},
u AS (SELECT * FROM nb QUALIFY row_number() OVER (PARTITION BY readingId) = 1),
m AS (SELECT machine_id, count(*) AS alerts, count(*) FILTER (WHERE level >= 4) AS critical_alerts
  FROM u WHERE alertCode IS NOT NULL AND alertCode <> 'OK' GROUP BY machine_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY alerts DESC, machine_id) AS INTEGER) AS rank, * FROM m)
SELECT rank, r.machine_id, machine_type, alerts, critical_alerts FROM r LEFT JOIN reg1 USING (machine_id) WHERE rank <= 20"""

ALERT_CODE_DAILY_COUNTS_SQL = f"""
WITH u AS (SELECT * FROM alert_readings QUALIFY row_number() OVER (PARTITION BY readingId) = 1)
SELECT CAST({S.epoch('timestampMs')} AS DATE) AS day, alertCode, level, count(*) AS readings, count(DISTINCT assetCode) AS machines
FROM u WHERE {S.epoch('timestampMs')} IS NOT NULL GROUP BY ALL"""

DAILY_VENDOR_COVERAGE_SQL = f"""{S.NORMALIZED},
u AS (SELECT machine_id, vendor, event_timestamp FROM na UNION ALL SELECT machine_id, vendor, event_timestamp FROM nb
  UNION ALL SELECT machine_id, vendor, event_timestamp FROM nc),
d AS (SELECT machine_id, CAST(event_timestamp AS DATE) AS day, count(*) FILTER (WHERE vendor = 'Vendor_A') AS a_rows,
    count(*) FILTER (WHERE vendor = 'Vendor_B') AS b_rows, count(*) FILTER (WHERE vendor = 'Vendor_C') AS c_rows
  FROM u WHERE event_timestamp IS NOT NULL GROUP BY ALL)
SELECT *, CAST((a_rows > 0)::INT + (b_rows > 0)::INT + (c_rows > 0)::INT AS INTEGER) AS vendors_reporting FROM d"""

SILENT_MACHINES_SQL = f"""{S.NORMALIZED}, {_REG1},
u AS (SELECT machine_id, event_timestamp FROM na UNION ALL SELECT machine_id, event_timestamp FROM nb
  UNION ALL SELECT machine_id, event_timestamp FROM nc),
seen AS (SELECT machine_id, max(event_timestamp) AS last_seen FROM u WHERE event_timestamp IS NOT NULL GROUP BY machine_id),
t AS (SELECT max(last_seen) AS latest FROM seen)
SELECT r.machine_id, r.asset_status, s.last_seen FROM reg1 r LEFT JOIN seen s USING (machine_id), t
WHERE s.last_seen IS NULL OR s.last_seen <= t.latest - INTERVAL 7 DAY"""
