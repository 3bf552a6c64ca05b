"""Incremental refresh of the machine feature table, one arrival day at a time.

Every feed row belongs to the batch of its UTC arrival day (vendor A
``ingestion_time``, vendor B ``receivedAtEpochMs``). Inspections and work
orders carry no arrival time and form the first batch, rows with a null arrival
the last.

The store keeps mergeable partial aggregates per machine and batch: sums,
non-null counts, maxima and row counts. Feeds only gain rows, so of several
versions of a machine's batch the one over the most rows is current. A refresh
first counts the rows delivered for each batch, whatever its day, since one feed
may lag behind another. Only batches that gained rows are computed and appended.
A machine's features are the merge of its batches, so the table equals a full
rebuild over the rows delivered so far.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from millwright.functions.columns import epoch_ms_to_timestamp, parse_utc_timestamp, utc_day
from millwright.operators import normalize as N
from millwright.session import files_at

# Batches of the rows that have no arrival day.
FIRST_BATCH, LAST_BATCH = dt.date(1970, 1, 1), dt.date(9999, 12, 31)

SUMS = [
    "temp_sum", "temp_n", "vib_sum", "vib_n", "conf_sum", "conf_n", "a_events", "a_rows", "b_readings", "b_rows",
    "c_records", "c_rows", "wo_count", "downtime_sum", "wo_rows",
]
MAXES = ["temp_max", "vib_max"]
FEATURES = [
    "avg_temperature_c", "max_temperature_c", "avg_vibration_mm_s", "max_vibration_mm_s", "avg_sensor_confidence",
    "vendor_a_event_count", "vendor_b_alert_count", "vendor_c_record_count", "maintenance_count",
    "total_downtime_minutes",
]


STATE_SCHEMA = ", ".join(["machine_id string", "batch date", *(f"{name} double" for name in [*SUMS, *MAXES]), "run string"])
ROWS = "a_rows + b_rows + c_rows + wo_rows"
# Rows that one task adds up, so that its memory stays the same however many there are.
TASK_ROWS = 250_000


def by_batch(rows: DataFrame, count: int) -> DataFrame:
    """``rows``, ``count`` of them, with those of a machine's batch in one partition of bounded size."""
    return rows.repartition(max(1, math.ceil(count / TASK_ROWS)), "machine_id", "batch")


def last_arrival(sensor_events: DataFrame, alert_readings: DataFrame, until: dt.date | None = None) -> dt.date | None:
    """The last arrival day in the two timed feeds, at most ``until``."""
    days = sensor_events.select(utc_day(parse_utc_timestamp("ingestion_time")).alias("d")).unionByName(
        alert_readings.select(utc_day(epoch_ms_to_timestamp("receivedAtEpochMs")).alias("d"))
    )
    return days.where(F.col("d") <= F.lit(until or LAST_BATCH)).agg(F.max("d")).first()[0]


def grown_batches(sensor_events: DataFrame, alert_readings: DataFrame, states: DataFrame) -> DataFrame:
    """Each ``batch`` for which the timed feeds hold more rows of some machine than ``states``, and its ``rows``; reads only ids and arrival times."""
    a = sensor_events.select("machine_id", utc_day(parse_utc_timestamp("ingestion_time")).alias("day"))
    b = alert_readings.select(F.col("assetCode").alias("machine_id"), utc_day(epoch_ms_to_timestamp("receivedAtEpochMs")).alias("day"))
    rows = a.unionByName(b).where("machine_id IS NOT NULL").select("machine_id", F.coalesce("day", F.lit(LAST_BATCH)).alias("batch"))
    counts = rows.groupBy("machine_id", "batch").agg(F.count(F.lit(1)).alias("delivered"))
    known = states.select("machine_id", "batch", (F.col("a_rows") + F.col("b_rows")).alias("known"))
    grown = F.bool_or(F.col("delivered") > F.coalesce("known", F.lit(0))).alias("grown")
    batches = counts.join(known, ["machine_id", "batch"], "left").groupBy("batch").agg(F.sum("delivered").alias("rows"), grown)
    return batches.where("grown").select("batch", "rows")


def _source(df: DataFrame, values: dict[str, object]) -> DataFrame:
    cols = [F.col("machine_id"), F.col("batch")]
    for name in SUMS:
        cols.append(F.coalesce(values.get(name, F.lit(0)), F.lit(0)).cast("double").alias(name))
    for name in MAXES:
        cols.append(values.get(name, F.lit(None)).cast("double").alias(name))
    return df.select(*cols)


def batch_partials(
    sensor_events: DataFrame, alert_readings: DataFrame, inspections: DataFrame, work_orders: DataFrame, due: dict[dt.date, int]
) -> DataFrame:
    """Partial aggregates per (machine, batch) of the raw rows of the batches in ``due``, which has the number of timed rows of each.

    Timed rows are added up once, by day. Inspections and work orders are all in
    one batch, so they are added up per machine before they join them.
    """

    def has(name: str) -> Column:
        return F.col(name).isNotNull().cast("int")

    a = N.normalize_sensor_events(sensor_events, None).withColumn("batch", F.coalesce(utc_day("ingestion_ts"), F.lit(LAST_BATCH)))
    b = alert_readings.select(
        F.col("assetCode").alias("machine_id"),
        "readingId",
        F.coalesce(utc_day(epoch_ms_to_timestamp("receivedAtEpochMs")), F.lit(LAST_BATCH)).alias("batch"),
    )
    c = N.normalize_inspections(inspections, None).withColumn("batch", F.lit(FIRST_BATCH))
    pc = c.groupBy("machine_id", "batch").agg(F.count("record_id").alias("c_records"), F.count(F.lit(1)).alias("c_rows"))
    w = work_orders.withColumn("batch", F.lit(FIRST_BATCH))
    pw = w.groupBy("machine_id", "batch").agg(
        F.count("work_order_id").alias("wo_count"), F.sum("downtime_minutes").alias("downtime_sum"),
        F.count(F.lit(1)).alias("wo_rows"),
    )
    readings = {
        "temp_sum": F.col("temperature_c"), "temp_n": has("temperature_c"), "temp_max": F.col("temperature_c"),
        "vib_sum": F.col("vibration_value"), "vib_n": has("vibration_value"), "vib_max": F.col("vibration_value"),
        "conf_sum": F.col("confidence_pct"), "conf_n": has("confidence_pct"),
        "a_events": has("event_id"), "a_rows": F.lit(1),
    }
    parts = [
        _source(a, readings),
        _source(b, {"b_readings": has("readingId"), "b_rows": F.lit(1)}),
        _source(pc, {"c_records": F.col("c_records"), "c_rows": F.col("c_rows")}),
        _source(pw, {c: F.col(c) for c in ("wo_count", "downtime_sum", "wo_rows")}),
    ]
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    rows = stacked.where(F.col("machine_id").isNotNull() & F.col("batch").isin(list(due)))
    return by_batch(rows, sum(due.values())).groupBy("machine_id", "batch").agg(
        *[F.sum(c).alias(c) for c in SUMS], *[F.max(c).alias(c) for c in MAXES]
    )


def features_of_state() -> dict[str, object]:
    """Feature columns derived from a merged state row."""

    def mean(total, n):
        return F.when(F.col(n) > 0, F.col(total) / F.col(n))

    def when_present(rows, value):
        return F.when(F.col(rows) > 0, F.col(value))

    return {
        "avg_temperature_c": mean("temp_sum", "temp_n"),
        "max_temperature_c": F.col("temp_max"),
        "avg_vibration_mm_s": mean("vib_sum", "vib_n"),
        "max_vibration_mm_s": F.col("vib_max"),
        "avg_sensor_confidence": mean("conf_sum", "conf_n"),
        "vendor_a_event_count": when_present("a_rows", "a_events").cast("long"),
        "vendor_b_alert_count": when_present("b_rows", "b_readings").cast("long"),
        "vendor_c_record_count": when_present("c_rows", "c_records").cast("long"),
        "maintenance_count": when_present("wo_rows", "wo_count").cast("long"),
        "total_downtime_minutes": when_present("wo_rows", "downtime_sum"),
    }


def current_states(changelog: DataFrame) -> DataFrame:
    """The current version of each machine's batches."""
    values = [*SUMS, *MAXES]
    newest = F.max_by(F.struct(*values), F.expr(ROWS)).alias("s")
    return by_batch(changelog, changelog.count()).groupBy("machine_id", "batch").agg(newest).select("machine_id", "batch", "s.*")


def feature_table(register: DataFrame, changelog: DataFrame, until: dt.date | None = None) -> DataFrame:
    """The feature table after batch ``until`` (all batches when None)."""
    states = current_states(changelog.where(F.col("batch") <= F.lit(until or LAST_BATCH)))
    merged = states.groupBy("machine_id").agg(*[F.sum(c).alias(c) for c in SUMS], *[F.max(c).alias(c) for c in MAXES])
    features = merged.withColumns(features_of_state()).select("machine_id", *FEATURES)
    return register.select("machine_id").join(features, "machine_id", "left")


class FeatureStore:
    """A changelog of machine batches and a progress marker in one folder.

    Writes are append-only: each refresh adds its states under its own run id
    and then a progress row naming the run and the last day it finished.
    Readers only see runs that recorded progress, so a run that stopped half
    way leaves rows that are ignored, and nothing is ever deleted.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.changelog_path = f"{root.rstrip('/')}/changelog"
        self.progress_path = f"{root.rstrip('/')}/progress"

    def _progress(self) -> DataFrame:
        schema = "run string, last_batch date"
        if not files_at(self.spark, self.progress_path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.progress_path)

    def last_batch(self) -> dt.date | None:
        return self._progress().agg(F.max("last_batch")).first()[0]

    def changelog(self) -> DataFrame:
        """The states of all finished runs."""
        if not files_at(self.spark, self.changelog_path):
            return self.spark.createDataFrame([], STATE_SCHEMA).drop("run")
        states = self.spark.read.schema(STATE_SCHEMA).parquet(self.changelog_path)
        return states.join(self._progress().select("run"), "run", "left_semi").drop("run")

    def append(self, states: DataFrame, last_batch: dt.date | None) -> None:
        """Add states, then record the run's progress, unless there was nothing to add."""
        run, written = uuid.uuid4().hex, Observation()
        states.observe(written, F.count(F.lit(1)).alias("rows")).write.parquet(f"{self.changelog_path}/run={run}")
        if written.get["rows"]:
            progress = self.spark.createDataFrame([(run, last_batch)], "run string, last_batch date")
            progress.coalesce(1).write.mode("append").parquet(self.progress_path)


def refresh(
    store: FeatureStore,
    sensor_events: DataFrame,
    alert_readings: DataFrame,
    inspections: DataFrame,
    work_orders: DataFrame,
    until: dt.date | None = None,
) -> dt.date | None:
    """Merge in what was delivered since the last refresh for days up to ``until``; return the last day done."""
    done = store.last_batch()
    last = last_arrival(sensor_events, alert_readings, until)
    states = current_states(store.changelog())
    grown = grown_batches(sensor_events, alert_readings, states).where(F.col("batch") <= F.lit(until or LAST_BATCH))
    # Inspections and work orders are all in the first batch.
    due = {FIRST_BATCH: 0} | {row["batch"]: row["rows"] for row in grown.collect()}
    partials = batch_partials(sensor_events, alert_readings, inspections, work_orders, due)
    known = states.select("machine_id", "batch", F.expr(ROWS).alias("known_rows"))
    gained = partials.join(known, ["machine_id", "batch"], "left").where(F.expr(ROWS) > F.coalesce("known_rows", F.lit(0)))
    store.append(gained.drop("known_rows"), last)
    return max(filter(None, (done, last)), default=None)
