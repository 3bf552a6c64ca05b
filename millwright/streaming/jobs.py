"""Structured Streaming jobs over feeds that land as files.

Each job reads a landing folder of Parquet files with the feed's declared
schema, keeps its running state (aggregates, seen ids) in a checkpoint, and
writes through ``foreachBatch`` sinks that are idempotent per batch id: of a
batch replayed after a failure or restart only the last finished copy is
read, so no row is counted twice or lost. The register is a static table
joined to the stream.

``run_available`` drains whatever has landed (``availableNow``) and returns;
calling it again after more files land resumes from the checkpoint. The same
queries run continuously with a processing-time trigger.
"""

from __future__ import annotations

import math
import threading
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millwright.operators import features as FE
from millwright.operators import normalize as N
from millwright.operators import scoring as SC
from millwright.session import files_at
from millwright.sources.schemas import SCHEMAS


def read_feed_stream(spark: SparkSession, landing: str, name: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of a feed's landed Parquet files, oldest first."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .parquet(landing)
    )


def run_available(query_builder, checkpoint: str, name: str) -> None:
    """Start a stream with an availableNow trigger and wait until it has drained."""
    writer = query_builder().option("checkpointLocation", checkpoint).queryName(name)
    query: StreamingQuery = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_batch(df: DataFrame, table: str, batch: int, partition_by: tuple[str, ...] = ()) -> None:
    """Add one batch to a table, in a folder of its own.

    A batch that is replayed after a failure writes another folder and readers
    take the last one finished, so nothing is removed and no row counts twice.
    """
    df.write.partitionBy(*partition_by).parquet(f"{table}/batch={batch}/try={uuid.uuid4().hex}")


def _finished(spark: SparkSession, table: str) -> dict[int, str]:
    """The valid folder of each batch."""
    marks = sorted(files_at(spark, f"{table}/batch=*/try=*/_SUCCESS"), key=lambda f: f.getModificationTime())
    folders = [mark.getPath().getParent() for mark in marks]
    return {int(folder.getParent().getName().removeprefix("batch=")): str(folder) for folder in folders}


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All batches of a table (empty if none landed); ``schema`` may name ``batch``."""
    folders = _finished(spark, table)
    if not folders:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).option("basePath", table).parquet(*folders.values())
    return rows.select(*[c.split(" ")[0] for c in schema.split(", ")])


def read_latest(spark: SparkSession, table: str) -> DataFrame | None:
    """The last batch of a table that every batch writes as a whole."""
    folders = _finished(spark, table)
    return spark.read.parquet(folders[max(folders)]) if folders else None


def sensor_features_stream(spark: SparkSession, landing: str, register: DataFrame, files_per_batch: int = 1) -> DataFrame:
    """Running vendor A features per machine over the sensor event stream."""
    events = read_feed_stream(spark, landing, "sensor_events", files_per_batch)
    return FE.sensor_features(N.normalize_sensor_events(events, register))


def run_sensor_features(
    spark: SparkSession, landing: str, register: DataFrame, out: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Drain the landed sensor files into the feature table (complete mode)."""
    table = f"{out}/features"

    def build():
        agg = sensor_features_stream(spark, landing, register, files_per_batch)
        return agg.writeStream.outputMode("complete").foreachBatch(lambda batch, batch_id: write_batch(batch, table, batch_id))

    run_available(build, f"{checkpoint}/sensor_features", "sensor_features")
    return read_latest(spark, table)


def run_alert_ingest(
    spark: SparkSession, landing: str, register: DataFrame, out: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Append vendor B readings to the normalized table exactly once per readingId.

    Repeated deliveries are dropped by the stream's own deduplication state;
    readings of unknown or null machines go to ``rejects``.
    """
    normalized_path, rejects_path = f"{out}/normalized", f"{out}/rejects"
    ids = N.known_machine_ids(register).distinct().select(F.col("machine_id").alias("__known"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        flagged = batch.join(ids, batch["assetCode"] == ids["__known"], "left")
        known = flagged.where(F.col("__known").isNotNull()).drop("__known")
        write_batch(N.normalize_alert_readings(known, register), normalized_path, batch_id)
        write_batch(flagged.where(F.col("__known").isNull()).select("readingId", "assetCode"), rejects_path, batch_id)

    def build():
        stream = read_feed_stream(spark, landing, "alert_readings", files_per_batch).dropDuplicates(["readingId"])
        return stream.writeStream.outputMode("append").foreachBatch(sink)

    run_available(build, f"{checkpoint}/alert_ingest", "alert_ingest")
    return read_batches(spark, normalized_path, SCHEMA_OF_NORMALIZED_ALERTS)


SCHEMA_OF_NORMALIZED_ALERTS = (
    "readingId string, machine_id string, vendor string, event_timestamp timestamp, temperature_c double, "
    "vibration_value double, vibration_unit string, power_kw double, confidence_pct double, alertCode string, "
    "level int"
)


FEEDS = ("sensor_events", "alert_readings", "inspections", "work_orders")


def _feed_aggregate(spark: SparkSession, landing: str, name: str, register: DataFrame, files_per_batch: int) -> DataFrame:
    stream = read_feed_stream(spark, landing, name, files_per_batch)
    if name == "sensor_events":
        return FE.sensor_features(N.normalize_sensor_events(stream, register))
    if name == "alert_readings":
        return FE.alert_features(N.normalize_alert_readings(stream, register))
    if name == "inspections":
        # The stream's deduplication state spans all batches, so copies that
        # arrive far apart are still counted once.
        return FE.inspection_features(N.normalize_inspections(stream, register))
    return FE.maintenance_features(stream)


def refresh_health_report(spark: SparkSession, register: DataFrame, out: str) -> DataFrame:
    """Rebuild the report table from the latest per-feed aggregate tables."""
    aggregates = []
    empty = {
        "sensor_events": FE.SENSOR_FEATURES,
        "alert_readings": FE.ALERT_FEATURES,
        "inspections": FE.INSPECTION_FEATURES,
        "work_orders": FE.MAINTENANCE_FEATURES,
    }
    for name in FEEDS:
        latest = read_latest(spark, f"{out}/aggregates/{name}")
        if latest is not None:
            aggregates.append(latest)
        else:
            cols = ", ".join(f"{c} {'long' if c.endswith('count') else 'double'}" for c in empty[name])
            aggregates.append(spark.createDataFrame([], f"machine_id string, {cols}"))
    features = FE.attach_features(register, *aggregates)
    report = SC.score_machines(features).select(*SC.REPORT_COLUMNS)
    write_batch(report, f"{out}/report", time.time_ns())
    return read_latest(spark, f"{out}/report")


# The four feed queries of a running health report share their aggregate
# tables and one report table; their batches run on threads of this process,
# so each batch's write and refresh take turns.
_REPORT_LOCK = threading.Lock()


def _health_query(spark: SparkSession, landing: str, name: str, register: DataFrame, out: str, files_per_batch: int = 1):
    table = f"{out}/aggregates/{name}"

    def sink(batch: DataFrame, batch_id: int) -> None:
        with _REPORT_LOCK:
            write_batch(batch, table, batch_id)
            refresh_health_report(spark, register, out)

    def build():
        agg = _feed_aggregate(spark, landing, name, register, files_per_batch)
        return agg.writeStream.outputMode("complete").foreachBatch(sink)

    return build


def run_health_report(
    spark: SparkSession, landings: dict[str, str], register: DataFrame, out: str, checkpoint: str,
    files_per_batch: dict[str, int] | None = None,
) -> DataFrame:
    """Drain four feed streams into running per-machine aggregates, then
    rewrite the health report. Each batch of any feed refreshes the report.

    ``files_per_batch`` is by feed; a batch takes one file of the others."""
    for name in FEEDS:
        build = _health_query(spark, landings[name], name, register, out, (files_per_batch or {}).get(name, 1))
        run_available(build, f"{checkpoint}/health_{name}", f"health_{name}")
    return refresh_health_report(spark, register, out)


def start_health_report(
    spark: SparkSession,
    landings: dict[str, str],
    register: DataFrame,
    out: str,
    checkpoint: str,
    every: str = "1 minute",
) -> list[StreamingQuery]:
    """Start the four feed streams continuously; every batch refreshes the
    report at ``{out}/report``. The caller stops the returned queries."""
    queries = []
    for name in FEEDS:
        writer = _health_query(spark, landings[name], name, register, out)()
        writer = writer.option("checkpointLocation", f"{checkpoint}/health_{name}").queryName(f"live_health_{name}")
        queries.append(writer.trigger(processingTime=every).start())
    return queries


# Rows that one task sorts or merges, so that its memory stays the same however long a stream runs.
TASK_ROWS = 250_000


def _by(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """``rows`` with those of equal ``keys`` together, in enough partitions for ``count`` rows."""
    return rows.repartition(max(1, math.ceil(count / TASK_ROWS)), *keys)


def first_deliveries(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """The batch's rows of event ids that are not in ``seen``, one per id: the copy delivered first.

    Seen ids grow with the stream, so they are merged with the batch and never broadcast.
    """
    count = batch.count() + seen.count()
    others = [c for c in batch.columns if c != "event_id"]
    first = _by(batch, count, "event_id").groupBy("event_id").agg(F.min_by(F.struct(*others), "ingestion_ts").alias("r"))
    return first.select("event_id", "r.*").hint("merge").join(_by(seen, count, "event_id"), "event_id", "left_anti")


def run_hourly_windows(
    spark: SparkSession, landing: str, register: DataFrame, out: str, checkpoint: str, lateness_hours: float = 2.0,
    files_per_batch: int = 1,
) -> DataFrame:
    """Hourly vendor A windows per machine, accepting rows that arrive by the
    window's end plus ``lateness_hours`` and diverting later ones.

    Re-delivered event ids are dropped: within a batch the copy delivered
    first wins, and ids already seen in earlier batches (recorded per batch)
    are skipped. Acceptance depends only on a row's own event and arrival
    times, so it is decided per batch. Accepted rows add partial aggregates
    per (machine, window), stored by the day the window closes; late rows go
    to ``late``. A window closes once the arrival clock (the latest arrival
    time seen) passes its end plus the allowed lateness, and is then appended
    to ``windows``. Should a row that arrived in time land in a later file
    than that, its window is appended again: the row of the highest ``batch``
    is current. Returns the windows over all rows that have landed.
    """
    lateness = int(lateness_hours * 3_600_000_000)
    partials_path, late_path = f"{out}/partials", f"{out}/late"
    clock_path = f"{out}/clock"

    seen_path = f"{out}/seen"

    def new_events(batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch's rows of event ids not seen in earlier batches. Ids are
        recorded per batch, so a replayed batch sees the same earlier ids."""
        earlier = read_batches(spark, seen_path, "event_id string, batch long").where(F.col("batch") < batch_id)
        first = first_deliveries(batch, earlier.select("event_id")).persist()
        write_batch(first.select("event_id"), seen_path, batch_id)
        return first

    def sink(batch: DataFrame, batch_id: int) -> None:
        fresh = new_events(batch, batch_id)
        rows = fresh.withColumns(
            {
                "window_start": F.date_trunc("hour", "event_timestamp"),
                "__close": F.timestamp_micros(
                    F.unix_micros(F.date_trunc("hour", "event_timestamp")) + F.lit(3_600_000_000 + lateness)
                ),
            }
        )
        accepted = F.col("event_timestamp").isNotNull() & (F.col("ingestion_ts") <= F.col("__close"))
        rows = rows.persist()
        late = rows.where(~F.coalesce(accepted, F.lit(False))).select("event_id", "machine_id", "event_timestamp", "ingestion_ts")
        write_batch(late, late_path, batch_id)
        partials = rows.where(accepted).groupBy("machine_id", "window_start", "__close").agg(
            F.count(F.lit(1)).alias("readings"),
            F.sum("temperature_c").alias("temp_sum"),
            F.count("temperature_c").alias("temp_n"),
            F.max("temperature_c").alias("max_temperature_c"),
            F.sum("vibration_value").alias("vib_sum"),
            F.count("vibration_value").alias("vib_n"),
        )
        write_batch(partials.withColumn("close_day", F.to_date("__close")), partials_path, batch_id, ("close_day",))
        write_batch(rows.agg(F.max("ingestion_ts").alias("clock")), clock_path, batch_id)
        rows.unpersist()
        fresh.unpersist()
        _close_windows(spark, out, batch_id)

    def build():
        events = read_feed_stream(spark, landing, "sensor_events", files_per_batch)
        normalized = N.normalize_sensor_events(events, register)
        return normalized.writeStream.outputMode("append").foreachBatch(sink)

    run_available(build, f"{checkpoint}/hourly_windows", "hourly_windows")
    return _merge_partials(read_partials(spark, out)).drop("__close", "__last")


PARTIALS = (
    "machine_id string, window_start timestamp, __close timestamp, readings long, temp_sum double, temp_n long, "
    "max_temperature_c double, vib_sum double, vib_n long, batch long, close_day date"
)


def read_partials(spark: SparkSession, out: str) -> DataFrame:
    """Partial aggregates of all batches (empty if none landed)."""
    return read_batches(spark, f"{out}/partials", PARTIALS)


def _merge_partials(partials: DataFrame) -> DataFrame:
    """One row per machine and window, with its closing time and the last batch that added to it."""
    rows = _by(partials, partials.count(), "machine_id", "window_start")
    return rows.groupBy("machine_id", "window_start", "__close").agg(
        F.sum("readings").alias("readings"),
        F.try_divide(F.sum("temp_sum"), F.sum("temp_n")).alias("avg_temperature_c"),
        F.max("max_temperature_c").alias("max_temperature_c"),
        F.try_divide(F.sum("vib_sum"), F.sum("vib_n")).alias("avg_vibration_mm_s"),
        F.max("batch").alias("__last"),
    )


def _close_windows(spark: SparkSession, out: str, batch_id: int) -> None:
    """Append the windows that closed with this batch, and closed ones that it added to."""
    clocks = read_batches(spark, f"{out}/clock", "clock timestamp, batch long").where(F.col("batch") <= batch_id)
    now, before = clocks.agg(F.max("clock"), F.max(F.when(F.col("batch") < batch_id, F.col("clock")))).first()
    if now is None:
        return
    partials = read_partials(spark, out).where((F.col("batch") <= batch_id) & (F.col("close_day") <= F.lit(now.date())))
    closed = F.lit(True)
    if before is not None:
        # Partials lie by the day their window closes: only days since the last clock, or that this batch touched, are read.
        touched = partials.where(F.col("batch") == batch_id).agg(F.min("close_day")).first()[0]
        partials = partials.where(F.col("close_day") >= F.lit(min(before.date(), touched or before.date())))
        closed = (F.col("__close") > F.lit(before)) | (F.col("__last") == batch_id)
    done = _merge_partials(partials).where((F.col("__close") <= F.lit(now)) & closed)
    write_batch(done.drop("__close", "__last"), f"{out}/windows", batch_id)
