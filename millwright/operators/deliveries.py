"""The complete machine feature table, kept current from deliveries of new rows.

Every delivered row belongs to a batch. A refresh reads only rows of batches that
are not finished, adds them up per machine and stores these sums; the table is
their merge, so means are over all delivered rows and earlier rows are never read
again. Vendor C delivers the same record repeatedly, also in different batches,
and it counts once: the store remembers a digest of every inspection it has
counted and skips rows that it knows.

The store only adds files. Each refresh writes under its own run id and then
records the batches it finished. Rows of a run that stopped before that are
ignored, and a batch that comes again is skipped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.operators import normalize as N
from millwright.operators.features import attach_features
from millwright.session import files_at, scratch_path

# How each feature follows from the normalized rows of its source: an aggregate of a column.
FEATURES = {
    "sensor_events": {
        "avg_temperature_c": ("avg", "temperature_c"),
        "max_temperature_c": ("max", "temperature_c"),
        "avg_vibration_mm_s": ("avg", "vibration_value"),
        "max_vibration_mm_s": ("max", "vibration_value"),
        "avg_sensor_confidence": ("avg", "confidence_pct"),
        "vendor_a_event_count": ("count", "event_id"),
    },
    "alert_readings": {
        "vendor_b_avg_temperature_c": ("avg", "temperature_c"),
        "vendor_b_max_temperature_c": ("max", "temperature_c"),
        "avg_power_kw": ("avg", "power_kw"),
        "avg_vendor_b_confidence": ("avg", "confidence_pct"),
        "vendor_b_alert_count": ("count", "readingId"),
    },
    "inspections": {
        "avg_days_since_service": ("avg", "days_since_last_service"),
        "max_days_since_service": ("max", "days_since_last_service"),
        "avg_manual_confidence": ("avg", "confidence_score"),
        "vendor_c_record_count": ("count", "record_id"),
    },
    "work_orders": {
        "maintenance_count": ("count", "work_order_id"),
        "total_downtime_minutes": ("sum", "downtime_minutes"),
        "avg_downtime_minutes": ("avg", "downtime_minutes"),
    },
}
NORMALIZE = {"sensor_events": N.normalize_sensor_events, "alert_readings": N.normalize_alert_readings, "inspections": N.normalize_inspections}

# What must be stored of a column for each aggregate.
PARTS = {"avg": ["sum", "count"], "sum": ["sum"], "max": ["max"], "count": ["count"]}
TYPES = {"sum": "double", "max": "double", "count": "long"}


def stored_parts(source: str) -> list[tuple[str, str]]:
    """The (part, column) pairs that a source's features need."""
    return sorted({(part, column) for kind, column in FEATURES[source].values() for part in PARTS[kind]})


def partial_sums(source: str, rows: DataFrame) -> DataFrame:
    """Sums, counts and maxima of raw rows per machine."""
    normalized = NORMALIZE[source](rows, None) if source in NORMALIZE else rows
    parts = [getattr(F, part)(column).cast(TYPES[part]).alias(f"{part}_{column}") for part, column in stored_parts(source)]
    return normalized.where("machine_id IS NOT NULL").groupBy("machine_id").agg(*parts)


def merged_features(source: str, partials: DataFrame) -> DataFrame:
    """The source's features of each machine with rows in it."""
    merge = {"sum": F.sum, "count": F.sum, "max": F.max}
    total = partials.groupBy("machine_id").agg(*[merge[part](f"{part}_{column}").alias(f"{part}_{column}") for part, column in stored_parts(source)])

    def feature(kind: str, column: str) -> Column:
        if kind == "avg":
            return F.try_divide(f"sum_{column}", f"count_{column}")
        return F.coalesce(f"{kind}_{column}", F.lit(0.0)) if kind == "sum" else F.col(f"{kind}_{column}")

    return total.select("machine_id", *[feature(kind, column).alias(name) for name, (kind, column) in FEATURES[source].items()])


class DeliveryStore:
    """Partial sums by source, digests of counted inspections and finished batches, in one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _read(self, name: str, schema: str) -> DataFrame:
        path = f"{self.root}/{name}"
        return self.spark.read.schema(schema).parquet(path) if files_at(self.spark, path) else self.spark.createDataFrame([], schema)

    def finished(self) -> DataFrame:
        """``run`` and ``batch`` of everything that was completed."""
        return self._read("finished", "run string, batch string")

    def _completed(self, name: str, schema: str) -> DataFrame:
        return self._read(name, f"{schema}, run string").join(self.finished().select("run"), "run", "left_semi").drop("run")

    def partials(self, source: str) -> DataFrame:
        parts = [f"{part}_{column} {TYPES[part]}" for part, column in stored_parts(source)]
        return self._completed(source, ", ".join(["machine_id string", *parts]))

    def counted_inspections(self) -> DataFrame:
        return self._completed("counted", "digest binary")

    def features(self, register: DataFrame) -> DataFrame:
        """One row per register row with every feature over all rows delivered so far."""
        sources = [merged_features(source, self.partials(source)) for source in FEATURES]
        names = [name for source in FEATURES.values() for name in source]
        return attach_features(register, *sources).select(*register.columns, *names)


def row_digest(rows: DataFrame) -> Column:
    """The same for rows that are equal in every column, nulls included."""
    cells = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in (rows[name].cast("string") for name in rows.columns)]
    return F.unhex(F.sha2(F.concat(*cells), 256))


def refresh(store: DeliveryStore, feeds: dict[str, DataFrame]) -> int:
    """Add the rows of all unfinished batches and finish these; return their number.

    ``feeds`` holds raw rows of the four sources, each with its ``batch`` (a
    text). All rows of a batch must be there when it is first seen.
    """
    run, done = uuid.uuid4().hex, store.finished().select("batch")
    due = {source: rows.join(done, "batch", "left_anti") for source, rows in feeds.items()}
    batches = None
    for rows in due.values():
        named = rows.select("batch").distinct()
        batches = named if batches is None else batches.unionByName(named)
    batches = [row["batch"] for row in batches.distinct().collect()]
    if not batches:
        return 0
    inspections = due["inspections"].drop("batch")
    inspections = inspections.withColumn("digest", row_digest(inspections)).dropDuplicates(["digest"])
    new = scratch_path(store.spark, "new-inspections")
    inspections.join(store.counted_inspections(), "digest", "left_anti").write.parquet(new)
    fresh = store.spark.read.parquet(new)
    fresh.select("digest").write.parquet(f"{store.root}/counted/run={run}")
    due["inspections"] = fresh.drop("digest")
    for source, rows in due.items():
        partial_sums(source, rows).write.parquet(f"{store.root}/{source}/run={run}")
    store.spark.createDataFrame([(run, batch) for batch in batches], "run string, batch string").coalesce(1).write.mode("append").parquet(f"{store.root}/finished")
    return len(batches)
