"""Data-quality checks that report problems and reject nothing.

Every check is an aggregate with map-side combining (counts per column, per
distinct row, per key), so no check gathers a table, a key or a row group in
one task. Results are long tables ``(dataset, check_name, subject, value)``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.columns import epoch_ms_to_timestamp, parse_number, parse_utc_timestamp
from millwright.operators.normalize import known_machine_ids

CHECK_COLUMNS = ["dataset", "check_name", "subject", "value"]


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def shape_and_nulls(df: DataFrame, dataset: str, keep_zero_nulls: bool = False) -> DataFrame:
    """Rows, columns and per-column null counts in one pass over ``df``."""
    cols = df.columns
    counted = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"__null_{i}") for i, c in enumerate(cols)],
    )
    rows = counted.select(
        F.lit(dataset).alias("dataset"),
        F.lit("rows").alias("check_name"),
        F.lit(None).cast("string").alias("subject"),
        F.col("__rows").cast("long").alias("value"),
    )
    columns = counted.select(
        F.lit(dataset).alias("dataset"),
        F.lit("columns").alias("check_name"),
        F.lit(None).cast("string").alias("subject"),
        F.lit(len(cols)).cast("long").alias("value"),
    )
    nulls = counted.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("subject"), F.col(f"__null_{i}").alias("value")) for i, c in enumerate(cols)])
        ).alias("n")
    ).select(
        F.lit(dataset).alias("dataset"),
        F.lit("null_count").alias("check_name"),
        F.col("n.subject").alias("subject"),
        F.col("n.value").cast("long").alias("value"),
    )
    if not keep_zero_nulls:
        nulls = nulls.where(F.col("value") > 0)
    return union_all([rows, columns, nulls])


def duplicate_rows(df: DataFrame, dataset: str) -> DataFrame:
    """Copies beyond the first of rows equal in every column (nulls equal)."""
    per_row = df.groupBy(*df.columns).count()
    return per_row.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("value")).select(
        F.lit(dataset).alias("dataset"),
        F.lit("duplicate_rows").alias("check_name"),
        F.lit(None).cast("string").alias("subject"),
        "value",
    )


def invalid_machine_ids(df: DataFrame, key: str, register: DataFrame, dataset: str) -> DataFrame:
    """Each non-null key that is not exactly a register id, with its row count."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).count()
    ids = known_machine_ids(register).withColumnRenamed("machine_id", key)
    unknown = counts.join(ids, on=key, how="left_anti")
    return unknown.select(
        F.lit(dataset).alias("dataset"),
        F.lit("invalid_machine_id").alias("check_name"),
        F.col(key).alias("subject"),
        F.col("count").cast("long").alias("value"),
    )


def table_checks(df: DataFrame, dataset: str, key: str | None, register: DataFrame) -> DataFrame:
    """All checks of one table from a single grouping of its distinct rows.

    Rows equal in every column (nulls equal) are grouped once, with their
    copy counts; row counts, null counts and duplicate copies are sums over
    those groups, so every column is shuffled once. Unknown keys come from a
    key-only aggregate.
    """
    cols = df.columns
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    n = F.col("__copies")
    totals = groups.agg(
        F.sum(n).alias("__rows"),
        F.sum(n - 1).alias("__dups"),
        *[F.sum(F.when(F.col(c).isNull(), n).otherwise(0)).alias(f"__null_{i}") for i, c in enumerate(cols)],
    )

    def check(name, subject, value):
        return F.struct(
            F.lit(name).alias("check_name"), subject.cast("string").alias("subject"),
            F.coalesce(value, F.lit(0)).cast("long").alias("value"),
        )

    none = F.lit(None).cast("string")
    checks = [
        check("rows", none, F.col("__rows")),
        check("columns", none, F.lit(len(cols))),
        check("duplicate_rows", none, F.col("__dups")),
        *[check("null_count", F.lit(c), F.col(f"__null_{i}")) for i, c in enumerate(cols)],
    ]
    summary = totals.select(F.explode(F.array(*checks)).alias("c")).select(
        F.lit(dataset).alias("dataset"), "c.check_name", "c.subject", "c.value"
    )
    summary = summary.where((F.col("check_name") != "null_count") | (F.col("value") > 0))
    if key is None:
        return summary
    # Unknown keys from a key-only aggregate, combined map-side: cheaper than
    # a second pass over the grouped rows, which carry every column.
    return summary.unionByName(invalid_machine_ids(df, key, register, dataset))


def validation_report(tables: dict[str, DataFrame], keys: dict[str, str], register: DataFrame) -> DataFrame:
    """Shape, nulls and duplicates for every table; unknown ids for keyed ones."""
    return union_all([table_checks(df, name, keys.get(name), register) for name, df in tables.items()])


def count_rows(df: DataFrame, vendor: str, column: str) -> DataFrame:
    return df.select(
        F.lit(vendor).alias("vendor"),
        F.lit(1 if column == "raw_rows" else 0).alias("raw_rows"),
        F.lit(1 if column == "normalized_rows" else 0).alias("normalized_rows"),
    )


def normalization_summary(pairs: list[tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """Raw and normalized row counts per vendor, from (vendor, raw, normalized)."""
    frames = []
    for vendor, raw, normalized in pairs:
        frames.append(count_rows(raw, vendor, "raw_rows"))
        frames.append(count_rows(normalized, vendor, "normalized_rows"))
    return (
        union_all(frames)
        .groupBy("vendor")
        .agg(F.sum("raw_rows").cast("long").alias("raw_rows"), F.sum("normalized_rows").cast("long").alias("normalized_rows"))
    )


# What makes a raw row bad, per feed: its id, machine key, time and measures.
FEED_RULES = {
    "sensor_events": dict(
        record_id="event_id", key="machine_id", time=("event_time", "iso"), numbers=["temperature_c", "vibration_mm_s"]
    ),
    "alert_readings": dict(
        record_id="readingId",
        key="assetCode",
        time=("timestampMs", "epoch_ms"),
        numbers=["temperature_f", "vibration_g", "power_kw"],
    ),
    "inspections": dict(
        record_id="record_id", key="machine_ref", time=("recorded_at", "iso"), numbers=["days_since_last_service"]
    ),
    "work_orders": dict(record_id="work_order_id", key="machine_id", time=("opened_at", "iso"), numbers=[]),
}


def flag_bad_rows(df: DataFrame, dataset: str, register: DataFrame) -> DataFrame:
    """Add ``reasons`` (array of failed checks) to every raw row of a feed."""
    rule = FEED_RULES[dataset]
    key = rule["key"]
    ids = known_machine_ids(register).distinct().select(F.col("machine_id").alias("__known_id"))
    joined = df.join(ids, df[key] == ids["__known_id"], "left")
    time_col, kind = rule["time"]
    parsed = parse_utc_timestamp(time_col) if kind == "iso" else epoch_ms_to_timestamp(time_col)
    bad_number = F.lit(False)
    for c in rule["numbers"]:
        bad_number = bad_number | (F.col(c).isNotNull() & parse_number(c).isNull())
    reasons = F.array_compact(
        F.array(
            F.when(F.col("__known_id").isNull(), F.lit("unknown_machine")),
            F.when(parsed.isNull(), F.lit("bad_time")),
            F.when(bad_number, F.lit("bad_number")),
        )
    )
    return joined.withColumn("reasons", reasons).drop("__known_id")


def quarantine_rows(flagged: DataFrame, dataset: str) -> DataFrame:
    record_id = FEED_RULES[dataset]["record_id"]
    return flagged.select(
        F.lit(dataset).alias("dataset"),
        F.col(record_id).alias("record_id"),
        F.explode("reasons").alias("reason"),
    )


def clean_rows(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.size("reasons") == 0).drop("reasons")


DASHLESS_ID = r"^MCH(\d{2})(\d{6})$"


def repair_candidates(df: DataFrame, key: str, register: DataFrame, dataset: str) -> DataFrame:
    """Unknown keys and the register id they match once trimmed, upper-cased
    and, failing that, given back their dashes."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).count()
    ids = known_machine_ids(register)
    unknown = counts.join(ids.withColumnRenamed("machine_id", key), on=key, how="left_anti")
    cleaned = F.upper(F.regexp_replace(key, r"^\s+|\s+$", ""))
    dashed = F.regexp_replace(cleaned, DASHLESS_ID, "MCH-$1-$2")
    distinct_ids = ids.distinct()
    step = unknown.withColumns({"__c1": cleaned, "__c2": dashed})
    step = step.join(distinct_ids.select(F.col("machine_id").alias("__m1")), F.col("__c1") == F.col("__m1"), "left")
    step = step.join(distinct_ids.select(F.col("machine_id").alias("__m2")), F.col("__c2") == F.col("__m2"), "left")
    return step.select(
        F.lit(dataset).alias("dataset"),
        F.col(key).alias("raw_key"),
        F.coalesce("__m1", "__m2").alias("candidate"),
        F.col("count").cast("long").alias("rows"),
    )


def conflicting_ids(df: DataFrame, id_col: str, dataset: str) -> DataFrame:
    """Ids carried by at least two distinct rows, with copies and versions."""
    versions = df.groupBy(*df.columns).count()
    per_id = versions.groupBy(id_col).agg(
        F.sum("count").cast("long").alias("copies"), F.count(F.lit(1)).cast("long").alias("versions")
    )
    return per_id.where(F.col("versions") >= 2).select(
        F.lit(dataset).alias("dataset"), F.col(id_col).alias("record_id"), "copies", "versions"
    )


def alert_type_coverage(feed_types: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Feed type codes against the vendor dictionary.

    ``feed_types`` has (vendor, raw_type) per raw row. The dictionary has a
    fixed handful of rows, so it is broadcast.
    """
    counts = feed_types.where(F.col("raw_type").isNotNull()).groupBy("vendor", "raw_type").count()
    entries = F.broadcast(dictionary.select("vendor", "raw_type").distinct().withColumn("__in_dict", F.lit(True)))
    lowered = F.broadcast(
        dictionary.select(F.col("vendor").alias("__vendor"), F.lower("raw_type").alias("__lower"))
        .distinct()
        .withColumn("__case", F.lit(True))
    )
    both = counts.join(entries, ["vendor", "raw_type"], "full_outer")
    both = both.join(
        lowered, (F.col("vendor") == F.col("__vendor")) & (F.lower(F.col("raw_type")) == F.col("__lower")), "left"
    )
    return both.select(
        "vendor",
        "raw_type",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.col("__in_dict"), F.lit(False)).alias("in_dictionary"),
        F.coalesce(F.col("__case"), F.lit(False)).alias("case_match"),
    )
