"""Data-quality jobs over the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.operators import quality as Q
from millwright.plans import sql_fragments as S
from millwright.plans.common import Feeds, output_dir, write_and_read
from millwright.sources.readers import Tables
from millwright.sources.schemas import MACHINE_KEY, RECORD_ID, SCHEMAS

VALIDATED = ["asset_register", "sensor_events", "alert_readings", "inspections", "work_orders"]
FEEDS = ["sensor_events", "alert_readings", "inspections", "work_orders"]


def validation_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Shape, missing values, duplicate rows and unknown machine ids, written as a table."""
    t = Tables(spark, data_dir)
    tables = {name: getattr(t, name) for name in VALIDATED}
    keys = {name: MACHINE_KEY[name] for name in FEEDS}
    report = Q.validation_report(tables, keys, t.asset_register)
    return write_and_read(spark, report, output_dir(spark, "validation_report", out)).select(*Q.CHECK_COLUMNS)


def normalization_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each vendor feed before and after normalization."""
    f = Feeds.open(spark, data_dir)
    t = f.tables
    return Q.normalization_summary(
        [
            ("Vendor_A", t.sensor_events, f.sensor),
            ("Vendor_B", t.alert_readings, f.alerts),
            ("Vendor_C", t.inspections, f.inspections),
        ]
    )


def quarantine_bad_rows(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Route rows that fail parsing or name an unknown machine to a quarantine.

    Writes ``quarantine`` (dataset, record_id, reason) and one clean table per
    feed under the output folder; returns the quarantine as written.
    """
    t = Tables(spark, data_dir)
    base = output_dir(spark, "quarantine_bad_rows", out)
    quarantined, cached = [], []
    for name in FEEDS:
        # Flagged once, read twice (clean rows and quarantine rows).
        flagged = Q.flag_bad_rows(getattr(t, name), name, t.asset_register).persist()
        cached.append(flagged)
        Q.clean_rows(flagged).write.parquet(f"{base}/clean/{name}")
        quarantined.append(Q.quarantine_rows(flagged, name))
    result = write_and_read(spark, Q.union_all(quarantined), f"{base}/quarantine")
    for df in cached:
        df.unpersist()
    return result.select("dataset", "record_id", "reason")


def machine_id_repair_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unknown feed keys and the register id they most likely mean."""
    t = Tables(spark, data_dir)
    return Q.union_all(
        [Q.repair_candidates(getattr(t, name), MACHINE_KEY[name], t.asset_register, name) for name in FEEDS]
    )


def conflicting_record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record ids that occur in rows that are not identical, per feed."""
    t = Tables(spark, data_dir)
    names = FEEDS + ["outcomes"]
    return Q.union_all([Q.conflicting_ids(getattr(t, n), RECORD_ID[n], n) for n in names])


def feed_type_codes(t: Tables) -> DataFrame:
    """(vendor, raw_type) for every raw feed row."""
    return Q.union_all(
        [
            t.sensor_events.select(F.lit("vendor_a").alias("vendor"), F.col("event_type").alias("raw_type")),
            t.alert_readings.select(F.lit("vendor_b").alias("vendor"), F.col("alertCode").alias("raw_type")),
            t.inspections.select(F.lit("vendor_c").alias("vendor"), F.col("record_type").alias("raw_type")),
        ]
    )


def alert_type_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which feed type codes the vendor dictionary describes, and which entries never occur."""
    t = Tables(spark, data_dir)
    return Q.alert_type_coverage(feed_type_codes(t), t.alert_types)


def _validation_sql() -> str:
    parts = []
    cols = {}
    for name in VALIDATED:
        names = [f.name for f in SCHEMAS[name].fields]
        cols[name] = names
        parts.append(f"SELECT '{name}' AS dataset, 'rows' AS check_name, NULL AS subject, count(*) AS value FROM {name}")
        parts.append(f"SELECT '{name}', 'columns', NULL, {len(names)} FROM {name} LIMIT 1")
        for c in names:
            parts.append(
                f"SELECT '{name}', 'null_count', '{c}', count(*) FROM {name} WHERE \"{c}\" IS NULL HAVING count(*) > 0"
            )
        parts.append(
            f"SELECT '{name}', 'duplicate_rows', NULL, coalesce(sum(n - 1), 0) FROM "
            f"(SELECT count(*) AS n FROM {name} GROUP BY ALL_COLS_{name})"
        )
        if name in MACHINE_KEY:
            k = MACHINE_KEY[name]
            parts.append(
                f"SELECT '{name}', 'invalid_machine_id', {k}, count(*) FROM {name} WHERE {k} IS NOT NULL AND {k} NOT IN "
                f"(SELECT machine_id FROM asset_register WHERE machine_id IS NOT NULL) GROUP BY {k}"
            )
    sql = "\nUNION ALL\n".join(f"({p})" for p in parts)
    for name in VALIDATED:
        sql = sql.replace(f"ALL_COLS_{name}", ", ".join(f'"{c}"' for c in cols[name]))
    return sql


VALIDATION_REPORT_SQL = _validation_sql()

NORMALIZATION_SUMMARY_SQL = f"""{S.NORMALIZED}
SELECT 'Vendor_A' AS vendor, (SELECT count(*) FROM sensor_events) AS raw_rows, (SELECT count(*) FROM na) AS normalized_rows
UNION ALL SELECT 'Vendor_B', (SELECT count(*) FROM alert_readings), (SELECT count(*) FROM nb)
UNION ALL SELECT 'Vendor_C', (SELECT count(*) FROM inspections), (SELECT count(*) FROM nc)"""

_REG = "(SELECT machine_id FROM asset_register WHERE machine_id IS NOT NULL)"

QUARANTINE_BAD_ROWS_SQL = f"""
SELECT 'sensor_events' AS dataset, event_id AS record_id, reason FROM (
  SELECT event_id, unnest(list_filter([
    CASE WHEN machine_id IS NULL OR machine_id NOT IN {_REG} THEN 'unknown_machine' END,
    CASE WHEN {S.ts('event_time')} IS NULL THEN 'bad_time' END,
    CASE WHEN (temperature_c IS NOT NULL AND {S.num('temperature_c')} IS NULL)
           OR (vibration_mm_s IS NOT NULL AND {S.num('vibration_mm_s')} IS NULL) THEN 'bad_number' END], lambda x: x IS NOT NULL)) AS reason
  FROM sensor_events)
UNION ALL
SELECT 'alert_readings', readingId, reason FROM (
  SELECT readingId, unnest(list_filter([
    CASE WHEN assetCode IS NULL OR assetCode NOT IN {_REG} THEN 'unknown_machine' END,
    CASE WHEN {S.epoch('timestampMs')} IS NULL THEN 'bad_time' END,
    CASE WHEN (temperature_f IS NOT NULL AND {S.num('temperature_f')} IS NULL)
           OR (vibration_g IS NOT NULL AND {S.num('vibration_g')} IS NULL)
           OR (power_kw IS NOT NULL AND {S.num('power_kw')} IS NULL) THEN 'bad_number' END], lambda x: x IS NOT NULL)) AS reason
  FROM alert_readings)
UNION ALL
SELECT 'inspections', record_id, reason FROM (
  SELECT record_id, unnest(list_filter([
    CASE WHEN machine_ref IS NULL OR machine_ref NOT IN {_REG} THEN 'unknown_machine' END,
    CASE WHEN {S.ts('recorded_at')} IS NULL THEN 'bad_time' END,
    CASE WHEN days_since_last_service IS NOT NULL AND {S.num('days_since_last_service')} IS NULL THEN 'bad_number' END],
    lambda x: x IS NOT NULL)) AS reason
  FROM inspections)
UNION ALL
SELECT 'work_orders', work_order_id, reason FROM (
  SELECT work_order_id, unnest(list_filter([
    CASE WHEN machine_id IS NULL OR machine_id NOT IN {_REG} THEN 'unknown_machine' END,
    CASE WHEN {S.ts('opened_at')} IS NULL THEN 'bad_time' END], lambda x: x IS NOT NULL)) AS reason
  FROM work_orders)"""


def _repair_sql(name: str, key: str) -> str:
    return f"""SELECT '{name}' AS dataset, k AS raw_key,
  coalesce((SELECT max(machine_id) FROM asset_register WHERE machine_id = upper(trim(k))),
           (SELECT max(machine_id) FROM asset_register
             WHERE machine_id = regexp_replace(upper(trim(k)), '^MCH(\\d{{2}})(\\d{{6}})$', 'MCH-\\1-\\2'))) AS candidate,
  n AS rows
FROM (SELECT {key} AS k, count(*) AS n FROM {name} WHERE {key} IS NOT NULL GROUP BY {key})
WHERE k NOT IN {_REG}"""


MACHINE_ID_REPAIR_CANDIDATES_SQL = "\nUNION ALL\n".join(_repair_sql(n, MACHINE_KEY[n]) for n in FEEDS)


def _conflict_sql_all(name: str, id_col: str) -> str:
    cols = ", ".join(f'"{f.name}"' for f in SCHEMAS[name].fields)
    return f"""SELECT '{name}' AS dataset, {id_col} AS record_id, sum(n) AS copies, count(*) AS versions
FROM (SELECT {id_col}, count(*) AS n FROM {name} GROUP BY {cols}) GROUP BY {id_col} HAVING count(*) >= 2"""


CONFLICTING_RECORD_IDS_SQL = "\nUNION ALL\n".join(_conflict_sql_all(n, RECORD_ID[n]) for n in FEEDS + ["outcomes"])

ALERT_TYPE_COVERAGE_SQL = """
WITH feed AS (
  SELECT 'vendor_a' AS vendor, event_type AS raw_type FROM sensor_events
  UNION ALL SELECT 'vendor_b', alertCode FROM alert_readings
  UNION ALL SELECT 'vendor_c', record_type FROM inspections),
counts AS (SELECT vendor, raw_type, count(*) AS n FROM feed WHERE raw_type IS NOT NULL GROUP BY ALL),
keys AS (SELECT vendor, raw_type FROM counts UNION SELECT vendor, raw_type FROM alert_types)
SELECT k.vendor, k.raw_type, coalesce(c.n, 0) AS rows,
  EXISTS (SELECT 1 FROM alert_types a WHERE a.vendor = k.vendor AND a.raw_type = k.raw_type) AS in_dictionary,
  EXISTS (SELECT 1 FROM alert_types a WHERE a.vendor = k.vendor AND lower(a.raw_type) = lower(k.raw_type)) AS case_match
FROM keys k LEFT JOIN counts c ON c.vendor = k.vendor AND c.raw_type = k.raw_type"""
