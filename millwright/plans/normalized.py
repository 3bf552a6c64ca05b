"""Jobs that write the canonical, typed forms of each raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwright.operators import normalize as N
from millwright.plans import sql_fragments as S
from millwright.plans.common import Feeds, output_dir, write_and_read
from millwright.sources.readers import Tables

SENSOR_COLUMNS = [
    "event_id", "machine_id", "vendor", "event_timestamp", "temperature_c", "vibration_value", "vibration_unit",
    "confidence_pct", "ingestion_ts", "event_type", "severity",
]
ALERT_COLUMNS = [
    "readingId", "machine_id", "vendor", "event_timestamp", "temperature_c", "vibration_value", "vibration_unit",
    "power_kw", "confidence_pct", "alertCode", "level",
]
INSPECTION_COLUMNS = [
    "record_id", "machine_id", "vendor", "event_timestamp", "days_since_last_service", "confidence_pct",
    "confidence_score", "record_type",
]
UNIFIED_COLUMNS = [
    "vendor", "record_id", "machine_id", "event_timestamp", "temperature_c", "vibration_value", "vibration_unit",
    "confidence_pct",
]


def normalized_sensor_events(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Vendor A readings of known machines in canonical form, written as a table."""
    f = Feeds.open(spark, data_dir)
    return write_and_read(spark, f.sensor, output_dir(spark, "normalized_sensor_events", out)).select(*SENSOR_COLUMNS)


def normalized_alert_readings(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Vendor B readings of known machines in canonical form, written as a table."""
    f = Feeds.open(spark, data_dir)
    return write_and_read(spark, f.alerts, output_dir(spark, "normalized_alert_readings", out)).select(*ALERT_COLUMNS)


def normalized_inspections(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Deduplicated vendor C records of known machines, written as a table."""
    f = Feeds.open(spark, data_dir)
    path = output_dir(spark, "normalized_inspections", out)
    return write_and_read(spark, f.inspections, path).select(*INSPECTION_COLUMNS)


def typed_work_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every work order with parsed times and repair minutes."""
    return N.typed_work_orders(Tables(spark, data_dir).work_orders)


def labelled_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every outcome with its parsed time, look-back window start and label."""
    return N.labelled_outcomes(Tables(spark, data_dir).outcomes)


def unified_machine_events(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The three normalized feeds stacked in one long table, partitioned by vendor."""
    f = Feeds.open(spark, data_dir)
    stacked = N.unified_machine_events(f.sensor, f.alerts, f.inspections)
    path = output_dir(spark, "unified_machine_events", out)
    return write_and_read(spark, stacked, path, partition_by=["vendor"]).select(*UNIFIED_COLUMNS)


NORMALIZED_SENSOR_EVENTS_SQL = f"{S.NORMALIZED}\nSELECT {', '.join(SENSOR_COLUMNS)} FROM na"
NORMALIZED_ALERT_READINGS_SQL = f"{S.NORMALIZED}\nSELECT {', '.join(ALERT_COLUMNS)} FROM nb"
NORMALIZED_INSPECTIONS_SQL = f"{S.NORMALIZED}\nSELECT {', '.join(INSPECTION_COLUMNS)} FROM nc"

TYPED_WORK_ORDERS_SQL = f"""
SELECT work_order_id, machine_id, {S.ts('opened_at')} AS opened_ts, {S.ts('closed_at')} AS closed_ts,
  (epoch_us({S.ts('closed_at')}) - epoch_us({S.ts('opened_at')})) / 60000000.0 AS repair_minutes,
  status, maintenance_type, downtime_minutes, parts_replaced
FROM work_orders"""

LABELLED_OUTCOMES_SQL = f"""
SELECT outcome_id, machine_id, outcome_type, {S.ts('outcome_start_at')} AS outcome_time,
  make_timestamp(epoch_us({S.ts('outcome_start_at')}) - CAST(trunc(label_window_days * 86400000000) AS BIGINT)) AS window_start,
  CASE WHEN outcome_type IS NOT DISTINCT FROM 'no_issue' THEN 0 ELSE 1 END AS target
FROM outcomes"""

UNIFIED_MACHINE_EVENTS_SQL = f"""{S.NORMALIZED}
SELECT vendor, event_id AS record_id, machine_id, event_timestamp, temperature_c, vibration_value, vibration_unit,
       confidence_pct FROM na
UNION ALL SELECT vendor, readingId, machine_id, event_timestamp, temperature_c, vibration_value, vibration_unit,
       confidence_pct FROM nb
UNION ALL SELECT vendor, record_id, machine_id, event_timestamp, NULL, NULL, NULL, confidence_score FROM nc"""
