"""Declared schemas of the raw input tables.

Feeds keep their text fields as text: numbers and times arrive as strings and
are parsed by the normalizers, never by the reader. Every declared column is
required; a source that lacks one is rejected before any job runs.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, I, L, B = StringType(), DoubleType(), IntegerType(), LongType(), BooleanType()

ASSET_REGISTER = _schema(
    ("machine_id", S),
    ("plant_id", S),
    ("line_id", S),
    ("machine_type", S),
    ("criticality", S),
    ("installed_date", DateType()),
    ("oem", S),
    ("asset_status", S),
    ("service_interval_days", D),
    ("rated_max_temp_c", D),
    ("rated_max_vibration_mm_s", D),
    ("baseline_power_kw", D),
)

SENSOR_EVENTS = _schema(
    ("event_id", S),
    ("machine_id", S),
    ("line", S),
    ("event_time", S),
    ("ingestion_time", S),
    ("event_type", S),
    ("severity", S),
    ("vibration_mm_s", S),
    ("temperature_c", S),
    ("machine_status", S),
    ("sensor_health", S),
    ("confidence", D),
    ("operating_hours_today", D),
)

ALERT_READINGS = _schema(
    ("readingId", S),
    ("assetCode", S),
    ("productionLine", S),
    ("timestampMs", L),
    ("receivedAtEpochMs", L),
    ("alertCode", S),
    ("level", I),
    ("vibration_g", S),
    ("temperature_f", S),
    ("power_kw", S),
    ("is_active", B),
    ("signal_quality", S),
    ("vendorConfidencePct", D),
)

INSPECTIONS = _schema(
    ("record_id", S),
    ("machine_ref", S),
    ("line_id", S),
    ("recorded_at", S),
    ("record_type", S),
    ("inspection_result", S),
    ("maintenance_status", S),
    ("days_since_last_service", S),
    ("technician_note", S),
    ("manual_confidence", S),
)

WORK_ORDERS = _schema(
    ("work_order_id", S),
    ("plant_id", S),
    ("machine_id", S),
    ("line_id", S),
    ("opened_at", S),
    ("closed_at", S),
    ("maintenance_type", S),
    ("trigger_source", S),
    ("status", S),
    ("downtime_minutes", D),
    ("parts_replaced", S),
    ("technician_confidence", S),
    ("post_maintenance_check", S),
    ("notes", S),
)

OUTCOMES = _schema(
    ("outcome_id", S),
    ("machine_id", S),
    ("plant_id", S),
    ("line_id", S),
    ("outcome_start_at", S),
    ("outcome_end_at", S),
    ("outcome_type", S),
    ("downtime_minutes", D),
    ("defect_rate_pct", D),
    ("confirmed_root_cause", S),
    ("source_record", S),
    ("label_window_days", D),
)

VIBRATION_FREQUENCIES = _schema(("machine_id", S), ("frequency_hz", D))

ALERT_TYPES = _schema(
    ("vendor", S),
    ("source_field", S),
    ("raw_type", S),
    ("source_severity_format", S),
    ("description", S),
    ("unit_or_format_notes", S),
)

SCHEMAS: dict[str, StructType] = {
    "asset_register": ASSET_REGISTER,
    "sensor_events": SENSOR_EVENTS,
    "alert_readings": ALERT_READINGS,
    "inspections": INSPECTIONS,
    "work_orders": WORK_ORDERS,
    "outcomes": OUTCOMES,
    "vibration_frequencies": VIBRATION_FREQUENCIES,
    "alert_types": ALERT_TYPES,
}

# The column holding each feed's machine key and its row id.
MACHINE_KEY = {
    "sensor_events": "machine_id",
    "alert_readings": "assetCode",
    "inspections": "machine_ref",
    "work_orders": "machine_id",
    "outcomes": "machine_id",
}
RECORD_ID = {
    "sensor_events": "event_id",
    "alert_readings": "readingId",
    "inspections": "record_id",
    "work_orders": "work_order_id",
    "outcomes": "outcome_id",
}
