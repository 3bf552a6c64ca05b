"""Normalizers: turn each vendor feed into the canonical event schema.

Each vendor reports in its own schema and units. The normalizers keep rows
of known machines only (an exact, case-sensitive match on a register id),
rename keys to ``machine_id``, parse times to UTC and text numbers to
doubles, and tag the vendor. They are narrow projections plus one semi join
against the register's ids; only vendor C also drops exact repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.columns import (
    adverse_label,
    confidence_word_score,
    epoch_ms_to_timestamp,
    fahrenheit_to_celsius,
    minus_days,
    minutes_between,
    parse_number,
    parse_utc_timestamp,
)

VENDOR_A, VENDOR_B, VENDOR_C = "Vendor_A", "Vendor_B", "Vendor_C"


def known_machine_ids(register: DataFrame) -> DataFrame:
    """The register's non-null ids, one column ``machine_id`` (not deduplicated:
    it only ever feeds semi and anti joins, which ignore repeats)."""
    return register.select("machine_id").where(F.col("machine_id").isNotNull())


def distinct_register(register: DataFrame) -> DataFrame:
    """One register row per machine id (repeated rows are identical copies)."""
    return register.where(F.col("machine_id").isNotNull()).dropDuplicates(["machine_id"])


def keep_known(df: DataFrame, key: str, register: DataFrame | None) -> DataFrame:
    """Rows whose ``key`` is exactly a register machine id; without a register, all rows.

    Jobs that aggregate per machine and join the result to the register pass
    none: that join drops unknown machines, after the feed has shrunk.
    """
    if register is None:
        return df
    ids = known_machine_ids(register).withColumnRenamed("machine_id", key)
    return df.join(ids, on=key, how="left_semi")


def normalize_sensor_events(sensor_events: DataFrame, register: DataFrame | None, extra: list[str] | None = None) -> DataFrame:
    """Vendor A readings in canonical form (temperatures in C, vibration in mm/s).

    ``extra`` raw columns, if any, are passed through after the canonical ones.
    """
    known = keep_known(sensor_events, "machine_id", register)
    return known.select(
        "event_id",
        "machine_id",
        F.lit(VENDOR_A).alias("vendor"),
        parse_utc_timestamp("event_time").alias("event_timestamp"),
        parse_number("temperature_c").alias("temperature_c"),
        parse_number("vibration_mm_s").alias("vibration_value"),
        F.lit("mm/s").alias("vibration_unit"),
        (F.col("confidence") * F.lit(100)).alias("confidence_pct"),
        parse_utc_timestamp("ingestion_time").alias("ingestion_ts"),
        "event_type",
        "severity",
        *(extra or []),
    )


def normalize_alert_readings(alert_readings: DataFrame, register: DataFrame | None) -> DataFrame:
    """Vendor B readings in canonical form; Fahrenheit becomes Celsius, vibration
    stays in g (acceleration cannot be turned into velocity without a frequency)."""
    known = keep_known(alert_readings, "assetCode", register)
    return known.select(
        "readingId",
        F.col("assetCode").alias("machine_id"),
        F.lit(VENDOR_B).alias("vendor"),
        epoch_ms_to_timestamp("timestampMs").alias("event_timestamp"),
        fahrenheit_to_celsius(parse_number("temperature_f")).alias("temperature_c"),
        parse_number("vibration_g").alias("vibration_value"),
        F.lit("g").alias("vibration_unit"),
        parse_number("power_kw").alias("power_kw"),
        F.col("vendorConfidencePct").alias("confidence_pct"),
        "alertCode",
        "level",
    )


def normalize_inspections(inspections: DataFrame, register: DataFrame | None) -> DataFrame:
    """Vendor C records: exact repeats dropped first, then known machines kept."""
    deduped = inspections.dropDuplicates()
    known = keep_known(deduped, "machine_ref", register)
    return known.select(
        "record_id",
        F.col("machine_ref").alias("machine_id"),
        F.lit(VENDOR_C).alias("vendor"),
        parse_utc_timestamp("recorded_at").alias("event_timestamp"),
        parse_number("days_since_last_service").alias("days_since_last_service"),
        F.col("manual_confidence").alias("confidence_pct"),
        confidence_word_score("manual_confidence").alias("confidence_score"),
        "record_type",
    )


def typed_work_orders(work_orders: DataFrame) -> DataFrame:
    """Work orders with parsed times and repair duration; every row kept."""
    opened = parse_utc_timestamp("opened_at")
    closed = parse_utc_timestamp("closed_at")
    return work_orders.select(
        "work_order_id",
        "machine_id",
        opened.alias("opened_ts"),
        closed.alias("closed_ts"),
        F.when(opened.isNotNull() & closed.isNotNull(), minutes_between(closed, opened)).alias("repair_minutes"),
        "status",
        "maintenance_type",
        "downtime_minutes",
        "parts_replaced",
    )


def labelled_outcomes(outcomes: DataFrame) -> DataFrame:
    """Outcomes with parsed start, look-back window start and adverse label."""
    t = parse_utc_timestamp("outcome_start_at")
    return outcomes.select(
        "outcome_id",
        "machine_id",
        "outcome_type",
        t.alias("outcome_time"),
        minus_days(t, "label_window_days").alias("window_start"),
        adverse_label("outcome_type").alias("target"),
    )


def unified_machine_events(sensor: DataFrame, alerts: DataFrame, inspections: DataFrame) -> DataFrame:
    """Stack the three normalized feeds in one long schema, keeping units."""
    a = sensor.select(
        "vendor",
        F.col("event_id").alias("record_id"),
        "machine_id",
        "event_timestamp",
        "temperature_c",
        "vibration_value",
        "vibration_unit",
        "confidence_pct",
    )
    b = alerts.select(
        "vendor",
        F.col("readingId").alias("record_id"),
        "machine_id",
        "event_timestamp",
        "temperature_c",
        "vibration_value",
        "vibration_unit",
        "confidence_pct",
    )
    c = inspections.select(
        "vendor",
        "record_id",
        "machine_id",
        "event_timestamp",
        F.lit(None).cast("double").alias("temperature_c"),
        F.lit(None).cast("double").alias("vibration_value"),
        F.lit(None).cast("string").alias("vibration_unit"),
        F.col("confidence_score").alias("confidence_pct"),
    )
    return a.unionByName(b).unionByName(c)
