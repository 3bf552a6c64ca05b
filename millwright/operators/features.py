"""Per-machine feature aggregates and the machine feature table.

Every aggregate groups on ``machine_id`` alone, so Spark computes it as a
partial (map-side) aggregate, one shuffle of at most one row per machine and
partition, and a final aggregate: a hot machine costs no more than any other.
The aggregates are then left-joined to the register, which keeps repeated
register rows and gives machines absent from a source nulls (counts too).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENSOR_FEATURES = [
    "avg_temperature_c",
    "max_temperature_c",
    "avg_vibration_mm_s",
    "max_vibration_mm_s",
    "avg_sensor_confidence",
    "vendor_a_event_count",
]
ALERT_FEATURES = [
    "vendor_b_avg_temperature_c",
    "vendor_b_max_temperature_c",
    "avg_power_kw",
    "avg_vendor_b_confidence",
    "vendor_b_alert_count",
]
INSPECTION_FEATURES = [
    "avg_days_since_service",
    "max_days_since_service",
    "avg_manual_confidence",
    "vendor_c_record_count",
]
MAINTENANCE_FEATURES = ["maintenance_count", "total_downtime_minutes", "avg_downtime_minutes"]


def sensor_features(sensor: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Vendor A aggregates over normalized sensor events."""
    keys = keys or ["machine_id"]
    return sensor.groupBy(*keys).agg(
        F.avg("temperature_c").alias("avg_temperature_c"),
        F.max("temperature_c").alias("max_temperature_c"),
        F.avg("vibration_value").alias("avg_vibration_mm_s"),
        F.max("vibration_value").alias("max_vibration_mm_s"),
        F.avg("confidence_pct").alias("avg_sensor_confidence"),
        F.count("event_id").alias("vendor_a_event_count"),
    )


def alert_features(alerts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Vendor B aggregates over normalized readings; OK readings count too."""
    keys = keys or ["machine_id"]
    return alerts.groupBy(*keys).agg(
        F.avg("temperature_c").alias("vendor_b_avg_temperature_c"),
        F.max("temperature_c").alias("vendor_b_max_temperature_c"),
        F.avg("power_kw").alias("avg_power_kw"),
        F.avg("confidence_pct").alias("avg_vendor_b_confidence"),
        F.count("readingId").alias("vendor_b_alert_count"),
    )


def inspection_features(inspections: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Vendor C aggregates over normalized (deduplicated) inspections."""
    keys = keys or ["machine_id"]
    return inspections.groupBy(*keys).agg(
        F.avg("days_since_last_service").alias("avg_days_since_service"),
        F.max("days_since_last_service").alias("max_days_since_service"),
        F.avg("confidence_score").alias("avg_manual_confidence"),
        F.count("record_id").alias("vendor_c_record_count"),
    )


def maintenance_features(work_orders: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Work-order aggregates over every order with a machine id, any status."""
    keys = keys or ["machine_id"]
    return (
        work_orders.where(F.col("machine_id").isNotNull())
        .groupBy(*keys)
        .agg(
            F.count("work_order_id").alias("maintenance_count"),
            F.coalesce(F.sum("downtime_minutes"), F.lit(0.0)).alias("total_downtime_minutes"),
            F.avg("downtime_minutes").alias("avg_downtime_minutes"),
        )
    )


def attach_features(register: DataFrame, *aggregates: DataFrame, on: list[str] | None = None) -> DataFrame:
    """Left-join per-machine aggregates onto the register rows."""
    on = on or ["machine_id"]
    out = register
    for agg in aggregates:
        out = out.join(agg, on=on, how="left")
    return out


def machine_features(
    register: DataFrame,
    sensor: DataFrame,
    alerts: DataFrame,
    inspections: DataFrame,
    work_orders: DataFrame,
) -> DataFrame:
    """One feature row per register row from normalized feeds and raw work orders."""
    features = attach_features(
        register,
        sensor_features(sensor),
        alert_features(alerts),
        inspection_features(inspections),
        maintenance_features(work_orders),
    )
    return features.select(
        *register.columns, *SENSOR_FEATURES, *ALERT_FEATURES, *INSPECTION_FEATURES, *MAINTENANCE_FEATURES
    )
