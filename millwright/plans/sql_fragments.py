"""Pieces of DuckDB SQL that state what the jobs compute.

The jobs run on Spark; these statements are written independently, over the
raw tables registered as views under their own names, and serve as test
oracles for the Spark plans. Times are naive UTC timestamps.
"""

from __future__ import annotations

from millwright.functions.columns import DECIMAL_PATTERN, END_EPOCH_MS, ISO_TIMESTAMP_PATTERN, MIN_EPOCH_MS


def _full(pattern: str) -> str:
    return pattern.lstrip("^").rstrip("$")


def num(col: str) -> str:
    """Text to double, null unless a plain decimal number."""
    return (
        f"(CASE WHEN regexp_full_match(trim(CAST({col} AS VARCHAR)), '{_full(DECIMAL_PATTERN)}') "
        f"THEN CAST(trim(CAST({col} AS VARCHAR)) AS DOUBLE) END)"
    )


def ts(col: str) -> str:
    """ISO text to a naive UTC timestamp, null unless well formed."""
    return (
        f"(CASE WHEN regexp_full_match(trim({col}), '{_full(ISO_TIMESTAMP_PATTERN)}') "
        f"THEN (CAST(trim({col}) AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END)"
    )


def epoch(col: str) -> str:
    return f"(CASE WHEN {col} >= {MIN_EPOCH_MS} AND {col} < {END_EPOCH_MS} THEN epoch_ms({col}) END)"


def word_score(col: str) -> str:
    return (
        f"(CASE lower({col}) WHEN 'high' THEN 100.0 WHEN 'medium' THEN 60.0 WHEN 'low' THEN 30.0 END)"
    )


def round2(expr: str) -> str:
    return f"(round_even(({expr}) * 100.0, 0) / 100.0)"


def round3(expr: str) -> str:
    return f"(round_even(({expr}) * 1000.0, 0) / 1000.0)"


REGISTER_IDS = "reg_ids AS (SELECT DISTINCT machine_id FROM asset_register WHERE machine_id IS NOT NULL)"

NORMALIZED_A = f"""na AS (
  SELECT event_id, machine_id, 'Vendor_A' AS vendor, {ts('event_time')} AS event_timestamp,
         {num('temperature_c')} AS temperature_c, {num('vibration_mm_s')} AS vibration_value,
         'mm/s' AS vibration_unit, confidence * 100 AS confidence_pct, {ts('ingestion_time')} AS ingestion_ts,
         event_type, severity, machine_status
  FROM sensor_events WHERE machine_id IN (SELECT machine_id FROM reg_ids))"""

NORMALIZED_B = f"""nb AS (
  SELECT readingId, assetCode AS machine_id, 'Vendor_B' AS vendor, {epoch('timestampMs')} AS event_timestamp,
         ({num('temperature_f')} - 32) * 5 / 9 AS temperature_c, {num('vibration_g')} AS vibration_value,
         'g' AS vibration_unit, {num('power_kw')} AS power_kw, vendorConfidencePct AS confidence_pct,
         alertCode, level
  FROM alert_readings WHERE assetCode IN (SELECT machine_id FROM reg_ids))"""

NORMALIZED_C = f"""nc AS (
  SELECT record_id, machine_ref AS machine_id, 'Vendor_C' AS vendor, {ts('recorded_at')} AS event_timestamp,
         {num('days_since_last_service')} AS days_since_last_service, manual_confidence AS confidence_pct,
         {word_score('manual_confidence')} AS confidence_score, record_type
  FROM (SELECT DISTINCT * FROM inspections) WHERE machine_ref IN (SELECT machine_id FROM reg_ids))"""

NORMALIZED = f"WITH {REGISTER_IDS},\n{NORMALIZED_A},\n{NORMALIZED_B},\n{NORMALIZED_C}"

MACHINE_FEATURES_CTE = """fa AS (
  SELECT machine_id, avg(temperature_c) AS avg_temperature_c, max(temperature_c) AS max_temperature_c,
         avg(vibration_value) AS avg_vibration_mm_s, max(vibration_value) AS max_vibration_mm_s,
         avg(confidence_pct) AS avg_sensor_confidence, count(event_id) AS vendor_a_event_count
  FROM na GROUP BY machine_id),
fb AS (
  SELECT machine_id, avg(temperature_c) AS vendor_b_avg_temperature_c, max(temperature_c) AS vendor_b_max_temperature_c,
         avg(power_kw) AS avg_power_kw, avg(confidence_pct) AS avg_vendor_b_confidence,
         count(readingId) AS vendor_b_alert_count
  FROM nb GROUP BY machine_id),
fc AS (
  SELECT machine_id, avg(days_since_last_service) AS avg_days_since_service,
         max(days_since_last_service) AS max_days_since_service, avg(confidence_score) AS avg_manual_confidence,
         count(record_id) AS vendor_c_record_count
  FROM nc GROUP BY machine_id),
fm AS (
  SELECT machine_id, count(work_order_id) AS maintenance_count,
         coalesce(sum(downtime_minutes), 0) AS total_downtime_minutes, avg(downtime_minutes) AS avg_downtime_minutes
  FROM work_orders WHERE machine_id IS NOT NULL GROUP BY machine_id),
mf AS (
  SELECT r.*, fa.* EXCLUDE (machine_id), fb.* EXCLUDE (machine_id), fc.* EXCLUDE (machine_id), fm.* EXCLUDE (machine_id)
  FROM asset_register r
  LEFT JOIN fa ON r.machine_id = fa.machine_id
  LEFT JOIN fb ON r.machine_id = fb.machine_id
  LEFT JOIN fc ON r.machine_id = fc.machine_id
  LEFT JOIN fm ON r.machine_id = fm.machine_id)"""


def _tier(measure: str, tiers: list[tuple[float, int]]) -> str:
    whens = " ".join(f"WHEN {measure} > {t} THEN {p}" for t, p in tiers)
    return f"(CASE {whens} ELSE 0 END)"


def _ratio(value: str, limit: str) -> str:
    return f"(CASE WHEN {limit} <> 0 THEN {value} / {limit} END)"


PENALTY_EXPRS = {
    "avg_temperature_penalty": _tier(_ratio("avg_temperature_c", "rated_max_temp_c"), [(1.05, 25), (1.00, 15), (0.90, 8)]),
    "avg_vibration_penalty": _tier(
        _ratio("avg_vibration_mm_s", "rated_max_vibration_mm_s"), [(1.05, 30), (1.00, 20), (0.85, 10)]
    ),
    "temperature_spike_penalty": _tier(_ratio("max_temperature_c", "rated_max_temp_c"), [(1.30, 10), (1.10, 5)]),
    "vibration_spike_penalty": _tier(_ratio("max_vibration_mm_s", "rated_max_vibration_mm_s"), [(1.30, 10), (1.10, 5)]),
    "service_overdue_penalty": _tier(_ratio("max_days_since_service", "service_interval_days"), [(1.5, 15), (1.0, 8)]),
    "downtime_penalty": _tier("total_downtime_minutes", [(1500, 10), (750, 6), (300, 3)]),
}

MEAN_CONFIDENCE = (
    "((coalesce(avg_sensor_confidence, 0) + coalesce(avg_vendor_b_confidence, 0) + coalesce(avg_manual_confidence, 0))"
    " / nullif((CASE WHEN avg_sensor_confidence IS NULL THEN 0 ELSE 1 END)"
    " + (CASE WHEN avg_vendor_b_confidence IS NULL THEN 0 ELSE 1 END)"
    " + (CASE WHEN avg_manual_confidence IS NULL THEN 0 ELSE 1 END), 0))"
)

AVAILABILITY_EXPR = (
    "((CASE WHEN avg_temperature_c IS NOT NULL THEN 15 ELSE 0 END)"
    " + (CASE WHEN avg_vibration_mm_s IS NOT NULL THEN 15 ELSE 0 END)"
    " + (CASE WHEN avg_power_kw IS NOT NULL THEN 10 ELSE 0 END)"
    " + (CASE WHEN maintenance_count > 0 THEN 15 ELSE 0 END)"
    " + (CASE WHEN max_days_since_service IS NOT NULL THEN 10 ELSE 0 END))"
)
COVERAGE_EXPR = (
    "((CASE WHEN vendor_a_event_count > 0 THEN 1 ELSE 0 END)"
    " + (CASE WHEN vendor_b_alert_count > 0 THEN 1 ELSE 0 END)"
    " + (CASE WHEN vendor_c_record_count > 0 THEN 1 ELSE 0 END))"
)
CONF_TIER_EXPR = (
    f"(CASE WHEN {MEAN_CONFIDENCE} IS NULL THEN 0 WHEN {MEAN_CONFIDENCE} >= 80 THEN 20"
    f" WHEN {MEAN_CONFIDENCE} >= 60 THEN 15 WHEN {MEAN_CONFIDENCE} >= 40 THEN 10 ELSE 5 END)"
)

HEALTH_EXPR = "CAST(greatest(0, least(100, 100 - (" + " + ".join(PENALTY_EXPRS.values()) + "))) AS INTEGER)"
CONFIDENCE_EXPR = f"(CASE WHEN {MEAN_CONFIDENCE} IS NOT NULL THEN " + round2(f"greatest(0, least(100, {MEAN_CONFIDENCE}))") + " END)"
READINESS_EXPR = f"CAST(greatest(0, least(100, {AVAILABILITY_EXPR} + 5 * {COVERAGE_EXPR} + {CONF_TIER_EXPR})) AS INTEGER)"


def status_expr(score: str) -> str:
    return (
        f"(CASE WHEN {score} >= 80 THEN 'Healthy' WHEN {score} >= 60 THEN 'Monitor'"
        f" WHEN {score} >= 40 THEN 'Attention Required' ELSE 'Critical' END)"
    )


SCORED_CTE = f"""scored AS (
  SELECT *, {HEALTH_EXPR} AS health_score, {CONFIDENCE_EXPR} AS confidence_score,
         {READINESS_EXPR} AS readiness_score
  FROM mf)"""
