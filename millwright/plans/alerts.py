"""What alerts say about the outcomes that follow them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.operators import alerts as AL
from millwright.plans import sql_fragments as S
from millwright.plans.common import write_and_read
from millwright.session import scratch_path
from millwright.sources.readers import Tables


def alert_outcome_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vendor's alert codes, how often an adverse outcome follows and how early the alert comes."""
    t = Tables(spark, data_dir)
    adverse = AL.windowed_outcomes(t.outcomes).where(F.col("target") == 1)
    return AL.alert_precision(AL.vendor_alerts(t.sensor_events, t.alert_readings), adverse)


def alert_sequences_before_failures(spark: SparkSession, data_dir: str, min_share: float = 0.1, max_length: int = 3) -> DataFrame:
    """Sequences of alerts that often precede adverse outcomes, and how often they precede harmless ones."""
    t = Tables(spark, data_dir)
    alerts = AL.vendor_alerts(t.sensor_events, t.alert_readings).where(~F.col("code").isin("ROUTINE", "OK"))
    sequences = AL.alert_sequences(alerts, AL.windowed_outcomes(t.outcomes))
    written = write_and_read(spark, sequences, scratch_path(spark, "alert-sequences"))
    return AL.failure_sequences(written, min_share, max_length)


# Alerts and outcomes as the jobs above read them.
ALERTS_CTE = f"""al AS (
  SELECT 'vendor_a' AS vendor, event_id AS id, event_type AS code, machine_id, {S.ts('event_time')} AS t FROM sensor_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {S.ts('ingestion_time')}) = 1
  UNION ALL SELECT 'vendor_b', readingId, alertCode, assetCode, {S.epoch('timestampMs')} FROM alert_readings
  QUALIFY row_number() OVER (PARTITION BY readingId) = 1),
alerts AS (SELECT * FROM al WHERE code IS NOT NULL AND machine_id IS NOT NULL AND t IS NOT NULL),
oc AS (
  SELECT outcome_id, machine_id, outcome_type IS DISTINCT FROM 'no_issue' AS adverse, {S.ts('outcome_start_at')} AS starts,
    {S.ts('outcome_start_at')} - to_microseconds(CAST(label_window_days * 86400000000 AS BIGINT)) AS opens
  FROM outcomes QUALIFY row_number() OVER (PARTITION BY outcome_id) = 1),
windows AS (SELECT * FROM oc WHERE machine_id IS NOT NULL AND opens IS NOT NULL AND starts IS NOT NULL)"""

ALERT_OUTCOME_PRECISION_SQL = f"""WITH {ALERTS_CTE},
pairs AS (
  SELECT vendor, code, id, outcome_id, t, starts FROM alerts a
  JOIN windows w ON a.machine_id = w.machine_id AND t >= opens AND t < starts WHERE adverse),
first AS (SELECT vendor, code, id, date_diff('microsecond', t, min(starts)) / 3600000000 AS lead FROM pairs GROUP BY vendor, code, id, t),
n AS (SELECT vendor, code, count(*) AS alerts FROM alerts GROUP BY ALL),
f AS (SELECT vendor, code, count(*) AS followed, avg(lead) AS lead FROM first GROUP BY ALL),
o AS (SELECT vendor, code, count(DISTINCT outcome_id) AS warned FROM pairs GROUP BY ALL)
SELECT vendor, code, alerts, coalesce(followed, 0) AS followed_alerts, coalesce(followed, 0) / alerts AS precision,
  coalesce(warned, 0) AS warned_outcomes, lead AS avg_lead_hours
FROM n LEFT JOIN f USING (vendor, code) LEFT JOIN o USING (vendor, code)"""
