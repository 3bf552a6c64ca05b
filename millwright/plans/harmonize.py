"""Harmonization of vendor vocabularies and units.

Alert types: each vendor names its event, alert and record types its own
way. A short ordered list of keyword rules maps any raw code, seen or not,
onto one shared taxonomy; the rules are data and apply as one CASE chain.

Vibration: vendor B reports acceleration in g, vendor A velocity in mm/s. For a
vibration of angular frequency w, velocity = acceleration / w.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.columns import epoch_ms_to_timestamp, fahrenheit_to_celsius, parse_number
from millwright.operators.normalize import keep_known
from millwright.plans import sql_fragments as S
from millwright.plans.common import Feeds
from millwright.plans.quality import feed_type_codes
from millwright.sources.readers import Tables

# Keyword rules, checked in order on the upper-cased raw code: (pattern, type).
TAXONOMY_RULES = (
    (r"^(OK|ROUTINE|NORMAL.*)$", "routine"),
    (r"TMP|TEMP|HEAT|THERM|COOL", "temperature"),
    (r"VIB", "vibration"),
    (r"PWR|POWER|OVERLOAD|LOAD", "power"),
    (r"FAULT|COMM|OFFLINE|DROPOUT|LOSS", "sensor_fault"),
    (r"SERVICE", "service_mode"),
    (r"INSPECTION|AUDIT", "inspection"),
    (r"MAINTENANCE", "maintenance"),
    (r"CALIBRATION", "calibration"),
    (r"NOTE", "operator_note"),
)
NON_ALERT_TYPES = ("routine", "inspection", "maintenance", "calibration", "operator_note", "service_mode")

G = 9.80665  # standard gravity, m/s^2 per g


def canonical_type(raw: Column) -> Column:
    code = F.upper(F.trim(raw))
    expr = None
    for pattern, name in TAXONOMY_RULES:
        expr = F.when(code.rlike(pattern), F.lit(name)) if expr is None else expr.when(code.rlike(pattern), F.lit(name))
    return expr.otherwise(F.lit("other"))


def alert_type_harmonization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw type code of the feeds and the dictionary with its shared type.

    Columns: vendor, raw_type, canonical_type, is_alert, rows (feed rows with
    that code), in_dictionary and the dictionary's description if any.
    """
    t = Feeds.open(spark, data_dir).tables
    counts = feed_type_codes(t).where(F.col("raw_type").isNotNull()).groupBy("vendor", "raw_type").count()
    dictionary = F.broadcast(  # a fixed, small vendor table
        t.alert_types.groupBy("vendor", "raw_type").agg(F.first("description").alias("description"))
    )
    both = counts.join(dictionary, ["vendor", "raw_type"], "full_outer")
    kind = canonical_type(F.col("raw_type"))
    return both.select(
        "vendor",
        "raw_type",
        kind.alias("canonical_type"),
        (~kind.isin(*NON_ALERT_TYPES)).alias("is_alert"),
        F.coalesce("count", F.lit(0)).cast("long").alias("rows"),
        F.col("description").isNotNull().alias("in_dictionary"),
        "description",
    )


def vibration_unit_harmonization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor B vibration converted from g to mm/s.

    The velocity amplitude of a vibration at one frequency is its acceleration
    divided by the angular frequency. Each machine's frequency comes from the
    vibration survey; without one above 0 the velocity is null.
    """
    t = Tables(spark, data_dir)
    readings = t.alert_readings.select(
        "readingId",
        F.col("assetCode").alias("machine_id"),
        epoch_ms_to_timestamp("timestampMs").alias("event_timestamp"),
        parse_number("vibration_g").alias("vibration_g"),
    )
    velocity = F.col("vibration_g") * F.lit(G * 1000.0) / (F.lit(2 * math.pi) * F.col("frequency_hz"))
    surveyed = readings.join(t.vibration_frequencies, "machine_id", "left")
    return surveyed.select(*readings.columns, "frequency_hz", F.when(F.col("frequency_hz") > 0, velocity).alias("vibration_mm_s"))


VIBRATION_UNIT_HARMONIZATION_SQL = f"""
SELECT readingId, assetCode AS machine_id, {S.epoch('timestampMs')} AS event_timestamp, {S.num('vibration_g')} AS vibration_g, frequency_hz,
  CASE WHEN frequency_hz > 0 THEN {S.num('vibration_g')} * 9806.65 / (2 * pi() * frequency_hz) END AS vibration_mm_s
FROM alert_readings LEFT JOIN vibration_frequencies f ON assetCode = f.machine_id"""


def temperature_conversion_preview(spark: SparkSession, data_dir: str, preview_rows: int = 5) -> DataFrame:
    """The first vendor B readings of known machines with their temperature as delivered and in Celsius."""
    t = Tables(spark, data_dir)
    readings = keep_known(t.alert_readings.select("readingId", "assetCode", "temperature_f"), "assetCode", t.asset_register)
    first = readings.orderBy("readingId", "temperature_f").limit(preview_rows)
    return first.select("readingId", "temperature_f", fahrenheit_to_celsius(parse_number("temperature_f")).alias("temperature_c"))


TEMPERATURE_CONVERSION_PREVIEW_SQL = f"""
SELECT readingId, temperature_f, ({S.num('temperature_f')} - 32) * 5 / 9 AS temperature_c
FROM alert_readings WHERE assetCode IN (SELECT machine_id FROM asset_register) ORDER BY readingId, temperature_f LIMIT 5"""
