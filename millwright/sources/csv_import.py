"""Import of headed CSV exports into typed tables, with an account of every column.

Exports mix real gaps with words for them (``NA``, ``null``) and with text that
is no value of its column. The typed table has null for all of these; the
account tells them apart. It is gathered while the table is written, so every
file is read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from millwright.functions.columns import parse_number, parse_utc_timestamp
from millwright.sources.readers import read_csv_text, table_path
from millwright.sources.schemas import SCHEMAS
from millwright.sources.sinks import write_table

EXPORTS = ["asset_register", "sensor_events", "alert_readings", "inspections", "work_orders", "outcomes"]

# Words that stand for a missing value when they fill a field exactly.
MISSING_WORDS = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
]

# Columns that the feeds deliver as text although they hold numbers or times.
NUMBERS = {"vibration_mm_s", "temperature_c", "vibration_g", "temperature_f", "power_kw", "days_since_last_service"}
TIMES = {"event_time", "ingestion_time", "recorded_at", "opened_at", "closed_at", "outcome_start_at", "outcome_end_at"}


def is_missing(cell: Column) -> Column:
    return cell.isNull() | cell.isin("", *MISSING_WORDS)


def typed_cell(field: StructField) -> Column:
    """A field's text as its column's type; null if it is missing or no such value."""
    cell = F.when(~is_missing(F.col(field.name)), F.col(field.name))
    if isinstance(field.dataType, StringType):
        if field.name in NUMBERS:
            return parse_number(cell)
        return parse_utc_timestamp(cell) if field.name in TIMES else cell
    value = cell.try_cast(field.dataType)
    return F.when(~F.isnan(value), value) if isinstance(field.dataType, DoubleType) else value


def import_table(spark: SparkSession, source: str, name: str, target: str) -> list[tuple[str, str, int, int, int]]:
    """Write the CSV export ``source`` of table ``name`` as a new typed table.

    Returns dataset, column, rows, missing and invalid fields for each column.
    Columns are found by their names in the header. Text is kept as it stands,
    line breaks and outer white space included, and repeated rows stay.
    """
    fields = SCHEMAS[name].fields
    typed = [typed_cell(field).alias(field.name) for field in fields]
    gaps = [is_missing(F.col(field.name)).alias(f"{field.name} missing") for field in fields]
    counts = [F.count(F.lit(1)).alias("rows")]
    for field in fields:
        missing = F.col(f"{field.name} missing")
        counts.append(F.count_if(missing).alias(f"{field.name} missing"))
        counts.append(F.count_if(~missing & F.col(field.name).isNull()).alias(f"{field.name} invalid"))
    account = Observation(f"import of {name}")
    table = read_csv_text(spark, source, name).select(*typed, *gaps).observe(account, *counts)
    write_table(table.select([field.name for field in fields]), target)
    found = account.get
    return [(name, field.name, found["rows"], found[f"{field.name} missing"], found[f"{field.name} invalid"]) for field in fields]


def import_exports(spark: SparkSession, source_dir: str, target_dir: str) -> DataFrame:
    """Import ``{source_dir}/{name}.csv`` of every table to ``{target_dir}/{name}.parquet``; one row per dataset and column."""
    rows = []
    for name in EXPORTS:
        rows += import_table(spark, table_path(source_dir, name, "csv"), name, table_path(target_dir, name))
    return spark.createDataFrame(rows, "dataset string, column_name string, rows long, missing long, invalid long")
