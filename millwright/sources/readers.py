"""Readers for the raw tables, always with a declared schema.

Parquet sources are read with the declared schema after checking that the
file carries every declared column (a missing column would otherwise read as
silent nulls). Headed CSV sources are read as all-text and converted by name
with ``try_cast``, so a bad cell becomes null instead of failing the job.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from millwright.session import ensure_utc
from millwright.sources.schemas import SCHEMAS


class MissingColumnsError(ValueError):
    """A source lacks columns its declared schema requires."""


def _check_columns(name: str, present: list[str], schema: StructType) -> None:
    missing = [f.name for f in schema.fields if f.name not in set(present)]
    if missing:
        raise MissingColumnsError(f"{name}: missing required columns {missing}")


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(data_dir, f"{name}.{fmt}")


def read_parquet_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    schema = SCHEMAS[name]
    present = spark.read.parquet(path).columns
    _check_columns(name, present, schema)
    return spark.read.schema(schema).parquet(path)


def _typed(field: StructField) -> Column:
    """A text cell as its column's type; what is no value of it, NaN included, is missing."""
    if isinstance(field.dataType, StringType):
        return F.col(field.name)
    value = F.col(field.name).try_cast(field.dataType)
    return F.when(~F.isnan(value), value) if isinstance(field.dataType, DoubleType) else value


def read_csv_text(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Headed CSV with all its columns as text, kept exactly; quoted fields may span lines.

    Files of one folder must agree in their header; an empty field is null.
    """
    header = spark.read.option("header", True).csv(path).columns
    _check_columns(name, header, SCHEMAS[name])
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(StructType([StructField(c, StringType(), True) for c in header]))
        .csv(path)
    )


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Headed CSV; cells converted by name.

    Text is kept exactly, spaces included; an empty field reads as missing, and
    so does the text ``nan`` in a column of numbers.
    """
    return read_csv_text(spark, path, name).select([_typed(f).alias(f.name) for f in SCHEMAS[name].fields])


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table ``{data_dir}/{name}.{fmt}`` with its declared schema."""
    ensure_utc(spark)
    path = table_path(data_dir, name, fmt)
    if fmt == "parquet":
        return read_parquet_table(spark, path, name)
    if fmt == "csv":
        return read_csv_table(spark, path, name)
    raise ValueError(f"unsupported format {fmt!r}")


class Tables:
    """Lazy access to the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet"):
        self.spark = ensure_utc(spark)
        self.data_dir = data_dir
        self.fmt = fmt

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name, self.fmt)
        raise AttributeError(name)

    asset_register: DataFrame
    sensor_events: DataFrame
    alert_readings: DataFrame
    inspections: DataFrame
    work_orders: DataFrame
    outcomes: DataFrame
    vibration_frequencies: DataFrame
    alert_types: DataFrame
