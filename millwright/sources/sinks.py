"""Writers for reports and normalized tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_csv_report(df: DataFrame, path: str, sort_by: list[str] | None = None) -> None:
    """Write a new headed CSV folder.

    The rows are range-partitioned on ``sort_by`` and sorted, so the part
    files read in name order give the rows in order; a null cell is written as
    an empty field, and values keep their leading and trailing spaces.
    """
    out = df.orderBy(*sort_by) if sort_by else df
    (
        out.write.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a new Parquet table."""
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
