"""Helpers shared by the end-to-end jobs."""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from millwright.operators import normalize as N
from millwright.session import scratch_path
from millwright.sources.readers import Tables
from millwright.sources.sinks import write_table


def output_dir(spark: SparkSession, name: str, out: str | None) -> str:
    """A new folder for one run of a job: inside the caller's folder when one
    is given, else under the session's checkpoint directory.

    Each run writes its own folder, so a job never removes what is already in
    a folder it was given; the newest run folder is the current output.
    """
    if not out:
        return scratch_path(spark, name)
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{out.rstrip('/')}/{name}-{stamp}-{uuid.uuid4().hex[:8]}"


def write_and_read(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table and return the table as read back.

    The returned frame's lineage starts at the written files, so later
    actions neither recompute the job nor depend on lost executors.
    """
    write_table(df, path, partition_by)
    return spark.read.parquet(path)


@dataclass
class Feeds:
    """The raw tables of one data folder and their normalized forms."""

    tables: Tables

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str, fmt: str = "parquet") -> "Feeds":
        return cls(Tables(spark, data_dir, fmt))

    @property
    def spark(self) -> SparkSession:
        return self.tables.spark

    @cached_property
    def register(self) -> DataFrame:
        return self.tables.asset_register

    @cached_property
    def sensor(self) -> DataFrame:
        return N.normalize_sensor_events(self.tables.sensor_events, self.register)

    @cached_property
    def alerts(self) -> DataFrame:
        return N.normalize_alert_readings(self.tables.alert_readings, self.register)

    @cached_property
    def inspections(self) -> DataFrame:
        return N.normalize_inspections(self.tables.inspections, self.register)

    @cached_property
    def unmatched(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The three normalized vendor feeds with rows of unknown machines, for jobs that aggregate before they join the register."""
        t = self.tables
        return (
            N.normalize_sensor_events(t.sensor_events, None),
            N.normalize_alert_readings(t.alert_readings, None),
            N.normalize_inspections(t.inspections, None),
        )

    @cached_property
    def work_orders(self) -> DataFrame:
        return self.tables.work_orders

    @cached_property
    def outcomes(self) -> DataFrame:
        return self.tables.outcomes
