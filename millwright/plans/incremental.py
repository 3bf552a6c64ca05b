"""The day-by-day refresh of the machine feature table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.columns import epoch_ms_to_timestamp, parse_utc_timestamp, utc_day
from millwright.operators import deliveries as DE
from millwright.operators import incremental as INC
from millwright.plans import sql_fragments as S
from millwright.session import scratch_path
from millwright.sources.readers import Tables


def refresh_feature_store(
    spark: SparkSession, data_dir: str, store_dir: str, until: dt.date | None = None
) -> tuple[INC.FeatureStore, dt.date | None]:
    """Apply the pending arrival-day batches of ``data_dir`` to the store."""
    t = Tables(spark, data_dir)
    store = INC.FeatureStore(spark, store_dir)
    done = INC.refresh(store, t.sensor_events, t.alert_readings, t.inspections, t.work_orders, until)
    return store, done


def incremental_feature_refresh(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The machine feature table after every arrival day has been merged in.

    ``out`` is the store: a later call with the same folder adds only what is new.
    """
    store, _ = refresh_feature_store(spark, data_dir, out or scratch_path(spark, "incremental_features"))
    return INC.feature_table(Tables(spark, data_dir).asset_register, store.changelog())


def arrival_batches(t: Tables, until: dt.date | None = None) -> dict[str, DataFrame]:
    """The raw feeds with their ``batch``: the UTC day of arrival, at most ``until``.

    Inspections and work orders have no arrival time and come first; rows whose arrival can't be read come last.
    """
    arrival = {
        "sensor_events": utc_day(parse_utc_timestamp("ingestion_time")),
        "alert_readings": utc_day(epoch_ms_to_timestamp("receivedAtEpochMs")),
        "inspections": F.lit(INC.FIRST_BATCH),
        "work_orders": F.lit(INC.FIRST_BATCH),
    }
    dated = {name: getattr(t, name).withColumn("batch", F.coalesce(day, F.lit(INC.LAST_BATCH))) for name, day in arrival.items()}
    return {name: rows.where(F.col("batch") <= F.lit(until or INC.LAST_BATCH)).withColumn("batch", F.col("batch").cast("string")) for name, rows in dated.items()}


def incremental_alert_features(spark: SparkSession, data_dir: str, out: str | None = None, until: dt.date | None = None) -> DataFrame:
    """Every machine feature after the arrival days up to ``until`` have been merged into the stored sums.

    ``out`` is the store: a later call with the same folder reads only the days that it lacks.
    """
    t = Tables(spark, data_dir)
    store = DE.DeliveryStore(spark, out or scratch_path(spark, "delivered-features"))
    DE.refresh(store, arrival_batches(t, until))
    return store.features(t.asset_register)


# DuckDB statement of the table after the last batch (the full rebuild), used as a test oracle.
INCREMENTAL_FEATURE_REFRESH_SQL = f"""{S.NORMALIZED},
{S.MACHINE_FEATURES_CTE}
SELECT machine_id, {', '.join(INC.FEATURES)} FROM mf"""

INCREMENTAL_ALERT_FEATURES_SQL = f"""{S.NORMALIZED},
{S.MACHINE_FEATURES_CTE}
SELECT * FROM mf"""
