"""The stored feature table equals a full rebuild after every delivery, however rows are cut into batches."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from millwright.operators import features, normalize
from millwright.operators.deliveries import FEATURES, DeliveryStore, refresh
from millwright.plans.incremental import arrival_batches, incremental_alert_features
from millwright.sources.readers import Tables


def rebuilt(register, feeds):
    feeds = {name: rows.drop("batch") for name, rows in feeds.items()}
    return features.machine_features(
        register,
        normalize.normalize_sensor_events(feeds["sensor_events"], register),
        normalize.normalize_alert_readings(feeds["alert_readings"], register),
        normalize.normalize_inspections(feeds["inspections"], register),
        feeds["work_orders"],
    )


def assert_same(found, wanted):
    assert found.columns == wanted.columns
    found, wanted = (sorted(map(tuple, table.collect()), key=lambda row: str(row[:12])) for table in (found, wanted))
    assert len(found) == len(wanted)
    for a, b in zip(found, wanted):
        assert all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) if isinstance(x, float) and y is not None else x == y for x, y in zip(a, b)), (a, b)


@pytest.fixture(scope="module")
def tables(spark, odd):
    return Tables(spark, odd)


def by_arrival(tables):
    """Arrival days, in three deliveries."""
    cuts = [dt.date(2025, 11, 20), dt.date(2026, 1, 31), None]
    return [arrival_batches(tables, until) for until in cuts]


def by_chance(tables):
    """Any row in any batch, so that copies of a row come in different ones and rows come late."""
    batch = F.floor(F.rand(5) * 3).cast("int")
    dealt = {name: getattr(tables, name).withColumn("batch", batch).persist() for name in FEATURES}
    return [{name: rows.where(F.col("batch") <= last).withColumn("batch", F.col("batch").cast("string")) for name, rows in dealt.items()} for last in range(3)]


@pytest.mark.parametrize("cut", [by_arrival, by_chance])
def test_table_equals_a_rebuild_after_every_delivery(spark, tables, tmp_path, cut):
    store, register = DeliveryStore(spark, f"file://{tmp_path}/store"), tables.asset_register
    for feeds in cut(tables):
        assert refresh(store, feeds) > 0
        assert_same(store.features(register), rebuilt(register, feeds))
    # Finished batches that come again are skipped.
    assert refresh(store, feeds) == 0
    # A run that stopped before it recorded its batches leaves nothing behind.
    store.partials("work_orders").write.parquet(f"{store.root}/work_orders/run=stopped")
    assert_same(store.features(register), rebuilt(register, feeds))


def test_a_later_call_adds_the_missing_days(spark, sf001, tmp_path):
    folder = str(tmp_path / "store")
    early = incremental_alert_features(spark, sf001, folder, dt.date(2025, 12, 15))
    tables = Tables(spark, sf001)
    assert_same(early, rebuilt(tables.asset_register, arrival_batches(tables, dt.date(2025, 12, 15))))
    assert_same(incremental_alert_features(spark, sf001, folder), rebuilt(tables.asset_register, arrival_batches(tables)))
