"""After any batch the incremental table equals a full rebuild over the rows
delivered so far; a rerun skips batches already done."""

import datetime as dt
import math
import tempfile

from pyspark.sql import functions as F

from millwright.functions.columns import epoch_ms_to_timestamp, parse_utc_timestamp, utc_day
from millwright.operators import incremental as INC
from millwright.plans.common import Feeds
from millwright.plans.health import build_machine_features
from millwright.plans.incremental import incremental_feature_refresh, refresh_feature_store
from millwright.sources.readers import Tables
from millwright.sources.schemas import SCHEMAS


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: str(r[0]))


def _same(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[0] == y[0]
        for u, v in zip(x[1:], y[1:]):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-9), (x, y)
            else:
                assert u == v, (x, y)


def _delivered_features(spark, data_dir, until):
    t = Tables(spark, data_dir)

    feeds = Feeds.open(spark, data_dir)
    sensor = t.sensor_events.where(utc_day(parse_utc_timestamp("ingestion_time")) <= F.lit(until))
    alerts = t.alert_readings.where(utc_day(epoch_ms_to_timestamp("receivedAtEpochMs")) <= F.lit(until))
    from millwright.operators import features as FE
    from millwright.operators import normalize as N

    full = FE.machine_features(
        feeds.register,
        N.normalize_sensor_events(sensor, feeds.register),
        N.normalize_alert_readings(alerts, feeds.register),
        feeds.inspections,
        feeds.work_orders,
    )
    return full.select("machine_id", *INC.FEATURES)


def test_incremental_law_mid_stream_and_at_end(spark, sf001):
    store_dir = tempfile.mkdtemp(prefix="store-")
    mid = dt.date(2025, 12, 15)
    store, done = refresh_feature_store(spark, sf001, store_dir, until=mid)
    assert done == mid
    register = Tables(spark, sf001).asset_register
    _same(_rows(INC.feature_table(register, store.changelog(), mid)), _rows(_delivered_features(spark, sf001, mid)))
    # Rerun with the same bound: nothing to do.
    assert refresh_feature_store(spark, sf001, store_dir, until=mid)[1] == mid
    store, _ = refresh_feature_store(spark, sf001, store_dir)
    full = build_machine_features(Feeds.open(spark, sf001)).select("machine_id", *INC.FEATURES)
    _same(_rows(INC.feature_table(register, store.changelog())), _rows(full))


def test_deliveries_in_parts_equal_a_rebuild(spark, sf001, tmp_path):
    """Three deliveries, each followed by a refresh: days cut in the middle, undated rows first, inspections and orders in parts."""
    t = Tables(spark, sf001)
    store_dir = f"file://{tmp_path}/store"
    sensor_day = F.coalesce(utc_day(parse_utc_timestamp("ingestion_time")), F.lit(dt.date(1970, 1, 1)))
    alert_day = F.coalesce(utc_day(epoch_ms_to_timestamp("receivedAtEpochMs")), F.lit(dt.date(1970, 1, 1)))
    cut = dt.date(2025, 12, 15)

    def part(df, day, key, step):
        half = (F.col("_day") == F.lit(cut)) & (F.abs(F.hash(key)) % 2 == 0)
        rows = df.withColumn("_day", day)
        kept = {0: (F.col("_day") < F.lit(cut)) | half, 1: F.col("_day") <= F.lit(cut), 2: F.lit(True)}[step]
        return rows.where(kept).drop("_day")

    sizes = []
    for step in (0, 1, 2, 2):
        folder = str(tmp_path / f"data{len(sizes)}")
        part(t.sensor_events, sensor_day, "event_id", step).write.parquet(f"{folder}/sensor_events.parquet")
        part(t.alert_readings, alert_day, "readingId", step).write.parquet(f"{folder}/alert_readings.parquet")
        for name, key in (("inspections", "record_id"), ("work_orders", "work_order_id")):
            getattr(t, name).where(F.abs(F.hash(key)) % 3 <= step).write.parquet(f"{folder}/{name}.parquet")
        t.asset_register.write.parquet(f"{folder}/asset_register.parquet")
        table = incremental_feature_refresh(spark, folder, out=store_dir)
        full = build_machine_features(Feeds.open(spark, folder)).select("machine_id", *INC.FEATURES)
        _same(_rows(table), _rows(full))
        sizes.append(INC.FeatureStore(spark, store_dir).changelog().count())
    assert sizes[0] < sizes[1] < sizes[2] == sizes[3]


def test_rows_of_a_lagging_feed_are_merged(spark, sf001, tmp_path):
    """Vendor B is three days behind at first, and one vendor A row has a made-up arrival time far in the future."""
    t = Tables(spark, sf001)
    cut = dt.date(2025, 12, 15)
    arrival = F.when(F.col("event_id") == t.sensor_events.agg(F.min("event_id")).first()[0], F.lit("2099-01-01T00:00:00Z")).otherwise(F.col("ingestion_time"))
    sensor = t.sensor_events.withColumn("ingestion_time", arrival)
    sensor_day, alert_day = utc_day(parse_utc_timestamp("ingestion_time")), utc_day(epoch_ms_to_timestamp("receivedAtEpochMs"))
    store = INC.FeatureStore(spark, f"file://{tmp_path}/store")
    early = sensor.where((sensor_day <= F.lit(cut)) | (sensor_day > F.lit(dt.date(2098, 1, 1))))
    INC.refresh(store, early, t.alert_readings.where(alert_day <= F.lit(cut - dt.timedelta(3))), t.inspections, t.work_orders)
    INC.refresh(store, sensor, t.alert_readings, t.inspections, t.work_orders)
    full = build_machine_features(Feeds.open(spark, sf001)).select("machine_id", *INC.FEATURES)
    _same(_rows(INC.feature_table(t.asset_register, store.changelog())), _rows(full))


def test_tasks_add_up_a_bounded_number_of_rows(spark, monkeypatch):
    """More rows make more tasks, whatever the session's number of shuffle partitions, and the same sums."""
    def rows(name, values):
        fields = [f.name for f in SCHEMAS[name].fields]
        return spark.createDataFrame([tuple(v.get(f) for f in fields) for v in values], SCHEMAS[name])

    # Made-up readings of three machines over four days, some without a value or an arrival.
    time = lambda i: f"2026-01-0{i % 4 + 1}T10:00:00Z" if i % 10 else None
    sensor = rows("sensor_events", [{"event_id": f"e{i}", "machine_id": f"m{i % 3}", "ingestion_time": time(i), "temperature_c": str(i) if i % 7 else None} for i in range(90)])
    alerts, inspections, orders = rows("alert_readings", []), rows("inspections", []), rows("work_orders", [{"work_order_id": "w", "machine_id": "m1"}])
    due = {INC.FIRST_BATCH: 0} | {r["batch"]: r["rows"] for r in INC.grown_batches(sensor, alerts, spark.createDataFrame([], INC.STATE_SCHEMA)).collect()}
    assert sum(due.values()) == 90 and INC.LAST_BATCH in due
    monkeypatch.setattr(INC, "TASK_ROWS", 9)
    partials = INC.batch_partials(sensor, alerts, inspections, orders, due)
    assert partials.rdd.getNumPartitions() == 10
    got = partials.collect()
    assert len({(r["machine_id"], r["batch"]) for r in got}) == len(got)
    assert sum(r["a_rows"] for r in got) == 90 and sum(r["wo_count"] for r in got) == 1
    values = [i for i in range(90) if i % 7]
    assert (sum(r["temp_sum"] for r in got), sum(r["temp_n"] for r in got)) == (sum(values), len(values))
