"""Streaming jobs: resuming from the checkpoint after a stop gives the batch result."""

import os
import tempfile
import time

from millwright.operators import features as FE
from millwright.operators import normalize as N
from millwright.sources.schemas import SCHEMAS
from millwright.streaming import jobs


def _register(spark):
    rows = [("M1", "P1", "L1", "Press", "High", None, "O", "ACTIVE", 30.0, 80.0, 8.0, 20.0)]
    rows.append(rows[0])  # a repeated register row
    rows.append(("M2", "P1", "L2", "Pump", "Low", None, "O", "ACTIVE", 30.0, 90.0, 6.0, 10.0))
    return spark.createDataFrame(rows, SCHEMAS["asset_register"])


def _sensor_batches():
    """Made-up sensor rows in two deliveries: repeats, a re-delivery, junk
    numbers and times, an unknown and a null machine."""
    first = [
        ("E1", "M1", "L1", "2026-01-01T00:10:00Z", "2026-01-01T00:10:05Z", "ROUTINE", "low", "5.0", "70.0", "RUNNING", "OK", 0.9, 1.0),
        ("E1", "M1", "L1", "2026-01-01T00:10:00Z", "2026-01-01T00:10:05Z", "ROUTINE", "low", "5.0", "70.0", "RUNNING", "OK", 0.9, 1.0),
        ("E2", "M1", "L1", "2026-01-01T00:20:00Z", "2026-01-01T00:20:05Z", "VIB_HIGH", "high", "NA", "12,5", "RUNNING", "OK", 0.5, 1.0),
        ("E3", "mx", "L1", "2026-01-01T00:30:00Z", "2026-01-01T00:30:05Z", "ROUTINE", "low", "1.0", "10.0", "RUNNING", "OK", 0.1, 1.0),
    ]
    second = [
        ("E4", "M2", "L2", "not-a-time", "2026-01-01T05:00:00Z", "ROUTINE", None, "3.0", "60.0", "IDLE", "OK", None, 2.0),
        ("E5", "M1", "L1", "2026-01-01T01:00:00Z", "2026-01-01T06:30:00Z", "TEMP_HIGH", "high", "6.0", "90.0", "RUNNING", "OK", 0.7, 1.0),
        ("E5", "M1", "L1", "2026-01-01T01:00:00Z", "2026-01-01T07:30:00Z", "TEMP_HIGH", "high", "6.0", "90.0", "RUNNING", "OK", 0.7, 1.0),
        ("E6", None, "L1", "2026-01-01T01:10:00Z", "2026-01-01T01:10:05Z", "ROUTINE", "low", "1.0", "10.0", "RUNNING", "OK", 0.2, 1.0),
    ]
    return first, second


def _land(spark, rows, landing, name, stamp):
    staged = tempfile.mkdtemp(prefix="staged-")
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(staged)
    os.makedirs(landing, exist_ok=True)
    for p in os.listdir(staged):
        if p.startswith("part-"):
            target = os.path.join(landing, f"{stamp}-{p}")
            os.rename(os.path.join(staged, p), target)
            os.utime(target, (time.time() + stamp, time.time() + stamp))


def _rows(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


def test_sensor_features_resume_equals_batch(spark):
    register = _register(spark)
    first, second = _sensor_batches()
    root = tempfile.mkdtemp(prefix="stream-")
    landing, out, ckpt = f"{root}/landing", f"{root}/out", f"{root}/ckpt"
    _land(spark, first, landing, "sensor_events", 1)
    jobs.run_sensor_features(spark, landing, register, out, ckpt)
    _land(spark, second, landing, "sensor_events", 2)
    streamed = jobs.run_sensor_features(spark, landing, register, out, ckpt)
    batch = FE.sensor_features(N.normalize_sensor_events(spark.createDataFrame(first + second, SCHEMAS["sensor_events"]), register))
    assert _rows(streamed.select(*batch.columns)) == _rows(batch)


def test_hourly_windows_divert_late_rows(spark):
    register = _register(spark)
    first, second = _sensor_batches()
    root = tempfile.mkdtemp(prefix="stream-")
    landing, out, ckpt = f"{root}/landing", f"{root}/out", f"{root}/ckpt"
    _land(spark, first, landing, "sensor_events", 1)
    jobs.run_hourly_windows(spark, landing, register, out, ckpt)
    _land(spark, second, landing, "sensor_events", 2)
    windows = {(r.machine_id, r.window_start.hour): r for r in jobs.run_hourly_windows(spark, landing, register, out, ckpt).collect()}
    # E1 (once) and E2 fall in hour 0 and arrive in time; E5 first arrives 4.5 h after its window closed.
    assert set(windows) == {("M1", 0)}
    assert windows[("M1", 0)].readings == 2 and windows[("M1", 0)].avg_temperature_c == 70.0
    late = {r.event_id for r in spark.read.parquet(f"{out}/late").collect()}
    assert late == {"E4", "E5"}


def test_row_that_lands_late_but_arrived_in_time_is_counted(spark):
    """Made-up rows: the second file brings a row for a window that the first file's clock has closed."""
    register = _register(spark)
    event = ("E1", "M1", "L1", "2026-01-01T00:10:00Z", "2026-01-01T00:10:05Z", "ROUTINE", "low", "5.0", "70.0", "RUNNING", "OK", 0.9, 1.0)
    clock = ("E2", "M1", "L1", "2026-01-01T09:00:00Z", "2026-01-01T09:00:05Z", *event[5:])
    missed = ("E3", "M1", "L1", "2026-01-01T00:50:00Z", "2026-01-01T01:30:00Z", *event[5:8], "80.0", *event[9:])
    root = tempfile.mkdtemp(prefix="stream-")
    for stamp, rows in enumerate([[event, clock], [missed]], 1):
        _land(spark, rows, f"{root}/landing", "sensor_events", stamp)
        result = jobs.run_hourly_windows(spark, f"file://{root}/landing", register, f"file://{root}/out", f"file://{root}/ckpt")
    got = {r.window_start.hour: (r.readings, r.avg_temperature_c) for r in result.collect()}
    assert got == {0: (2, 75.0), 9: (1, 70.0)}
    closed = spark.read.parquet(f"{root}/out/windows").orderBy("batch").collect()
    assert [(r.window_start.hour, r.readings) for r in closed] == [(0, 1), (0, 2)]
    assert spark.read.parquet(f"{root}/out/late").count() == 0


def test_seen_ids_are_merged_in_bounded_tasks(spark, monkeypatch):
    """Made-up rows: twelve events, two of them seen before and one delivered twice."""
    monkeypatch.setattr(jobs, "TASK_ROWS", 5)
    batch = spark.createDataFrame([(f"E{i % 12}", i) for i in range(13)], "event_id string, ingestion_ts long")
    fresh = jobs.first_deliveries(batch, spark.createDataFrame([("E3",), ("E7",)], "event_id string"))
    assert sorted(fresh.collect()) == sorted((f"E{i}", i) for i in range(12) if i not in (3, 7))
    assert "Broadcast" not in fresh._jdf.queryExecution().executedPlan().toString()
    assert fresh.rdd.getNumPartitions() == 3


def test_alert_ingest_exactly_once(spark):
    register = _register(spark)
    a = [("R1", "M1", "L1", 1767225600000, 1767225601000, "OK", 1, "0.5", "212", "10", True, "good", 80.0)]
    b = [a[0], ("R2", "M9", "L1", 1767225700000, 1767225701000, "TMP_WARN", 3, "bad", "100", "1", True, "good", 70.0)]
    b.append(("R3", "M2", "L2", None, None, "VIB_WARN", 4, "0.7", "50", "", True, "fair", 60.0))
    root = tempfile.mkdtemp(prefix="stream-")
    landing, out, ckpt = f"{root}/landing", f"file://{root}/out", f"file://{root}/ckpt"
    _land(spark, a, landing, "alert_readings", 1)
    jobs.run_alert_ingest(spark, landing, register, out, ckpt)
    _land(spark, b, landing, "alert_readings", 2)
    table = jobs.run_alert_ingest(spark, landing, register, out, ckpt)
    got = {r.readingId: r for r in table.collect()}
    assert sorted(got) == ["R1", "R3"]
    assert got["R1"].temperature_c == 100.0 and got["R3"].power_kw is None
    rejects = [(r.readingId, r.assetCode) for r in spark.read.parquet(f"{out}/rejects").collect()]
    assert rejects == [("R2", "M9")]


def test_continuous_health_report_equals_batch(spark, data_root):
    from pyspark.sql import functions as F

    from millwright.plans.common import Feeds
    from millwright.plans.health import build_health_report
    from millwright.sources.readers import Tables
    from millwright.sources.schemas import RECORD_ID

    data = f"{data_root}/sf0.001"
    t = Tables(spark, data)
    root = tempfile.mkdtemp(prefix="live-")
    landings = {name: f"{root}/landing/{name}" for name in jobs.FEEDS}

    def land_half(name, half, stamp):
        rows = getattr(t, name).where(F.abs(F.hash(RECORD_ID[name])) % 2 == half)
        staged = tempfile.mkdtemp(prefix="staged-")
        rows.coalesce(1).write.mode("overwrite").parquet(staged)
        os.makedirs(landings[name], exist_ok=True)
        for p in os.listdir(staged):
            if p.startswith("part-"):
                target = os.path.join(landings[name], f"{stamp}-{p}")
                os.rename(os.path.join(staged, p), target)
                os.utime(target, (time.time() + stamp, time.time() + stamp))

    for name in jobs.FEEDS:
        land_half(name, 0, 1)
    queries = jobs.start_health_report(spark, landings, t.asset_register, f"file://{root}/out", f"file://{root}/ckpt", "1 second")
    try:
        for q in queries:
            q.processAllAvailable()
        for name in jobs.FEEDS:
            land_half(name, 1, 2)
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    live = jobs.read_latest(spark, f"{root}/out/report")
    assert _rows(live.select(*build_health_report(Feeds.open(spark, data)).columns)) == _rows(
        build_health_report(Feeds.open(spark, data))
    )
