"""Approximate jobs stay within their stated error bounds."""

import bisect
import datetime as dt
import math
import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from millwright.operators.sketches import heavy_hitters
from millwright.plans import sensors
from millwright.plans.common import Feeds
from tests.oracle import duck
from millwright.plans import sql_fragments as S


def test_heavy_hitters_bounds_on_skewed_keys(spark):
    rnd = random.Random(11)
    keys = ["hot"] * 3000 + [f"mid{i}" for i in range(12) for _ in range(100)]
    keys += [f"tail{rnd.randrange(3000)}" for _ in range(5000)] + [None] * 50
    rnd.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "key string").repartition(8)
    got = {r.key: r.est_rows for r in heavy_hitters(df, 0.01, 0.001).collect()}
    n = sum(1 for k in keys if k is not None)
    true = {}
    for k in keys:
        if k is not None:
            true[k] = true.get(k, 0) + 1
    for k, c in true.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.009 * n:
            assert k not in got
    for k, est in got.items():
        assert true[k] <= est <= true[k] + 0.001 * n


def test_temperature_percentiles_within_rank_bounds(spark, sf001):
    got = sensors.approx_temperature_percentiles(spark, sf001).collect()
    con = duck(sf001)
    temps = con.execute(f"{S.NORMALIZED} SELECT machine_id, list(temperature_c) FROM na WHERE temperature_c IS NOT NULL GROUP BY 1").fetchall()
    values = {m: np.sort(np.array(v)) for m, v in temps}
    for r in got:
        v = values[r.machine_id]
        assert r.readings == len(v)
        for p, est in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            target = math.ceil(p * len(v))
            lo, hi = np.searchsorted(v, est, "left") + 1, np.searchsorted(v, est, "right")
            assert est in v
            assert lo - 0.01 * len(v) <= target <= hi + 0.01 * len(v)


def test_active_machines_within_bounds(spark, sf001):
    got = {(r.plant_id, r.day): r.active_machines for r in sensors.approx_active_machines_per_day(spark, sf001).collect()}
    con = duck(sf001)
    exact = con.execute(
        f"""{S.NORMALIZED},
        u AS (SELECT machine_id, event_timestamp FROM na UNION ALL SELECT machine_id, event_timestamp FROM nb
              UNION ALL SELECT machine_id, event_timestamp FROM nc),
        r AS (SELECT * FROM asset_register QUALIFY row_number() OVER (PARTITION BY machine_id) = 1)
        SELECT r.plant_id, CAST(u.event_timestamp AS DATE), count(DISTINCT u.machine_id)
        FROM u JOIN r USING (machine_id) WHERE u.event_timestamp IS NOT NULL GROUP BY ALL"""
    ).fetchall()
    assert len(exact) == len(got)
    for plant, day, n in exact:
        est = got[(plant, day)]
        if n <= 100:
            assert est == n
        assert abs(est - n) <= 0.1 * n


@pytest.mark.parametrize("share", [0.01])
def test_heavy_hitter_job_on_tables(spark, sf001, share):
    got = {r.machine_id: r.est_rows for r in sensors.approx_heavy_hitter_machines(spark, sf001).collect()}
    con = duckdb.connect()
    rows = con.execute(
        f"""SELECT k, count(*) FROM (SELECT machine_id AS k FROM read_parquet('{sf001}/sensor_events.parquet')
            UNION ALL SELECT assetCode FROM read_parquet('{sf001}/alert_readings.parquet')) WHERE k IS NOT NULL GROUP BY k"""
    ).fetchall()
    n = sum(c for _, c in rows)
    for k, c in rows:
        if c >= share * n:
            assert k in got and c <= got[k] <= c + 0.001 * n
        if c < 0.009 * n:
            assert k not in got


def test_stored_percentiles_of_any_range(spark, sf001, tmp_path):
    path = str(tmp_path / "days")
    sensors.store_daily_temperatures(spark, sf001, path)
    readings = Feeds.open(spark, sf001).sensor.where("event_timestamp IS NOT NULL AND temperature_c IS NOT NULL").withColumn("day", F.to_date("event_timestamp")).cache()
    for first, last in ((None, None), (dt.date(2025, 11, 3), dt.date(2025, 11, 3)), (dt.date(2025, 10, 20), dt.date(2026, 2, 2))):
        days = readings.where(F.col("day").between(F.lit(first or dt.date(1900, 1, 1)), F.lit(last or dt.date(9999, 1, 1))))
        values = {row["machine_id"]: sorted(row["v"]) for row in days.groupBy("machine_id").agg(F.collect_list("temperature_c").alias("v")).collect()}
        found = sensors.temperature_percentiles(spark, path, first, last).collect()
        assert {row["machine_id"] for row in found} == set(values)
        for row in found:
            own = values[row["machine_id"]]
            assert row["readings"] == len(own)
            for name, share in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
                rank, room = math.ceil(share * len(own)), max(1, 0.01 * len(own))
                assert bisect.bisect_left(own, row[name]) + 1 - room <= rank <= bisect.bisect_right(own, row[name]) + room
