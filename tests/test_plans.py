"""Physical plans: no Cartesian products or nested-loop joins, no Python
evaluation outside the note search, and scans read only the columns needed."""

import contextlib
import io
import itertools

import pytest

from millwright.plans import alerts, fleet, health, maintenance, models, quality, sensors

JOBS = [
    (health, "machine_scores"), (quality, "normalization_summary"), (quality, "machine_id_repair_candidates"),
    (models, "multivendor_training_set"), (models, "sensor_training_set"), (models, "chronological_split"),
    (sensors, "rolling_sensor_baseline"), (sensors, "stoppage_episodes"), (sensors, "sensor_dropouts"),
    (sensors, "silent_machines"), (sensors, "approx_active_machines_per_day"),
    (maintenance, "maintenance_effectiveness"), (maintenance, "repeat_maintenance"),
    (maintenance, "last_reading_before_outcome"), (maintenance, "open_work_order_backlog"),
    (maintenance, "line_daily_kpis"), (fleet, "daily_machine_health"), (fleet, "worst_machines_per_plant"),
]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_no_cartesian_or_python(spark, sf001, module, name):
    plan = _plan(getattr(module, name)(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_note_search_uses_arrow_batches(spark, sf001):
    plan = _plan(maintenance.note_keyword_search(spark, sf001))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def test_scan_prunes_columns(spark, sf001):
    plan = _plan(health.machine_scores(spark, sf001))
    sensor_scan = [line for line in plan.splitlines() if "ReadSchema" in line and "event_id" in line]
    assert sensor_scan and "ingestion_time" not in sensor_scan[0] and "machine_status" not in sensor_scan[0]


def test_feeds_shrink_before_they_are_shuffled(spark, sf001):
    """Without broadcasts, each feed is aggregated per machine below its first exchange."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tree = _plan(health.machine_scores(spark, sf001)).split("\n\n")[0].splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    aggregated = 0
    for at, line in enumerate(tree):
        if "Scan parquet" in line:
            above = [x for x in tree[:at][::-1] if "Exchange" in x or "HashAggregate" in x]
            aggregated += "HashAggregate" in above[0]
    assert aggregated == 4  # the register alone is shuffled as it is


def test_windows_read_each_feed_once(spark, sf001):
    tree = _plan(models.sensor_training_set(spark, sf001)).split("\n\n")[0]
    assert tree.count("Scan parquet") == 3  # sensor events once; outcomes for the windows and for the rows


@pytest.mark.parametrize(
    "module,name",
    [(alerts, "alert_outcome_precision"), (models, "sensor_training_set"), (models, "multivendor_training_set"), (models, "outcome_feature_means"), (models, "training_set_profile")],
)
def test_time_blocks_are_never_broadcast(spark, sf001, module, name):
    """A small table of outcomes has many times its rows in blocks, more than the driver could hold."""
    tree = _plan(getattr(module, name)(spark, sf001)).split("\n\n")[0].splitlines()
    depth = lambda line: len(line) - len(line.lstrip(" :+-*"))
    for at, line in enumerate(tree):
        if "BroadcastExchange" in line:
            below = itertools.takewhile(lambda x: depth(x) > depth(line), tree[at + 1 :])
            assert not any("Generate" in x for x in below)
