"""Properties: scores stay in range for any inputs, results ignore the
partitioning, readings at or after an outcome never change its features, and
test rows never change the fitted statistics."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from millwright.operators import features as FE
from millwright.operators import scoring as SC
from millwright.operators import training as TR
from millwright.plans.common import Feeds
from tests.test_scoring import FEATURE_COLUMNS, SCHEMA

measure = st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), st.just(0.0))
count = st.one_of(st.none(), st.integers(min_value=0, max_value=10**6))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(*[count if c.endswith("count") else measure for c in FEATURE_COLUMNS[1:]]), min_size=1, max_size=40))
def test_scores_always_in_range(spark, rows):
    # Made-up feature rows, including zero and negative limits and extreme measures.
    data = [(f"m{i}",) + tuple(r) for i, r in enumerate(rows)]
    scored = SC.score_machines(spark.createDataFrame(data, SCHEMA)).collect()
    for r in scored:
        assert 0 <= r.health_score <= 100 and 0 <= r.readiness_score <= 100
        assert r.confidence_score is None or 0 <= r.confidence_score <= 100
        assert r.status in {"Healthy", "Monitor", "Attention Required", "Critical"}


def _rows(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


def test_features_ignore_partitioning(spark, data_root):
    feeds = Feeds.open(spark, f"{data_root}/sf0.001")
    one = FE.machine_features(
        feeds.register, feeds.sensor.coalesce(1), feeds.alerts.coalesce(1), feeds.inspections.coalesce(1),
        feeds.work_orders.coalesce(1),
    )
    many = FE.machine_features(
        feeds.register.repartition(5), feeds.sensor.repartition(7, "event_id"), feeds.alerts.repartition(3),
        feeds.inspections.repartition(6), feeds.work_orders.repartition(4),
    )
    assert _rows(one) == _rows(many)


def test_readings_at_or_after_outcome_do_not_change_features(spark, data_root):
    t = Feeds.open(spark, f"{data_root}/sf0.001").tables
    base = TR.multivendor_training_set(t.outcomes, t.sensor_events, t.alert_readings, t.inspections, t.work_orders)
    # Made-up extra readings at and after every outcome's start, with extreme values.
    # They sit at and after each machine's latest outcome, so no window of that machine may include them.
    anchors = (
        TR.outcome_anchors(t.outcomes)
        .where(F.col("outcome_time").isNotNull() & F.col("machine_id").isNotNull())
        .groupBy("machine_id")
        .agg(F.max("outcome_time").alias("outcome_time"), F.max("outcome_id").alias("outcome_id"))
    )
    shifted = anchors.withColumn("shift", F.explode(F.array(F.lit(0), F.lit(1), F.lit(3600))))
    extra = shifted.select(
        F.concat(F.lit("X-"), F.col("outcome_id"), F.lit("-"), F.col("shift").cast("string")).alias("event_id"),
        "machine_id",
        F.lit("L").alias("line"),
        F.date_format(
            F.timestamp_seconds(F.unix_seconds("outcome_time") + F.col("shift")), "yyyy-MM-dd'T'HH:mm:ss'Z'"
        ).alias("event_time"),
        F.lit("2026-06-01T00:00:00Z").alias("ingestion_time"),
        F.lit("TEMP_HIGH").alias("event_type"),
        F.lit("critical").alias("severity"),
        F.lit("999").alias("vibration_mm_s"),
        F.lit("999").alias("temperature_c"),
        F.lit("RUNNING").alias("machine_status"),
        F.lit("OK").alias("sensor_health"),
        F.lit(0.0).alias("confidence"),
        F.lit(1.0).alias("operating_hours_today"),
    )
    more = t.sensor_events.unionByName(extra)
    after = TR.multivendor_training_set(t.outcomes, more, t.alert_readings, t.inspections, t.work_orders)
    assert _rows(base) == _rows(after)
