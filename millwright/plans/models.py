"""Training sets, the chronological split and the failure classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from millwright.functions.columns import minus_days, plus_seconds, utc_day
from millwright.model.bootstrap import bootstrap_coefficients
from millwright.model.classifier import FittedClassifier, SingleClassError, fit_classifier, load_classifier
from millwright.model.metrics import binary_metrics, classification_report, metric_columns
from millwright.model.split import chronological_split as split_rows
from millwright.model.statistics import SKETCH_ACCURACY, fit_feature_statistics, long_values
from millwright.operators import training as TR
from millwright.operators.normalize import known_machine_ids
from millwright.operators.quality import shape_and_nulls, union_all
from millwright.operators.ranking import global_positions
from millwright.plans import sql_fragments as S
from millwright.plans.common import output_dir, write_and_read
from millwright.session import scratch_path
from millwright.sources.readers import Tables

RISK_WINDOW_DAYS = 7.0
RISK_BUCKETS = 1 << 16


def build_multivendor_set(t: Tables, keep: list[str] | None = None) -> DataFrame:
    return TR.multivendor_training_set(t.outcomes, t.sensor_events, t.alert_readings, t.inspections, t.work_orders, keep)


def sensor_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes with vendor A history in their window and six sensor features."""
    t = Tables(spark, data_dir)
    return TR.sensor_training_set(t.outcomes, t.sensor_events)


def multivendor_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every outcome row with fifteen look-back features from four sources."""
    return build_multivendor_set(Tables(spark, data_dir))


def split_set(df: DataFrame) -> DataFrame:
    """The training set with position and split, written once for fitting and scoring."""
    return write_and_read(df.sparkSession, split_rows(df), scratch_path(df.sparkSession, "training-split"))


def multivendor_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_set(build_multivendor_set(Tables(spark, data_dir)))


def sensor_split(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return split_set(TR.sensor_training_set(t.outcomes, t.sensor_events))


def train(split: DataFrame, features: list[str]) -> FittedClassifier:
    return fit_classifier(split.where(F.col("split") == "train"), features)


# Fitted classifiers of this process, by session, input snapshot and feature list.
_FITTED: dict[tuple, FittedClassifier] = {}


def _snapshot(spark: SparkSession, data_dir: str) -> tuple:
    """Names, sizes and times of the input files, as their own file system lists them."""
    listed = []
    for name in ("outcomes", "sensor_events", "alert_readings", "inspections", "work_orders"):
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{name}.parquet")
        files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
        listed += [(str(f.getPath()), f.getLen(), f.getModificationTime()) for f in files]
    return tuple(listed)


def _trained(spark: SparkSession, data_dir: str, kind: str, make_split, features: list[str], split=None):
    key = (spark.sparkContext.applicationId, _snapshot(spark, data_dir), kind)
    if key not in _FITTED:
        _FITTED[key] = train(split if split is not None else make_split(spark, data_dir), features)
    return _FITTED[key]


def trained_multivendor(spark: SparkSession, data_dir: str, split: DataFrame | None = None) -> FittedClassifier:
    """The multi-vendor classifier for ``data_dir``, fitted once per session and
    input snapshot and shared by the jobs that score with it."""
    return _trained(spark, data_dir, "multivendor", multivendor_split, TR.MULTIVENDOR_FEATURES, split)


def trained_sensor(spark: SparkSession, data_dir: str, split: DataFrame | None = None) -> FittedClassifier:
    """The vendor A classifier for ``data_dir``, fitted once per session and input snapshot."""
    return _trained(spark, data_dir, "sensor", sensor_split, TR.SENSOR_MODEL_FEATURES, split)


def sensor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out metrics of the classifier on the six sensor features."""
    split = sensor_split(spark, data_dir)
    model = trained_sensor(spark, data_dir, split)
    return binary_metrics(model.score(split.where(F.col("split") == "test")), model.train_rows)


def multivendor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out metrics of the classifier on the fifteen multi-vendor features."""
    split = multivendor_split(spark, data_dir)
    model = trained_multivendor(spark, data_dir, split)
    return binary_metrics(model.score(split.where(F.col("split") == "test")), model.train_rows)


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each multi-vendor training row's position in time order and its split."""
    return multivendor_split(spark, data_dir).select("outcome_id", "outcome_time", "position", "split")


def target_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share per label for the whole set, the training and the test split."""
    s = multivendor_split(spark, data_dir)
    subsets = s.select(F.explode(F.array(F.lit("all"), F.col("split"))).alias("subset"), "target")
    counts = subsets.groupBy("subset", "target").agg(F.count(F.lit(1)).alias("rows"))
    totals = subsets.groupBy("subset").agg(F.count(F.lit(1)).alias("__n"))
    return counts.join(totals, "subset").select(
        "subset", "target", "rows", (F.col("rows") / F.col("__n")).alias("share")
    )


STATISTICS_SCHEMA = StructType(
    [
        StructField("feature", StringType()),
        StructField("present", LongType()),
        StructField("median", DoubleType()),
        StructField("mean", DoubleType()),
        StructField("std", DoubleType()),
        StructField("scale", DoubleType()),
    ]
)


def training_feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-split medians, means, deviations and scales per feature."""
    s = multivendor_split(spark, data_dir)
    stats = fit_feature_statistics(s.where(F.col("split") == "train"), TR.MULTIVENDOR_FEATURES)
    return spark.createDataFrame(stats.rows(), STATISTICS_SCHEMA)


def multivendor_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the fitted classifier, one per kept feature, and the intercept."""
    model = trained_multivendor(spark, data_dir)
    schema = StructType([StructField("feature", StringType()), StructField("coefficient", DoubleType())])
    return spark.createDataFrame(model.coefficient_rows(), schema)


def lookback_feature_importance(spark: SparkSession, data_dir: str, resamples: int = 500) -> DataFrame:
    """Coefficients of the fitted classifier with 95 % intervals from refits on redrawn training rows.

    Features are scaled, so the sizes compare: they show which signals drive risk.
    """
    split = multivendor_split(spark, data_dir)
    model = trained_multivendor(spark, data_dir, split)
    refits = bootstrap_coefficients(split.where(F.col("split") == "train"), model, resamples)
    low, high = np.percentile(refits, [2.5, 97.5], axis=0)
    rows = [(f, model.coefficients[f], float(a), float(b)) for f, a, b in zip(model.features, low, high)]
    return spark.createDataFrame(rows, "feature string, coefficient double, ci_low double, ci_high double")


def multivendor_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    s = multivendor_split(spark, data_dir)
    model = trained_multivendor(spark, data_dir, s)
    return model.score(s.where(F.col("split") == "test"))


def multivendor_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability and predicted class for every chronological test row."""
    return multivendor_predictions(spark, data_dir).select("position", "outcome_id", "target", "probability", "prediction")


def multivendor_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-label precision, recall, F1 and support, accuracy, macro and weighted averages."""
    return classification_report(multivendor_predictions(spark, data_dir))


def machine_failure_risk(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Each known machine's risk of an adverse outcome now, from its last seven days."""
    t = Tables(spark, data_dir)
    model = trained_multivendor(spark, data_dir)
    events = TR.lookback_events(t.sensor_events, t.alert_readings, t.inspections, t.work_orders)
    latest = events.agg(F.max("event_time_ts")).scalar()  # a scalar subquery, computed once
    machines = known_machine_ids(t.asset_register).distinct()
    anchors = machines.withColumn("outcome_time", plus_seconds(latest, 1))
    anchors = anchors.withColumn("window_start", minus_days(F.col("outcome_time"), F.lit(RISK_WINDOW_DAYS)))
    rows = TR.attach_window_features(anchors, TR.window_features(anchors, events))
    scored = model.score(rows).select(
        "machine_id", F.col("outcome_time").alias("as_of"), F.col("probability").alias("risk"),
        (F.col("probability") > 0.5).alias("predicted_adverse"),
    )
    ranked = global_positions(
        scored,
        bucket=F.floor(F.col("risk") * F.lit(RISK_BUCKETS)),
        order=[F.col("risk").desc_nulls_last(), F.col("machine_id").asc()],
        name="risk_rank",
        bucket_order=F.col("__bucket").desc_nulls_last(),
    )
    ranked = ranked.withColumn("risk_rank", F.col("risk_rank") + 1).drop("__total")
    path = output_dir(spark, "machine_failure_risk", out)
    return write_and_read(spark, ranked, path).select("machine_id", "as_of", "risk", "predicted_adverse", "risk_rank")


def risk_by_day(t: Tables, model: FittedClassifier) -> DataFrame:
    """Risk per known machine and UTC day with data, from the seven days that end with that day."""
    events = TR.lookback_events(t.sensor_events, t.alert_readings, t.inspections, t.work_orders)
    days = events.select("machine_id", utc_day("event_time_ts").alias("day")).distinct()
    days = days.join(known_machine_ids(t.asset_register).distinct(), "machine_id", "left_semi")
    anchors = days.withColumn("outcome_time", F.date_add("day", 1).cast("timestamp"))
    anchors = anchors.withColumn("window_start", minus_days("outcome_time", F.lit(RISK_WINDOW_DAYS)))
    rows = TR.attach_window_features(anchors, TR.window_features(anchors, events))
    return rows.select("machine_id", "day", model.probability().alias("risk"))


def daily_failure_risk(spark: SparkSession, data_dir: str, out: str | None = None, model_path: str | None = None) -> DataFrame:
    """Every machine's failure risk for each day of its history, by a saved classifier.

    ``model_path`` is the folder of a classifier saved earlier; without one,
    the multi-vendor classifier is fitted, saved and loaded again.
    """
    if model_path is None:
        model_path = output_dir(spark, "failure_classifier", out)
        trained_multivendor(spark, data_dir).save(spark, model_path)
    risk = risk_by_day(Tables(spark, data_dir), load_classifier(spark, model_path))
    return write_and_read(spark, risk, output_dir(spark, "daily_failure_risk", out))


WALK_FORWARD_BLOCKS = 6


def walk_forward_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the sensor-only and the multi-vendor classifier over successive periods.

    The training rows form six blocks in time order. Each block but the first
    is a test period for classifiers fitted on all blocks before it.
    """
    rows = multivendor_split(spark, data_dir)
    n = rows.count()
    blocks = rows.withColumn("block", F.floor(F.col("position") * WALK_FORWARD_BLOCKS / F.lit(max(n, 1))))
    sets = {"sensor": [f for f in TR.MULTIVENDOR_FEATURES if f.startswith("a_")], "multivendor": TR.MULTIVENDOR_FEATURES}
    sizes = {r["block"]: r["count"] for r in blocks.groupBy("block").count().collect()}
    folds = []
    for fold in range(1, WALK_FORWARD_BLOCKS):
        train_rows = sum(size for block, size in sizes.items() if block < fold)
        if not train_rows or fold not in sizes:
            continue
        past, test = blocks.where(F.col("block") < fold), blocks.where(F.col("block") == fold)
        for name, features in sets.items():
            try:
                measured = metric_columns(fit_classifier(past, features).score(test)).first()[1:]
            except SingleClassError:
                measured = (None,) * 5
            folds.append((name, fold, train_rows, sizes[fold], *measured))
    return spark.createDataFrame(
        folds,
        "feature_set string, fold int, train_rows long, test_rows long, "
        "accuracy double, precision double, recall double, f1 double, roc_auc double",
    )


def training_set_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape, nulls per column (zeros included) and label counts of the training set."""
    ts = build_multivendor_set(Tables(spark, data_dir))
    shape = shape_and_nulls(ts, "training_set", keep_zero_nulls=True).drop("dataset")
    labels = ts.groupBy("target").count().select(
        F.lit("target").alias("check_name"), F.col("target").cast("string").alias("subject"),
        F.col("count").cast("long").alias("value"),
    )
    return union_all([shape, labels])


def feature_drift_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature: train and test means, deviations, missing shares and the
    standardized mean difference."""
    s = multivendor_split(spark, data_dir)
    long = s.select(
        "split",
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in TR.MULTIVENDOR_FEATURES])
        ).alias("p"),
    ).select("split", "p.feature", "p.value")
    is_train, is_test = F.col("split") == "train", F.col("split") == "test"
    v = F.col("value")
    agg = long.groupBy("feature").agg(
        F.avg(F.when(is_train, v)).alias("train_mean"),
        F.avg(F.when(is_test, v)).alias("test_mean"),
        F.stddev_pop(F.when(is_train, v)).alias("train_std"),
        F.stddev_pop(F.when(is_test, v)).alias("test_std"),
        F.try_divide(F.count_if(is_train & v.isNull()).cast("double"), F.count_if(is_train).cast("double")).alias(
            "train_missing_share"
        ),
        F.try_divide(F.count_if(is_test & v.isNull()).cast("double"), F.count_if(is_test).cast("double")).alias(
            "test_missing_share"
        ),
    )
    den = F.sqrt((F.col("train_std") * F.col("train_std") + F.col("test_std") * F.col("test_std")) / 2)
    smd = F.when(den > 0, (F.col("test_mean") - F.col("train_mean")) / den)
    return agg.withColumn("smd", smd)


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """A one-pass sketch estimate of each feature's training median."""
    s = multivendor_split(spark, data_dir)
    train_rows = s.where(F.col("split") == "train")
    names = F.broadcast(spark.createDataFrame([(f,) for f in TR.MULTIVENDOR_FEATURES], "feature string"))
    est = long_values(train_rows, TR.MULTIVENDOR_FEATURES).groupBy("feature").agg(
        F.count(F.lit(1)).alias("present"), F.percentile_approx("value", 0.5, SKETCH_ACCURACY).alias("approx_median")
    )
    return names.join(est, "feature", "left").select(
        "feature", F.coalesce(F.col("present"), F.lit(0)).cast("long").alias("present"), "approx_median"
    )


MEAN_FEATURES = [
    "a_avg_temp", "a_max_vibration", "b_avg_power", "b_alert_count", "c_avg_days_since_service",
    "maintenance_count", "maintenance_downtime",
]


def outcome_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean look-back features per outcome type."""
    ts = build_multivendor_set(Tables(spark, data_dir), keep=["outcome_type"])
    return ts.groupBy("outcome_type").agg(
        F.count(F.lit(1)).alias("outcomes"), *[F.avg(F.col(f).cast("double")).alias(f) for f in MEAN_FEATURES]
    )



# DuckDB statements of what the jobs above return, used as test oracles.
_OUTCOMES_CTE = f"""o AS (
  SELECT outcome_id, machine_id, outcome_type, {S.ts('outcome_start_at')} AS outcome_time,
    make_timestamp(epoch_us({S.ts('outcome_start_at')}) - CAST(trunc(label_window_days * 86400000000) AS BIGINT)) AS window_start,
    CASE WHEN outcome_type IS NOT DISTINCT FROM 'no_issue' THEN 0 ELSE 1 END AS target
  FROM outcomes)"""

_SOURCES_CTE = f"""a AS (SELECT machine_id, {S.ts('event_time')} AS t, {S.num('temperature_c')} AS temp,
    {S.num('vibration_mm_s')} AS vib, confidence AS conf FROM sensor_events),
b AS (SELECT assetCode AS machine_id, {S.epoch('timestampMs')} AS t, ({S.num('temperature_f')} - 32) * 5 / 9 AS temp,
    {S.num('power_kw')} AS power, vendorConfidencePct AS conf FROM alert_readings),
c AS (SELECT machine_ref AS machine_id, {S.ts('recorded_at')} AS t, {S.num('days_since_last_service')} AS days FROM inspections),
m AS (SELECT machine_id, {S.ts('opened_at')} AS t, downtime_minutes FROM work_orders)"""


def _in_window(alias: str) -> str:
    return f"{alias}.machine_id = o.machine_id AND {alias}.t >= o.window_start AND {alias}.t < o.outcome_time"


MULTIVENDOR_TRAINING_SET_SQL = f"""WITH {_OUTCOMES_CTE},
{_SOURCES_CTE}
SELECT o.outcome_id, o.machine_id, o.outcome_time, fa.*, fb.*, fc.*, fm.*, o.target
FROM o
LEFT JOIN LATERAL (SELECT avg(temp) AS a_avg_temp, max(temp) AS a_max_temp, avg(vib) AS a_avg_vibration,
    max(vib) AS a_max_vibration, avg(conf) AS a_avg_confidence, count(*) AS a_event_count
  FROM a WHERE {_in_window('a')}) fa ON true
LEFT JOIN LATERAL (SELECT avg(temp) AS b_avg_temp, max(temp) AS b_max_temp, avg(power) AS b_avg_power,
    avg(conf) AS b_avg_confidence, count(*) AS b_alert_count
  FROM b WHERE {_in_window('b')}) fb ON true
LEFT JOIN LATERAL (SELECT avg(days) AS c_avg_days_since_service, count(*) AS c_record_count
  FROM c WHERE {_in_window('c')}) fc ON true
LEFT JOIN LATERAL (SELECT count(*) AS maintenance_count, coalesce(sum(downtime_minutes), 0) AS maintenance_downtime
  FROM m WHERE {_in_window('m')}) fm ON true"""

SENSOR_TRAINING_SET_SQL = f"""WITH {_OUTCOMES_CTE},
{_SOURCES_CTE}
SELECT o.outcome_id, o.machine_id, o.outcome_time, fa.*, o.target
FROM o
JOIN LATERAL (SELECT avg(temp) AS avg_temperature_c, max(temp) AS max_temperature_c, avg(vib) AS avg_vibration_mm_s,
    max(vib) AS max_vibration_mm_s, avg(conf) AS avg_sensor_confidence, count(*) AS event_count
  FROM a WHERE {_in_window('a')}) fa ON fa.event_count > 0"""

_SPLIT_CTE = f"""ts AS ({MULTIVENDOR_TRAINING_SET_SQL.replace('WITH ', 'WITH ', 1)}),
ranked AS (SELECT *, row_number() OVER (ORDER BY outcome_time ASC NULLS LAST, outcome_id) - 1 AS position,
    count(*) OVER () AS n FROM ts),
split AS (SELECT *, CASE WHEN position < floor(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM ranked)"""

CHRONOLOGICAL_SPLIT_SQL = f"""WITH {_SPLIT_CTE}
SELECT outcome_id, outcome_time, position, split FROM split"""

TARGET_DISTRIBUTION_SQL = f"""WITH {_SPLIT_CTE},
subsets AS (SELECT 'all' AS subset, target FROM split UNION ALL SELECT split, target FROM split)
SELECT subset, target, count(*) AS rows, count(*) / sum(count(*)) OVER (PARTITION BY subset) AS share
FROM subsets GROUP BY subset, target"""

TRAINING_SET_PROFILE_SQL = f"""WITH ts AS ({MULTIVENDOR_TRAINING_SET_SQL})
SELECT 'rows' AS check_name, NULL AS subject, count(*) AS value FROM ts
UNION ALL SELECT 'columns', NULL, 19
UNION ALL SELECT 'null_count', name, n FROM (UNPIVOT (SELECT {', '.join(f'count(*) - count({c}) AS {c}' for c in ['outcome_id', 'machine_id', 'outcome_time'] + TR.MULTIVENDOR_FEATURES + ['target'])} FROM ts) ON COLUMNS(*) INTO NAME name VALUE n)
UNION ALL SELECT 'target', CAST(target AS VARCHAR), count(*) FROM ts GROUP BY target"""

_LONG_SPLIT = "long AS (" + " UNION ALL ".join(
    f"SELECT split, '{f}' AS feature, CAST({f} AS DOUBLE) AS value FROM split" for f in TR.MULTIVENDOR_FEATURES
) + ")"

FEATURE_DRIFT_TRAIN_TEST_SQL = f"""WITH {_SPLIT_CTE},
{_LONG_SPLIT},
agg AS (SELECT feature,
    avg(value) FILTER (WHERE split = 'train') AS train_mean, avg(value) FILTER (WHERE split = 'test') AS test_mean,
    stddev_pop(value) FILTER (WHERE split = 'train') AS train_std, stddev_pop(value) FILTER (WHERE split = 'test') AS test_std,
    (count(*) FILTER (WHERE split = 'train' AND value IS NULL)) / nullif(count(*) FILTER (WHERE split = 'train'), 0) AS train_missing_share,
    (count(*) FILTER (WHERE split = 'test' AND value IS NULL)) / nullif(count(*) FILTER (WHERE split = 'test'), 0) AS test_missing_share
  FROM long GROUP BY feature)
SELECT *, CASE WHEN sqrt((train_std * train_std + test_std * test_std) / 2) > 0
  THEN (test_mean - train_mean) / sqrt((train_std * train_std + test_std * test_std) / 2) END AS smd FROM agg"""

TRAINING_FEATURE_STATISTICS_SQL = f"""WITH {_SPLIT_CTE},
{_LONG_SPLIT},
med AS (SELECT feature, count(value) AS present, quantile_cont(value, 0.5) AS median FROM long WHERE split = 'train' GROUP BY feature),
filled AS (SELECT l.feature, coalesce(l.value, m.median) AS v FROM long l JOIN med m USING (feature)
  WHERE l.split = 'train' AND m.median IS NOT NULL),
ms AS (SELECT feature, avg(v) AS mean, stddev_pop(v) AS std FROM filled GROUP BY feature)
SELECT med.feature, med.present, med.median, ms.mean, ms.std, CASE WHEN ms.std = 0 THEN 1.0 ELSE ms.std END AS scale
FROM med LEFT JOIN ms USING (feature)"""

OUTCOME_FEATURE_MEANS_SQL = f"""WITH ts AS ({MULTIVENDOR_TRAINING_SET_SQL}),
types AS (SELECT DISTINCT outcome_id, outcome_type FROM outcomes)
SELECT t.outcome_type, count(*) AS outcomes, {', '.join(f'avg(ts.{c}) AS {c}' for c in MEAN_FEATURES)}
FROM ts JOIN types t USING (outcome_id) GROUP BY t.outcome_type"""
