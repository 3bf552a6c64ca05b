"""The machine health jobs: features, scores and the health report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from millwright.operators import features as FE
from millwright.operators import scoring as SC
from millwright.plans import sql_fragments as F
from millwright.plans.common import Feeds, output_dir, write_and_read
from millwright.session import files_at
from millwright.sources.sinks import write_csv_report

REPORT_SCHEMA = StructType(
    [
        StructField("machine_id", StringType()),
        StructField("plant_id", StringType()),
        StructField("line_id", StringType()),
        StructField("machine_type", StringType()),
        StructField("criticality", StringType()),
        StructField("health_score", IntegerType()),
        StructField("confidence_score", DoubleType()),
        StructField("readiness_score", IntegerType()),
        StructField("status", StringType()),
    ]
)


def build_machine_features(feeds: Feeds) -> DataFrame:
    return FE.machine_features(feeds.register, *feeds.unmatched, feeds.work_orders)


def build_health_report(feeds: Feeds) -> DataFrame:
    return SC.score_machines(build_machine_features(feeds)).select(*SC.REPORT_COLUMNS)


def machine_features(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One feature row per register row over all history, written as a table."""
    feeds = Feeds.open(spark, data_dir)
    return write_and_read(spark, build_machine_features(feeds), output_dir(spark, "machine_features", out))


def machine_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """machine_id with health, confidence and readiness scores and status."""
    feeds = Feeds.open(spark, data_dir)
    scored = SC.score_machines(build_machine_features(feeds))
    return scored.select("machine_id", "health_score", "confidence_score", "readiness_score", "status")


def health_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The health report, written as a headed CSV folder sorted by machine_id.

    Returns the report as read back from the written CSV.
    """
    feeds = Feeds.open(spark, data_dir)
    path = output_dir(spark, "health_report", out)
    write_csv_report(build_health_report(feeds), path, sort_by=["machine_id"])
    return read_health_report(spark, path)


def latest_health_report(spark: SparkSession, out: str) -> DataFrame:
    """The current report: that of the last run of ``health_report`` into ``out`` that finished."""
    done = files_at(spark, f"{out.rstrip('/')}/health_report-*/_SUCCESS")
    if not done:
        raise FileNotFoundError(f"no finished health report in {out}")
    newest = max(done, key=lambda f: (f.getModificationTime(), str(f.getPath())))
    return read_health_report(spark, str(newest.getPath().getParent()))


def read_health_report(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .schema(REPORT_SCHEMA)
        .csv(path)
    )


def health_penalty_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points lost or earned per rule, one column per rule."""
    feeds = Feeds.open(spark, data_dir)
    return SC.penalty_breakdown(build_machine_features(feeds))


# DuckDB statements of what the jobs above return, used as test oracles.
MACHINE_FEATURES_SQL = f"""{F.NORMALIZED},
{F.MACHINE_FEATURES_CTE}
SELECT * FROM mf"""

MACHINE_SCORES_SQL = f"""{F.NORMALIZED},
{F.MACHINE_FEATURES_CTE},
{F.SCORED_CTE}
SELECT machine_id, health_score, confidence_score, readiness_score, {F.status_expr('health_score')} AS status
FROM scored"""

HEALTH_REPORT_SQL = f"""{F.NORMALIZED},
{F.MACHINE_FEATURES_CTE},
{F.SCORED_CTE}
SELECT machine_id, plant_id, line_id, machine_type, criticality, health_score, confidence_score,
       readiness_score, {F.status_expr('health_score')} AS status
FROM scored"""

HEALTH_PENALTY_BREAKDOWN_SQL = f"""{F.NORMALIZED},
{F.MACHINE_FEATURES_CTE}
SELECT machine_id, {', '.join(f'CAST({e} AS INTEGER) AS {n}' for n, e in F.PENALTY_EXPRS.items())},
       CAST({F.AVAILABILITY_EXPR} AS INTEGER) AS availability_points,
       CAST({F.COVERAGE_EXPR} AS INTEGER) AS vendor_coverage,
       CAST({F.CONF_TIER_EXPR} AS INTEGER) AS confidence_tier_points
FROM mf"""
