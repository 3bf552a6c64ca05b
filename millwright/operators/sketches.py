"""Bounded-memory, mergeable sketches.

Quantiles use Spark's ``percentile_approx`` (a mergeable quantile summary,
combined map-side), distinct counts use the HLL sketch aggregate (exact while
a sketch is still a short coupon list), and heavy hitters use Misra-Gries
summaries built per partition and merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from millwright.session import scratch_path
from millwright.sources.sinks import write_table

HLL_LG_K = 14
# Keeps the rank error of a quantile well below one percent; a sketch then has 20 kB at most.
KLL_K = 1200

_SUMMARY_SCHEMA = StructType(
    [
        StructField("key", StringType()),
        StructField("count", LongType()),
        StructField("part_rows", LongType()),
        StructField("part_error", LongType()),
    ]
)


def _misra_gries(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """One partition's Misra-Gries summary with at most ``k`` counters.

    Each Arrow batch's exact counts are merged in; whenever more than ``k``
    counters remain, the (k+1)-th largest count is subtracted from all of them
    and the non-positive ones dropped. The total subtracted bounds how far any
    counter is below its key's true count. Emits the counters and one footer
    row (null key) with the partition's row count and that bound.
    """
    counters = pd.Series(dtype="int64")
    rows = 0
    error = 0
    for batch in batches:
        keys = batch["key"].dropna()
        rows += len(keys)
        counters = counters.add(keys.value_counts(), fill_value=0).astype("int64")
        if len(counters) > k:
            cut = int(counters.nlargest(k + 1).iloc[-1])
            error += cut
            counters = counters[counters > cut] - cut
    yield pd.DataFrame(
        {"key": counters.index.astype(str), "count": counters.values.astype("int64"), "part_rows": 0, "part_error": 0}
    )
    yield pd.DataFrame({"key": [None], "count": [0], "part_rows": [rows], "part_error": [error]})


def heavy_hitters(keys: DataFrame, min_share: float, max_overcount: float) -> DataFrame:
    """Keys holding at least ``min_share`` of all non-null values of column ``key``.

    Counters per partition: k = ceil(1 / max_overcount). A key's estimate is
    its merged counter plus the merged error bound, so it never falls below
    the true count and exceeds it by at most ``max_overcount`` x N. The data
    is read once: the summaries (k rows per partition) are written, and all
    that follows reads them.
    Returns (key, est_rows, share).
    """
    k = math.ceil(1 / max_overcount)
    summaries = keys.select(F.col("key").cast("string")).mapInPandas(
        lambda it: _misra_gries(it, k), schema=_SUMMARY_SCHEMA
    )
    spark = keys.sparkSession
    path = scratch_path(spark, "heavy-hitters")
    write_table(summaries, path)
    merged = spark.read.parquet(path).groupBy("key").agg(
        F.sum("count").alias("__count"), F.sum("part_rows").alias("__n"), F.sum("part_error").alias("__err")
    )
    footer = merged.where(F.col("key").isNull())
    n, err = footer.select("__n").scalar(), footer.select("__err").scalar()  # scalar subqueries
    est = merged.where(F.col("key").isNotNull()).select("key", "__count", n.alias("__n"), err.alias("__err"))
    est = est.select("key", (F.col("__count") + F.col("__err")).cast("long").alias("est_rows"), "__n")
    est = est.withColumn("share", F.col("est_rows") / F.col("__n"))
    return est.where(F.col("share") >= F.lit(min_share)).drop("__n")


def daily_summaries(readings: DataFrame, value: str) -> DataFrame:
    """A quantile sketch of the machine's values for each UTC day: ``machine_id``, ``day``, ``readings`` and ``summary``.

    A sketch holds few values exactly and never more than a bound, however many readings there were.
    """
    present = readings.where(F.col("event_timestamp").isNotNull() & F.col(value).isNotNull())
    return present.groupBy("machine_id", F.to_date("event_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.kll_sketch_agg_double(value, KLL_K).alias("summary")
    )


def merged_percentiles(summaries: DataFrame, keys: list[Column], ranks: list[float]) -> DataFrame:
    """``readings`` and the percentiles ``p50``, ``p95``, ... of the ``ranks``, over all summaries that share the ``keys``."""
    merged = summaries.groupBy(*keys).agg(F.sum("readings").alias("readings"), F.kll_merge_agg_double("summary", KLL_K).alias("__s"))
    found = merged.withColumn("__q", F.kll_sketch_get_quantile_double("__s", F.array(*[F.lit(rank) for rank in ranks])))
    return found.select("*", *[F.col("__q")[i].alias(f"p{rank * 100:g}") for i, rank in enumerate(ranks)]).drop("__s", "__q")
