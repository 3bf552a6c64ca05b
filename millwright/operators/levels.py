"""Level history of a series: where its values moved to a new mean.

A series is cut where the running sum of deviations from its mean strays
furthest, if it strays further than chance allows, and both parts are tested
alike. Values travel in blocks, one per key and hour. Parts that fit in memory
are finished in one task each. Longer ones are tested in passes over all of
them at once: each block reports how far its own running sum goes, and a small
table with one row per hour adds what came before. No task therefore holds a
long series, and both ways make the same cuts.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from millwright.functions.columns import utc_hour
from millwright.session import scratch_path

# The 5% bound of the largest excursion of a Brownian bridge.
THRESHOLD = 1.36
# Longest part that one task finishes alone: 16 MB of times and values.
TASK_VALUES = 1_000_000
# Sums this close, relative to their size, count as equal; rounding makes no larger difference.
TIE = 1e-11

HOUR_MICROS = 3_600_000_000
EXCURSION = ["total", "squares", "highest", "lowest"]


def cut_levels(values: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """The levels of one series as (start, end) positions, in order."""
    todo, levels = [(0, len(values))], []
    while todo:
        start, end = todo.pop()
        part = values[start:end]
        deviation = part - part.mean()
        strayed = np.abs(np.cumsum(deviation))
        furthest = strayed.max()
        if part.min() < part.max() and furthest > threshold * np.sqrt(deviation @ deviation):
            cut = start + 1 + int(np.argmax(strayed >= furthest * (1 - TIE)))
            todo += [(cut, end), (start, cut)]
        else:
            levels.append((start, end))
    return levels


@pandas_udf(StructType([StructField(c, DoubleType()) for c in EXCURSION]))
def _excursion(values: pd.Series, mean: pd.Series) -> pd.DataFrame:
    """How a block's running sum of deviations ends, and how far it goes either way."""
    rows = []
    for block, m in zip(values, mean):
        deviation = block - m
        running = np.cumsum(deviation)
        rows.append((running[-1], deviation @ deviation, running.max(), running.min()))
    return pd.DataFrame(rows, columns=EXCURSION)


@pandas_udf(IntegerType())
def _values_before_cut(values: pd.Series, mean: pd.Series, before: pd.Series, bound: pd.Series) -> pd.Series:
    """The number of values up to the first at which the running sum reaches ``bound``."""
    reached = [np.abs(b + np.cumsum(v - m)) >= x for v, m, b, x in zip(values, mean, before, bound)]
    return pd.Series([int(np.argmax(r)) + 1 for r in reached], dtype="int32")


def _split_long(pieces: DataFrame, long: DataFrame, part: list[str], threshold: float) -> tuple[DataFrame, DataFrame]:
    """Test every long part once: the cuts found, and the pieces of the parts they make."""
    tested = pieces.join(long.select(*part, "level_mean", "varies"), part)
    hours = tested.select(*part, "hour", "varies", _excursion("values", "level_mean").alias("e")).select(*part, "hour", "varies", "e.*")
    whole = Window.partitionBy(*part)
    earlier = whole.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.withColumn("before", F.coalesce(F.sum("total").over(earlier), F.lit(0.0)))
    hours = hours.withColumn("strayed", F.greatest(F.abs(F.col("before") + F.col("highest")), F.abs(F.col("before") + F.col("lowest"))))
    hours = hours.withColumns({"furthest": F.max("strayed").over(whole), "spread": F.sqrt(F.sum("squares").over(whole))})
    bound = F.col("furthest") * (1 - TIE)
    far = F.col("varies") & (F.col("furthest") > threshold * F.col("spread")) & ~F.isnan("furthest")
    cuts = hours.where(far & (F.col("strayed") >= bound)).groupBy(*part).agg(
        F.min("hour").alias("cut_hour"), F.min_by("before", "hour").alias("before"), F.first(bound).alias("bound")
    )
    cuts = cuts.join(long.select(*part, "level_mean"), part)
    size = F.size("values")
    first = F.when(F.col("hour") < F.col("cut_hour"), size).when(F.col("hour") > F.col("cut_hour"), 0).otherwise(F.col("reached"))
    split = pieces.join(cuts, part).withColumn("reached", _values_before_cut("values", "level_mean", "before", "bound")).withColumn("first", first)

    def side(name: str, start, length):
        return F.struct(
            F.concat("part", F.lit(name)).alias("part"), "hour", (F.col("offset") + start).alias("offset"),
            F.slice("times", start + 1, length).alias("times"), F.slice("values", start + 1, length).alias("values"),
        )

    sides = F.array(side("a", F.lit(0), F.col("first")), side("b", F.col("first"), size - F.col("first")))
    children = split.select(*part[:-1], F.explode(sides).alias("s")).select(*part[:-1], "s.*").where(size > 0)
    return cuts, children


def level_history(
    df: DataFrame, keys: list[str], ts: str, tie: str, value: str, threshold: float = THRESHOLD, task_values: int = TASK_VALUES
) -> DataFrame:
    """The levels of each key's values in the order of (``ts``, ``tie``).

    Returns ``keys`` with level_no (from 1), level_start, level_end, readings
    and level_mean. Rows without a time or value are left out, and equal values
    are never parted by a cut of their own. ``task_values`` bounds what one
    task holds; it doesn't change the result.
    """
    spark = df.sparkSession
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*keys).schema)
    part = [*keys, "part"]
    rows = df.where(F.col(ts).isNotNull() & F.col(value).isNotNull())
    in_order = F.array_sort(F.collect_list(F.struct(F.unix_micros(ts).alias("t"), F.col(tie).alias("id"), F.col(value).cast("double").alias("v"))))
    blocks = rows.groupBy(*keys, utc_hour(ts).alias("hour")).agg(in_order.alias("r"))
    pieces = blocks.select(
        *keys, F.lit("").alias("part"), "hour", F.lit(0).alias("offset"), F.col("r.t").alias("times"), F.col("r.v").alias("values")
    )

    def finish(group: pd.DataFrame) -> pd.DataFrame:
        row = group.iloc[0]
        times, values = row["times"], row["values"]
        found = cut_levels(values, threshold)
        starts = np.array([a for a, _ in found])
        hours = times[starts] // HOUR_MICROS * HOUR_MICROS
        out = pd.DataFrame({k: [row[k]] * len(found) for k in keys})
        # The part's first hour may have begun in another part.
        out["offset"] = starts - np.searchsorted(times, hours) + np.where(hours <= times[0], row["offset"], 0)
        out["start"], out["end"] = times[starts], [times[b - 1] for _, b in found]
        out["readings"] = [b - a for a, b in found]
        out["level_mean"] = [values[a:b].mean() for a, b in found]
        return out

    levels = []
    while True:
        path = scratch_path(spark, "level-pieces")
        pieces.write.parquet(path)
        pieces = spark.read.parquet(path)
        total = F.aggregate("values", F.lit(0.0), lambda a, v: a + v)
        parts = pieces.groupBy(*part).agg(
            F.min_by("offset", "hour").alias("offset"),
            F.min(F.get("times", F.lit(0))).alias("start"),
            F.max(F.element_at("times", -1)).alias("end"),
            F.sum(F.size("values")).alias("readings"),
            (F.sum(total) / F.sum(F.size("values"))).alias("level_mean"),
            (F.min(F.array_min("values")) < F.max(F.array_max("values"))).alias("varies"),
        )
        long = parts.where(F.col("readings") > task_values)
        any_long = not long.isEmpty()
        short = pieces.join(long.select(*part), part, "left_anti") if any_long else pieces
        joined = short.groupBy(*part).agg(F.array_sort(F.collect_list(F.struct("hour", "offset", "times", "values"))).alias("r"))
        joined = joined.select(*part, F.col("r")[0].offset.alias("offset"), F.flatten("r.times").alias("times"), F.flatten("r.values").alias("values"))
        levels.append(joined.groupBy(*part).applyInPandas(finish, f"{kinds}, offset int, start long, end long, readings long, level_mean double"))
        if not any_long:
            break
        cuts, pieces = _split_long(pieces, long, part, threshold)
        levels.append(long.join(cuts.select(*part), part, "left_anti").drop("part", "varies"))
    found = reduce(DataFrame.unionByName, levels)
    number = F.row_number().over(Window.partitionBy(*keys).orderBy("start", "offset"))
    return found.select(
        *keys, number.alias("level_no"), F.timestamp_micros("start").alias("level_start"), F.timestamp_micros("end").alias("level_end"),
        "readings", "level_mean",
    )
