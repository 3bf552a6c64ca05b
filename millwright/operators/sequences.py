"""Order-dependent operators over each machine's readings.

Runs of consecutive flagged readings, gaps between readings, trailing time
windows and "latest reading before" lookups all need each machine's readings
in time order. Partitioning a window by machine alone would put a hot
machine's whole history in one task, so every operator here works per
(machine, hour) and then stitches hours together through a small per-hour
table (one row per machine and hour) windowed by machine. No task has to hold
more than one machine-hour of readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.columns import utc_hour

UNBOUNDED = Window.unboundedPreceding


def label_runs(df: DataFrame, key: str, ts: str, tie: str, flag: Column) -> DataFrame:
    """Give each row of a run of consecutive flagged rows its run's identity.

    Rows are ordered per ``key`` by (``ts``, ``tie``); a null flag counts as
    false and ends a run. Adds ``__f`` (the flag), ``run_start`` (struct of the
    first row's ts and tie, null for unflagged rows) and ``next_ts`` (the time
    of the next row of the same key, null for the last).
    """
    order = F.struct(F.col(ts), F.col(tie))
    x = df.withColumns({"__hour": utc_hour(F.col(ts)), "__f": F.coalesce(flag, F.lit(False))})
    w = Window.partitionBy(key, "__hour").orderBy(ts, tie)
    upto = w.rowsBetween(UNBOUNDED, 0)
    x = x.withColumns(
        {
            "__prev_f": F.lag("__f").over(w),
            "__next_ts": F.lead(ts).over(w),
            "__breaks_before": F.sum(F.when(~F.col("__f"), 1).otherwise(0)).over(upto),
        }
    )
    starts = F.col("__f") & ~F.coalesce(F.col("__prev_f"), F.lit(False))
    x = x.withColumn("__local_start", F.last(F.when(starts, order), ignorenulls=True).over(upto))
    per_hour = x.groupBy(key, "__hour").agg(
        F.max_by("__f", order).alias("__last_f"),
        F.bool_and("__f").alias("__all_f"),
        F.min(ts).alias("__first_ts"),
        F.max_by(F.when(F.col("__f"), F.col("__local_start")), order).alias("__trailing_start"),
    )
    wh = Window.partitionBy(key).orderBy("__hour")
    prev_last = F.coalesce(F.lag("__last_f").over(wh), F.lit(False))
    per_hour = per_hour.withColumns({"__prev_last_f": prev_last, "__is_break": ~(F.col("__all_f") & prev_last)})
    per_hour = per_hour.withColumn(
        "__open_start",
        F.last(F.when(F.col("__is_break"), F.struct(F.col("__trailing_start").alias("s"))), ignorenulls=True)
        .over(wh.rowsBetween(UNBOUNDED, 0))
        .getField("s"),
    )
    per_hour = per_hour.select(
        key,
        "__hour",
        "__prev_last_f",
        F.lag("__open_start").over(wh).alias("__carried"),
        F.lead("__first_ts").over(wh).alias("__next_first_ts"),
    )
    joined = x.join(per_hour, [key, "__hour"])
    continues = (F.col("__breaks_before") == 0) & F.col("__prev_last_f")
    run_start = F.when(F.col("__f"), F.when(continues, F.col("__carried")).otherwise(F.col("__local_start")))
    out = joined.withColumns({"run_start": run_start, "next_ts": F.coalesce("__next_ts", "__next_first_ts")})
    return out.drop(
        "__hour", "__prev_f", "__next_ts", "__breaks_before", "__local_start", "__prev_last_f", "__carried",
        "__next_first_ts",
    )


def gaps(df: DataFrame, key: str, ts: str, min_gap_micros: int) -> DataFrame:
    """Consecutive distinct timestamps of a key more than ``min_gap_micros`` apart.

    Returns (key, gap_start, gap_end). Gaps inside an hour come from a window
    over that hour; gaps across hours from the per-hour first and last times.
    """
    times = df.select(key, ts).where(F.col(ts).isNotNull()).distinct().withColumn("__hour", utc_hour(F.col(ts)))
    w = Window.partitionBy(key, "__hour").orderBy(ts)
    within = times.select(key, F.lag(ts).over(w).alias("gap_start"), F.col(ts).alias("gap_end"))
    per_hour = times.groupBy(key, "__hour").agg(F.min(ts).alias("__first"), F.max(ts).alias("__last"))
    wh = Window.partitionBy(key).orderBy("__hour")
    across = per_hour.select(key, F.lag("__last").over(wh).alias("gap_start"), F.col("__first").alias("gap_end"))
    both = within.unionByName(across).where(F.col("gap_start").isNotNull())
    span = F.unix_micros(F.col("gap_end")) - F.unix_micros(F.col("gap_start"))
    return both.where(span > F.lit(min_gap_micros))


def trailing_mean(df: DataFrame, key: str, ts: str, value: str, length_micros: int, mean: str, count: str) -> DataFrame:
    """Add the mean and number of non-null values in each row's trailing window (t - length, t].

    Every value is added at its own time and taken off again ``length_micros``
    later, so both columns are running totals and the work is linear however
    many rows a window holds. Totals are decimals, which don't drift: values
    count to 12 places, and those of 10^16 or more count as missing.
    """
    amount = F.col(value).try_cast("decimal(28,12)")
    arrivals = df.withColumns(
        {"__at": F.col(ts), "__own": F.lit(True), "__amount": amount, "__rows": F.when(amount.isNotNull(), 1).otherwise(0)}
    )
    expiries = arrivals.where(F.col("__amount").isNotNull()).select(
        key,
        F.timestamp_micros(F.unix_micros("__at") + F.lit(length_micros)).alias("__at"),
        F.lit(False).alias("__own"),
        (-F.col("__amount")).alias("__amount"),
        F.lit(-1).alias("__rows"),
    )
    changes = arrivals.unionByName(expiries, allowMissingColumns=True).withColumn("__hour", utc_hour("__at"))
    upto = Window.partitionBy(key, "__hour").orderBy("__at").rangeBetween(UNBOUNDED, Window.currentRow)
    running = changes.withColumns({"__total": F.sum("__amount").over(upto), "__n": F.sum("__rows").over(upto)})
    earlier = Window.partitionBy(key).orderBy("__hour").rowsBetween(UNBOUNDED, -1)
    per_hour = changes.groupBy(key, "__hour").agg(F.sum("__amount").alias("__a"), F.sum("__rows").alias("__r"))
    per_hour = per_hour.select(
        key, "__hour", F.sum("__a").over(earlier).alias("__total_before"), F.sum("__r").over(earlier).alias("__n_before")
    )
    joined = running.where(F.col("__own")).join(per_hour, [key, "__hour"])
    n = F.col("__n") + F.coalesce("__n_before", F.lit(0))
    total = F.coalesce("__total", F.lit(0)) + F.coalesce("__total_before", F.lit(0))
    return joined.select(*df.columns, F.when(n > 0, total.cast("double") / n).alias(mean), n.alias(count))


def latest_before(
    anchors: DataFrame,
    events: DataFrame,
    key: str,
    anchor_ts: str,
    anchor_id: str,
    event_ts: str,
    event_id: str,
    payload: list[str],
) -> DataFrame:
    """For each anchor, the latest event of its key strictly before its time.

    Ties on event time go to the smallest ``event_id``. Returns
    (anchor_id, last) where ``last`` is a struct of ``payload`` or null.
    Anchors and events are merged into one stream per (key, hour); an anchor
    takes the last event seen before it that hour, or else the last event of
    the latest earlier hour, found on the per-hour table.
    """
    ev = events.where(F.col(key).isNotNull() & F.col(event_ts).isNotNull()).select(
        F.col(key).alias("__k"),
        F.col(event_ts).alias("__t"),
        F.lit(1).alias("__kind"),
        F.col(event_id).alias("__eid"),
        F.lit(None).cast("string").alias("__aid"),
        F.struct(*[F.col(c) for c in payload]).alias("__payload"),
    )
    an = anchors.where(F.col(key).isNotNull() & F.col(anchor_ts).isNotNull()).select(
        F.col(key).alias("__k"),
        F.col(anchor_ts).alias("__t"),
        F.lit(0).alias("__kind"),
        F.lit(None).cast("string").alias("__eid"),
        F.col(anchor_id).cast("string").alias("__aid"),
        F.lit(None).cast(ev.schema["__payload"].dataType).alias("__payload"),
    )
    stream = ev.unionByName(an).withColumn("__hour", utc_hour(F.col("__t")))
    # At one instant anchors come first (strictly before); among events at one
    # instant the smallest id comes last, so it is the one carried forward.
    w = Window.partitionBy("__k", "__hour").orderBy(F.col("__t"), F.col("__kind"), F.col("__eid").desc())
    stream = stream.withColumns(
        {
            "__carry": F.last("__payload", ignorenulls=True).over(w.rowsBetween(UNBOUNDED, 0)),
            "__rn": F.row_number().over(w),
        }
    )
    per_hour = stream.groupBy("__k", "__hour").agg(F.max_by("__carry", "__rn").alias("__hour_last"))
    wh = Window.partitionBy("__k").orderBy("__hour").rowsBetween(UNBOUNDED, -1)
    per_hour = per_hour.select("__k", "__hour", F.last("__hour_last", ignorenulls=True).over(wh).alias("__before"))
    hits = stream.where(F.col("__kind") == 0).join(per_hour, ["__k", "__hour"])
    return hits.select(F.col("__aid").alias(anchor_id), F.coalesce("__carry", "__before").alias("last"))


def latest_other_at_or_before(df: DataFrame, key: str, ts: str, row_id: str) -> DataFrame:
    """For each row, the latest other row of its key at or before its time.

    "Latest" orders by (ts, row_id), so among rows at the row's own instant the
    one with the larger id wins. Adds ``previous`` = struct(ts, row_id) of that
    row, or null. Rows are windowed per (key, hour); earlier hours contribute
    through the per-hour maximum, carried forward on the per-hour table.
    """
    me = F.struct(F.col(ts).alias("t"), F.col(row_id).alias("id"))
    x = df.where(F.col(ts).isNotNull()).withColumns({"__hour": utc_hour(F.col(ts)), "__me": me})
    by_time = Window.partitionBy(key, "__hour").orderBy(F.unix_micros(F.col(ts))).rangeBetween(UNBOUNDED, 0)
    by_order = Window.partitionBy(key, "__hour").orderBy(ts, row_id)
    x = x.withColumns({"__top": F.max("__me").over(by_time), "__prev": F.lag("__me").over(by_order)})
    same_day = F.when(F.col("__top") != F.col("__me"), F.col("__top")).otherwise(F.col("__prev"))
    per_hour = x.groupBy(key, "__hour").agg(F.max("__me").alias("__hour_max"))
    wh = Window.partitionBy(key).orderBy("__hour")
    per_hour = per_hour.select(key, "__hour", F.lag("__hour_max").over(wh).alias("__before"))
    out = x.join(per_hour, [key, "__hour"]).withColumn("previous", F.coalesce(same_day, F.col("__before")))
    return out.drop("__hour", "__me", "__top", "__prev", "__before")
