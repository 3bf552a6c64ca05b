"""Aggregates of a machine's events over the time ranges of anchors (outcomes, work orders).

An anchor covers a time range on one machine. Spark has no range join, and
joining on the machine alone would compare every anchor with every event of its
machine (a hot machine holds a large share of all events). Instead the events
are aggregated once for every whole day, hour and minute and for every instant,
and each range is tiled by the fewest of these blocks, so that anchors and
blocks meet in one equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Time units of the block decomposition, coarsest first, in microseconds:
# days, hours and minutes; each unit is a whole number of the next.
LEVELS = (86_400_000_000, 3_600_000_000, 60_000_000)

# How a measure's partial aggregates merge across blocks.
MERGE = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}
PARTIAL = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}


def _floor_div(a: Column, unit: int) -> Column:
    """Exact floor division of a long by a positive constant."""
    return ((a - F.pmod(a, F.lit(unit))) / F.lit(unit)).cast("long")


def _ceil_div(a: Column, unit: int) -> Column:
    return -_floor_div(-a, unit)


def _tag_level(level: int):
    """One-argument lambda for ``transform`` (two arguments would be element and index)."""
    return lambda u: F.struct(F.lit(level).alias("level"), u.alias("unit"))


def _block_ranges(s: Column, e: Column) -> Column:
    """Array of (level, unit) blocks that tile the whole units inside [s, e).

    Level 0 takes the whole days inside the range; each finer level takes only
    the whole units not already inside a whole unit of the level above, which
    lie at the two ragged ends. A week has at most 7 days, 46 hours and 118
    minutes of blocks, however many readings it covers.
    """
    pieces = []
    parent = None
    for level, unit in enumerate(LEVELS):
        lo, hi = _ceil_div(s, unit), _floor_div(e, unit)
        if parent is None:
            ranges = [(lo, hi)]
        else:
            plo, phi = _ceil_div(s, parent), _floor_div(e, parent)
            ratio = parent // unit
            has_parent = plo < phi
            ranges = [
                (lo, F.when(has_parent, plo * ratio).otherwise(hi)),
                (F.when(has_parent, phi * ratio).otherwise(hi), hi),
            ]
        for a, b in ranges:
            seq = F.transform(F.sequence(a, b - 1), _tag_level(level))
            pieces.append(F.when(a < b, seq).otherwise(F.array().cast("array<struct<level:int,unit:bigint>>")))
        parent = unit
    return F.flatten(F.array(*pieces))


def _raw_edges(s: Column, e: Column) -> Column:
    """The ends of [s, e) not covered by whole units of the finest level, as
    an array of (lo, hi) micro ranges, each inside one such unit."""
    sec = LEVELS[-1]
    lo_s, hi_s = _ceil_div(s, sec), _floor_div(e, sec)
    edge = "struct<lo:bigint,hi:bigint>"
    left = F.struct(s.alias("lo"), (lo_s * sec).alias("hi"))
    right = F.struct((hi_s * sec).alias("lo"), e.alias("hi"))
    whole = F.array(F.struct(s.alias("lo"), e.alias("hi")))
    split = F.array(left, right)
    ranges = F.when(lo_s > hi_s, whole).otherwise(split)
    return F.filter(ranges.cast(f"array<{edge}>"), lambda r: r["lo"] < r["hi"])


def event_blocks(t: Column) -> Column:
    """The day, hour and minute that hold an event, and its instant within the minute."""
    none = F.lit(None).cast("long")
    whole = [F.struct(F.lit(i).alias("level"), _floor_div(t, u).alias("unit"), none.alias("at")) for i, u in enumerate(LEVELS)]
    instant = F.struct(F.lit(len(LEVELS)).alias("level"), _floor_div(t, LEVELS[-1]).alias("unit"), t.alias("at"))
    return F.array(*whole, instant)


def range_blocks(s: Column, e: Column) -> Column:
    """The whole blocks inside [s, e), and the parts of minutes at its ends."""
    none = F.lit(None).cast("long")
    whole = F.transform(_block_ranges(s, e), lambda b: F.struct(b["level"].alias("level"), b["unit"].alias("unit"), none.alias("lo"), none.alias("hi")))
    ends = F.transform(
        _raw_edges(s, e),
        lambda r: F.struct(F.lit(len(LEVELS)).alias("level"), _floor_div(r["lo"], LEVELS[-1]).alias("unit"), r["lo"].alias("lo"), r["hi"].alias("hi")),
    )
    return F.concat(whole, ends)


def windowed_aggregates(
    anchors: DataFrame,
    anchor_cols: list[str],
    key: str,
    start: str,
    end: str,
    events: DataFrame,
    time_col: str,
    measures: dict[str, tuple[str, Column]],
    start_inclusive: bool = True,
    end_inclusive: bool = False,
) -> DataFrame:
    """Aggregates of ``events`` over each anchor's time range on its key.

    ``measures`` maps an output name to (kind, column) with kind one of sum,
    count, max, min. The result has one row per anchor with at least one
    matching event: ``anchor_cols`` and the measures (counts are of matched
    rows for ``count`` of a constant).

    Events and anchors are each read once, and the work grows in proportion to
    both: an event belongs to four blocks, and a week's range to at most 173.
    Blocks outgrow what the planner expects of a small table of anchors, so they
    are merged with the events and never broadcast.
    """
    t = F.unix_micros(F.col(time_col))
    s = F.unix_micros(F.col(start)) + (0 if start_inclusive else 1)
    e = F.unix_micros(F.col(end)) + (1 if end_inclusive else 0)
    spans = anchors.where(F.col(key).isNotNull()).select(*anchor_cols, F.col(key).alias("__key"), s.alias("__s"), e.alias("__e"))
    ranges = (
        spans.where(F.col("__s") < F.col("__e"))
        .select(*anchor_cols, "__key", F.explode(range_blocks(F.col("__s"), F.col("__e"))).alias("__b"))
        .select(*anchor_cols, "__key", F.col("__b.level").alias("__level"), F.col("__b.unit").alias("__unit"), F.col("__b.lo").alias("__lo"), F.col("__b.hi").alias("__hi"))
    )
    blocks = (
        events.where(F.col(key).isNotNull() & F.col(time_col).isNotNull())
        .select(F.col(key).alias("__key"), t.alias("__t"), *[column.alias(name) for name, (_, column) in measures.items()])
        .select("__key", F.explode(event_blocks(F.col("__t"))).alias("__b"), *measures)
        .groupBy("__key", F.col("__b.level").alias("__level"), F.col("__b.unit").alias("__unit"), F.col("__b.at").alias("__at"))
        .agg(*[PARTIAL[kind](F.col(name)).alias(name) for name, (kind, _) in measures.items()])
    )
    inside = F.col("__at").isNull() | ((F.col("__at") >= F.col("__lo")) & (F.col("__at") < F.col("__hi")))
    return (
        ranges.hint("merge").join(blocks, ["__key", "__level", "__unit"])
        .where(inside)
        .groupBy(*anchor_cols)
        .agg(*[MERGE[kind](F.col(name)).alias(name) for name, (kind, _) in measures.items()])
    )
