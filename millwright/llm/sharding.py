"""Balanced shards on a consistent-hash ring with bounded loads.

Every shard owns many points (virtual nodes) on a ring. A document belongs to
the next point clockwise from its own hash. A shard takes no more than its
share; documents that meet a full shard go on clockwise to the next point whose
shard has room. So the balance is guaranteed, and a change in the number of
shards moves few documents beyond those that have to.

The ring is cut into a fixed number of cells. Documents are only counted per
cell; the walk round the ring happens on these counts, and each document finds
its shard from its place within its cell.
"""

from __future__ import annotations

import bisect
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.llm.corpus import read_table

SHARDS = 8
POINTS_PER_SHARD = 128
CELL_BITS = 16


def ring_points(shards: int, points: int = POINTS_PER_SHARD) -> list[tuple[int, int]]:
    """Cell and shard of every virtual node, clockwise."""
    cell = lambda name: int.from_bytes(sha256(name.encode()).digest()[:8]) >> (64 - CELL_BITS)
    return sorted((cell(f"{shard}/{point}"), shard) for shard in range(shards) for point in range(points))


def walk_ring(counts: dict[int, int], shards: int, slack: float = 0.0) -> list[tuple[int, int, int, int, int]]:
    """Where the documents of each cell go: ``(cell, from, to, shard, slot)`` for their places ``from`` to ``to``.

    ``slot`` is the number of documents that the shard has before. Without
    slack, sizes differ by one at most; with it, a shard may hold that much more
    than its share, and fewer documents move when shards are added.
    """
    total, points = sum(counts.values()), ring_points(shards)
    room = [total // shards + (shard < total % shards) + int(slack * total / shards) for shard in range(shards)]
    filled, parts = [0] * shards, []
    for cell in sorted(counts):
        at, placed = bisect.bisect_left(points, (cell, -1)), 0
        while placed < counts[cell]:
            shard = points[at % len(points)][1]
            if take := min(room[shard] - filled[shard], counts[cell] - placed):
                parts.append((cell, placed, placed + take, shard, filled[shard]))
                placed, filled[shard] = placed + take, filled[shard] + take
            at += 1
    return parts


def assign_shards(docs: DataFrame, shards: int = SHARDS, slack: float = 0.0) -> DataFrame:
    """``docs`` with the ``shard`` (from 0) and the ``slot`` in it (from 0, without gaps) of every row.

    A row is placed by its id and text; either may be null. Repeated rows lie
    side by side on the ring. An empty table gives an empty one.
    """
    ring = F.xxhash64("doc_id", "text")
    placed = docs.withColumn("_ring", ring).withColumn("_cell", F.shiftrightunsigned("_ring", 64 - CELL_BITS).cast("int"))
    counts = {row["_cell"]: row["count"] for row in placed.groupBy("_cell").count().collect()}  # at most 2 ** CELL_BITS rows
    parts = docs.sparkSession.createDataFrame(walk_ring(counts, shards, slack), "_part_cell int, _from long, _to long, shard int, _slot long")
    place = F.row_number().over(Window.partitionBy("_cell").orderBy("_ring")) - 1
    ranked = placed.withColumn("_place", place)
    here = (F.col("_cell") == F.col("_part_cell")) & (F.col("_place") >= F.col("_from")) & (F.col("_place") < F.col("_to"))
    return ranked.join(parts, here).withColumn("slot", F.col("_slot") + F.col("_place") - F.col("_from")).select(*docs.columns, "shard", "slot")


def _utf8(text: str) -> Column:
    return F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8")


def shard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, with its size and a checksum of its text."""
    docs = read_table(spark, data_dir, "documents").select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(_utf8("text")) + 1).cast("long").alias("size"),
        F.crc32(_utf8("text")).alias("text_crc32"),
        F.xxhash64("text").alias("text"),
    )
    law = F.lit("rows").alias("law")
    return assign_shards(docs).select("doc_id", "size", "text_crc32", law, "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
