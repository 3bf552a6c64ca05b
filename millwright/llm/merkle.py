"""A manifest that proves which rows a dataset holds: hash trees over the rows of every group.

Every row is a leaf. The leaves of a group, in order, are hashed three by three
until one digest, the group's root, is left; the group roots are hashed alike to
one root for the dataset. A row's proof holds the digests next to it on every
level, so that the row and the proof give the root again and any change to the
row shows.

The position of a leaf, written in base three, is its way through the tree.
``BLOCK_LEVELS`` digits make a block. Within blocks the digits are grouped away
one after the other, each time nesting the nodes as structs in their parent, so
a block is one row of bounded size. The blocks are the leaves of the next tree,
and so on. When the top is known, every block is unfolded into the proofs of its
rows. A group of any size is thus spread over many tasks, and only whole
blocks, never rows, are joined with what lies above them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.llm.corpus import staged

ARITY = 3
# A block has at most ARITY ** BLOCK_LEVELS nodes.
BLOCK_LEVELS = 6
NO_STEPS = "cast(array() AS array<struct<left:string,right:string>>)"


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of a row: each value as its UTF-8 byte count, a colon and its text, or ``-`` for null."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts)), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the digests beside its way up give."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def siblings_digest(path: Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf's neighbours upwards."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def ranked(leaves: DataFrame) -> DataFrame:
    """Number the leaves (``group``, ``order``, ``digest``, ``item``) of every group from 0 (``rank``) and add their number ``n``.

    Rows are sorted over many partitions; only the row counts of the partitions
    are summed up per group.
    """
    order = ["group", "order", "digest"]
    placed = leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    placed = staged(placed, "ordered-leaves").withColumn("part", F.shiftright("at", 33))
    before = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("group", "part").agg(F.count("*").alias("rows"), F.min("at").alias("first"))
    parts = parts.select(
        F.col("group").alias("g"),
        F.col("part").alias("p"),
        (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(Window.partitionBy("group")).alias("n"),
    )
    joined = placed.join(parts, placed["group"].eqNullSafe(parts["g"]) & (placed["part"] == parts["p"]))
    return joined.select("group", "n", (F.col("at") + F.col("shift")).alias("rank"), "digest", "item")


def rolled_up(nodes: DataFrame, levels: int) -> DataFrame:
    """One row per block of ranked nodes: its ``digest`` and, nested below it, all its nodes (``kids``)."""
    digits = [f"d{level}" for level in range(levels)]
    digit = lambda level: F.expr(f"cast(rank div {ARITY**level} % {ARITY} AS int)")
    rows = nodes.select("group", "n", F.expr(f"rank div {ARITY**levels}").alias("block"), *(digit(i).alias(d) for i, d in enumerate(digits)), F.struct("digest", "item").alias("node"))
    rows = rows.repartition("group", "block")
    for level, own in enumerate(digits):
        keys = ["group", "n", "block", *digits[level + 1 :]]
        kids = F.array_sort(F.collect_list(F.struct(F.col(own).alias("digit"), "node.*")))
        rows = rows.groupBy(*keys).agg(kids.alias("kids"))
        # A level with a single node is the top already.
        parent = F.when(F.col("n") > ARITY**level, F.sha2(joined_digests(F.col("kids")), 256)).otherwise(F.col("kids")[0]["digest"])
        rows = rows.select(*keys, F.struct(parent.alias("digest"), "kids").alias("node"))
    return rows.select("group", "n", "block", "node.*")


def joined_digests(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda node: node["digest"]), "")


def unfolded(kids: Column, level: int, above: Column) -> Column:
    """Array of all nodes at the bottom of ``kids``, each with its ``path`` to the root; ``above`` is the way from ``kids`` on."""

    def below(kid: Column, at: Column) -> Column:
        left, right = joined_digests(F.slice(kids, F.lit(1), at)), joined_digests(F.slice(kids, at + 2, F.lit(ARITY)))
        step = F.when(F.col("n") > ARITY**level, F.array(F.struct(left.alias("left"), right.alias("right")))).otherwise(F.expr(NO_STEPS))
        path = F.concat(step, above)
        return unfolded(kid["kids"], level - 1, path) if level else F.array(F.struct(kid["item"].alias("item"), kid["digest"].alias("digest"), path.alias("path")))

    return F.flatten(F.transform(kids, below))


def proven(nodes: DataFrame, levels: int, groups: bool = True) -> DataFrame:
    """``group``, ``item``, ``digest``, ``path``, ``subroot`` and ``root`` of every ranked node.

    ``groups``: the roots of the groups are hashed to a common root; without it the nodes are one group.
    """
    blocks = staged(rolled_up(nodes, levels), "blocks")
    size, largest = ARITY**levels, blocks.agg(F.max("n")).first()[0] or 0
    if largest > size:
        upper = blocks.select("group", F.expr(f"(n + {size - 1}) div {size}").alias("n"), F.col("block").alias("rank"), "digest", F.struct("block").alias("item"))
        upper = proven(upper, levels, groups).select(F.col("group").alias("g"), F.col("item.block").alias("b"), F.col("path").alias("above"), "subroot", "root")
        blocks = blocks.join(upper, blocks["group"].eqNullSafe(upper["g"]) & (blocks["block"] == upper["b"]))
    elif groups:
        upper = ranked(blocks.select(F.lit("").alias("group"), F.col("group").alias("order"), "digest", F.struct("group").alias("item")))
        upper = proven(upper, levels, groups=False).select(F.col("item.group").alias("g"), F.col("path").alias("above"), "root")
        blocks = blocks.join(upper, blocks["group"].eqNullSafe(upper["g"])).withColumn("subroot", F.col("digest"))
    else:
        blocks = blocks.withColumns({"above": F.expr(NO_STEPS), "subroot": F.col("digest"), "root": F.col("digest")})
    rows = blocks.select("group", "subroot", "root", F.explode(unfolded(F.col("kids"), levels - 1, F.col("above"))).alias("row"))
    return rows.select("group", "row.*", "subroot", "root")


def manifest(rows: DataFrame, group: str, order: str, fields: list[str], carried: list[Column], levels: int = BLOCK_LEVELS) -> DataFrame:
    """The ``carried`` columns of every row with its ``leaf``, its proof ``path``, its group's ``subroot`` and the ``root``.

    A leaf covers the ``fields``. Within a group leaves ascend by ``order``, nulls
    first; rows that agree in it by their digests, so repeated rows each keep a
    leaf. Groups ascend by name, a null one first. Other columns are ignored.
    An empty table gives an empty manifest.
    """
    leaf = row_digest([rows[name] for name in fields])
    leaves = rows.select(rows[group].alias("group"), rows[order].alias("order"), leaf.alias("digest"), F.struct(*carried).alias("item"))
    return proven(ranked(leaves), levels).select("item.*", F.col("digest").alias("leaf"), "path", "subroot", "root")
