"""The tree of shared beginnings of conversations.

Conversations that start with the same turns share a node for each of these
turns; what a model has read once for a node need not be read again for the
others. Every node reports its conversations, children and leaves, and the words
that sharing saves below it.

Different conversations are sorted by their turns, so those below a node stand
together, and the turns that neighbours share (their common prefix) tell where a
node ends. The sorted rows are read in blocks. In a block every prefix looks for
its left and right end on its own, by binary search in a sparse table of range
minima over the common prefixes; no stack and no order between prefixes is
needed. All figures of a node are sums or minima over its rows, so the few nodes
that reach over a block's edge are added up from their blocks. A node shared by
any number of conversations is therefore never gathered in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwright.llm.corpus import staged

# Turns, and the root of each conversation, in one block of the sorted rows.
BLOCK_TURNS = 1 << 17
WORD = r"[^\x20\x09-\x0D]+"
NODES = (
    "key binary, depth long, parent binary, open boolean, parent_open boolean, conv_id long, parent_conv_id long,"
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, the position ``at`` of each turn from 0, its ``turn_key`` (a hash of role and text) and ``words``.

    Turns without a number come first; equal numbers are ordered by role and text. Null roles and texts are empty.
    """
    rows = conversations.where(conversations["conv_id"].isNotNull()).select(
        conversations["conv_id"].cast("long").alias("conv_id"),
        conversations["turn"].alias("turn"),
        *(F.coalesce(conversations[name], F.lit("")).alias(name) for name in ("role", "text")),
    )
    position = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")) - 1
    key = F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))
    return rows.select("conv_id", position.alias("at"), key.alias("turn_key"), F.regexp_count("text", F.lit(WORD)).alias("words"))


def turn_lists(turns: DataFrame) -> DataFrame:
    """One row per conversation with its ``turns`` in order."""
    return turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("at", "turn_key", "words"))).alias("turns"))


def prefix_keys(conversations: DataFrame) -> DataFrame:
    """``path``: a key for each prefix of a conversation, equal for equal prefixes; ``read``: the words in it."""

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, reads = [], []
            for turns in batch["turns"]:
                path, key = [], b""
                for turn in turns.values.field("turn_key").to_pylist():
                    key = hashlib.blake2b(key + turn, digest_size=16).digest()
                    path.append(key)
                paths.append(path)
                reads.append(np.cumsum(turns.values.field("words").to_numpy(), dtype=np.int64))
            ends = [path[-1] if path else b"" for path in paths]
            columns = [batch["conv_id"], pa.array(ends, pa.binary()), pa.array(paths, pa.list_(pa.binary())), pa.array(reads, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "end", "path", "read"])

    return conversations.select("conv_id", "turns").mapInArrow(chain, "conv_id long, end binary, path array<binary>, read array<long>")


def hashed_members(ends: DataFrame) -> DataFrame:
    """Per ``end``: how many conversations end there (``copies``), the smallest, and the hash of their ids in ascending order.

    Ids are sorted over all tasks and joined to pieces of text first; only the pieces of an end go through one hash.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            end, ids = batch["end"].to_pylist(), batch["conv_id"].to_pylist()
            starts = [i for i in range(len(end)) if i == 0 or end[i] != end[i - 1]]
            runs = [ids[a:b] for a, b in zip(starts, [*starts[1:], len(ids)])]
            columns = [[end[i] for i in starts], [run[0] for run in runs], [len(run) for run in runs], [",".join(map(str, run)) for run in runs]]
            types = [pa.binary(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["end", "least", "copies", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, least, copies, state = None, 0, 0, None
        row = lambda: pa.RecordBatch.from_pydict({"end": pa.array([last], pa.binary()), "least": [least], "copies": [copies], "ends_sha256": [state.hexdigest()]})
        for batch in batches:
            done = []
            for end, first, count, ids in zip(*(batch[name].to_pylist() for name in ("end", "least", "copies", "ids"))):
                if end == last:
                    state.update(b"," + ids.encode())
                    copies += count
                else:
                    if state:
                        done.append(row())
                    last, least, copies, state = end, first, count, hashlib.sha256(ids.encode())
            if done:
                yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
        if state:
            yield row()

    order = ["end", "conv_id"]
    pieces = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(join, "end binary, least long, copies long, ids string")
    return pieces.repartition("end").sortWithinPartitions("end", "least").mapInArrow(digest, "end binary, least long, copies long, ends_sha256 string")


def with_neighbours(paths: DataFrame) -> DataFrame:
    """The different conversations in order (``at``), with the turns each shares with the one ``before`` and ``after`` it; -1 without one."""
    placed = paths.repartitionByRange("path").sortWithinPartitions("path").withColumn("at", F.monotonically_increasing_id())
    placed = staged(placed, "sorted-conversations").withColumn("part", F.shiftright("at", 33))
    # The rows at the edges of the parts, one of each per part, find their neighbours in the next ones.
    edges = placed.groupBy("part").agg(F.min_by("path", "at").alias("first"), F.max_by("path", "at").alias("last"))
    every = Window.orderBy("part")
    edges = edges.select(F.col("part").alias("p"), F.lag("last").over(every).alias("earlier"), F.lead("first").over(every).alias("later"))
    own = Window.partitionBy("part").orderBy("at")
    rows = placed.withColumns({"previous": F.lag("path").over(own), "next": F.lead("path").over(own)})
    rows = rows.join(edges, rows["part"] == edges["p"])
    # Keys stand for whole prefixes, so equal ones are the common prefix.
    shared = lambda near, far: F.coalesce(F.size(F.array_intersect("path", F.coalesce(near, far))), F.lit(-1)).cast("long")
    columns = ["at", "path", "read", "least", "copies", "ends_sha256"]
    return rows.select("part", *columns, shared("previous", "earlier").alias("before"), shared("next", "later").alias("after"))


class RangeMinimum:
    """A sparse table: minima over all ranges whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.rows = [values]
        while 2 << (len(self.rows) - 1) <= len(values):
            half, last = 1 << (len(self.rows) - 1), self.rows[-1]
            self.rows.append(np.minimum(last[:-half], last[half:]))

    def over(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The minimum of ``left`` to ``right``, both included."""
        power = np.frexp((right - left + 1).astype(np.float64))[1] - 1
        out = np.empty(len(left), self.rows[0].dtype)
        for k in np.unique(power):
            row, of = self.rows[k], power == k
            out[of] = np.minimum(row[left[of]], row[right[of] - (1 << k) + 1])
        return out

    def extents(self, at: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How far left and right of each ``at`` neighbours go on sharing ``least``; value i belongs between i - 1 and i."""
        left, right, size = at.copy(), at.copy(), len(self.rows[0])
        for k in range(len(self.rows) - 1, -1, -1):
            step, row = 1 << k, self.rows[k]
            low = left - step + 1
            left = np.where((low >= 1) & (row[np.maximum(low, 0)] >= least), left - step, left)
            fits = right + step < size
            right = np.where(fits & (row[np.where(fits, right + 1, 0)] >= least), right + step, right)
        return left, right


def block_nodes(block: dict[str, np.ndarray], path: np.ndarray, read: np.ndarray) -> dict[str, np.ndarray]:
    """The nodes of consecutive rows. ``path`` and ``read`` hold the turns of all rows, one after the other, behind a root each."""
    before, after, length, copies = (block[name] for name in ("before", "after", "length", "copies"))
    size, start = len(length), np.cumsum(length + 1) - length - 1
    shared, smallest = RangeMinimum(before), RangeMinimum(block["least"])

    row = np.repeat(np.arange(size), length + 1)
    depth = np.arange(len(row)) - start[row]
    left, right = shared.extents(row, depth)
    # Rows below a node all find the same ends; the first one reports it.
    first = left == row
    row, depth, right = row[first], depth[first], right[first]
    up_left, up_right = shared.extents(row, np.maximum(depth - 1, 0))
    goes_on = lambda left, right, depth: (before[left] >= depth) | ((right == size - 1) & (after[-1] >= depth))

    sums = lambda values: np.concatenate([[0], np.cumsum(values)])
    total = lambda values: sums(values)[right + 1] - sums(values)[row]
    words = read[start + length]
    above = read[start[row] + np.maximum(depth - 1, 0)]
    convs = total(copies)
    new = before[row] < depth
    # A row brings the nodes that the one before it lacks.
    fresh = words - read[start + np.maximum(before, 0)]
    once = total(fresh) + np.where(new, words[row] - above - fresh[row], 0)
    branch = np.sort((before + 1) * size + np.arange(size))
    branches = np.searchsorted(branch, (depth + 1) * size + right, "right") - np.searchsorted(branch, (depth + 1) * size + row)
    return {
        "key": path[start[row] + depth],
        "depth": depth,
        "parent": np.where(depth > 0, path[start[row] + np.maximum(depth - 1, 0)], None),
        "open": goes_on(row, right, depth),
        "parent_open": (depth > 0) & goes_on(up_left, up_right, depth - 1),
        "conv_id": smallest.over(row, right),
        "parent_conv_id": smallest.over(up_left, up_right),
        "n_convs": convs,
        "n_children": branches + (new & (length[row] > depth)),
        "n_leaves": total((after < length).astype(np.int64)),
        "saved_tokens": total(copies * words) - convs * above - once,
        "ends_sha256": np.where(depth == length[row], block["ends_sha256"][row], None),
    }


def nodes_of_blocks(rows: DataFrame, block_turns: int) -> DataFrame:
    """Nodes with their figures; an ``open`` one reaches over the edge of its block and is listed by each of its blocks."""

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = {name: batch[name].to_numpy(zero_copy_only=False) for name in ("at", "before", "after", "least", "copies", "ends_sha256")}
            column["length"] = np.diff(batch["path"].offsets.to_numpy()).astype(np.int64)
            ends, low = np.cumsum(column["length"] + 1), 0
            breaks = np.append(np.flatnonzero(np.diff(column["at"]) != 1) + 1, len(ends))
            while low < len(ends):
                high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + block_turns, "right")))
                high = min(high, int(breaks[np.searchsorted(breaks, low, "right")]))
                part = batch.slice(low, high - low)
                roots = np.concatenate([[0], np.cumsum(column["length"][low:high])[:-1]])
                path = np.insert(np.array(part["path"].flatten().to_pylist(), object), roots, b"")
                read = np.insert(part["read"].flatten().to_numpy(), roots, 0)
                found = block_nodes({name: values[low:high] for name, values in column.items()}, path, read)
                binary = {name: pa.array(found[name], pa.binary()) for name in ("key", "parent")}
                yield pa.RecordBatch.from_pydict(found | binary | {"ends_sha256": pa.array(found["ends_sha256"], pa.string())})
                low = high

    return rows.mapInArrow(solve, NODES)


def conversation_trie(conversations: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per node of the prefix trie over rows of ``conv_id`` and ``turns`` (see ``turn_lists``; may be empty).

    ``conv_id``: the smallest member, that is, conversation that starts with the
    node's turns; ``depth``: their number, 0 for the root; ``parent_conv_id``:
    the parent's smallest member, null for the root; ``n_convs``, ``n_children``
    and ``n_leaves``: members, children, and childless nodes below (a childless
    node is its own leaf); ``saved_tokens``: words of the last turn of each node
    from here down, for each member but the first; ``ends_sha256``: hash of the
    comma-joined ids of the members that end here. Equal conversations share all
    their nodes. A conversation must fit in a row, at 28 bytes a turn. An empty
    table gives no nodes.
    """
    paths = staged(prefix_keys(conversations), "conversation-paths")
    different = paths.groupBy("end").agg(F.first("path").alias("path"), F.first("read").alias("read")).join(hashed_members(paths), "end")
    # Rows of a part stay together and in order; where they don't, a block ends.
    rows = with_neighbours(different).repartition("part").sortWithinPartitions("at")
    nodes = staged(nodes_of_blocks(rows, block_turns), "trie-nodes")
    figures = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    merged = nodes.where("open").groupBy("key", "depth", "parent").agg(F.min("conv_id").alias("conv_id"), *(F.sum(name).alias(name) for name in figures), F.max("ends_sha256").alias("ends_sha256"))
    merged = staged(merged, "merged-nodes")
    columns = ["conv_id", "depth", "parent_conv_id", *figures, "ends_sha256"]
    parents = merged.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    settled = nodes.where("NOT open AND NOT parent_open").withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("parent_conv_id")))
    hanging = nodes.where("NOT open AND parent_open").drop("parent_conv_id").select(*merged.columns).unionByName(merged).join(parents, "parent", "left")
    none = F.sha2(F.lit(""), 256)
    return settled.select(*columns).unionByName(hanging.select(*columns)).withColumn("ends_sha256", F.coalesce("ends_sha256", none))
