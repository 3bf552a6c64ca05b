"""Near copies of texts by SimHash fingerprints of 64 bits.

Every bit of a text's fingerprint is the majority of that bit in the hashes of
its word shingles, so texts that share most shingles differ in few bits. Texts
link when their fingerprints differ in at most ``RADIUS`` bits.

Different fingerprints are dealt to shards in several ways: cut into blocks of
bits, two fingerprints within the radius agree on all but ``RADIUS`` blocks at
least, so each choice of the other blocks is one way to deal, and a pair within
the radius meets in a shard for one of them. Every shard holds a BK-tree: a node's
children are keyed by their Hamming distance to it, and a search follows only
the edges that the triangle inequality leaves. A shard that very many
fingerprints fall in is cut into trees of bounded size, and each is sent to all
parts of its shard. What leaves a search are not pairs but each fingerprint's
smallest known relative, as many rows as fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.components import components
from millwright.llm.corpus import keyed_texts, read_table, staged
from millwright.llm.text_arrays import NON_SPACE, Words, pieces, signed, words_of

SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
BITS = 64
# Fingerprints that a shard should hold, and that a tree holds at most on average.
SHARD_PRINTS, TREE_PRINTS = 128, 1024
# Queries that walk a tree at once.
WALKERS = 1024

# The bits of a byte, each in a byte of its own, so that up to 255 of them add up without a carry.
SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64).ravel()
RUN = 255


def spaced(words: Words) -> tuple[bytes, np.ndarray, np.ndarray]:
    """All words joined by single spaces, and where each starts and ends."""
    size = words.end - words.start
    end = np.cumsum(size + 1) - 1
    start = end - size
    joined = np.full(int(end[-1]) + 1 if len(end) else 0, 32, np.uint8)
    shift = np.repeat(words.start - start, size)
    at = np.arange(len(shift)) + np.repeat(start - (np.cumsum(size) - size), size)
    joined[at] = words.data[at + shift]
    return joined.tobytes(), start, end


def simhashes(words: Words, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The fingerprint of each text; 0 without words. A text of fewer words than ``size`` is one shingle."""
    counts = words.counts
    text = np.repeat(np.arange(len(counts)), counts)
    length = np.minimum(counts, size)[text]
    first = np.flatnonzero(np.arange(len(text)) + length <= words.first[1:][text])
    joined, start, end = spaced(words)
    spans = zip(start[first].tolist(), end[first + length[first] - 1].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans), np.uint64, len(first))
    out = np.zeros(len(counts), np.uint64)
    if not len(hashes):
        return out
    owner = text[first]
    shingles = np.bincount(owner, minlength=len(counts))
    place = np.arange(len(owner)) - (np.cumsum(shingles) - shingles)[owner]
    runs = np.flatnonzero(place % RUN == 0)
    sums = np.add.reduceat(SPREAD[hashes.view(np.uint8).reshape(-1, 8)], runs, axis=0).view(np.uint8)
    filled = np.flatnonzero(np.diff(owner[runs], prepend=-1))
    ones = np.add.reduceat(sums.astype(np.int64), filled, axis=0)
    texts = owner[runs[filled]]
    out[texts] = np.packbits(2 * ones > shingles[texts][:, None], axis=1, bitorder="little").view(np.uint64).ravel()
    return out


class HammingTree:
    """A BK-tree over different fingerprints, in arrays.

    Nodes stand in the order of their parents and of their distance to them, so
    the children at a range of distances stand together: those of node p at
    distance d start at ``edges[p, d]``.
    """

    def __init__(self, prints: np.ndarray):
        nodes, slots = [prints[:1]], [np.full(1, -1)]
        rest, parent, size = prints[1:], np.zeros(len(prints) - 1, np.int64), 1
        while len(rest):
            slot = parent * (BITS + 1) + np.bitwise_count(rest ^ np.concatenate(nodes)[parent])
            keys, first, child = np.unique(slot, return_index=True, return_inverse=True)
            nodes.append(rest[first])
            slots.append(keys)
            left = np.ones(len(rest), bool)
            left[first] = False
            rest, parent, size = rest[left], size + child[left], size + len(keys)
        self.nodes = np.concatenate(nodes)
        self.edges = np.searchsorted(np.concatenate(slots), np.arange(size * (BITS + 1) + 1))

    def within(self, queries: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Numbers of queries and of the nodes at most ``radius`` bits from them."""
        for low in range(0, len(queries), WALKERS):
            query = np.arange(low, min(low + WALKERS, len(queries)))
            node = np.zeros(len(query), np.int64)
            while len(query):
                distance = np.bitwise_count(queries[query] ^ self.nodes[node]).astype(np.int64)
                near = distance <= radius
                yield query[near], node[near]
                row = node * (BITS + 1)
                start, end = self.edges[row + np.maximum(distance - radius, 0)], self.edges[row + np.minimum(distance + radius, BITS) + 1]
                count = end - start
                query = np.repeat(query, count)
                node = np.arange(len(query)) + np.repeat(start - (np.cumsum(count) - count), count)


def smallest_linked(links: list[tuple[np.ndarray, np.ndarray]], size: int) -> np.ndarray:
    """For each of ``size`` nodes, the smallest that the links lead to."""
    label = np.arange(size)
    a, b = (np.concatenate(ends) for ends in zip(*links))
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        label = label[label]
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
    while (label != label[label]).any():
        label = label[label]
    return label


def dealing(prints: int, radius: int = RADIUS) -> list[int]:
    """Masks of the bits by which fingerprints are dealt to shards, one for each way.

    More blocks make smaller shards but more ways; the number with the least to compare is taken.
    """

    def bits(blocks: int) -> int:
        return (blocks - radius) * (BITS // blocks)

    wanted = max(0, round(log2(max(1, prints) / SHARD_PRINTS)))
    blocks = min(range(radius + 1, BITS // 4), key=lambda m: comb(m, radius) * max(SHARD_PRINTS, prints / 2 ** bits(m)))
    width = BITS // blocks
    block_bits = [[1 << (i * width + j) for j in range(width)] for i in range(blocks)]
    # Taking bits from the chosen blocks in turn keeps all of them in use when fewer are wanted.
    return [sum([bit for turn in zip(*chosen) for bit in turn][:wanted]) for chosen in combinations(block_bits, blocks - radius)]


def shards_of(prints: DataFrame, masks: list[int]) -> DataFrame:
    """Arrays of fingerprints (``prints``) by ``shard`` and ``part`` of it; the shard's ``parts`` follow its size."""
    key = [F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))) for i, mask in enumerate(masks)]
    dealt = prints.select("fingerprint", F.explode(F.array(*key)).alias("shard"))
    sizes = dealt.groupBy("shard").agg(F.count("*").alias("n")).where("n > 1").select("shard", F.ceil(F.col("n") / TREE_PRINTS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    return dealt.join(sizes, "shard").groupBy("shard", "parts", part.alias("part")).agg(F.collect_list("fingerprint").alias("prints"))


def linked_prints(prints: DataFrame, masks: list[int], radius: int = RADIUS) -> DataFrame:
    """Links (``a``, ``b``) that connect all different fingerprints within the radius of each other."""
    shards = staged(shards_of(prints, masks), "print-shards")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((2, 0), np.uint64)]
            for own, other in zip(batch["prints"], batch["others"]):
                tree = HammingTree(own.values.to_numpy().view(np.uint64))
                queries = other.values.to_numpy().view(np.uint64) if other.is_valid else tree.nodes
                shift = len(tree.nodes) if other.is_valid else 0
                nodes = np.concatenate([tree.nodes, queries]) if shift else tree.nodes
                label = smallest_linked([(query + shift, node) for query, node in tree.within(queries, radius)], len(nodes))
                moved = np.flatnonzero(label != np.arange(len(nodes)))
                found.append(np.stack([nodes[moved], nodes[label[moved]]]))
            a, b = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(signed(a)), pa.array(signed(b))], names=["a", "b"])

    inner = shards.select("prints", F.lit(None).cast("array<long>").alias("others"))
    # The tree of each part is also searched for the fingerprints of all later parts.
    cut = shards.where("parts > 1")
    later = cut.where("part > 0").select("shard", F.explode(F.sequence(F.lit(0), F.col("part") - 1)).alias("part"), F.col("prints").alias("others"))
    across = cut.join(later, ["shard", "part"]).select("prints", "others")
    return inner.unionByName(across).mapInArrow(search, "a long, b long")


def fingerprinted(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a long) of every row."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            prints = simhashes(words_of(batch["text"], NON_SPACE, lower=True))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(signed(prints))], names=["doc_id", "fingerprint"])

    return keyed_texts(docs).select("doc_id", "text").mapInArrow(sign, "doc_id long, fingerprint long")


def near_copies(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Per document row: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the row's own
    included; null only if all of them are null. Words are lower-cased (A to Z)
    and end at white space. Texts without words, null ones read as empty, have
    the fingerprint 0 and link like any other. Repeated rows are kept and
    link. Other columns are ignored; an empty table gives an empty result.
    """
    rows = staged(fingerprinted(docs), "fingerprints")
    prints = staged(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "different-fingerprints")
    groups = components(staged(linked_prints(prints.select("fingerprint"), dealing(prints.count(), radius), radius), "print-links"))
    placed = prints.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    names = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    named = placed.join(names, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def near_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies it belongs to."""
    return near_copies(read_table(spark, data_dir, "documents"))
