"""Texts that share most of their five-word n-grams.

Two texts are linked when the Jaccard similarity of their n-gram sets is at
least 0.8. MinHash banding finds the candidates: the rows and bands of the
signature are chosen for a target recall, and texts meet on equal band hashes.
Every link is then verified on the full n-gram sets.

Texts with the same words are one class member from the start, so copies are
never paired. In each bucket one leader, the text that meets most others, is
compared with the rest; most groups of similar texts have such a centre, and
its links hold them together. Only texts that stay apart from their leader's
group may link it to another. They are compared with all texts that share the
leader, block by block, as products of membership matrices.

That settles the classes. Links are counted afterwards, since every link lies
within a class: all texts of a class are compared with each other in the same
kind of blocks, which return a number for each text and no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.components import components
from millwright.llm.corpus import keyed_texts, read_table, rows_of, staged
from millwright.llm.hash_filter import hash_bitmap, in_bitmap
from millwright.llm.text_arrays import ALNUM, Words, mixed, pieces, sequence_hashes, signed, words_of

GRAM_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.9995
SIGNATURE_HASHES = 64
# Texts on either side of a block comparison, and n-grams in one matrix product.
BLOCK_TEXTS, BLOCK_GRAMS = 512, 4096


def banding(similarity: float = SIMILARITY, recall: float = RECALL, hashes: int = SIGNATURE_HASHES) -> tuple[int, int]:
    """Bands and rows for pairs at ``similarity`` to share a band with probability ``recall``: as many rows as that allows."""
    for rows in range(hashes, 0, -1):
        if 1 - (1 - similarity**rows) ** (hashes // rows) >= recall:
            return hashes // rows, rows
    raise ValueError("more signature hashes are needed for this recall")


class Grams:
    """N-gram hashes of a piece of texts; a text of fewer words than ``size`` has one n-gram of all its words."""

    def __init__(self, words: Words, size: int):
        hashes, counts = words.hashes(), words.counts
        length = np.repeat(np.minimum(counts, size), counts)
        at = np.arange(len(length))
        starts = np.flatnonzero(at + length <= np.repeat(words.first[1:], counts))
        self.values = sequence_hashes(hashes, starts, length[starts])
        self.filled = np.flatnonzero(counts)
        self.first = np.searchsorted(starts, words.first)
        self.texts = sequence_hashes(hashes, words.first[self.filled], counts[self.filled], salt=3)

    def signature_bands(self, bands: int, rows: int) -> np.ndarray:
        """Band hashes of the texts with words, one row each."""
        out = np.zeros((len(self.filled), bands), np.uint64)
        if not len(self.filled):
            return out
        first, rng = self.first[self.filled], np.random.default_rng(7)
        for band in range(bands):
            for odd, salt in rng.integers(0, 1 << 63, (rows, 2), dtype=np.uint64):
                out[:, band] = mixed(out[:, band] + np.minimum.reduceat(self.values * (odd | np.uint64(1)) + salt, first))
        return out


def signatures(texts: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """``doc_id``, ``text_key``, ``member`` (equal for equal word sequences) and the ``bands`` of each text."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            grams = Grams(words_of(batch["text"], ALNUM, lower=True), size)
            member = batch["text_key"].to_numpy().copy()
            member[grams.filled] = signed(grams.texts)
            offsets = np.zeros(batch.num_rows + 1, np.int32)
            offsets[grams.filled + 1] = bands
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum(offsets, dtype=np.int32)), pa.array(signed(grams.signature_bands(bands, rows).ravel())))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], pa.array(member), lists], names=["doc_id", "text_key", "member", "bands"])

    return texts.mapInArrow(sign, "doc_id long, text_key long, member long, bands array<long>")


def gram_sets(texts: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """Sorted n-gram set (``grams``) of each ``member`` in ``wanted``."""
    bitmap = hash_bitmap(wanted, "member")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            grams = Grams(words_of(batch["text"], ALNUM, lower=True), size)
            kept = np.flatnonzero(in_bitmap(bitmap, grams.texts))
            _, once = np.unique(grams.texts[kept], return_index=True)
            found = [np.unique(grams.values[grams.first[t] : grams.first[t + 1]]) for t in grams.filled[kept[once]]]
            offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(signed(np.concatenate([np.zeros(0, np.uint64), *found]))))
            yield pa.RecordBatch.from_arrays([pa.array(signed(grams.texts[kept[once]])), lists], names=["member", "grams"])

    return texts.select("text").mapInArrow(sets, "member long, grams array<long>").groupBy("member").agg(F.first("grams").alias("grams"))


def verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` (members ``a``, ``b``) whose n-gram sets are at least ``similarity`` alike."""
    left = sets.select(F.col("member").alias("a"), F.col("grams").alias("a_grams"))
    right = sets.select(F.col("member").alias("b"), F.col("grams").alias("b_grams"))
    both = F.size(F.array_intersect("a_grams", "b_grams"))
    alike = both >= similarity * (F.size("a_grams") + F.size("b_grams") - both)
    return pairs.join(left, "a").join(right, "b").where(alike).select("a", "b")


def linked_members(texts: DataFrame, signed_texts: DataFrame, size: int, similarity: float) -> tuple[DataFrame, DataFrame]:
    """The component of each linked member (``node``, ``component``), and the n-gram sets of all candidates."""
    bucket = F.posexplode("bands").alias("band", "hash")
    members = signed_texts.select("member", bucket).select(F.xxhash64("band", "hash").alias("bucket"), "member").distinct()
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = staged(members.join(sizes, "bucket"), "buckets")
    central = members.groupBy("member").agg(F.sum("n").alias("met"))
    leaders = members.join(central, "member").groupBy("bucket").agg(F.max(F.struct("met", "member"))["member"].alias("leader"))
    members = staged(members.join(leaders, "bucket"), "led-buckets")
    sets = staged(gram_sets(texts, members.select("member"), size), "gram-sets")

    families = staged(members.select("leader", "member").distinct(), "families")
    pairs = families.where("member != leader").select(F.col("leader").alias("a"), F.col("member").alias("b"))
    links = staged(verified(pairs, sets, similarity), "similar")
    more = staged(links_of_strays(families, components(links), sets, similarity), "similar")
    return components(links.unionByName(more)), sets


def alike_texts(grams: pa.ListArray, left: np.ndarray, right: np.ndarray, similarity: float) -> np.ndarray:
    """Whether each text in the mask ``left`` is at least ``similarity`` alike to each one in ``right``, by their n-gram sets."""
    sizes = grams.value_lengths().to_numpy()
    text = np.repeat(np.arange(len(sizes)), sizes)
    _, gram, seen = np.unique(grams.flatten().to_numpy(), return_inverse=True, return_counts=True)
    # N-grams of a single text are in no intersection.
    shared = np.flatnonzero(seen[gram] > 1)
    number = (np.cumsum(seen > 1) - 1)[gram[shared]]
    order = np.argsort(number, kind="stable")
    number, text = number[order], text[shared][order]
    both = np.zeros((int(left.sum()), int(right.sum())), np.float32)
    width = min(BLOCK_GRAMS, int(number[-1]) + 1 if len(number) else 0)
    for low in range(0, int(number[-1]) + 1 if len(number) else 0, BLOCK_GRAMS):
        lo, hi = np.searchsorted(number, [low, low + BLOCK_GRAMS])
        has = np.zeros((len(sizes), width), np.float32)
        has[text[lo:hi], number[lo:hi] - low] = 1
        both += has[left] @ has[right].T
    return both >= similarity * (sizes[left][:, None] + sizes[right][None, :] - both)


def links_of_strays(families: DataFrame, groups: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links (``a``, ``b``) of texts outside their ``leader``'s group to any ``member`` with the same leader."""
    group = lambda name: groups.select(F.col("node").alias(name), F.col("component").alias(f"{name}_group"))
    own = lambda name: F.coalesce(f"{name}_group", name)
    placed = families.join(group("member"), "member", "left").join(group("leader"), "leader", "left").select("leader", "member", (own("member") != own("leader")).alias("stray"))
    # A leader and a single other text have been compared already.
    sizes = placed.groupBy("leader").agg(F.count("*").alias("n"), F.count_if("stray").alias("strays")).where("strays > 0 AND n > 2")
    blocks = lambda count: F.ceil(F.col(count) / BLOCK_TEXTS).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), blocks(count) - 1))
    of = lambda count: F.pmod(F.xxhash64("member"), blocks(count)).cast("int")
    dealt = staged(placed.join(sizes, "leader"), "strays")
    rows = dealt.where("stray").select("leader", "member", "stray", of("strays").alias("i"), every("n").alias("j"))
    rows = rows.unionByName(dealt.select("leader", "member", F.lit(False).alias("stray"), every("strays").alias("i"), of("n").alias("j")))

    def compare(block: pa.Table) -> pa.Table:
        member, stray = block["member"].to_numpy(), block["stray"].to_numpy()
        alike = alike_texts(block["grams"].combine_chunks(), stray, ~stray, similarity)
        a, b = np.nonzero(alike & (member[stray][:, None] != member[~stray][None, :]))
        return pa.table({"a": member[stray][a], "b": member[~stray][b]})

    return rows.join(sets, "member").groupBy("leader", "i", "j").applyInArrow(compare, "a long, b long")


def link_counts(groups: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """For every ``member`` of a component, to how many others it is linked (``n_links``).

    The members of a component are dealt to blocks, and every two blocks, or a
    block and itself, meet once.
    """
    sizes = groups.groupBy("component").agg(F.count("*").alias("n"))
    dealt = groups.join(sizes, "component").withColumn("blocks", F.ceil(F.col("n") / BLOCK_TEXTS).cast("int"))
    # Two texts are a component only because they are linked.
    couples = dealt.where("n = 2").select(F.col("node").alias("member"), F.lit(1).cast("long").alias("n_links"))
    own = dealt.where("n > 2").select("component", F.col("node").alias("member"), "blocks", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("own"))
    rows = own.select("component", "member", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    rows = rows.select("component", "member", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    def count(block: pa.Table) -> pa.Table:
        member, own = block["member"].to_numpy(), block["own"].to_numpy()
        left, right = own == block["i"].to_numpy(), own == block["j"].to_numpy()
        alike = alike_texts(block["grams"].combine_chunks(), left, right, similarity)
        alike &= member[left][:, None] != member[right][None, :]
        found = np.zeros(len(member), np.int64)
        found[left] = alike.sum(axis=1)
        found[right] = alike.sum(axis=0)
        return pa.table({"member": member, "n_links": found})

    counted = rows.join(sets, "member").groupBy("component", "i", "j").applyInArrow(count, "member long, n_links long")
    return couples.unionByName(counted.groupBy("member").agg(F.sum("n_links").alias("n_links")))


def similar_classes(docs: DataFrame, size: int = GRAM_WORDS, similarity: float = SIMILARITY) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Every document row (``doc_id``, ``text_key``, ``member``, ``component``), and what ``linked_members`` found."""
    texts = keyed_texts(docs)
    signed_texts = staged(signatures(texts, size, *banding(similarity)), "signatures").select("doc_id", "text_key", "member", "bands")
    groups, sets = linked_members(texts, signed_texts, size, similarity)
    placed = signed_texts.select("doc_id", "text_key", "member").join(groups.withColumnRenamed("node", "member"), "member", "left")
    return placed.select("doc_id", "text_key", "member", F.coalesce("component", "member").alias("component")), groups, sets


def similar_documents(docs: DataFrame, size: int = GRAM_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Per document row: ``doc_id``, ``text_key``, ``class_id`` and ``n_links``.

    ``class_id`` is the smallest ``doc_id`` among the texts that links connect.
    ``n_links`` counts all other texts that the row's text is linked to; texts
    with the same words count once and share their links. Words are lower-cased
    runs of letters and digits. Texts without words, null ones read as empty,
    are alike only if they are equal. Repeated rows fall in one class.
    """
    placed, groups, sets = similar_classes(docs, size, similarity)
    names = placed.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    counted = placed.join(link_counts(groups, sets, similarity), "member", "left").join(names, "component")
    return counted.select("doc_id", "text_key", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component")


def similarity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of similar texts and the number of links of every document."""
    return similar_documents(read_table(spark, data_dir, "documents")).select("doc_id", "class_id", "n_links")


def one_per_class(docs: DataFrame) -> DataFrame:
    """The documents, all columns as they are, with one row of each class of similar texts."""
    classes = staged(similar_classes(docs)[0].select("doc_id", "text_key", "component"), "classes")
    row = F.struct("doc_id", "text_key")
    kept = classes.groupBy("component").agg(F.min(row).alias("row")).select("row.*")
    counted = staged(kept.join(classes.groupBy("doc_id", "text_key").count().withColumnsRenamed({"doc_id": "i", "text_key": "k"}), F.col("doc_id").eqNullSafe(F.col("i")) & (F.col("text_key") == F.col("k"))).drop("i", "k"), "kept-rows")
    # Only rows that stand in the table more than once need their repeats removed.
    once = rows_of(docs, counted.where("count = 1"), "left_semi")
    return once.unionByName(rows_of(docs, counted.where("count > 1"), "left_semi").dropDuplicates(["doc_id", "text"]))
