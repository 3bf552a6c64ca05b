"""Benchmark items that occur in the corpus, word for word.

A document is contaminated when enough of its words lie inside passages that
it shares with benchmark items. The shared unit is a window of 13 consecutive
words of an item (a shorter item is one window).

Finding them is a set join with prefix filtering. Every window is a set of
shingles (runs of four words); as all of them must occur in a document, one of
them is enough to find the candidates, and the rarest in the corpus gives the
fewest. Its position in the window and in the document fixes where the window
would start, which the text's length may already rule out; what is left is
compared word for word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.corpus import keyed_texts, read_table, rows_of
from millwright.llm.hash_filter import hash_bitmap, in_bitmap
from millwright.llm.text_arrays import ALNUM, Words, pieces, sequence_hashes, signed, words_of

WINDOW_WORDS = 13
SHINGLE_WORDS = 4
# A document is contaminated from one hit word in this many.
CONTAMINATED_SHARE = 20


def item_windows(items: DataFrame, window: int = WINDOW_WORDS, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Every window of every item: ``item_id``, its ``words``, and the hashes of its ``shingles`` of ``size`` words.

    Items without words (null, empty, punctuation only) have no windows.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, max_bytes=1 << 18):
            words = words_of(batch["text"], ALNUM, lower=True)
            hashes = words.hashes()
            rows: dict[str, list] = {"item_id": [], "words": [], "size": [], "shingles": []}
            for item, lo, hi in zip(batch["item_id"].to_pylist(), words.first[:-1], words.first[1:], strict=True):
                if lo == hi:
                    continue
                length, strings = min(window, hi - lo), words.strings(lo, hi)
                size = min(shingle, length)
                found = signed(sequence_hashes(hashes, np.arange(lo, hi - size + 1), size)).tolist()
                for at in range(hi - lo - length + 1):
                    rows["item_id"].append(item)
                    rows["words"].append(strings[at : at + length])
                    rows["size"].append(size)
                    rows["shingles"].append(found[at : at + length - size + 1])
            yield pa.RecordBatch.from_pydict(rows, schema=schema)

    schema = pa.schema([("item_id", pa.string()), ("words", pa.list_(pa.string())), ("size", pa.int32()), ("shingles", pa.list_(pa.int64()))])
    texts = items.select(F.col("item_id").cast("string").alias("item_id"), "text")
    return texts.mapInArrow(windows, "item_id string, words array<string>, size int, shingles array<long>")


def shingle_counts(texts: DataFrame, bitmap: np.ndarray, sizes: list[int]) -> DataFrame:
    """How often each shingle of the bitmap occurs in all texts (``shingle``, ``occurrences``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = words_of(batch["text"], ALNUM, lower=True)
            hashes = words.hashes()
            for size in sizes:
                found = sequence_hashes(hashes, words.sequences(size), size)
                values, counts = np.unique(found[in_bitmap(bitmap, found)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(signed(values)), pa.array(counts)], names=["shingle", "n"])

    counts = texts.select("text").mapInArrow(count, "shingle long, n long")
    return counts.groupBy("shingle").agg(F.sum("n").alias("occurrences"))


def _candidates(words: Words, bitmap: np.ndarray, sizes: list[int], reach: int) -> Iterator[tuple[int, int, int, int, list[str]]]:
    """Text, shingle, its word position, first word of the surroundings, and the surroundings."""
    hashes = words.hashes()
    for size in sizes:
        starts = words.sequences(size)
        found = sequence_hashes(hashes, starts, size)
        hit = in_bitmap(bitmap, found)
        for at, shingle in zip(starts[hit].tolist(), signed(found[hit]).tolist(), strict=True):
            text = int(np.searchsorted(words.first, at, side="right")) - 1
            first = int(words.first[text])
            lo, hi = max(first, at - reach), min(int(words.first[text + 1]), at + reach + 1)
            yield text, shingle, at - first, lo - first, words.strings(lo, hi)


def shingle_places(texts: DataFrame, bitmap: np.ndarray, sizes: list[int], reach: int) -> DataFrame:
    """One row per text with its word count, and one per place where a shingle of the bitmap stands."""
    schema = pa.schema(
        [("doc_id", pa.int64()), ("text_key", pa.int64()), ("n_words", pa.int64()), ("shingle", pa.int64()), ("place", pa.int32()), ("around_from", pa.int32()), ("around", pa.list_(pa.string()))]
    )

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = words_of(batch["text"], ALNUM, lower=True)
            none = pa.nulls(batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(words.counts), *(none.cast(f.type) for f in list(schema)[3:])], schema=schema
            )
            if found := list(_candidates(words, bitmap, sizes, reach)):
                text, *rest = zip(*found, strict=True)
                ids = batch.select(["doc_id", "text_key"]).take(pa.array(text))
                yield pa.RecordBatch.from_arrays(
                    [ids["doc_id"], ids["text_key"], pa.nulls(len(text), pa.int64()), *(pa.array(x, f.type) for x, f in zip(rest, list(schema)[3:], strict=True))], schema=schema
                )

    return texts.mapInArrow(places, "doc_id long, text_key long, n_words long, shingle long, place int, around_from int, around array<string>")


def benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Per document row: ``doc_id``, ``text_key``, ``n_words``, ``n_hit`` and the sorted ``items`` whose windows occur.

    A null or wordless text has no words and no hits. Repeated rows keep their
    number. An item without an id counts for hit words but is not listed. With
    an empty benchmark every document has no hits.
    """
    texts = keyed_texts(docs)
    windows = item_windows(items, window, shingle)
    sizes = sorted(row["size"] for row in windows.select("size").distinct().collect())  # at most ``shingle`` values
    all_shingles = windows.select(F.explode("shingles").alias("shingle"))
    counts = shingle_counts(texts, hash_bitmap(all_shingles, "shingle"), sizes)
    rarest = (
        windows.select("item_id", "words", F.posexplode("shingles").alias("offset", "shingle"))
        .join(counts, "shingle")
        .groupBy("item_id", "words")
        .agg(F.min(F.struct("occurrences", "shingle", "offset")).alias("rarest"))
        .select("item_id", "words", F.size("words").alias("length"), F.col("rarest.shingle").alias("prefix"), "rarest.offset")
    )
    places = shingle_places(texts, hash_bitmap(rarest, "prefix"), sizes, window - 1)
    start = places["place"] - rarest["offset"]
    inside = (start >= places["around_from"]) & (start + rarest["length"] <= places["around_from"] + F.size(places["around"]))
    # The greatest() only keeps slice() valid where the bounds above already say no.
    same = F.slice(places["around"], F.greatest(start - places["around_from"] + 1, F.lit(1)), rarest["length"]) == rarest["words"]
    found = places.join(rarest, (places["shingle"] == rarest["prefix"]) & inside & same, "left")
    per_text = found.groupBy("doc_id", "text_key").agg(
        F.max("n_words").alias("n_words"),
        F.count("n_words").alias("repeats"),
        F.array_sort(F.collect_set("item_id")).alias("items"),
        F.array_sort(F.collect_set(F.when(rarest["length"].isNotNull(), F.struct(start.alias("from"), (start + rarest["length"]).alias("to"))))).alias("spans"),
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda acc, x: F.struct(
            (acc["n"] + F.greatest(F.lit(0), x["to"] - F.greatest(x["from"], acc["upto"]))).alias("n"), F.greatest(acc["upto"], x["to"]).alias("upto")
        ),
        lambda acc: acc["n"].cast("long"),
    )
    result = per_text.select("doc_id", "text_key", "n_words", covered.alias("n_hit"), "items", "repeats")
    return result.withColumn("repeats", F.explode(F.array_repeat(F.lit(1), F.col("repeats").cast("int")))).drop("repeats")


def is_contaminated() -> Column:
    return (F.col("n_hit") > 0) & (CONTAMINATED_SHARE * F.col("n_hit") >= F.col("n_words"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark overlap of every document: word counts, matching items and the verdict."""
    overlap = benchmark_overlap(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents, all columns as they are, without the contaminated ones."""
    return rows_of(docs, benchmark_overlap(docs, items).where(is_contaminated()), "left_anti")
