"""Removal of long passages that occur more than once in the corpus.

A window of 35 consecutive words is repeated when the same words start
anywhere else, in another document or in the same one. Every word inside a
repeated window is removed.

Seed and extend. Each window is named by its anchor: of the short word runs it
holds, the one with the smallest hash (the last of equal ones). Equal windows
have equal anchors, so joining texts on anchors finds every repeat, and
neighbouring windows mostly share one anchor, so a text has few. The stretch of
windows with the same anchor is a segment: the anchor extended both ways as
far as windows reach. Segments that are equal as a whole are repeats from end
to end. Only where an anchor stands in different segments are the single
placements of the window around it compared. Overlapping repeated windows of a
text then join into maximal repeats.

Windows are compared by two independent 64-bit hashes, one of the anchor and
one of the window's or segment's words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.corpus import keyed_texts, read_table, same_row, staged
from millwright.llm.hash_filter import hash_bitmap, in_bitmap
from millwright.llm.text_arrays import NON_SPACE, Words, pieces, sequence_hashes, signed, words_of

WINDOW_WORDS = 35
ANCHOR_WORDS = 8
# Salts that make the hashes of anchors and of windows independent of each other.
ANCHOR_SALT, WINDOW_SALT = 1, 0x5851F42D4C957F2D


class Segments:
    """Segments of a piece of texts: the first window, number of windows and anchor hash of each."""

    def __init__(self, words: Words, window: int, anchor: int):
        self.window, self.hashes = window, words.hashes()
        self.windows = words.sequences(window)
        if not len(self.windows):
            self.first = self.count = np.zeros(0, np.int64)
            self.anchors = np.zeros(0, np.uint64)
            return
        runs = sequence_hashes(self.hashes, np.arange(len(self.hashes) - anchor + 1), anchor, ANCHOR_SALT)
        place = _smallest_in_windows(runs, window - anchor + 1)[self.windows]
        # A text's end breaks a segment: its next window does not follow on.
        new = np.flatnonzero(np.diff(place, prepend=-1).astype(bool) | (np.diff(self.windows, prepend=-2) != 1))
        self.first = self.windows[new]
        self.count = np.diff(np.append(new, len(place)))
        self.anchors = runs[place[new]]

    def spans(self) -> np.ndarray:
        """Hash of all words of each segment."""
        return sequence_hashes(self.hashes, self.first, self.count + self.window - 1, WINDOW_SALT)


def _smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest of ``width`` values from each position on, the last one of equals."""
    place, covered = np.arange(len(values)), 1
    while covered < width:
        step = min(covered, width - covered)
        left, right = place[:-step], place[step:]
        place = np.where(values[right] <= values[left], right, left)
        covered += step
    return place


def anchor_statistics(texts: DataFrame, window: int, anchor: int) -> DataFrame:
    """Anchors that stand in more than one place (``anchor``), and whether their segments differ (``differs``)."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = Segments(words_of(batch["text"], NON_SPACE, lower=False), window, anchor)
            yield pa.RecordBatch.from_arrays([pa.array(signed(found.anchors)), pa.array(signed(found.spans()))], names=["anchor", "span"])

    rows = texts.select("text").mapInArrow(segments, "anchor long, span long")
    counts = rows.groupBy("anchor").agg(F.count("*").alias("n"), F.min("span").alias("low"), F.max("span").alias("high"))
    return counts.where("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("differs"))


def repeated_segments(texts: DataFrame, repeated: np.ndarray, differing: np.ndarray, window: int, anchor: int) -> DataFrame:
    """The segments with an anchor in ``repeated``; those in ``differing`` carry the hashes of their windows."""
    schema = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("first", pa.int32()), ("n", pa.int32()), ("anchor", pa.int64()), ("span", pa.int64()), ("windows", pa.list_(pa.int64()))])

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = words_of(batch["text"], NON_SPACE, lower=False)
            found = Segments(words, window, anchor)
            kept = np.flatnonzero(in_bitmap(repeated, found.anchors))
            if not len(kept):
                continue
            first, count = found.first[kept], found.count[kept]
            listed = np.where(in_bitmap(differing, found.anchors[kept]), count, 0)
            offsets = np.concatenate([[0], np.cumsum(listed)])
            starts = np.repeat(first - offsets[:-1], listed) + np.arange(offsets[-1])
            text = np.searchsorted(words.first, first, side="right") - 1
            ids = batch.select(["doc_id", "text_key"]).take(pa.array(text))
            arrays = [
                ids["doc_id"],
                ids["text_key"],
                pa.array((first - words.first[text]).astype(np.int32)),
                pa.array(count.astype(np.int32)),
                pa.array(signed(found.anchors[kept])),
                pa.array(signed(found.spans()[kept])),
                pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(signed(sequence_hashes(found.hashes, starts, window, WINDOW_SALT)))),
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=schema)

    return texts.mapInArrow(segments, "doc_id long, text_key long, first int, n int, anchor long, span long, windows array<long>")


def repeated_windows(texts: DataFrame, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """Runs of repeated windows: ``doc_id``, ``text_key``, ``first`` window and number of windows ``n``."""
    anchors = staged(anchor_statistics(texts, window, anchor), "repeated-anchors")
    repeated = hash_bitmap(anchors, "anchor")
    differing = hash_bitmap(anchors.where("differs"), "anchor")
    segments = staged(repeated_segments(texts, repeated, differing, window, anchor), "repeated-segments")
    # One row for equal segments, however many there are.
    place = F.struct("doc_id", "text_key", "first", "windows")
    distinct = staged(segments.groupBy("anchor", "span").agg(F.count("*").alias("copies"), F.min(place).alias("place")), "distinct-segments")

    whole = segments.drop("windows").join(distinct.where("copies > 1").select("anchor", "span"), ["anchor", "span"])
    placed = distinct.select("anchor", "copies", "place.doc_id", "place.text_key", "place.first", F.posexplode("place.windows").alias("shift", "hash"))
    shared = placed.groupBy("anchor", "hash").agg(F.count("*").alias("segments")).where("segments > 1").select("anchor", "hash")
    single = placed.where("copies = 1").join(shared, ["anchor", "hash"])
    columns = ["doc_id", "text_key", "first", "n"]
    return whole.select(columns).unionByName(single.select("doc_id", "text_key", (F.col("first") + F.col("shift")).alias("first"), F.lit(1).alias("n")))


def without_repeats(docs: DataFrame, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """Per document row: ``doc_id``, ``n_words``, ``n_removed`` and the ``kept`` words joined by single spaces.

    All occurrences of a repeated passage go, the first one too. Words are
    separated by ASCII white space and compared as they stand. A text of fewer
    than ``window`` words, an empty or a null one loses nothing; repeated rows
    repeat each other's passages.
    """
    texts = keyed_texts(docs)
    runs = repeated_windows(texts, window, anchor)
    per_text = runs.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("first", "n")).alias("runs"))
    joined = texts.join(per_text, same_row(texts, per_text), "left").select(texts["doc_id"], "text", F.col("runs.first").alias("first"), F.col("runs.n").alias("n"))
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            counts, removed, kept = [], [], []
            for text, first, n in zip(batch["text"], batch["first"], batch["n"], strict=True):
                words = text.as_py().encode().split()
                gone = np.zeros(len(words) + 1, np.int64)
                if first.is_valid:
                    start = first.values.to_numpy()
                    np.add.at(gone, start, 1)
                    np.add.at(gone, start + n.values.to_numpy() + window - 1, -1)
                stay = np.cumsum(gone)[:-1] == 0
                counts.append(len(words))
                removed.append(len(words) - int(stay.sum()))
                kept.append(b" ".join(words if stay.all() else [words[i] for i in np.flatnonzero(stay)]).decode())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts), pa.array(removed), pa.array(kept, pa.string())], schema=schema)

    return joined.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words repeated passages take from every document, and the digest of what stays."""
    cut = without_repeats(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
