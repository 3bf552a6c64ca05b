"""Byte-level BPE encoding and decoding with a given table of merge ranks.

Texts are split by a pattern and every match is encoded on its own: a match
that is a token as it stands is taken whole, any other starts as single bytes
and its lowest-ranked neighbouring pair is merged, the leftmost first, until no
pair has a rank.

All new matches of a batch are merged together. Their bytes form one linked
list; a queue holds, for each merge rank, the places where a pair of that rank
begins. A bitmap over the ranks, with a bitmap over its words above it, gives
the next rank by finding the first set bit. Places whose pair has changed since
they were queued are skipped. Work is in proportion to the merges, so one match
of a hundred thousand bytes costs no more than the same bytes in short ones.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.corpus import keyed_texts, read_table
from millwright.llm.text_arrays import pieces

# The split pattern that belongs to the rank file.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
# Distinct matches that a Python worker remembers between batches.
REMEMBERED = 200_000
BATCH_BYTES = 6 << 20


class RankQueue:
    """Places by merge rank; the lowest rank comes first."""

    def __init__(self, ranks: int):
        self.places: list[list[np.ndarray]] = [[] for _ in range(ranks)]
        self.words = [0] * (ranks // 64 + 1)
        self.filled_words = 0

    def push(self, rank: int, places: np.ndarray) -> None:
        self.places[rank].append(places)
        self.words[rank >> 6] |= 1 << (rank & 63)
        self.filled_words |= 1 << (rank >> 6)

    def push_all(self, ranks: np.ndarray, places: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, places = ranks[order], places[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        lo = 0
        for hi in [*cuts.tolist(), len(ranks)]:
            if hi > lo:
                self.push(int(ranks[lo]), places[lo:hi])
            lo = hi

    def pop(self) -> tuple[int, np.ndarray]:
        word = (self.filled_words & -self.filled_words).bit_length() - 1
        bits = self.words[word]
        rank = (word << 6) + (bits & -bits).bit_length() - 1
        self.words[word] = bits & (bits - 1)
        if not self.words[word]:
            self.filled_words &= self.filled_words - 1
        places, self.places[rank] = self.places[rank], []
        return rank, np.unique(np.concatenate(places)) if len(places) > 1 else places[0]

    def __bool__(self) -> bool:
        return bool(self.filled_words)


class Merges:
    """The tokens of a rank file and the ranks of their pairs."""

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in rank_file.splitlines() if line)}
        self.ranks, self.none = ranks, max(ranks.values()) + 1
        self.tokens = [b""] * self.none
        pairs = {}
        for token, rank in ranks.items():
            self.tokens[rank] = token
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.keys = np.array(sorted(pairs), np.int64)
        self.values = np.array([pairs[k] for k in self.keys.tolist()] + [self.none], np.int64)
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        # Tokens that may form a pair of lower rank than their own: one merge at a time decides there.
        self.lowers = np.zeros(self.none, bool)
        for side in (self.keys >> 32, self.keys & 0xFFFFFFFF):
            self.lowers[side[self.values[:-1] < side]] = True

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.searchsorted(self.keys, key)
        found = self.keys[np.minimum(at, len(self.keys) - 1)] == key
        return np.where(found, self.values[at], self.none)

    def merge(self, matches: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all matches in a row, and how many each has."""
        lengths = np.array([len(m) for m in matches], np.int64)
        size = int(lengths.sum())
        # One more place at the end stands for "no neighbour".
        ids = np.append(self.bytes[np.frombuffer(b"".join(matches), np.uint8)], -1)
        match = np.append(np.repeat(np.arange(len(matches)), lengths), -1)
        after, before = np.arange(1, size + 2), np.arange(-1, size)
        after[-1] = before[0] = size
        last = np.cumsum(lengths) - 1
        after[last], before[last[:-1] + 1] = size, size
        rank = np.full(size + 1, self.none)
        open_ = np.flatnonzero(after[:-1] != size)
        rank[open_] = self.pair_ranks(ids[open_], ids[open_ + 1])
        queue = RankQueue(self.none)
        start = np.flatnonzero(rank != self.none)
        queue.push_all(rank[start], start)
        while queue:
            token, places = queue.pop()
            places = places[rank[places] == token]
            if len(places) > 1:
                if self.lowers[token]:
                    first = np.append(True, match[places[1:]] != match[places[:-1]])
                else:
                    # Of pairs that overlap, as in "aaaa", every second one.
                    chain = np.append(False, after[places[:-1]] == places[1:])
                    if chain.any():
                        index = np.arange(len(places))
                        first = (index - np.maximum.accumulate(np.where(chain, 0, index))) % 2 == 0
                    else:
                        first = None
                if first is not None:
                    if self.lowers[token] and not first.all():
                        queue.push(token, places[~first])
                    places = places[first]
            if not len(places):
                continue
            gone = after[places]
            beyond = after[gone]
            ids[places], ids[gone], rank[gone] = token, -1, self.none
            after[places], before[beyond] = beyond, places
            left = before[places]
            touched = np.concatenate([places, left[left != size]])
            right = after[touched]
            new = np.where(right == size, self.none, self.pair_ranks(ids[touched], ids[right]))
            rank[touched] = new
            paired = new != self.none
            if paired.any():
                queue.push_all(new[paired], touched[paired])
        kept = ids[:-1] >= 0
        return ids[:-1][kept].astype(np.uint32), np.bincount(match[:-1][kept], minlength=len(matches))


class _Numbered(dict):
    """Numbers its keys in the order in which they are first looked up."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class Encoder:
    """Encodes batches of texts and remembers the matches it has met."""

    def __init__(self, rank_file: bytes, pattern: str):
        self.merges, self.pattern = Merges(rank_file), regex.compile(pattern)
        self._forget()

    def _forget(self) -> None:
        self.numbers, self.flat, self.ends = _Numbered(), np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.numbers) > REMEMBERED:
            self._forget()
        known, number = len(self.numbers), self.numbers.__getitem__
        split = [np.fromiter(map(number, self.pattern.findall(text)), np.int64) for text in texts]
        new = [m.encode() for m in list(self.numbers)[known:]]
        if new:
            whole = [self.merges.ranks.get(m) for m in new]
            counts = np.ones(len(new), np.int64)
            rest = [i for i, rank in enumerate(whole) if rank is None]
            ids, counts[rest] = self.merges.merge([new[i] for i in rest]) if rest else (np.zeros(0, np.uint32), 1)
            merged = np.repeat(np.array([rank is None for rank in whole]), counts)
            flat = np.empty(len(merged), np.uint32)
            flat[merged], flat[~merged] = ids, [rank for rank in whole if rank is not None]
            self.flat = np.append(self.flat, flat)
            self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(counts))
        return [self._ids(numbers) for numbers in split]

    def _ids(self, numbers: np.ndarray) -> np.ndarray:
        start, counts = self.ends[numbers], self.ends[numbers + 1] - self.ends[numbers]
        total = np.cumsum(counts)
        return self.flat[np.repeat(start - total + counts, counts) + np.arange(total[-1] if len(total) else 0)]


@lru_cache(maxsize=2)
def encoder(rank_file: bytes, pattern: str) -> Encoder:
    """One encoder for each Python worker."""
    return Encoder(rank_file, pattern)


def read_rank_file(path: str | None = None) -> bytes:
    """The rank file at ``path``; without one, the default file in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def token_bytes(rank_file: bytes) -> list[bytes]:
    """The bytes of every token by its id."""
    ranks = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in rank_file.splitlines() if line)}
    return [ranks.get(i, b"") for i in range(max(ranks) + 1)]


def _decoded(ids: bytes, tokens: list[bytes]) -> bytes:
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode(docs: DataFrame, rank_file: bytes, pattern: str = SPLIT_PATTERN, verify: bool = False) -> DataFrame:
    """Per document row: ``doc_id``, ``text_key`` and ``ids``, the token ids as little-endian unsigned 32-bit integers.

    A null text is read as empty and has no ids. No special tokens are
    recognised: their strings are ordinary text. With ``verify`` the ids are
    decoded again in the same pass (``decoded``).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(rank_file, pattern)
        for batch in pieces(batches, max_bytes=BATCH_BYTES):
            ids = [x.astype("<u4").tobytes() for x in own.encode(batch["text"].to_pylist())]
            columns = {"doc_id": batch["doc_id"], "text_key": batch["text_key"], "ids": pa.array(ids, pa.binary())}
            if verify:
                columns["decoded"] = pa.array([_decoded(x, own.merges.tokens) for x in ids], pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    return keyed_texts(docs).mapInArrow(run, "doc_id long, text_key long, ids binary" + ", decoded binary" * verify)


def decode(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """``encoded`` with the bytes that its ``ids`` stand for as ``decoded``."""
    columns = encoded.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_bytes(rank_file)
        for batch in pieces(batches, "ids"):
            decoded = [_decoded(ids, tokens) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), pa.array(decoded, pa.binary())], names=[*columns, "decoded"])

    schema = ", ".join([*(f"`{name}` {kind}" for name, kind in encoded.dtypes), "decoded binary"])
    return encoded.mapInArrow(run, schema)


def token_report(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them."""
    return encode(read_table(spark, data_dir, "documents"), read_rank_file(rank_file), verify=True).select(
        "doc_id",
        F.expr("cast(octet_length(ids) div 4 as long)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
