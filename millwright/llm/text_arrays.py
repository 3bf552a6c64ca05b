"""Words of many texts at once, as NumPy arrays over the Arrow buffers.

A batch of texts is one flat byte array. Word boundaries, 64-bit word hashes
and hashes of word sequences are computed for the whole array, so no Python
code runs per word. Batches are cut into pieces of bounded size first; a text
longer than a piece is a piece of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
HASH_STEP = 1 << 17

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15 | 1
BASE_INVERSE = pow(BASE, -1, 1 << 64)

# Lower-cased words: ASCII letters and digits and every non-ASCII character.
ALNUM = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])
# Words between white space, as they stand.
NON_SPACE = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the texts of each piece hold about ``max_bytes`` at most."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        total, at = np.cumsum(sizes, dtype=np.int64), 0
        while at < batch.num_rows:
            before = total[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(total, before + max_bytes, side="right")))
            yield batch.slice(at, end - at)
            at = end


@dataclass
class Words:
    """``data``: bytes of all texts; word i spans ``start[i]:end[i]``; text t has words ``first[t]:first[t + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        return mixed(range_hashes(self.data, self.start, self.end))

    def strings(self, lo: int, hi: int) -> list[str]:
        data, start, end = self.data, self.start, self.end
        return [data[start[i] : end[i]].tobytes().decode("utf-8", "replace") for i in range(lo, hi)]

    def sequences(self, length: int) -> np.ndarray:
        """Indices of the words at which ``length`` consecutive words of one text start."""
        ends = np.repeat(self.first[1:], self.counts)
        return np.flatnonzero(np.arange(len(self.start)) + length <= ends)


def words_of(texts: pa.Array, word_bytes: np.ndarray, lower: bool) -> Words:
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offset = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    flat = np.frombuffer(data, dtype=np.uint8)[offset[0] : offset[-1]] if data else np.zeros(0, np.uint8)
    offset = offset - offset[0]
    if lower:
        flat = LOWER[flat]
    inside = word_bytes[flat]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = offset[(offset > 0) & (offset < len(flat))]
    before[edges], after[edges - 1] = False, False
    start = np.flatnonzero(inside & ~before)
    return Words(flat, start, np.flatnonzero(inside & ~after) + 1, np.searchsorted(start, offset))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    up = np.ones(1, U64)
    down = np.ones(1, U64)

    @classmethod
    def of(cls, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < size:
            size = 1 << (size - 1).bit_length()
            for name, base in (("up", BASE), ("down", BASE_INVERSE)):
                steps = np.full(size, base, U64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up, cls.down


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray, salt: int = 1) -> np.ndarray:
    """A 64-bit polynomial hash of ``values[start[i]:end[i]]`` for every i; ``start`` and ``end`` must ascend.

    Works through the ranges in steps, so that its memory follows the step and
    not the length of the input.
    """
    out = np.empty(len(start), U64)
    for lo in range(0, len(start), HASH_STEP):
        s, e = start[lo : lo + HASH_STEP], end[lo : lo + HASH_STEP]
        origin = s[0]
        part = values[origin : e[-1]].astype(U64) + U64(salt)
        up, down = _Powers.of(len(part) + 1)
        sums = np.zeros(len(part) + 1, U64)
        np.cumsum(part * up[: len(part)], out=sums[1:])
        out[lo : lo + HASH_STEP] = (sums[e - origin] - sums[s - origin]) * down[s - origin]
    return out


def sequence_hashes(word_hashes: np.ndarray, start: np.ndarray, length: int | np.ndarray, salt: int = 1) -> np.ndarray:
    """Hashes of the word sequences of ``length`` words that start at the words ``start``."""
    return mixed(range_hashes(word_hashes, start, start + length, salt))


def signed(h: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's long."""
    return h.view(np.int64)
