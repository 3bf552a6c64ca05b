"""A bitmap over 64-bit hashes, of fixed size whatever the data holds.

Tasks use it to skip hashes that cannot match before rows are shuffled. A full
bitmap only lets more rows through; the join behind it decides.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 25


def hash_bitmap(hashes: DataFrame, column: str, bits: int = FILTER_BITS) -> np.ndarray:
    """Bitmap of the longs in ``column``: ``2 ** bits`` bits, gathered as at most ``2 ** (bits - 6)`` words."""
    slots = hashes.select(F.col(column).bitwiseAND(F.lit((1 << bits) - 1)).alias("slot"))
    words = slots.select(F.shiftright("slot", 6).alias("word"), F.expr("shiftleft(1L, cast(slot & 63 as int))").alias("bit"))
    rows = words.groupBy("word").agg(F.bit_or("bit").alias("bit")).toArrow()
    bitmap = np.zeros(1 << max(0, bits - 6), np.uint64)
    bitmap[rows["word"].to_numpy()] = rows["bit"].to_numpy().view(np.uint64)
    return bitmap


def in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may have been put in."""
    slot = hashes & np.uint64(len(bitmap) * 64 - 1)
    return (bitmap[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) != 0
