"""A filter of fixed size that says which hashes a table may contain."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hashes are told apart by so many of their lowest bits, if not told otherwise; the filter's size does not depend on the data.
FILTER_BITS = 24


def bit_filter(hashes: DataFrame, column: str, size: int = FILTER_BITS) -> np.ndarray:
    """Bit array (2 MB by default) of a bigint column's ``size`` lowest bits, which reaches the driver in pieces of 4 kB."""
    slot = F.col(column).bitwiseAND(F.lit((1 << size) - 1))
    pieces = (hashes.select(F.shiftright(slot, 15).alias("at"), slot.bitwiseAND(F.lit(32767)).alias("bit"))
              .groupBy("at").agg(F.bitmap_construct_agg("bit").alias("bits")))
    bits = np.zeros((max(1, 1 << size >> 15), 4096), np.uint8)
    for at, piece in pieces.toLocalIterator():
        bits[at] = np.frombuffer(piece, np.uint8)
    return bits.ravel()[: 1 << size >> 3]


def filter_bits(rows: int) -> int:
    """Size of a filter that lets one other hash in 16 pass, of up to 128 MB."""
    return min(30, max(15, (16 * rows).bit_length()))


def may_contain(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False where the filter rules a hash out."""
    slot = hashes & (8 * len(bits) - 1)
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1
