"""Sets of hashes as bitmaps of a fixed size, to leave out rows that can't match before they are shuffled."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_bitmap(rows: DataFrame, column: str, bits: int = 24) -> np.ndarray:
    """A bitmap of ``2 ** bits`` bits that has the lowest ``bits`` of each long in ``column``.

    Its size doesn't depend on the rows: 2 MB for 24 bits. If many hashes fill it, more
    rows pass :func:`in_bitmap`, but none that is in ``rows`` is ever turned away.
    """
    place = F.col(column).bitwiseAND((1 << bits) - 1) + 1
    parts = (rows.select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit"))
             .groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bytes")))
    found = np.zeros(1 << (bits - 3), np.uint8)
    for bucket, part in parts.collect():
        at = (bucket - 1) * len(part)
        found[at:at + len(part)] = np.frombuffer(part, np.uint8)[:len(found) - at]
    return found


def in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the set."""
    place = hashes & np.uint64(8 * len(bitmap) - 1)
    return (bitmap[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
