"""Sets of 64-bit hashes as bitmaps of a fixed size, small enough to broadcast.

A filter never misses a hash of its set. It may let others through, more of them the fuller it
is, so what passes has to be compared or counted exactly afterwards.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits that one of Spark's bitmaps holds, 2**15.
_CHUNK = 1 << 15


def hash_filter(hashes: DataFrame, bits: int) -> Broadcast:
    """A bitmap of 2**bits bits over the column `hash`, made in tasks and broadcast whole."""
    place = F.shiftrightunsigned("hash", 64 - bits)
    chunks = hashes.groupBy(F.shiftright(place, 15).alias("chunk")).agg(F.bitmap_construct_agg(place % _CHUNK).alias("bitmap"))
    out = np.zeros((1 << bits) // 8, np.uint8)
    for chunk, bitmap in chunks.collect():
        out[chunk * _CHUNK // 8 :][: _CHUNK // 8] = np.frombuffer(bitmap, np.uint8)
    return hashes.sparkSession.sparkContext.broadcast(out)


def passes(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes (unsigned 64-bit) the filter lets through."""
    place = hashes >> np.uint64(64 - (len(bitmap) * 8).bit_length() + 1)
    return (bitmap[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
