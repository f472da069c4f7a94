"""Blocked Bloom filters: built by Spark, tested in NumPy.

A filter is a table of blocks of eight 64-bit words.  A key's 64-bit hash picks
one block and one bit in each of its words, so a test reads one cache line.
The table has an upper size, so it may be sent to every task; more keys than
it was made for only mean more false positives.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = 8
BITS_PER_KEY = 16


def bloom_filter(hashes: DataFrame, column: str, max_bytes: int = 32 << 20) -> np.ndarray:
    """The filter of the 64-bit hashes in ``column``, at most ``max_bytes`` large."""
    blocks = max(1, min(hashes.count() * BITS_PER_KEY // (64 * WORDS) + 1, max_bytes // (8 * WORDS)))
    bits = [F.expr(f"bit_or(shiftleft(1L, cast(shiftrightunsigned({column}, {6 * w + 16}) & 63 as int))) w{w}") for w in range(WORDS)]
    table = np.zeros((blocks, WORDS), np.uint64)
    for r in hashes.groupBy(F.pmod(column, F.lit(blocks)).alias("block")).agg(*bits).toLocalIterator():
        table[r[0]] = np.array(r[1:], np.int64).view(np.uint64)
    return table


def may_contain(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each hash, whether the filter may hold it; never false for one that it holds."""
    held, marks = table[hashes.astype(np.int64) % len(table)], hashes.astype(np.int64).view(np.uint64)
    hit = np.ones(len(marks), bool)
    for w in range(WORDS):
        hit &= (held[:, w] >> ((marks >> np.uint64(6 * w + 16)) & np.uint64(63))) & np.uint64(1) == 1
    return hit
