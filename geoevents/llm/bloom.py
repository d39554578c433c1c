"""Blocked Bloom filters, built by Spark and small enough to send to every task.

A key sets four bits of one 64-bit block, so a test reads memory once.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits for each key; about one key in a thousand is then taken for a member wrongly.
KEY_BITS = 24
#: Blocks of the largest filter that is sent (16 MB).
MOST_BLOCKS = 1 << 21


def blocks_for(keys: int) -> int:
    return max(1, -(-keys * KEY_BITS // 64))


def place(keys: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Block and bits of each key; keys are well-mixed unsigned 64-bit values."""
    one, six = np.uint64(1), np.uint64(63)
    bits = one << (keys & six)
    for k in (6, 12, 18):
        bits |= one << ((keys >> np.uint64(k)) & six)
    return ((keys >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32), bits


def gathered(rows: DataFrame, blocks: int):
    """The filter of all rows (block long, bits long), broadcast."""
    found = rows.groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(blocks, np.int64)
    out[found.column("block").to_numpy()] = found.column("bits").to_numpy()
    return rows.sparkSession.sparkContext.broadcast(out.tobytes())


def holds(sent, block: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which keys may be in the filter; those in it always are."""
    return (np.frombuffer(sent.value, np.uint64)[block.astype(np.int64)] & bits) == bits
