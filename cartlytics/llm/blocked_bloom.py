"""Blocked Bloom filter over 64-bit hashes, built by Spark.

Each key sets one bit in each of the four 64-bit words of a single block, so
a test touches one block. The filter never grows beyond ``MAX_BLOCKS`` blocks
(32 bytes each): with more keys it lets more strangers through, which the
exact join behind it removes. That bound is what makes it safe to broadcast.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BLOCKS = 1 << 17
WORDS = ["w0", "w1", "w2", "w3"]


def blocks_for(keys: int) -> int:
    """Blocks for about 16 bits a key: a power of two within the bound."""
    return min(MAX_BLOCKS, 1 << max(0, (keys // 16)).bit_length())


def block_of(key: Column, blocks: int) -> Column:
    return F.shiftrightunsigned(key, 32).bitwiseAND(F.lit(blocks - 1)).cast("int")


def bits_of(key: Column) -> list[Column]:
    """One bit in each word, from six hash bits each."""
    one = F.lit(1).cast("long")
    return [F.call_function("shiftleft", one, F.shiftrightunsigned(key, 6 * i).bitwiseAND(F.lit(63)).cast("int"))
            for i in range(4)]


def build_filter(keys: DataFrame, key: str, blocks: int) -> DataFrame:
    """The filter's non-empty blocks as rows (block, w0 to w3)."""
    bits = keys.select(block_of(F.col(key), blocks).alias("block"),
                       *[b.alias(w) for b, w in zip(bits_of(F.col(key)), WORDS)])
    return bits.groupBy("block").agg(*[F.bit_or(w).alias(w) for w in WORDS])


def possibly_listed(rows: DataFrame, key: str, filter_blocks: DataFrame, blocks: int) -> DataFrame:
    """Rows whose key may be in the filter, and rows without a key.

    A row whose key is in the filter always stays.
    """
    found = (rows.withColumn("block", block_of(F.col(key), blocks))
             .join(F.broadcast(filter_blocks), "block", "left"))
    listed = F.lit(True)
    for bit, word in zip(bits_of(F.col(key)), WORDS):
        listed = listed & (F.col(word).bitwiseAND(bit) != 0)
    return found.where(F.col(key).isNull() | F.coalesce(listed, F.lit(False))).drop("block", *WORDS)


def filter_array(filter_blocks: DataFrame, blocks: int) -> np.ndarray:
    """The filter as an array for tests inside Python tasks; its size is bounded."""
    words = np.zeros((blocks, 4), np.uint64)
    for row in filter_blocks.collect():
        words[row["block"]] = np.array([row[w] for w in WORDS], np.int64).view(np.uint64)
    return words


def in_filter(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each key (uint64), whether it may be in the filter."""
    block = ((keys >> np.uint64(32)) & np.uint64(len(words) - 1)).astype(np.int64)
    found = np.ones(len(keys), bool)
    for i in range(4):
        bit = (keys >> np.uint64(6 * i)) & np.uint64(63)
        found &= ((words[block, i] >> bit) & np.uint64(1)).astype(bool)
    return found
