"""Bloom filters of bounded size, which keep rows without a partner out of a join's shuffle.

A key sets two bits of one 64-bit word. Only the words, never the keys, leave the executors. More
keys than the filter has room for only let more rows through to the exact join.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 16 MB of bits, which pass about one stranger in fifty at ten million keys.
MAX_WORDS = 1 << 21
_SHIFTS = (32, 40)


@dataclass(frozen=True, eq=False)
class BloomFilter:
    """A filter for use inside tasks."""

    words: np.ndarray

    def may_contain(self, hashes: np.ndarray) -> np.ndarray:
        """Marks all the hashes that the filter was built from, and few others."""
        bits = np.bitwise_or(*(1 << (hashes >> shift & 63) for shift in _SHIFTS))
        return self.words[hashes & (len(self.words) - 1)] & bits == bits


def build_bloom_filter(rows: DataFrame, hashes: str) -> BloomFilter:
    """The filter of a column of 64-bit hashes."""
    size = min(1 << (4 * rows.count()).bit_length(), MAX_WORDS)
    places, bits = _words(rows, F.col(hashes), size).toArrow().columns
    words = np.zeros(size, np.int64)
    words[places.to_numpy()] = bits.to_numpy()
    return BloomFilter(words)


def split_by_bloom_filter(
    rows: DataFrame, partners: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """The rows whose `key` may occur in `partners`, and those whose key does not."""
    hashed = F.xxhash64(key)
    words = F.broadcast(_words(partners, hashed, MAX_WORDS))
    word, bits = _word_index_and_mask(hashed, MAX_WORDS)
    passes = (F.col("filter_word") == word) & (
        F.col("filter_bits").bitwiseAND(bits) == bits
    )
    return rows.join(words, passes, "left_semi"), rows.join(words, passes, "left_anti")


def _words(rows: DataFrame, hashed: Column, size: int) -> DataFrame:
    word, bits = _word_index_and_mask(hashed, size)
    return rows.groupBy(word.alias("filter_word")).agg(
        F.bit_or(bits).alias("filter_bits")
    )


def _word_index_and_mask(hashed: Column, size: int) -> tuple[Column, Column]:
    one = F.lit(1).cast("bigint")
    first, second = (
        F.call_function(
            "shiftleft", one, F.shiftright(hashed, shift).bitwiseAND(63).cast("int")
        )
        for shift in _SHIFTS
    )
    return hashed.bitwiseAND(size - 1), first.bitwiseOR(second)
