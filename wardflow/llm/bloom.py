"""A Bloom filter implemented with DataFrame operations only.

The filter is blocked (Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters", 2007): all
bits of a key lie in one 64-bit word, so building takes one aggregation and probing takes one join.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

# Cap the filter at this many rows of two numbers so that it can always be broadcast. Beyond about
# 30 million keys the false positive rate grows, but there are never false negatives.
MAX_WORDS = 2**22
_NUM_PROBES = 4
_PROBE_BITS = 6


def filter_size_in_words(
    num_keys: int, bits_per_key: int = 16, max_words: int = MAX_WORDS
) -> int:
    """Return the number of 64-bit words in a filter sized for `num_keys` keys."""
    return min(num_keys * bits_per_key // 64 + 1, max_words)


def word_index_and_mask(key: Column, num_words: int) -> tuple[Column, Column]:
    """Return the index of the word a key hashes to, and the key's bitmask within that word."""
    key_hash = xxhash64(key)
    bit_positions = (
        shiftright(key_hash, _PROBE_BITS * n).bitwiseAND(63) for n in range(_NUM_PROBES)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), pos.cast("int"))
        for pos in bit_positions
    )
    word_index = shiftrightunsigned(key_hash, _PROBE_BITS * _NUM_PROBES) % num_words
    return word_index, reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as a DataFrame of its non-zero words."""

    table: DataFrame
    words: int

    @classmethod
    def of_signatures(cls, signatures_df: DataFrame, num_words: int) -> "BloomFilter":
        """Build a filter from `(word, bits)` rows."""
        grouped = signatures_df.groupBy(col("word").alias("_word"))
        return cls(grouped.agg(bit_or("bits").alias("_bits")), num_words)

    @classmethod
    def of_keys(cls, materialized_df: DataFrame, key: str) -> "BloomFilter":
        """Build a filter from the `key` column of a materialized table, which is cheap to count."""
        num_words = filter_size_in_words(materialized_df.count())
        signatures_df = materialized_df.select(
            *word_index_and_mask(col(key), num_words)
        ).toDF("word", "bits")
        return cls.of_signatures(signatures_df, num_words)

    def split(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches on `key`, without a shuffle."""
        word_index, mask = word_index_and_mask(col(key), self.words)
        probed_df = df.join(broadcast(self.table), word_index == col("_word"), "left")
        might_contain = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        return tuple(
            probed_df.filter(condition).drop("_word", "_bits")
            for condition in (might_contain, ~might_contain)
        )
