"""Bloom filtering to prune rows before they are shuffled for an exact join or aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

_KEYS_PER_WORD = 4
_MOST_WORDS = 2**21


def split_by_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, keys: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame]:
    """Split `probe_df` into rows whose key may be in `build_df` and rows whose key is not.

    The keys of `build_df` are broadcast as a Bloom filter of bounded size. False positives increase
    as it fills up, but there are no false negatives. Keys are compared null-safely and must have
    the same type on both sides. Triggers an eager count of `build_df`.
    """
    num_words = min(build_df.count() // _KEYS_PER_WORD + 1, _MOST_WORDS)
    key_hash = xxhash64(*keys)
    first_bit, second_bit = (
        call_function(
            "shiftleft", lit(1).cast("long"), pmod(hash_part, lit(64)).cast("int")
        )
        for hash_part in (key_hash, shiftright(key_hash, 6))
    )
    word_index = pmod(shiftright(key_hash, 12), lit(num_words))
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = build_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    joined = probe_df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return tuple(
        joined.filter(condition).select(*probe_df.columns)
        for condition in (might_match, ~might_match)
    )
