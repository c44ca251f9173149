"""Salted joins to per-group aggregates, for skewed data where one key may hold a third of rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from wardflow.llm.bloom import BloomFilter
from wardflow.operators.sizing import shuffle_partitions

_ROWS_PER_SALT = 64
_SALTS_PER_TASK = 8


def salted_join(
    df: DataFrame, groups_df: DataFrame, join_key: str, spread: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to `groups_df`, which is read twice and holds each key's row count in `size`.

    Hot keys are salted by the `spread` column to distribute their rows across tasks. Only the
    largest groups are broadcast as hot keys, eight per shuffle partition, so any other group holds
    less than an eighth of a task's share of rows. Salts are deterministic across task retries.
    """
    max_salts = _SALTS_PER_TASK * shuffle_partitions(df)
    largest_groups_df = (
        groups_df.filter(col("size") > _ROWS_PER_SALT)
        .orderBy(desc("size"), join_key)
        .limit(max_salts)
    )
    num_salts = least(ceil(col("size") / _ROWS_PER_SALT), lit(max_salts))
    hot_keys_df = broadcast(
        largest_groups_df.select(join_key, num_salts.alias("_pieces"))
    )
    num_salts = coalesce("_pieces", lit(1))
    row_salt = pmod(F.hash(spread).cast("long") + spark_partition_id(), num_salts)
    exploded_salts = explode(sequence(lit(0).cast("long"), num_salts - 1))
    salted_df = df.join(hot_keys_df, join_key, "left").select(
        *df.columns, row_salt.alias("_salt")
    )
    replicated_df = groups_df.join(hot_keys_df, join_key, "left").select(
        *groups_df.columns, exploded_salts.alias("_salt")
    )
    return salted_df.join(replicated_df, [join_key, "_salt"], how).drop("_salt")


def prefiltered_salted_join(
    df: DataFrame, groups_df: DataFrame, join_key: str, spread: str
) -> DataFrame:
    """Run an inner `salted_join` for inputs where few rows match a group.

    A Bloom filter drops most unmatched rows before the shuffle.
    """
    candidates_df, _ = BloomFilter.of_keys(groups_df, join_key).split(df, join_key)
    return salted_join(candidates_df, groups_df, join_key, spread)
