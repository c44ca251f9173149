"""Joins between a large, possibly skewed fact table and a lookup table.

`how` is any join type that keeps or filters fact rows: inner, left, left_semi or left_anti.
"""

import math
from collections.abc import Sequence
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from wardflow.functions.times import period_number
from wardflow.operators.gathering import repartition_by_keys
from wardflow.operators.sizing import (
    MAX_DIMENSION_BYTES,
    is_broadcastable,
    shuffle_partitions,
    source_bytes,
)
from wardflow.sources.workspace import materialize

SALT = "_salt"

# A key is hot above half the average partition size. Salt buckets target 1/8 of that average.
_HOT_KEYS_PER_TASK = 2
_SALTS_PER_TASK = 8

_WEEK = timedelta(weeks=1)
_WEEK_SLOTS = 32


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join facts to a lookup table that grows with the data, such as the stays.

    Uses a broadcast join if the lookup table is small enough, and a `salted_join` otherwise.
    """
    return spread_join(facts, lookup, keys, _row_hash(facts), how).drop(SALT)


def spread_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_source: Column,
    how: str = "inner",
) -> DataFrame:
    """Run a `lookup_join` that salts hot keys by the numeric `salt_source` and keeps `SALT`.

    If the grouping keys of a downstream aggregation determine `salt_source`, it can also group by
    `SALT` without changing its result, which avoids a second shuffle.
    """
    if is_broadcastable(lookup):
        return facts.join(broadcast(lookup), list(keys), how).withColumn(SALT, lit(0))
    return _join_with_salt(facts, lookup, keys, salt_source, how)


def split_lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> dict[bool, DataFrame]:
    """Return an inner `lookup_join` in up to two parts: partitioned by key (True) or not (False).

    Hot-key rows are scanned separately and joined without a shuffle. This costs one more scan than
    salting, but pays off when the next step needs rows partitioned by key, since that part avoids
    another shuffle. Large fact tables are therefore repartitioned even if the lookup is broadcast.
    """
    lookup_side = broadcast(lookup) if is_broadcastable(lookup) else lookup
    if is_broadcastable(lookup) and is_broadcastable(facts):
        return {False: facts.join(lookup_side, list(keys))}
    key = col(keys[0])
    hot_keys = [value for value in _find_hot_keys(facts, key) if value is not None]
    if not hot_keys:
        return {True: repartition_by_keys(facts, *keys).join(lookup_side, list(keys))}
    is_hot = key.isin(hot_keys)
    return {
        False: dimension_join(
            facts.filter(is_hot), materialize(lookup.filter(is_hot)), keys
        ),
        True: repartition_by_keys(facts.filter(~is_hot), *keys).join(
            lookup_side, list(keys)
        ),
    }


def dimension_join(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join facts to a dimension table that does not grow with the data, such as the items.

    Facts are skewed towards a few keys, so a dimension within `MAX_DIMENSION_BYTES` is broadcast
    even if automatic broadcast joins are disabled. Larger ones fall back to `lookup_join`.
    """
    if source_bytes(dimension) <= MAX_DIMENSION_BYTES:
        return facts.join(broadcast(dimension), list(keys), how)
    return lookup_join(facts, dimension, keys, how)


def salted_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that salts each hot key in proportion to its share of the rows.

    A separate job first counts the keys, reading only the key columns; all others are read once.
    Lookup rows are replicated only for hot keys. A fact row's salt is derived from its content and
    input partition, so it is deterministic across task retries.
    """
    return _join_with_salt(facts, lookup, keys, _row_hash(facts), how).drop(SALT)


def _row_hash(facts: DataFrame) -> Column:
    return xxhash64(*facts.columns, spark_partition_id())


def _join_with_salt(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_source: Column,
    how: str,
) -> DataFrame:
    key_hash = xxhash64(*keys)
    num_partitions = shuffle_partitions(facts)
    if not (key_shares := _find_hot_keys(facts, key_hash)):
        return facts.join(lookup, list(keys), how).withColumn(SALT, lit(0))
    salt_counts = [
        math.ceil(share * num_partitions * _SALTS_PER_TASK)
        for share in key_shares.values()
    ]
    hot_key_table = pa.table({"_key": list(key_shares), "_pieces": salt_counts})
    hot_keys = broadcast(facts.sparkSession.createDataFrame(hot_key_table))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn("_key", key_hash).join(hot_keys, "_key", "left")
        return joined.select(*df.columns, salt.alias(SALT))

    salted_facts = with_salt(facts, coalesce(pmod(salt_source, "_pieces"), lit(0)))
    salted_lookup = with_salt(
        lookup, expr("explode(sequence(0L, coalesce(_pieces - 1, 0)))")
    )
    return salted_facts.join(salted_lookup, [*keys, SALT], how)


def _find_hot_keys(facts: DataFrame, key: Column) -> dict[object, float]:
    """Map hot keys to their share of the rows. There are fewer than two per shuffle partition."""
    if facts.isStreaming:
        return {}
    max_hot_keys = shuffle_partitions(facts) * _HOT_KEYS_PER_TASK
    key_counts = facts.groupBy(key.alias("key")).count()
    counts_with_total = key_counts.rollup("key").agg(
        expr("sum(count) AS n"), expr("grouping(key) AS total")
    )
    top_counts = counts_with_total.orderBy(desc("total"), desc("n")).take(
        max_hot_keys + 1
    )
    key_shares = {row.key: row.n / top_counts[0].n for row in top_counts[1:]}
    return {
        value: share for value, share in key_shares.items() if share > 1 / max_hot_keys
    }


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Range-join each point to every interval with the same key that contains it (inclusive).

    A week bucket is added to the join key, so a point is not compared with all intervals of a hot
    key. Bucket numbers wrap around, which bounds replication even if an interval ends in year 9999.
    """
    first_week = period_number(start_col, _WEEK)
    last_week = least(period_number(end_col, _WEEK), first_week + (_WEEK_SLOTS - 1))
    bucketed_intervals = (
        intervals.filter(col(start_col) <= col(end_col))
        .withColumn("_week", explode(sequence(first_week, last_week)))
        .withColumn("_week", pmod("_week", lit(_WEEK_SLOTS)))
    )
    bucketed_points = points.withColumn(
        "_week", pmod(period_number(time_col, _WEEK), lit(_WEEK_SLOTS))
    )
    join_fn = (
        lookup_join if is_broadcastable(intervals, copies=_WEEK_SLOTS) else salted_join
    )
    joined = join_fn(bucketed_points, bucketed_intervals, [*keys, "_week"])
    return joined.filter(col(time_col).between(col(start_col), col(end_col))).drop(
        "_week"
    )
