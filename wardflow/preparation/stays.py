"""Joins that match records to ICU stays.

Each join adds the stay columns that the records lack. For columns present on both sides, such as
`subject_id`, the record's value is kept.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, spark_partition_id, xxhash64

from wardflow.functions.times import HOUR, midnight, shift
from wardflow.operators.joins import (
    SALT,
    interval_join,
    lookup_join,
    split_lookup_join,
    spread_join,
)

LOOKBACK_HOURS = 6

_STAY_JOIN_KEYS = ("icustay_id",)

EVENT_INSIDE_STAY = "charttime BETWEEN intime AND outtime"
EPISODE_INSIDE_STAY = (
    "starttime BETWEEN intime AND outtime AND endtime BETWEEN intime AND outtime"
)


def attach_stays(
    records: DataFrame,
    stays: DataFrame,
    keys: Sequence[str] = _STAY_JOIN_KEYS,
    how: str = "inner",
) -> DataFrame:
    """Join records to stays on `keys` only, using a skew-tolerant join."""
    return lookup_join(
        records, _drop_overlapping_columns(records, stays, keys), keys, how
    )


def _drop_overlapping_columns(
    records: DataFrame, stays: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return stays.drop(*set(records.columns) - set(keys))


def join_within_stay(events: DataFrame, stays: DataFrame) -> DataFrame:
    """Join events to their stay and keep those charted within it, boundaries inclusive."""
    salt_expr = xxhash64("charttime", spark_partition_id())
    return salted_join_within_stay(events, stays, salt_expr).drop(SALT)


def salted_join_within_stay(
    events: DataFrame, stays: DataFrame, salt_expr: Column
) -> DataFrame:
    """Return the rows of `join_within_stay` using a `spread_join` salted by `salt_expr`."""
    joined = spread_join(
        events,
        _drop_overlapping_columns(events, stays, _STAY_JOIN_KEYS),
        _STAY_JOIN_KEYS,
        salt_expr,
    )
    return joined.filter(EVENT_INSIDE_STAY)


def split_join_within_stay(
    events: DataFrame, stays: DataFrame
) -> dict[bool, DataFrame]:
    """Return the rows of `join_within_stay`, split into parts by `split_lookup_join`."""
    parts = split_lookup_join(
        events,
        _drop_overlapping_columns(events, stays, _STAY_JOIN_KEYS),
        _STAY_JOIN_KEYS,
    )
    return {
        is_partitioned: df.filter(EVENT_INSIDE_STAY)
        for is_partitioned, df in parts.items()
    }


def join_with_lookback(
    events: DataFrame, stays: DataFrame, hours: float = LOOKBACK_HOURS
) -> DataFrame:
    """Join each stay to its admission's events charted during it or up to `hours` before it."""
    stay_windows = stays.withColumn("_earliest", shift("intime", -hours * HOUR))
    joined = interval_join(
        events, stay_windows, ["hadm_id"], "charttime", "_earliest", "outtime"
    )
    return joined.drop("_earliest")


def join_contained_episodes(episodes: DataFrame, stays: DataFrame) -> DataFrame:
    """Keep episodes contained in their stay. Any that cross a boundary are dropped, not clipped."""
    return attach_stays(episodes, stays).filter(EPISODE_INSIDE_STAY)


def join_notes(notes: DataFrame, stays: DataFrame) -> DataFrame:
    """Join each stay to its admission's notes charted before or during the stay.

    There is no lower bound, so an early note is duplicated for every later stay.
    """
    joined = attach_stays(notes, stays, ["hadm_id"])
    dated_by_intime = midnight("chartdate") <= col("intime")
    return joined.filter(dated_by_intime | expr("charttime <= outtime"))


def join_admission_stays(per_admission: DataFrame, stays: DataFrame) -> DataFrame:
    """Join a table with one row per subject and admission to each stay of that admission."""
    return lookup_join(stays, per_admission, ["subject_id", "hadm_id"])
