"""Hourly counts of treatment starts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wardflow.functions.times import HOUR, hour_bounds, period_number
from wardflow.schemas import STAY_KEYS


def hourly_starts(episodes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count episode starts, grouped by the `by` columns, stay and clock hour.

    This counts starts, not time on treatment: an episode from 10:15 to 14:00 counts once, at
    10:00. Episodes with a null in any column, such as the episode number, are dropped.
    """
    start, end = hour_bounds(col("hour"))
    return (
        episodes.dropna()
        .groupBy(*by, *STAY_KEYS, period_number("starttime", HOUR).alias("hour"))
        .count()
        .select(
            *by,
            *STAY_KEYS,
            start.alias("windowstart"),
            end.alias("windowend"),
            col("count").alias("intervention_count"),
        )
    )


def get_first_starts(episodes: DataFrame) -> DataFrame:
    """Return the earliest start time as `onset` for each stay that has an episode."""
    return episodes.groupBy("icustay_id").agg(F.min("starttime").alias("onset"))
