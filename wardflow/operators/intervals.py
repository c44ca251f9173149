"""Merge time intervals and explode them into fixed-width periods."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
)

from wardflow.functions.times import MICROSECOND, to_micros, period_number, shift
from wardflow.operators.ordered import STAY_BLOCK_WIDTH, Total, with_running_totals


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: timedelta = timedelta(0),
    weight_col: str | None = None,
) -> DataFrame:
    """Merge each key's intervals that overlap, touch or are at most `max_gap` apart.

    Every interval must have `start_col` <= `end_col`. The result has the keys, `number` (1-based,
    in time order), `start_col`, `end_col` and `count`: the number of intervals merged, or the sum
    of their `weight_col` if given.

    Uses a sweep line instead of pairwise comparisons. Starts and ends are counted per timestamp,
    and a merged interval closes wherever their cumulative counts are equal.
    """
    weight = col(weight_col) if weight_col else lit(1)
    endpoints = array(
        struct(
            unix_micros(start_col).alias("at"),
            weight.alias("opens"),
            lit(0).alias("closes"),
        ),
        struct(
            (unix_micros(end_col) + to_micros(max_gap)).alias("at"),
            lit(0).alias("opens"),
            weight.alias("closes"),
        ),
    )
    endpoint_counts = (
        intervals.select(*keys, inline(endpoints))
        .groupBy(*keys, "at")
        .agg(F.sum("opens").alias("opens"), F.sum("closes").alias("closes"))
    )
    position = col("at")
    running_counts = {
        "opened": Total.sum(col("opens")),
        "closed": Total.sum(col("closes")),
    }
    boundaries = (
        with_running_totals(
            endpoint_counts, keys, position, STAY_BLOCK_WIDTH, running_counts
        )
        .withColumn("begins", expr("opened - opens = closed - closes"))
        .filter("begins OR opened = closed")
    )
    interval_number = {"number": Total.sum(col("begins").cast("long"))}
    return (
        with_running_totals(
            boundaries, keys, position, STAY_BLOCK_WIDTH, interval_number
        )
        .groupBy(*keys, "number")
        .agg(
            timestamp_micros(F.min(position)).alias(start_col),
            timestamp_micros(F.max(position) - to_micros(max_gap)).alias(end_col),
            expr("max(opened) - min(opened - opens) AS count"),
        )
    )


def explode_periods(
    intervals: DataFrame,
    start_col: str,
    end_col: str,
    width: timedelta,
    output_col: str,
) -> DataFrame:
    """Explode each interval [start, end) into one row per numbered period that it overlaps."""
    inclusive_end = shift(end_col, -MICROSECOND)
    periods = sequence(
        period_number(start_col, width), period_number(inclusive_end, width)
    )
    return intervals.filter(col(start_col) < col(end_col)).withColumn(
        output_col, explode(periods)
    )
