"""Statistics for irregularly sampled time series."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lead,
    lit,
    max_by,
    try_divide,
    unix_micros,
    when,
)

from wardflow.functions.times import HOUR, to_micros, period_number
from wardflow.operators.ordered import STAY_BLOCK_WIDTH, Total, with_trailing_totals

SERIES = ("icustay_id", "variable")


def rolling_statistics(
    readings: DataFrame, span: timedelta = 6 * HOUR, small_stays: bool = False
) -> DataFrame:
    """Compute the count, mean, min and max over the trailing `span`, per series and timestamp.

    By default, stays are split into short time blocks to spread them across tasks. With
    `small_stays`, the block width is `span` instead.
    """
    timestamp_stats = readings.groupBy(*SERIES, "charttime").agg(
        expr("count(*) AS value_count"),
        expr("sum(value) AS value_sum"),
        expr("min(value) AS value_min"),
        expr("max(value) AS value_max"),
    )
    aggregates = {
        "value_count": Total.sum(col("value_count")),
        "value_sum": Total.sum(col("value_sum")),
        "value_min": Total.min(col("value_min")),
        "value_max": Total.max(col("value_max")),
    }
    block_width = span if small_stays else STAY_BLOCK_WIDTH
    return with_trailing_totals(
        timestamp_stats, SERIES, "charttime", span, aggregates, block_width
    ).selectExpr(
        *SERIES,
        "charttime",
        "value_count",
        "value_sum / value_count AS value_mean",
        "value_min",
        "value_max",
    )


def time_weighted_means(
    readings: DataFrame,
    max_weight: timedelta = 4 * HOUR,
    block: timedelta = STAY_BLOCK_WIDTH,
) -> DataFrame:
    """Average each series, weighting each point by the gap to the next, capped at `max_weight`.

    `readings` must include the stay's `outtime`, which ends the last gap. Gaps are pre-aggregated
    within time blocks of width `block`, so the per-series window processes only one row per block.
    """
    points = readings.groupBy(*SERIES, "outtime", "charttime").agg(
        avg("value").alias("value")
    )
    time_micros = unix_micros("charttime")
    gap = col("gap")
    weight = when(gap > to_micros(max_weight), to_micros(max_weight)).otherwise(gap)

    def sum_or_zero(column: Column) -> Column:
        return coalesce(F.sum(column), lit(0))

    block_window = Window.partitionBy(*SERIES, "block").orderBy("charttime")
    block_stats = (
        points.withColumn("block", period_number("charttime", block))
        .withColumn("gap", lead(time_micros).over(block_window) - time_micros)
        .groupBy(*SERIES, "block", "outtime")
        .agg(
            count("*").alias("points"),
            sum_or_zero(weight).alias("inner_weight"),
            sum_or_zero(weight * col("value")).alias("inner_sum"),
            F.max(gap).alias("inner_gap"),
            F.min(time_micros).alias("first_at"),
            F.max(time_micros).alias("last_at"),
            max_by("value", "charttime").alias("last_value"),
        )
    )
    next_point_time = lead("first_at").over(
        Window.partitionBy(*SERIES).orderBy("block")
    )
    last_point_gap = coalesce(next_point_time, unix_micros("outtime")) - col("last_at")
    total_weight = F.sum(col("inner_weight") + weight)
    weighted_sum = F.sum(col("inner_sum") + weight * col("last_value"))
    return (
        block_stats.withColumn("gap", last_point_gap)
        .groupBy(*SERIES)
        .agg(
            F.sum("points").alias("point_count"),
            (total_weight / to_micros(HOUR)).alias("hours_covered"),
            try_divide(weighted_sum, total_weight).alias("weighted_mean"),
            (F.max(greatest("inner_gap", gap)) / to_micros(HOUR)).alias(
                "longest_gap_hours"
            ),
        )
    )
