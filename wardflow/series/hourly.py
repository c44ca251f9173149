"""Sums, means and counts per stay, item, unit and clock hour."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, try_divide, xxhash64

from wardflow.cleaning.outliers import impute_outliers
from wardflow.functions.times import HOUR, hour_bounds, period_number, shift
from wardflow.operators.joins import SALT
from wardflow.preparation.events import to_events, filter_valid_chart_rows
from wardflow.preparation.stays import salted_join_within_stay
from wardflow.schemas import EVENTS, HOURLY_VALUES, STAY_KEYS

SERIES_KEYS = (*STAY_KEYS, "itemid", "valueuom")
SERIES_HOUR_KEYS = (*SERIES_KEYS, "charttime_start")
HOUR_KEYS = (*SERIES_HOUR_KEYS, "charttime_end")
HOUR_NUMBER = "_hour"


def drop_incomplete(events: DataFrame, keep_unitless: bool = False) -> DataFrame:
    """Drop events with null or NaN in any event column; `keep_unitless` allows a null unit."""
    optional_columns = {"valueuom"} if keep_unitless else set()
    return events.dropna(
        subset=[name for name in EVENTS.names if name not in optional_columns]
    )


def with_hour(events: DataFrame) -> DataFrame:
    """Add the `HOUR_NUMBER` column if it is missing."""
    if HOUR_NUMBER in events.columns:
        return events
    return events.withColumn(HOUR_NUMBER, period_number("charttime", HOUR))


def aggregate_hourly(events: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate events per series and clock hour [charttime_start, charttime_end).

    No extra shuffle is needed if the events are already partitioned by `HOUR_NUMBER`, or retain
    the `SALT` column of a join that kept each hour of a series in one partition.
    """
    group_keys = (*SERIES_KEYS, HOUR_NUMBER, *{SALT} & set(events.columns))
    aggregated = with_hour(events).groupBy(*group_keys).agg(*aggregates)
    start, end = hour_bounds(col(HOUR_NUMBER))
    agg_columns = aggregated.columns[-len(aggregates) :]
    return aggregated.select(*SERIES_KEYS, start, end, *agg_columns).toDF(
        *HOUR_KEYS, *agg_columns
    )


def hourly_values(events: DataFrame, keep_unitless: bool = False) -> DataFrame:
    """Compute the sum, mean and count of complete events per stay, item, unit and clock hour.

    Hours are aligned to the clock, not the start of the stay, and empty hours are omitted. The hour
    is part of the shuffle key, so a stay with high-frequency monitor data is spread across tasks.
    """
    totals = aggregate_hourly(
        drop_incomplete(events, keep_unitless),
        expr("sum(value) AS value_sum"),
        expr("count(*) AS value_count"),
    )
    return with_mean(totals).select(*HOURLY_VALUES.names)


def hourly_vitals(
    chartevents: DataFrame,
    stays: DataFrame,
    ranged_items: DataFrame,
    keep_unitless: bool = False,
) -> DataFrame:
    """Clean raw readings and compute their `hourly_values`, with one shuffle at any data size.

    If the stays can be broadcast, only partial sums are shuffled. Otherwise the readings are
    shuffled for the join and the aggregation reuses that partitioning. Very large stays are salted
    by item and hour to reduce skew.
    """
    salt_hash = xxhash64("itemid", period_number("charttime", HOUR))
    joined = salted_join_within_stay(
        filter_valid_chart_rows(chartevents), stays, salt_hash
    )
    return hourly_values(
        impute_outliers(to_events(joined, [SALT]), ranged_items), keep_unitless
    )


def merge_hourly_aggregates(
    partial_aggregates: DataFrame, **extra_aggregates: Column
) -> DataFrame:
    """Merge partial `hourly_values` into one row per series and hour, adding `extra_aggregates`."""
    totals = partial_aggregates.groupBy(*SERIES_HOUR_KEYS).agg(
        expr("sum(value_sum) AS value_sum"),
        expr("sum(value_count) AS value_count"),
        *(aggregate.alias(name) for name, aggregate in extra_aggregates.items()),
    )
    with_end_time = totals.withColumn("charttime_end", shift("charttime_start", HOUR))
    return with_mean(with_end_time).select(*HOURLY_VALUES.names, *extra_aggregates)


def with_mean(totals: DataFrame) -> DataFrame:
    """Add `value_avg`, computed from `value_sum` and `value_count`."""
    return totals.withColumn("value_avg", try_divide("value_sum", "value_count"))
