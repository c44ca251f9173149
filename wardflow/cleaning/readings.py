"""Clean readings and map them to common variable names across source systems."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from wardflow.cleaning.outliers import (
    cleaned_value,
    is_implausible,
    filter_items_with_ranges,
    with_ranges,
)
from wardflow.preparation.events import to_events, chart_events, filter_valid_chart_rows
from wardflow.preparation.stays import split_join_within_stay

CHART, LAB = "chart", "lab"


def variable_readings(
    events: DataFrame,
    source: str,
    ranged_items: DataFrame,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return cleaned, non-null readings for items that have a range, with a `replaced` flag."""
    cleaned = with_ranges(events, ranged_items, "inner").select(
        "icustay_id",
        col("label").alias("variable"),
        "charttime",
        lit(source).alias("source"),
        "itemid",
        cleaned_value().alias("value"),
        coalesce(is_implausible(), lit(False)).alias("replaced"),
        *extra_cols,
    )
    # Filter after cleaning: an earlier filter would be pushed down to the scan and parse twice.
    return cleaned.filter("value IS NOT NULL")


def chart_readings(
    chartevents: DataFrame,
    stays: DataFrame,
    ranged_items: DataFrame,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Transform raw chart events into `variable_readings` rows."""
    events = chart_events(
        filter_items_with_ranges(chartevents, ranged_items), stays, extra_cols
    )
    return variable_readings(events, CHART, ranged_items, extra_cols)


def chart_reading_parts(
    chartevents: DataFrame,
    stays: DataFrame,
    ranged_items: DataFrame,
    extra_cols: Sequence[str] = (),
) -> dict[bool, DataFrame]:
    """Return the rows of `chart_readings`, split as in `split_join_within_stay`."""
    splits = split_join_within_stay(
        filter_valid_chart_rows(filter_items_with_ranges(chartevents, ranged_items)),
        stays,
    )
    return {
        split_key: variable_readings(
            to_events(df, extra_cols), CHART, ranged_items, extra_cols
        )
        for split_key, df in splits.items()
    }
