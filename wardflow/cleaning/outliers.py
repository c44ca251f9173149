"""Detect, impute and report values outside their item's valid range.

`ranged_items` is always the output of `item_ranges`. Ranges have no unit, so values are validated
after unit conversion, regardless of their unit.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnan,
    lit,
    row_number,
    when,
    xxhash64,
)

from wardflow.operators.joins import dimension_join


def filter_items_with_ranges(df: DataFrame, ranged_items: DataFrame) -> DataFrame:
    """Keep rows whose item has a range. Apply to raw rows to avoid processing the other items."""
    return dimension_join(df, ranged_items, ["itemid"], "left_semi")


def with_ranges(
    events: DataFrame, ranged_items: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the label and bounds of each event's item."""
    return dimension_join(events, ranged_items, ["itemid"], how)


def is_implausible(low: str = "valid_low", high: str = "valid_high") -> Column:
    """Check whether `value` is NaN or out of bounds; never true if the value or range is null."""
    return expr(
        f"value < {low} OR value > {high} OR (isnan(value) AND {low} IS NOT NULL)"
    )


def cleaned_value(
    low: str = "valid_low", high: str = "valid_high", impute: str = "impute"
) -> Column:
    """Return the imputation value if `value` is implausible, otherwise `value`."""
    return when(is_implausible(low, high), col(impute)).otherwise(col("value"))


def impute_outliers(events: DataFrame, ranged_items: DataFrame) -> DataFrame:
    """Replace implausible values with the variable's imputation value.

    No rows are dropped and no values are clamped. Nulls and items without a range are unchanged.
    """
    cleaned = with_ranges(events, ranged_items).withColumn("value", cleaned_value())
    return cleaned.select(*events.columns)


def clean_in_two_tiers(events: DataFrame, ranged_items: DataFrame) -> DataFrame:
    """Null out values beyond the outlier bounds, clamp the rest, and record the `action` taken."""
    action_expr = """CASE
        WHEN label IS NULL THEN 'no_range'
        WHEN value IS NULL THEN 'missing'
        WHEN isnan(value) OR value < outlier_low OR value > outlier_high THEN 'blanked'
        WHEN value < valid_low THEN 'raised'
        WHEN value > valid_high THEN 'lowered'
        ELSE 'kept' END"""
    value_expr = """CASE action
        WHEN 'blanked' THEN NULL
        WHEN 'raised' THEN valid_low
        WHEN 'lowered' THEN valid_high
        ELSE value END"""
    classified = with_ranges(events, ranged_items).withColumn(
        "action", expr(action_expr)
    )
    return classified.withColumn("value", expr(value_expr)).select(
        *events.columns, "action"
    )


def audit_threshold(events: DataFrame, itemid: int, threshold: float) -> DataFrame:
    """Return one item's events at or above a threshold, treating null as 0 and excluding NaN."""
    value = coalesce("value", lit(0.0))
    return events.filter(
        (col("itemid") == itemid) & (value >= threshold) & ~isnan(value)
    )


def outlier_report(events: DataFrame, ranged_items: DataFrame) -> DataFrame:
    """Count uncleaned values that are null, NaN, too low or too high for each item with a range."""
    is_too_high = "value > valid_high AND value >= valid_low AND NOT isnan(value)"
    counts = (
        with_ranges(events, ranged_items, "inner")
        .groupBy("itemid")
        .agg(
            expr("count(*) AS reading_count"),
            expr("count_if(value IS NULL) AS null_count"),
            expr("count_if(isnan(value)) AS nan_count"),
            expr("count_if(value < valid_low) AS low_count"),
            expr(f"count_if({is_too_high}) AS high_count"),
        )
    )
    replaced_share = expr(
        "try_divide(nan_count + low_count + high_count, reading_count)"
    )
    item_counts = ranged_items.select("itemid", "label").join(counts, "itemid", "left")
    return item_counts.fillna(0).withColumn("replaced_share", replaced_share)


def outlier_sample(
    events: DataFrame, ranged_items: DataFrame, size: int, seed: int
) -> DataFrame:
    """Sample up to `size` implausible readings per variable, uniformly by `row_id`.

    Readings are ranked by a seeded hash of `row_id`, so row order and redelivered duplicates do
    not affect the sample. Each task emits only its local top `size` rows per variable.
    """
    candidates = (
        with_ranges(events, ranged_items, "inner")
        .filter(is_implausible())
        .selectExpr(
            "label AS variable",
            "row_id",
            "icustay_id",
            "itemid",
            "charttime",
            "value AS raw_value",
        )
        .distinct()
    )
    sample_window = Window.partitionBy("variable").orderBy(
        xxhash64(lit(seed), "row_id"), "row_id"
    )
    ranked = candidates.select(row_number().over(sample_window).alias("sample_no"), "*")
    totals = candidates.groupBy("variable").agg(expr("count(*) AS candidate_count"))
    return ranked.filter(col("sample_no") <= size).join(totals, "variable")
