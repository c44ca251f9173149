"""Jobs that clean readings using the valid range table, or help maintain that table."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from wardflow.cleaning import outliers, proposals, ranges
from wardflow.plans.dataset import Dataset
from wardflow.preparation import events
from wardflow.sources.raw import RawTables
from wardflow.vocabulary import AUDIT_ITEM_ID, AUDIT_THRESHOLD, HEIGHT_ITEM_ID


def item_ranges(spark: SparkSession, source: str) -> DataFrame:
    """List every item that has a valid range, with its bounds and imputation value."""
    return Dataset(spark, source).ranged_items.drop("outlier_low", "outlier_high")


def range_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Report which ranges match an item, match none, or differ from one only by case or spacing."""
    raw = RawTables(spark, source)
    return ranges.range_coverage(raw["d_items"], raw["variable_ranges"])


def clean_chart_events(spark: SparkSession, source: str) -> DataFrame:
    """Replace implausible chart values with their variable's imputation value."""
    return Dataset(spark, source).clean_chart_events()


def two_tier_cleaning(spark: SparkSession, source: str) -> DataFrame:
    """Null out chart values beyond the outlier bounds and clamp the rest to the valid range."""
    dataset = Dataset(spark, source)
    return outliers.clean_in_two_tiers(dataset.chart_events(), dataset.ranged_items)


def variable_readings(spark: SparkSession, source: str) -> DataFrame:
    """Combine cleaned chart and lab readings under one name per variable."""
    return Dataset(spark, source).readings()


def events_for_items(
    spark: SparkSession, source: str, itemids: Collection[int] = (HEIGHT_ITEM_ID,)
) -> DataFrame:
    """Return all cleaned chart readings for the given items."""
    dataset = Dataset(spark, source)
    item_events = dataset.chart_events(
        items=lambda df: events.events_for_items(df, itemids)
    )
    return outliers.impute_outliers(item_events, dataset.ranged_items)


def audit_threshold(
    spark: SparkSession,
    source: str,
    itemid: int = AUDIT_ITEM_ID,
    threshold: float = AUDIT_THRESHOLD,
) -> DataFrame:
    """List one item's readings that are still at or above a threshold after cleaning."""
    return outliers.audit_threshold(
        events_for_items(spark, source, [itemid]), itemid, threshold
    )


def outlier_report(spark: SparkSession, source: str) -> DataFrame:
    """Report, per item, how many readings cleaning replaces and why."""
    dataset = Dataset(spark, source)
    return outliers.outlier_report(
        dataset.chart_events(items=dataset.with_a_range), dataset.ranged_items
    )


def outlier_review_sample(
    spark: SparkSession, source: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a deterministic sample of each variable's replaced readings for clinical review."""
    dataset = Dataset(spark, source)
    candidates = dataset.chart_events(["row_id"], dataset.with_a_range)
    return outliers.outlier_sample(candidates, dataset.ranged_items, size, seed)


def derived_valid_ranges(spark: SparkSession, source: str) -> DataFrame:
    """Propose a valid range for every item using iterative sigma clipping."""
    return proposals.derive_ranges(Dataset(spark, source).chart_events())
