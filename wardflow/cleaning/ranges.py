"""Join valid ranges, keyed by variable name, to the items that measure those variables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, lower, replace, struct

from wardflow.operators.joins import dimension_join

# Also the sort order for deduplicating ranges with the same name: the smallest is kept.
BOUNDS = ("valid_low", "valid_high", "impute", "outlier_low", "outlier_high")


def items_with_range(items: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return items whose label exactly matches a range name."""
    return items.join(ranges, expr("label = level2"), "left_semi")


def ranges_with_item(ranges: DataFrame, items: DataFrame) -> DataFrame:
    """Return ranges whose name exactly matches an item label."""
    return ranges.join(items, expr("label = level2"), "left_semi")


def deduplicate_ranges(ranges: DataFrame) -> DataFrame:
    """Drop incomplete ranges and keep the first in `BOUNDS` order per name, aliased as `label`."""
    complete_ranges = ranges.filter(
        "valid_low IS NOT NULL AND valid_high IS NOT NULL AND impute IS NOT NULL"
    )
    deduplicated = complete_ranges.groupBy("level2").agg(
        F.min(struct(*BOUNDS)).alias("bounds")
    )
    return deduplicated.selectExpr("level2 AS label", "bounds.*")


def item_ranges(
    items: DataFrame, ranges: DataFrame, one_item_per_label: bool = False
) -> DataFrame:
    """Return `itemid`, `label`, the bounds and `is_label_pick` for each item that has a range.

    Items with the same label share a range. `is_label_pick` flags the highest item ID per label,
    which is the only one kept when `one_item_per_label` is set.
    """
    is_max_itemid = col("itemid") == F.max("itemid").over(Window.partitionBy("label"))
    ranged_items = dimension_join(items, deduplicate_ranges(ranges), ["label"]).select(
        "itemid", "label", *BOUNDS, is_max_itemid.alias("is_label_pick")
    )
    return ranged_items.filter("is_label_pick") if one_item_per_label else ranged_items


def variable_bounds(ranged_items: DataFrame) -> DataFrame:
    """Reduce the output of `item_ranges` to one row per variable with its bounds."""
    return ranged_items.select(col("label").alias("variable"), *BOUNDS).distinct()


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and remove its spaces."""
    return replace(lower(name), lit(" "))


def range_coverage(items: DataFrame, ranges: DataFrame) -> DataFrame:
    """Count matching items per range name and list those that differ only by case or spacing."""
    range_counts = ranges.groupBy("level2").agg(expr("count(*) AS range_rows"))
    joined = range_counts.join(
        items, normalize_name("level2") == normalize_name("label"), "left"
    )
    return joined.groupBy("level2", "range_rows").agg(
        expr("count_if(label = level2) AS item_count"),
        expr("count_if(label = level2) > 0 AS matched"),
        expr(
            "sort_array(collect_list(itemid) FILTER (WHERE label <> level2)) AS near_miss_items"
        ),
    )
