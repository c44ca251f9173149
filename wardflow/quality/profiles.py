"""Data profiling: units, value distributions, item coverage and charting delays."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    hll_sketch_agg,
    lit,
    lower,
    percentile_approx,
)

from wardflow.functions.numbers import finite_or_null
from wardflow.functions.times import HOUR, calendar_month, to_micros, micros_between
from wardflow.functions.units import classify_unit
from wardflow.operators.unions import concatenate
from wardflow.preparation.events import NOT_FLAGGED_AS_ERROR, filter_valid_chart_rows
from wardflow.preparation.stays import join_within_stay

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def rows_per_subject(df: DataFrame) -> DataFrame:
    """Count the rows for each subject."""
    return df.groupBy("subject_id").agg(expr("count(*) AS row_count"))


def unit_spellings(sources: Mapping[str, DataFrame]) -> DataFrame:
    """List each unit spelling per source and item, with its conversion rule and share of rows."""
    labelled_dfs = (
        df.select(lit(name).alias("source"), "itemid", "valueuom")
        for name, df in sources.items()
    )
    counts = concatenate(*labelled_dfs).groupBy("source", "itemid", "valueuom").count()
    item_row_count = F.sum("count").over(Window.partitionBy("source", "itemid"))
    return counts.select(
        "source",
        "itemid",
        "valueuom",
        coalesce(classify_unit(lower("valueuom")), lit("none")).alias("unit_rule"),
        col("count").alias("row_count"),
        (col("count") / item_row_count).alias("item_share"),
    )


def charting_delays(
    chartevents: DataFrame,
    stays: DataFrame,
    threshold_hours: Sequence[int] = (1, 6, 24),
) -> DataFrame:
    """Summarise the delay from `charttime` to `storetime` per care unit.

    Reports the share of valid readings stored early and within each of `threshold_hours`.
    """
    delay = col("delay")
    return (
        join_within_stay(
            filter_valid_chart_rows(chartevents).filter("storetime IS NOT NULL"), stays
        )
        .withColumn("delay", micros_between("charttime", "storetime") / to_micros(HOUR))
        .groupBy("first_careunit")
        .agg(
            expr("count(*) AS reading_count"),
            avg((delay < 0).cast("int")).alias("early_share"),
            *(
                avg((delay <= threshold).cast("int")).alias(
                    f"within_{threshold}h_share"
                )
                for threshold in threshold_hours
            ),
            F.max(delay).alias("longest_hours"),
        )
    )


def compute_item_quantiles(events: DataFrame, accuracy: int = 4000) -> DataFrame:
    """Compute the count, min, max and approximate quantiles of each item's finite values.

    Each task shuffles one small sketch per item. The relative rank error is at most 1 / `accuracy`.
    """
    item_stats = (
        events.withColumn("value", finite_or_null(col("value")))
        .groupBy("itemid")
        .agg(
            expr("count(value) AS value_count"),
            expr("min(value) AS value_min"),
            expr("max(value) AS value_max"),
            percentile_approx("value", list(QUANTILES.values()), accuracy).alias(
                "quantiles"
            ),
        )
    )
    quantile_columns = {
        name: col("quantiles")[index] for index, name in enumerate(QUANTILES)
    }
    return (
        item_stats.filter("value_count > 0")
        .withColumns(quantile_columns)
        .drop("quantiles")
    )


def estimate_item_coverage(chartevents: DataFrame, precision: int = 14) -> DataFrame:
    """Count rows and estimate distinct stays and subjects per item, by month and overall ('all').

    The monthly HyperLogLog sketches (2 ** `precision` registers each) are merged for the overall
    estimate, so the readings are scanned once. The default gives a standard error below 1%.
    """
    monthly_sketches = (
        chartevents.filter(NOT_FLAGGED_AS_ERROR)
        .filter("charttime IS NOT NULL AND icustay_id IS NOT NULL")
        .groupBy("itemid", calendar_month("charttime").alias("month"))
        .agg(
            expr("count(*) AS row_count"),
            hll_sketch_agg("icustay_id", precision).alias("stays"),
            hll_sketch_agg("subject_id", precision).alias("subjects"),
        )
    )
    return (
        monthly_sketches.withColumn(
            "period", expr("explode(array(date_format(month, 'yyyy-MM'), 'all'))")
        )
        .groupBy("itemid", "period")
        .agg(
            expr("sum(row_count) AS row_count"),
            expr("hll_sketch_estimate(hll_union_agg(stays)) AS stay_estimate"),
            expr("hll_sketch_estimate(hll_union_agg(subjects)) AS subject_estimate"),
        )
    )
