"""Consistency checks for variables across months and across sources."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, expr, lag

from wardflow.cleaning.readings import CHART, LAB
from wardflow.functions.times import HOUR, calendar_month, period_number


def value_drift(readings: DataFrame) -> DataFrame:
    """Compute each item's monthly imputation rate and non-imputed mean, and the change in each.

    A new device or a unit change appears as a jump in either metric. Changes are relative to the
    most recent earlier month with readings for the item.
    """
    monthly_stats = readings.groupBy(
        "itemid", "variable", calendar_month("charttime").alias("month")
    ).agg(
        expr("count(*) AS reading_count"),
        expr("avg(int(replaced)) AS replaced_share"),
        expr("avg(value) FILTER (WHERE NOT replaced) AS value_mean"),
    )
    item_window = Window.partitionBy("itemid").orderBy("month")
    return monthly_stats.withColumns(
        {
            "share_change": col("replaced_share")
            - lag("replaced_share").over(item_window),
            "mean_change": col("value_mean") - lag("value_mean").over(item_window),
        }
    )


def source_agreement(readings: DataFrame) -> DataFrame:
    """Compare bedside and lab means per variable, over the clock hours of a stay that have both.

    Pooling the two sources into one variable is only valid when `mean_difference` (bedside minus
    lab) is small. Imputed values are excluded.
    """
    hourly_means = readings.groupBy(
        "variable", "icustay_id", period_number("charttime", HOUR)
    ).agg(
        *(
            expr(
                f"avg(value) FILTER (WHERE source = '{source}' AND NOT replaced) AS {source}"
            )
            for source in (CHART, LAB)
        )
    )
    return (
        hourly_means.withColumn("difference", col(CHART) - col(LAB))
        .filter("difference IS NOT NULL")
        .groupBy("variable")
        .agg(
            expr("count(*) AS hour_count"),
            avg(LAB).alias("lab_mean"),
            expr("avg(difference) AS mean_difference"),
            expr("stddev_samp(difference) AS difference_std"),
        )
    )
