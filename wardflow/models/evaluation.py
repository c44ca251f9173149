"""Metrics for evaluating predicted risks against observed outcomes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from wardflow.operators.ordered import BY_MAGNITUDE, Total, with_running_totals
from wardflow.sources.workspace import materialize


def evaluate_risk_scores(
    predictions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the row count, mean label, mean risk, Brier score and exact ROC AUC per group.

    The AUC is null for a group that contains only one class.
    """
    risk_levels = predictions.groupBy(*group_cols, col("risk").alias("level")).agg(
        expr("count_if(label = 1) AS ones"),
        expr("count_if(label = 0) AS zeros"),
        expr("sum(risk) AS risk"),
        expr("sum(pow(risk - label, 2)) AS squared_error"),
    )
    running_totals = {"zeros_so_far": Total.sum(col("zeros"))}
    row_count_sql = "sum(ones + zeros)"
    return (
        with_running_totals(
            materialize(risk_levels),
            group_cols,
            col("level"),
            BY_MAGNITUDE,
            running_totals,
        )
        .withColumn("outranked", expr("zeros_so_far - zeros / 2"))
        .groupBy(*group_cols)
        .agg(
            expr(f"{row_count_sql} AS row_count"),
            expr(f"sum(ones) / {row_count_sql} AS mean_label"),
            expr(f"sum(risk) / {row_count_sql} AS mean_risk"),
            expr(f"sum(squared_error) / {row_count_sql} AS brier_score"),
            expr(
                "try_divide(sum(ones * outranked), double(sum(ones)) * sum(zeros)) AS roc_area"
            ),
        )
    )
