"""Pairwise correlations between variables over the hours in which both were measured."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from wardflow.series.stay_hours import STAY_HOUR_KEYS


def compute_variable_correlations(
    stay_hours: DataFrame, min_hours: int = 30
) -> DataFrame:
    """Compute Pearson correlations of hourly means for pairs sharing at least `min_hours` hours.

    Each stay hour has at most one mean per range table entry, so the collected arrays are bounded
    regardless of data size. Pairs are aggregated map-side, so each task shuffles only one partial
    aggregate per cell of the correlation matrix.
    """
    hourly_means = stay_hours.groupBy(*STAY_HOUR_KEYS).agg(
        expr("sort_array(collect_list(struct(variable, value_mean))) AS means")
    )
    variable_pairs = (
        hourly_means.selectExpr("means", "posexplode(means) AS (position, a)")
        .selectExpr("a", "explode(slice(means, position + 2, size(means))) AS b")
        .selectExpr(
            "a.variable AS variable_a",
            "b.variable AS variable_b",
            "a.value_mean AS x",
            "b.value_mean AS y",
        )
    )
    pearson = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    has_variance = "min(x) < max(x) AND min(y) < max(y)"
    return (
        variable_pairs.groupBy("variable_a", "variable_b")
        .agg(
            expr("count(*) AS hour_count"),
            expr(
                f"if({has_variance}, greatest(-1, least(1, {pearson})), NULL) AS correlation"
            ),
        )
        .filter(col("hour_count") >= min_hours)
    )
