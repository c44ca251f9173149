"""Model features built from each stay's first day and from hourly lookback windows."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    get,
    last,
    lit,
    map_from_entries,
    struct,
    transform,
    try_divide,
)

from wardflow.functions.numbers import clamp
from wardflow.series.stay_hours import (
    STAY_HOUR_KEYS,
    explode_stay_hours,
    pivot_variables,
)

# The window start for each trailing mean, relative to the current hour.
_LOOKBACK_WINDOWS = {"recent": -3, "shift": -8, "stay": Window.unboundedPreceding}


def is_held_out() -> Column:
    """Assign every fifth subject, with all their stays, to the held-out test set."""
    return expr("subject_id % 5 = 0 AS held_out")


def with_first_day_features(
    stays: DataFrame,
    first_day: DataFrame,
    variables: Sequence[str],
    statistics: Sequence[str],
) -> DataFrame:
    """Add the `inputs` array, ordered by variable and then statistic, with nulls where unmeasured."""
    variable_stats = collect_list(struct("variable", array(*statistics)))
    stay_stats = first_day.groupBy("icustay_id").agg(
        map_from_entries(variable_stats).alias("found")
    )
    null_stats = array_repeat(lit(None).cast("double"), len(statistics))
    variable_names = lit(list(variables)).cast("array<string>")
    inputs = flatten(
        transform(variable_names, lambda name: coalesce(col("found")[name], null_stats))
    )
    return (
        stays.join(stay_stats, "icustay_id", "left")
        .withColumn("inputs", inputs)
        .drop("found")
    )


def inputs_with_age() -> Column:
    """Return `inputs` with the patient's age appended."""
    return expr("array_append(inputs, age_adjusted) AS inputs")


def standardize(
    df: DataFrame, train_df: DataFrame, max_z_score: float = math.inf
) -> DataFrame:
    """Convert `inputs` to z-scores using the means and standard deviations of `train_df`.

    Missing values and zero-variance features become 0. Scores are clipped to +/- `max_z_score` so
    that a single data entry error cannot dominate a linear model. Only two statistics per feature
    are collected to the driver.
    """
    feature_stats = (
        train_df.selectExpr("posexplode(inputs) AS (slot, value)")
        .groupBy("slot")
        .agg(
            expr("avg(value) AS mean"),
            expr("if(min(value) < max(value), stddev_pop(value), NULL) AS spread"),
        )
        .collect()
    )
    means, stddevs = (
        lit([row[stat] for row in sorted(feature_stats)]).cast("array<double>")
        for stat in ("mean", "spread")
    )

    def to_z_score(value: Column, index: Column) -> Column:
        z_score = try_divide(value - get(means, index), get(stddevs, index))
        return clamp(coalesce(z_score, lit(0.0)), -max_z_score, max_z_score)

    return df.withColumn("inputs", transform("inputs", to_z_score))


def history_feature_columns(variable_count: int) -> list[str]:
    """Return the names of the `build_hourly_history` columns that depend only on earlier hours."""
    return [
        f"{prefix}_{i}"
        for i in range(variable_count)
        for prefix in ("latest", *_LOOKBACK_WINDOWS)
    ]


def build_hourly_history(
    cohort: DataFrame, stay_hours: DataFrame, impute_values: Mapping[str, float]
) -> DataFrame:
    """Build one row per stay and hour, with lookback features for the given variables.

    `impute_values` maps each variable to its default value. For the n-th variable, `now_n` is the
    current hour's mean or null. `latest_n` is the most recent earlier mean, or else the default.
    The trailing means (`recent_n`, `shift_n`, `stay_n`) fall back to `latest_n` when their window
    has no readings.
    """
    stay_window = Window.partitionBy("icustay_id").orderBy("hour_in")
    windows = {
        prefix: stay_window.rowsBetween(start, -1)
        for prefix, start in _LOOKBACK_WINDOWS.items()
    }
    history_cols = {}
    for i, impute_value in enumerate(impute_values.values()):
        current = col(f"now_{i}")
        latest = coalesce(
            last(current, ignorenulls=True).over(windows["stay"]), lit(impute_value)
        )
        history_cols[f"latest_{i}"] = latest
        for prefix, window in windows.items():
            history_cols[f"{prefix}_{i}"] = coalesce(avg(current).over(window), latest)

    pivot_cols = {f"now_{i}": variable for i, variable in enumerate(impute_values)}
    hours = explode_stay_hours(cohort).select(
        *STAY_HOUR_KEYS, "subject_id", "intime", "age_adjusted"
    )
    if pivot_cols:
        hours = hours.join(
            pivot_variables(stay_hours, pivot_cols), list(STAY_HOUR_KEYS), "left"
        )
    return hours.withColumns(history_cols)
