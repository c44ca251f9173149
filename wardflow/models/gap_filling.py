"""Regression imputation of missing hourly vital signs."""

from collections.abc import Mapping, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from wardflow.functions.numbers import clamp
from wardflow.models.features import (
    build_hourly_history,
    is_held_out,
    history_feature_columns,
)
from wardflow.operators.concurrency import run_concurrently
from wardflow.sources.workspace import materialize

_ESTIMATES_TYPE = "array<struct<variable: string, observed: double, estimate: double>>"


def fill_gaps(
    cohort: DataFrame,
    stay_hours: DataFrame,
    bounds: Mapping[str, Row],
    targets: Sequence[str],
) -> DataFrame:
    """Return the `observed` mean, if any, and an `estimate` per stay, hour and target variable.

    Each target gets a linear model over the history of all variables in `bounds` and the other
    variables' changes in the same hour. Training excludes held-out stays, the value being
    estimated is never a feature, and estimates are clamped to the variable's valid range.
    """
    impute_values = {variable: limits.impute for variable, limits in bounds.items()}
    history = materialize(
        build_hourly_history(cohort, stay_hours, impute_values).select(
            "*", is_held_out()
        )
    )

    def estimate_target(target: str) -> Column:
        target_index = list(bounds).index(target)
        limits = bounds[target]
        covariates = (
            f"coalesce(now_{i}, latest_{i})"
            for i in range(len(bounds))
            if i != target_index
        )
        prediction = _fit_linear_model(
            history, [*history_feature_columns(len(bounds)), *covariates], target_index
        )
        return struct(
            lit(target).alias("variable"),
            col(f"now_{target_index}").alias("observed"),
            clamp(prediction, limits.valid_low, limits.valid_high).alias("estimate"),
        )

    known_targets = [target for target in targets if target in bounds]
    estimates = array(
        *run_concurrently(cohort.sparkSession, estimate_target, known_targets)
    ).cast(_ESTIMATES_TYPE)
    return history.select("*", inline(estimates)).select(
        "icustay_id", "variable", "hour_in", "held_out", "observed", "estimate"
    )


def _fit_linear_model(
    history: DataFrame, feature_exprs: Sequence[str], target_index: int
) -> Column:
    """Return the fitted prediction expression, or the latest value if there is no training data."""
    train_df = history.filter(
        f"NOT held_out AND now_{target_index} IS NOT NULL"
    ).select(
        col(f"now_{target_index}").alias("label"),
        array_to_vector(array(*map(expr, feature_exprs))).alias("features"),
    )
    if train_df.isEmpty():
        return col(f"latest_{target_index}")
    model = LinearRegression(solver="normal", regParam=0.05).fit(train_df)
    weights = model.coefficients.toArray().tolist()
    terms = (
        f"{weight!r}D * {feature}"
        for weight, feature in zip(weights, feature_exprs, strict=True)
    )
    return expr(" + ".join(terms)) + model.intercept
