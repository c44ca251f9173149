"""Propensity score matching of treated stays to untreated controls."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, struct, transform

from wardflow.functions.numbers import clamp
from wardflow.models.classifier import with_probability
from wardflow.models.features import (
    with_first_day_features,
    inputs_with_age,
    standardize,
)
from wardflow.operators.joins import lookup_join
from wardflow.operators.ordered import as_of_join
from wardflow.operators.unions import concatenate
from wardflow.sources.workspace import materialize
from wardflow.treatments.starts import get_first_starts

# Propensity scores lie in [0, 1], so the as-of join uses at most _NUM_BLOCKS + 1 blocks.
_NUM_BLOCKS = 16_384


def match_controls_by_propensity(
    cohort: DataFrame,
    first_day: DataFrame,
    variables: Sequence[str],
    episodes: DataFrame,
    caliper: float = 0.05,
) -> DataFrame:
    """Estimate each stay's propensity score and match treated stays to their nearest control.

    A stay is treated if it has an episode. The covariates are age and each variable's first value.
    """
    stays = cohort.join(get_first_starts(episodes), "icustay_id", "left")
    examples = materialize(
        with_first_day_features(stays, first_day, variables, ["value_first"]).select(
            "icustay_id", expr("int(onset IS NOT NULL) AS label"), inputs_with_age()
        )
    )
    predictions = with_probability(
        _with_balancing_features(examples), lit(True), "propensity", penalty=1.0
    )
    scores = materialize(
        predictions.selectExpr("icustay_id", "label = 1 AS treated", "propensity")
    )
    return match_nearest_controls(scores, caliper)


def _with_balancing_features(examples: DataFrame) -> DataFrame:
    """Expand each input into a z-score, a z-score clipped to [-2, 2] and a missing indicator.

    Matching only balances the model's features. With unclipped scores alone, a few outliers shrink
    the coefficient for all other rows. With clipped scores alone, the outliers stay unbalanced.
    """
    with_indicators = examples.withColumn(
        "unknown", expr("transform(inputs, x -> double(x IS NULL))")
    )
    clipped = transform("inputs", lambda z_score: clamp(z_score, -2.0, 2.0))
    return standardize(with_indicators, with_indicators).withColumn(
        "inputs", concat("inputs", clipped, "unknown")
    )


def match_nearest_controls(stays: DataFrame, caliper: float) -> DataFrame:
    """Match each `treated` stay to the control with the nearest `propensity` within `caliper`.

    Matching is with replacement, and ties go to the lowest id. Backward and forward as-of joins
    find the adjacent controls, once per distinct propensity score.
    """
    treated_scores = stays.filter("treated").select("treated", "propensity").distinct()
    controls = (
        stays.filter("NOT treated")
        .groupBy("propensity")
        .agg(F.min("icustay_id").alias("id"))
    )
    score = col("propensity")
    neighbours = concatenate(
        as_of_join(treated_scores, controls, [], score, score, 1 / _NUM_BLOCKS),
        as_of_join(
            treated_scores, controls, [], score, score, 1 / _NUM_BLOCKS, forward=True
        ),
    )
    distance = F.abs(col("match.propensity") - score)
    nearest_controls = (
        neighbours.filter(distance <= caliper)
        .groupBy("treated", "propensity")
        .agg(F.min(struct(distance, "match.id"))["id"].alias("match_icustay_id"))
    )
    matched = lookup_join(stays, nearest_controls, ["propensity", "treated"], "left")
    return matched.select(*stays.columns, "match_icustay_id")
