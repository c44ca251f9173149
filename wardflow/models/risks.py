"""Risk models: stay outcomes from first-day features, and treatment onset from hourly history.

All rows are scored, but held-out stays are excluded when fitting the model and feature scaling.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, log, when

from wardflow.functions.times import HOUR, to_micros, micros_between
from wardflow.models.classifier import with_probability
from wardflow.models.features import (
    with_first_day_features,
    build_hourly_history,
    inputs_with_age,
    is_held_out,
    history_feature_columns,
    standardize,
)
from wardflow.series.stay_hours import STAY_HOUR_KEYS
from wardflow.sources.workspace import materialize
from wardflow.treatments.starts import get_first_starts

STATISTICS = ("value_mean", "value_min", "value_max", "value_last")
CATEGORICAL_COLUMNS = ("gender", "admission_type", "first_careunit")

# First-day features are clipped at this many standard deviations.
Z_SCORE_LIMIT = 3.0

# L2 (ridge) penalties. The first-day model has over a hundred highly correlated features.
FIRST_DAY_PENALTY, ONSET_PENALTY = 150.0, 30.0


def predict_first_day_risk(
    stays: DataFrame, first_day: DataFrame, variables: Sequence[str]
) -> DataFrame:
    """Predict the `risk` that `label` is 1 from first-day features, age and categorical columns."""
    examples = materialize(
        with_first_day_features(stays, first_day, variables, STATISTICS).select(
            "icustay_id",
            "subject_id",
            is_held_out(),
            "label",
            inputs_with_age(),
            *CATEGORICAL_COLUMNS
        )
    )
    is_training = ~col("held_out")
    scaled = standardize(examples, examples.filter(is_training), Z_SCORE_LIMIT)
    predictions = with_probability(
        scaled, is_training, "risk", FIRST_DAY_PENALTY, CATEGORICAL_COLUMNS
    )
    return predictions.select(
        "icustay_id", "subject_id", "held_out", "label", _rounded_risk()
    )


def predict_onset_risk(
    cohort: DataFrame,
    stay_hours: DataFrame,
    impute_values: Mapping[str, float],
    episodes: DataFrame,
    horizon: timedelta = 4 * HOUR,
) -> DataFrame:
    """Predict onset `risk` within `horizon` at each full hour before a stay's first episode."""
    micros_to_onset = micros_between("intime", "onset") - col("hour_in") * to_micros(
        HOUR
    )
    inputs = array(
        log("hour_in"), "age_adjusted", *history_feature_columns(len(impute_values))
    )
    label = when(micros_to_onset <= to_micros(horizon), 1).otherwise(0)
    examples = materialize(
        build_hourly_history(cohort, stay_hours, impute_values)
        .join(get_first_starts(episodes), "icustay_id", "left")
        .filter((col("hour_in") > 0) & coalesce(micros_to_onset > 0, lit(True)))
        .select(
            *STAY_HOUR_KEYS, is_held_out(), label.alias("label"), inputs.alias("inputs")
        )
    )
    predictions = with_probability(examples, ~col("held_out"), "risk", ONSET_PENALTY)
    return predictions.select(*STAY_HOUR_KEYS, "held_out", "label", _rounded_risk())


def _rounded_risk() -> Column:
    """Round `risk` to remove floating-point noise caused by task completion order."""
    return F.round("risk", 6).alias("risk")
