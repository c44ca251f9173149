"""ML jobs trained on the cohort. Subjects whose id is divisible by five form the holdout set."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from wardflow import vocabulary as names
from wardflow.cohorts.selection import STUDY_CRITERIA, Criteria
from wardflow.models import (
    evaluation,
    gap_filling,
    item_mapping,
    matching,
    phenotypes,
    risks,
)
from wardflow.operators.sizing import collect_pivot_values
from wardflow.operators.unions import concatenate
from wardflow.plans.dataset import Dataset
from wardflow.preparation.episodes import filter_by_drug

LONG_STAY_HOURS = 72

VITAL_SIGNS = (
    names.PULSE,
    names.MEAN_PRESSURE,
    names.SYSTOLIC_PRESSURE,
    names.DIASTOLIC_PRESSURE,
    names.RESPIRATORY_RATE,
    names.OXIMETRY,
)
GAP_TARGETS = (names.PULSE, names.MEAN_PRESSURE, names.RESPIRATORY_RATE)
PHENOTYPE_VARIABLES = (*GAP_TARGETS, names.OXIMETRY, names.TEMPERATURE, names.LACTATE)
PROPENSITY_VARIABLES = (
    names.PULSE,
    names.RESPIRATORY_RATE,
    names.OXIMETRY,
    names.LACTATE,
)


def predict_mortality(
    spark: SparkSession, source: str, criteria: Criteria = STUDY_CRITERIA
) -> DataFrame:
    """Predict in-hospital mortality risk from the first 24 hours of each cohort stay."""
    dataset = Dataset(spark, source).for_cohort(criteria)
    outcomes = dataset.raw["admissions"].selectExpr(
        "hadm_id", "hospital_expire_flag AS label"
    )
    return _predict_first_day_risk(
        dataset, dataset.stays.join(outcomes.filter("label IN (0, 1)"), "hadm_id")
    )


def mortality_model_report(
    spark: SparkSession, source: str, criteria: Criteria = STUDY_CRITERIA
) -> DataFrame:
    """Evaluate the mortality model per care unit on the training and holdout sets."""
    care_units = Dataset(spark, source).stays.select("icustay_id", "first_careunit")
    predictions = predict_mortality(spark, source, criteria).join(
        care_units, "icustay_id"
    )
    return evaluation.evaluate_risk_scores(predictions, ["first_careunit", "held_out"])


def predict_long_stay(
    spark: SparkSession, source: str, criteria: Criteria = STUDY_CRITERIA
) -> DataFrame:
    """Predict from a cohort stay's first 24 hours whether it will last more than three days."""
    dataset = Dataset(spark, source).for_cohort(criteria)
    is_long_stay = (col("icudur") > LONG_STAY_HOURS).cast("int")
    return _predict_first_day_risk(
        dataset, dataset.stays.withColumn("label", is_long_stay)
    )


def predict_vasopressor_onset(
    spark: SparkSession, source: str, criteria: Criteria = STUDY_CRITERIA
) -> DataFrame:
    """Predict the hourly risk that a stay's first vasopressor will start within four hours."""
    dataset = Dataset(spark, source).for_cohort(criteria).for_variables(*VITAL_SIGNS)
    impute_values = {
        variable: bounds.impute for variable, bounds in _collect_bounds(dataset).items()
    }
    episodes = filter_by_drug(dataset.drug_episodes(), names.ANY_VASOPRESSOR)
    return risks.predict_onset_risk(
        dataset.stays, dataset.stay_hours(), impute_values, episodes
    )


def learned_gap_filling(
    spark: SparkSession, source: str, criteria: Criteria = STUDY_CRITERIA
) -> DataFrame:
    """Model hourly pulse, mean pressure and respiratory rate to improve on constant imputation."""
    dataset = Dataset(spark, source).for_cohort(criteria).for_variables(*VITAL_SIGNS)
    return gap_filling.fill_gaps(
        dataset.stays, dataset.stay_hours(), _collect_bounds(dataset), GAP_TARGETS
    )


def stay_phenotypes(
    spark: SparkSession, source: str, criteria: Criteria = STUDY_CRITERIA
) -> DataFrame:
    """Cluster cohort stays into four phenotypes by their first-day vital signs and lactate."""
    dataset = (
        Dataset(spark, source).for_cohort(criteria).for_variables(*PHENOTYPE_VARIABLES)
    )
    return phenotypes.stay_phenotypes(
        dataset.stays, dataset.first_day(), PHENOTYPE_VARIABLES
    )


def ventilation_matched_controls(
    spark: SparkSession, source: str, criteria: Criteria = STUDY_CRITERIA
) -> DataFrame:
    """Propensity-match ventilated cohort stays to unventilated controls for outcome studies."""
    dataset = (
        Dataset(spark, source).for_cohort(criteria).for_variables(*PROPENSITY_VARIABLES)
    )
    return matching.match_controls_by_propensity(
        dataset.stays,
        dataset.first_day(),
        PROPENSITY_VARIABLES,
        dataset.ventilation_episodes(),
    )


def suggest_item_variables(spark: SparkSession, source: str) -> DataFrame:
    """Suggest a variable for each item that has no range, so that its values can be cleaned."""
    dataset = Dataset(spark, source)
    events = concatenate(dataset.chart_events(), dataset.lab_events())
    return item_mapping.suggest_variables(
        events, dataset.raw["d_items"], dataset.raw["variable_ranges"]
    )


def _predict_first_day_risk(dataset: Dataset, labelled_stays: DataFrame) -> DataFrame:
    variables = collect_pivot_values(dataset.ranged_items, "label")
    return risks.predict_first_day_risk(
        labelled_stays.filter("icudur >= 24"), dataset.first_day(), variables
    )


def _collect_bounds(dataset: Dataset) -> dict[str, Row]:
    """Collect the bounds of the few variables that `dataset` has been filtered to."""
    return {bounds.variable: bounds for bounds in sorted(dataset.variables().collect())}
