"""Jobs that build time series and summaries from cleaned readings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardflow import vocabulary
from wardflow.cleaning.outliers import impute_outliers
from wardflow.cohorts.selection import STUDY_CRITERIA, Criteria
from wardflow.plans.dataset import Dataset
from wardflow.series import (
    correlation,
    findings,
    hourly,
    irregular,
    organ_scores,
    stay_hours,
    timeline,
)
from wardflow.sources.tables import save_table
from wardflow.sources.workspace import materialize
from wardflow.treatments.courses import treatment_courses

WIDE_VARIABLES = {
    "pulse": vocabulary.PULSE,
    "mean_pressure": vocabulary.MEAN_PRESSURE,
    "breathing": vocabulary.RESPIRATORY_RATE,
    "oximetry": vocabulary.OXIMETRY,
    "temperature": vocabulary.TEMPERATURE,
    "lactate": vocabulary.LACTATE,
    "creatinine": vocabulary.CREATININE,
}

WIDE_TREATMENTS = {
    "ventilated": vocabulary.VENTILATION,
    "on_vasopressor": vocabulary.ANY_VASOPRESSOR,
}


def hourly_vitals(spark: SparkSession, source: str) -> DataFrame:
    """Clean raw bedside readings and compute the sum, mean and count per stay, item and hour."""
    return Dataset(spark, source).hourly_vitals()


def cohort_hourly_vitals(
    spark: SparkSession, source: str, criteria: Criteria = STUDY_CRITERIA
) -> DataFrame:
    """Compute hourly vitals for the cohort's stays, keeping readings that have no unit."""
    return Dataset(spark, source).for_cohort(criteria).hourly_vitals(keep_unitless=True)


def hourly_labs(spark: SparkSession, source: str) -> DataFrame:
    """Clean lab results and aggregate them per stay, item and clock hour."""
    dataset = Dataset(spark, source)
    cleaned = impute_outliers(dataset.lab_events(), dataset.ranged_items)
    return hourly.hourly_values(cleaned, dataset.options.keep_unitless)


def stay_hour_variables(
    spark: SparkSession, source: str, criteria: Criteria = STUDY_CRITERIA
) -> DataFrame:
    """Compute the mean, count and standard deviation of cohort readings by hour of ICU stay."""
    return Dataset(spark, source).for_cohort(criteria).stay_hours()


def hourly_grid_filled(
    spark: SparkSession, source: str, criteria: Criteria = STUDY_CRITERIA
) -> DataFrame:
    """Build a dense hourly grid for the cohort, forward-filling missing values."""
    dataset = Dataset(spark, source).for_cohort(criteria)
    return stay_hours.build_forward_filled_grid(
        dataset.stay_hours(), dataset.stays, dataset.variables()
    )


def hourly_wide_table(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    criteria: Criteria = STUDY_CRITERIA,
) -> DataFrame:
    """Write one row per cohort stay and hour with demographics, main variables and treatments."""
    dataset = (
        Dataset(spark, source)
        .for_cohort(criteria)
        .for_variables(*WIDE_VARIABLES.values())
    )
    episodes = dataset.treatment_episodes(["intime"])
    wide_table = stay_hours.build_wide_table(
        dataset.stays, dataset.stay_hours(), episodes, WIDE_VARIABLES, WIDE_TREATMENTS
    )
    return save_table(wide_table, output)


def first_day_summary(
    spark: SparkSession, source: str, criteria: Criteria = STUDY_CRITERIA
) -> DataFrame:
    """Summarise each variable over each cohort stay's first 24 hours."""
    return Dataset(spark, source).for_cohort(criteria).first_day()


def variable_missingness(
    spark: SparkSession, source: str, criteria: Criteria = STUDY_CRITERIA
) -> DataFrame:
    """Report how many of the cohort's stays and hours have a measurement of each variable."""
    dataset = Dataset(spark, source).for_cohort(criteria)
    return stay_hours.variable_missingness(
        dataset.stay_hours(), dataset.stays, dataset.variables()
    )


def variable_correlations(
    spark: SparkSession, source: str, criteria: Criteria = STUDY_CRITERIA
) -> DataFrame:
    """Correlate each pair of variables over the cohort's hours in which both were measured."""
    dataset = Dataset(spark, source).for_cohort(criteria)
    return correlation.compute_variable_correlations(dataset.stay_hours())


def rolling_vitals(spark: SparkSession, source: str) -> DataFrame:
    """Compute the trailing six-hour count, mean, min and max at each bedside measurement time."""
    small_stay_transform = partial(irregular.rolling_statistics, small_stays=True)
    return Dataset(spark, source).per_stay(
        irregular.rolling_statistics, if_gathered=small_stay_transform
    )


def time_weighted_means(spark: SparkSession, source: str) -> DataFrame:
    """Compute time-weighted means of bedside readings per stay, so that bursts do not dominate."""
    return Dataset(spark, source).per_stay(irregular.time_weighted_means, ["outtime"])


def labs_with_last_pressure(spark: SparkSession, source: str) -> DataFrame:
    """Give each lab draw the last mean arterial pressure of the four hours before it."""
    dataset = Dataset(spark, source)
    pressures = dataset.for_variables(vocabulary.MEAN_PRESSURE).chart_readings()
    return findings.join_labs_to_last_pressure(dataset.lab_events(), pressures)


def low_pressure_runs(spark: SparkSession, source: str) -> DataFrame:
    """Find periods of at least half an hour in which mean arterial pressure stayed below 65."""
    dataset = Dataset(spark, source).for_variables(vocabulary.MEAN_PRESSURE)
    return dataset.per_stay(
        lambda pressures: findings.find_low_runs(
            pressures, vocabulary.HYPOTENSION_THRESHOLD
        )
    )


def creatinine_rise(spark: SparkSession, source: str) -> DataFrame:
    """Detect the first sign of kidney injury per stay: a creatinine rise of 0.3 within 48 hours."""
    lab_results = (
        Dataset(spark, source).for_variables(vocabulary.CREATININE).lab_readings()
    )
    return findings.find_first_rise(lab_results.filter("NOT replaced"))


def daily_organ_scores(
    spark: SparkSession, source: str, criteria: Criteria = STUDY_CRITERIA
) -> DataFrame:
    """Compute organ failure scores for six organ systems per cohort stay and day."""
    dataset = Dataset(spark, source).for_cohort(criteria)
    oxygen_variables = (vocabulary.PAO2, vocabulary.FIO2)
    oxygen_readings = materialize(
        dataset.for_variables(*oxygen_variables).readings(["intime"]).distinct()
    )
    ratios = organ_scores.compute_oxygen_ratios(
        *(
            oxygen_readings[oxygen_readings.variable == name]
            for name in oxygen_variables
        )
    )
    readings = dataset.for_variables(*organ_scores.MEASURED_VARIABLES).readings(
        ["intime"]
    )
    return organ_scores.compute_daily_scores(
        dataset.stays, readings, ratios, dataset.time_on_treatment()
    )


def subject_timeline(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write each subject's admissions, stays, readings and treatments as one numbered sequence."""
    dataset = Dataset(spark, source)
    stays_with_parent_keys = dataset.stays.selectExpr(
        "*", "struct(subject_id, hadm_id) AS owner"
    )
    readings = (
        dataset.with_stays(stays_with_parent_keys)
        .readings(["owner"])
        .select("*", "owner.*")
    )
    courses = treatment_courses(dataset.treatment_episodes())
    events = timeline.build_subject_events(
        dataset.raw["admissions"], dataset.stays, readings, courses
    )
    return save_table(timeline.number_events(materialize(events)), output)
