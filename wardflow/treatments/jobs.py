"""Jobs for drug infusions and mechanical ventilation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardflow import schemas
from wardflow.cohorts.selection import STUDY_CRITERIA, Criteria
from wardflow.plans.dataset import Dataset
from wardflow.preparation.episodes import filter_by_drug, filter_by_treatment
from wardflow.sources.delimited import read_csv, write_csv
from wardflow.sources.workspace import materialize, new_folder_path
from wardflow.treatments import courses, onset, response, starts, transitions
from wardflow.vocabulary import ANY_VASOPRESSOR, MEAN_PRESSURE, VENTILATION


def hourly_drug_starts(
    spark: SparkSession, source: str, drug: str | None = None
) -> DataFrame:
    """Count infusion starts per stay and clock hour, for one drug list or for all."""
    episodes = Dataset(spark, source).drug_episodes()
    return starts.hourly_starts(
        episodes if drug is None else filter_by_drug(episodes, drug), ["drug"]
    )


def hourly_ventilation_starts(spark: SparkSession, source: str) -> DataFrame:
    """Count ventilation starts per stay and clock hour."""
    return starts.hourly_starts(Dataset(spark, source).ventilation_episodes())


def hourly_interventions(
    spark: SparkSession, source: str, treatment: str | None = None
) -> DataFrame:
    """Count starts per stay and clock hour, for one of the ten treatments or for all."""
    episodes = Dataset(spark, source).treatment_episodes()
    filtered = (
        episodes if treatment is None else filter_by_treatment(episodes, treatment)
    )
    return starts.hourly_starts(filtered, ["treatment"])


def vasopressor_starts_csv(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export hourly vasopressor starts to a new folder of CSV files, and read them back."""
    output = output or new_folder_path(spark, "vasopressor-starts")
    write_csv(hourly_drug_starts(spark, source, ANY_VASOPRESSOR).drop("drug"), output)
    return read_csv(spark, output, schemas.HOURLY_STARTS, line_breaks=False)


def treatment_courses(spark: SparkSession, source: str) -> DataFrame:
    """Merge overlapping or adjacent episodes into continuous courses, for all ten treatments."""
    return courses.treatment_courses(Dataset(spark, source).treatment_episodes())


def hours_on_treatment(spark: SparkSession, source: str) -> DataFrame:
    """Report the minutes on each treatment in every clock hour."""
    return courses.compute_hourly_treatment_minutes(treatment_courses(spark, source))


def ventilation_restarts(spark: SparkSession, source: str) -> DataFrame:
    """Flag ventilation courses that are followed by a restart within 48 hours."""
    episodes = filter_by_treatment(
        Dataset(spark, source).time_on_treatment(), VENTILATION
    )
    return transitions.flag_course_restarts(courses.treatment_courses(episodes)).drop(
        "treatment"
    )


def treatment_transitions(
    spark: SparkSession, source: str, criteria: Criteria = STUDY_CRITERIA
) -> DataFrame:
    """Label each cohort hour with its upcoming ventilation and vasopressor state transitions."""
    dataset = Dataset(spark, source).for_cohort(criteria)
    episodes = dataset.time_on_treatment()
    return transitions.label_hourly_transitions(
        dataset.stays, episodes, [VENTILATION, ANY_VASOPRESSOR]
    )


def concurrent_drugs(spark: SparkSession, source: str) -> DataFrame:
    """Find the combinations of concurrent drugs in each stay and their total durations."""
    episodes = Dataset(spark, source).drug_episodes()
    return courses.find_concurrent_drugs(
        episodes.filter(col("drug") != ANY_VASOPRESSOR)
    )


def drug_start_response(spark: SparkSession, source: str) -> DataFrame:
    """Compare mean arterial pressure in the two hours before and after each drug start."""
    dataset = Dataset(spark, source).for_variables(MEAN_PRESSURE)
    return response.compute_start_response(
        dataset.drug_episodes(), dataset.chart_readings()
    )


def readings_by_ventilation(
    spark: SparkSession, source: str, few_courses: int = 32
) -> DataFrame:
    """Compare each variable on and off mechanical ventilation.

    For stays with at most `few_courses` courses, comparing each reading with every course is
    cheaper than sorting. Stays with more use a sort-based as-of join, with the same result.
    """
    dataset = Dataset(spark, source)
    ventilation_courses = response.build_ventilation_courses(
        dataset.ventilation_episodes()
    )
    phases = materialize(
        response.build_ventilation_phases(
            dataset.stays, ventilation_courses, few_courses
        )
    )
    sums = response.aggregate_by_phase(
        dataset.with_stays(phases).readings(response.PHASE_COLUMNS)
    )
    if not phases.filter("undecided").isEmpty():
        sums = response.resolve_undecided_phases(sums, ventilation_courses)
    return response.readings_by_ventilation(sums)


def ventilation_onset_curve(
    spark: SparkSession, source: str, criteria: Criteria = STUDY_CRITERIA
) -> DataFrame:
    """Estimate the proportion of cohort stays not yet ventilated, by care unit and hour."""
    dataset = Dataset(spark, source)
    return onset.estimate_onset_curve(
        dataset.cohort(criteria), dataset.ventilation_episodes()
    )
