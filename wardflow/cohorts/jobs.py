"""Jobs that select and describe cohorts and track patient flow through the care units."""

from pyspark.sql import DataFrame, SparkSession

from wardflow.cohorts import description, flow, selection
from wardflow.cohorts.selection import STUDY_CRITERIA, Criteria
from wardflow.plans.dataset import Dataset
from wardflow.sources.raw import RawTables
from wardflow.sources.tables import save_table
from wardflow.treatments.courses import treatment_courses


def static_variables(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the demographics, age, ICU hours and visit number of each stay."""
    return save_table(Dataset(spark, source).static_variables(), output)


def cohort(
    spark: SparkSession, source: str, criteria: Criteria = STUDY_CRITERIA
) -> DataFrame:
    """Select the study cohort; by default, first stays of 12 to 240 hours at age 15 or older."""
    return Dataset(spark, source).cohort(criteria)


def admission_cohort(
    spark: SparkSession, source: str, criteria: Criteria = STUDY_CRITERIA
) -> DataFrame:
    """Select a cohort of hospital admissions by the same criteria; no ICU stay is required."""
    dataset = Dataset(spark, source)
    return selection.admission_cohort(
        dataset.admission_summary(), dataset.raw["patients"], criteria
    )


def cohort_attrition(
    spark: SparkSession, source: str, criteria: Criteria = STUDY_CRITERIA
) -> DataFrame:
    """Show how many stays and subjects each cohort criterion removes."""
    return selection.cohort_attrition(
        Dataset(spark, source).static_variables(), criteria
    )


def cohort_characteristics(
    spark: SparkSession, source: str, criteria: Criteria = STUDY_CRITERIA
) -> DataFrame:
    """Describe the cohort overall and by gender, ethnicity, insurance, admission type and unit."""
    return description.cohort_characteristics(Dataset(spark, source).cohort(criteria))


def stay_records(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    criteria: Criteria = STUDY_CRITERIA,
) -> DataFrame:
    """Write one nested record per cohort stay, with its diagnoses, treatment courses and notes."""
    dataset = Dataset(spark, source).for_cohort(criteria)
    courses = treatment_courses(dataset.treatment_episodes())
    records = description.stay_records(
        dataset.stays, dataset.diagnosis_codes(), courses, dataset.stay_notes()
    )
    return save_table(records, output)


def icu_readmissions(spark: SparkSession, source: str) -> DataFrame:
    """Link each completed stay to the subject's next one and flag readmissions within 30 days."""
    return flow.icu_readmissions(RawTables(spark, source)["icustays"])


def care_unit_occupancy(spark: SparkSession, source: str) -> DataFrame:
    """Count occupied beds and ventilators in use per care unit at the start of each hour."""
    raw = RawTables(spark, source)
    return flow.care_unit_occupancy(raw["icustays"], raw["ventilation_durations"])
