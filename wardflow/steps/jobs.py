"""Jobs that expose intermediate results of the larger pipelines."""

from pyspark.sql import DataFrame, SparkSession

from wardflow.cleaning import outliers, ranges
from wardflow.cohorts import selection
from wardflow.cohorts.selection import STUDY_CRITERIA, Criteria
from wardflow.plans.dataset import Dataset
from wardflow.preparation import codes, events, notes
from wardflow.preparation.admissions import admission_summary
from wardflow.schemas import CHART_ROWS
from wardflow.sources import views
from wardflow.sources.raw import RawTables


def valid_chart_rows(spark: SparkSession, source: str) -> DataFrame:
    """Return the raw readings that have a numeric value and are not flagged as errors."""
    return events.filter_valid_chart_rows(RawTables(spark, source)["chartevents"])


def valid_lab_rows(spark: SparkSession, source: str) -> DataFrame:
    """Return the raw lab results with a positive value."""
    return events.filter_valid_lab_rows(RawTables(spark, source)["labevents"])


def valid_notes(spark: SparkSession, source: str) -> DataFrame:
    """Return the raw notes whose error flag was never set."""
    return notes.filter_valid_notes(RawTables(spark, source)["noteevents"])


def normalize_units(spark: SparkSession, source: str) -> DataFrame:
    """Return each reading's raw value and unit alongside its normalized value and metric unit."""
    raw_readings = RawTables(spark, source)["chartevents"].selectExpr(
        "row_id",
        "itemid",
        "value AS typed_value",
        "valueuom AS typed_unit",
        "value",
        "valueuom",
    )
    return events.normalize_units(events.parse_values(raw_readings))


def items_with_range(spark: SparkSession, source: str) -> DataFrame:
    """Return the dictionary items that have a valid range and are therefore cleaned."""
    raw = RawTables(spark, source)
    return ranges.items_with_range(raw["d_items"], raw["variable_ranges"])


def ranges_with_item(spark: SparkSession, source: str) -> DataFrame:
    """Return the rows of the range table that match a dictionary item."""
    raw = RawTables(spark, source)
    return ranges.ranges_with_item(raw["variable_ranges"], raw["d_items"])


def clean_lab_events(spark: SparkSession, source: str) -> DataFrame:
    """Impute outlier lab values with their variable's standard value."""
    dataset = Dataset(spark, source)
    return outliers.impute_outliers(dataset.lab_events(), dataset.ranged_items)


def join_code_groups(spark: SparkSession, source: str) -> DataFrame:
    """Join each diagnosis to every CCS group that contains its code."""
    raw = RawTables(spark, source)
    joined_df = codes.join_code_groups(raw["diagnoses_icd"], raw["ccs_dx"])
    return joined_df.select(*raw["diagnoses_icd"].columns, "ccs_matched_id")


def stay_number(spark: SparkSession, source: str) -> DataFrame:
    """Number each subject's ICU stays by ICU admission time."""
    return selection.with_visit_number(RawTables(spark, source)["icustays"])


def restrict_to_cohort(
    spark: SparkSession, source: str, criteria: Criteria = STUDY_CRITERIA
) -> DataFrame:
    """Filter raw lab results to the admission-level cohort, whether or not drawn in an ICU."""
    raw = RawTables(spark, source)
    summary = admission_summary(raw["admissions"])
    cohort = selection.admission_cohort(summary, raw["patients"], criteria)
    return selection.restrict_to_cohort(raw["labevents"], cohort)


def first_rows(spark: SparkSession, source: str, count: int = 20) -> DataFrame:
    """Preview the first `count` readings in arrival order."""
    return views.first_rows(
        RawTables(spark, source)["chartevents"], count, CHART_ROWS.names
    )
