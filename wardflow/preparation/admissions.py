"""Hospital admissions with their length of stay and visit number."""

from pyspark.sql import DataFrame

from wardflow.functions.times import calendar_day, hours_between
from wardflow.operators.ordered import with_dense_rank


def with_admission_number(admissions: DataFrame) -> DataFrame:
    """Add `visit_id`, the 1-based dense rank of the admission time per subject."""
    return with_dense_rank(admissions, ["subject_id"], "admittime", "visit_id")


def admission_summary(admissions: DataFrame) -> DataFrame:
    """Return each admission's date, visit number and `icudur` (here, whole hours in hospital)."""
    return with_admission_number(admissions).select(
        "row_id",
        "subject_id",
        "hadm_id",
        "ethnicity",
        "diagnosis",
        calendar_day("admittime").alias("admittime"),
        hours_between("admittime", "dischtime").alias("icudur"),
        "visit_id",
    )
