"""Compute static variables per stay and use them to select cohorts."""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    lit,
    struct,
)

from wardflow.functions.times import calendar_day, completed_years, hours_between
from wardflow.operators.joins import lookup_join
from wardflow.operators.ordered import with_dense_rank
from wardflow.schemas import STAY_KEYS

# Subjects over 89 are recorded as about 300 years old for de-identification.
AGE_CAP = 90.0


@dataclass(frozen=True)
class Criteria:
    """Cohort inclusion criteria. All bounds are inclusive, and hours are whole elapsed hours."""

    min_age: float = 15
    visit: int = 1
    min_hours: int = 12
    max_hours: int = 240

    def tests(self, visit_column: str = "visit") -> dict[str, Column]:
        """Return the filter predicates by name, in reporting order. Null values never pass."""
        return {
            "first_stay": col(visit_column) == self.visit,
            "adult": col("age") >= self.min_age,
            "long_enough": col("icudur") >= self.min_hours,
            "short_enough": col("icudur") <= self.max_hours,
        }


STUDY_CRITERIA = Criteria()


def with_visit_number(stays: DataFrame) -> DataFrame:
    """Add `visit`, the dense rank of the ICU admission time per subject, starting at 1."""
    return with_dense_rank(stays, ["subject_id"], "intime", "visit")


def static_variables(
    patients: DataFrame, admissions: DataFrame, stays: DataFrame
) -> DataFrame:
    """Return demographics, age, ICU hours and visit number per stay with a patient and admission."""
    age = completed_years("dob", calendar_day("intime")).cast("double")
    with_patient = lookup_join(with_visit_number(stays), patients, ["subject_id"])
    return (
        lookup_join(with_patient, admissions.drop("subject_id"), ["hadm_id"])
        .withColumn("age", age)
        .select(
            *STAY_KEYS,
            "dob",
            "gender",
            "admittime",
            "dischtime",
            "intime",
            "outtime",
            "admission_type",
            "insurance",
            "first_careunit",
            "ethnicity",
            "age",
            expr(f"if(age > {AGE_CAP}, {AGE_CAP}, age) AS age_adjusted"),
            hours_between("intime", "outtime").alias("icudur"),
            "visit",
        )
    )


def filter_cohort(
    static_df: DataFrame, criteria: Criteria = STUDY_CRITERIA
) -> DataFrame:
    """Return the stays that meet all criteria.

    Visits are numbered before filtering, so a later stay never replaces an excluded first stay.
    """
    return static_df.filter(reduce(and_, criteria.tests().values()))


def admission_cohort(
    summary: DataFrame, patients: DataFrame, criteria: Criteria = STUDY_CRITERIA
) -> DataFrame:
    """Return the `admission_summary` rows that meet the criteria, with age at admission."""
    with_age = lookup_join(summary, patients, ["subject_id"]).select(
        *summary.columns,
        completed_years("dob", "admittime").cast("double").alias("age"),
    )
    return with_age.filter(reduce(and_, criteria.tests("visit_id").values()))


def restrict_to_cohort(
    rows: DataFrame, cohort: DataFrame, on: str = "hadm_id"
) -> DataFrame:
    """Keep rows whose join key (the admission ID by default) appears in the cohort."""
    return lookup_join(rows, cohort.select(on), [on], "left_semi").select(*rows.columns)


def cohort_attrition(
    static_df: DataFrame, criteria: Criteria = STUDY_CRITERIA
) -> DataFrame:
    """Count the stays and subjects remaining after each successive criterion, in a single pass."""
    cumulative_filters = {"all_stays": lit(True)}
    for name, predicate in criteria.tests().items():
        cumulative_filters[name] = list(cumulative_filters.values())[-1] & predicate
    step_names = list(cumulative_filters)
    per_subject = static_df.groupBy("subject_id").agg(
        *(
            count_if(condition).alias(name)
            for name, condition in cumulative_filters.items()
        )
    )
    stay_counts = [coalesce(F.sum(name), lit(0)) for name in step_names]
    steps = [
        struct(
            lit(index + 1).alias("step_no"),
            lit(name).alias("step_name"),
            stay_counts[index].alias("stay_count"),
            count_if(col(name) > 0).alias("subject_count"),
            (stay_counts[max(index - 1, 0)] - stay_counts[index]).alias(
                "stays_removed"
            ),
        )
        for index, name in enumerate(step_names)
    ]
    return per_subject.agg(array(*steps).alias("steps")).select(inline("steps"))
