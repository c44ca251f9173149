"""Rank the most common diagnosis groups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, row_number

from wardflow.preparation.codes import join_code_groups, filter_ranked_diagnoses

_ADMISSION_KEYS = ["subject_id", "hadm_id"]


def rank_diagnosis_groups(
    cohort: DataFrame, diagnoses: DataFrame, code_groups: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each care unit's `top_n` groups by stay count, with their share of its stays."""
    admissions = cohort.groupBy(*_ADMISSION_KEYS, "first_careunit").agg(
        expr("count(*) AS stays")
    )
    admission_groups = (
        join_code_groups(filter_ranked_diagnoses(diagnoses), code_groups)
        .filter("ccs_matched_id IS NOT NULL")
        .select(*_ADMISSION_KEYS, "ccs_matched_id")
        .distinct()
    )
    rank_window = Window.partitionBy("first_careunit").orderBy(
        desc("stay_count"), "ccs_matched_id"
    )
    top_groups = (
        admissions.join(admission_groups, _ADMISSION_KEYS)
        .groupBy("first_careunit", "ccs_matched_id")
        .agg(expr("sum(stays) AS stay_count"))
        .withColumn("group_rank", row_number().over(rank_window))
        .filter(col("group_rank") <= top_n)
    )
    unit_totals = cohort.groupBy(col("first_careunit").alias("unit")).count()
    return top_groups.join(unit_totals, expr("first_careunit <=> unit")).selectExpr(
        "first_careunit",
        "ccs_matched_id",
        "group_rank",
        "stay_count",
        "stay_count / count AS stay_share",
    )
