"""Ordered lists of diagnosis codes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    collect_list,
    flatten,
    sort_array,
    struct,
    transform,
)

from wardflow.operators.joins import dimension_join
from wardflow.preparation.stays import join_admission_stays
from wardflow.schemas import DIAGNOSIS_LISTS


def filter_ranked_diagnoses(diagnoses: DataFrame) -> DataFrame:
    """Keep diagnoses with a priority (`seq_num`). The rest are excluded from every job."""
    return diagnoses.filter("seq_num IS NOT NULL")


def select_admission_codes(diagnoses: DataFrame) -> DataFrame:
    """Select `hadm_id` and `icd9_code` from ranked diagnoses with a code, keeping duplicates."""
    return (
        filter_ranked_diagnoses(diagnoses)
        .filter("icd9_code IS NOT NULL")
        .select("hadm_id", "icd9_code")
    )


def join_code_groups(diagnoses: DataFrame, code_groups: DataFrame) -> DataFrame:
    """Left join `ccs_matched_id`, giving one row per match, or one with null if unmatched."""
    return dimension_join(diagnoses, code_groups, ["icd9_code"], "left")


def aggregate_ordered_codes(diagnoses: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each key's codes into `icd9_codes`, sorted by priority and then code, nulls first.

    Duplicates are preserved, but are shuffled as counts and only expanded at the end.
    """
    code_counts = (
        filter_ranked_diagnoses(diagnoses)
        .groupBy(*keys, "seq_num", "icd9_code")
        .count()
    )
    entries = sort_array(collect_list(struct("seq_num", "icd9_code", "count")))
    expanded_codes = transform(
        entries,
        lambda entry: array_repeat(entry["icd9_code"], entry["count"].cast("int")),
    )
    return code_counts.groupBy(*keys).agg(flatten(expanded_codes).alias("icd9_codes"))


def diagnosis_codes(
    diagnoses: DataFrame, stays: DataFrame, code_groups: DataFrame | None = None
) -> DataFrame:
    """Return the ordered codes of each stay's admission, omitting stays without diagnoses.

    If `code_groups` is given, a code appears once per matching row in that table. Each list is
    built once per admission and then joined to the admission's stays.
    """
    if code_groups is not None:
        diagnoses = join_code_groups(diagnoses, code_groups)
    code_lists = aggregate_ordered_codes(diagnoses, ["subject_id", "hadm_id"])
    return join_admission_stays(code_lists, stays).select(*DIAGNOSIS_LISTS.names)
