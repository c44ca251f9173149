"""Remove all records of withdrawn subjects from stored tables."""

from pyspark.sql import DataFrame

from wardflow.operators.joins import lookup_join
from wardflow.sources.workspace import materialize


def resolve_withdrawn_ids(
    subjects: DataFrame, admissions: DataFrame, stays: DataFrame
) -> list[DataFrame]:
    """Return the subject, admission and stay IDs of `subjects` as single-column DataFrames."""
    subject_ids = materialize(subjects.select("subject_id").dropna().distinct())
    related_ids = (
        lookup_join(
            df.select("subject_id", key), subject_ids, ["subject_id"], "left_semi"
        ).select(key)
        for df, key in ((admissions, "hadm_id"), (stays, "icustay_id"))
    )
    return [subject_ids, *map(materialize, related_ids)]


def without_ids(rows: DataFrame, withdrawn: list[DataFrame]) -> DataFrame:
    """Drop rows that match any withdrawn ID. Null IDs never match."""
    remaining = rows
    for ids in withdrawn:
        if set(ids.columns) <= set(rows.columns):
            remaining = lookup_join(remaining, ids, ids.columns, "left_anti")
    return remaining.select(*rows.columns)
