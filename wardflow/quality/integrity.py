"""Raw data checks for referential integrity, invalid time ranges and duplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from wardflow.operators.joins import dimension_join
from wardflow.operators.ordered import (
    MULTI_YEAR_BLOCK_WIDTH,
    Total,
    with_running_totals,
)
from wardflow.operators.unions import concatenate
from wardflow.sources.raw import RawTables


def audit_integrity(raw: RawTables) -> DataFrame:
    """Return one row per check, with its checked and failed row counts.

    Large tables are pre-aggregated by key, so a hot key reaches the join as a single row.
    """
    admissions = raw["admissions"]
    stays = raw["icustays"]
    chartevents = raw["chartevents"]
    return concatenate(
        _count_failures(admissions, "1", admission_reversed="dischtime < admittime"),
        _check_stays(stays, admissions),
        _check_chart_events(chartevents, stays, raw["d_items"]),
        _check_duplicate_row_ids(chartevents),
        _check_foreign_key(
            "lab_without_admission", raw["labevents"], admissions, "hadm_id"
        ),
        _check_foreign_key(
            "code_without_group", raw["diagnoses_icd"], raw["ccs_dx"], "icd9_code"
        ),
    )


def find_overlapping_stays(stays: DataFrame) -> DataFrame:
    """Return the IDs of stays that overlap another stay of the same subject.

    Two stays overlap if each starts before the other ends. Each stay is compared with a single
    candidate (`rival`): the latest-ending of the subject's stays that start before it ends. Both
    are flagged if they overlap. A stay that is its own candidate is also the candidate of every
    stay that overlaps it, so none is missed.
    """
    latest_ending_stay = Total.max(expr("if(asks, NULL, struct(outtime, icustay_id))"))
    boundaries = stays.filter("outtime IS NOT NULL").selectExpr(
        "subject_id",
        "icustay_id",
        "intime",
        "outtime",
        "stack(2, unix_micros(intime), false, unix_micros(outtime) - 1, true) AS (at, asks)",
    )
    return (
        with_running_totals(
            boundaries,
            ["subject_id"],
            col("at"),
            MULTI_YEAR_BLOCK_WIDTH,
            {"rival": latest_ending_stay},
        )
        .filter("asks AND rival.icustay_id <> icustay_id AND rival.outtime > intime")
        .selectExpr("explode(array(icustay_id, rival.icustay_id)) AS icustay_id")
        .distinct()
    )


def _check_stays(stays: DataFrame, admissions: DataFrame) -> DataFrame:
    admission_keys = admissions.selectExpr("subject_id", "hadm_id", "true AS admitted")
    overlapping = find_overlapping_stays(stays).withColumn("overlapping", lit(True))
    with_admission = stays.join(admission_keys, ["subject_id", "hadm_id"], "left")
    return _count_failures(
        with_admission.join(overlapping, "icustay_id", "left"),
        "1",
        stay_without_admission="admitted IS NULL",
        stay_open="outtime IS NULL",
        stay_reversed="outtime < intime",
        stay_overlap="overlapping",
    )


def _check_chart_events(
    chartevents: DataFrame, stays: DataFrame, items: DataFrame
) -> DataFrame:
    item_keys = items.selectExpr("itemid", "true AS listed")
    joined = dimension_join(chartevents, item_keys, ["itemid"], "left")
    event_counts = joined.groupBy("icustay_id", "subject_id", "listed").count()
    return _count_failures(
        event_counts.join(
            stays.selectExpr("icustay_id", "subject_id AS owner"), "icustay_id", "left"
        ),
        "count",
        chart_without_stay="owner IS NULL",
        chart_wrong_subject="owner <> subject_id",
        chart_unknown_item="listed IS NULL",
    )


def _check_duplicate_row_ids(chartevents: DataFrame) -> DataFrame:
    return chartevents.selectExpr(
        "'chart_redelivered' AS check_name",
        "count(*) AS checked_rows",
        "count(*) - count(DISTINCT row_id) AS failed_rows",
    )


def _check_foreign_key(
    check_name: str, child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    parent_keys = parent_df.selectExpr(key, "true AS known").distinct()
    key_counts = child_df.groupBy(key).count()
    return _count_failures(
        key_counts.join(parent_keys, key, "left"),
        "count",
        **{check_name: "known IS NULL"},
    )


def _count_failures(df: DataFrame, weight: str, **failure_conditions: str) -> DataFrame:
    """Run multiple checks in a single pass, counting each row as `weight` source rows."""
    totals = df.selectExpr(
        f"coalesce(sum({weight}), 0) AS checked_rows",
        *(
            f"coalesce(sum({weight}) FILTER (WHERE {condition}), 0) AS {name}"
            for name, condition in failure_conditions.items()
        ),
    )
    unpivoted = totals.unpivot("checked_rows", None, "check_name", "failed_rows")
    return unpivoted.select("check_name", "checked_rows", "failed_rows")
