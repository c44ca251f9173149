"""Tests for the physical plan properties that jobs need to scale on a cluster."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, count, spark_partition_id

from tests.comparison import assert_matches_sql, assert_rows_equal, to_sorted_rows
from tests.frames import physical_plan, settings
from wardflow.catalog import all_jobs
from wardflow.definitions import get_reference_sql
from wardflow.operators.sizing import source_bytes
from wardflow.plans.dataset import Dataset
from wardflow.plans.jobs import prepare_stay_tables
from wardflow.series import hourly, irregular
from wardflow.sources.raw import RawTables
from wardflow.sources.tables import publish_table
from wardflow.treatments.courses import treatment_courses
from wardflow.vocabulary import DRUG_LISTS, VENTILATION

JOBS = all_jobs()
RAW_TABLE_PATTERN = "chartevents|labevents|noteevents|diagnoses_icd|_durations|d_items"


def find_table_scans(plan: str, table: str) -> list[str]:
    return [
        line for line in plan.splitlines() if "FileScan" in line and f"/{table}" in line
    ]


def get_downstream_shuffle_keys(plan: str, scan: str) -> list[str]:
    """Return the first partition key of each hash shuffle after a scan, in execution order."""
    depth, keys = len(scan), []
    for line in reversed(plan[: plan.rindex(scan) + len(scan)].splitlines()):
        if (indent := re.match(r"[ :+-]*", line).end()) < depth:
            depth = indent
            keys += re.findall(r"Exchange hashpartitioning\((\w+)", line)
    return keys


@pytest.fixture(scope="module")
def prepared(spark, awkward, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("prepared"))
    prepare_stay_tables(spark, awkward, output_dir)
    return output_dir


def test_hourly_vitals_scans_once_and_aggregates_before_shuffle(spark, awkward):
    plan = physical_plan(JOBS["hourly_vitals"](spark, awkward))
    (scan,) = find_table_scans(plan, "chartevents")
    assert "IsNotNull(valuenum)" in scan
    assert "storetime" not in scan and "row_id" not in scan
    downstream_plan = plan[: plan.index(scan)]
    assert re.findall(r"Exchange|partial_sum", downstream_plan) == [
        "Exchange",
        "partial_sum",
    ]


@pytest.mark.usefixtures("at_scale")
def test_hourly_vitals_reuses_join_partitioning(spark, awkward):
    plan = physical_plan(JOBS["hourly_vitals"](spark, awkward))
    (scan,) = find_table_scans(plan, "chartevents")
    assert get_downstream_shuffle_keys(plan, scan) == ["icustay_id"]
    assert "Exchange" not in plan[: plan.index("SortMergeJoin")]


@pytest.mark.usefixtures("either_size")
def test_item_filter_is_pushed_down_to_scan(spark, awkward):
    plan = physical_plan(JOBS["audit_threshold"](spark, awkward))
    assert {
        "EqualTo(itemid,227429)" in scan
        for scan in find_table_scans(plan, "chartevents")
    } == {True}


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("name", ["clean_chart_events", "hourly_vitals"])
def test_scans_readings_once_and_distributes_skewed_stay(spark, awkward, name):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result = JOBS[name](spark, awkward)
        (scan,) = find_table_scans(physical_plan(result), "chartevents")
        stay_partitions = to_sorted_rows(
            result.select("icustay_id", spark_partition_id())
        )
    partition_sizes = Counter(
        partition for stay, partition in stay_partitions if stay == 1000
    )
    assert "storetime" not in scan
    assert max(partition_sizes.values()) < partition_sizes.total() / 2


@pytest.mark.usefixtures("at_scale")
def test_rolling_vitals_shuffles_non_skewed_stays_once(spark, awkward):
    plan = physical_plan(JOBS["rolling_vitals"](spark, awkward))
    assert get_downstream_shuffle_keys(
        plan, find_table_scans(plan, "chartevents")[-1]
    ) == ["icustay_id"]


@pytest.mark.parametrize(
    "name", ["rolling_vitals", "time_weighted_means", "low_pressure_runs"]
)
def test_readings_are_shuffled_once_when_stays_fit_broadcast_threshold(
    spark, awkward, name
):
    stays_size_bytes = str(source_bytes(Dataset(spark, awkward).stays))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": stays_size_bytes}):
        result = JOBS[name](spark, awkward)
        plan = physical_plan(result)
        assert get_downstream_shuffle_keys(
            plan, find_table_scans(plan, "chartevents")[-1]
        ) == ["icustay_id"]
        assert_matches_sql(result, awkward, get_reference_sql(name))


@pytest.mark.usefixtures("at_scale")
def test_readings_by_ventilation_attaches_ventilation_in_stay_join(spark, awkward):
    plan = physical_plan(JOBS["readings_by_ventilation"](spark, awkward))
    (scan,) = find_table_scans(plan, "chartevents")
    assert get_downstream_shuffle_keys(plan, scan) == [
        "icustay_id",
        "variable",
        "variable",
    ]


@pytest.mark.parametrize(
    "name",
    ["hourly_vitals", "variable_readings", "approx_item_quantiles", "creatinine_rise"],
)
def test_text_values_are_parsed_once_per_scan(spark, awkward, name):
    plan = physical_plan(JOBS[name](spark, awkward))
    scans = find_table_scans(plan, "chartevents") + find_table_scans(plan, "labevents")
    assert plan.count("inf|infinity") == len(scans)


@pytest.mark.parametrize(
    "stage", ["treatment_episodes", "stay_notes", "diagnosis_codes"]
)
def test_cohort_stages_read_prepared_tables(spark, awkward, prepared, stage):
    prepared_df, raw_df = (
        getattr(Dataset(spark, s).for_cohort(), stage)() for s in (prepared, awkward)
    )
    if "treatment" in raw_df.columns:
        raw_df = raw_df.filter(col("treatment").isin(*DRUG_LISTS, VENTILATION))
    assert not re.search(RAW_TABLE_PATTERN, physical_plan(prepared_df))
    assert_rows_equal(prepared_df, to_sorted_rows(raw_df))


def test_job_falls_back_to_raw_tables_when_prepared_data_is_insufficient(
    spark, awkward, prepared
):
    from_prepared, from_raw = (
        JOBS["outlier_review_sample"](spark, s) for s in (prepared, awkward)
    )
    assert to_sorted_rows(from_prepared.select("row_id")) == to_sorted_rows(
        from_raw.select("row_id")
    )


@pytest.mark.usefixtures("at_scale")
def test_bucketed_readings_without_skew_are_not_shuffled(spark, samples):
    raw = RawTables(spark, str(samples / "sf0.01"))
    stay_sizes = raw["chartevents"].groupBy("icustay_id").count()
    non_skewed_df = raw["chartevents"].join(
        stay_sizes.filter("count < 2000"), "icustay_id", "left_semi"
    )
    spark.sql("CREATE DATABASE bucketed")
    publish_table(non_skewed_df, "bucketed.chartevents", stay_buckets=8)
    publish_table(raw["icustays"], "bucketed.icustays", stay_buckets=8)
    for name in ("d_items", "variable_ranges"):
        publish_table(raw[name], f"bucketed.{name}")
    plan = physical_plan(JOBS["hourly_vitals"](spark, "catalog:bucketed"))
    assert "SortMergeJoin" in plan
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["level2"]


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize(
    "operator", [hourly.hourly_values, irregular.rolling_statistics, treatment_courses]
)
def test_single_large_stay_is_distributed_across_all_partitions(spark, operator):
    single_stay_df = spark.range(50_000).selectExpr(
        *(
            f"1L AS {name}"
            for name in ("subject_id", "hadm_id", "icustay_id", "itemid")
        ),
        *(f"'x' AS {name}" for name in ("valueuom", "variable", "treatment")),
        *(
            f"timestamp_seconds(id * 16) AS {name}"
            for name in ("charttime", "starttime")
        ),
        "timestamp_seconds(id * 16 + 8) AS endtime",
        "double(id % 100) AS value",
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result = operator(single_stay_df)
        partition_counts = result.groupBy(spark_partition_id()).agg(
            count(result.columns[-1])
        )
        sizes = [size for _, size in to_sorted_rows(partition_counts)]
    assert len(sizes) == 8
    assert max(sizes) < sum(sizes) / 4
