"""Jobs that build study extracts, release pseudonymized data and withdraw subjects."""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardflow import schemas
from wardflow.cleaning.ranges import item_ranges
from wardflow.cohorts.selection import STUDY_CRITERIA, Criteria
from wardflow.operators.concurrency import run_concurrently
from wardflow.plans.dataset import Dataset, Source
from wardflow.sources.files import Location
from wardflow.sources.outputs import (
    OutputFolder,
    list_completed_outputs,
    count_table_rows,
)
from wardflow.sources.tables import read_table, save_table
from wardflow.sources.workspace import scratch
from wardflow.studies import extract, release, withdrawal
from wardflow.treatments.courses import treatment_courses

_WITHDRAWAL_REPORT = "withdrawal_report"


def extract_from_prepared(
    spark: SparkSession,
    source: Source,
    ranges: str,
    output: str | None = None,
    criteria: Criteria = STUDY_CRITERIA,
) -> DataFrame:
    """Write a study's cohort, records, hourly values and treatment starts from prepared tables.

    `source` is the folder of prepared tables and must specify a `static_table`. `ranges` is a
    Parquet or `.csv` table of valid ranges. No raw data is read. Only the stay records are
    filtered to the cohort.
    """
    dataset = Dataset(spark, source)
    if not dataset.options.static_table:
        raise ValueError("an extract from prepared tables needs a static table")
    prepared = extract.read_prepared_tables(spark, source.location)
    cohort = dataset.cohort(criteria)
    file_format = "csv" if ranges.endswith(".csv") else "parquet"
    ranges_df = read_table(spark, ranges, schemas.RANGES, file_format)
    ranged_items = item_ranges(
        prepared["item_dictionary"], ranges_df, source.one_item_per_label
    )
    inputs = {"prepared": source.location, "ranges": ranges}
    folder = OutputFolder(spark, output, dataset.settings() | inputs | asdict(criteria))
    return extract.write_extract(
        folder, prepared, cohort, ranged_items, source.keep_unitless
    )


def release_cohort(
    spark: SparkSession,
    source: str,
    output: str,
    links: str,
    secret: str,
    criteria: Criteria = STUDY_CRITERIA,
) -> DataFrame:
    """Release the cohort's stays, readings and courses with pseudonymized IDs and shifted dates.

    The three tables are written to `output`. The private link table that maps back to the real
    IDs is written to `links`, which must be outside `output`. The `secret` is never persisted.
    """
    release_path, links_path = (
        Location(spark, path).full_path() + "/" for path in (output, links)
    )
    if links_path.startswith(release_path):
        raise ValueError("the link table must not lie inside the release")
    dataset = Dataset(spark, source).for_cohort(criteria)
    links_df = save_table(release.build_link_table(dataset.stays, str(secret)), links)
    stays = dataset.stays.select(
        "icustay_id", "gender", "age_adjusted", "intime", "outtime"
    )
    tables = {
        # Sort by pseudonym so that row order does not leak the order of the real IDs.
        "stays": release.pseudonymize(
            stays, links_df, "subject_code", "stay_code"
        ).orderBy("stay_code"),
        "readings": release.pseudonymize(dataset.readings(), links_df, "stay_code"),
        "courses": release.pseudonymize(
            treatment_courses(dataset.treatment_episodes()), links_df, "stay_code"
        ),
    }
    saved_dfs = run_concurrently(
        spark, lambda name: save_table(tables[name], release_path + name), tables
    )
    return release.build_release_report(links_df, *saved_dfs)


def withdraw_subjects(
    spark: SparkSession, source: str, output: str, subjects: str
) -> DataFrame:
    """Copy every table of a run without the given subjects and report the removed row counts.

    `source` is the run's folder and `subjects` is a Parquet table of `subject_id`. The new folder
    supersedes the old one, which its owner must then delete: this job never deletes data it did
    not create. To resume after an interruption, rerun it with the same `output`.
    """
    dataset = Dataset(spark, source)
    subjects_df = read_table(
        spark, subjects, schemas.build_schema(subject_id=schemas.LONG)
    )
    formats = list_completed_outputs(spark, str(source))
    formats.pop(_WITHDRAWAL_REPORT, None)
    if not dataset.raw.run or not formats:
        raise FileNotFoundError(f"{source} holds no outputs of a run")
    with scratch():
        ids = withdrawal.resolve_withdrawn_ids(
            subjects_df, dataset.raw["admissions"], dataset.raw["icustays"]
        )
        digest = ids[0].selectExpr("bit_xor(xxhash64(subject_id))").first()[0]
        folder = OutputFolder(
            spark, output, dataset.raw.run | {"withdrawal": [str(source), digest]}
        )

        def write_filtered_copy(name: str) -> tuple[DataFrame, DataFrame]:
            schema = schemas.HOURLY_STARTS if formats[name] == "csv" else None
            df = read_table(spark, f"{source}/{name}", schema, formats[name])
            plan = partial(withdrawal.without_ids, df, ids)
            return df, (
                folder.csv(name, plan, schema) if schema else folder.table(name, plan)
            )

        counts_before, counts_after = (
            count_table_rows(dict(zip(formats, tables, strict=True)), "table_name")
            for tables in zip(
                *run_concurrently(spark, write_filtered_copy, formats), strict=True
            )
        )
        counts = counts_before.toDF("table_name", "rows_before").join(
            counts_after, "table_name"
        )
        metric_exprs = (
            "rows_before - row_count AS rows_removed",
            "row_count AS rows_after",
        )
        report = counts.selectExpr("table_name", "rows_before", *metric_exprs)
        return folder.table(_WITHDRAWAL_REPORT, lambda: report)
