"""Tests for extracts from prepared tables, pseudonymized releases and subject withdrawals.

All secrets are dummy test values.
"""

import hmac
import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_matches_sql, assert_rows_equal, to_sorted_rows
from tests.deliveries import write_delivery, write_table
from tests.frames import create_df
from tests.stops import Stopped
from wardflow import schemas
from wardflow.definitions import get_reference_sql
from wardflow.functions.times import DAY, to_micros, micros_between
from wardflow.plans.dataset import Dataset, Source
from wardflow.plans.jobs import prepare_stay_tables
from wardflow.sources import outputs
from wardflow.sources.binding import SchemaError
from wardflow.sources.tables import read_table, save_table
from wardflow.studies import jobs, release
from wardflow.treatments.jobs import vasopressor_starts_csv
from wardflow.vocabulary import DRUG_LISTS


@pytest.fixture(scope="module")
def awkward(awkward_tables, tmp_path_factory) -> str:
    """Write the edge-case dataset, excluding drugs that have no prepared table."""
    known_drug_rows = [
        row for row in awkward_tables["drug_durations"] if row["drug"] in DRUG_LISTS
    ]
    tables = awkward_tables | {"drug_durations": known_drug_rows}
    return write_delivery(tmp_path_factory.mktemp("listed"), **tables)


@pytest.fixture(scope="module")
def stored(spark, awkward, tmp_path_factory) -> Path:
    """Create a run directory with the prepared tables, static variables and one CSV output."""
    output_dir = tmp_path_factory.mktemp("stored")
    prepare_stay_tables(spark, awkward, str(output_dir))
    save_table(
        Dataset(spark, awkward).static_variables(), str(output_dir / "static_variables")
    )
    vasopressor_starts_csv(spark, awkward, str(output_dir / "starts"))
    return output_dir


def test_extract_validates_inputs_before_writing(spark, awkward, stored, tmp_path):
    ranges_path = f"{awkward}/variable_ranges.parquet"
    output_dir = str(tmp_path / "out")
    for source, error in (
        (Source(str(tmp_path), str(stored / "static_variables")), FileNotFoundError),
        (Source(str(stored), str(stored / "admission_summary")), SchemaError),
        (Source(str(stored)), ValueError),
    ):
        with pytest.raises(error):
            jobs.extract_from_prepared(spark, source, ranges_path, output_dir)
    assert not any(tmp_path.iterdir())


@pytest.mark.parametrize("secret", ["made up", "é" * 40])
def test_pseudonyms_use_hmac_without_exposing_key_in_query_plan(spark, secret):
    def compute_hmac(message: str) -> str:
        return hmac.new(secret.encode(), message.encode(), "sha256").hexdigest()

    cohort = spark.range(7, 8).selectExpr("id AS subject_id", "id AS icustay_id")
    links = release.build_link_table(cohort, secret)
    shift_days = int(compute_hmac("shift:7")[:15], 16) % 3650 + 1
    assert_rows_equal(
        links,
        [
            (
                7,
                7,
                compute_hmac("stay:7")[:32],
                compute_hmac("subject:7")[:32],
                shift_days,
            )
        ],
    )
    assert "3636" * 4 not in links._jdf.queryExecution().toString()


def test_release_masks_ids_and_timestamps_but_preserves_links_and_intervals(
    spark, awkward, tmp_path
):
    output_dir = str(tmp_path / "release")
    links_dir = str(tmp_path / "links")
    with pytest.raises(ValueError, match="inside the release"):
        jobs.release_cohort(
            spark, awkward, output_dir, f"{output_dir}/links", "made up"
        )
    report = jobs.release_cohort(spark, awkward, output_dir, links_dir, "made up")
    secret_derived_cols = ("stay_code", "subject_code", "shift_days", "intime")
    assert_matches_sql(
        report.drop(*secret_derived_cols), awkward, get_reference_sql("released_stays")
    )

    original_df = Dataset(spark, awkward).stays.selectExpr(
        "icustay_id", "intime AS real"
    )
    shift_matches = micros_between("real", "intime") / to_micros(DAY) == col(
        "shift_days"
    )
    assert_rows_equal(
        report.join(original_df, "icustay_id").select(shift_matches).distinct(),
        [(True,)],
    )
    for name in ("stays", "readings", "courses"):
        columns = read_table(spark, f"{output_dir}/{name}").columns
        assert not {*schemas.STAY_KEYS, "shift_days"} & set(columns)


def test_resumed_withdrawal_removes_only_withdrawn_subjects(
    spark, monkeypatch, awkward_tables, stored, tmp_path
):
    withdrawn_ids = {row["subject_id"] for row in awkward_tables["icustays"][::3]}
    withdrawn_keys = {("subject_id", subject) for subject in withdrawn_ids} | {
        (key, row[key])
        for table, key in (("admissions", "hadm_id"), ("icustays", "icustay_id"))
        for row in awkward_tables[table]
        if row["subject_id"] in withdrawn_ids
    }
    subjects_path = tmp_path / "listed.parquet"
    output_dir = str(tmp_path / "out")
    write_table(
        subjects_path,
        "patients",
        [{"subject_id": s} for s in [*withdrawn_ids, *withdrawn_ids, None, -1]],
    )

    def save_or_crash(df, path):
        if path.endswith("/lab_events"):
            raise Stopped
        return save_table(df, path)

    with monkeypatch.context() as patched, pytest.raises(Stopped):
        patched.setattr(outputs, "save_table", save_or_crash)
        jobs.withdraw_subjects(spark, str(stored), output_dir, str(subjects_path))
    report = jobs.withdraw_subjects(spark, str(stored), output_dir, str(subjects_path))
    counts = {name: row_counts for name, *row_counts in to_sorted_rows(report)}
    assert len(counts) == 18 and counts["chart_events"][1] > 0
    for name in (
        "chart_events",
        "lab_events",
        "admission_summary",
        "item_dictionary",
        "starts",
    ):
        read_args = (schemas.HOURLY_STARTS, "csv") if name == "starts" else ()
        original_df = read_table(spark, str(stored / name), *read_args)
        rows = to_sorted_rows(original_df)
        expected = [
            row
            for row in rows
            if withdrawn_keys.isdisjoint(zip(original_df.columns, row, strict=True))
        ]
        assert_rows_equal(
            read_table(spark, f"{output_dir}/{name}", *read_args), expected
        )
        assert counts[name] == [len(rows), len(rows) - len(expected), len(expected)]

    save_table(create_df(spark, "subject_id long", [(1,)]), str(tmp_path / "others"))
    with pytest.raises(ValueError, match="other settings"):
        jobs.withdraw_subjects(spark, str(stored), output_dir, str(tmp_path / "others"))
