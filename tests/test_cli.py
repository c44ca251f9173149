"""Test the command-line interface."""

import pytest

from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.deliveries import write_table
from wardflow.catalog import all_jobs
from wardflow.cli import main
from wardflow.definitions import get_reference_sql
from wardflow.plans.dataset import Dataset
from wardflow.sources.tables import read_table
from wardflow.streaming.events import LabEvents

pytestmark = pytest.mark.usefixtures("spark")


def test_list_prints_all_jobs(capsys):
    main(["list"])
    assert set(all_jobs()) < set(capsys.readouterr().out.split())


def test_extract_applies_cohort_criteria_and_writes_queryable_tables(
    awkward, tmp_path, capsys
):
    main(["extract", awkward, str(tmp_path), "--visit", "2", "--min-age", "0"])
    assert "hourly_vitals" in capsys.readouterr().out
    query = "SELECT concat('visits ', min(visit), ' to ', max(visit)) FROM chosen"
    main(["sql", query, "--view", f"chosen={tmp_path}/cohort"])
    assert "visits 2 to 2" in capsys.readouterr().out


def test_run_passes_parameters_and_writes_requested_format(spark, awkward, tmp_path):
    output = str(tmp_path / "out")
    arguments = ["--set", "itemids=[1, 12]", "--output", output, "--format", "csv"]
    main(["run", "events_for_items", awkward, *arguments])
    assert_rows_equal(
        read_table(spark, output, kind="csv").select("itemid").distinct(),
        [("1",), ("12",)],
    )


def test_run_lets_job_write_its_own_partition_layout(awkward, tmp_path):
    main(["run", "drug_episodes", awkward, "--output", str(tmp_path / "out")])
    assert (tmp_path / "out" / "drug_list=dopamine").is_dir()


def test_run_rejects_unsupported_job_parameters(awkward, capsys):
    with pytest.raises(SystemExit):
        main(["run", "hourly_vitals", awkward, "--min-age", "18"])
    assert "criteria" in capsys.readouterr().err


def test_missing_table_reports_single_line_error(tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["run", "cohort", str(tmp_path)])
    assert capsys.readouterr().err.endswith("has no table patients\n")


def test_stream_processes_all_available_input(spark, awkward, awkward_tables, tmp_path):
    write_table(
        tmp_path / "labevents" / "a.parquet", "labevents", awkward_tables["labevents"]
    )
    output = str(tmp_path / "out")
    main(
        [
            "stream",
            "stream_lab_events",
            awkward,
            str(tmp_path),
            output,
            "--period-days",
            "2",
        ]
    )
    output_df = LabEvents(Dataset(spark, awkward), output).read()
    assert_matches_sql(output_df, awkward, get_reference_sql("lab_events"))
