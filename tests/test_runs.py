"""Whole runs: what they store, and how they go on after a stop."""

from pathlib import Path

import pytest

from tests.comparison import assert_matches_sql, assert_rows_equal, to_sorted_rows
from tests.deliveries import write_delivery, write_table
from tests.stops import Stopped
from wardflow.cohorts.selection import Criteria
from wardflow.definitions import get_reference_sql
from wardflow.plans import jobs
from wardflow.plans.dataset import Dataset
from wardflow.sources import outputs
from wardflow.sources.binding import SchemaError
from wardflow.sources.tables import read_table
from wardflow.vocabulary import DRUG_LISTS


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    return {
        file: file.stat().st_mtime_ns for file in folder.rglob("*") if file.is_file()
    }


def crash_and_resume(spark, monkeypatch, run, source, output: Path, stop_at: str):
    """Stop a run halfway through one table, leaving its debris, and start it again."""
    save_table = outputs.save_table

    def save_or_stop(frame, path):
        if not path.endswith(f"/{stop_at}"):
            return save_table(frame, path)
        frame.limit(1).write.parquet(str(output / "_draft-left-behind"))
        raise Stopped

    with monkeypatch.context() as patched, pytest.raises(Stopped):
        patched.setattr(outputs, "save_table", save_or_stop)
        run(spark, source, str(output))
    assert not (output / stop_at).exists()
    finished = get_file_mtimes(output)
    counts = run(spark, source, str(output))
    assert finished.items() < get_file_mtimes(output).items()
    assert_matches_sql(counts, source, get_reference_sql(run.__name__))
    return [name for name, _ in to_sorted_rows(counts)]


def test_preparation_resumes_and_stores_the_right_rows(
    spark, monkeypatch, awkward, tmp_path
):
    run = jobs.prepare_stay_tables
    for name in crash_and_resume(
        spark, monkeypatch, run, awkward, tmp_path, "dopamine_episodes"
    ):
        drug = name.removesuffix("_episodes")
        if drug in DRUG_LISTS:
            sql = f"SELECT * FROM ({get_reference_sql('drug_episodes')}) WHERE drug = '{drug}'"
        else:
            sql = get_reference_sql(name)
        assert_matches_sql(read_table(spark, str(tmp_path / name)), awkward, sql)


def test_a_run_uses_its_criteria_and_cannot_be_resumed_with_others(
    spark, awkward, tmp_path
):
    criteria = Criteria(min_age=0, visit=2, min_hours=1, max_hours=999)
    jobs.full_extract_run(spark, awkward, str(tmp_path), criteria)
    expected = to_sorted_rows(Dataset(spark, awkward).cohort(criteria))
    assert expected
    assert_rows_equal(read_table(spark, str(tmp_path / "cohort")), expected)
    with pytest.raises(ValueError, match="other settings"):
        jobs.full_extract_run(spark, awkward, str(tmp_path))


@pytest.mark.parametrize("run", [jobs.prepare_stay_tables, jobs.full_extract_run])
def test_a_missing_column_fails_before_anything_is_written(spark, tmp_path, run):
    source = write_delivery(tmp_path / "raw")
    write_table(
        tmp_path / "raw" / "drug_durations.parquet", "ventilation_durations", []
    )
    with pytest.raises(SchemaError, match="drug, vasonum"):
        run(spark, source, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_a_foreign_folder_is_neither_counted_nor_replaced(spark, empty, tmp_path):
    (tmp_path / "cohort").mkdir()
    with pytest.raises(FileExistsError, match="in the way"):
        jobs.full_extract_run(spark, empty, str(tmp_path))
    assert not any((tmp_path / "cohort").iterdir())
