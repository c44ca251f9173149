"""Tests for incremental tables with late, replayed, out-of-order and interrupted deliveries."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.deliveries import RANGES, at, to_row_dicts, write_delivery, write_table
from tests.frames import (
    create_df,
    generate_pulse_readings,
    count_shuffled_rows,
    stages_run,
)
from tests.stops import Stopped, stop_before_receipt
from wardflow import schemas
from wardflow.definitions import get_reference_sql
from wardflow.incremental import jobs
from wardflow.incremental.corrections import CurrentReadings
from wardflow.incremental.hourly import HourlyVitals
from wardflow.incremental.table import DeliveryTable, Layout
from wardflow.plans.dataset import Dataset
from wardflow.sources.delimited import write_csv
from wardflow.sources.files import Location
from wardflow.sources.workspace import get_shared_folder
from wardflow.streaming.jobs import stream_hourly_vitals

COUNT_SCHEMA = schemas.build_schema(time=schemas.TIME, n=schemas.LONG)
DAY = timedelta(days=1)


def add_up(rows):
    return rows.groupBy("time").agg(F.sum("n").alias("n"))


TIME_PARTITIONED_LAYOUT = Layout(COUNT_SCHEMA, "time", add_up)


@pytest.fixture
def table(spark, tmp_path):
    return DeliveryTable(spark, str(tmp_path), TIME_PARTITIONED_LAYOUT, DAY)


@pytest.fixture
def revision(spark, awkward_tables, tmp_path) -> tuple[str, str]:
    """Return paths to a revised ranges CSV and a delivery that uses those ranges from the start."""
    overrides = {
        "Pulse rate": {"valid_high": 62, "impute": 55},
        "Breathing rate": {"impute": 20},
    }
    revised_ranges = [row | overrides.get(row["level2"], {}) for row in RANGES]
    write_csv(
        create_df(spark, schemas.RANGES, revised_ranges), str(tmp_path / "ranges")
    )
    reference_source = write_delivery(
        tmp_path / "raw", **awkward_tables | {"variable_ranges": revised_ranges}
    )
    return str(tmp_path / "ranges"), reference_source


def pulse(charttime, value: str, icustay_id: int = 1000, item: int = 1) -> dict:
    defaults = {"subject_id": 1, "valuenum": 1.0, "valueuom": "bpm"}
    return defaults | {
        "icustay_id": icustay_id,
        "itemid": item,
        "charttime": charttime,
        "value": value,
    }


def test_append_writes_new_rows_without_rewriting_existing_files(spark, table):
    assert_rows_equal(table.read(), [])
    table.append(
        "a", create_df(spark, COUNT_SCHEMA, [(at(1), 1), (at(2), 2), (at(30), 3)])
    )
    before_df = table.read()
    table.append("b", create_df(spark, COUNT_SCHEMA, [(at(1), 10), (at(60), 4)]))

    assert_rows_equal(table.read(), [(at(1), 11), (at(2), 2), (at(30), 3), (at(60), 4)])
    assert_rows_equal(before_df, [(at(1), 1), (at(2), 2), (at(30), 3)])
    new_files = set(table.read().inputFiles()) - set(before_df.inputFiles())
    assert_rows_equal(spark.read.parquet(*new_files), [(at(1), 10), (at(60), 4)])
    assert table.unused_folders() == []


def test_replayed_or_interrupted_delivery_is_applied_exactly_once(spark, table):
    df = create_df(spark, COUNT_SCHEMA, [(at(1), 1)])
    table.append("11", df)
    with stop_before_receipt(1), pytest.raises(Stopped):
        table.append("1", df)
    assert not table.has("1")
    assert_rows_equal(table.read(), [(at(1), 1)])
    for delivery_id in ("1", "11", "1"):
        table.append(delivery_id, df)
    assert_rows_equal(table.read(), [(at(1), 2)])


def test_insert_new_treats_null_keys_as_equal(spark, tmp_path):
    layout = Layout(COUNT_SCHEMA, "time", key=COUNT_SCHEMA.names, nullable=["n"])
    table = DeliveryTable(spark, str(tmp_path), layout)
    table.insert_new("a", create_df(spark, COUNT_SCHEMA, [(at(1), None), (at(1), 1)]))
    table.insert_new("b", create_df(spark, COUNT_SCHEMA, [(at(1), None), (at(1), 2)]))
    assert_rows_equal(table.read(), [(at(1), None), (at(1), 1), (at(1), 2)])
    assert_rows_equal(table.written_by("b"), [(at(1), 2)])


def test_compaction_merges_only_same_level_folders_and_preserves_rows(spark, table):
    table.append("other-day", create_df(spark, COUNT_SCHEMA, [(at(30), 7)]))
    file_counts = []
    for delivery_id in range(5):
        table.append(
            delivery_id, create_df(spark, COUNT_SCHEMA, [(at(delivery_id % 2), 1)])
        )
        table.compact(fan_in=2)
        file_counts.append(len(table.read().inputFiles()) - 1)
    assert file_counts == [1, 1, 2, 1, 2]
    assert_rows_equal(table.read(), [(at(0), 3), (at(1), 2), (at(30), 7)])
    assert_rows_equal(table.written_by(2), [(at(0), 1)])
    assert len(table.unused_folders()) == 6


def test_receipt_lookup_avoids_directory_listing(spark, table, monkeypatch):
    for delivery_id in range(21):
        table.append(delivery_id, None, seen=str(delivery_id))
    monkeypatch.delattr(Location, "matching_names")
    reopened = DeliveryTable(spark, table.folder, TIME_PARTITIONED_LAYOUT)
    assert reopened.deliveries() == 21 and reopened.has(20) and not reopened.has(21)
    assert (reopened.notes(), reopened.notes(after=3)) == (
        {"seen": "20"},
        {"seen": "3"},
    )


def test_table_rejects_concurrent_writer_period_mismatch_and_invalid_names(
    spark, table
):
    df = create_df(spark, COUNT_SCHEMA, [(at(1), 1)])
    table.append("first", df)
    table.append("second", df)

    def simulate_concurrent_write(combined_df):
        table.append("faster", df)
        return combined_df

    with pytest.raises(RuntimeError, match="another writer"):
        DeliveryTable(
            spark, table.folder, Layout(COUNT_SCHEMA, "time", simulate_concurrent_write)
        ).compact(fan_in=2)
    assert DeliveryTable(spark, table.folder, TIME_PARTITIONED_LAYOUT).period == DAY
    with pytest.raises(ValueError, match="another period"):
        DeliveryTable(spark, table.folder, TIME_PARTITIONED_LAYOUT, 2 * DAY).read()
    with pytest.raises(ValueError, match="name"):
        table.append("../*", df)


def test_hourly_vitals_reflect_stay_revisions_after_compaction(spark, tmp_path):
    stays = to_row_dicts(
        "icustays", (1, 1, 10, None, at(0), at(3)), (2, 1, 20, None, at(0), None)
    )
    source = write_delivery(tmp_path / "raw", icustays=stays)
    output = str(tmp_path / "out")
    vitals = HourlyVitals(Dataset(spark, source), output)
    rows = [pulse(at(1), "1", 1), pulse(at(1.5), "2", 1), pulse(at(2), "4", 1)]
    rows += [pulse(at(1), "8", 2), pulse(at(1), "16", 3)]
    vitals.apply(1, create_df(spark, schemas.CHART_ROWS, rows))

    closed_stays = [
        (stay_id, 1, 10 * stay_id, None, at(0), at(1)) for stay_id in (1, 2, 3)
    ]
    write_table(
        tmp_path / "closed.parquet", "icustays", to_row_dicts("icustays", *closed_stays)
    )
    jobs.revise_stays(spark, source, output, "closed", str(tmp_path / "closed.parquet"))
    vitals.table.compact(fan_in=2)
    vitals.apply(
        2,
        create_df(
            spark, schemas.CHART_ROWS, [pulse(at(1), "32", 3), pulse(at(2), "9", 1)]
        ),
    )
    assert_rows_equal(
        vitals.read().select(
            "icustay_id", "charttime_start", "value_sum", "last_delivery"
        ),
        [(1, at(1), 1.0, 1), (2, at(1), 8.0, 1), (3, at(1), 48.0, 2)],
    )


def test_late_reading_writes_one_row_per_table_and_cleans_up_staging(
    spark, awkward, tmp_path
):
    dataset = Dataset(spark, awkward)
    workspace = Path(get_shared_folder(spark).removeprefix("file:"))
    for target_cls in (HourlyVitals, CurrentReadings):
        target = target_cls(dataset, str(tmp_path / target_cls.__name__))
        target.apply(1, dataset.raw["chartevents"])
        files_before = set(tmp_path.rglob("*.parquet"))
        staged_before = set(workspace.glob("*/*"))
        target.apply(
            2,
            create_df(spark, schemas.CHART_ROWS, [pulse(at(1), "70") | {"row_id": -1}]),
        )
        new_files = set(tmp_path.rglob("*.parquet")) - files_before
        assert [pq.read_metadata(file).num_rows for file in new_files] == [1, 1]
        assert set(workspace.glob("*/*")) == staged_before


def test_older_entry_does_not_restore_retracted_reading(spark, empty, tmp_path):
    def create_entry_df(row_id, stored_at, value, error=None):
        reading_key = {"icustay_id": 1, "itemid": 2, "charttime": at(0)}
        entry_fields = {
            "row_id": row_id,
            "storetime": stored_at,
            "value": value,
            "error": error,
        }
        return create_df(spark, schemas.CHART_ROWS, [reading_key | entry_fields])

    readings = CurrentReadings(Dataset(spark, empty), str(tmp_path))
    readings.apply(1, create_entry_df(1, at(2), "wrong", error=1))
    readings.apply(2, create_entry_df(2, None, "older"))
    assert_rows_equal(readings.read(), [])
    readings.apply(3, create_entry_df(3, at(2), "right"))
    assert_rows_equal(readings.read(), [(1, 2, at(0), 3, at(2), "right", None, 3)])


def test_current_readings_are_independent_of_delivery_order_and_duplicates(
    spark, awkward, awkward_tables, tmp_path
):
    rows = awkward_tables["chartevents"]
    output = str(tmp_path / "out")
    sample_path = tmp_path / "some.parquet"
    write_table(sample_path, "chartevents", random.Random(1).choices(rows, k=len(rows)))
    with stop_before_receipt(2), pytest.raises(Stopped):
        jobs.merge_corrections(spark, awkward, output, 1, str(sample_path))
    jobs.merge_corrections(spark, awkward, output, 2)
    current_df = jobs.merge_corrections(spark, awkward, output, 1, str(sample_path))
    assert_matches_sql(current_df, awkward, get_reference_sql("current_readings"))


def test_range_revision_can_drop_item_and_applies_to_later_deliveries(
    spark, awkward, tmp_path
):
    dataset = Dataset(spark, awkward)
    events_df = create_df(
        spark, schemas.CHART_ROWS, [pulse(at(1), "300"), pulse(at(1), "NaN", item=2)]
    )
    vitals = HourlyVitals(dataset, str(tmp_path))
    vitals.apply(1, events_df)
    wider_ranges_df = dataset.ranged_items.withColumn("valid_high", lit(310.0)).filter(
        "itemid <> 2"
    )
    assert_rows_equal(
        vitals.revise_ranges("wide", wider_ranges_df),
        [
            (1, 1000, 1, "bpm", at(1), 1, 84.0, 300.0),
            (1, 1000, 2, "bpm", at(1), 1, 84.0, None),
        ],
    )
    vitals.apply(2, events_df)
    assert_rows_equal(
        vitals.read().select("value_sum", "value_count", "last_delivery"),
        [(600.0, 2, 2)],
    )


@pytest.mark.usefixtures("either_size")
def test_entries_shuffle_once_on_write_and_only_correction_candidates_on_read(
    spark, empty, tmp_path
):
    readings = CurrentReadings(Dataset(spark, empty), str(tmp_path))
    events_df = generate_pulse_readings(spark, 2000)
    with stages_run(spark) as write_stages:
        readings.apply(1, events_df)
    corrections = {"row_id": col("row_id") + 2000, "value": lit("61")}
    readings.apply(
        2,
        events_df.filter("row_id % 100 = 0").withColumns(corrections).union(events_df),
    )
    with stages_run(spark) as read_stages:
        current_df = readings.read().select("value", "entry_count")
        assert_rows_equal(current_df, [("60", 1)] * 1980 + [("61", 2)] * 20)
    assert count_shuffled_rows(write_stages) == 2000
    assert count_shuffled_rows(read_stages) < 200


@pytest.mark.usefixtures("either_size")
def test_readings_shuffle_once_and_revisions_recompute_only_affected_hours(
    spark, awkward_tables, tmp_path
):
    start = datetime(1970, 1, 1)
    hour = timedelta(hours=1)
    stays = to_row_dicts("icustays", (1, 1, 10, None, start, start + 300 * hour))
    dataset = Dataset(
        spark, write_delivery(tmp_path / "raw", **awkward_tables | {"icustays": stays})
    )
    vitals = HourlyVitals(dataset, str(tmp_path / "out"))
    vitals.start()
    events_df = generate_pulse_readings(spark, 2000).withColumn(
        "value", expr("if(row_id = 0, '1e6', value)")
    )
    with stages_run(spark) as write_stages:
        vitals.apply(1, events_df)
    wider_ranges_df = dataset.ranged_items.withColumn(
        "valid_high", expr("if(itemid < 3, 1e6, valid_high)")
    )
    with stages_run(spark) as revision_stages:
        report_df = vitals.revise_ranges("wider", wider_ranges_df)
    shorter_stays_df = dataset.stays.withColumn(
        "outtime", expr("timestamp_seconds(198 * 3600)")
    )
    vitals.revise_stays("shorter", shorter_stays_df)

    assert_rows_equal(
        report_df.select("itemid", "charttime_start", "new_avg"), [(1, start, 1e6)]
    )
    assert_rows_equal(
        vitals.read().select("itemid", "charttime_start", "value_count"),
        [
            (item, start + offset * hour, 1)
            for item in range(1, 11)
            for offset in range(199)
        ],
    )
    recomputed_hours_df = (
        vitals.table.written_by("stays-shorter").select("charttime_start").distinct()
    )
    assert_rows_equal(
        recomputed_hours_df, [(start + offset * hour,) for offset in (0, 198, 199)]
    )
    assert count_shuffled_rows(write_stages) < 2200
    assert count_shuffled_rows(revision_stages) < 200
