"""Tests that streams converge to the batch result regardless of arrival order or interruptions."""

import os
import random
from datetime import datetime, timedelta

import pytest

from tests.comparison import assert_rows_equal
from tests.deliveries import TICK, at, to_row_dicts, write_delivery, write_table
from tests.frames import (
    create_df,
    generate_pulse_readings,
    count_shuffled_rows,
    stages_run,
)
from wardflow import schemas
from wardflow.catalog import get_area_jobs
from wardflow.operators import gathering
from wardflow.operators.unions import concatenate
from wardflow.plans.dataset import Dataset
from wardflow.sources.binding import SchemaError
from wardflow.streaming.alerts import PressureBeforeDrug
from wardflow.streaming.board import LatestReadings
from wardflow.streaming.events import CleanChartEvents
from wardflow.streaming.runs import StreamConfig, start_stream
from wardflow.streaming.sessions import ChartingSessions

JOBS = get_area_jobs("streaming")
STREAMED_TABLES = (
    "chartevents",
    "labevents",
    "drug_durations",
    "ventilation_durations",
)


def make_stream_run(base_dir) -> StreamConfig:
    return StreamConfig(
        str(base_dir / "feeds"), str(base_dir / "out"), 1, period=timedelta(days=4)
    )


def pressure(time, value="50"):
    return {
        "icustay_id": 1000,
        "itemid": 4,
        "charttime": time,
        "value": value,
        "valuenum": 1.0,
    }


def test_stream_merges_sessions_bridged_by_late_event(spark, awkward, tmp_path):
    input_dir = tmp_path / "feeds" / "chartevents"
    input_dir.mkdir(parents=True)
    sessions = ChartingSessions(Dataset(spark, awkward), str(tmp_path / "out"))
    feed = make_stream_run(tmp_path).feed(spark, "chartevents")
    query = start_stream(sessions, feed, every=timedelta(seconds=0.2))

    def ingest_file(filename, *timestamps):
        write_table(tmp_path / filename, "chartevents", map(pressure, timestamps))
        (tmp_path / filename).rename(input_dir / filename)
        query.processAllAvailable()

    try:
        ingest_file("a.parquet", at(0), at(8), at(12) + TICK)
        assert sessions.read().count() == 3
        ingest_file("b.parquet", at(4))
    finally:
        query.stop()
    assert_rows_equal(
        sessions.read(),
        [(1000, at(0), at(8), 3), (1000, at(12) + TICK, at(12) + TICK, 1)],
    )


def test_late_lower_pressure_matches_drug_start_in_next_period(
    spark, awkward, tmp_path
):
    alerts = PressureBeforeDrug(
        Dataset(spark, awkward), str(tmp_path), timedelta(days=1)
    )

    def make_batch(readings=(), episodes=()):
        return concatenate(
            create_df(spark, schemas.CHART_ROWS, readings),
            create_df(spark, schemas.DRUG_DURATIONS, episodes),
        )

    alerts.apply(0, make_batch(episodes=[(1000, "dopamine", None, at(24.5), at(25))]))
    alerts.apply(
        1, make_batch(readings=[pressure(at(23.5), "60"), pressure(at(23.5) - TICK)])
    )
    alerts.apply(2, make_batch(readings=[pressure(at(23.5), "40")]))
    assert_rows_equal(alerts.read(), [(1000, at(23.5), "dopamine", at(24.5), 40.0)])


def test_feed_with_missing_column_raises_schema_error(spark, tmp_path):
    write_table(tmp_path / "feeds" / "chartevents" / "a.parquet", "labevents", [])
    with pytest.raises(SchemaError, match="icustay_id"):
        make_stream_run(tmp_path).feed(spark, "chartevents")


def test_stream_rejects_table_with_batches_from_another_writer(
    spark, awkward, tmp_path
):
    sessions = ChartingSessions(Dataset(spark, awkward), str(tmp_path / "out"))
    sessions.apply(0, create_df(spark, schemas.CHART_ROWS, []))
    write_table(tmp_path / "feeds" / "chartevents" / "a.parquet", "chartevents", [])
    with pytest.raises(ValueError, match="did not come from this stream"):
        start_stream(sessions, make_stream_run(tmp_path).feed(spark, "chartevents"))


@pytest.fixture
def long_stay(spark, awkward_tables, tmp_path) -> Dataset:
    stays = to_row_dicts("icustays", (1, 1, 10, None, datetime(1970, 1, 1), at(0)))
    return Dataset(
        spark, write_delivery(tmp_path / "raw", **awkward_tables | {"icustays": stays})
    )


def test_clean_events_batch_is_shuffled_and_written_once(spark, long_stay, tmp_path):
    events = CleanChartEvents(long_stay, str(tmp_path / "out"))
    df = generate_pulse_readings(spark, 2000)
    with stages_run(spark) as first_batch_stages:
        events.apply(0, df.filter("row_id < 1000"))
    with stages_run(spark) as second_batch_stages:
        events.apply(
            1, concatenate(df.filter("row_id >= 990"), df.filter("row_id >= 1990"))
        )
    assert_rows_equal(
        events.read().select("row_id"), [(row_id,) for row_id in range(2000)]
    )
    assert count_shuffled_rows(first_batch_stages) < 1100
    assert sum(stage.outputRecords() for stage in second_batch_stages) < 1100


def test_latest_readings_task_count_scales_with_batch_size(
    spark, long_stay, tmp_path, monkeypatch
):
    monkeypatch.setattr(gathering, "TASK_BYTES", 8 * 200)
    latest_readings = LatestReadings(long_stay, str(tmp_path / "out"))
    for batch_id in (1, 2):
        row_count = 400 * batch_id * spark.sparkContext.defaultParallelism
        with stages_run(spark) as stages:
            latest_readings.apply(batch_id, generate_pulse_readings(spark, row_count))
        largest_stage = max(stages, key=lambda stage: stage.shuffleReadRecords())
        assert largest_stage.shuffleReadRecords() / largest_stage.numTasks() <= 200
    last, previous = (
        datetime(1970, 1, 1) + timedelta(hours=row_count // 10 - n) for n in (1, 2)
    )
    assert_rows_equal(
        latest_readings.read().select("charttime", "previous_time").distinct(),
        [(last, previous)],
    )
