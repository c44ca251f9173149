"""Tests for treatment starts, courses, combinations and responses with hand-computed results."""

from datetime import date

import pytest

from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.deliveries import TICK, at, to_row_dicts, write_delivery
from tests.frames import create_df, physical_plan
from wardflow import schemas
from wardflow.definitions import get_reference_sql
from wardflow.treatments import courses, jobs, onset, response, starts

READING_SCHEMA = "icustay_id long, variable string, charttime timestamp, value double"


def create_infusions_df(spark, *episodes):
    """Create drug episodes for a single stay from (drug, start, end) tuples."""
    rows = [(drug, 7, 70, 1, 1, start, end) for drug, start, end in episodes]
    return create_df(spark, schemas.DRUG_EPISODES, rows)


def test_hourly_starts_counts_each_episode_once_and_skips_unnumbered(spark):
    rows = [
        ("a", 7, 70, 1, n, at(start), at(14))
        for n, start in ((1, 10.25), (1, 10.75), (None, 12))
    ]
    counts = starts.hourly_starts(create_df(spark, schemas.DRUG_EPISODES, rows))
    assert_rows_equal(counts, [(7, 70, 1, at(10), at(11), 2)])


def test_courses_merge_adjacent_episodes_and_split_on_any_gap(spark):
    intervals = [
        (at(0.5), at(1)),
        (at(1), at(2)),
        (at(1.2), at(1.3)),
        (at(2) + TICK, at(2.5)),
        (at(9), at(8)),
    ]
    episodes = create_infusions_df(
        spark, *(("a", *interval) for interval in intervals)
    ).withColumnRenamed("drug", "treatment")
    merged = courses.treatment_courses(episodes)
    assert_rows_equal(
        merged, [(1, "a", 1, at(0.5), at(2), 3), (1, "a", 2, at(2) + TICK, at(2.5), 1)]
    )
    assert_rows_equal(
        courses.compute_hourly_treatment_minutes(merged).select(
            "windowstart", "minutes_on"
        ),
        [(at(0), 30.0), (at(1), 60.0), (at(2), 30 - 1 / 6e7)],
    )


def test_combinations_match_exact_set_of_concurrent_drugs(spark):
    episodes = create_infusions_df(
        spark,
        ("b", at(0), at(3)),
        ("b", at(1), at(4)),
        ("a", at(1), at(2)),
        ("a", at(6), at(7)),
    )
    assert_rows_equal(
        courses.find_concurrent_drugs(episodes),
        [
            (1, "b", 1, at(0), 180.0),
            (1, "a+b", 2, at(1), 60.0),
            (1, "a", 1, at(6), 60.0),
        ],
    )


def test_start_response_windows_are_half_open(spark):
    episodes = create_infusions_df(
        spark, ("a", at(5), at(6)), ("a", at(5), at(7)), ("a", at(50), at(51))
    )
    points = [
        (at(3) - TICK, 99.0),
        (at(3), 1.0),
        (at(5) - TICK, 3.0),
        (at(5), 7.0),
        (at(7), 99.0),
    ]
    result = response.compute_start_response(
        episodes, create_df(spark, READING_SCHEMA, [(1, "v", *p) for p in points])
    )
    assert_rows_equal(
        result, [(1, "a", at(5), 2, 2.0, 1, 7.0), (1, "a", at(50), 0, None, 0, None)]
    )


def test_reading_in_overlapping_episodes_is_counted_once(spark):
    episodes = create_infusions_df(spark, ("", at(1), at(3)), ("", at(2), at(4)))
    rows = [
        (1, "v", at(1), 1.0),
        (1, "v", at(2.5), 3.0),
        (1, "v", at(4), 5.0),
        (2, "v", at(2), 7.0),
    ]
    readings = create_df(spark, READING_SCHEMA, rows)
    merged = response.build_ventilation_courses(episodes)
    stays = create_df(spark, "icustay_id long", [(1,), (2,)])
    for course_threshold in (0, 5):
        phases = response.build_ventilation_phases(stays, merged, course_threshold)
        joined = readings.join(phases, "icustay_id")
        assert joined.count() <= (2 * course_threshold + 1) * len(rows)
        phase_totals = response.resolve_undecided_phases(
            response.aggregate_by_phase(joined), merged
        )
        result = response.readings_by_ventilation(phase_totals)
        assert_rows_equal(result, [("v", True, 2, 1, 2.0), ("v", False, 2, 2, 6.0)])


@pytest.mark.usefixtures("at_scale")
def test_stays_with_many_courses_do_not_rescan_chartevents(spark, awkward):
    result = jobs.readings_by_ventilation(spark, awkward, few_courses=1)
    assert "Window" in physical_plan(result) and "chartevents" not in physical_plan(
        result
    )
    assert_matches_sql(result, awkward, get_reference_sql("readings_by_ventilation"))


def test_censored_stays_leave_risk_set_without_lowering_survival(spark):
    schema = "icustay_id long, first_careunit string, intime timestamp, icudur long"
    cohort = create_df(
        spark,
        schema,
        [(stay_id, None, at(0), 20 if stay_id < 3 else 99) for stay_id in range(4)],
    )
    episodes = create_df(
        spark, "icustay_id long, starttime timestamp", [(0, at(2.9)), (3, at(30))]
    )
    assert_rows_equal(
        onset.estimate_onset_curve(cohort, episodes),
        [(None, 2, 4, 1, 0, 0.75), (None, 20, 3, 0, 2, 0.75), (None, 30, 1, 1, 0, 0.0)],
    )


@pytest.fixture
def ventilated_at_both_ends(tmp_path) -> str:
    """Write a 12-hour stay that is ventilated on arrival and again until after discharge."""
    return write_delivery(
        tmp_path,
        patients=to_row_dicts("patients", (7, "F", date(1950, 1, 1))),
        admissions=to_row_dicts("admissions", (70, 1, 7, at(-5))),
        icustays=to_row_dicts("icustays", (1, 7, 70, "MICU", at(0), at(12))),
        ventilation_durations=to_row_dicts(
            "ventilation_durations",
            (1, 1, at(-3), at(2)),
            (1, 2, at(9.5), at(20)),
            (1, 3, at(5), None),
            (1, 4, at(12), at(13)),
        ),
    )


def test_restart_extending_past_discharge_is_counted(spark, ventilated_at_both_ends):
    assert_rows_equal(
        jobs.ventilation_restarts(spark, ventilated_at_both_ends),
        [(1, 1, at(0), at(2), 7.5, True), (1, 2, at(9.5), at(12), None, False)],
    )


def test_transitions_label_every_hour_and_censor_last_four(
    spark, ventilated_at_both_ends
):
    labels = ["wean"] * 2 + ["stay_off"] * 3 + ["onset"] * 4 + ["stay_on"] * 4
    result = jobs.treatment_transitions(spark, ventilated_at_both_ends)
    assert_rows_equal(
        result.filter("treatment = 'ventilation'").select(
            "hour_in", "transition", "censored"
        ),
        [(hour, label, hour > 8) for hour, label in enumerate(labels)],
    )
