"""Test cohort boundaries and patient flow against hand-computed or brute-force results."""

import random
from datetime import date

import pytest

from tests.comparison import assert_rows_equal
from tests.deliveries import TICK, at
from tests.frames import create_df
from wardflow import schemas
from wardflow.cohorts import flow, selection
from wardflow.quality.integrity import find_overlapping_stays

ADULT_DOB = date(1950, 1, 1)


def build_static_df(spark, *cases):
    """Build static variables from (subject_id, dob, start, end) tuples, with stay IDs from 0."""
    patients = {(subject_id, "F", dob) for subject_id, dob, *_ in cases}
    stays = [
        (n, subject_id, subject_id, "", *interval)
        for n, (subject_id, _, *interval) in enumerate(cases)
    ]
    return selection.static_variables(
        create_df(spark, schemas.PATIENTS, patients),
        create_df(
            spark,
            schemas.ADMISSIONS,
            [(subject_id, 0, subject_id, at(0)) for subject_id, *_ in patients],
        ),
        create_df(spark, schemas.STAYS, stays),
    )


def test_cohort_bounds_are_inclusive(spark):
    static_df = build_static_df(
        spark,
        (0, ADULT_DOB, at(0), at(12)),
        (1, ADULT_DOB, at(0), at(241) - TICK),
        (2, date(2009, 3, 8), at(0), at(20)),
        (3, date(1724, 1, 1), at(0), at(20)),
        (4, ADULT_DOB, at(0), at(12) - TICK),
        (5, ADULT_DOB, at(0), at(241)),
        (6, date(2009, 3, 9), at(0), at(20)),
        (7, None, at(0), at(20)),
        (8, ADULT_DOB, at(0), None),
    )
    assert_rows_equal(
        selection.filter_cohort(static_df).select(
            "icustay_id", "age", "age_adjusted", "icudur"
        ),
        [
            (0, 74.0, 74.0, 12),
            (1, 74.0, 74.0, 240),
            (2, 15.0, 15.0, 20),
            (3, 300.0, 90.0, 20),
        ],
    )
    assert_rows_equal(
        selection.cohort_attrition(static_df).select(
            "step_no", "stay_count", "stays_removed"
        ),
        [(1, 9, 0), (2, 9, 0), (3, 7, 2), (4, 5, 2), (5, 4, 1)],
    )


def test_short_first_stay_excludes_subject_unless_criteria_are_overridden(spark):
    static_df = build_static_df(
        spark, (1, ADULT_DOB, at(0), at(2)), (1, ADULT_DOB, at(9), at(40))
    )

    def select_stay_ids(**criteria):
        return selection.filter_cohort(
            static_df, selection.Criteria(**criteria)
        ).select("icustay_id")

    assert_rows_equal(select_stay_ids(), [])
    assert_rows_equal(select_stay_ids(visit=2), [(1,)])
    assert_rows_equal(select_stay_ids(min_hours=2), [(0,)])
    assert_rows_equal(select_stay_ids(visit=2, max_hours=30), [])
    assert_rows_equal(select_stay_ids(visit=2, min_age=75), [])


def test_readmission_starts_strictly_after_previous_stay_ends(spark):
    stays = [
        (1, 7, 70, "", at(0), at(10)),
        (2, 7, 70, "", at(10), at(10) - TICK),
        (4, 7, 71, "", at(730), None),
        (3, 7, 72, "", at(730), at(740)),
    ]
    assert_rows_equal(
        flow.icu_readmissions(create_df(spark, schemas.STAYS, stays)),
        [(1, 7, 3, 720.0, False, True), (3, 7, None, None, None, False)],
    )


def test_occupancy_treats_stays_as_half_open_intervals(spark):
    stays = [
        (1, 7, 70, None, at(1), at(4)),
        (2, 8, 80, None, at(1) + TICK, at(2.5)),
        (3, 9, 90, None, at(0)),
    ]
    episodes = [
        (1, 1, at(-5), at(2)),
        (1, 2, at(0), at(1.5)),
        (1, 3, at(3), at(99)),
        (3, 1, at(0), at(9)),
    ]
    result_df = flow.care_unit_occupancy(
        create_df(spark, schemas.STAYS, stays),
        create_df(spark, schemas.VENTILATION_DURATIONS, episodes),
    )
    assert_rows_equal(
        result_df, [(None, at(1), 1, 1), (None, at(2), 2, 0), (None, at(3), 1, 1)]
    )


@pytest.mark.usefixtures("either_size")
def test_overlapping_stays_match_pairwise_comparison(spark):
    rng = random.Random(1)
    starts = [rng.randint(0, 12) * 12 for _ in range(900)]
    stays = [
        (n, rng.randint(1, 250), 0, "", at(start), at(start + rng.randint(-2, 5) * 12))
        for n, start in enumerate(starts)
    ]
    expected = [
        (a[0],)
        for a in stays
        if any(
            b[0] != a[0] and b[1] == a[1] and b[4] < a[5] and b[5] > a[4] for b in stays
        )
    ]
    assert_rows_equal(
        find_overlapping_stays(create_df(spark, schemas.STAYS, stays)), expected
    )
