"""Boundary tests for the rules that match records to stays, with hand-computed expectations."""

from datetime import date
from math import nan

import pytest

from tests.comparison import assert_rows_equal
from tests.deliveries import TICK, at
from tests.frames import create_df
from wardflow import schemas
from wardflow.preparation import admissions, codes, episodes, events, notes


@pytest.fixture
def stays(spark):
    """Return two stays four hours apart in one admission, plus one open-ended stay."""
    rows = [
        (1, 7, 70, "", at(10), at(20)),
        (2, 7, 70, "", at(24), at(30)),
        (3, 8, 80, "", at(10)),
    ]
    return create_df(spark, schemas.STAYS, rows)


def reading(itemid, **overrides):
    defaults = {
        "subject_id": 7,
        "hadm_id": 70,
        "icustay_id": 1,
        "charttime": at(12),
        "valuenum": 1.0,
    }
    return {**defaults, "itemid": itemid, "value": "1", **overrides}


def test_chart_events_keep_valid_readings_within_stay(spark, stays):
    valid_rows = [
        reading(1, charttime=at(10)),
        reading(2, charttime=at(20)),
        reading(3, error=0, valuenum=nan),
        reading(4, valuenum=-1.0),
        reading(4, valuenum=-1.0),
    ]
    invalid_rows = [
        reading(9, charttime=at(10) - TICK),
        reading(9, charttime=at(20) + TICK),
        reading(9, charttime=None),
        reading(9, icustay_id=None),
        reading(9, icustay_id=3),
        reading(9, error=1),
        reading(9, valuenum=None),
    ]
    result = events.chart_events(
        create_df(spark, schemas.CHART_ROWS, valid_rows + invalid_rows), stays
    )
    assert_rows_equal(result.select("itemid"), [(1,), (2,), (3,), (4,), (4,)])


def test_chart_events_keep_source_subject_id_and_parse_text_value(spark, stays):
    df = create_df(
        spark, schemas.CHART_ROWS, [reading(1, subject_id=99, value="5", valuenum=6.0)]
    )
    assert_rows_equal(
        events.chart_events(df, stays), [(99, 70, 1, at(12), 1, 5.0, None)]
    )


def test_lab_events_use_six_hour_lookback_and_can_match_multiple_stays(spark, stays):
    rows = [
        reading(1, charttime=at(4)),
        reading(2, charttime=at(19)),
        reading(3, value="1.0"),
        reading(3, value="1.00"),
        reading(9, charttime=at(4) - TICK),
        *(reading(9, valuenum=value) for value in (0.0, -1.0, nan, None)),
    ]
    labs_df = create_df(spark, schemas.LAB_ROWS, rows)
    default_df = events.lab_events(labs_df, stays).select("itemid", "icustay_id")
    assert_rows_equal(default_df, [(1, 1), (2, 1), (2, 2), (3, 1)])
    no_lookback_df = events.lab_events(labs_df, stays, lookback_hours=0).select(
        "itemid", "icustay_id"
    )
    assert_rows_equal(no_lookback_df, [(2, 1), (3, 1)])


def test_notes_have_no_lower_time_bound_and_require_null_error_flag(spark, stays):
    def make_note(text, **overrides):
        return {"subject_id": 7, "hadm_id": 70, "text": text, **overrides}

    rows = [
        make_note("dated the first day", chartdate=date(2024, 3, 8)),
        make_note("dated the second day", chartdate=date(2024, 3, 9)),
        make_note("a month early", charttime=at(-720)),
        make_note("too late", chartdate=date(2024, 3, 10), charttime=at(30) + TICK),
        make_note("flag cleared", charttime=at(0), iserror=0),
    ]
    result = notes.stay_notes(create_df(spark, schemas.NOTES, rows), stays)
    in_both_stays = [
        (text, stay)
        for text in ("dated the first day", "a month early")
        for stay in (1, 2)
    ]
    assert_rows_equal(
        result.select("text", "icustay_id"),
        [*in_both_stays, ("dated the second day", 2)],
    )


def test_out_of_bounds_episodes_are_dropped_not_clipped(spark, stays):
    valid_rows = [
        (1, 1, at(10), at(20)),
        (1, None, at(15), at(12)),
        (1, 3, at(15), at(15)),
    ]
    invalid_rows = [
        (1, 9, at(10) - TICK, at(12)),
        (1, 9, at(12), at(20) + TICK),
        (1, 9, at(12), None),
    ]
    durations = create_df(
        spark, schemas.VENTILATION_DURATIONS, valid_rows + invalid_rows
    )
    assert_rows_equal(
        episodes.ventilation_episodes(durations, stays),
        [(7, 70, *row) for row in valid_rows],
    )


def test_read_drug_episodes_prunes_partitions(spark, stays, tmp_path):
    drugs = ["dopamine", "milrinone", "", "odd/name"]
    durations = create_df(
        spark, schemas.DRUG_DURATIONS, [(1, d, 1, at(11), at(12)) for d in drugs]
    )
    output_dir = str(tmp_path / "episodes")
    saved_df = episodes.save_drug_episodes(
        episodes.drug_episodes(durations, stays), output_dir
    )
    assert_rows_equal(saved_df.select("drug"), [(drug,) for drug in drugs])

    # Deliberately corrupt another drug's partition to verify that its files are never opened.
    for file in (tmp_path / "episodes" / "drug_list=milrinone").glob("*.parquet"):
        file.write_text("junk")
    assert episodes.read_drug_episodes(spark, output_dir, "dopamine").count() == 1
    assert episodes.read_drug_episodes(spark, output_dir, "adenosine").count() == 0
    with pytest.raises(ValueError, match="unknown drug"):
        episodes.read_drug_episodes(spark, output_dir, "Dopamine")


def test_diagnosis_codes_are_sorted_and_repeated_per_matching_group(spark, stays):
    code_rows = [(2, "b"), (1, "z"), (None, "q"), (2, "a"), (2, None), (1, "z")]
    diagnoses = create_df(
        spark,
        schemas.DIAGNOSES,
        [(7, 70, *row) for row in code_rows] + [(7, 80, 1, "x")],
    )
    groups = create_df(
        spark, schemas.CODE_GROUPS, [(1, "a"), (2, "a"), (3, None), (4, "B")]
    )
    ungrouped_df = codes.diagnosis_codes(diagnoses, stays)
    assert_rows_equal(
        ungrouped_df, [(7, 70, stay, ["z", "z", None, "a", "b"]) for stay in (1, 2)]
    )
    grouped_df = codes.diagnosis_codes(diagnoses, stays, groups)
    assert_rows_equal(
        grouped_df, [(7, 70, stay, ["z", "z", None, "a", "a", "b"]) for stay in (1, 2)]
    )


def test_admissions_are_ranked_by_full_timestamp(spark):
    rows = [
        (1, 1, 7, at(8), at(9.9)),
        (2, 2, 7, at(8), at(6.5)),
        (3, 3, 7, at(20), None),
    ]
    summary = admissions.admission_summary(create_df(spark, schemas.ADMISSIONS, rows))
    day = date(2024, 3, 8)
    assert_rows_equal(
        summary.select("hadm_id", "admittime", "icudur", "visit_id"),
        [(1, day, 1, 1), (2, day, -1, 1), (3, day, None, 2)],
    )
