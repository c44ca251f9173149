"""Test jobs end to end on a small synthetic dataset with hand-computed boundary cases."""

from datetime import date

import pytest

from tests.comparison import assert_rows_equal
from tests.deliveries import TICK, at, to_row_dicts, write_delivery
from tests.frames import create_df
from wardflow import schemas
from wardflow.catalog import all_jobs
from wardflow.cli import main
from wardflow.sources.tables import read_table, save_table

JOBS = all_jobs()
MARCH, APRIL = date(2024, 3, 1), date(2024, 4, 1)
FIRST_OF_APRIL = 24 * 24

# Stay 1 lasts exactly 12 hours and its subject has just turned 15. The subject of stay 2 is one day
# below the minimum age. Stay 3 lasts 24 hours and spans the March/April boundary.
TABLES = {
    "patients": [
        (1, "F", date(2009, 3, 8)),
        (2, "M", date(2009, 3, 9)),
        (3, None, date(1700, 1, 1)),
    ],
    "admissions": [
        (10, 1, 1, at(0), at(12)),
        (20, 2, 2, at(0), at(50)),
        (30, 3, 3, at(500), at(741)),
    ],
    "icustays": [
        (1, 1, 10, "A", at(0), at(12)),
        (2, 2, 20, "A", at(0), None),
        (3, 3, 30, "B", at(FIRST_OF_APRIL - 12), at(FIRST_OF_APRIL + 12)),
    ],
    "d_items": [(1, "Pulse rate"), (2, "Pulse rate"), (3, "pulse  RATE")],
    "variable_ranges": [("Pulse rate", 0, 20, 80, 200, 300), ("Unused", 0, 1, 2, 3, 4)],
    "chartevents": [
        (1, 1, 1, at(0), at(0) - TICK, 1, "20", 1, "bpm"),
        (2, 1, 1, at(1) - TICK, at(2) - TICK, 1, "200", 1, "bpm", 0),
        (3, 1, 1, at(12), at(13) + TICK, 1, "200.5", 1, None),
        (4, 1, 1, at(0) - TICK, None, 1, "1", 1, "bpm"),
        (5, 1, 1, at(12) + TICK, None, 1, "1", 1, "bpm"),
        (6, 1, 1, None, None, 3, "1", 1, "lb"),
        (7, 1, 9, None, None, 3, "1", 1, "LBS"),
        (8, 1, 9, None, None, 3, "1", None, "LBS"),
        (9, 1, 9, None, None, 3, "1", None, "LBS", 1),
        (10, 2, 2, at(1), None, 1, "1", 1, "bpm"),
        (11, 3, 3, at(FIRST_OF_APRIL) - TICK, None, 1, "19.5", 1, "bpm"),
        (12, 3, 3, at(FIRST_OF_APRIL), at(FIRST_OF_APRIL + 24), 1, "60", 1, "bpm"),
    ],
    "labevents": [
        (1, 10, at(0.5), 2, "100", 1, "bpm"),
        (2, 10, at(1), 2, "50", 1, "bpm"),
        (3, 10, at(-8), 2, "30", 1, "bpm"),
        (4, 30, None, 2, "30", 1, "bpm"),
    ],
    "noteevents": [
        (1, 1, 10, None, at(12), "Nursing", None, None, "in time"),
        (2, 1, 10, None, at(12) + TICK, "Nursing", None, None, "too late"),
    ],
    "diagnoses_icd": [
        (1, 10, 2, "x"),
        (1, 10, 1, "y"),
        (1, 10, None, "z"),
        (2, 20, 1, "x"),
    ],
    "ccs_dx": [(5, "x"), (5, "y"), (6, "z")],
    "drug_durations": [(1, "vasopressor", 1, at(11), at(12))],
    "ventilation_durations": [
        (1, 1, at(0), at(1)),
        (1, 2, at(10), at(12) + TICK),
        (1, 3, at(12), at(13)),
        (2, 1, at(1), at(2)),
        (9, 1, at(1), at(2)),
    ],
}

# Maps each job name to (columns to compare, expected rows).
EXPECTED = {
    "charting_delays": (
        "*",
        [
            ("A", 3, 1 / 3, 2 / 3, 1.0, 1.0, 1 + 1 / 3.6e9),
            ("B", 1, 0.0, 0.0, 0.0, 1.0, 24.0),
        ],
    ),
    "value_drift": (
        "itemid month reading_count replaced_share value_mean share_change mean_change",
        [
            (1, MARCH, 4, 0.5, 110.0, None, None),
            (1, APRIL, 1, 0.0, 60.0, -0.5, -50.0),
            (2, MARCH, 2, 0.0, 75.0, None, None),
        ],
    ),
    "source_agreement": ("*", [("Pulse rate", 1, 100.0, 10.0, None)]),
    "chart_rejects": (
        "row_id reason",
        [(4, "before_stay"), (5, "after_stay"), (6, "no_time"), (7, "no_stay")]
        + [(8, "no_number"), (9, "error_flag"), (10, "open_stay")],
    ),
    "episode_losses": (
        "*",
        [
            ("vasopressor", "kept", 1, 1.0),
            ("ventilation", "kept", 1, 1.0),
            ("ventilation", "crosses_stay", 1, 2.0),
            ("ventilation", "outside_stay", 1, 0.0),
            ("ventilation", "missing_time", 1, 0.0),
            ("ventilation", "no_stay", 1, 0.0),
        ],
    ),
    "unit_spellings": (
        "*",
        [
            ("chart", 1, "bpm", "none", 7, 0.875),
            ("chart", 1, None, "none", 1, 0.125),
            ("chart", 3, "lb", "none", 1, 0.25),
            ("chart", 3, "LBS", "pounds", 3, 0.75),
            ("lab", 2, "bpm", "none", 4, 1.0),
        ],
    ),
    "stage_counts": (
        "*",
        [("raw", 12), ("valid", 10), ("in_stay", 5)]
        + [("imputed", 5), ("complete", 4), ("hourly", 3)],
    ),
    "range_coverage": (
        "*",
        [("Pulse rate", 1, 2, True, [3]), ("Unused", 1, 0, False, [])],
    ),
    "outlier_report": (
        "itemid reading_count low_count high_count replaced_share",
        [(1, 5, 1, 1, 0.4), (2, 0, 0, 0, None)],
    ),
    "cohort_characteristics": (
        "dimension category stay_count mean_age median_icudur",
        [
            ("all", "all", 2, 52.5, 18.0),
            ("gender", "F", 1, 15.0, 12.0),
            ("gender", "(missing)", 1, 90.0, 24.0),
            ("first_careunit", "A", 1, 15.0, 12.0),
            ("first_careunit", "B", 1, 90.0, 24.0),
            ("ethnicity", "(missing)", 2, 52.5, 18.0),
            ("insurance", "(missing)", 2, 52.5, 18.0),
            ("admission_type", "(missing)", 2, 52.5, 18.0),
        ],
    ),
    "stay_records": (
        "icustay_id icd9_codes courses.treatment notes.text",
        [(1, ["y", "x"], ["ventilation", "vasopressor"], ["in time"]), (3, [], [], [])],
    ),
    "diagnosis_group_ranking": ("*", [("A", 5, 1, 1, 1.0)]),
    "variable_missingness": ("*", [("Pulse rate", 2, 5, 1.0, 5 / 38)]),
    "admission_cohort": ("hadm_id icudur age", [(10, 12, 15.0)]),
    "restrict_to_cohort": ("row_id", [(1,), (2,), (3,)]),
    "items_with_range": ("itemid", [(1,), (2,)]),
    "ranges_with_item": ("level2", [("Pulse rate",)]),
    "rows_per_subject": ("*", [(1, 1), (2, 1)]),
}


@pytest.fixture(scope="module")
def tiny(tmp_path_factory) -> str:
    tables = {name: to_row_dicts(name, *rows) for name, rows in TABLES.items()}
    return write_delivery(tmp_path_factory.mktemp("tiny"), **tables)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_expected_rows(spark, tiny, name):
    columns, rows = EXPECTED[name]
    assert_rows_equal(JOBS[name](spark, tiny).select(columns.split()), rows)


def test_first_rows_uses_ingestion_order(spark, tiny):
    assert_rows_equal(JOBS["first_rows"](spark, tiny, 2).select("row_id"), [(1,), (2,)])


def test_wide_table_covers_every_hour_and_treatment_end_is_exclusive(spark, tiny):
    pulse_by_hour = {0: (20 + 200 + 100) / 3, 1: 50.0, 12: 80.0}
    wide_df = JOBS["hourly_wide_table"](spark, tiny).filter("icustay_id = 1")
    assert_rows_equal(
        wide_df.select("hour_in", "pulse", "ventilated", "on_vasopressor"),
        [(hour, pulse_by_hour.get(hour), hour == 0, hour == 11) for hour in range(13)],
    )


def test_timeline_orders_simultaneous_events_by_kind(spark, tiny):
    timeline_df = JOBS["subject_timeline"](spark, tiny).filter(
        "subject_id = 1 AND event_no <= 5"
    )
    kinds = ["admission", "chart", "icu_in", "treatment_start", "lab"]
    assert_rows_equal(
        timeline_df.select("event_no", "kind", "gap_seconds"),
        zip(range(1, 6), kinds, [None, 0.0, 0.0, 0.0, 1800.0], strict=True),
    )


def test_organ_scores_at_thresholds(spark, tmp_path):
    daily_measurements = [
        {
            "Thrombocyte count": [150, 9999],
            "Bile pigment": [1, 2],
            "Mean arterial pressure": [70],
        },
        {
            "Alertness score": [15, 5],
            "Serum creatinine": [3.5],
            "Mean arterial pressure": [69],
        },
    ]
    readings = [
        (at(24 * day), name, value)
        for day, measurements in enumerate(daily_measurements)
        for name, values in measurements.items()
        for value in values
    ]
    readings += [
        (at(hour), "Oxygen share", fio2) for hour in (1, 25) for fio2 in (0.4, 0.5)
    ]
    readings += [
        (at(5), "Arterial O₂ tension", 100),
        (at(29) + TICK, "Arterial O₂ tension", 84),
    ]
    labels = sorted({name for _, name, _ in readings})
    tables = {
        "patients": TABLES["patients"],
        "admissions": TABLES["admissions"],
        "icustays": [(1, 1, 10, "A", at(0), at(50))],
        "d_items": enumerate(labels),
        "variable_ranges": [(name, 0, 0, 1, 999, 999) for name in labels],
        "drug_durations": [(1, "vasopressor", 1, at(48), at(60))],
        "chartevents": [
            (0, 1, 1, t, t, labels.index(name), str(v), 1) for t, name, v in readings
        ],
    }
    source = write_delivery(
        tmp_path, **{name: to_row_dicts(name, *rows) for name, rows in tables.items()}
    )
    assert_rows_equal(
        JOBS["daily_organ_scores"](spark, source),
        [
            (1, 0, 0, 2, None, None, 2, 0, 4),
            (1, 1, None, None, 3, 4, 0, 1, 8),
            (1, 2, None, None, None, None, None, 3, 3),
        ],
    )


@pytest.mark.parametrize(
    ("job", "options", "sums"),
    [
        ("hourly_vitals", "", [60, 80, 220]),
        ("hourly_vitals", "--keep-unitless", [60, 80, 80, 220]),
        ("hourly_vitals", "--one-item-per-label", [19.5, 60, 220]),
        ("hourly_labs", "--lookback-hours 8", [30, 50, 100]),
    ],
)
def test_cli_passes_options_to_job(spark, tiny, tmp_path, job, options, sums):
    main(["run", job, tiny, "--output", str(tmp_path / "out"), *options.split()])
    output_df = read_table(spark, str(tmp_path / "out"))
    assert_rows_equal(
        output_df.select("value_sum"), [(float(value),) for value in sums]
    )


def test_selects_cohort_from_precomputed_static_table(spark, tiny, tmp_path):
    static_rows = [
        {"icustay_id": n, "age": 14.0 + n, "visit": 1, "icudur": 99} for n in range(2)
    ]
    save_table(
        create_df(spark, schemas.STATIC_VARIABLES, static_rows),
        str(tmp_path / "static"),
    )
    path_args = [
        "--static-table",
        str(tmp_path / "static"),
        "--output",
        str(tmp_path / "out"),
    ]
    main(["run", "cohort", tiny, *path_args])
    assert_rows_equal(
        read_table(spark, path_args[-1]).select("icustay_id", "icudur"), [(1, 99)]
    )
