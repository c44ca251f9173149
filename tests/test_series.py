"""Tests for hourly aggregates, grids and run/rise detection, with hand-computed expectations."""

from math import inf, nan

from pyspark.sql.functions import col

from tests.comparison import assert_rows_equal, to_sorted_rows
from tests.deliveries import TICK, at
from tests.frames import create_df
from wardflow import schemas
from wardflow.series import correlation, findings, hourly, irregular, stay_hours

HOURLY_SCHEMA = "icustay_id long, variable string, hour_in long, value_mean double"


def readings(spark, *points):
    """Build readings from (time, value) pairs for one variable in a stay spanning hours 0-100."""
    columns = "icustay_id long, variable string, intime timestamp, outtime timestamp"
    rows = [(1, "v", at(0), at(100), time, float(value)) for time, value in points]
    return create_df(spark, f"{columns}, charttime timestamp, value double", rows)


def test_hourly_windows_are_half_open_and_grouped_by_unit(spark):
    rows = [
        (at(10), 60.0, "bpm"),
        (at(11) - TICK, 80.0, "bpm"),
        (at(11), 90.0, "bpm"),
        (at(10), nan, "bpm"),
        (at(10), None, "bpm"),
        (at(10), inf, "BPM"),
        (at(10), -inf, "BPM"),
        (at(10), 5.0, None),
    ]
    events = create_df(
        spark, schemas.EVENTS, [(7, 70, 1, time, 2, *rest) for time, *rest in rows]
    )
    with_unit = [
        (7, 70, 1, 2, "bpm", at(10), at(11), 140.0, 70.0, 2),
        (7, 70, 1, 2, "bpm", at(11), at(12), 90.0, 90.0, 1),
        (7, 70, 1, 2, "BPM", at(10), at(11), nan, nan, 2),
    ]
    assert_rows_equal(hourly.hourly_values(events), with_unit)
    unitless = (7, 70, 1, 2, None, at(10), at(11), 5.0, 5.0, 1)
    assert_rows_equal(
        hourly.hourly_values(events, keep_unitless=True), [*with_unit, unitless]
    )


def test_identical_readings_have_exactly_zero_stddev(spark):
    df = readings(spark, *[(at(0.5), 0.1)] * 21, (at(-3), 0.1), (at(1), 2)).repartition(
        4
    )
    result = stay_hours.aggregate_stay_hours(df)
    assert to_sorted_rows(result) == [
        (1, "v", 0, 22, 0.1, 0.0),
        (1, "v", 1, 1, 2.0, None),
    ]


def test_grid_forward_fills_within_stay_without_backfilling(spark):
    grid = stay_hours.build_forward_filled_grid(
        create_df(spark, HOURLY_SCHEMA, [(1, "v", 1, 5.0), (1, "v", 3, 6.0)]),
        create_df(spark, "icustay_id long, icudur long", [(1, 3), (2, 0)]),
        create_df(spark, "variable string, impute double", [("v", 9.0)]),
    )
    expected = [
        (1, "v", 0, False, 9.0, None),
        (1, "v", 1, True, 5.0, 0),
        (1, "v", 2, False, 5.0, 1),
        (1, "v", 3, True, 6.0, 0),
        (2, "v", 0, False, 9.0, None),
    ]
    assert_rows_equal(grid, expected)


def test_first_and_last_values_average_readings_with_same_timestamp(spark):
    df = readings(spark, (at(-1), 1), (at(-1), 3), (at(24) - TICK, 8), (at(24), 99))
    assert_rows_equal(
        stay_hours.first_day_summary(df), [(1, "v", 3, 1.0, 8.0, 4.0, 2.0, 8.0)]
    )


def test_rolling_window_excludes_reading_exactly_six_hours_old(spark):
    df = readings(spark, (at(0), 1), (at(6) - TICK, 3), (at(6), 5), (at(6), 7))
    assert_rows_equal(
        irregular.rolling_statistics(df).drop("icustay_id", "variable"),
        [
            (at(0), 1, 1.0, 1.0, 1.0),
            (at(6) - TICK, 2, 2.0, 1.0, 3.0),
            (at(6), 3, 5.0, 3.0, 7.0),
        ],
    )


def test_time_weighted_means_cap_weights_but_not_longest_gap(spark):
    df = readings(spark, (at(80), 1), (at(80), 3), (at(80.5), 4), (at(100), 99))
    assert_rows_equal(
        irregular.time_weighted_means(df), [(1, "v", 3, 4.5, 17 / 4.5, 19.5)]
    )
    result_at_outtime = irregular.time_weighted_means(readings(spark, (at(100), 99)))
    assert_rows_equal(result_at_outtime, [(1, "v", 1, 0.0, None, 0.0)])


def test_low_run_ends_at_threshold_or_long_gap(spark):
    first_run = [(at(0), 60), (at(0), 90), (at(2), 50)]
    short_run = [(at(4) + TICK, 60), (at(4.5), 60), (at(4.6), 65)]
    second_run = [(at(4.7), 64), (at(5.2), 63), (at(5.3), 70), (at(5.4), 10)]
    runs = findings.find_low_runs(
        readings(spark, *first_run, *short_run, *second_run), 65
    )
    assert_rows_equal(
        runs, [(1, at(0), at(2), 2, 50.0), (1, at(4.7), at(5.2), 2, 63.0)]
    )


def test_baseline_is_strictly_earlier_and_within_48_hours(spark):
    in_window_df = readings(
        spark, (at(0), 1.1), (at(0), 2), (at(48), 1.4), (at(48), 0.5)
    )
    assert_rows_equal(
        findings.find_first_rise(in_window_df), [(1, at(48), 1.4, 1.1, 2.0)]
    )
    out_of_window_df = readings(spark, (at(0), 1.1), (at(48) + TICK, 1.4))
    assert_rows_equal(
        findings.find_first_rise(out_of_window_df), [(1, None, None, None, 1.4)]
    )


def test_lab_asof_join_only_matches_pressure_within_four_hour_lookback(spark):
    labs_df = readings(
        spark, (at(1) - TICK, 0), (at(1), 0), (at(5), 0), (at(5), 0), (at(5) + TICK, 0)
    )
    result = findings.join_labs_to_last_pressure(
        labs_df, readings(spark, (at(1), 70), (at(1), 60))
    )
    matched = [(1, at(1), 1, at(1), 60.0), (1, at(5), 2, at(1), 60.0)]
    assert_rows_equal(
        result, matched + [(1, t, 1, None, None) for t in (at(1) - TICK, at(5) + TICK)]
    )


def test_correlation_is_null_for_constant_variable(spark):
    series = {
        "a": lambda hour: hour,
        "B": lambda hour: -0.1 * hour,
        "c": lambda hour: 0.1,
    }
    rows = [
        (1, name, hour, float(func(hour)))
        for name, func in series.items()
        for hour in range(30)
    ]
    hourly_df = create_df(spark, HOURLY_SCHEMA, rows)
    expected = [("B", "a", 30, -1.0), ("B", "c", 30, None), ("a", "c", 30, None)]
    assert_rows_equal(correlation.compute_variable_correlations(hourly_df), expected)
    assert_rows_equal(
        correlation.compute_variable_correlations(hourly_df.filter(col("hour_in") > 0)),
        [],
    )
