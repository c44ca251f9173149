"""Tests for numeric, time and unit conversion functions against hand-computed values."""

from datetime import date, datetime
from decimal import Decimal
from math import inf, nan

from pyspark.sql.functions import col

from tests.comparison import assert_rows_equal
from tests.deliveries import TICK, at
from tests.frames import create_df
from wardflow.functions import numbers, times
from wardflow.functions.units import UNIT_RULES, UnitRule
from wardflow.preparation.events import (
    convert_units_exactly,
    normalize_units,
    parse_values,
)


def check(spark, schema, expression, cases):
    """Assert that `expression` returns the expected result for each case.

    Each case is a tuple of input values in `schema` order, followed by the expected result.
    """
    input_df = create_df(spark, schema, [case[:-1] for case in cases])
    assert_rows_equal(input_df.withColumn("result", expression), cases)


def test_parse_number(spark):
    valid_cases = {" 72 ": 72.0, "7.2e+01": 72.0, "+.5": 0.5, "5.": 5.0, "1e999": inf}
    special_cases = {"nan": nan, "-NAN": nan, "inf": inf, " -Infinity": -inf}
    invalid_inputs = [
        None,
        "",
        " ",
        ".",
        "98.6F",
        "3d",
        "0x1p3",
        "85,0",
        ">94",
        "7 2",
        "72\n",
        "٧٢",
        "1e",
    ]
    cases = [
        *valid_cases.items(),
        *special_cases.items(),
        *((text, None) for text in invalid_inputs),
    ]
    check(spark, "text string", numbers.parse_number(col("text")), cases)


def test_parse_decimal_rounds_half_away_from_zero_and_handles_extreme_exponents(spark):
    cases = [
        ("0.000000005", Decimal("0.00000001")),
        ("-0.000000005", Decimal("-0.00000001")),
        (" 7.2e+01 ", Decimal(72)),
        ("999999999999.5", Decimal("999999999999.5")),
        ("0e50", Decimal(0)),
        ("1e-999999999", Decimal(0)),
        *((text, None) for text in ("1e12", "1e999999999", "NaN", "-Inf", "x", None)),
    ]
    check(spark, "text string", numbers.parse_decimal(col("text")), cases)


def test_parse_time(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    cases = [
        ("2024-03-10 02:30:00", dst_gap_time),
        (" 2024-03-10T02:30 ", dst_gap_time),
        ("2024-03-10 02:30:00.000001", dst_gap_time + TICK),
        ("2024-03-10T04:30:00+02:00", dst_gap_time),
        ("2024-03-10 02:30:00 UTC", dst_gap_time),
        ("2024-03-10", datetime(2024, 3, 10)),
        *(
            (text, None)
            for text in ("unknown", "2024-02-30", "2024", "10:00:00", "now", "", None)
        ),
    ]
    check(spark, "text string", times.parse_time(col("text")), cases)


def test_hours_between_truncates_elapsed_hours_toward_zero(spark):
    cases = [
        (at(10.99), at(11.01), 0),
        (at(0), at(12) - TICK, 11),
        (at(0), at(100), 100),
        (at(1.9), at(0), -1),
        (at(0), None, None),
    ]
    check(spark, "a timestamp, b timestamp", times.hours_between("a", "b"), cases)


def test_timestamps_floor_to_hour_and_day_including_before_epoch(spark):
    hour_start, _ = times.hour_bounds(times.period_number("t", times.HOUR))
    pre_epoch = datetime(1969, 12, 31, 23, 30)
    check(
        spark,
        "t timestamp",
        hour_start,
        [(at(11) - TICK, at(10)), (pre_epoch, pre_epoch.replace(minute=0))],
    )
    check(
        spark,
        "t timestamp",
        times.calendar_day("t"),
        [(at(0), at(0).date()), (pre_epoch, pre_epoch.date())],
    )


def test_completed_years(spark):
    cases = [
        (date(2009, 3, 10), date(2024, 3, 9), 14),
        (date(2009, 3, 10), date(2024, 3, 10), 15),
        (date(2008, 2, 29), date(2023, 2, 28), 14),
        (date(1724, 1, 1), date(2024, 1, 1), 300),
        (date(2024, 6, 1), date(2024, 1, 1), -1),
        (None, date(2024, 1, 1), None),
    ]
    check(spark, "born date, day date", times.completed_years("born", "day"), cases)


def test_unit_rules(spark):
    cases = {
        ("16", "oz"): (0.45359237, "kg"),
        ("32", "lbs/OZ"): (0.90718474, "kg"),
        ("150", "LBS"): (68.0388555, "kg"),
        ("150", "lb"): (150.0, "lb"),
        ("98.6", "Deg. F"): (37.0, "Deg C"),
        ("100", "?F"): (37.777777777777778, "Deg C"),
        ("100", "°F"): (100.0, "°F"),
        ("70", "Inch"): (177.8, "cm"),
        ("10", "in"): (25.4, "cm"),
        ("70", "in "): (70.0, "in "),
        ("70", "min"): (70.0, "min"),
        ("5", None): (5.0, None),
        ("abc", "oz"): (None, "kg"),
    }
    raw_df = create_df(spark, "value string, valueuom string", cases)
    assert_rows_equal(normalize_units(parse_values(raw_df)), cases.values())
    assert_rows_equal(
        normalize_units(normalize_units(parse_values(raw_df))), cases.values()
    )


def test_normalize_units_accepts_custom_rule(spark):
    grams_rule = UnitRule("grams", ("g",), "kg", Decimal(1), divisor=1000)
    weights_df = create_df(
        spark, "value double, valueuom string", [(3500.0, "G"), (16.0, "oz")]
    )
    assert_rows_equal(
        normalize_units(weights_df, (*UNIT_RULES, grams_rule)),
        [(3.5, "kg"), (0.45359237, "kg")],
    )


def test_exact_conversion(spark):
    cases = {
        ("98.6", "degF"): "37",
        ("32", "degF"): "0",
        ("31.1", "degF"): "-0.5",
        ("100", "degF"): "37.777777777777778",
        ("0.00000005", "lbs"): "0.000000022679619",
        ("-0.00000005", "lbs"): "-0.000000022679619",
        ("999999999999.99999999", "in"): "2539999999999.9999999746",
        ("999999999999.99999999", "oz"): "28349523124.999999999716505",
        ("NaN", "oz"): None,
    }
    raw_df = create_df(spark, "value string, valueuom string", [*cases, ("1", "kg")])
    expected = [(text and Decimal(text), text) for text in cases.values()]
    assert_rows_equal(
        convert_units_exactly(raw_df).select("value", "value_text"), expected
    )
