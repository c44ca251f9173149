"""Column expressions for parsing, formatting and validating free-text numeric values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, greatest, least, lit, when

# A plain cast also accepts Java literals, so it would parse "98.6F" or "3d" as numbers.
_FINITE_PATTERN = r"(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_NUMBER_PATTERN = rf"\A *[+-]?(?:{_FINITE_PATTERN}|(?i:inf|infinity)) *\z"
_NAN_PATTERN = r"\A *[+-]?(?i:nan) *\z"


def parse_number(text: Column) -> Column:
    """Parse text as a double, accepting signs, exponents, NaN and Infinity; null if invalid."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double")).when(
        text.rlike(_NAN_PATTERN), math.nan
    )


def parse_decimal(text: Column) -> Column:
    """Parse text as an exact decimal(20,8); null if it is invalid, non-finite or too large."""
    # Check the magnitude first so that an extreme exponent is never expanded digit by digit.
    magnitude = F.abs(parse_number(text))
    return (
        when(magnitude < 1e-9, "0")
        .when(magnitude < 1e13, text)
        .try_cast("decimal(20,8)")
    )


def format_decimal(number: Column, scale: int) -> Column:
    """Format a decimal without an exponent, trailing zeros or trailing point: "37", "0", "-0.5"."""
    return call_function("format_number", number, lit("0." + "#" * scale))


def is_finite(number: Column) -> Column:
    """Check that a number is neither infinite nor NaN, which Spark sorts above all other values."""
    return F.abs(number) < math.inf


def finite_or_null(number: Column) -> Column:
    """Replace non-finite values with null so that aggregates skip them.

    Filtering on a parsed number instead would evaluate the parsing expression again.
    """
    return when(is_finite(number), number)


def clamp(number: Column, low: float, high: float) -> Column:
    """Clamp a non-null number to the range [`low`, `high`]."""
    return greatest(least(number, lit(high)), lit(low))


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))
