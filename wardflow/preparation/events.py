"""Join bedside readings and lab results to stays, parse values and convert to metric units."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower

from wardflow.functions.numbers import format_decimal, parse_decimal, parse_number
from wardflow.functions.units import (
    EXACT_PLACES,
    UNIT_RULES,
    UnitRule,
    case_by_rule,
    classify_unit,
)
from wardflow.preparation.stays import (
    LOOKBACK_HOURS,
    join_with_lookback,
    join_within_stay,
)
from wardflow.schemas import EVENTS

NOT_FLAGGED_AS_ERROR = "error IS DISTINCT FROM 1"
VALID_CHART_ROW = f"{NOT_FLAGGED_AS_ERROR} AND valuenum IS NOT NULL"


def filter_valid_chart_rows(chartevents: DataFrame) -> DataFrame:
    """Keep readings that are not flagged as errors and have a non-null `valuenum`."""
    return chartevents.filter(VALID_CHART_ROW)


def filter_valid_lab_rows(labevents: DataFrame) -> DataFrame:
    """Keep results with a positive `valuenum`, excluding NaN, which Spark orders above zero."""
    return labevents.filter("valuenum > 0 AND NOT isnan(valuenum)")


def parse_values(events: DataFrame) -> DataFrame:
    """Parse the string column `value` as a double. Unparseable values become null."""
    return events.withColumn("value", parse_number(col("value")))


def normalize_units(
    events: DataFrame, rules: Sequence[UnitRule] = UNIT_RULES
) -> DataFrame:
    """Convert `value` and `valueuom` using the first matching rule. Other units are unchanged."""
    rule_col = col("_rule")
    value = col("value")
    unit = col("valueuom")
    converted_columns = {
        "value": case_by_rule(
            rule_col, lambda rule: rule.convert(value), rules
        ).otherwise(value),
        "valueuom": case_by_rule(rule_col, lambda rule: rule.unit, rules).otherwise(
            unit
        ),
    }
    return _with_unit_rule(events, rules).withColumns(converted_columns).drop("_rule")


def convert_units_exactly(
    df: DataFrame, rules: Sequence[UnitRule] = UNIT_RULES
) -> DataFrame:
    """Keep rows that match a unit rule and convert their string values using decimal arithmetic.

    `value` becomes a decimal with scale 15, and `value_text` is its shortest plain-notation string.
    """
    rule_col, value = col("_rule"), col("value")
    converted_columns = {
        "value": case_by_rule(
            rule_col, lambda rule: rule.convert_exactly(value), rules
        ),
        "valueuom": case_by_rule(rule_col, lambda rule: rule.unit, rules),
    }
    return (
        _with_unit_rule(df, rules)
        .filter(rule_col.isNotNull())
        .withColumn("value", parse_decimal(value))
        .withColumns(converted_columns)
        .withColumn("value_text", format_decimal(value, EXACT_PLACES))
        .drop("_rule")
    )


def _with_unit_rule(df: DataFrame, rules: Sequence[UnitRule]) -> DataFrame:
    """Add `_rule` in two steps, so the unit is lowercased once rather than once per pattern."""
    lowercased = df.withColumn("_rule", lower("valueuom"))
    return lowercased.withColumn("_rule", classify_unit(col("_rule"), rules))


def to_events(joined: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Build parsed, unit-converted events from raw rows already joined to their stay."""
    return normalize_units(parse_values(joined)).select(*EVENTS.names, *carry)


def to_distinct_events(joined: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Build events and deduplicate after conversion. Null equals null and NaN equals NaN."""
    return to_events(joined, carry).distinct()


def chart_events(
    chartevents: DataFrame, stays: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Return valid readings within their stay, in metric units. Duplicates are kept.

    Values are parsed from the entered text, not taken from the source's `valuenum`. `carry` lists
    extra reading or stay columns to keep.
    """
    return to_events(
        join_within_stay(filter_valid_chart_rows(chartevents), stays), carry
    )


def lab_events(
    labevents: DataFrame,
    stays: DataFrame,
    lookback_hours: float = LOOKBACK_HOURS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return deduplicated, positive-valued lab results per stay, in metric units.

    Lab results have no stay ID, and those drawn shortly before a stay describe its baseline, so
    one result can match multiple stays. `carry` lists extra stay columns to keep.
    """
    joined = join_with_lookback(filter_valid_lab_rows(labevents), stays, lookback_hours)
    return to_distinct_events(joined, carry)


def events_for_items(events: DataFrame, itemids: Collection[int]) -> DataFrame:
    """Filter events to the given items. The predicate is pushed down to the raw table scan."""
    return events.filter(col("itemid").isin(list(itemids)))
