"""Schema enforcement for source data, with columns resolved by name."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, StructField, StructType, TimestampNTZType

from wardflow.functions.numbers import parse_number
from wardflow.functions.times import (
    calendar_day,
    midnight,
    parse_time,
    wall_clock_as_utc,
)
from wardflow.schemas import DATE, DOUBLE, TEXT, TIME

# Conversions for which a cast would be too lenient or would use the session's time zone.
_CONVERSIONS = {
    (TEXT, DOUBLE): parse_number,
    (TEXT, TIME): parse_time,
    (TimestampNTZType(), TIME): wall_clock_as_utc,
    (DATE, TIME): midnight,
    (TIME, DATE): calendar_day,
}


class SchemaError(ValueError):
    """Raised when a required column is missing from a source or is duplicated."""


def conform_to_schema(
    df: DataFrame, schema: StructType, source_name: str = "the table"
) -> DataFrame:
    """Select the schema's columns by name, ignoring case and order, and cast them to its types.

    Extra columns are dropped, and values that cannot be converted become null. A missing column
    raises `SchemaError` instead of being filled with nulls. Duplicate columns also raise it.
    """
    if df.schema == schema:
        return df
    fields_by_name: dict[str, list[StructField]] = {
        name.lower(): [] for name in schema.names
    }
    for field in df.schema:
        fields_by_name.get(field.name.lower(), []).append(field)
    if missing := [name for name, fields in fields_by_name.items() if not fields]:
        raise SchemaError(f"{source_name} lacks the column(s) {', '.join(missing)}")
    if duplicates := [
        name for name, fields in fields_by_name.items() if len(fields) > 1
    ]:
        raise SchemaError(
            f"{source_name} repeats the column(s) {', '.join(duplicates)}"
        )
    return df.select(
        *(
            _cast_field(fields_by_name[target.name.lower()][0], target.dataType).alias(
                target.name
            )
            for target in schema
        )
    )


def parse_times(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert string, date or TIMESTAMP_NTZ columns to timestamps; malformed values become null."""
    return df.withColumns(
        {name: _cast_field(df.schema[name], TIME) for name in columns}
    )


def _cast_field(field: StructField, target_type: DataType) -> Column:
    column = col(f"`{field.name}`")
    if field.dataType == target_type:
        return column
    converter = _CONVERSIONS.get((field.dataType, target_type))
    return converter(column) if converter else column.try_cast(target_type)
