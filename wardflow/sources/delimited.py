"""Readers and writers for CSV files with a header row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif, to_json
from pyspark.sql.types import ArrayType, MapType, StructType

from wardflow import schemas
from wardflow.operators.sizing import source_bytes
from wardflow.sources.binding import conform_to_schema
from wardflow.sources.files import Location
from wardflow.sources.workspace import materialize

# Escape quotes by doubling them (RFC 4180); preserve surrounding whitespace and microseconds.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}

# The parser's placeholder for unquoted empty fields. By default it would also read "" as null.
_NULL_SENTINEL = "\0null\0"

_SINGLE_TASK_MAX_BYTES = 8 * 1024 * 1024
_ENDS_INSIDE_QUOTES = (
    """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1"""
)


def write_csv(frame: DataFrame, folder: str) -> None:
    """Write a new folder of CSV files, each with a header; fail if the folder exists.

    Arrays, maps and structs are serialized as JSON strings.
    """
    nested_columns = [
        f.name
        for f in frame.schema
        if isinstance(f.dataType, ArrayType | MapType | StructType)
    ]
    serialized = frame.withColumns(
        {name: to_json(name, _CSV_OPTIONS) for name in nested_columns}
    )
    with Location(frame.sparkSession, folder).creating() as staging_path:
        serialized.write.options(**_CSV_OPTIONS).csv(staging_path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    line_breaks: bool | None = None,
) -> DataFrame:
    """Read a CSV file or folder as strings and conform it to `schema`, if given, by header name.

    Malformed fields become null and no record is dropped. All files in a folder must have the same
    header; a mismatch fails the job rather than being read by position.

    Large files are split across tasks unless they have multiline fields (`line_breaks`), which a
    parallel scan detects if the argument is omitted. Multiline and gzipped files are not
    splittable, so large ones are materialized to Parquet once to parallelize downstream work.
    """
    lines = spark.read.text(path)
    is_large = source_bytes(lines) > _SINGLE_TASK_MAX_BYTES
    if line_breaks is None:
        line_breaks = not is_large or not lines.filter(_ENDS_INSIDE_QUOTES).isEmpty()
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=line_breaks, enforceSchema=False
    )
    raw_df = reader.csv(path, nullValue=_NULL_SENTINEL)
    if is_large and (line_breaks or path.endswith(".gz")):
        raw_df = materialize(raw_df)
    return conform_to_schema(raw_df, schema, path) if schema else raw_df


def read_ranges(spark: SparkSession, path: str) -> DataFrame:
    """Read the manually maintained CSV of valid ranges; non-numeric bounds become null."""
    return read_csv(spark, path, schemas.RANGES)


def read_text_events(
    spark: SparkSession, path: str, line_breaks: bool | None = None
) -> DataFrame:
    """Load readings from CSV; malformed fields and empty units become null."""
    events = read_csv(spark, path, schemas.TEXT_EVENTS, line_breaks)
    return events.withColumn("valueuom", nullif("valueuom", lit("")))
