"""Shared helpers for corpus operators: document keys, text UDFs and output columns.

An operator packs the input columns into one struct, adds its intermediate columns alongside it and
unpacks the struct at the end. This prevents name collisions between input and intermediate
columns. Output columns replace input columns of the same name.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Python workers process about this much text at a time, which bounds memory for any task size.
SLICE_BYTES = 4 * 1024 * 1024


def text_or_empty(column: str = "text") -> Column:
    """Return the column as a string, with nulls replaced by the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def valid_utf8_text(column: str = "text") -> Column:
    """Return `text_or_empty` with invalid UTF-8 replaced by U+FFFD so that Python can decode it."""
    return make_valid_utf8(text_or_empty(column))


def document_key() -> Column:
    """Return a join key that sorts documents by `doc_id`, nulls last.

    Rows are the same document only if both their id and their text are equal.
    """
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        col("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def pack_row_struct(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack all columns of `df` into the struct `row` and add the given intermediate columns."""
    intermediate_columns = (column.alias(name) for name, column in columns.items())
    return df.select(struct("*").alias("row"), *intermediate_columns)


def unpack_row_struct(df: DataFrame, **output_columns: Column) -> DataFrame:
    """Unpack the struct `row` and append `output_columns`, replacing columns of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in output_columns
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in names),
        *(column.alias(name) for name, column in output_columns.items()),
    )


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch at text boundaries into slices of about `SLICE_BYTES` each."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    _, slice_starts = np.unique(
        (np.cumsum(lengths) - lengths) // SLICE_BYTES, return_index=True
    )
    offsets = [*slice_starts.tolist(), len(texts)]
    return map(slice, offsets, offsets[1:])


def apply_text_udf(func: Callable[[pa.Array], pa.Array | list], schema: str) -> Column:
    """Apply `func` to batches of texts as an Arrow UDF. It must return one value per text."""
    spark_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in text_slices(texts):
                yield pa.array(func(texts[batch_slice]), arrow_type)

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it to filter on its result.
    return arrow_udf(apply, spark_type).asNondeterministic()(valid_utf8_text())


def records(**fields: np.ndarray | pa.Array | list) -> pa.StructArray:
    """Build a struct array from arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by slicing `values` between consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
