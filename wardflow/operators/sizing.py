"""Size checks for choosing between a small-input plan and one that scales to any input size."""

from pyspark.sql import DataFrame

# Dimension tables (items, ranges, code groups) up to this on-disk size are always broadcast.
MAX_DIMENSION_BYTES = 1024 * 1024


def source_bytes(df: DataFrame) -> int:
    """Return the total stored size of the sources that `df` reads, using only metadata.

    This is an upper bound if `df` has no more rows than its sources. Spark's own estimate
    multiplies the sizes of both sides of a join, so it greatly overestimates small join results.
    A source of unknown size is treated as very large here too.
    """
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )


def is_broadcastable(df: DataFrame, copies: int = 1) -> bool:
    """Whether so many copies of the sources are within `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        copies * source_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions for the session of `df`."""
    return df.sparkSession._jconf.numShufflePartitions()


def collect_pivot_values(df: DataFrame, column: str) -> list[str]:
    """Collect the sorted, distinct, non-null values of a low-cardinality column for a pivot.

    Like Spark's own pivot, this raises above `spark.sql.pivotMaxValues` instead of truncating.
    """
    max_values = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    rows = df.select(column).dropna().distinct().orderBy(column).take(max_values + 1)
    if len(rows) > max_values:
        raise ValueError(
            f"{column} has more than {max_values} values; raise spark.sql.pivotMaxValues"
        )
    return [value for (value,) in rows]
