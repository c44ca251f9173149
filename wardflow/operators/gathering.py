"""Repartition once for several downstream steps, scaling the partition count with input size."""

import math

from pyspark.sql import Column, DataFrame

from wardflow.operators.sizing import source_bytes

# Target on-disk bytes per task. Readings expand about 30x while being grouped and sorted.
TASK_BYTES = 4 * 1024 * 1024
_MAX_PARTITIONS = 20_000
_UNKNOWN_BYTES = 2**63 - 1


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by non-skewed `keys`, so joins and aggregations on them avoid a shuffle."""
    return df.repartition(*_estimate_partition_count(df), *keys)


def repartition_by_range(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Range-partition by `keys`, so aggregations whose keys include them avoid a shuffle."""
    return df.repartitionByRange(*_estimate_partition_count(df), *keys)


def _estimate_partition_count(df: DataFrame) -> list[int]:
    """Return `[num_partitions]`, or `[]` to use Spark's default if the size is small or unknown."""
    size_bytes = source_bytes(df)
    num_partitions = math.ceil(size_bytes / TASK_BYTES)
    if (
        size_bytes >= _UNKNOWN_BYTES
        or num_partitions <= df.sparkSession.sparkContext.defaultParallelism
    ):
        return []
    return [min(num_partitions, _MAX_PARTITIONS)]
