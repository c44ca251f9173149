"""DataFrame unions."""

from functools import partial, reduce

from pyspark.sql import DataFrame

_ALL_PARTITIONS = 2**31 - 1


def concatenate(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Use this instead of `unionByName`. Spark 4.1 skips the shuffle after a union of co-partitioned
    inputs, but does not keep them aligned if it then reuses an upstream exchange, so a downstream
    aggregation or window sees its groups split across partitions. Coalescing to more partitions
    than exist moves no data, but hides the partitioning from the planner, which prevents this
    regardless of `spark.sql.unionOutputPartitioning`.
    """
    if len(dfs) == 1:
        return dfs[0]
    inputs = (df.coalesce(_ALL_PARTITIONS) for df in dfs)
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), inputs)
