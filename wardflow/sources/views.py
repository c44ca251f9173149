"""Ad hoc queries over prepared tables."""

from collections.abc import Mapping, Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession


def sql_over_views(
    spark: SparkSession, tables: Mapping[str, DataFrame], sql: str
) -> DataFrame:
    """Build a DataFrame from `sql`, with each table registered by name as a temporary view.

    The views are dropped once the query has been analysed. A name clash with an existing
    temporary view raises an error, so the caller's views are never replaced.
    """
    with ExitStack() as stack:
        for name, df in tables.items():
            df.createTempView(name)
            stack.callback(spark.catalog.dropTempView, name)
        return spark.sql(sql)


def first_rows(
    df: DataFrame, count: int, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the first `count` rows by `order_by`, or arbitrary rows if no order is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(count)
