"""Readers and writers for file-based and catalog tables."""

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from wardflow.schemas import TIME
from wardflow.sources.binding import conform_to_schema
from wardflow.sources.delimited import read_csv
from wardflow.sources.files import Location
from wardflow.sources.workspace import new_folder_path


def read_table(
    spark: SparkSession,
    source: str,
    schema: StructType | None = None,
    kind: str = "parquet",
) -> DataFrame:
    """Read a table and conform it to `schema` by column name, failing on a missing column.

    `kind` is either a file format such as "parquet", "csv", "orc" or "json", in which case
    `source` is a path, or "catalog", in which case it is a table name.
    """
    if kind == "catalog":
        df = spark.table(source)
    elif kind == "csv":
        df = read_csv(spark, source)
    elif kind == "parquet":
        df = spark.read.schema(read_parquet_schema(spark, source)).parquet(source)
    else:
        df = spark.read.format(kind).load(source)
    return conform_to_schema(df, schema, source) if schema else df


def read_parquet_schema(spark: SparkSession, path: str) -> StructType:
    """Return a Parquet table's schema with TIMESTAMP_NTZ columns declared as TIMESTAMP.

    Reading with this schema treats those values as UTC regardless of the session time zone, with
    no per-row conversion cost.
    """
    version = Location(spark, path).data_version()
    schema = (
        _read_cached_schema(spark, path, version)
        if version
        else spark.read.parquet(path).schema
    )
    return StructType(
        [
            StructField(f.name, TIME) if f.dataType == TimestampNTZType() else f
            for f in schema
        ]
    )


@lru_cache(maxsize=256)
def _read_cached_schema(spark: SparkSession, path: str, version: tuple) -> StructType:
    """Infer the schema, caching it per data `version` because inference runs a Spark job."""
    return spark.read.parquet(path).schema


def save_table(
    frame: DataFrame, folder: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `frame` as a new Parquet table and read it back.

    The write is atomic and never overwrites an existing table. `folder` defaults to a new folder
    in the cluster's shared workspace.
    """
    spark = frame.sparkSession
    target = Location(spark, folder or new_folder_path(spark, "table"))
    with target.creating() as staging_path:
        frame.write.parquet(staging_path, partitionBy=list(partition_by) or None)
    saved_df = spark.read.schema(frame.schema).parquet(target.path)
    return saved_df.select(*frame.columns) if partition_by else saved_df


def publish_table(
    frame: DataFrame, name: str, stay_buckets: int | None = None
) -> DataFrame:
    """Write `frame` as a new table in the session catalog and read it back.

    Tables with the same number of `stay_buckets` can be joined and grouped by stay without a
    shuffle, unless a stay is so large that it has to be split.
    """
    writer = frame.write
    if stay_buckets:
        bucket = pmod(F.hash("icustay_id"), lit(stay_buckets))
        # Rebalance to write one file per bucket while letting a skewed bucket span many tasks.
        by_bucket = (
            frame.withColumn("_bucket", bucket)
            .hint("rebalance", "_bucket")
            .drop("_bucket")
        )
        writer = by_bucket.write.bucketBy(stay_buckets, "icustay_id").sortBy(
            "icustay_id"
        )
    writer.saveAsTable(name, format="parquet")
    return frame.sparkSession.table(name)
