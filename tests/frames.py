"""Test helpers for building DataFrames, overriding session config and inspecting query plans."""

import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame from rows, interpreting timestamps as UTC; missing columns are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=False))
        for r in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain`."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of the stages run in the block."""
    sc = spark.sparkContext._jsc.sc()
    tag = uuid.uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    sc.listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = (tracker.getJobInfo(job_id).get() for job_id in tracker.getJobIdsForTag(tag))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds()}
    stages.extend(sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids)


def count_shuffled_rows(stages: Iterable) -> int:
    """Return the total shuffle records written by the stages captured with `stages_run`."""
    return sum(stage.shuffleWriteRecords() for stage in stages)


def generate_pulse_readings(spark: SparkSession, num_rows: int) -> DataFrame:
    """Generate synthetic raw readings for one stay, ten items per hour from the Unix epoch."""
    return spark.range(num_rows, numPartitions=2).selectExpr(
        "id AS row_id",
        "1L AS subject_id",
        f"id div {num_rows} + 1 AS icustay_id",
        *(
            f"timestamp_seconds(id div 10 * 3600) AS {name}"
            for name in ("charttime", "storetime")
        ),
        "id % 10 + 1 AS itemid",
        "'60' AS value",
        "60d AS valuenum",
        "'bpm' AS valueuom",
        "0 AS error",
    )
