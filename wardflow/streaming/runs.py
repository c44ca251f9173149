"""Streaming queries that apply raw rows to an incremental result.

Rows can be duplicated or arrive days late, and none may be dropped, so no watermark could ever
evict Spark's streaming state: the executors would hold the full history. Each job therefore
keeps its state in its own table, to which each micro-batch appends only its delta.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardflow.incremental.live import IncrementalResult
from wardflow.plans.dataset import Dataset
from wardflow.schemas import RAW_TABLES
from wardflow.sources.binding import conform_to_schema
from wardflow.sources.files import Location
from wardflow.sources.tables import read_parquet_schema


@dataclass(frozen=True)
class StreamConfig:
    """Input, output and trigger settings for a streaming job.

    Parquet files land in `feeds`, in one subfolder per raw table. If `every` is set, the job polls
    at that interval until it is stopped. Otherwise it processes the available files and exits.
    """

    feeds: str
    output: str
    files_per_batch: int | None = None
    every: timedelta | None = None
    period: timedelta | None = None

    def feed(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read a raw table as a stream, failing fast if existing files are missing a column."""
        folder = f"{self.feeds}/{table_name}"
        schema = RAW_TABLES[table_name]
        has_files = any(Location(spark, f"{folder}/[^_.]*").matching_names())
        reader = spark.readStream.schema(
            read_parquet_schema(spark, folder) if has_files else schema
        )
        # By default, Spark ignores files more than a week older than the newest one it has seen.
        reader = reader.option("maxFileAge", "36500d")
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return conform_to_schema(reader.parquet(folder), schema, folder)

    def to_end(
        self, result_cls: type[IncrementalResult], source: str, df: DataFrame
    ) -> DataFrame:
        """Run a stream from its last checkpoint until it terminates and return the result.

        Spark cannot prune columns through `foreachBatch`, so `df` should have only those needed.
        """
        result = result_cls(Dataset(df.sparkSession, source), self.output, self.period)
        query = start_stream(result, df, self.every)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return result.read()


def start_stream(
    result: IncrementalResult, df: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Start a streaming query that applies each micro-batch of `df` to `result` as a delivery.

    The checkpoint is stored in the result's folder. On restart, Spark replays the unfinished batch
    with the same ID, which the result applies idempotently, so no rows are lost or double-counted.
    """
    checkpoint = Location(df.sparkSession, f"{result.folder}/progress")
    if result.table.deliveries() and not checkpoint.exists():
        # Batch IDs would restart at 0, so new batches would be skipped as already applied.
        raise ValueError(
            f"{result.folder} holds deliveries that did not come from this stream"
        )
    writer = df.writeStream.foreachBatch(
        lambda rows, batch_id: result.apply(batch_id, rows)
    )
    if every:
        writer = writer.trigger(processingTime=f"{every.total_seconds()} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start(checkpointLocation=checkpoint.path)
