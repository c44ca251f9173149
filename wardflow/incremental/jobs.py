"""Idempotent jobs that each apply one incremental change to the table in `output`."""

from pyspark.sql import DataFrame, SparkSession

from wardflow.cleaning.ranges import item_ranges
from wardflow.functions.times import DAY
from wardflow.incremental.corrections import CurrentReadings
from wardflow.incremental.hourly import HourlyVitals
from wardflow.incremental.live import IncrementalResult
from wardflow.plans.dataset import Dataset
from wardflow.schemas import CHART_ROWS, STAYS
from wardflow.sources.delimited import read_ranges
from wardflow.sources.tables import read_table


def merge_hourly_vitals(
    spark: SparkSession,
    source: str,
    output: str,
    delivery: int,
    readings: str | None = None,
    period_days: float | None = None,
) -> DataFrame:
    """Merge a numbered delivery into hourly vitals, from Parquet `readings` or else `source`."""
    vitals = HourlyVitals(
        Dataset(spark, source), output, period_days and period_days * DAY
    )
    return _merge_delivery(vitals, delivery, readings)


def merge_corrections(
    spark: SparkSession,
    source: str,
    output: str,
    delivery: int,
    readings: str | None = None,
    period_days: float | None = None,
) -> DataFrame:
    """Merge a numbered delivery's inserts, corrections and retractions into current readings."""
    current_readings = CurrentReadings(
        Dataset(spark, source), output, period_days and period_days * DAY
    )
    return _merge_delivery(current_readings, delivery, readings)


def revise_ranges(
    spark: SparkSession, source: str, output: str, name: str, ranges: str
) -> DataFrame:
    """Apply ranges from a CSV file to the stored hourly vitals and return the changed hours."""
    dataset = Dataset(spark, source)
    revised_items = item_ranges(
        dataset.items(), read_ranges(spark, ranges), dataset.options.one_item_per_label
    )
    return HourlyVitals(dataset, output).revise_ranges(name, revised_items)


def revise_stays(
    spark: SparkSession, source: str, output: str, name: str, stays: str | None = None
) -> DataFrame:
    """Upsert stays from Parquet `stays` or else `source`, and update the hourly vitals."""
    dataset = Dataset(spark, source)
    vitals = HourlyVitals(dataset, output)
    vitals.revise_stays(
        name, read_table(spark, stays, STAYS) if stays else dataset.stays
    )
    return vitals.read()


def _merge_delivery(
    result: IncrementalResult, delivery_id: int, path: str | None
) -> DataFrame:
    raw_tables = result.data.raw
    df = (
        read_table(raw_tables.spark, path, CHART_ROWS)
        if path
        else raw_tables["chartevents"]
    )
    result.apply(delivery_id, df)
    return result.read()
