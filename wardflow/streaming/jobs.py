"""Streaming jobs. Each reads static tables from `source` and the streams configured in `run`.

A job restarted with the same `run.output` resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from wardflow.incremental.hourly import HourlyVitals
from wardflow.operators.unions import concatenate
from wardflow.preparation.episodes import union_treatments
from wardflow.streaming.alerts import PressureBeforeDrug
from wardflow.streaming.board import LatestReadings
from wardflow.streaming.events import CleanChartEvents, LabEvents
from wardflow.streaming.runs import StreamConfig
from wardflow.streaming.sessions import ChartingSessions
from wardflow.streaming.starts import TreatmentStarts


def stream_clean_chart_events(
    spark: SparkSession, source: str, run: StreamConfig
) -> DataFrame:
    """Prepare and clean bedside readings as they arrive, writing each exactly once."""
    return run.to_end(
        CleanChartEvents, source, run.feed(spark, "chartevents").drop("storetime")
    )


def stream_hourly_vitals(
    spark: SparkSession, source: str, run: StreamConfig
) -> DataFrame:
    """Maintain hourly vitals. A reading updates its event-time hour however late it arrives."""
    readings = run.feed(spark, "chartevents").drop("row_id", "storetime")
    return run.to_end(HourlyVitals, source, readings).drop("last_delivery")


def stream_lab_events(spark: SparkSession, source: str, run: StreamConfig) -> DataFrame:
    """Join incoming lab results to stays and write them without duplicates."""
    return run.to_end(LabEvents, source, run.feed(spark, "labevents").drop("row_id"))


def stream_treatment_starts(
    spark: SparkSession, source: str, run: StreamConfig
) -> DataFrame:
    """Maintain hourly start counts for all ten treatments from the drug and ventilation streams."""
    drugs = run.feed(spark, "drug_durations")
    ventilation = run.feed(spark, "ventilation_durations")
    return run.to_end(TreatmentStarts, source, union_treatments(drugs, ventilation))


def stream_latest_readings(
    spark: SparkSession, source: str, run: StreamConfig
) -> DataFrame:
    """Maintain the latest and previous values of each bedside variable per stay."""
    return run.to_end(
        LatestReadings, source, run.feed(spark, "chartevents").drop("storetime")
    )


def stream_charting_sessions(
    spark: SparkSession, source: str, run: StreamConfig
) -> DataFrame:
    """Sessionize each stay's readings to reveal gaps in monitoring."""
    events = run.feed(spark, "chartevents").select(
        "icustay_id", "charttime", "valuenum", "error"
    )
    return run.to_end(ChartingSessions, source, events)


def stream_pressure_before_drug(
    spark: SparkSession, source: str, run: StreamConfig
) -> DataFrame:
    """Match low blood pressure readings with the drug starts that follow within an hour."""
    readings = run.feed(spark, "chartevents").drop("row_id", "storetime")
    combined_df = concatenate(readings, run.feed(spark, "drug_durations"))
    return run.to_end(PressureBeforeDrug, source, combined_df)
