"""Reports on rows dropped during preparation and their rejection reasons."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, least

from wardflow.functions.times import HOUR, to_micros, micros_between
from wardflow.operators.unions import concatenate
from wardflow.preparation.events import VALID_CHART_ROW
from wardflow.preparation.stays import (
    EPISODE_INSIDE_STAY,
    EVENT_INSIDE_STAY,
    attach_stays,
)
from wardflow.series.hourly import aggregate_hourly


def chart_rejects(chartevents: DataFrame, stays: DataFrame) -> DataFrame:
    """Return the raw readings rejected by `chart_events`, with the first matching `reason`."""
    reason = """CASE
        WHEN error = 1 THEN 'error_flag'
        WHEN valuenum IS NULL THEN 'no_number'
        WHEN intime IS NULL THEN 'no_stay'
        WHEN charttime IS NULL THEN 'no_time'
        WHEN outtime IS NULL THEN 'open_stay'
        WHEN charttime < intime THEN 'before_stay'
        WHEN charttime > outtime THEN 'after_stay'
        END AS reason"""
    raw_columns = (
        "row_id",
        "subject_id",
        "icustay_id",
        "charttime",
        "itemid",
        "value",
        "valueuom",
    )
    joined = attach_stays(chartevents, stays, how="left")
    return joined.selectExpr(*raw_columns, reason).filter("reason IS NOT NULL")


def episode_losses(durations: DataFrame, stays: DataFrame) -> DataFrame:
    """Count episodes and in-stay hours by treatment and `outcome` of the stay containment filter."""
    outcome = f"""CASE
        WHEN intime IS NULL THEN 'no_stay'
        WHEN starttime IS NULL OR endtime IS NULL OR outtime IS NULL THEN 'missing_time'
        WHEN {EPISODE_INSIDE_STAY} THEN 'kept'
        WHEN overlap > 0 THEN 'crosses_stay'
        ELSE 'outside_stay' END AS outcome"""
    hours_in_stay = "if(outcome IN ('kept', 'crosses_stay'), overlap, 0)"
    overlap_micros = micros_between(
        greatest("starttime", "intime"), least("endtime", "outtime")
    )
    return (
        attach_stays(durations, stays, how="left")
        .withColumn("overlap", overlap_micros / to_micros(HOUR))
        .groupBy("treatment", expr(outcome))
        .agg(
            expr("count(*) AS episode_count"),
            expr("sum(greatest(overlap, 0)) AS overlap"),
        )
        .selectExpr(
            "treatment", "outcome", "episode_count", f"{hours_in_stay} AS hours_in_stay"
        )
    )


def stage_counts(
    chartevents: DataFrame, stays: DataFrame, clean_events: DataFrame
) -> DataFrame:
    """Return the row count at each stage from raw readings to hourly vitals.

    Stages up to 'in_stay' are counted in one column-pruned pass over the raw rows, and the rest in
    one pass over the cleaned events. 'imputed' therefore differs from 'in_stay' if cleaning drops
    or duplicates a row.
    """
    projected = chartevents.select(
        "icustay_id", "charttime", expr(VALID_CHART_ROW).alias("valid")
    )
    before_cleaning = attach_stays(projected, stays, how="left").agg(
        expr("count(*) AS raw"),
        expr("count_if(valid) AS valid"),
        expr(f"count_if(valid AND {EVENT_INSIDE_STAY}) AS in_stay"),
    )
    hourly_counts = aggregate_hourly(
        clean_events,
        expr("count(*) AS events"),
        expr(
            "count(value) FILTER (WHERE valueuom IS NOT NULL AND NOT isnan(value)) AS whole"
        ),
    )
    after_cleaning = hourly_counts.agg(
        expr("coalesce(sum(events), 0) AS imputed"),
        expr("coalesce(sum(whole), 0) AS complete"),
        expr("count_if(whole > 0) AS hourly"),
    )
    unpivoted = (
        df.unpivot([], None, "stage", "row_count")
        for df in (before_cleaning, after_cleaning)
    )
    return concatenate(*unpivoted)
