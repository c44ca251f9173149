"""Patient flow through the care units: readmissions and occupancy."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    lead,
    lit,
    struct,
    unix_micros,
)

from wardflow.functions.times import (
    HOUR,
    MICROSECOND,
    to_micros,
    period_number,
    period_start,
    shift,
)
from wardflow.operators.intervals import merge_intervals
from wardflow.operators.ordered import MULTI_YEAR_BLOCK_WIDTH, as_of_join
from wardflow.operators.unions import concatenate

READMISSION_WINDOW_HOURS = 30 * 24


def icu_readmissions(stays: DataFrame) -> DataFrame:
    """Join each completed stay to the subject's first stay that starts after it ends."""
    outtime_micros = unix_micros("outtime")
    with_next_stay = as_of_join(
        stays.filter("outtime >= intime").select(
            "subject_id", "icustay_id", "hadm_id", "outtime"
        ),
        stays.select("subject_id", "intime", "icustay_id", "hadm_id"),
        ["subject_id"],
        probe_at=outtime_micros + 1,
        candidate_at=unix_micros("intime"),
        block_width=MULTI_YEAR_BLOCK_WIDTH,
        forward=True,
    )
    gap_hours = (col("match.at") - outtime_micros) / to_micros(HOUR)
    return with_next_stay.select(
        "icustay_id",
        "subject_id",
        col("match.icustay_id").alias("next_icustay_id"),
        gap_hours.alias("gap_hours"),
        expr("match.hadm_id = hadm_id AS same_admission"),
        coalesce(gap_hours <= READMISSION_WINDOW_HOURS, lit(False)).alias(
            "within_30_days"
        ),
    )


def care_unit_occupancy(
    stays: DataFrame, ventilation_durations: DataFrame
) -> DataFrame:
    """Count active stays, and how many are ventilated, per care unit at the start of each hour.

    Only interval start and end events are aggregated, so the cost per stay is independent of its
    length. The running sum per unit then processes at most one row per calendar hour.
    """
    episodes = ventilation_durations.filter(
        "icustay_id IS NOT NULL AND starttime < endtime"
    )
    bed_intervals = stays.selectExpr(
        "first_careunit",
        "intime AS since",
        "outtime AS until",
        "1 AS beds",
        "0 AS ventilators",
    )
    ventilation_intervals = (
        merge_intervals(episodes, ["icustay_id"], "starttime", "endtime")
        .join(stays, "icustay_id")
        .selectExpr(
            "first_careunit",
            "greatest(starttime, intime) AS since",
            "if(endtime < outtime, endtime, outtime) AS until",
            "0 AS beds",
            "1 AS ventilators",
        )
    )
    boundary_events = [
        struct(
            period_number(shift(time_col, HOUR - MICROSECOND), HOUR).alias("hour"),
            lit(sign).alias("sign"),
        )
        for time_col, sign in (("since", 1), ("until", -1))
    ]
    hourly_deltas = (
        concatenate(bed_intervals, ventilation_intervals)
        .filter("since < until")
        .select("*", inline(array(*boundary_events)))
        .groupBy("first_careunit", "hour")
        .agg(
            expr("sum(sign * beds) AS beds"),
            expr("sum(sign * ventilators) AS ventilators"),
        )
    )
    unit_window = Window.partitionBy("first_careunit").orderBy("hour")
    occupancy = hourly_deltas.withColumns(
        {
            "stay_count": F.sum("beds").over(unit_window),
            "ventilated_count": F.sum("ventilators").over(unit_window),
            "next_change": lead("hour").over(unit_window),
        }
    )
    return (
        occupancy.filter("stay_count > 0")
        .withColumn("hour", expr("explode(sequence(hour, next_change - 1))"))
        .select(
            "first_careunit",
            period_start(col("hour"), HOUR).alias("census_time"),
            "stay_count",
            "ventilated_count",
        )
    )
