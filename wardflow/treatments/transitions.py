"""Treatment state transitions and restarts."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
)

from wardflow.functions.times import HOUR, MICROSECOND, to_micros, micros_between, shift
from wardflow.series.stay_hours import (
    STAY_HOUR_KEYS,
    explode_stay_hours,
    pivot_treatments,
)


def flag_course_restarts(
    courses: DataFrame, max_gap: timedelta = 48 * HOUR
) -> DataFrame:
    """Compute the gap between each course and the next, and flag restarts within `max_gap`."""
    keys = ["icustay_id", "treatment", "course_no"]
    next_courses = courses.selectExpr(
        "icustay_id",
        "treatment",
        "course_no - 1 AS course_no",
        "starttime AS next_start",
    )
    gap_micros = micros_between("endtime", "next_start")
    return courses.join(next_courses, keys, "left").select(
        *keys,
        "starttime",
        "endtime",
        (gap_micros / to_micros(HOUR)).alias("pause_hours"),
        coalesce(gap_micros <= to_micros(max_gap), lit(False)).alias("restarted"),
    )


def pivot_treated_hours(
    clipped_episodes: DataFrame, flags: Mapping[str, str]
) -> DataFrame:
    """Pivot the output of `clip_episodes_to_stays` into hourly flags with `pivot_treatments`.

    Episodes that continue past the stay are extended by one microsecond to cover its end
    timestamp, which may be the only instant in the stay's last hour.
    """
    end = when(col("goes_on"), shift("endtime", MICROSECOND)).otherwise(col("endtime"))
    return pivot_treatments(clipped_episodes.withColumn("endtime", end), flags)


def label_hourly_transitions(
    cohort: DataFrame,
    clipped_episodes: DataFrame,
    treatments: Sequence[str],
    horizon_hours: int = 4,
) -> DataFrame:
    """Label each stay, hour and treatment as 'onset', 'wean', 'stay_on' or 'stay_off'.

    An hour is on treatment if one of the `clipped_episodes` overlaps it. It is an onset or a wean
    if that state changes within the next `horizon_hours`. Every hour has a row. If the stay ends
    within the horizon, the row is `censored` and its label reflects only the observed hours.
    """
    flags = {f"on_{index}": treatment for index, treatment in enumerate(treatments)}
    lookahead = (
        Window.partitionBy("icustay_id")
        .orderBy("hour_in")
        .rowsBetween(0, horizon_hours)
    )

    def label_transition(flag: str) -> Column:
        label_if_on = when(bool_and(flag).over(lookahead), "stay_on").otherwise("wean")
        label_if_off = when(bool_or(flag).over(lookahead), "onset").otherwise(
            "stay_off"
        )
        label = when(col(flag), label_if_on).otherwise(label_if_off)
        return struct(lit(flags[flag]).alias("treatment"), label.alias("transition"))

    censored = col("hour_in") + horizon_hours > col("icudur")
    return (
        explode_stay_hours(cohort)
        .join(
            pivot_treated_hours(clipped_episodes, flags), list(STAY_HOUR_KEYS), "left"
        )
        .fillna(False, subset=list(flags))
        .withColumn("transitions", array(*map(label_transition, flags)))
        .select(*STAY_HOUR_KEYS, inline("transitions"), censored.alias("censored"))
    )
