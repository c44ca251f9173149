"""Time on treatment, with overlapping and duplicate episodes counted once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    greatest,
    least,
    size,
    timestamp_micros,
    when,
)

from wardflow.functions.times import (
    HOUR,
    MINUTE,
    hour_bounds,
    to_micros,
    micros_between,
)
from wardflow.operators.intervals import explode_periods, merge_intervals
from wardflow.operators.ordered import STAY_BLOCK_WIDTH, Total, with_running_totals
from wardflow.operators.sizing import collect_pivot_values


def treatment_courses(episodes: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent episodes into numbered courses per stay and treatment."""
    keys = ["icustay_id", "treatment"]
    courses = merge_intervals(
        episodes.filter("starttime < endtime"), keys, "starttime", "endtime"
    )
    return courses.withColumnsRenamed({"number": "course_no", "count": "episode_count"})


def compute_hourly_treatment_minutes(courses: DataFrame) -> DataFrame:
    """Sum the minutes on each treatment per stay, for every clock hour that a course overlaps."""
    start, end = hour_bounds(col("hour"))
    overlap_micros = micros_between(
        greatest("starttime", "windowstart"), least("endtime", "windowend")
    )
    return (
        explode_periods(courses, "starttime", "endtime", HOUR, "hour")
        .withColumns({"windowstart": start, "windowend": end})
        .groupBy("icustay_id", "treatment", "windowstart", "windowend")
        .agg((F.sum(overlap_micros) / to_micros(MINUTE)).alias("minutes_on"))
    )


def find_concurrent_drugs(episodes: DataFrame) -> DataFrame:
    """Return the first start and total duration of each set of concurrent drugs per stay.

    Start and end events are pivoted to one counter per drug. The exclusive running totals at each
    timestamp identify the drugs active since the previous one, avoiding a self-join of episodes.
    """
    valid_episodes = episodes.filter("starttime < endtime")
    counters = {
        f"drug_{n}": drug
        for n, drug in enumerate(collect_pivot_values(valid_episodes, "drug") or [""])
    }
    events = valid_episodes.selectExpr(
        "icustay_id",
        "drug",
        "stack(2, unix_micros(starttime), 1, unix_micros(endtime), -1) AS (at, change)",
    )
    drug = col("drug")
    change = col("change")
    event_time = col("at")
    deltas = events.groupBy("icustay_id", "at").agg(
        *(
            F.sum(when(drug == name, change)).alias(counter)
            for counter, name in counters.items()
        )
    )
    totals = {
        "since": Total.max(event_time),
        **{name: Total.sum(col(name)) for name in counters},
    }
    intervals = with_running_totals(
        deltas, ["icustay_id"], event_time, STAY_BLOCK_WIDTH, totals, exclusive=True
    )
    active_drugs = array_compact(
        array(*(when(col(counter) > 0, name) for counter, name in counters.items()))
    )
    return (
        intervals.withColumn("running", active_drugs)
        .filter("size(running) > 0")
        .groupBy(
            "icustay_id",
            array_join("running", "+").alias("drugs"),
            size("running").alias("drug_count"),
        )
        .agg(
            timestamp_micros(F.min("since")).alias("first_start"),
            (F.sum(event_time - col("since")) / to_micros(MINUTE)).alias(
                "total_minutes"
            ),
        )
    )
