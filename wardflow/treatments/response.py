"""Aggregate readings around drug starts and by ventilation status."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit, unix_micros

from wardflow.functions.times import HOUR, MICROSECOND, shift
from wardflow.operators.intervals import merge_intervals
from wardflow.operators.joins import lookup_join
from wardflow.operators.ordered import (
    STAY_BLOCK_WIDTH,
    Total,
    as_of_join,
    with_trailing_totals,
)
from wardflow.operators.unions import concatenate
from wardflow.sources.workspace import materialize

START_KEYS = ("icustay_id", "drug", "starttime")
PHASE_COLUMNS = ("ventilated", "since", "until", "undecided")
SUM_KEYS = ("variable", "ventilated", "icustay_id")


def compute_start_response(
    episodes: DataFrame, readings: DataFrame, span: timedelta = 2 * HOUR
) -> DataFrame:
    """Count and average a stay's readings in the `span` before and after each distinct drug start.

    Joining starts to readings would produce a Cartesian product within each stay, which is costly
    for large stays. Instead, probe rows pick up the trailing totals at the end of both windows.
    """
    window_ends = array(
        shift("starttime", -MICROSECOND), shift("starttime", span - MICROSECOND)
    )
    probes = (
        episodes.select(*START_KEYS)
        .distinct()
        .withColumn("charttime", explode(window_ends))
    )
    combined = concatenate(_sum_readings(readings, "icustay_id", "charttime"), probes)
    totals = {"n": Total.sum(col("n")), "total": Total.sum(col("total"))}
    with_totals = with_trailing_totals(
        combined, ["icustay_id"], "charttime", span, totals
    )
    before = "FILTER (WHERE charttime < starttime)"
    after = "FILTER (WHERE charttime >= starttime)"
    return (
        with_totals.filter("starttime IS NOT NULL")
        .groupBy(*START_KEYS)
        .agg(
            expr(f"coalesce(max(n) {before}, 0) AS count_before"),
            expr(f"max(total / n) {before} AS mean_before"),
            expr(f"coalesce(max(n) {after}, 0) AS count_after"),
            expr(f"max(total / n) {after} AS mean_after"),
        )
    )


def build_ventilation_courses(episodes: DataFrame) -> DataFrame:
    """Merge each stay's episodes into courses with a 1-based `number` and materialize them."""
    valid_episodes = episodes.filter("starttime < endtime")
    return materialize(
        merge_intervals(valid_episodes, ["icustay_id"], "starttime", "endtime")
    )


def build_ventilation_phases(
    stays: DataFrame, courses: DataFrame, max_courses: int
) -> DataFrame:
    """Return one row per stay and phase on or off the ventilator, with `PHASE_COLUMNS` added.

    A stay's phases cover all time without overlap; a null bound means unbounded. Using them in
    place of the stays assigns each reading its phase without an extra join. To keep the existing
    join linear, a stay with more than `max_courses` courses gets a single `undecided` phase.
    """
    skewed_stays = courses.filter(col("number") == max_courses + 1).select("icustay_id")
    non_skewed_courses = lookup_join(courses, skewed_stays, ["icustay_id"], "left_anti")
    on_phases = non_skewed_courses.selectExpr(
        "icustay_id", "true ventilated", "starttime since", "endtime until"
    )
    gap_starts = non_skewed_courses.selectExpr(
        "icustay_id", "number", "endtime AS since"
    )
    gap_ends = non_skewed_courses.selectExpr(
        "icustay_id", "number - 1 AS number", "starttime AS until"
    )
    off_phases = gap_starts.join(gap_ends, ["icustay_id", "number"], "full").drop(
        "number"
    )
    phases = concatenate(
        on_phases, off_phases, skewed_stays.withColumn("undecided", lit(True))
    )
    return stays.join(phases, "icustay_id", "left").fillna(
        False, ["ventilated", "undecided"]
    )


def aggregate_by_phase(readings: DataFrame) -> DataFrame:
    """Count and sum readings by `SUM_KEYS`, keeping each reading only in its matching phase.

    Expects readings joined to all phases of their stay from `build_ventilation_phases`. Readings
    in an undecided phase are also grouped by timestamp (`instant`, which is otherwise null).
    """
    in_phase = readings.filter(
        "(since <= charttime) IS NOT FALSE AND (charttime < until) IS NOT FALSE"
    )
    with_instant = in_phase.withColumn(
        "instant", expr("if(undecided, charttime, NULL)")
    )
    return _sum_readings(with_instant, *SUM_KEYS, "instant")


def resolve_undecided_phases(sums: DataFrame, courses: DataFrame) -> DataFrame:
    """Resolve the undecided rows from `aggregate_by_phase` with an as-of join on course start."""
    materialized = materialize(sums)
    matched = as_of_join(
        materialized.filter("instant IS NOT NULL"),
        courses.select("icustay_id", "starttime", "endtime"),
        ["icustay_id"],
        unix_micros("instant"),
        unix_micros("starttime"),
        STAY_BLOCK_WIDTH,
    )
    resolved = (
        matched.withColumn("ventilated", expr("(instant < match.endtime) IS TRUE"))
        .groupBy(*SUM_KEYS)
        .agg(expr("sum(n) AS n"), expr("sum(total) AS total"))
    )
    return concatenate(materialized.filter("instant IS NULL"), resolved)


def readings_by_ventilation(sums: DataFrame) -> DataFrame:
    """Roll up per-stay sums to counts and a mean for each variable and ventilation status."""
    return sums.groupBy("variable", "ventilated").agg(
        expr("sum(n) AS reading_count"),
        expr("count(*) AS stay_count"),
        expr("sum(total) / sum(n) AS value_mean"),
    )


def _sum_readings(readings: DataFrame, *keys: str) -> DataFrame:
    return readings.groupBy(*keys).agg(
        expr("count(*) AS n"), expr("sum(value) AS total")
    )
