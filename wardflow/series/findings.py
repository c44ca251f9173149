"""Detection of clinical findings in single-variable time series."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lag,
    lit,
    min_by,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.window import WindowSpec

from wardflow.functions.times import (
    HOUR,
    MICROSECOND,
    MINUTE,
    to_micros,
    micros_between,
    period_number,
    shift,
)
from wardflow.operators.ordered import (
    STAY_BLOCK_WIDTH,
    Total,
    as_of_join,
    with_trailing_totals,
)


def min_per_timestamp(readings: DataFrame) -> DataFrame:
    """Return the minimum `value` per stay and `charttime`."""
    return readings.groupBy("icustay_id", "charttime").agg(
        F.min("value").alias("value")
    )


def find_low_runs(
    readings: DataFrame,
    threshold: float,
    max_gap: timedelta = 2 * HOUR,
    min_length: timedelta = 30 * MINUTE,
) -> DataFrame:
    """Find runs of consecutive points below `threshold` that last at least `min_length`.

    A gap longer than `max_gap` ends a run. Points are partitioned into time blocks no wider than
    either limit. Within a block, only a high point (at or above `threshold`) can end a run, and a
    run between two high points is too short to qualify. Each block therefore reduces to at most
    three segments: before, between and after its high points. Only these segments are shuffled
    for the per-stay window.
    """
    block_width = min(max_gap, min_length, STAY_BLOCK_WIDTH)
    if block_width <= timedelta(0):
        raise ValueError("max_gap and min_length must be positive")
    charttime = col("charttime")
    block_window = Window.partitionBy("icustay_id", "block")
    high_value_time = when(col("value") >= threshold, charttime)
    segment_label = (
        when(charttime < F.min(high_value_time).over(block_window), "before")
        .when(charttime > F.max(high_value_time).over(block_window), "after")
        .otherwise("between")
    )
    segments = (
        min_per_timestamp(readings)
        .withColumn("block", period_number(charttime, block_width))
        .withColumn("part", segment_label)
        .groupBy("icustay_id", "block", "part")
        .agg(
            expr("min(charttime) AS since"),
            expr("max(charttime) AS until"),
            expr("count(*) AS points"),
            expr("min(value) AS lowest"),
            (F.max("value") < threshold).alias("low"),
        )
    )
    stay_window = Window.partitionBy("icustay_id").orderBy("since")
    return (
        segments.withColumn("breaks", _run_start_flag(stay_window, max_gap))
        .withColumn("run", F.sum("breaks").over(stay_window))
        .filter("low")
        .groupBy("icustay_id", "run")
        .agg(
            expr("min(since) AS run_start"),
            expr("max(until) AS run_end"),
            expr("sum(points) AS point_count"),
            expr("min(lowest) AS lowest_value"),
        )
        .filter(micros_between("run_start", "run_end") >= to_micros(min_length))
        .drop("run")
    )


def _run_start_flag(window: WindowSpec, max_gap: timedelta) -> Column:
    gap_micros = micros_between(lag("until").over(window), "since")
    return when(
        lag("low").over(window) & (gap_micros <= to_micros(max_gap)), 0
    ).otherwise(1)


def find_first_rise(
    readings: DataFrame, min_rise: float = 0.3, lookback: timedelta = 48 * HOUR
) -> DataFrame:
    """Find each stay's peak value and its first value at least `min_rise` above baseline.

    The baseline is the minimum value in the preceding `lookback` window.
    """
    timestamp_stats = readings.groupBy("icustay_id", "charttime").agg(
        expr("min(value) AS low"), expr("max(value) AS high")
    )
    # Emit two rows per timestamp: one feeds the rolling minimum, and the other looks up the
    # baseline a microsecond earlier, so a reading is excluded from its own baseline.
    null_double = lit(None).cast("double")
    row_pair = array(
        struct(col("charttime").alias("at"), "low", null_double.alias("high")),
        struct(
            shift("charttime", -MICROSECOND).alias("at"),
            null_double.alias("low"),
            "high",
        ),
    )
    exploded = timestamp_stats.select("icustay_id", "charttime", inline(row_pair))
    aggregates = {"baseline": Total.min(col("low"))}
    with_baseline = with_trailing_totals(
        exploded, ["icustay_id"], "at", lookback, aggregates
    )
    rise_time = when(expr("round(high - baseline, 6)") >= min_rise, col("charttime"))
    return with_baseline.groupBy("icustay_id").agg(
        F.min(rise_time).alias("onset_time"),
        min_by("high", rise_time).alias("onset_value"),
        min_by("baseline", rise_time).alias("baseline"),
        F.max("high").alias("peak_value"),
    )


def join_labs_to_last_pressure(
    lab_events: DataFrame, pressures: DataFrame, max_age: timedelta = 4 * HOUR
) -> DataFrame:
    """As-of join each lab draw to the latest pressure at or before it, up to `max_age` old."""
    lab_draws = lab_events.groupBy("icustay_id", "charttime").agg(
        expr("count(*) AS result_count")
    )
    time_micros = unix_micros("charttime")
    joined = as_of_join(
        lab_draws,
        min_per_timestamp(pressures),
        ["icustay_id"],
        time_micros,
        time_micros,
        STAY_BLOCK_WIDTH,
    )
    recent_match = when(
        time_micros - col("match.at") <= to_micros(max_age), col("match")
    )
    return joined.select(
        *lab_draws.columns,
        recent_match["charttime"].alias("pressure_time"),
        recent_match["value"].alias("pressure"),
    )
