"""Time series indexed by hours since ICU admission, starting at hour 0.

`readings` and `episodes` must include the stay's `intime`. After the first aggregation a stay has
at most one row per variable and hour, regardless of sampling rate, so later steps can safely
partition by stay.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    lead,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from wardflow.functions.times import HOUR, MICROSECOND, hours_between, shift
from wardflow.operators.unions import concatenate

STAY_HOUR_KEYS = ("icustay_id", "hour_in")


def aggregate_stay_hours(readings: DataFrame) -> DataFrame:
    """Compute the count, mean and sample standard deviation per stay, variable and hour.

    Lab results from before ICU admission are assigned to hour 0.
    """
    hour_in = greatest(hours_between("intime", "charttime"), lit(0))
    # Avoid floating-point error in constant groups: use the exact mean and a stddev of exactly 0.
    is_constant = "min(value) = max(value)"
    return readings.groupBy("icustay_id", "variable", hour_in.alias("hour_in")).agg(
        expr("count(*) AS value_count"),
        expr(f"if({is_constant}, min(value), avg(value)) AS value_mean"),
        expr(f"if({is_constant} AND count(*) > 1, 0, stddev_samp(value)) AS value_std"),
    )


def first_day_summary(readings: DataFrame, hours: int = 24) -> DataFrame:
    """Summarise each variable over the first `hours` hours of each stay.

    Returns the count, min, max, mean, first and last value. Readings that share the first or last
    timestamp are averaged.
    """
    timestamp_stats = (
        readings.filter(col("charttime") < shift("intime", hours * HOUR))
        .groupBy("icustay_id", "variable", "charttime")
        .agg(
            expr("count(*) AS n"),
            expr("sum(value) AS total"),
            expr("min(value) AS low"),
            expr("max(value) AS high"),
        )
    )
    return timestamp_stats.groupBy("icustay_id", "variable").agg(
        expr("sum(n) AS value_count"),
        expr("min(low) AS value_min"),
        expr("max(high) AS value_max"),
        expr("sum(total) / sum(n) AS value_mean"),
        expr("min_by(total / n, charttime) AS value_first"),
        expr("max_by(total / n, charttime) AS value_last"),
    )


def explode_stay_hours(cohort: DataFrame) -> DataFrame:
    """Explode each stay into one row per `hour_in`, from 0 to `icudur` inclusive."""
    return cohort.withColumn("hour_in", expr("explode(sequence(0L, icudur))"))


def build_forward_filled_grid(
    stay_hours: DataFrame, cohort: DataFrame, variables: DataFrame
) -> DataFrame:
    """Build a forward-filled grid with one row per stay, variable and hour.

    Hours before the first measurement use the variable's default (`impute`) value.

    Only the sparse rows are shuffled. Each series gets a sentinel row before its first hour and
    another after its last, and each row is then exploded into the hours up to the next row.
    """
    defaults = variables.agg(collect_list(struct("variable", "impute"))).scalar()
    sentinel_rows = (
        cohort.select("icustay_id", "icudur", defaults.alias("standards"))
        .select("icustay_id", "icudur", inline("standards"))
        .selectExpr(
            "icustay_id",
            "variable",
            "explode(array(-1, icudur + 1)) AS since",
            "impute AS value",
        )
    )
    measurements = stay_hours.selectExpr(
        "icustay_id", "variable", "hour_in AS since", "value_mean AS value"
    )
    series_window = Window.partitionBy("icustay_id", "variable").orderBy("since")
    return (
        concatenate(measurements, sentinel_rows)
        .withColumn("until", lead("since").over(series_window))
        .filter("until > 0")
        .withColumn("hour_in", expr("explode(sequence(greatest(since, 0), until - 1))"))
        .selectExpr(
            "icustay_id",
            "variable",
            "hour_in",
            "hour_in = since AS measured",
            "value",
            "if(since >= 0, hour_in - since, NULL) AS hours_since",
        )
    )


def pivot_variables(stay_hours: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Pivot to one row per measured stay and hour; `columns` maps output columns to variables."""
    variable = col("variable")
    mean = col("value_mean")
    return stay_hours.groupBy(*STAY_HOUR_KEYS).agg(
        *(
            F.max(when(variable == name, mean)).alias(column)
            for column, name in columns.items()
        )
    )


def pivot_treatments(episodes: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Pivot to one row per treated stay and hour; `columns` maps flag columns to treatments."""
    treatment = col("treatment")
    episode_hours = sequence(
        hours_between("intime", "starttime"),
        hours_between("intime", shift("endtime", -MICROSECOND)),
    )
    return (
        episodes.filter(expr("starttime < endtime") & treatment.isin(*columns.values()))
        .withColumn("hour_in", explode(episode_hours))
        .groupBy(*STAY_HOUR_KEYS)
        .agg(
            *(
                bool_or(treatment == name).alias(column)
                for column, name in columns.items()
            )
        )
    )


def build_wide_table(
    cohort: DataFrame,
    stay_hours: DataFrame,
    episodes: DataFrame,
    variables: Mapping[str, str],
    treatments: Mapping[str, str],
) -> DataFrame:
    """Build one row per stay and hour with demographics, variable columns and treatment flags."""
    return (
        explode_stay_hours(cohort)
        .select(*STAY_HOUR_KEYS, "gender", "age_adjusted")
        .join(pivot_variables(stay_hours, variables), list(STAY_HOUR_KEYS), "left")
        .join(pivot_treatments(episodes, treatments), list(STAY_HOUR_KEYS), "left")
        .fillna(False, subset=list(treatments))
    )


def variable_missingness(
    stay_hours: DataFrame, cohort: DataFrame, variables: DataFrame
) -> DataFrame:
    """Compute the count and share of cohort stays and hours with a measurement, per variable."""
    measured_counts = (
        stay_hours.groupBy("variable", "icustay_id")
        .count()
        .groupBy("variable")
        .agg(expr("count(*) AS stays_measured"), expr("sum(count) AS hours_measured"))
    )
    cohort_size = cohort.agg(
        expr("struct(count(*) AS stays, sum(icudur + 1) AS hours)")
    ).scalar()
    return (
        variables.select("variable")
        .join(measured_counts, "variable", "left")
        .fillna(0)
        .withColumn("stay_share", try_divide("stays_measured", cohort_size["stays"]))
        .withColumn("hour_share", try_divide("hours_measured", cohort_size["hours"]))
    )
