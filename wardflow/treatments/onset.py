"""Time from ICU admission to first treatment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, desc, expr, product

from wardflow.functions.times import hours_between
from wardflow.treatments.starts import get_first_starts


def estimate_onset_curve(
    cohort: DataFrame, episodes: DataFrame, by: str = "first_careunit"
) -> DataFrame:
    """Estimate the Kaplan-Meier curve of treatment-free stays by hours since admission.

    A stay without an episode is censored at its end. Stays are pre-aggregated by hour, so the
    window functions process one row per group and hour.
    """
    hour_in = coalesce(hours_between("intime", "onset"), "icudur")
    counts = (
        cohort.join(get_first_starts(episodes), "icustay_id", "left")
        .groupBy(by, hour_in.alias("hour_in"))
        .agg(
            expr("count(onset) AS onset_count"),
            expr("count_if(onset IS NULL) AS censored_count"),
        )
    )
    window = Window.partitionBy(by)
    at_risk = expr("sum(onset_count + censored_count)").over(
        window.orderBy(desc("hour_in"))
    )
    survival = product(expr("1 - onset_count / at_risk")).over(
        window.orderBy("hour_in")
    )
    return counts.select(
        by, "hour_in", at_risk.alias("at_risk"), "onset_count", "censored_count"
    ).withColumn("free_share", survival)
