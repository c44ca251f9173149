"""Daily organ failure scores based on the SOFA score (Vincent et al., 1996)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    greatest,
    lit,
    unix_micros,
    when,
    zeroifnull,
)

from wardflow import vocabulary as names
from wardflow.functions.times import HOUR, hours_between, to_micros
from wardflow.operators.ordered import STAY_BLOCK_WIDTH, as_of_join
from wardflow.operators.unions import concatenate
from wardflow.treatments.transitions import pivot_treated_hours

OXYGEN_RATIO = "oxygen ratio"
ROOM_AIR_FIO2 = 0.21
ON_VASOPRESSOR_SCORE = 3

# Organ system -> (variable, comparison operator, thresholds). Each threshold met adds one point.
ORGAN_SCALES = {
    "clotting": (names.PLATELETS, "<", (150, 100, 50, 20)),
    "liver": (names.BILIRUBIN, ">=", (1.2, 2, 6, 12)),
    "kidney": (names.CREATININE, ">=", (1.2, 2, 3.5, 5)),
    "brain": (names.GCS_SCORE, "<", (15, 13, 10, 6)),
    "lung": (OXYGEN_RATIO, "<", (400, 300, 200, 100)),
    "circulation": (names.MEAN_PRESSURE, "<", (70,)),
}
MEASURED_VARIABLES = tuple(
    variable for variable, _, _ in ORGAN_SCALES.values() if variable != OXYGEN_RATIO
)

_STAY_DAY_KEYS = ["icustay_id", "day_in"]


def compute_oxygen_ratios(
    pao2_readings: DataFrame, fio2_readings: DataFrame
) -> DataFrame:
    """Divide each PaO2 by the latest FiO2 in the preceding four hours, defaulting to room air."""
    time_micros = unix_micros("charttime")
    valid_fio2 = fio2_readings.filter("NOT replaced AND value > 0").select(
        "icustay_id", "charttime", "value"
    )
    joined = as_of_join(
        pao2_readings,
        valid_fio2,
        ["icustay_id"],
        time_micros,
        time_micros,
        STAY_BLOCK_WIDTH,
    )
    fio2 = when(
        time_micros - col("match.at") <= to_micros(4 * HOUR), col("match.value")
    )
    ratio = F.round(col("value") / fio2.otherwise(ROOM_AIR_FIO2), 6)
    return joined.withColumns({"variable": lit(OXYGEN_RATIO), "value": ratio}).drop(
        "match"
    )


def compute_daily_scores(
    cohort: DataFrame,
    readings: DataFrame,
    ratios: DataFrame,
    treatment_intervals: DataFrame,
) -> DataFrame:
    """Compute each organ system's score and their total, per stay and day since ICU admission.

    A score is the number of thresholds met by the day's worst value, or null if there is no value.
    Imputed values are ignored, and results from before the stay are assigned to its first day.
    `readings` and `ratios` must include the stay's `intime`.
    """

    def score_organ(
        variable: str, comparison: str, thresholds: tuple[float, ...]
    ) -> Column:
        points = sum(
            expr(f"int(value {comparison} {threshold}D)") for threshold in thresholds
        )
        return F.max(when((col("variable") == variable) & ~col("replaced"), points))

    day_in = greatest(floor(hours_between("intime", "charttime") / 24), lit(0))
    scores = (
        concatenate(readings, ratios)
        .groupBy("icustay_id", day_in.alias("day_in"))
        .agg(
            *(score_organ(*scale).alias(organ) for organ, scale in ORGAN_SCALES.items())
        )
    )
    vasopressor_days = (
        pivot_treated_hours(treatment_intervals, {"supported": names.ANY_VASOPRESSOR})
        .selectExpr("icustay_id", "hour_in DIV 24 AS day_in", "supported")
        .distinct()
    )
    return (
        cohort.selectExpr(
            "icustay_id", "explode(sequence(0L, icudur DIV 24)) AS day_in"
        )
        .join(scores, _STAY_DAY_KEYS, "left")
        .join(vasopressor_days, _STAY_DAY_KEYS, "left")
        .withColumn(
            "circulation", expr(f"if(supported, {ON_VASOPRESSOR_SCORE}, circulation)")
        )
        .select(
            *_STAY_DAY_KEYS,
            *ORGAN_SCALES,
            sum(zeroifnull(organ) for organ in ORGAN_SCALES).alias("total"),
        )
    )
