"""Suggest variable mappings for items that have no matching range.

Cleaning looks up an item's range by exact label, so "Pulse Rate" does not match the range for "Pulse
rate". Each unmapped item is compared with the items that do have a range, using three similarity
scores from 0 to 1: label, most common unit and value distribution. The readings are scanned once
and aggregated into a histogram of distinct values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    size,
    struct,
    translate,
    when,
)

from wardflow.cleaning.outliers import is_implausible
from wardflow.cleaning.ranges import normalize_name, deduplicate_ranges
from wardflow.functions.numbers import is_finite
from wardflow.operators.joins import dimension_join
from wardflow.operators.ordered import BY_MAGNITUDE, Total, with_running_totals
from wardflow.sources.workspace import materialize

WEIGHTS = {"label_score": 0.4, "unit_score": 0.2, "value_score": 0.4}

# The neutral score used when a similarity cannot be computed.
UNKNOWN = 0.5

# Score thresholds: a label or value match alone can reach POSSIBLE, while LIKELY requires both.
POSSIBLE, LIKELY = 0.55, 0.8

# The number of readings at which an item's value similarity gets half of its full weight.
HALF_EVIDENCE_COUNT = 5

# A range is rejected if it would replace more than MAX_REPLACED_SHARE of an item's values. It is
# reported as a conflict if the label similarity is still at least SAME_LABEL.
MAX_REPLACED_SHARE, SAME_LABEL = 0.25, 0.75

_QUANTILES = [(step + 0.5) / 20 for step in range(20)]


def suggest_variables(
    events: DataFrame, items: DataFrame, ranges: DataFrame
) -> DataFrame:
    """Return one row per item without a range, with its best-matching `variable` and scores.

    `confidence` is 'likely', 'possible', 'conflict' (the label matches but the values do not) or
    'none', for which the variable and scores are null. `replaced_share` is the exact fraction of
    the item's values, in any unit, that the variable's range would replace.
    """
    histogram = materialize(events.groupBy("itemid", "valueuom", "value").count())
    profiles = materialize(
        items.join(_profile_item_values(histogram), "itemid", "left")
    ).select(
        "itemid",
        "label",
        coalesce("value_count", lit(0)).alias("value_count"),
        _normalize_unit(coalesce("usual_unit", "unitname")).alias("unit"),
        "quantiles",
    )
    variables = deduplicate_ranges(ranges)
    unmapped = profiles.join(variables, "label", "left_anti")
    references = variables.join(profiles, "label", "left").selectExpr(
        "label AS variable",
        "valid_low",
        "valid_high",
        "unit AS known_unit",
        "quantiles AS known",
    )
    metric_cols = (*WEIGHTS, "replaced_share")
    confidence_sql = f"""CASE
        WHEN replaced_share > {MAX_REPLACED_SHARE}
            THEN if(label_score >= {SAME_LABEL}, 'conflict', NULL)
        WHEN score >= {LIKELY} THEN 'likely'
        WHEN score >= {POSSIBLE} THEN 'possible' END"""
    is_plausible = f"score >= {POSSIBLE} OR label_score >= {SAME_LABEL}"
    candidates = materialize(
        _score_candidates(_generate_candidates(unmapped, references))
    ).filter(is_plausible)
    best_matches = (
        candidates.join(
            _compute_replacement_rates(histogram, candidates),
            ["itemid", "variable"],
            "left",
        )
        .withColumn("confidence", expr(confidence_sql))
        .filter("confidence IS NOT NULL")
        .groupBy("itemid")
        .agg(
            F.max(struct("score", "variable", "confidence", *metric_cols)).alias("best")
        )
        .select("itemid", "best.*")
    )
    return (
        unmapped.join(best_matches, "itemid", "left")
        .fillna({"confidence": "none"})
        .select(
            "itemid",
            "label",
            "value_count",
            "variable",
            "confidence",
            "score",
            *metric_cols,
        )
    )


def _profile_item_values(histogram: DataFrame) -> DataFrame:
    """Compute each item's most common unit, and the count and exact quantiles of its finite values."""
    finite_values = histogram.filter(is_finite(col("value")))
    totals = (
        finite_values.groupBy("itemid", "valueuom")
        .agg(F.sum("count").alias("n"))
        .groupBy("itemid")
        .agg(
            expr("sum(n) value_count"),
            expr("max(struct(n, valueuom)).valueuom usual_unit"),
        )
    )
    running_totals = {"rank": Total.sum(col("count"))}
    ranked = with_running_totals(
        finite_values, ["itemid"], col("value"), BY_MAGNITUDE, running_totals
    )
    quantiles = [
        f"min(if(rank >= {q}D * value_count, value, NULL))" for q in _QUANTILES
    ]
    return (
        dimension_join(ranked, materialize(totals), ["itemid"])
        .groupBy(*totals.columns)
        .agg(array(*map(expr, quantiles)).alias("quantiles"))
    )


def _compute_replacement_rates(
    histogram: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Compute the fraction of each item's values that each candidate's range would replace."""
    pairs = candidates.select(
        "itemid", "variable", "valid_low", "valid_high"
    ).distinct()
    replaced_count = F.sum(when(is_implausible(), col("count")).otherwise(0))
    return (
        dimension_join(
            histogram.filter("value IS NOT NULL"), materialize(pairs), ["itemid"]
        )
        .groupBy("itemid", "variable")
        .agg((replaced_count / F.sum("count")).alias("replaced_share"))
    )


def _normalize_unit(unit: Column) -> Column:
    """Lower-case and drop spaces and dots, so "mm Hg" matches "mmHg" and "Deg. C" matches "Deg C"."""
    return nullif(translate(lower(unit), " .", ""), lit(""))


def _trigrams(label_col: str) -> Column:
    padded = concat(lit("^"), normalize_name(coalesce(label_col, lit(""))), lit("$"))
    return array_distinct(regexp_extract_all(padded, lit("(?s)(?=(...))")))


def _generate_candidates(unmapped: DataFrame, references: DataFrame) -> DataFrame:
    """Pair each unmapped item with the reference variables that share its unit or a label trigram."""

    def explode_blocking_keys(
        df: DataFrame, label_col: str, unit_col: str
    ) -> DataFrame:
        blocking_keys = array_append(
            _trigrams(label_col), concat(lit("unit:"), unit_col)
        )
        return df.withColumn("clue", explode(blocking_keys))

    keyed_items = explode_blocking_keys(unmapped, "label", "unit")
    keyed_references = explode_blocking_keys(references, "variable", "known_unit")
    return keyed_items.join(keyed_references, "clue").drop("clue").distinct()


def _score_candidates(candidates: DataFrame) -> DataFrame:
    item_grams = _trigrams("label")
    ref_grams = _trigrams("variable")
    # Distance between the two distributions, scaled by the reference's spread. The median quantile
    # difference is robust to data entry errors and to a minority of values in another unit.
    distance_sql = f"sort_array(zip_with(quantiles, known, (a, b) -> abs(a - b)))[{len(_QUANTILES) // 2}]"
    spread_sql = "element_at(known, -2) - element_at(known, 2)"
    similarity = expr(f"exp(-{distance_sql} / ({spread_sql} + 1e-9))")
    count_weight = col("value_count") / (col("value_count") + HALF_EVIDENCE_COUNT)
    score_cols = {
        "label_score": 2
        * size(array_intersect(item_grams, ref_grams))
        / (size(item_grams) + size(ref_grams)),
        "unit_score": expr("double(unit = known_unit)"),
        "value_score": UNKNOWN + (similarity - UNKNOWN) * count_weight,
    }
    score = sum(
        coalesce(name, lit(UNKNOWN)) * weight for name, weight in WEIGHTS.items()
    )
    return candidates.withColumns(score_cols).withColumn("score", score)
