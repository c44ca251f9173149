"""Mine frequent itemsets of diagnosis codes level by level, treating each admission as a basket.

An itemset can only be frequent if its prefix is, so each level extends only the previous level's
frequent itemsets (Apriori; Agrawal and Srikant, 1994). Spark's FP-growth has no itemset size limit:
a few admissions with the same thirty codes would make it enumerate a billion itemsets.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count_distinct, expr, size

from wardflow.operators.joins import lookup_join
from wardflow.operators.unions import concatenate
from wardflow.preparation.codes import select_admission_codes
from wardflow.sources.workspace import materialize


def find_frequent_itemsets(
    diagnoses: DataFrame,
    max_size: int = 4,
    min_count: int = 3,
    min_support: Fraction = Fraction(1, 100),
) -> DataFrame:
    """Return frequent itemsets of 2 to `max_size` codes, with their admission count and lift."""
    if max_size < 2:
        raise ValueError("max_size must be at least 2")
    admission_codes = select_admission_codes(diagnoses)
    n_admissions = admission_codes.select("hadm_id").distinct().count()
    is_frequent = col("admission_count") >= max(
        min_count, math.ceil(min_support * n_admissions)
    )
    support = col("admission_count") / n_admissions

    code_counts = admission_codes.groupBy("icd9_code").agg(
        count_distinct("hadm_id").alias("admission_count")
    )
    frequent_codes = materialize(
        code_counts.filter(is_frequent).withColumn("share", support)
    )
    candidates = _extend_itemsets(
        materialize(_build_baskets(admission_codes, frequent_codes))
    )
    levels = []
    for _ in range(2, max_size + 1):
        candidates = _extend_itemsets(candidates)
        itemset_counts = candidates.groupBy("chosen", "expected").agg(
            F.sum("copies").alias("admission_count")
        )
        levels.append(materialize(itemset_counts.filter(is_frequent)))
        candidates = lookup_join(
            candidates, levels[-1].select("chosen"), ["chosen"], "left_semi"
        )
    return concatenate(*levels).select(
        array_join("chosen", "+").alias("codes"),
        size("chosen").alias("set_size"),
        "admission_count",
        (support / col("expected")).alias("lift"),
    )


def _build_baskets(admission_codes: DataFrame, frequent_codes: DataFrame) -> DataFrame:
    """Build a basket of frequent codes per admission, each with an empty itemset to extend.

    Basket size is bounded regardless of data volume: at most (mean codes per admission /
    `min_support`) codes are frequent. Identical baskets are deduplicated and counted in `copies`.
    """
    return (
        lookup_join(admission_codes, frequent_codes, ["icd9_code"])
        .groupBy("hadm_id")
        .agg(expr("sort_array(collect_set(struct(icd9_code, share))) AS remaining"))
        .filter("size(remaining) > 1")
        .groupBy("remaining")
        .agg(expr("count(*) AS copies"))
        .selectExpr("*", "cast(array() AS array<string>) AS chosen", "1D AS expected")
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each itemset by one code, producing a row for every later code in its basket.

    `expected` is the itemset's expected support if its codes were independent.
    """
    return itemsets.selectExpr(
        "*", "posexplode(remaining) AS (position, next)"
    ).selectExpr(
        "array_append(chosen, next.icd9_code) AS chosen",
        "expected * next.share AS expected",
        "slice(remaining, position + 2, size(remaining)) AS remaining",
        "copies",
    )
