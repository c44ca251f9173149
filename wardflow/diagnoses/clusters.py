"""Cluster diagnosis codes by their co-occurrence in admissions."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from wardflow.operators.components import connected_components
from wardflow.operators.joins import lookup_join
from wardflow.operators.sizing import shuffle_partitions
from wardflow.preparation.codes import select_admission_codes
from wardflow.sources.workspace import materialize

# Admissions with more codes than this are oversized. Pair generation skips them where possible
# and otherwise splits them into tiles.
_TILE_SIDE = 256


def code_clusters(
    diagnoses: DataFrame, min_shared: int = 2, min_jaccard: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Return each code's cluster, cluster size and number of direct links.

    Two codes are linked if they co-occur in at least `min_shared` admissions and the Jaccard
    similarity of their admission sets is at least `min_jaccard`. Clusters are the connected
    components of the resulting graph, each labeled with its smallest code.
    """
    if min_shared < 2:
        raise ValueError("min_shared must be at least 2")
    admission_codes = materialize(select_admission_codes(diagnoses).distinct())
    admission_sizes = admission_codes.groupBy("hadm_id").agg(expr("count(*) AS size"))
    admission_codes = materialize(
        lookup_join(admission_codes, admission_sizes, ["hadm_id"])
    )
    prefixes = materialize(code_prefixes(admission_codes, min_shared, min_jaccard))
    links = materialize(
        _find_similar_code_pairs(admission_codes, prefixes, min_shared, min_jaccard)
    )
    link_counts = (
        links.selectExpr("explode(array(code_a, code_b)) AS icd9_code")
        .groupBy("icd9_code")
        .agg(expr("count(*) AS link_count"))
    )
    components = connected_components(links, "code_a", "code_b")
    cluster_sizes = components.groupBy(col("root").alias("cluster_code")).count()
    return (
        prefixes.join(components, expr("icd9_code = node"), "left")
        .selectExpr("icd9_code", "coalesce(root, icd9_code) AS cluster_code")
        .join(cluster_sizes, "cluster_code", "left")
        .join(link_counts, "icd9_code", "left")
        .selectExpr(
            "icd9_code",
            "cluster_code",
            "coalesce(count, 0) + 1 AS cluster_size",
            "coalesce(link_count, 0) AS link_count",
        )
    )


def code_prefixes(
    admission_codes: DataFrame, min_shared: int, min_jaccard: Fraction
) -> DataFrame:
    """Compute each code's cutoff for prefix filtering in the similarity join.

    A code's `n` admissions are ordered by (`size`, `hadm_id`). The `n_out` admissions at or after
    `cut` form its suffix and are excluded from pair generation. This is safe as long as the suffix
    is too small to produce a link by itself, because the first admission shared by two linked codes
    is then in both prefixes. The suffix holds all of the code's oversized admissions if that is
    safe, and otherwise only its largest admission.
    """
    sort_key = struct("size", "hadm_id")
    is_oversized = col("size") > _TILE_SIDE
    code_stats = admission_codes.groupBy("icd9_code").agg(
        expr("count(*) AS n"),
        count_if(is_oversized).alias("n_long"),
        F.min(when(is_oversized, sort_key)).alias("first_long"),
        F.max(sort_key).alias("largest"),
    )
    n_oversized = col("n_long")
    below_min_jaccard = (
        n_oversized * min_jaccard.denominator < col("n") * min_jaccard.numerator
    )
    can_skip_oversized = (n_oversized > 0) & (
        (n_oversized < min_shared) | below_min_jaccard
    )
    return code_stats.select(
        "icd9_code",
        "n",
        when(can_skip_oversized, n_oversized).otherwise(1).alias("n_out"),
        when(can_skip_oversized, col("first_long"))
        .otherwise(col("largest"))
        .alias("cut"),
    )


def tiled_pairs(
    df: DataFrame,
    group_col: str,
    size_col: str,
    member_col: str,
    block_size: int = _TILE_SIDE,
) -> DataFrame:
    """Self-join each group into ordered row pairs, suffixing non-key columns with `_a` and `_b`.

    `size_col` holds the group size. Members are hashed into blocks of about `block_size` rows. Each
    pair of blocks has its own join key, which spreads a skewed group across many tasks.
    """
    n_blocks = ceil(col(size_col) / block_size)
    row_block = pmod(xxhash64(member_col), n_blocks)
    all_blocks = explode(sequence(lit(0), n_blocks - 1))
    keys = [group_col, "_block_a", "_block_b"]

    def build_join_side(suffix: str, block_a: Column, block_b: Column) -> DataFrame:
        aliases = (
            f"{name} AS {name}{suffix}"
            for name in df.columns
            if name not in (group_col, size_col)
        )
        with_blocks = df.withColumn("_block_a", block_a).withColumn("_block_b", block_b)
        # An explicit partition count stops AQE from coalescing partitions based on the small input.
        return with_blocks.selectExpr(*keys, *aliases).repartition(
            shuffle_partitions(df), *keys
        )

    return (
        build_join_side("_a", row_block, all_blocks)
        .join(build_join_side("_b", all_blocks, row_block).hint("merge"), keys)
        .drop(*keys[1:])
    )


def _find_similar_code_pairs(
    admission_codes: DataFrame,
    prefixes: DataFrame,
    min_shared: int,
    min_jaccard: Fraction,
) -> DataFrame:
    """Find linked code pairs using an exact similarity join with length and prefix filtering.

    Pairs whose frequency ratio is below `min_jaccard` cannot be linked and are pruned. Candidates
    come only from the `code_prefixes`, so catch-all admissions containing every code usually yield
    none. For candidates that could still qualify, the co-occurrence count is completed by matching
    the suffix admissions of the code with the earlier cutoff against the other code's admissions.
    """

    def meets_thresholds(shared_count: Column) -> Column:
        union_count = col("n_a") + col("n_b") - shared_count
        is_similar = (
            shared_count * min_jaccard.denominator
            >= union_count * min_jaccard.numerator
        )
        return (shared_count >= min_shared) & is_similar

    with_cutoffs = lookup_join(
        admission_codes, prefixes, ["icd9_code"]
    ).withColumnRenamed("icd9_code", "code")
    in_prefix = struct("size", "hadm_id") < col("cut")
    candidates = materialize(
        tiled_pairs(with_cutoffs.filter(in_prefix), "hadm_id", "size", "code")
        .filter("cut_a < cut_b OR (cut_a = cut_b AND code_a < code_b)")
        .filter(meets_thresholds(least("n_a", "n_b")))
        .groupBy("code_a", "n_a", "n_out_a", "code_b", "n_b")
        .count()
        .filter(meets_thresholds(col("count") + col("n_out_a")))
    )
    suffixes = materialize(
        with_cutoffs.filter(~in_prefix).selectExpr("hadm_id", "code AS code_a")
    )
    cooccurring_codes = lookup_join(
        admission_codes, suffixes.select("hadm_id"), ["hadm_id"], "left_semi"
    )
    match_lookup = cooccurring_codes.selectExpr(
        "hadm_id", "icd9_code AS code_b", "true AS found"
    )
    return (
        lookup_join(candidates, suffixes, ["code_a"])
        .join(match_lookup, ["hadm_id", "code_b"], "left")
        .groupBy(*candidates.columns)
        .agg(count("found").alias("found"))
        .filter(meets_thresholds(col("count") + col("found")))
        .select("code_a", "code_b")
    )
