"""Tests for frequent itemsets and code clusters on admissions that stress the pruning logic."""

import random
from collections import defaultdict
from fractions import Fraction
from math import comb

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.comparison import assert_matches_sql, assert_rows_equal, to_sorted_rows
from tests.deliveries import to_row_dicts, write_delivery
from tests.frames import create_df
from wardflow import schemas
from wardflow.definitions import get_reference_sql
from wardflow.diagnoses import jobs
from wardflow.diagnoses.clusters import code_clusters, code_prefixes, tiled_pairs
from wardflow.diagnoses.frequent_sets import find_frequent_itemsets


def make_diagnosis_rows(admissions) -> list[tuple]:
    return [
        (1, hadm_id, 1, code)
        for hadm_id, codes in enumerate(admissions)
        for code in codes
    ]


def test_itemset_size_is_capped_at_four_for_identical_large_admissions(spark):
    codes = [f"{i:02d}" for i in range(30)]
    itemsets_df = find_frequent_itemsets(
        create_df(spark, schemas.DIAGNOSES, make_diagnosis_rows([codes] * 3))
    )
    expected = [(size, 3, 1.0, comb(30, size)) for size in (2, 3, 4)]
    assert_rows_equal(
        itemsets_df.groupBy("set_size", "admission_count", "lift").count(), expected
    )


def test_itemset_requires_one_percent_support(spark):
    admissions = ["ba"] * 7 + ["cd"] * 6 + ["e"] * 687
    itemsets_df = find_frequent_itemsets(
        create_df(spark, schemas.DIAGNOSES, make_diagnosis_rows(admissions))
    )
    assert_rows_equal(itemsets_df, [("a+b", 2, 7, 100.0)])


def test_link_requires_two_shared_admissions_and_min_jaccard_similarity(spark):
    admissions = ["ab"] * 2 + ["a"] * 8 + ["cd"] * 2 + ["c"] * 9 + ["ef"]
    singletons = [(code, code, 1, 0) for code in "cdef"]
    clusters_df = code_clusters(
        create_df(spark, schemas.DIAGNOSES, make_diagnosis_rows(admissions))
    )
    assert_rows_equal(clusters_df, [("a", "a", 2, 1), ("b", "a", 2, 1), *singletons])


@pytest.mark.parametrize("catch_alls", [1, 2])
def test_finds_links_through_admissions_containing_all_codes(
    spark, tmp_path, catch_alls
):
    rng = random.Random(catch_alls)
    codes = [f"{i:03d}" for i in range(120)]
    admissions = [rng.sample(codes, rng.randint(1, 4)) for _ in range(300)] + [
        codes
    ] * catch_alls
    source = write_delivery(
        tmp_path,
        diagnoses_icd=to_row_dicts("diagnoses_icd", *make_diagnosis_rows(admissions)),
    )
    assert_matches_sql(
        jobs.diagnosis_clusters(spark, source),
        source,
        get_reference_sql("diagnosis_clusters"),
    )


def test_tiled_pairs_distributes_large_admissions_across_partitions(spark):
    members_df = spark.range(6000).selectExpr(
        "id % 2 AS hadm_id", "3000 AS size", "id DIV 2 AS code"
    )
    pairs_df = tiled_pairs(members_df, "hadm_id", "size", "code").filter(
        "code_a < code_b"
    )
    partition_sizes = [
        count
        for _, count in to_sorted_rows(pairs_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 2 * comb(3000, 2)
    assert max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.parametrize(
    ("short", "n_out", "cut"), [(9, 2, (3000, 0)), (8, 1, (3000, 1))]
)
def test_code_prefix_prunes_largest_admissions_below_one_fifth_of_total(
    spark, short, n_out, cut
):
    members_df = spark.range(2 + short).selectExpr(
        "id AS hadm_id", "'a' AS icd9_code", "if(id < 2, 3000, 5) AS size"
    )
    prefixes_df = code_prefixes(members_df, 2, Fraction(1, 5)).select(
        "n", "n_out", "cut.*"
    )
    assert_rows_equal(prefixes_df, [(2 + short, n_out, *cut)])


@pytest.mark.usefixtures("at_scale")
def test_pruned_admissions_still_count_towards_links(spark):
    rng = random.Random(5)
    codes = [f"{i:03d}" for i in range(330)]
    admissions = [rng.sample(codes, size) for size in (260, 280, 280)]
    admissions += [
        codes[start : start + 3] for start in rng.choices(range(330), k=1200)
    ]
    admissions_by_code = defaultdict(set)
    for _, hadm_id, _, code in make_diagnosis_rows(admissions):
        admissions_by_code[code].add(hadm_id)

    def count_links(hadm_ids: set) -> int:
        other_sets = (
            other for other in admissions_by_code.values() if other is not hadm_ids
        )
        return sum(
            len(hadm_ids & other) >= max(2, len(hadm_ids | other) / 5)
            for other in other_sets
        )

    clusters_df = code_clusters(
        create_df(spark, schemas.DIAGNOSES, make_diagnosis_rows(admissions))
    )
    expected = [
        (code, count_links(hadm_ids)) for code, hadm_ids in admissions_by_code.items()
    ]
    assert_rows_equal(clusters_df.select("icd9_code", "link_count"), expected)
