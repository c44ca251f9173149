"""Test near-duplicate groups against exact all-pairs Jaccard similarity."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    assert_matches_reference_sql,
    documents,
    edge_case_rows,
    generate_text,
)
from wardflow.llm import jobs
from wardflow.llm.minhash import SimilarityConfig, compute_minhash_signatures
from wardflow.llm.near_copies import remove_near_duplicates, find_near_duplicate_groups

pytestmark = pytest.mark.usefixtures("interpreted")


def exact_groups(rows: list[tuple], threshold_pct: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = text.encode().lower().split()
        shingles[doc_id] = {
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
        }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if (
            100 * len(shingles[a] & shingles[b])
            >= threshold_pct * len(shingles[a] | shingles[b])
            > 0
        ):
            merged_group = groups[a] | groups[b]
            groups |= dict.fromkeys(merged_group, merged_group)
    return [
        (n, len(shingles[n]), min(groups[n]), n == min(groups[n])) for n in shingles
    ]


def mutate_words(rng: random.Random, text: str, num_changes: int) -> str:
    words = text.split()
    for pos in rng.sample(range(len(words)), num_changes):
        words[pos] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_minhash_estimates_jaccard_similarity_despite_empty_bins(size):
    rng, estimates = np.random.default_rng(size), []
    for _ in range(40):
        hashes = rng.integers(-(2**63), 2**63, size)
        sig_a, sig_b = compute_minhash_signatures(
            [np.sort(hashes[size // 4 :]), np.sort(hashes[: -size // 4])], 210
        )
        assert set(sig_a) <= set(hashes)
        estimates.append(np.mean(sig_a == sig_b))
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.025)


@pytest.mark.usefixtures("at_scale")
def test_groups_match_brute_force_for_chains_dense_clusters_and_borderline_pairs(spark):
    rng = random.Random(6)
    chain = [generate_text(1, 100)]
    for _ in range(12):
        chain.append(mutate_words(rng, chain[-1], 1))
    cluster = [
        mutate_words(rng, generate_text(2, 120), rng.randint(1, 3)) for _ in range(120)
    ]
    near_duplicates = [mutate_words(rng, text, 1) for text in cluster[:60]]
    borderline = [
        generate_text(3, 24),
        generate_text(3, 21),
        generate_text(4, 23),
        generate_text(4, 20),
    ]
    short = ["a b", "A\tb ", "b a", "É", "é", "", " ", "a b c d e", "a b c d"]
    templated = [
        f"{generate_text(7, 100)} {generate_text(100 + n % 80, 15)} {n}"
        for n in range(90)
    ]
    texts = (
        templated
        + chain
        + cluster
        + near_duplicates
        + borderline
        + short
        + [generate_text(5, 40)] * 100
    )
    rows = list(zip(rng.sample(range(1000), len(texts)), texts, strict=True))
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(85), block_weight=60_000
    )
    assert_rows_equal(groups_df.drop("document"), exact_groups(rows, 85))


def test_keeps_one_row_per_group_with_edge_case_rows(spark):
    duplicate_rows = [
        (None, generate_text(908, 30)),
        (950, generate_text(904, 29_000)),
        (951, None),
    ]
    docs = documents(spark, edge_case_rows() + duplicate_rows)
    deduped_df = remove_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [(*row, "node") for row in [*edge_case_rows()[:-1], (951, None)]]
    assert_rows_equal(deduped_df.select("doc_id", "text", "node"), expected)


def test_handles_empty_input(spark):
    assert remove_near_duplicates(documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, samples):
    result = jobs.near_dedup(spark, str(samples / "sf0.001"))
    assert_matches_reference_sql(result, samples / "sf0.001", "near_dedup")
