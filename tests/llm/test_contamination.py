"""Test suffix arrays and contamination matches against brute-force reference implementations."""

import random
import re

import numpy as np
import pytest

from tests.comparison import assert_rows_equal
from tests.frames import create_df
from tests.llm.corpus import (
    assert_matches_reference_sql,
    documents,
    edge_case_rows,
    generate_text,
)
from wardflow.llm import jobs
from wardflow.llm.contamination import (
    find_contamination,
    leaked_items,
    remove_contaminated,
)
from wardflow.llm.suffix_arrays import SuffixArray

BENCHMARK_SCHEMA = "item_id string, text string"


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def expected_matches(text: str | None, items: set[tuple], window: int) -> list[tuple]:
    doc_words, matches = tokenize(text), []
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        starts = (
            (i, j)
            for j, word in enumerate(item_words)
            for i, w in enumerate(doc_words)
            if w == word
        )
        for i, j in starts:
            length = max(
                n
                for n in range(len(item_words) - j + 1)
                if doc_words[i : i + n] == item_words[j : j + n]
            )
            if length >= min(window, len(item_words)) and not (
                i and j and doc_words[i - 1] == item_words[j - 1]
            ):
                matches.append((i, length, item_id, j))
    return sorted(matches, key=lambda match: (*match[:2], match[2] or "", match[3]))


@pytest.mark.parametrize("alphabet", [1, 3, 2**22])
def test_suffixes_are_sorted(alphabet):
    rng = random.Random(alphabet)
    for size in (0, 1, 2, 50, 200):
        symbols = [rng.randrange(alphabet) for _ in range(size)] * 3 + [alphabet]
        expected = sorted(range(len(symbols)), key=lambda start, s=symbols: s[start:])
        assert SuffixArray(np.array(symbols)).order.tolist() == expected


@pytest.mark.parametrize("block_bytes", [2**23, 300])
def test_finds_all_maximal_matches_with_offsets(spark, block_bytes):
    rng = random.Random(5)

    def random_text(num_words: int) -> str:
        return "".join(
            rng.choice("aAbéÉ") + rng.choice(" _-\n") for _ in range(num_words)
        )

    rows = (
        [(n, random_text(n % 40)) for n in range(80)]
        + [(80, "a " * 300)]
        + edge_case_rows()
    )
    items = [(str(n), random_text(n)) for n in (2, 3, 4, 9, 14, 20)]
    items += [
        items[-1],
        ("run", "a " * 12),
        (None, generate_text(905, 6)),
        ("null", None),
        ("none", "?!"),
    ]

    def build_expected_row(doc_id, text):
        matches = expected_matches(text, set(items), 4)
        matched_positions = {
            pos for start, length, *_ in matches for pos in range(start, start + length)
        }
        return (
            doc_id,
            len(tokenize(text)),
            matches,
            len(matched_positions),
            max([0, *(m[1] for m in matches)]),
        )

    result = find_contamination(
        documents(spark, rows),
        create_df(spark, BENCHMARK_SCHEMA, items),
        4,
        block_bytes,
    )
    assert_rows_equal(
        result.select("doc_id", "n_words", "matches", "n_hit", "longest_match"),
        [build_expected_row(*row) for row in rows],
    )


def test_ten_word_match_removes_document_and_does_not_span_documents(spark):
    item_words = generate_text(1, 30).split()
    excerpts = [item_words[:9], item_words[9:18], ["x", *item_words[5:15], "y"]]
    docs = documents(spark, enumerate(map(" ".join, excerpts)))
    clean_df = remove_contaminated(
        docs, create_df(spark, BENCHMARK_SCHEMA, [("q", " ".join(item_words).upper())])
    )
    assert clean_df.columns == docs.columns
    assert_rows_equal(
        clean_df.select("doc_id", "matches"), [(0, "matches"), (1, "matches")]
    )


def test_reports_longest_match_per_leaked_item(spark):
    docs = documents(spark, [(1, "a b"), (3, "b c d"), (2, "x b c d")])
    matches_df = find_contamination(
        docs, create_df(spark, BENCHMARK_SCHEMA, [("q", "a b c d"), ("r", "y z")]), 2
    )
    assert_rows_equal(leaked_items(matches_df), [("q", 3, 3, 2, 1, 1)])


def test_handles_empty_benchmark_or_documents(spark):
    assert (
        remove_contaminated(
            documents(spark, [(1, None)]), create_df(spark, BENCHMARK_SCHEMA, [])
        ).count()
        == 1
    )
    assert find_contamination(
        documents(spark, []), create_df(spark, BENCHMARK_SCHEMA, [("q", "a")])
    ).isEmpty()


def test_job_matches_reference_sql(spark, samples):
    result = jobs.benchmark_contamination(spark, str(samples / "sf0.001"))
    assert_matches_reference_sql(result, samples / "sf0.001", "benchmark_contamination")
