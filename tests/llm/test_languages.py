"""Test code lengths against a byte-by-byte reference PPM coder, and accuracy on held-out data."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_rows_equal
from tests.frames import create_df
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    edge_case_rows,
    generate_text,
    write_corpus,
)
from wardflow.llm import jobs, languages
from wardflow.llm.languages import train_language_model

LABELLED_SCHEMA = "text string, lang string"
TRAINING_ROWS = [
    (generate_text(n, 40, lang), lang) for n in range(12) for lang in SYLLABLES
]


def steps(text: str, order: int):
    """Yield `(contexts, byte)` for each byte of `text`, with the longest context first."""
    data = b"\xff" * order + text.encode()
    for pos in range(order, len(data)):
        yield [data[pos - size : pos] for size in range(order, -1, -1)], data[pos]


def expected_code_length(text: str, lang: str, order: int) -> float:
    counts, bits = defaultdict(Counter), 0.0
    for contexts, byte in (
        step for t, label in TRAINING_ROWS if label == lang for step in steps(t, order)
    ):
        for context in contexts:
            counts[context][byte] += 1
    for contexts, byte in steps(text, order):
        excluded = set()
        for byte_counts in filter(None, map(counts.get, contexts)):
            total = sum(
                n for symbol, n in byte_counts.items() if symbol not in excluded
            ) + len(byte_counts)
            bits -= math.log2(byte_counts.get(byte, len(byte_counts)) / total)
            if byte in byte_counts:
                break
            excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "aa"), ("", "dd"), ("unlabelled", None)]
    return train_language_model(
        documents(spark, TRAINING_ROWS + invalid_rows, LABELLED_SCHEMA)
    )


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_coder(spark, order):
    texts = [
        "",
        generate_text(50, 30),
        "x",
        "",
        generate_text(51, 30, "cc") + " 中文!",
        "th",
        "",
    ]
    forest = train_language_model(
        create_df(spark, LABELLED_SCHEMA, TRAINING_ROWS), order
    ).forest()
    bits = forest.code_lengths(pa.array(texts))
    assert np.allclose(
        bits,
        [[expected_code_length(t, lang, order) for t in texts] for lang in SYLLABLES],
    )


@pytest.mark.usefixtures("at_scale", "interpreted")
@pytest.mark.parametrize(("order", "sent_contexts"), [(3, 3), (5, 400)])
def test_non_broadcast_contexts_contribute_to_scores(
    spark, monkeypatch, order, sent_contexts
):
    monkeypatch.setattr(languages, "_BRANCH_ROWS", 1_000)
    model = train_language_model(
        create_df(spark, LABELLED_SCHEMA, TRAINING_ROWS), order, sent_contexts
    )
    assert (
        0
        < sum(len(tree.contexts) for tree in model.forest().trees.values())
        <= sent_contexts
    )

    def build_expected_row(text: str) -> tuple:
        bits = {lang: expected_code_length(text, lang, order) for lang in SYLLABLES}
        best_lang = min(bits, key=bits.get)
        score = 1 / sum(2 ** (bits[best_lang] - length) for length in bits.values())
        return text, best_lang, score, bits[best_lang] / len(text.encode())

    texts = [
        generate_text(50, 300),
        "x",
        "e",
        "ch",
        generate_text(51, 30, "cc") + " 中文!",
        TRAINING_ROWS[1][0],
    ]
    expected = [
        *map(build_expected_row, texts),
        *[build_expected_row("ein ring")] * 200,
    ]
    expected += [(text, "und", 0.0, None) for text in (None, "", "12 + 3")]
    result = model.identify(documents(spark, [(None, text) for text, *_ in expected]))
    assert_rows_equal(
        result.select("text", "lang_pred", "score", "bits_per_byte"), expected
    )
    assert model.identify(documents(spark, [])).collect() == []


def test_partial_tree_byte_probabilities_sum_to_one(spark):
    labelled_df = create_df(spark, LABELLED_SCHEMA, [*TRAINING_ROWS, ("z", "rare")])
    with pytest.raises(ValueError, match="number of languages"):
        train_language_model(labelled_df, 3, 3)
    trees = train_language_model(labelled_df, 3, 200).forest().trees
    assert "rare" in trees
    for context in (b"ing", b" th", b"zth", b"zzz", b"\xff\xff\xff"):
        ngrams = int.from_bytes(context, "big") * 256 + np.arange(256)
        assert np.exp2(-trees["aa"].code_lengths(ngrams)).sum() == pytest.approx(1)


def test_handles_edge_case_rows(spark, model):
    result = model.identify(
        documents(
            spark, [*edge_case_rows(), (1, "12 + 3"), (2, generate_text(9, 9, "bb"))]
        )
    )
    assert_rows_equal(
        result.where("lang_pred = 'und'").select("doc_id", "score"),
        [(doc_id, 0.0) for doc_id in (1, 900, 901, 902, None)],
    )
    assert_rows_equal(
        result.where("bits_per_byte < 4 AND score > 0.99")
        .groupBy("lang_pred", "row")
        .count(),
        [("aa", "row", 6), ("bb", "row", 1)],
    )
    assert model.identify(documents(spark, [])).collect() == []


def test_breaks_ties_alphabetically_and_returns_undetermined_without_labels(spark):
    docs = documents(spark, [(1, "abc")])
    for training_rows, expected in (
        ([("abc", "y"), ("abc", "x")], ("x", 0.5)),
        ([], ("und", 0.0)),
    ):
        result = train_language_model(
            create_df(spark, LABELLED_SCHEMA, training_rows)
        ).identify(docs)
        assert_rows_equal(result.select("lang_pred", "score"), [expected])


def test_held_out_documents_are_classified_correctly_and_excluded_from_training(
    spark, samples, tmp_path
):
    data_dir = str(samples / "sf0.01")
    ground_truth_df = jobs.read_corpus_table(spark, data_dir, "documents")
    held_out = (
        jobs.language_id(spark, data_dir)
        .join(ground_truth_df, "doc_id")
        .where("held_out")
        .toPandas()
    )
    assert len(held_out) > 250
    assert (held_out.lang == held_out.lang_pred).mean() >= 0.98
    held_out_only_dir = write_corpus(
        tmp_path, documents=[(int(held_out.doc_id[0]), "abc", "xx")]
    )
    assert jobs.language_id(spark, held_out_only_dir).first().lang_pred == "und"
