"""Test that each corpus pipeline stage removes only the documents it targets."""

import pytest

import corpus_pipeline
from tests.comparison import assert_rows_equal, to_sorted_rows
from tests.llm.corpus import (
    TABLE_SCHEMAS,
    documents,
    edge_case_rows,
    generate_text,
    write_corpus,
)
from wardflow.sources.workspace import materialize

pytestmark = pytest.mark.usefixtures("interpreted")

FOOTER = generate_text(100, 8)
ITEM = generate_text(101, 25)
CLEAN_DOCS = [
    (n, generate_text(n, 150, lang), lang) for n, lang in enumerate(["aa", "bb"] * 15)
]
DIRTY_DOCS = [
    (40, "12345 !!!", "aa"),
    (41, "Ελληνικό κείμενο χωρίς ετικέτα", None),
    (42, f"{generate_text(42, 50)}\n{FOOTER}", None),
    (43, f"{generate_text(43, 50)}\n{FOOTER}.", "aa"),
    (44, CLEAN_DOCS[0][1], "aa"),
    (45, CLEAN_DOCS[2][1] + " and two", "aa"),
    (46, f"{generate_text(46, 50)} {ITEM}", "aa"),
]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, benchmark=[(1, ITEM)])
    docs_df = documents(
        spark, CLEAN_DOCS + DIRTY_DOCS + edge_case_rows(), TABLE_SCHEMAS["documents"]
    )
    removed_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, corpus_dir))
        assert output_df.dtypes == docs_df.dtypes
        removed_df = docs_df.select("doc_id").exceptAll(output_df.select("doc_id"))
        removed_ids.append([doc_id for (doc_id,) in to_sorted_rows(removed_df)])
        docs_df = output_df
    assert removed_ids == [[None, 40, 41, 900, 901, 902, 903], [44], [45, 908], [46]]
    assert_rows_equal(
        docs_df.filter("doc_id = 43").select(
            "text", "n_chars", "score", "near_repeats"
        ),
        [(generate_text(43, 50), len(generate_text(43, 50)), "Score", "near_repeats")],
    )
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, corpus_dir)
    assert_rows_equal(
        packed_df.filter("piece = 0").select("doc_id"),
        to_sorted_rows(docs_df.select("doc_id")),
    )


def test_drops_mislabeled_unknown_language_and_keeps_rare_language(spark, tmp_path):
    # Both sentences are synthetic test data.
    greek = "Ελληνικό κείμενο με λάθος ετικέτα. " * 5
    russian = "Это текст на редком языке. " * 5
    valid_rows = [*CLEAN_DOCS, (50, russian, "ru")]
    docs_df = documents(
        spark,
        [*valid_rows, (51, greek, "aa"), (52, greek, "aa")],
        TABLE_SCHEMAS["documents"],
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, str(tmp_path))
    assert_rows_equal(filtered_df.select("doc_id", "text", "lang"), valid_rows)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
