"""Test chunked encoding against each tokenizer's full-text encoding."""

import random

import pytest
from sentencepiece import SentencePieceProcessor

from tests.comparison import assert_rows_equal
from tests.llm.corpus import documents, edge_case_rows, generate_text, write_corpus
from wardflow.llm import jobs
from wardflow.llm.token_counts import count_tokens, encode_in_chunks
from wardflow.llm.vocabularies import load_vocabulary, vocabulary_path

SENTENCEPIECE_TOKENIZER = "piece_bpe_32k.model"
EDGE_CASE_STRINGS = [
    " ",
    "\n",
    "a",
    "ab",
    "=",
    "😀",
    "𓀀",
    "中",
    "é",
    "'s",
    "'",
    "1",
    "▁",
    "<|endoftext|>",
]


@pytest.mark.parametrize(
    "name", [SENTENCEPIECE_TOKENIZER, "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_small_chunks_match_full_text_encoding(name):
    vocabulary = load_vocabulary(name)
    rng = random.Random(2)
    for seed in range(60):
        runs = [
            rng.choice(EDGE_CASE_STRINGS) * rng.choice([1, 1, 2, 7, 150])
            for _ in range(20)
        ]
        parts = runs + [generate_text(seed + n, 12, "cc") for n in range(8)]
        text = "".join(rng.sample(parts, len(parts)))
        encoding = encode_in_chunks(
            vocabulary, text, rng.randint(40, 200), rng.randint(1, 90)
        )
        assert list(encoding.ids) == vocabulary.encode(text).ids


def test_overlap_widens_only_when_chunk_tokens_are_misaligned():
    vocabulary = load_vocabulary(SENTENCEPIECE_TOKENIZER)
    plain_encoding = encode_in_chunks(vocabulary, generate_text(1, 3_000), 1_001, 256)
    assert plain_encoding.chunks > 15 and plain_encoding.widenings == 0
    repeated_encoding = encode_in_chunks(vocabulary, "a" * 20_000, 1_001, 256)
    assert repeated_encoding.widenings > 0
    assert list(repeated_encoding.ids) == vocabulary.model.encode("a" * 20_000)


def test_token_counts_match_sentencepiece_on_edge_cases(spark, tmp_path):
    processor = SentencePieceProcessor(
        model_file=str(vocabulary_path(SENTENCEPIECE_TOKENIZER))
    )
    expected = [
        (n, len((t or "").encode()), len(processor.encode(t or "")))
        for n, t in edge_case_rows()
    ]
    result_df = jobs.token_counts(
        spark, write_corpus(tmp_path, documents=edge_case_rows())
    )
    assert_rows_equal(
        result_df.select(*result_df.columns[:4]),
        [(*row, row[2] > 4096) for row in expected],
    )


def test_handles_column_name_collisions_and_empty_table(spark):
    counts_df = count_tokens(documents(spark, [(1, "two words")]), "byte_bpe_50k.json")
    assert_rows_equal(counts_df.select("row", "`a.b`", "n_tokens"), [("row", "a.b", 2)])
    assert count_tokens(documents(spark, []), SENTENCEPIECE_TOKENIZER).collect() == []


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # The corrupted text is synthetic test data.
    texts_df = spark.sql("SELECT explode(array(string(X'61FF62'), 'a\ufffdb')) AS text")
    assert (
        count_tokens(texts_df, SENTENCEPIECE_TOKENIZER)
        .select("n_tokens")
        .distinct()
        .count()
        == 1
    )
