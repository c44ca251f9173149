"""Corpus jobs. Each takes a session and a folder of Parquet tables, such as `documents.parquet`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    sort_array,
    transform,
)

from wardflow.llm.contamination import find_contamination
from wardflow.llm.exact_copies import copy_groups
from wardflow.llm.languages import train_language_model
from wardflow.llm.minhash import SimilarityConfig
from wardflow.llm.near_copies import find_near_duplicate_groups
from wardflow.llm.packing import assemble_sequences, pack_pieces
from wardflow.llm.personal_data import train_span_classifier
from wardflow.llm.personal_spans import VERIFIED_FINDERS
from wardflow.llm.pieces import tokenize_and_chunk
from wardflow.llm.repeated_lines import remove_repeated_lines
from wardflow.llm.token_counts import count_tokens
from wardflow.llm.toxicity import learn_toxicity

# Sequence packing defaults: tokenizer, end-of-document token id and sequence length.
PACKING_TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
SEQUENCE_TOKENS = 1024


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents").select("doc_id", "text")


def _is_holdout() -> Column:
    """Flag a deterministic third of the documents as the holdout set, excluding null ids."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def token_counts(
    spark: SparkSession,
    folder: str,
    tokenizer: str = "piece_bpe_32k.model",
    limit: int = 4096,
) -> DataFrame:
    """Count bytes and tokens per document and flag documents longer than `limit` tokens."""
    over_limit = (col("n_tokens") > limit).alias("over_limit")
    return count_tokens(_read_texts(spark, folder), tokenizer).select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks", "n_widenings"
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the lines within edit distance 1 of an earlier line."""
    return remove_repeated_lines(_read_texts(spark, folder))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts by kind and a digest of the verified spans."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    texts = _read_texts(spark, folder)
    detections = train_span_classifier(texts).find(texts)
    return detections.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in VERIFIED_FINDERS),
        sha2(format_spans(F.filter("spans", lambda span: span["verified"])), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def packing_plan(
    documents: DataFrame,
    tokenizer: str = PACKING_TOKENIZER,
    eos_token_id: int = EOS_TOKEN_ID,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Return the sequence, offset and token id checksum for each document chunk."""
    chunks = tokenize_and_chunk(documents, tokenizer, eos_token_id, capacity)
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Build the `packing_plan` for all documents, using 1,024-token sequences."""
    return packing_plan(_read_texts(spark, folder))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences, including their token ids."""
    chunks = tokenize_and_chunk(
        _read_texts(spark, folder), PACKING_TOKENIZER, EOS_TOKEN_ID, SEQUENCE_TOKENS
    )
    return assemble_sequences(pack_pieces(chunks, SEQUENCE_TOKENS))


def benchmark_contamination(
    spark: SparkSession, folder: str, window: int = 10
) -> DataFrame:
    """Count each document's words that overlap a benchmark item, and hash the matched item ids."""
    benchmark = read_corpus_table(spark, folder, "benchmark")
    item_ids = array_compact(col("matches.item_id").cast("array<string>"))
    distinct_ids = sort_array(array_distinct(item_ids))
    return find_contamination(_read_texts(spark, folder), benchmark, window).select(
        "doc_id",
        "n_words",
        "n_hit",
        size(distinct_ids).cast("long").alias("n_items"),
        sha2(array_join(distinct_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def near_dedup(spark: SparkSession, folder: str, percent: int = 85) -> DataFrame:
    """Label each document with the minimum id in its connected component of near duplicates."""
    return find_near_duplicate_groups(
        _read_texts(spark, folder), SimilarityConfig(percent)
    ).selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    return copy_groups(_read_texts(spark, folder))


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on the non-holdout labels."""
    model = train_language_model(
        read_corpus_table(spark, folder, "documents").filter(~_is_holdout())
    )
    return model.identify(_read_texts(spark, folder)).select(
        "doc_id", _is_holdout().alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def toxicity(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Score each document's toxicity with a model trained on the non-holdout labels."""
    texts = _read_texts(spark, folder)
    labels = read_corpus_table(spark, folder, "labels")
    scored = learn_toxicity(texts, labels.filter(~_is_holdout())).score(texts)
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", _is_holdout().alias("held_out"), "score", predicted)
