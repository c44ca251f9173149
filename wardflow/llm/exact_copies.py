"""Exact deduplication by two-pass Bloom filtering, using DataFrame operations only.

The first pass fingerprints each text and adds every signature (a word index and four bits) that
occurs more than once to a Bloom filter. The second pass probes that filter. A row that misses is
guaranteed to be unique and skips the shuffle. Only candidate duplicates are shuffled and compared
by SHA-256, so a false positive costs time but never changes the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, sha2, xxhash64

from wardflow.llm.bloom import (
    MAX_WORDS,
    BloomFilter,
    word_index_and_mask,
    filter_size_in_words,
)
from wardflow.llm.frames import pack_row_struct, unpack_row_struct, text_or_empty
from wardflow.llm.groups import salted_join
from wardflow.operators.unions import concatenate
from wardflow.sources.workspace import materialize


def mark_copies(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_filter_words: int = MAX_WORDS,
) -> DataFrame:
    """Add `keep_id`, `group_size`, `kept` and `text_sha256` to every row.

    Among identical texts, the row with the largest id is kept. Null text is treated as empty, and
    a null id ranks below any other. Duplicate rows each count towards `group_size`, and all rows
    with the selected id are marked as kept. Empty input gives an empty result. Output columns
    replace input columns of the same name.
    """
    packed_df = _with_fingerprints(documents, id_column, text_column)
    return _mark_duplicates(
        packed_df, materialize(packed_df.drop("row")), max_filter_words
    )


def copy_groups(documents: DataFrame) -> DataFrame:
    """Return `doc_id` with the `mark_copies` columns. The second pass reads only fingerprints."""
    fingerprints_df = materialize(
        _with_fingerprints(documents, "doc_id", "text").drop("row")
    )
    packed_df = fingerprints_df.withColumn("row", expr("struct(id AS doc_id)"))
    return _mark_duplicates(packed_df, fingerprints_df, MAX_WORDS)


def _with_fingerprints(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    text = text_or_empty(text_column)
    return pack_row_struct(
        documents, id=col(id_column), hash=xxhash64(text), digest=sha2(text, 256)
    )


def _mark_duplicates(
    packed_df: DataFrame, fingerprints_df: DataFrame, max_words: int
) -> DataFrame:
    duplicate_filter = _build_duplicate_bloom_filter(fingerprints_df, max_words)
    candidate_fingerprints_df, _ = duplicate_filter.split(fingerprints_df, "hash")
    groups_df = candidate_fingerprints_df.groupBy("digest").agg(
        F.max("id").alias("keep_id"), expr("count(*) size")
    )
    candidates_df, unique_df = duplicate_filter.split(packed_df, "hash")
    marked_candidates_df = salted_join(candidates_df, groups_df, "digest", spread="id")
    marked_unique_df = unique_df.withColumns(
        {"keep_id": col("id"), "size": lit(1).cast("long")}
    )
    return unpack_row_struct(
        concatenate(marked_candidates_df, marked_unique_df),
        keep_id=col("keep_id"),
        group_size=col("size"),
        kept=col("id").eqNullSafe(col("keep_id")),
        text_sha256=col("digest"),
    )


def _build_duplicate_bloom_filter(
    fingerprints_df: DataFrame, max_words: int
) -> BloomFilter:
    num_words = filter_size_in_words(fingerprints_df.count() // 2, max_words=max_words)
    signatures_df = fingerprints_df.select(
        *word_index_and_mask(col("hash"), num_words)
    ).toDF("word", "bits")
    duplicate_signatures_df = (
        signatures_df.groupBy("word", "bits").count().filter("count > 1")
    )
    return BloomFilter.of_signatures(duplicate_signatures_df, num_words)
