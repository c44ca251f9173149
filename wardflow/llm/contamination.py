"""Benchmark contamination detection using suffix arrays over the training corpus.

Each task splits its documents into shards of a few megabytes and builds a suffix array over each
shard's words. Every suffix of every benchmark item is binary-searched in every shard, which yields
the longest verbatim matches and their positions. The search does not shuffle any training text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    coalesce,
    col,
    concat,
    expr,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from wardflow.llm.frames import (
    pack_row_struct,
    document_key,
    to_list_array,
    apply_text_udf,
    records,
    unpack_row_struct,
    valid_utf8_text,
)
from wardflow.llm.suffix_arrays import NOT_FOUND, SuffixArray
from wardflow.llm.words import Words, build_translation_table, spans, split_words
from wardflow.operators.unions import concatenate
from wardflow.sources.workspace import materialize

_WORD_TRANSLATION_TABLE = build_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = 2**23,
) -> DataFrame:
    """Add `n_words`, `matches`, `n_hit` and `longest_match` to every document.

    Words are runs of ASCII alphanumerics and non-ASCII characters, with A to Z lowercased.
    `matches` lists each run of at least `window` words that also occurs in an item of `benchmark`
    (`item_id`, `text`), or that equals an entire shorter item: its `start` and `length` in words,
    the `item_id` and the `item_start`. `n_hit` counts the words covered by any match.

    The benchmark is sent to the executors in blocks of about `block_bytes`, and each block takes
    one pass over the documents.

    Null and empty texts have no words and match nothing. Duplicate items count once, and an item
    with a null id still matches. Matching depends only on a document's text, so null ids and
    duplicate rows need no special handling. Either table may be empty. Output columns replace
    input columns of the same name.
    """
    items_df = materialize(
        benchmark.select("item_id", valid_utf8_text().alias("text")).distinct()
    )
    total_bytes = items_df.agg(F.sum(octet_length("text") + 16)).first()[0] or 0
    num_blocks = total_bytes // block_bytes + 1

    def search_block(block: int) -> Column:
        return _build_search_column(
            items_df.filter(pmod(xxhash64("*"), lit(num_blocks)) == block), window
        )

    packed_df = pack_row_struct(
        documents, document=document_key(), found=search_block(0)
    )
    matches = "found.matches"
    if num_blocks > 1:
        extra_matches_df = concatenate(
            *(
                _get_contaminated_documents(documents, search_block(block))
                for block in range(1, num_blocks)
            )
        )
        merged_df = extra_matches_df.groupBy("document").agg(
            expr("flatten(collect_set(matches)) AS more")
        )
        packed_df = packed_df.join(merged_df, "document", "left")
        matches = concat(matches, coalesce("more", array()))
    return unpack_row_struct(
        packed_df.withColumn("matches", sort_array(matches)),
        n_words=col("found.words"),
        matches=col("matches"),
        n_hit=_count_covered_words(col("matches")),
        longest_match=coalesce(array_max("matches.length"), lit(0)),
    )


def remove_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the documents with no `find_contamination` matches, with their columns unchanged."""
    packed_df = pack_row_struct(documents, doc_id=col("doc_id"), text=col("text"))
    return unpack_row_struct(
        find_contamination(packed_df, benchmark, window).filter(size("matches") == 0)
    )


def leaked_items(contamination_df: DataFrame) -> DataFrame:
    """Return each item matched by `find_contamination` with its longest match and its location.

    Ties are broken by the smallest document id.
    """
    longest_match_expr = (
        "min(struct(-length AS minus_length, doc_id, start, item_start)) AS longest"
    )
    return (
        contamination_df.select("doc_id", inline("matches"))
        .groupBy("item_id")
        .agg(
            expr("count(*) AS n_matches"),
            expr("max(length) AS length"),
            expr(longest_match_expr),
        )
        .select("item_id", "n_matches", "length", "longest.*")
        .drop("minus_length")
    )


def _get_contaminated_documents(
    documents: DataFrame, search_result: Column
) -> DataFrame:
    matches_df = documents.select(
        document_key().alias("document"), search_result["matches"].alias("matches")
    )
    return materialize(matches_df.filter(size("matches") > 0))


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. Matches must be sorted by start."""

    def merge_match(acc: Column, match: Column) -> Column:
        covered_end = greatest(acc["reach"], match["start"] + match["length"])
        word_count = acc["words"] + covered_end - greatest(acc["reach"], match["start"])
        return struct(word_count.alias("words"), covered_end.alias("reach"))

    return aggregate(matches, expr("struct(0L AS words, 0L AS reach)"), merge_match)[
        "words"
    ]


def _build_search_column(items_df: DataFrame, window: int) -> Column:
    table = items_df.toArrow()
    words = split_words(table["text"].combine_chunks(), _WORD_TRANSLATION_TABLE)
    block = _BenchmarkBlock(table["item_id"].combine_chunks(), words, window)
    id_type = items_df.schema["item_id"].dataType.simpleString()
    match_schema = f"start long, length long, item_id {id_type}, item_start long"
    return apply_text_udf(
        block.search, f"words long, matches array<struct<{match_schema}>>"
    )


@dataclass(frozen=True)
class _BenchmarkBlock:
    item_ids: pa.Array
    words: Words
    window: int

    def search(self, texts: pa.Array) -> pa.Array:
        """Index one shard of texts and return each text's word count and matches in this block."""
        shard = split_words(texts, _WORD_TRANSLATION_TABLE)
        # Terminate each text with a unique sentinel so that matches cannot cross text boundaries.
        sentinels = len(shard.vocabulary) + np.arange(len(texts))
        suffix_array = SuffixArray(np.insert(shard.ids, shard.bounds[1:], sentinels))
        shard_word_ids = pc.index_in(self.words.vocabulary, shard.vocabulary).fill_null(
            NOT_FOUND
        )
        patterns = np.insert(
            shard_word_ids.to_numpy()[self.words.ids], self.words.bounds[1:], NOT_FOUND
        )

        item_starts = _starts(self.words)
        text_starts = _starts(shard)
        min_lengths = np.clip(np.diff(self.words.bounds), 1, self.window)
        suffix_items, suffixes = spans(item_starts[:-1], item_starts[1:] - min_lengths)
        raw_matches = suffix_array.maximal_matches(
            patterns, suffixes, min_lengths[suffix_items]
        )

        pattern_positions, text_positions, lengths = raw_matches[
            np.argsort(raw_matches[:, 1])
        ].T
        item_indices = np.searchsorted(item_starts, pattern_positions, "right") - 1
        matches = records(
            start=text_positions
            - text_starts[np.searchsorted(text_starts, text_positions, "right") - 1],
            length=lengths,
            item_id=self.item_ids.take(item_indices),
            item_start=pattern_positions - item_starts[item_indices],
        )
        matches_per_document = to_list_array(
            matches, np.searchsorted(text_positions, text_starts)
        )
        return records(words=np.diff(shard.bounds), matches=matches_per_document)


def _starts(words: Words) -> np.ndarray:
    """Return the text offsets after a sentinel has been appended to each text."""
    return words.bounds + np.arange(len(words.bounds))
