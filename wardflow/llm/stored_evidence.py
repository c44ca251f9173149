"""Extract abuse features using a DataFrame-backed lexicon of any size.

A small lexicon is shipped in the task closure, and features are computed map-side. A larger one is
matched block by block against the distinct words of the corpus, and the strengths of the hits are
joined back to each text. Both paths produce the same features.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    sha2,
    unhex,
    when,
    xxhash64,
)

from wardflow.llm.abuse_evidence import (
    AbuseFeatureExtractor,
    compute_hit_features,
    misspelled_strength,
    normalise_texts,
    distinct_text_word_pairs,
    tokenize_texts,
)
from wardflow.llm.bloom import BloomFilter
from wardflow.llm.frames import (
    pack_row_struct,
    to_list_array,
    apply_text_udf,
    text_slices,
    valid_utf8_text,
)
from wardflow.llm.groups import salted_join
from wardflow.llm.lexicon import NO_TERM, Lexicon
from wardflow.operators.joins import lookup_join
from wardflow.operators.sizing import shuffle_partitions
from wardflow.operators.unions import concatenate
from wardflow.sources.workspace import materialize

# Approximate maximum number of words a task matches against one block of terms at a time.
_WORDS_PER_TILE = 50_000
_MATCH_SCHEMA = "word string, edits long, term string, strength double"
_STRENGTH_SORT_KEYS = [("strength", "descending"), ("term", "ascending")]


@dataclass(frozen=True)
class StoredLexicon:
    """A materialized table of `term` and `strength`. A task loads about `block` terms at a time."""

    terms: DataFrame
    max_edits: int
    block: int

    def blocks(self) -> int:
        """Return the number of blocks needed to hold the terms."""
        return max(-(-self.terms.count() // self.block), 1)

    def nearest(self, words_df: DataFrame) -> DataFrame:
        """Return the nearest `term`, its `strength` and `edits` for each distinct matched `word`.

        Ties in edit distance are broken by highest strength, then alphabetically by term.
        """
        max_edits = self.max_edits
        num_term_blocks = self.blocks()

        def match_words(words: pa.Table, terms: pa.Table) -> pa.Table:
            terms, word_array = (
                terms.sort_by(_STRENGTH_SORT_KEYS),
                words["word"].combine_chunks(),
            )
            term_indices, edits = Lexicon(terms["term"].to_pylist(), max_edits).nearest(
                word_array
            )
            hits = np.flatnonzero(term_indices != NO_TERM)
            matched = {
                name: terms[name].take(term_indices[hits])
                for name in ("term", "strength")
            }
            return pa.table(
                {"word": word_array.take(hits), "edits": edits[hits], **matched}
            )

        if num_term_blocks == 1:
            collected_terms = self.terms.toArrow()

            def match_batches(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    yield from match_words(
                        pa.table(batch), collected_terms
                    ).to_batches()

            return words_df.mapInArrow(match_batches, _MATCH_SCHEMA)

        partitions_per_term_block = shuffle_partitions(words_df) // num_term_blocks
        num_word_blocks = (
            max(words_df.count() // _WORDS_PER_TILE, partitions_per_term_block) + 1
        )
        word_tiles_df = words_df.select(
            "word",
            _one("word", num_word_blocks, "i"),
            _explode_block_ids(num_term_blocks, "j"),
        )
        term_tiles_df = self.terms.select(
            "*",
            _explode_block_ids(num_word_blocks, "i"),
            _one("term", num_term_blocks, "j"),
        )
        tiles = word_tiles_df.groupBy("i", "j").cogroup(term_tiles_df.groupBy("i", "j"))
        best_match = expr(
            "min(struct(edits, -strength AS weakness, term, strength)) AS best"
        )
        matches_df = (
            tiles.applyInArrow(match_words, _MATCH_SCHEMA)
            .groupBy("word")
            .agg(best_match)
        )
        return matches_df.select("word", "best.edits", "best.term", "best.strength")


@dataclass(frozen=True)
class StoredEvidence:
    """A lexicon and its allowlist (`harmless`).

    The allowlist is shipped in the task closure only if it has at most `sent_harmless` words.
    """

    lexicon: StoredLexicon
    harmless: DataFrame
    sent_harmless: int

    @classmethod
    def of(
        cls,
        lexicon: StoredLexicon,
        common_words_df: DataFrame,
        allowed_words: Collection[str],
        max_collected_words: int,
    ) -> "StoredEvidence":
        """Build the allowlist from `allowed_words` and common words resembling misspelled terms."""
        allowed_df = common_words_df.sparkSession.range(1).select(
            explode_strings(allowed_words).alias("word")
        )
        allowed_df = allowed_df.join(
            lexicon.terms, col("word") == col("term"), "left_anti"
        )
        fuzzy_matches_df = (
            lexicon.nearest(common_words_df).filter("edits > 0").select("word")
        )
        return cls(
            lexicon,
            materialize(concatenate(fuzzy_matches_df, allowed_df).distinct()),
            max_collected_words,
        )

    def measured(self, documents: DataFrame) -> DataFrame:
        """Return each row packed into a struct, alongside the `features` of its text."""
        if self.lexicon.blocks() > 1 or self.harmless.count() > self.sent_harmless:
            return self._joined(documents)
        terms = self.lexicon.terms.toArrow().sort_by(_STRENGTH_SORT_KEYS).to_pydict()
        strengths = dict(zip(terms["term"], terms["strength"], strict=True))
        allowlist = self.harmless.toArrow()["word"].to_pylist()
        extractor = AbuseFeatureExtractor(strengths, allowlist, self.lexicon.max_edits)
        features = apply_text_udf(
            lambda texts: _matrix_to_list_array(extractor.measure(texts)),
            "array<double>",
        )
        return pack_row_struct(documents, features=features)

    def _joined(self, documents: DataFrame) -> DataFrame:
        """Compute features by joining texts to hits. Bloom filter negatives skip the shuffle."""
        digest = unhex(sha2(valid_utf8_text(), 256))
        distinct_words = apply_text_udf(_distinct_words, "array<string>")
        words_df = documents.select(
            digest.alias("digest"), distinct_words.alias("words")
        )
        words_df = words_df.select("digest", explode("words").alias("word"))
        texts_df = documents.select(valid_utf8_text().alias("text"))
        vocabulary_df = materialize(
            texts_df.mapInArrow(_extract_vocabularies, "word string").distinct()
        )
        strengths_df = materialize(self._word_strengths(vocabulary_df))
        candidate_words_df, _ = BloomFilter.of_keys(strengths_df, "word").split(
            words_df, "word"
        )
        word_counts_df = materialize(
            candidate_words_df.groupBy("digest", "word").count()
        )
        hits_df = materialize(
            lookup_join(word_counts_df, strengths_df, ["word"])
            .groupBy("digest")
            .agg(
                expr("max(count) AS size"),
                expr("collect_list(struct(word, strength)) hits"),
            )
        )
        packed_df = pack_row_struct(documents, digest=digest)
        candidates_df, unmatched_df = BloomFilter.of_keys(hits_df, "digest").split(
            packed_df, "digest"
        )
        packed_df = concatenate(
            salted_join(candidates_df, hits_df, "digest", "digest", "left"),
            unmatched_df,
        )
        text = when(col("hits").isNull(), "").otherwise(valid_utf8_text("row.text"))
        features_udf = arrow_udf(
            _compute_feature_batches, "array<double>"
        ).asNondeterministic()
        return packed_df.select("row", features_udf(text, "hits").alias("features"))

    def _word_strengths(self, vocabulary_df: DataFrame) -> DataFrame:
        """Return each non-allowlisted `word` that matches the lexicon, with its `strength`."""
        neighbour_counts_df = materialize(
            self.lexicon.nearest(self.harmless).groupBy("term").count()
        )
        hits_df = self.lexicon.nearest(vocabulary_df).join(
            self.harmless, "word", "left_anti"
        )
        hits_df = lookup_join(
            materialize(hits_df), neighbour_counts_df, ["term"], "left"
        ).fillna({"count": 0})
        discounted_strength = misspelled_strength(col("strength"), col("count"))
        strength = when(col("edits") > 0, discounted_strength).otherwise(
            col("strength")
        )
        return hits_df.select("word", strength.alias("strength"))


def explode_strings(values: Collection[str]) -> Column:
    """Return a column that explodes the given strings into one row each."""
    return explode(lit(list(values)).cast("array<string>"))


def _one(column: str, num_blocks: int, alias: str) -> Column:
    return pmod(xxhash64(column), lit(num_blocks)).cast("int").alias(alias)


def _explode_block_ids(num_blocks: int, alias: str) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1))).alias(alias)


def _extract_vocabularies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text_slice in text_slices(batch["text"]):
            _, vocabulary = tokenize_texts(normalise_texts(batch["text"][text_slice]))
            yield pa.record_batch({"word": vocabulary.cast(pa.string())})


def _distinct_words(texts: pa.Array) -> pa.Array:
    text_idx, word_idx, vocabulary = distinct_text_word_pairs(texts)
    return to_list_array(
        vocabulary.take(word_idx), np.searchsorted(text_idx, np.arange(len(texts) + 1))
    )


def _compute_feature_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for texts, hits in batches:
        for text_slice in text_slices(texts):
            yield _matrix_to_list_array(
                _compute_features(texts[text_slice], hits[text_slice].flatten())
            )


def _compute_features(texts: pa.Array, hits: pa.StructArray) -> np.ndarray:
    def lookup_strengths(vocabulary: pa.Array) -> np.ndarray:
        hit_indices = pc.index_in(vocabulary, hits.field("word").cast(vocabulary.type))
        return hits.field("strength").take(hit_indices).fill_null(0).to_numpy()

    return compute_hit_features(texts, lookup_strengths)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
