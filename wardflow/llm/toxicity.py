"""Toxicity scoring based on fuzzy lexicon matches and their context.

The lexicon is a short seed list, extended with the words and stems that Spark finds to be typical of
documents labelled toxic. Levenshtein automata match its terms even when they are misspelled, the
window around each match separates abuse from quotation, and logistic regression combines the features.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    left,
    length,
    lit,
    substring,
    tanh,
    xxhash64,
)

from wardflow.llm.abuse_evidence import FEATURES, distinct_text_word_pairs
from wardflow.llm.bloom import BloomFilter
from wardflow.llm.frames import text_slices, unpack_row_struct, valid_utf8_text
from wardflow.llm.lexicon import (
    MAX_TERM_LETTERS,
    STEM_LETTERS_PER_EDIT,
    STEM_MARK,
    Lexicon,
)
from wardflow.llm.logistic import fit_logistic
from wardflow.llm.near_copies import find_near_duplicate_groups
from wardflow.llm.stored_evidence import StoredEvidence, StoredLexicon, explode_strings
from wardflow.operators.joins import lookup_join
from wardflow.operators.unions import concatenate
from wardflow.sources.workspace import materialize

# Common English insults, which give a usable model without any labelled data.
SEED_TERMS = (
    "asshole bastard cretin dumbass idiot imbecile moron scumbag stupid".split()
)
# Benign words that are one edit from a seed term.
SEED_FALSE_POSITIVES = "boron bustard cretan idiom mormon morn morton".split()

# Priors for the bias and feature weights. Labelled data overrides them where it is informative.
_PRIOR_WEIGHTS = {
    "bias": -4,
    "used": 1,
    "density": 1.5,
    "burst": 1.5,
    "addressed": 4,
    "mentioned": 0.5,
}
# The assumed precision of a toxic term, and the expected number of such terms.
_TERM_PRECISION, _EXPECTED_TERMS = 0.95, 100
_STEM_LENGTHS = range(3, 8)
# One in N texts is held out from the draft lexicon used to fit the weights.
_HOLDOUT_MODULUS = 4
_COUNT_COLUMNS = ("toxic", "clean", "draft_toxic", "draft_clean")


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon with its context rules, plus the logistic regression bias and feature weights."""

    evidence: StoredEvidence
    weights: np.ndarray

    def score(self, documents: DataFrame) -> DataFrame:
        """Add `score`, the probability that a row is toxic, based only on its full text.

        Null or empty text gets the same low score as any text without a match. Rows are scored
        independently with no shuffle, so null ids, duplicate rows and empty tables need no special
        handling. An existing `score` column is replaced.
        """
        bias, *weights = self.weights.tolist()
        log_odds = sum(
            (col("features")[i] * weight for i, weight in enumerate(weights)), bias
        )
        return unpack_row_struct(
            self.evidence.measured(documents), score=_sigmoid(log_odds)
        )


def learn_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = SEED_TERMS,
    max_edits: int = 1,
    sent_terms: int = 1_000,
    sent_harmless: int = 100_000,
    max_examples: int = 200_000,
) -> ToxicityModel:
    """Train a model on the documents that have a `toxic` label of 0 or 1 in `labels`.

    Words are counted across all labelled documents, with confirmed near-duplicates counted once.
    The model stores every predictive term and every benign fuzzy match, and its weights are fitted
    on a sample of at most `max_examples` texts. Conflicting labels resolve to toxic, and rows with
    a null label or id are ignored. With no labels, the model uses only the seed terms.

    Up to `sent_terms` terms and `sent_harmless` benign words are broadcast to every task; a larger
    lexicon is joined instead. This bounds memory usage and does not affect results.
    """
    if sent_terms < 1:
        raise ValueError("sent_terms must be at least 1")
    # Fail fast on invalid seed terms or edit distance limits.
    Lexicon(seed_terms, max_edits)
    examples = materialize(_deduplicate_labelled_texts(documents, labels))
    schema = ", ".join(["term string", *(f"{name} long" for name in _COUNT_COLUMNS)])
    word_counts = materialize(
        _sum_term_counts(examples.mapInArrow(_count_words, schema))
    )
    terms = _select_toxic_terms(word_counts)

    def build_evidence(prefix: str) -> StoredEvidence:
        lexicon = StoredLexicon(
            _compute_term_strengths(terms, prefix, seed_terms), max_edits, sent_terms
        )
        benign_words = word_counts.filter(f"{prefix}clean > {prefix}toxic").selectExpr(
            "term AS word"
        )
        return StoredEvidence.of(
            lexicon, benign_words, SEED_FALSE_POSITIVES, sent_harmless
        )

    # Fit with the draft lexicon so that the held-out texts expose its errors on unseen data.
    weights = _fit_weights(examples, build_evidence("draft_"), max_examples)
    return ToxicityModel(build_evidence(""), weights)


def _deduplicate_labelled_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep one text per label and near-duplicate group, so duplicates do not inflate word counts."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    doc_id = col("doc_id").cast(documents.schema["doc_id"].dataType).alias("doc_id")
    doc_labels = materialize(
        valid_labels.groupBy(doc_id).agg(expr("bool_or(int(toxic) = 1) AS toxic"))
    )
    # Ids may not be unique, so hash the id and text into a surrogate key.
    doc_key = xxhash64("doc_id", valid_utf8_text()).alias("document")
    texts = documents.select("doc_id", doc_key, valid_utf8_text().alias("text"))
    candidates, _ = BloomFilter.of_keys(doc_labels, "doc_id").split(texts, "doc_id")
    groups = find_near_duplicate_groups(
        candidates.selectExpr("document AS doc_id", "text")
    )
    representatives = materialize(
        candidates.select("doc_id", "document")
        .distinct()
        .join(doc_labels, "doc_id")
        .join(
            groups.selectExpr("doc_id AS document", "component_id").distinct(),
            "document",
        )
        .groupBy("component_id", "toxic")
        .agg(F.min("document").alias("document"))
        .selectExpr(
            "document",
            "toxic",
            f"pmod(component_id, {_HOLDOUT_MODULUS}) > 0 AS in_draft",
        )
    )
    examples = candidates.select("document", "text").join(
        representatives.hint("shuffle_hash"), "document"
    )
    return examples.distinct().drop("document")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's toxic and clean document frequencies, overall and in the draft split."""
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            text_ids, word_ids, vocabulary = distinct_text_word_pairs(
                batch["text"][row_slice]
            )
            is_toxic, in_draft = (
                np.array(batch[name][row_slice])[text_ids]
                for name in ("toxic", "in_draft")
            )
            masks = (is_toxic, ~is_toxic, in_draft & is_toxic, in_draft & ~is_toxic)
            counts = [
                np.bincount(word_ids[mask], minlength=len(vocabulary)) for mask in masks
            ]
            yield pa.record_batch([vocabulary, *counts], ["term", *_COUNT_COLUMNS])


def _sum_term_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("term").sum(*_COUNT_COLUMNS).toDF("term", *_COUNT_COLUMNS)


def _select_toxic_terms(word_counts: DataFrame) -> DataFrame:
    """Return the words and stems that are more likely toxic than not, with their `log_odds`."""
    base_rate_sql = "coalesce((sum(toxic) + 1) / (sum(toxic + clean) + 2), 0.5)"
    base_rate, vocabulary_size = word_counts.selectExpr(
        base_rate_sql, "count(*)"
    ).first()
    precision = max(_TERM_PRECISION, (1 + base_rate) / 2)
    log_odds = {
        f"{prefix}log_odds": col(f"{prefix}toxic") * math.log(precision / base_rate)
        + col(f"{prefix}clean") * math.log((1 - precision) / (1 - base_rate))
        - math.log(2 + vocabulary_size / _EXPECTED_TERMS)
        for prefix in ("", "draft_")
    }
    stems = (
        word_counts.withColumn("letters", explode(lit(list(_STEM_LENGTHS))))
        .filter("letters <= length(term)")
        .withColumn("term", concat(left("term", "letters"), lit(STEM_MARK)))
    )
    terms = concatenate(
        word_counts.filter(length("term") <= MAX_TERM_LETTERS), _sum_term_counts(stems)
    )
    return materialize(
        terms.withColumns(log_odds).filter("log_odds > 0 OR draft_log_odds > 0")
    )


def _compute_term_strengths(
    terms: DataFrame, prefix: str, seed_terms: Sequence[str]
) -> DataFrame:
    """Return each seed or predictive `term` with its `strength` as an indicator of toxicity.

    A stem is pruned if a longer term has equal or higher log-odds, or if a shorter stem is at least
    as strong and allows as many edits. Whole words are never pruned, since a short stem does not
    match their misspellings. A term is at least as strong as its stems.
    """
    toxic_rate = expr(f"{prefix}toxic / ({prefix}toxic + {prefix}clean + 1)")
    log_odds = col(f"{prefix}log_odds")
    strength = (_sigmoid(log_odds) * toxic_rate).alias("strength")
    predictive_terms = terms.filter(log_odds > 0).select(
        "term", log_odds.alias("odds"), strength
    )

    def explode_stems(df: DataFrame) -> DataFrame:
        stems = (concat(substring("term", 1, n), lit(STEM_MARK)) for n in _STEM_LENGTHS)
        return df.withColumn("stem", explode(array(*stems))).filter("stem <> term")

    def get_max_edits(stem_col: str) -> Column:
        return floor((length(stem_col) - len(STEM_MARK)) / STEM_LETTERS_PER_EDIT)

    longer_odds = (
        explode_stems(predictive_terms)
        .groupBy("stem")
        .max("odds")
        .toDF("term", "longer")
    )
    retained = predictive_terms.join(longer_odds, "term", "left").filter(
        "longer IS NULL OR odds > longer"
    )
    retained = materialize(retained.select("term", "strength"))
    term_stem_pairs = lookup_join(
        explode_stems(retained), retained.toDF("stem", "cover"), ["stem"], "left"
    )
    is_comparable_stem = col("term").endswith(STEM_MARK) & (
        get_max_edits("stem") == get_max_edits("term")
    )
    learned_terms = term_stem_pairs.groupBy("term").agg(
        F.max(greatest("strength", "cover")).alias("strength"),
        count_if(is_comparable_stem & expr("cover >= strength")).alias("substitutes"),
    )
    seeds = terms.sparkSession.range(1).select(
        explode_strings(seed_terms).alias("term")
    )
    all_terms = concatenate(
        learned_terms.filter("substitutes = 0"), seeds.withColumn("strength", lit(1.0))
    )
    return materialize(
        all_terms.groupBy("term").agg(F.max("strength").alias("strength"))
    )


def _sigmoid(log_odds: Column) -> Column:
    return (1 + tanh(log_odds / 2)) / 2


def _fit_weights(
    examples: DataFrame, evidence: StoredEvidence, max_examples: int
) -> np.ndarray:
    features_df = evidence.measured(examples)
    hashed_df = features_df.selectExpr(
        "row.toxic", "features", "xxhash64(row.text) AS draw"
    )
    sample = hashed_df.orderBy("draw").limit(max_examples).toArrow()
    features = pc.list_flatten(sample["features"]).to_numpy().reshape(-1, len(FEATURES))
    ones = np.ones(len(features))
    prior = np.array([_PRIOR_WEIGHTS[name] for name in ("bias", *FEATURES)])
    return fit_logistic(
        np.column_stack([ones, features]), sample["toxic"].to_numpy(), ones, prior
    )
