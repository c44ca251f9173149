"""Weakly supervised PII detection that requires no hand-labelled spans.

Regex, gazetteer and context labelers vote on candidate spans. Spark counts the vote patterns across
the corpus. Expectation-maximisation estimates each labeler's reliability from their agreement
(Dawid and Skene, 1979), and the resulting soft labels train a span classifier that also uses the
span's kind and shape as features (Ratner et al., "Data Programming", 2016).

Only pattern counts are collected to the driver. Their size depends on the labelers, not the corpus.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    exp,
    explode,
    expr,
    greatest,
    lit,
    struct,
    substr,
    transform,
)

from wardflow.llm.frames import pack_row_struct, apply_text_udf, unpack_row_struct
from wardflow.llm.logistic import fit_logistic, sigmoid
from wardflow.llm.personal_labelers import LABELERS, Labeler
from wardflow.llm.personal_spans import CANDIDATE_SCHEMA, FINDERS_BY_KIND, propose

# Reliability prior: each labeler starts with a pseudo-count of 17 correct votes out of 20.
_PRIOR_RIGHT, _PRIOR_VOTES = 17, 20
_MAX_EM_STEPS = 200
_SHAPE_PATTERNS = ("[0-9]", "[A-Z]", "[a-z]", "^.{20}")


@dataclass(frozen=True)
class SpanClassifier:
    """PII classifier with estimated labeler `reliabilities` and weights fitted to soft labels."""

    labelers: Sequence[Labeler]
    reliabilities: np.ndarray
    weights: np.ndarray

    def probability(self, span: Column) -> Column:
        """Return the probability that a candidate span is PII."""
        feature_cols = _build_features(span, self.labelers)
        log_odds = sum(
            weight * value for weight, value in zip(self.weights.tolist(), feature_cols)
        )
        return 1 / (1 + exp(-log_odds))

    def find(self, documents: DataFrame, threshold: float = 0.6) -> DataFrame:
        """Add a `spans` array of (`kind`, `start`, `end`, `verified`), sorted by start and kind.

        Verified emails, IP addresses, card and phone numbers are always included; other candidates
        must score at least `threshold`. Offsets are in code points, end exclusive. Null or empty
        text has no spans. Rows are processed independently without a shuffle, so null ids,
        duplicate rows and empty inputs need no special handling. Overwrites any `spans` column.
        """

        def is_pii(span: Column) -> Column:
            return span["verified"] | (self.probability(span) >= threshold)

        def select_output_fields(span: Column) -> Column:
            field_names = ("kind", "start", "end", "verified")
            return struct(*(span[name].alias(name) for name in field_names))

        packed_df = pack_row_struct(documents, candidates=_extract_candidates())
        return unpack_row_struct(
            packed_df,
            spans=transform(F.filter("candidates", is_pii), select_output_fields),
        )


def train_span_classifier(
    documents: DataFrame, labelers: Sequence[Labeler] = LABELERS
) -> SpanClassifier:
    """Train a classifier on all candidate spans. If there are none, keep the prior weights."""
    spans_df = documents.select(_extract_candidates().alias("all")).select(
        explode("all").alias("span")
    )
    feature_cols = _build_features(col("span"), labelers)
    pattern_counts = sorted(spans_df.groupBy(array(*feature_cols)).count().collect())
    features = np.array([pattern for pattern, _ in pattern_counts], float).reshape(
        -1, len(feature_cols)
    )
    counts = np.array([count for _, count in pattern_counts], float)
    reliabilities, soft_labels = estimate_reliabilities(
        features[:, : len(labelers)], counts
    )
    prior = np.pad(_log_odds(reliabilities), (0, len(feature_cols) - len(labelers)))
    return SpanClassifier(
        labelers, reliabilities, fit_logistic(features, soft_labels, counts, prior)
    )


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the accuracy of each labeler (column) and PII probability of each pattern (row).

    Assumes labelers make independent errors and are no worse than chance. A candidate on which
    every labeler abstains is treated as non-PII.
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    for _ in range(_MAX_EM_STEPS):
        pii_probs = sigmoid(votes @ _log_odds(reliabilities))
        expected_correct = (counts * pii_probs) @ (votes > 0) + (
            counts * (1 - pii_probs)
        ) @ (votes < 0)
        updated = np.maximum(
            (expected_correct + _PRIOR_RIGHT) / (counts @ (votes != 0) + _PRIOR_VOTES),
            0.5,
        )
        if np.allclose(updated, reliabilities):
            break
        reliabilities = updated
    return reliabilities, pii_probs * votes.any(axis=1)


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with a `<kind>` placeholder. Null text stays null."""

    def append_span(acc: Column, span: Column) -> Column:
        gap_text = text.substr(acc["end"] + 1, span["start"] - acc["end"])
        redacted = concat(acc["text"], gap_text, lit("<"), span["kind"], lit(">"))
        return struct(
            redacted.alias("text"), greatest(acc["end"], span["end"]).alias("end")
        )

    def append_remainder(acc: Column) -> Column:
        return concat(acc["text"], substr(text, acc["end"] + 1))

    return aggregate(
        spans, expr("struct('' AS text, 0L AS end)"), append_span, append_remainder
    )


def _extract_candidates() -> Column:
    return apply_text_udf(
        lambda texts: [*map(propose, texts.to_pylist())], f"array<{CANDIDATE_SCHEMA}>"
    )


def _build_features(span: Column, labelers: Sequence[Labeler]) -> list[Column]:
    """Return the labeler votes followed by indicator features for the span's kind and shape."""
    flags = [span["kind"] == kind for kind in FINDERS_BY_KIND] + [
        span["value"].rlike(p) for p in _SHAPE_PATTERNS
    ]
    return [labeler(span) for labeler in labelers] + [
        flag.cast("int") for flag in flags
    ]


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
