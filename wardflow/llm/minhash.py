"""Shingle sets and MinHash signatures using one-permutation hashing.

Each shingle is hashed once into a bin, and each bin keeps its minimum hash (Li et al., "One
Permutation Hashing", 2012). An empty bin probes its own fixed sequence of random bins and copies
the first non-empty one (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing",
2017). The probability that two sets collide in a bin then equals their Jaccard similarity.
"""

import math
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from wardflow.llm.frames import to_list_array, apply_text_udf, records
from wardflow.llm.words import build_translation_table, split_words

_WORD_TRANSLATION_TABLE = build_translation_table(b" \t\n\v\f\r")
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard threshold, shingle size and LSH banding settings for near-duplicate detection."""

    percent: int = 80
    shingle_words: int = 5
    band_bins: int = 7
    miss_chance: float = 1e-5

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be above 0 and at most 100")

    @property
    def bands(self) -> int:
        """Number of bands for a false negative rate of at most `miss_chance` at the threshold."""
        band_miss_prob = 1 - (self.percent / 100) ** self.band_bins
        return (
            math.ceil(math.log(self.miss_chance, band_miss_prob))
            if band_miss_prob
            else 1
        )

    def holds(self, intersection_size, left_size, right_size):
        """Check whether two sets meet the Jaccard threshold, given set and intersection sizes."""
        return 100 * intersection_size >= self.percent * (
            left_size + right_size - intersection_size
        )

    def shingles(self) -> Column:
        """Return the sorted 64-bit hashes of the distinct shingles in `text`."""
        return apply_text_udf(
            lambda texts: shingle_sets(texts, self.shingle_words), "array<long>"
        )

    def sketch(self) -> Column:
        """Return the `size`, `digest` and per-band LSH `buckets` of the shingle set of `text`."""
        return apply_text_udf(
            self._sketches, "size long, digest binary, buckets array<long>"
        )

    def _sketches(self, texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, self.shingle_words)
        signatures = compute_minhash_signatures(
            sets, self.bands * self.band_bins
        ).reshape(len(sets), self.bands, -1)
        buckets = np.arange(self.bands, dtype=np.uint64)
        for bin_index in range(self.band_bins):
            buckets = _mix_hashes(buckets + signatures[:, :, bin_index].view(np.uint64))
        return records(
            size=[len(shingles) for shingles in sets],
            digest=[xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
            buckets=to_list_array(
                buckets.view(np.int64).ravel(), np.arange(len(sets) + 1) * self.bands
            ),
        )


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A text with too few words is one shingle."""
    words = split_words(texts, _WORD_TRANSLATION_TABLE)
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.ids
    ]
    sets = []
    for start, end in pairwise(words.bounds.tolist()):
        width = max(min(shingle_words, end - start), 1)
        shingles = hashes[start : end - width + 1]
        for offset in range(1, width):
            shingles = (
                shingles * _GOLDEN + hashes[start + offset : end - width + 1 + offset]
            )
        sorted_hashes = np.sort(_mix_hashes(shingles).view(np.int64))
        sets.append(
            np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )
        )
    return sets


def compute_minhash_signatures(sets: list[np.ndarray], n_bins: int) -> np.ndarray:
    """Return one signature of `n_bins` hashes per sorted set. Empty sets get all zeros."""
    bin_edges = np.array([-(2**63) + i * (2**64 // n_bins) for i in range(n_bins)])
    signatures = np.zeros((len(sets), n_bins), np.int64)
    filled = np.zeros((len(sets), n_bins), bool)
    for row, shingles in enumerate(sets):
        bin_starts = np.searchsorted(shingles, bin_edges)
        filled[row] = bin_starts < np.append(bin_starts[1:], len(shingles))
        signatures[row, filled[row]] = shingles[bin_starts[filled[row]]]

    rows, empty_bins = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
    for attempt in count(1):
        if not len(rows):
            return signatures
        seeds = (np.arange(n_bins, dtype=np.uint64) + attempt * n_bins) * _GOLDEN
        probe_bins = (_mix_hashes(seeds) % n_bins).astype(np.intp)[empty_bins]
        found = filled[rows, probe_bins]
        signatures[rows[found], empty_bins[found]] = signatures[
            rows[found], probe_bins[found]
        ]
        rows = rows[~found]
        empty_bins = empty_bins[~found]


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)
