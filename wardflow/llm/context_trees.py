"""Prediction by partial matching (PPM) code lengths, using static byte-level context trees.

A tree stores the counts of the bytes that followed each context. A byte is coded in the longest
known context in which it was observed; each longer one costs an escape. Escapes use method C with
exclusion (Moffat, "Implementing the PPM Data Compression Scheme", 1990), so the probabilities of
all 256 bytes sum to one and the lengths are those of an ideal arithmetic coder.

An n-gram packs a byte and its preceding bytes into one integer, with the latest byte least
significant. The id of a `k`-byte context is those bytes with bit `8k` set, which distinguishes
contexts of different orders.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardflow.llm.frames import to_list_array, records
from wardflow.llm.words import utf8_bytes

# This byte never occurs in valid UTF-8. It pads the contexts at the start of a text.
_START_PADDING_BYTE = 0xFF


class ContextTree:
    """A static PPM model of one language."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, order: int) -> None:
        """Build the tree from the `counts` of `keys`, each a context id followed by a byte."""
        sort_indices = np.argsort(keys)
        self.order = order
        self.keys = keys[sort_indices]
        self.counts = counts[sort_indices]
        self.contexts, context_starts, self.escapes = np.unique(
            self.keys >> 8, return_index=True, return_counts=True
        )
        self.totals = np.add.reduceat(self.counts, context_starts) + self.escapes
        parent_counts = np.zeros_like(self.counts)
        for length in range(1, order + 1):
            level_mask = self.keys >> 8 * (length + 1) == 1
            parent_indices, _ = _find(
                self.keys, _key(self.keys[level_mask], length - 1)
            )
            parent_counts[level_mask] = self.counts[parent_indices]
        # PPM exclusion: counts to subtract from the next shorter context after an escape.
        self.ruled_out = np.add.reduceat(parent_counts, context_starts)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of the last byte of each n-gram."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded_counts = np.zeros(len(ngrams), np.int64)
        for length in range(self.order, -1, -1):
            keys = _key(ngrams[pending], length)
            context_indices, has_context = _find(self.contexts, keys >> 8)
            key_indices, has_key = _find(self.keys, keys)
            symbol_counts = np.where(
                has_key, self.counts[key_indices], self.escapes[context_indices]
            )
            bits[pending] += np.log2(
                np.where(
                    has_context,
                    (self.totals[context_indices] - excluded_counts) / symbol_counts,
                    1,
                )
            )
            pending = pending[~has_key]
            excluded_counts = np.where(has_context, self.ruled_out[context_indices], 0)[
                ~has_key
            ]
        bits[pending] += np.log2(256 - self.escapes[0])
        return bits


@dataclass(frozen=True)
class Forest:
    """Context trees keyed by language. A context pruned from one tree is pruned from all."""

    trees: dict[str, ContextTree]
    order: int
    complete: bool

    @classmethod
    def of(cls, counts: pa.Table, order: int, complete: bool = True) -> "Forest":
        """Build one tree per `lang` from a table with the count `n` of each `key`."""
        trees = {}
        for lang in sorted(counts["lang"].unique().to_pylist()):
            lang_counts = counts.filter(pc.equal(counts["lang"], lang))
            trees[lang] = ContextTree(
                lang_counts["key"].to_numpy(), lang_counts["n"].to_numpy(), order
            )
        return cls(trees, order, complete)

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return a (language, text) matrix of code lengths in bits, excluding `open_grams`."""
        unique_ngrams, ngram_ids, offsets = _index_ngrams(texts, self.order)
        is_resolved = self._settles(unique_ngrams)
        is_nonempty = np.diff(offsets) > 0
        bits = np.zeros((len(self.trees), len(texts)))
        for row, tree in zip(bits, self.trees.values()):
            lengths = tree.code_lengths(unique_ngrams) * is_resolved
            row[is_nonempty] = np.add.reduceat(
                lengths[ngram_ids], offsets[:-1][is_nonempty]
            )
        return bits

    def open_grams(self, texts: pa.Array) -> pa.Array:
        """Return, per text, each `gram` whose context may have been pruned, with its count `n`."""
        unique_ngrams, ngram_ids, offsets = _index_ngrams(texts, self.order)
        unresolved_positions = np.flatnonzero(~self._settles(unique_ngrams)[ngram_ids])
        text_indices = np.searchsorted(offsets, unresolved_positions, "right") - 1
        pairs, counts = np.unique(
            text_indices * len(unique_ngrams) + ngram_ids[unresolved_positions],
            return_counts=True,
        )
        text_indices, unresolved_ids = np.divmod(pairs, len(unique_ngrams))
        list_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        return to_list_array(
            records(gram=unique_ngrams[unresolved_ids], n=counts), list_offsets
        )

    def _settles(self, ngrams: np.ndarray) -> np.ndarray:
        if self.complete:
            return np.ones(len(ngrams), bool)
        contexts = _key(ngrams, self.order) >> 8
        return np.any(
            [_find(tree.contexts, contexts)[1] for tree in self.trees.values()], axis=0
        )


def extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte of the texts, and the text offsets."""
    text_bytes, offsets = utf8_bytes(texts)
    starts = offsets[offsets < len(text_bytes)]
    ngrams = text_bytes.astype(np.uint32 if order < 4 else np.uint64)
    for lag in range(1, order + 1):
        text_bytes = np.roll(text_bytes, 1)
        text_bytes[starts] = _START_PADDING_BYTE
        ngrams |= text_bytes.astype(ngrams.dtype) << 8 * lag
    return ngrams, offsets


def _index_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams, the index of the one ending at each byte, and text offsets."""
    ngrams, offsets = extract_ngrams(texts, order)
    encoded = pa.array(ngrams).dictionary_encode()
    unique_ngrams = encoded.dictionary.to_numpy().astype(np.int64)
    return unique_ngrams, encoded.indices.to_numpy().astype(np.intp), offsets


def _key(ngrams: np.ndarray, length: int) -> np.ndarray:
    """Return each n-gram's key: the id of its `length`-byte context, followed by its last byte."""
    marker = 256 ** (length + 1)
    return ngrams & (marker - 1) | marker


def _find(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search for each target, returning an in-bounds index and whether it was found."""
    index = np.minimum(np.searchsorted(sorted_values, targets), len(sorted_values) - 1)
    return index, sorted_values[index] == targets
