"""Fuzzy word lookup by intersecting Levenshtein automata with a lexicon trie.

A word's automaton accepts all strings within edit distance `k` (Schulz and Mihov, "Fast String
Correction with Levenshtein Automata", 2002). Its state is `k + 1` bit vectors (Wu and Manber,
1992): bit `i` of vector `e` is set when the input so far is within `e` edits of the word's first
`i` characters. The automata for a batch of words traverse the trie together, and each prunes a
branch as soon as its state is empty.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NO_TERM = -1
STEM_MARK = "*"
MAX_TERM_LETTERS = 28
MAX_EDITS = 3
# Characters required per allowed edit; fuzzy matching short terms gives too many false positives.
# Stems require more characters, since each fuzzy prefix matches many words.
_LETTERS_PER_EDIT, STEM_LETTERS_PER_EDIT = 4, 6


@dataclass
class _Node:
    children: dict[str, "_Node"] = field(default_factory=dict)
    word: int = NO_TERM
    stem: int = NO_TERM


class Lexicon:
    """A trie of terms. A term ending in `*` is a stem and matches any word with that prefix."""

    def __init__(self, terms: Sequence[str], max_edits: int = 1) -> None:
        if not 0 <= max_edits <= MAX_EDITS or any(
            len(term) > MAX_TERM_LETTERS for term in terms
        ):
            raise ValueError(
                f"at most {MAX_EDITS} edits and {MAX_TERM_LETTERS} letters a term"
            )
        self.max_edits, self.root = max_edits, _Node()
        self.letters = {char for term in terms for char in term}
        for term_id, term in enumerate(terms):
            node = self.root
            for char in term.removesuffix(STEM_MARK):
                node = node.children.setdefault(char, _Node())
            if term.endswith(STEM_MARK):
                node.stem = term_id
            else:
                node.word = term_id

    def nearest(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each word's nearest term (or `NO_TERM`) and the edit distance.

        Distance to a stem uses the word's closest prefix. Ties go to the lowest term index.
        """
        lengths, char_masks = self._letter_places(words)
        term_ids = np.full(len(words), NO_TERM)
        distances = np.full(len(words), self.max_edits + 1)

        def update_best_match(matched: np.ndarray, term_id: int, distance: int) -> None:
            best = distances[matched]
            matched = matched[
                (best > distance) | (best == distance) & (term_ids[matched] > term_id)
            ]
            term_ids[matched], distances[matched] = term_id, distance

        for node, depth, active, state in self._reachable(len(words), char_masks):
            if node.stem != NO_TERM:
                for distance, bits in enumerate(
                    state[: depth // STEM_LETTERS_PER_EDIT + 1]
                ):
                    update_best_match(active[bits != 0], node.stem, distance)
            if node.word != NO_TERM:
                for distance, bits in enumerate(
                    state[: depth // _LETTERS_PER_EDIT + 1]
                ):
                    update_best_match(
                        active[(bits >> lengths[active]) & 1 == 1], node.word, distance
                    )
        return term_ids, distances

    def _reachable(
        self, n_words: int, char_masks: dict[str, np.ndarray]
    ) -> Iterator[tuple[_Node, int, np.ndarray, list[np.ndarray]]]:
        """Yield each reachable node with its depth, active word indices and automaton states."""
        initial_state = [
            np.full(n_words, (2 << e) - 1, np.uint32) for e in range(self.max_edits + 1)
        ]
        word_indices = np.arange(n_words)
        stack = [
            (*edge, 1, word_indices, initial_state)
            for edge in self.root.children.items()
        ]
        while stack:
            char, node, depth, active, state = stack.pop()
            state = _advance_state(state, char_masks[char][active])
            if len(still_active := np.flatnonzero(state[-1])):
                active, state = active[still_active], [
                    bits[still_active] for bits in state
                ]
                yield node, depth, active, state
                stack += [
                    (*edge, depth + 1, active, state) for edge in node.children.items()
                ]

    def _letter_places(
        self, words: pa.Array
    ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Return word lengths and per-character bitmasks, where bit `i + 1` marks position `i`."""
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        encoded = "".join(words.to_numpy(zero_copy_only=False)).encode("utf-32-le")
        code_points = np.frombuffer(encoded, "<u4")
        starts = np.cumsum(lengths) - lengths
        char_to_row = np.zeros(0x110000, np.int32)
        char_to_row[[ord(char) for char in self.letters]] = (
            np.arange(len(self.letters)) + 1
        )
        masks = np.zeros((len(self.letters) + 1, len(words)), np.uint32)
        for pos in range(MAX_TERM_LETTERS + MAX_EDITS):
            word_indices = np.flatnonzero(lengths > pos)
            masks[
                char_to_row[code_points[starts[word_indices] + pos]], word_indices
            ] |= np.uint32(2 << pos)
        char_masks = {char: masks[char_to_row[ord(char)]] for char in self.letters}
        return np.minimum(lengths, 32), char_masks


def _advance_state(state: list[np.ndarray], char_mask: np.ndarray) -> list[np.ndarray]:
    """Consume one character as a match, insertion or substitution, then apply deletions."""
    next_state = [(state[0] << 1) & char_mask]
    for prev_bits, bits in zip(state, state[1:]):
        next_state.append(
            (bits << 1) & char_mask | prev_bits | (prev_bits | next_state[-1]) << 1
        )
    return next_state
