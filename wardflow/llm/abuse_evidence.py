"""Features that measure how much a text uses lexicon terms, as opposed to mentioning them."""

from collections.abc import Callable, Collection, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardflow.llm.lexicon import NO_TERM, Lexicon
from wardflow.llm.words import Words, build_translation_table, split_words, utf8_bytes

# Second-person words in English, German, French and Spanish.
SECOND_PERSON_WORDS = (
    "you your youre yourself bist dich dein deine tu toi vous eres usted".split()
)
# Words that report, discuss or negate what follows them.
DISTANCING_WORDS = """
    said says wrote called calling word words term terms insult insults slur quote quoted means
    not never nobody sagte nannte wort dit mot dijo palabra
""".split()

FEATURES = ("used", "density", "burst", "addressed", "mentioned")

_CUE_WINDOW_WORDS = 4
_BURST_WINDOW_WORDS = 100
_MAX_QUOTE_BYTES = 400
_MISSPELLED_STRENGTH = 0.8
_CLAUSE_DELIMITERS = b'.,;!?\n"'
# Map leetspeak digits to the letters they resemble.
_WORD_TRANSLATION_TABLE = build_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
).translate(bytes.maketrans(b"013457", b"oieast"))


def normalise_texts(texts: pa.Array) -> pa.Array:
    """Lowercase, normalise quotation marks and replace other non-ASCII punctuation with spaces."""
    ascii_quoted_texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), "[“”„«»]", '"'
    )
    return pc.replace_substring_regex(ascii_quoted_texts, r"[^\x00-\x7f\pL\pN\pM]", " ")


def tokenize_texts(normalised_texts: pa.Array) -> tuple[Words, pa.Array]:
    """Tokenize normalised texts and return the words and their vocabulary as strings."""
    words = split_words(normalised_texts, _WORD_TRANSLATION_TABLE)
    return words, words.vocabulary.cast(pa.large_string())


def distinct_text_word_pairs(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the sorted distinct (text index, word id) pairs as two arrays, and the vocabulary."""
    words, vocabulary = tokenize_texts(normalise_texts(texts))
    pairs = np.sort(words.owners() * len(vocabulary) + words.ids)
    text_indices, word_ids = np.divmod(
        pairs[np.diff(pairs, prepend=-1) > 0], len(vocabulary)
    )
    return text_indices, word_ids, vocabulary.cast(pa.string())


def misspelled_strength(strength, neighbour_count):
    """Discount a term's strength for fuzzy matches.

    A term with many known harmless neighbours likely has unknown ones, so it is discounted more.
    """
    return strength * _MISSPELLED_STRENGTH / (1 + neighbour_count)


class AbuseFeatureExtractor:
    """Extracts features using term strengths (0 to 1) and an allowlist of harmless near-matches."""

    def __init__(
        self, strengths: Mapping[str, float], allowlist: Collection[str], max_edits: int
    ) -> None:
        self.terms = list(strengths)
        self.harmless = list(allowlist)
        self.lexicon = Lexicon(self.terms, max_edits)
        nearest_terms, _ = self.lexicon.nearest(pa.array(self.harmless, pa.string()))
        neighbour_counts = np.bincount(
            nearest_terms[nearest_terms != NO_TERM], minlength=len(self.terms)
        )
        self.if_exact = np.array(list(strengths.values()))
        self.if_misspelled = misspelled_strength(self.if_exact, neighbour_counts)

    def measure(self, texts: pa.Array) -> np.ndarray:
        """Return one row of `FEATURES` per text."""
        return compute_hit_features(texts, self._weigh)

    def _weigh(self, vocabulary: pa.Array) -> np.ndarray:
        term_ids, edit_distances = self.lexicon.nearest(vocabulary)
        is_hit = (term_ids != NO_TERM) & ~_is_in(vocabulary, self.harmless)
        strengths = np.zeros(len(vocabulary))
        hit_terms = term_ids[is_hit]
        strengths[is_hit] = np.where(
            edit_distances[is_hit] > 0,
            self.if_misspelled[hit_terms],
            self.if_exact[hit_terms],
        )
        return strengths


def compute_hit_features(
    texts: pa.Array, strength_fn: Callable[[pa.Array], np.ndarray]
) -> np.ndarray:
    """Return one row of `FEATURES` per text. A hit is a word that `strength_fn` scores above 0.

    Each hit is classified by its context. Inside a quotation, or after a reporting or negating
    word in the same clause, it is only `mentioned`. Otherwise it is `used`, and also `addressed`
    if a second-person word is nearby. `burst` is the maximum used strength in a 100-word sliding
    window, so that a long clean text does not dilute an abusive passage.
    """
    texts = normalise_texts(texts)
    words, vocabulary = tokenize_texts(texts)
    strengths = strength_fn(vocabulary)
    hits = np.flatnonzero((strengths > 0)[words.ids])
    text_indices = np.searchsorted(words.bounds, hits, "right") - 1
    hit_strengths = strengths[words.ids[hits]]

    def has_cue(cues: list[str], start: np.ndarray, end: np.ndarray) -> np.ndarray:
        cue_positions = np.flatnonzero(_is_in(vocabulary, cues)[words.ids])
        start = np.maximum(start, hits - _CUE_WINDOW_WORDS)
        end = np.minimum(end, hits + _CUE_WINDOW_WORDS + 1)
        return np.searchsorted(cue_positions, start) < np.searchsorted(
            cue_positions, end
        )

    def sum_strengths(mask: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, hit_strengths * mask, len(texts))

    clause_starts, is_quoted = _get_clause_and_quote_context(
        texts, words.byte_starts[hits]
    )
    is_used = ~is_quoted & ~has_cue(
        DISTANCING_WORDS, np.searchsorted(words.byte_starts, clause_starts), hits
    )
    is_addressed = is_used & has_cue(
        SECOND_PERSON_WORDS, words.bounds[text_indices], words.bounds[text_indices + 1]
    )
    prefix_sums = np.concatenate([[0], np.cumsum(hit_strengths * is_used)])
    window_starts = np.searchsorted(
        hits, np.maximum(hits - _BURST_WINDOW_WORDS, words.bounds[text_indices])
    )
    burst = np.zeros(len(texts))
    np.maximum.at(burst, text_indices, prefix_sums[1:] - prefix_sums[window_starts])
    density = 100 * sum_strengths(is_used) / np.maximum(np.diff(words.bounds), 10)
    return np.log1p(
        [
            sum_strengths(is_used),
            density,
            burst,
            sum_strengths(is_addressed),
            sum_strengths(~is_used),
        ]
    ).T


def _is_in(vocabulary: pa.Array, words: list[str]) -> np.ndarray:
    return pc.is_in(vocabulary, pa.array(words, vocabulary.type)).to_numpy(
        zero_copy_only=False
    )


def _get_clause_and_quote_context(
    texts: pa.Array, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the clause start for each byte position, and whether the position is quoted.

    A position is quoted if it lies between a nearby pair of quotation marks on the same line, or
    on a line that starts with `>`.
    """
    data, offsets = utf8_bytes(texts)
    is_delimiter = data.tobytes().translate(
        bytes(byte in _CLAUSE_DELIMITERS for byte in range(256))
    )
    delimiters = np.flatnonzero(np.frombuffer(is_delimiter, bool))
    clause_starts = np.sort(np.concatenate([offsets, delimiters + 1]))
    line_starts = np.sort(
        np.concatenate([offsets, delimiters[data[delimiters] == ord("\n")] + 1])
    )
    line_index = np.searchsorted(line_starts, positions, "right") - 1
    quotes = np.append(delimiters[data[delimiters] == ord('"')], len(data))
    next_quote = np.searchsorted(quotes, positions)
    has_open_quote = (
        next_quote - np.searchsorted(quotes, line_starts[line_index])
    ) % 2 == 1
    has_closing_quote = quotes[next_quote] < np.minimum(
        line_starts[line_index + 1], quotes[next_quote - 1] + _MAX_QUOTE_BYTES
    )
    is_quoted = has_open_quote & has_closing_quote | (
        data[line_starts[line_index]] == ord(">")
    )
    return (
        clause_starts[np.searchsorted(clause_starts, positions, "right") - 1],
        is_quoted,
    )
