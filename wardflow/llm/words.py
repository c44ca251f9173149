"""Split batches of texts into dictionary-encoded words, without creating a Python object per word."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = ord(" ")


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. Text `i` spans `ids[bounds[i]:bounds[i + 1]]`."""

    ids: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray
    byte_starts: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Split `data` at `offsets` into a zero-copy Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to cumulative offsets, from zero to the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    lengths = ends - starts
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_ids],
    )


def build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a table for `split_words` that lower-cases A to Z and maps separators to spaces."""
    separators = set(separators)
    return bytes(
        SPACE if byte in separators else byte for byte in bytes(range(256)).lower()
    )


def split_words(texts: pa.Array, table: bytes) -> Words:
    """Translate the bytes of each text using `table`, then split on spaces."""
    data, offsets = utf8_bytes(texts)
    translated = data.tobytes().translate(table)
    in_word = np.frombuffer(translated, np.uint8) != SPACE
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    encoded = split_bytes(
        translated.translate(None, b" "), lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return Words(
        encoded.indices.to_numpy(),
        encoded.dictionary,
        np.searchsorted(starts, offsets),
        starts,
    )
