"""Exact token counts for texts of any length, using overlap resynchronisation.

A tokenizer needs a hundred times a text's size in memory, so long texts are encoded in overlapping
chunks. The accumulated encoding and the next chunk are spliced where both have the same anchor
token at the same offsets. If there is none, the overlap is doubled and the chunk is re-encoded.

The splice is exact. A token list is the byte-pair encoding of its text if and only if each adjacent
pair is the encoding of its own text, and every pair in the spliced list occurs in one of the two
encodings. For tokenizers that pre-tokenize into words, splices happen only where both sides start a
word, since a left-to-right scan gives identical results from that point on.
"""

from array import array
from bisect import bisect_left
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from wardflow.llm.frames import (
    pack_row_struct,
    apply_text_udf,
    unpack_row_struct,
    text_or_empty,
)
from wardflow.llm.vocabularies import Chunk, Vocabulary, load_vocabulary

# Never splice this close to a chunk boundary, which may split a special token or add a prefix.
_MARGIN_CHARS = 32


@dataclass
class Encoding:
    """The exact tokens of a text's first `covered` characters, with chunk and retry counters."""

    ids: array = field(default_factory=lambda: array("I"))
    starts: array = field(default_factory=lambda: array("I"))
    anchors: array = field(default_factory=lambda: array("B"))
    covered: int = 0
    chunks: int = 0
    widenings: int = 0

    def common_anchor(self, chunk: Chunk, chunk_start: int) -> tuple[int, int] | None:
        """Return a shared anchor token's indices in this encoding and in `chunk`, or None."""
        for chunk_idx, (offset, end) in enumerate(chunk.offsets):
            if chunk_start + end > self.covered - _MARGIN_CHARS:
                break
            if offset < _MARGIN_CHARS or not chunk.anchors[chunk_idx]:
                continue
            start = chunk_start + offset
            for encoding_idx in range(
                bisect_left(self.starts, start), bisect_left(self.starts, start + 1)
            ):
                if (
                    self.anchors[encoding_idx]
                    and self.ids[encoding_idx] == chunk.ids[chunk_idx]
                ):
                    return encoding_idx, chunk_idx
        return None

    def splice(
        self,
        encoding_idx: int,
        chunk_idx: int,
        chunk: Chunk,
        chunk_start: int,
        chunk_end: int,
    ) -> None:
        """Replace the tokens from `encoding_idx` onward with the chunk's from `chunk_idx` onward."""
        self.ids[encoding_idx:] = array("I", chunk.ids[chunk_idx:])
        self.starts[encoding_idx:] = array(
            "I", [chunk_start + start for start, _ in chunk.offsets[chunk_idx:]]
        )
        self.anchors[encoding_idx:] = array("B", chunk.anchors[chunk_idx:])
        self.covered = chunk_end
        self.chunks += 1


def encode_in_chunks(
    vocabulary: Vocabulary, text: str, chunk_chars: int, overlap_chars: int
) -> Encoding:
    """Encode the text in overlapping chunks, producing the same tokens as a single pass."""
    encoding, overlap = Encoding(), overlap_chars
    while encoding.covered < len(text):
        chunk_start = max(encoding.covered - overlap, 0)
        # Grow the step with the overlap so runtime stays linear even if the chunks never align.
        chunk_end = min(encoding.covered + max(chunk_chars, overlap), len(text))
        chunk = vocabulary.encode(text[chunk_start:chunk_end])
        if anchor := (
            encoding.common_anchor(chunk, chunk_start) if chunk_start else (0, 0)
        ):
            encoding.splice(*anchor, chunk, chunk_start, chunk_end)
            overlap = overlap_chars
        else:
            encoding.widenings += 1
            overlap *= 2
    return encoding


def count_tokens(
    documents: DataFrame,
    tokenizer: str,
    chunk_chars: int = 16_384,
    overlap_chars: int = 256,
) -> DataFrame:
    """Add `n_bytes`, `n_tokens`, `n_chunks` and `n_widenings` to every row, without a shuffle.

    `tokenizer` is a `.model` or `.json` BPE tokenizer file. No BOS or EOS token is added and
    nothing is truncated. Null text is treated as empty, and empty text has no tokens. Rows are
    processed independently, so null ids, duplicate rows and empty inputs need no special handling.
    Existing columns with the same name as an output column are overwritten.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("chunk_chars and overlap_chars must be positive")
    vocabulary = load_vocabulary(tokenizer)

    def count_text_tokens(text: str) -> tuple[int, int, int]:
        if len(text) <= chunk_chars:
            return vocabulary.count(text), 1, 0
        encoding = encode_in_chunks(vocabulary, text, chunk_chars, overlap_chars)
        return len(encoding.ids), encoding.chunks, encoding.widenings

    def count_batch_tokens(texts: pa.Array) -> list[tuple[int, int, int]]:
        return [count_text_tokens(text) for text in texts.to_pylist()]

    counts = apply_text_udf(
        count_batch_tokens, "tokens long, chunks int, widenings int"
    )
    return unpack_row_struct(
        pack_row_struct(documents, bytes=octet_length(text_or_empty()), counts=counts),
        n_bytes=col("bytes").cast("long"),
        n_tokens=col("counts.tokens"),
        n_chunks=col("counts.chunks"),
        n_widenings=col("counts.widenings"),
    )
