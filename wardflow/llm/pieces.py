"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import json
import re
import string
import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline
from tokenizers import Tokenizer
from tokenizers.models import Model

from wardflow.llm.frames import to_list_array, apply_text_udf, records
from wardflow.llm.vocabularies import WordVocabulary, vocabulary_path
from wardflow.llm.words import SPACE, lengths_to_offsets, split_bytes, spans, utf8_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")
_REMEMBERED_WORDS, _REMEMBERED_BYTES = 500_000, 64
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
# Byte-level vocabularies map non-printable bytes to characters starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


def tokenize_and_chunk(
    documents: DataFrame, tokenizer: str, eos_token_id: int, max_length: int = 1024
) -> DataFrame:
    """Return one row per document chunk: `doc_id`, `piece`, `start`, `length` and `ids`.

    Each text is encoded with the `.json` tokenizer and `eos_token_id` is appended. Only documents
    over `max_length` tokens are split; the first chunk may be shorter and the rest are full.
    `ids` holds the token ids packed as little-endian uint32. Null or empty text yields one chunk
    containing only `eos_token_id`. Rows are processed independently, even with null or duplicate
    ids, and other columns are not read.
    """
    encoder = _CachingEncoder(WordVocabulary(vocabulary_path(tokenizer)).model)

    def chunk_batch(texts: pa.Array) -> pa.Array:
        ids, doc_offsets = encoder.encode(texts)
        ids = np.insert(ids, doc_offsets[1:], eos_token_id)
        lengths = np.diff(doc_offsets) + 1
        chunk_counts = -(-lengths // max_length)
        doc_idx, chunk_idx = spans(np.zeros_like(chunk_counts), chunk_counts)
        end = lengths[doc_idx] - (chunk_counts[doc_idx] - 1 - chunk_idx) * max_length
        start = np.maximum(end - max_length, 0)
        packed_ids = split_bytes(
            ids, lengths_to_offsets(end - start) * TOKEN_ID_DTYPE.itemsize
        )
        chunks = records(
            piece=chunk_idx, start=start, length=end - start, ids=packed_ids
        )
        return to_list_array(chunks, lengths_to_offsets(chunk_counts))

    chunks_col = apply_text_udf(
        chunk_batch, "array<struct<piece int, start long, length long, ids binary>>"
    )
    return documents.select("doc_id", chunks_col.alias("pieces")).select(
        "doc_id", inline("pieces")
    )


class _CachingEncoder:
    """Batch encoder that caches token ids to avoid tokenizing the same word repeatedly."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.by_word = _encodes_words_independently(tokenizer)
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = utf8_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.by_word:
            is_boundary[:-1] = _word_starts(data, text_offsets)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = split_bytes(data, word_offsets).dictionary_encode()
        packed_ids, packed_offsets = utf8_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            packed_ids.view(TOKEN_ID_DTYPE),
            packed_offsets[np.searchsorted(word_offsets, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        if len(self.known) > _REMEMBERED_WORDS:
            self.known.clear()
        model, encoded_words = self.tokenizer.model, []
        for word in distinct_words.to_numpy(zero_copy_only=False):
            if (packed_ids := self.known.get(word)) is None:
                ids = self._ask(model, word)
                packed_ids = struct.pack(f"<{len(ids)}I", *ids)
                if len(word) <= _REMEMBERED_BYTES:
                    self.known[word] = packed_ids
            encoded_words.append(packed_ids)
        return pa.array(encoded_words, pa.large_binary())

    def _ask(self, model: Model, word: bytes) -> list[int]:
        """Tokenize a word. Plain words skip pre-tokenization, as the model alone is much faster."""
        if self.by_word and _PLAIN_WORD_PATTERN.fullmatch(word.decode()):
            byte_level_word = word.decode("latin-1").translate(_BYTE_TO_UNICODE)
            return [token.id for token in model.tokenize(byte_level_word)]
        return self.tokenizer.encode(word.decode(), add_special_tokens=False).ids


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    """Return whether it splits on the ByteLevel regex and no normaliser or added token interferes."""
    config = json.loads(tokenizer.to_str())
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            set(token["content"]) & set(" \n" + _PUNCTUATION)
            or _PLAIN_WORD_PATTERN.fullmatch(token["content"])
            or any(token[option] for option in ("lstrip", "rstrip", "single_word"))
            for token in config["added_tokens"]
        )
    )


def _word_starts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes before which the ByteLevel regex splits in any context.

    It always splits before whitespace that follows a visible character, before punctuation that
    follows a letter, and after a single line feed between a visible character and a letter.
    """

    def preceded_by(mask: np.ndarray) -> np.ndarray:
        shifted = np.roll(mask, 1)
        shifted[text_offsets[text_offsets < len(data)]] = False
        return shifted

    def is_in(chars: str) -> np.ndarray:
        lookup_table = bytes(chr(byte) in chars for byte in range(256))
        return np.frombuffer(data.tobytes().translate(lookup_table), bool)

    # The second condition matches the last byte of U+00C0 to U+07FF, none of which is whitespace.
    is_visible = ((data > SPACE) & (data < 0x7F)) | preceded_by(
        (data >= 0xC3) & (data <= 0xDF)
    )
    is_letter = is_in(string.ascii_letters)
    newline_boundary = preceded_by(is_visible) & (data == ord("\n"))
    space_boundary = preceded_by(is_visible) & (data == SPACE)
    return (
        space_boundary
        | newline_boundary
        | (preceded_by(is_letter) & is_in(_PUNCTUATION))
        | (preceded_by(newline_boundary) & is_letter)
    )
