"""A common interface to the tokenizers of the `sentencepiece` and `tokenizers` libraries."""

import os
from pathlib import Path
from typing import NamedTuple

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer


class Chunk(NamedTuple):
    """A tokenized text: token ids, character offsets and anchor flags marking safe splice points."""

    ids: list[int]
    offsets: list[tuple[int, int]]
    anchors: list[bool]


class PieceVocabulary:
    """A SentencePiece byte-pair encoding (BPE) tokenizer."""

    def __init__(self, path: Path) -> None:
        self.model = SentencePieceProcessor(model_proto=path.read_bytes())

    def count(self, text: str) -> int:
        """Return the number of tokens in `text`."""
        return len(self.model.encode(text))

    def encode(self, text: str) -> Chunk:
        """Tokenize `text`. Merges apply to the whole text, so any non-empty token span is an anchor."""
        encoded = self.model.encode(text, out_type="offset_mapping")
        offsets = encoded["offsets"]
        return Chunk(encoded["ids"], offsets, [start < end for start, end in offsets])


class WordVocabulary:
    """A Hugging Face tokenizer that pre-tokenizes text into words and encodes each separately."""

    def __init__(self, path: Path) -> None:
        self.model = Tokenizer.from_file(str(path))
        self.model.no_truncation()
        self.model.no_padding()

    def count(self, text: str) -> int:
        """Return the number of tokens in `text`."""
        return len(self.model.encode(text, add_special_tokens=False))

    def encode(self, text: str) -> Chunk:
        """Tokenize `text`, marking the first token of every word except the last as an anchor."""
        encoded = self.model.encode(text, add_special_tokens=False)
        word_ids = encoded.word_ids
        anchors = [
            prev_id != word_id != word_ids[-1]
            for prev_id, word_id in zip([None, *word_ids], word_ids)
        ]
        return Chunk(encoded.ids, encoded.offsets, anchors)


Vocabulary = PieceVocabulary | WordVocabulary


def vocabulary_path(name: str | Path) -> Path:
    """Resolve a bare file name against `TOKENIZER_DIR`; return any other path unchanged."""
    path = Path(name)
    return (
        path
        if len(path.parts) > 1
        else Path(os.environ.get("TOKENIZER_DIR", "")) / path
    )


def load_vocabulary(name: str | Path) -> Vocabulary:
    """Load a `.model` or `.json` tokenizer. It is serialised with tasks, so executors need no file."""
    path = vocabulary_path(name)
    return PieceVocabulary(path) if path.suffix == ".model" else WordVocabulary(path)
