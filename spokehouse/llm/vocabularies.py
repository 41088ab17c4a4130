"""Public subword vocabularies, read from SentencePiece models and tiktoken rank files."""

import base64
import os
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken

from spokehouse.errors import SpokehouseError
from spokehouse.llm.batches import Ragged, as_list

SENTENCEPIECE_32K = "piece_bpe_32k.model"
MULTILINGUAL_50K = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization regex for byte-level BPE. Assumes exactly one space before each word.
_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^ \p{L}\p{N}]+"


@dataclass(frozen=True)
class Vocabulary:
    """Vocabulary file contents, serialized with each task so executors don't need the file."""

    name: str
    content: bytes = field(repr=False)

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> "Vocabulary":
        """Load a `.model` or `.tiktoken` file from `directory` (default: `$TOKENIZER_DIR`)."""
        directory = directory or os.environ.get("TOKENIZER_DIR")
        if not directory:
            raise SpokehouseError(
                f"name the folder that holds {name}, or set TOKENIZER_DIR"
            )
        if Path(name).suffix not in _ENCODERS:
            raise SpokehouseError(f"{name} is neither a .model nor a .tiktoken file")
        return cls(name, Path(directory, name).read_bytes())

    @property
    def pieces(self) -> list[bytes]:
        """Bytes per token id. Word-initial tokens start with a space; special tokens are empty."""
        return _get_encoder(self).pieces

    @property
    def is_fallback(self) -> np.ndarray:
        """Boolean mask of the token ids that represent raw bytes rather than whole characters."""
        return _get_encoder(self).is_fallback

    def encode(self, distinct_words: pa.Array, texts: Ragged) -> Ragged:
        """Encode `split_words` output as subword ids per text. Whitespace produces no tokens."""
        ids_by_word = (
            _get_encoder(self).encode_words(as_list(distinct_words)).take(texts.values)
        )
        return Ragged(ids_by_word.values, ids_by_word.offsets[texts.offsets])


class _SentencePieceEncoder:
    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        ids = range(self._model.get_piece_size())
        fallback_checks = self._model.is_byte, self._model.is_unknown
        self.is_fallback = np.array(
            [any(check(i) for check in fallback_checks) for i in ids]
        )
        self.pieces = [self._piece(i) for i in ids]

    def _piece(self, token_id: int) -> bytes:
        if self.is_fallback[token_id] or self._model.is_control(token_id):
            return b""
        return self._model.id_to_piece(token_id).replace("\u2581", " ").encode()

    def encode_words(self, words: list[str]) -> Ragged:
        ids = self._model.encode(words, num_threads=1)
        return Ragged.from_arrow(pa.array(ids, pa.list_(pa.int32())))


class _ByteLevelEncoder:
    def __init__(self, content: bytes):
        lines = map(bytes.split, content.splitlines())
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in lines}
        self._model = tiktoken.Encoding(
            "words", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self.pieces = sorted(ranks, key=ranks.get)
        self.is_fallback = np.array(
            ["\ufffd" in p.decode(errors="replace") for p in self.pieces]
        )
        self._begins_word = np.array([piece.startswith(b" ") for piece in self.pieces])

    def encode_words(self, words: list[str]) -> Ragged:
        if not words:
            return Ragged(np.zeros(0, np.int32), np.zeros(1, np.int64))
        ids = self._model.encode_to_numpy(" " + " ".join(words), disallowed_special=())
        word_offsets = np.flatnonzero(self._begins_word[ids])
        return Ragged(ids.astype(np.int32), np.append(word_offsets, len(ids)))


_ENCODERS = {".model": _SentencePieceEncoder, ".tiktoken": _ByteLevelEncoder}


@lru_cache(maxsize=4)
def _get_encoder(vocabulary: Vocabulary) -> _SentencePieceEncoder | _ByteLevelEncoder:
    return _ENCODERS[Path(vocabulary.name).suffix](vocabulary.content)
