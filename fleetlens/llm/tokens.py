"""Public tokenizers, made from their files' content, so that tasks need no file of their own."""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

# How these vocabularies split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"

# The split pattern can't take runs of white space that are several times longer than this.
LONGEST_BLANK = 100_000
_LONG_BLANK = re.compile(rf"\s{{{LONGEST_BLANK}}}")


def read_tokenizer_file(path: str | None, name: str) -> bytes:
    """Content of ``path``; by default of the file ``name`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def parts_without_long_blanks(text: str) -> Iterator[str]:
    """``text`` in parts, cut after every ``LONGEST_BLANK`` characters of white space in a row."""
    done = 0
    for blank in _LONG_BLANK.finditer(text) if len(text) > LONGEST_BLANK else ():
        yield text[done : blank.end()]
        done = blank.end()
    yield text[done:]


class BytePairTokenizer:
    """Byte-level BPE from a rank file (lines of base64 token and rank). Encodes ordinary text of any length.

    Runs of over ``LONGEST_BLANK`` white-space characters are encoded in parts.
    """

    def __init__(self, ranks: bytes):
        self.ranks = ranks
        self.end_of_text = sum(1 for line in ranks.splitlines() if line)
        self._encoding = None

    @classmethod
    def from_file(cls, path: str | None = None) -> BytePairTokenizer:
        return cls(read_tokenizer_file(path, RANK_FILE))

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "end_of_text": self.end_of_text, "_encoding": None}

    @property
    def encoding(self) -> tiktoken.Encoding:
        if self._encoding is None:
            pairs = (line.split() for line in self.ranks.splitlines() if line)
            ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
            self._encoding = tiktoken.Encoding(
                "byte-pairs", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
            )
        return self._encoding

    def encode(self, text: str) -> list[int]:
        return [i for part in parts_without_long_blanks(text) for i in self.encoding.encode_ordinary(part)]

    def decode(self, ids: list[int]) -> str:
        return self.encoding.decode(ids)


class ByteLevelTokenizer:
    """A byte-level BPE tokenizer in the ``tokenizers`` library's JSON format, without that library's special tokens added.

    The ids are those of the library. Most texts take a path several times as fast, which merges by token number, as such files
    do. Texts that it can't take, with very long runs of white space or (if they count) special tokens, go through the library.
    """

    def __init__(self, definition: bytes, special_as_text: bool = True):
        self.definition, self.special_as_text = definition, special_as_text

    def __reduce__(self):
        return type(self), (self.definition, self.special_as_text)

    @classmethod
    def from_file(cls, path: str | None = None, special_as_text: bool = True) -> ByteLevelTokenizer:
        """``special_as_text``: strings of special tokens in a text are ordinary text, not those tokens."""
        return cls(read_tokenizer_file(path, BYTE_LEVEL_FILE), special_as_text)

    def encode(self, text: str) -> np.ndarray:
        encoding, special, _ = _byte_level(self.definition)
        odd = not self.special_as_text and any(s in text for s in special)
        if odd or (len(text) > LONGEST_BLANK and _LONG_BLANK.search(text)):
            whole = _byte_level_library(self.definition, self.special_as_text)
            return np.array(whole.encode(text, add_special_tokens=False).ids, np.uint32)
        return encoding.encode_to_numpy(text, disallowed_special=())

    @property
    def token_bytes(self) -> list[bytes]:
        """Bytes of each token; special tokens stand for their names."""
        return _byte_level(self.definition)[2]


@lru_cache(maxsize=2)
def _byte_level(definition: bytes) -> tuple[tiktoken.Encoding, list[str], list[bytes]]:
    content = json.loads(definition)
    # Printable bytes are written as themselves in these files, all others as the characters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in t): i for t, i in content["model"]["vocab"].items() if t not in special}
    names = {i: b for b, i in ranks.items()} | {i: t.encode() for t, i in special.items()}
    encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return encoding, list(special), [names.get(i, b"") for i in range(max(names) + 1)]


@lru_cache(maxsize=2)
def _byte_level_library(definition: bytes, special_as_text: bool) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition.decode())
    tokenizer.encode_special_tokens = special_as_text
    return tokenizer


class PieceTokenizer:
    """A ``sentencepiece`` model. It puts a space before the text by itself."""

    def __init__(self, model: bytes):
        self.model = model

    def __reduce__(self):
        return type(self), (self.model,)

    @classmethod
    def from_file(cls, path: str | None = None) -> PieceTokenizer:
        return cls(read_tokenizer_file(path, PIECE_FILE))

    def encode(self, text: str) -> np.ndarray:
        return np.array(_pieces(self.model)[0].encode(text), np.uint32)

    @property
    def token_bytes(self) -> list[bytes]:
        """Bytes of each piece, with a space for its mark of a word's start."""
        return _pieces(self.model)[1]


@lru_cache(maxsize=2)
def _pieces(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    return processor, [
        bytes([int(name[3:5], 16)]) if processor.is_byte(i) else name.replace("\u2581", " ").encode()
        for i, name in enumerate(names)
    ]
