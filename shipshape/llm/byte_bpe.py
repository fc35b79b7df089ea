"""Byte-level BPE encoding and decoding with the tokenizers library.

A byte-level vocabulary spells each byte as one printable character, so that every byte sequence
is a string of such characters. ``from_ranks`` builds a tokenizer from a file of ranks (a base64
token and its rank per line); ``from_file`` loads one stored as JSON. Tokenizers pass to the
executors as JSON text, so only the session's own machine reads the file.

Token ids are kept as little-endian unsigned 32-bit integers in one binary value per text.
"""

from __future__ import annotations

import base64
import json
import os
import re
import sys
from array import array
from functools import lru_cache

import numpy as np
from pyspark.sql import Column
from tokenizers import Regex, Tokenizer, decoders, models, pre_tokenizers

from shipshape.llm.texts import map_texts

#: The split pattern that this family of vocabularies was trained with.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: All characters that Unicode calls white space, as the pattern's \s does.
_SPACE = "\t-\r \x85\xa0  -     　"
_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
#: A word that PATTERN takes as one piece.
_WORD = f" ?[{_LATIN}]+"
#: Stretches whose borders are borders of pieces under PATTERN, whatever stands around them.
_STRETCH = re.compile(
    f"{_WORD}(?![^!-/:-@{_SPACE}])| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
_ONE_PIECE = re.compile(_WORD)

#: Encoded stretches that a task remembers, and the longest that it does.
MEMORY = 300_000
LONGEST_REMEMBERED = 64


@lru_cache(maxsize=1)
def byte_characters() -> tuple[str, ...]:
    """The printable character that stands for each byte.

    Visible Latin-1 characters stand for themselves, the other bytes for those from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return tuple(chr(b if b in visible else next(others)) for b in range(256))


def spelled(token: bytes) -> str:
    return "".join(map(byte_characters().__getitem__, token))


def unspelled(token: str) -> bytes:
    """The bytes that a vocabulary entry stands for; others, like special tokens, are plain text."""
    table = {c: b for b, c in enumerate(byte_characters())}
    return bytes(table[c] for c in token) if all(c in table for c in token) else token.encode()


def last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two tokens that join into ``token`` when lower-ranked pairs are joined first."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        rank, i = min((ranks.get(parts[i] + parts[i + 1], len(ranks)), i) for i in range(len(parts) - 1))
        if rank >= ranks[token]:
            raise ValueError(f"no pair of tokens of lower rank makes up {token!r}")
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts[0], parts[1]


def from_ranks(path: str, pattern: str = PATTERN) -> str:
    """The JSON text of a tokenizer with the ranks stored in the file at ``path``."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, filter(None, map(bytes.strip, lines)))}
    merges = [last_merge(t, ranks) for t in sorted(ranks, key=ranks.__getitem__) if len(t) > 1]
    tokenizer = Tokenizer(
        models.BPE(
            {spelled(t): r for t, r in ranks.items()}, [(spelled(a), spelled(b)) for a, b in merges], ignore_merges=True
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.Split(Regex(pattern), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
    )
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer.to_str()


def from_file(path: str) -> str:
    """The JSON text of the tokenizer stored at ``path``."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def default_file(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder(dict):
    """Encodes whole texts; remembers the ids of stretches, words above all, which recur a lot."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.split, self.merge = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model.tokenize

    def __missing__(self, stretch: str) -> bytes:
        if _ONE_PIECE.fullmatch(stretch):
            pieces = [spelled(stretch.encode())]
        else:
            pieces = [piece for piece, _ in self.split(stretch)]
        packed = array("I", [token.id for piece in pieces for token in self.merge(piece)])
        if sys.byteorder == "big":
            packed.byteswap()
        packed = packed.tobytes()
        if len(stretch) <= LONGEST_REMEMBERED:
            self[stretch] = packed
        return packed

    def ids(self, text: bytes) -> bytes:
        """The text's token ids, packed. Strings of special tokens are ordinary text."""
        if len(self) > MEMORY:
            self.clear()
        return b"".join(map(self.__getitem__, _STRETCH.findall(text.decode("utf-8", "replace"))))


class Vocabulary:
    """What each token id stands for, in bytes."""

    def __init__(self, tokenizer_json: str):
        described = json.loads(tokenizer_json)
        entries = {i: unspelled(t) for t, i in described["model"]["vocab"].items()}
        entries |= {t["id"]: t["content"].encode() for t in described.get("added_tokens", [])}
        self.tokens = [entries.get(i, b"") for i in range(max(entries, default=-1) + 1)]
        self.lengths = np.array([len(t) for t in self.tokens], np.int64)

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))

    def spans(self, packed: bytes) -> tuple[np.ndarray, np.ndarray]:
        """First character of each token, and the one after its last.

        A token that holds part of a character's bytes spans the whole character.
        """
        ends = np.cumsum(self.lengths[np.frombuffer(packed, "<u4")])
        starts = ends - self.lengths[np.frombuffer(packed, "<u4")]
        leads = (np.frombuffer(self.decode(packed), np.uint8) & 0xC0) != 0x80
        character = np.concatenate((np.cumsum(leads) - 1, [leads.sum()]))
        return character[starts], character[np.maximum(ends - 1, starts)] + (ends > starts)


def encode(column: Column, tokenizer_json: str) -> Column:
    """Each text's token ids, packed in a binary value; missing and empty texts have none."""
    return map_texts(
        column, lambda: lambda text, e=Encoder(tokenizer_json): (e.ids(text),), {"ids": "binary"}
    )["ids"]


def encode_with_spans(column: Column, tokenizer_json: str) -> Column:
    """Struct of ``ids`` as in ``encode`` and the character spans ``starts`` and ``ends``."""

    def prepare():
        encoder, vocabulary = Encoder(tokenizer_json), Vocabulary(tokenizer_json)

        def run(text: bytes) -> tuple:
            packed = encoder.ids(text)
            return (packed, *vocabulary.spans(packed))

        return run

    return map_texts(column, prepare, {"ids": "binary", "starts": "array<bigint>", "ends": "array<bigint>"})


def decode(column: Column, tokenizer_json: str) -> Column:
    """The bytes that packed token ids stand for.

    Bytes, not text: cut anywhere in a sequence, they may begin or end within a character. The
    bytes of adjacent pieces joined give the whole text back.
    """
    return map_texts(
        column, lambda: lambda ids, v=Vocabulary(tokenizer_json): (v.decode(ids),), {"text": "binary"}
    )["text"]
