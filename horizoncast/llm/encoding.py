"""Whole texts to token ids, with the ids of recurring pieces remembered.

The tokenizers used here split a text before merging anything, and always
split before a blank that follows a non-blank or precedes one. Texts are cut
there, so a piece such as " word" has the same ids wherever it stands and is
encoded once per worker instead of once per occurrence. Special-token strings
inside a text are ordinary text.
"""

from __future__ import annotations

import functools
import json
import os
import re
import struct
from array import array

import numpy as np
from tokenizers import Tokenizer

REMEMBERED_WORDS = 400_000
FIRST_WORDS = 50_000
REMEMBERED_CHARS = 64
SEEN_PLACES = 1 << 23

_INSIDE_BLANKS = re.compile(r"\s (?:\s|\Z)")
_CUT = re.compile(r"(?<=\S)(?= )|(?= \S)")
_CLOSING = frozenset(".,;:!?)|\"*&$%#")
_SPAN = struct.Struct("<qq")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """File ``name`` in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, which jobs send to their workers."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def id_width(tokenizer_json: str, *others: int) -> int:
    """Bytes that hold any id of the tokenizer, and the ``others``."""
    tokenizer = json.loads(tokenizer_json)
    ids = [*tokenizer["model"]["vocab"].values(), *[t["id"] for t in tokenizer["added_tokens"]], *others]
    return 2 if max(ids) < 1 << 16 else 4


def narrow_ids(ids: bytes, width: int) -> bytes:
    """32-bit ids in ``width`` bytes each."""
    return ids if width == 4 else np.frombuffer(ids, dtype="<u4").astype("<u2").tobytes()


def wide_ids(ids: bytes, width: int) -> bytes:
    """The 32-bit ids that ``narrow_ids`` took."""
    return bytes(ids) if width == 4 else np.frombuffer(ids, dtype="<u2").astype("<u4").tobytes()


def _byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


_BYTE_CHARACTERS = _byte_characters()


class _WordMemory(dict):
    """What the tokenizer gives for each word that follows a blank.

    Words of plain letters are one unit before merging, so their tokens come
    straight from the merge model; everything else takes the whole tokenizer.
    After the first ``FIRST_WORDS``, a word is remembered from its second occurrence on: most distinct words never recur.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        first = self._tokenizer.encode(" A", add_special_tokens=False).tokens[0]
        self._blank = _BYTE_CHARACTERS[32] if first.startswith(_BYTE_CHARACTERS[32]) else ""
        self._lowers = "A" not in first
        self._seen = bytearray(SEEN_PLACES)  # by hash; a word that shares its place is remembered at once

    def _stays_letter(self, character: str) -> bool:
        """Whether it still ends in a letter once normalised; some letters become a letter and a mark."""
        normalizer = self._tokenizer.normalizer
        return character.isalpha() and (
            character.isascii() or normalizer is None or normalizer.normalize_str(character)[-1:].isalpha())

    def __missing__(self, word: str) -> bytes:
        if len(word) > 1 and word[-1] in _CLOSING and self._stays_letter(word[-2]):
            found = self.closed(self[word[:-1]], word)
        elif word.isalpha() and max(word) <= self.plain:
            text = (word.lower() if self._lowers else word).encode().decode("latin-1").translate(_BYTE_CHARACTERS)
            found = self.merged(self._model.tokenize(self._blank + text))
        else:
            found = self.whole(" " + word)
        if len(word) <= REMEMBERED_CHARS and len(self) < REMEMBERED_WORDS:
            place = hash(word) % SEEN_PLACES
            if len(self) < FIRST_WORDS or self._seen[place]:
                self[word] = found
            else:
                self._seen[place] = 1
        return found

    def parts(self, text: str) -> tuple[list[str], list[bytes]]:
        """Pieces of ``text`` whose tokens do not depend on their neighbours, and those."""
        if not _INSIDE_BLANKS.search(text):
            head, *words = text.split(" ")
            return [head, *words], [self.whole(head), *[self[word] for word in words]]
        pieces = _CUT.split(text)
        return pieces, [self[p[1:]] if p[:1] == " " and not p[1:2].isspace() else self.whole(p) for p in pieces]


class IdEncoder(_WordMemory):
    """Texts to little-endian unsigned 32-bit ids."""

    plain = "\u00ff"

    def merged(self, tokens: list) -> bytes:
        return array("I", [token.id for token in tokens]).tobytes()

    def whole(self, piece: str) -> bytes:
        return array("I", self._tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()

    def closed(self, ids: bytes, word: str) -> bytes:
        return ids + self.whole(word[-1])

    def encode(self, text: str | None) -> bytes:
        return b"".join(self.parts(text)[1]) if text else b""


class SpanEncoder(_WordMemory):
    """Texts to the character span of each token."""

    plain = "\u007f"

    def merged(self, tokens: list) -> bytes:
        # The model counts bytes, and the character that stands for the blank has two.
        shift = 1 - len(self._blank.encode())
        return b"".join([_SPAN.pack(max(0, a + shift), b + shift) for a, b in [token.offsets for token in tokens]])

    def whole(self, piece: str) -> bytes:
        offsets = self._tokenizer.encode(piece, add_special_tokens=False).offsets
        return b"".join([_SPAN.pack(*span) for span in offsets])

    def closed(self, spans: bytes, word: str) -> bytes:
        return spans + _SPAN.pack(len(word), len(word) + 1)

    def encode(self, text: str | None) -> np.ndarray:
        """Rows (start, end) in characters, one per token, in text order."""
        if not text:
            return np.zeros((0, 2), dtype=np.int64)
        pieces, spans = self.parts(text)
        lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        if sum(map(len, pieces)) != len(text):
            lengths[1:] += 1  # the blanks at which the text was split
        counts = np.fromiter(map(len, spans), dtype=np.int64, count=len(spans)) // _SPAN.size
        within = np.frombuffer(b"".join(spans), dtype="<i8").reshape(-1, 2)
        return within + np.repeat(np.cumsum(lengths) - lengths, counts)[:, None]


@functools.lru_cache(maxsize=2)
def id_encoder(tokenizer_json: str) -> IdEncoder:
    """This worker's encoder; later tasks in the same worker reuse its memory."""
    return IdEncoder(tokenizer_json)


@functools.lru_cache(maxsize=1)
def span_encoder(tokenizer_json: str) -> SpanEncoder:
    return SpanEncoder(tokenizer_json)
