"""Token ids of whole texts, as bytes.

Corpora repeat their words, so the text is cut at single blanks between two
visible characters, where no tokenizer that splits on white space joins
anything, and each piece is encoded once and kept.  Joining the ids of the
pieces gives exactly the ids of the text.
"""

from __future__ import annotations

import re
import string
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np

_CUT = re.compile(r" (?<=[!-~\w] )(?=[!-~\w])")
_LETTERS, _SIGNS = "[A-Za-zÀ-ÖØ-öø-ÿ]+", r"[!-&(-/:-@\[-`{-~]"
# Words with signs behind them, on one or more lines: their parts are the same for all tokenizers handled here.
_PLAIN = re.compile(rf"{_LETTERS}{_SIGNS}*(?:\n{_LETTERS}{_SIGNS}*)*")
_PARTS = re.compile(rf"{_LETTERS}|{_SIGNS}+|\n")
_WORD, _SIGN_CHARS = re.compile(_LETTERS), string.punctuation.replace("'", "")
_PROBE = "The Élan thorreou, of.\nAnd (x) it!!\nß"

# Byte-level vocabularies write visible Latin-1 bytes as themselves and the others as code points from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTES = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in _VISIBLE)}


class _Known(dict[str, bytes]):
    """The ids of pieces; those of a new piece are found when it is first asked for."""

    def __init__(self, find: Callable[[str], bytes]):
        super().__init__()
        self.find = find

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = self.find(piece)
        return ids


class Encoder:
    """Encodes texts with a tokenizer file, without special tokens; ids are little-endian unsigned 32-bit integers."""

    def __init__(self, path: str, kept_pieces: int = 800_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.kept_pieces = kept_pieces
        self.known = _Known(self.piece)
        self.parts: dict[str, bytes] = {}
        pieces = [x for x in _CUT.split(_PROBE)[1:] if _PLAIN.fullmatch(x)]
        expected = self._whole([" " + x for x in pieces])
        #: How the tokenizer treats the parts of a plain piece, or None if it is another kind of tokenizer.
        self.style = next((style for style in ("blanks kept", "lower case, no blanks")
                           if [self._by_part(x, style) for x in pieces] == expected), None)

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.asarray(x.ids, "<u4").tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _by_part(self, piece: str, style: str) -> bytes:
        """A plain piece and the blank before it, without the costly general splitting."""
        if style == "blanks kept":
            parts = _PARTS.findall(piece)
            parts[0] = " " + parts[0]
        else:
            parts = [x for x in _PARTS.findall(piece.lower()) if x != "\n"]
        ids = self.parts
        return b"".join([ids[x] if x in ids else ids.setdefault(x, self._part(x)) for x in parts])

    def _part(self, part: str) -> bytes:
        text = part.replace(" ", "Ġ") if part.isascii() and part != "\n" else part.encode().decode("latin-1").translate(_BYTES)
        return array("I", [token.id for token in self.model.tokenize(text)]).tobytes()

    def piece(self, piece: str) -> bytes:
        """A piece that is not known yet, with the blank before it."""
        word = piece.rstrip(_SIGN_CHARS)
        if self.style and (word.isalpha() if word.isascii() else _WORD.fullmatch(word)):
            # Most new pieces are one word, often with other signs behind it than before.
            if len(word) < len(piece):
                signs = piece[len(word):]
                return self.known[word] + (self.parts[signs] if signs in self.parts else self.parts.setdefault(signs, self._part(signs)))
            return self._part(" " + word if self.style == "blanks kept" else word.lower())
        return self._by_part(piece, self.style) if self.style and _PLAIN.fullmatch(piece) else self._whole([" " + piece])[0]

    def encode(self, texts: Iterable[str], group_chars: int = 1_000_000) -> Iterator[bytes]:
        """The ids of each text; texts are worked on in groups of about ``group_chars``."""
        group: list[str] = []
        size = 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size >= group_chars:
                yield from self._group(group)
                group, size = [], 0
        yield from self._group(group)

    def _group(self, texts: list[str]) -> list[bytes]:
        pieces = [_CUT.split(text) for text in texts]
        if len(self.known) > self.kept_pieces:
            self.known.clear()
            self.parts.clear()
        first = self._whole([own[0] for own in pieces])
        return [start + b"".join(map(self.known.__getitem__, own[1:])) for start, own in zip(first, pieces)]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each file and worker process."""
    return Encoder(path)
