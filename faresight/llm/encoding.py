"""Token ids of whole texts, by a tokenizer file of the ``tokenizers`` library.

The tokenizers used here never form a token across a single space or line break
between two other characters, nor across the end of a word. So texts are cut
there, and also between a word and the marks behind it, so that a word is the
same piece with and without them. Each different piece is encoded once while a
worker remembers it. Plain words go straight to the tokenizer's model. The ids
are those of the whole text.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import cache
from operator import attrgetter

import numpy as np
from tokenizers import Tokenizer

# Pieces whose ids a worker remembers, about 200 bytes each.
KEPT_PIECES = 250_000

_ID = attrgetter("id")
_CUT = re.compile(r"(?<=\S) (?=\S)")
# Letters that every tokenizer keeps together, and marks that it sets apart.
LETTERS = [chr(c) for c in range(0x100) if chr(c).isalpha() and chr(c) not in "ªµº"]
MARKS = ".,;:!?"
# Marks between a letter or digit and white space, which stand apart from both.
# Cut off, they begin with a vertical tab instead of following a space.
_END_MARKS = re.compile(r"[.,;:!?#$%&*)\]](?<=[^\W_].)[.,;:!?#$%&*)\]]*(?![^ \n])")
_WORD = re.compile(f"(\n?)([{''.join(LETTERS)}]+)([{MARKS}]?)")


class _Pieces(dict):
    """Ids by piece, as bytes. A piece stands for itself after a space, after a
    line break if it begins with one, or after a word if it begins with a
    vertical tab. When the memory is full, the older half of it goes, without
    the pieces that were used since."""

    def __init__(self, tokenizer: Tokenizer):
        self.older: dict[str, bytes] = {}
        self.tokenizer = tokenizer
        self.tokenize = tokenizer.model.tokenize
        # How the model sees a letter, and the start of a word after a space.
        seen = lambda text: tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text)
        self.letters = {ord(c): "".join(part for part, _ in seen(c)) for c in LETTERS}
        self.english = all(self.letters[ord(c)] == c for c in LETTERS if c.isascii())
        self.before = seen(" a")[0][0].removesuffix("a") if len(seen(" a")) == 1 else None
        self.marks = {mark: self.plain(mark) for mark in ["", *MARKS]}
        self.line_break = self.plain("\n")

    def plain(self, text: str) -> bytes:
        """The ids of a text that is encoded as it stands."""
        return array("I", self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()

    def __missing__(self, piece: str) -> bytes:
        found = self.older.get(piece)
        if found is None:
            found = self.encoded(piece)
        if len(self) >= KEPT_PIECES // 2:
            self.older = dict(self)
            self.clear()
        self[piece] = found
        return found

    def encoded(self, piece: str) -> bytes:
        """The ids of a piece that is not remembered."""
        if self.english and self.before is not None and piece.isascii():
            if piece.isalpha():
                return array("I", map(_ID, self.tokenize(self.before + piece))).tobytes()
            if piece[0:1] == "\n" and piece[1:].isalpha():
                return self.line_break + array("I", map(_ID, self.tokenize(piece[1:]))).tobytes()
        word = _WORD.fullmatch(piece) if self.before is not None else None
        if word:
            start, letters, mark = word.groups()
            tokens = self.tokenize(("" if start else self.before) + letters.translate(self.letters))
            return (self.line_break if start else b"") + array("I", map(_ID, tokens)).tobytes() + self.marks[mark]
        if piece[:1] == "\v":
            return self.plain(piece[1:])
        if piece[:1] == "\n" and len(piece) > 1 and not piece[1].isspace() and not piece[-1].isspace():
            return self.plain(piece)
        if piece and not piece[0].isspace() and not piece[-1].isspace():
            return self.plain(" " + piece)
        raise ValueError("white space next to a cut")


class TextEncoder:
    """Encodes texts and ends each with ``end_id``.

    With ``special_as_text``, strings of special tokens that occur in a text
    are ordinary text; otherwise they become those tokens.
    """

    def __init__(self, path: str, end_id: int, special_as_text: bool = True):
        self.tokenizer = Tokenizer.from_file(path)
        self.pieces = _Pieces(self.tokenizer)
        self.tokenizer.encode_special_tokens = special_as_text
        special = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or r"(?!)")
        self.end = end_id.to_bytes(4, "little")

    def __call__(self, text: str | None) -> np.ndarray:
        """The ids of a text as unsigned 32-bit integers; a null text has only the end."""
        if not text:
            return np.frombuffer(self.end, np.uint32)
        if "\v" in text or self.special.search(text):
            return np.frombuffer(self.pieces.plain(text) + self.end, np.uint32)
        first, *rest = _END_MARKS.sub(r" \v\g<0>", text).replace("\n", " \n").split(" ")
        try:
            # The first word has no space before it, like one after a line break.
            ids = self.pieces["\n" + first][len(self.pieces.line_break) :] + b"".join(map(self.pieces.__getitem__, rest))
        except ValueError:  # longer white space: cut only at single spaces
            first, *rest = _CUT.split(text)
            ids = self.pieces.plain(first)
            ids += b"".join(self.pieces[piece] if not piece[-1].isspace() else self.pieces.plain(" " + piece) for piece in rest)
        return np.frombuffer(ids + self.end, np.uint32)


@cache
def encoder(path: str, end_id: int, special_as_text: bool = True) -> TextEncoder:
    """One encoder for each worker process and tokenizer."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(path, end_id, special_as_text)
