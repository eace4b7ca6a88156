"""Encoding texts piece by piece, each distinct piece once per worker."""

from __future__ import annotations

import os
import re
from collections.abc import Callable

# Splits a text into the units that a byte-level BPE encodes one by one.
PRETOKEN_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                    r"|\s+(?!\S)|\s+")
_DOUBTFUL = re.compile(r" (?:\s|\Z)")
_BEFORE_WORD = re.compile(r" (?=\S)")


def default_tokenizer_dir() -> str:
    """Folder of the vocabulary files, from the ``TOKENIZER_DIR`` variable."""
    return os.environ["TOKENIZER_DIR"]


def blank_pieces(text: str) -> list[str]:
    """Cut ``text`` before every blank that a non-blank character follows.

    ``PRETOKEN_PATTERN`` always begins a match at such a blank and looks at
    nothing before it, so the pieces are encoded independently.
    """
    first, *rest = _BEFORE_WORD.split(text) if _DOUBTFUL.search(text) else text.split(" ")
    return [first, *[" " + piece for piece in rest]]


class PieceEncoder:
    """Replaces pieces by values through a bounded table of those already met.

    ``encode_many`` turns a list of pieces into the list of their values. When the
    table holds ``limit`` pieces, those not met since it last did are forgotten:
    results never depend on it.
    """

    def __init__(self, encode_many: Callable[[list[str]], list], limit: int = 400_000) -> None:
        self.encode_many, self.limit = encode_many, limit
        self.known: dict[str, object] = {}
        self.earlier: dict[str, object] = {}

    def encode(self, split: list[list[str]]) -> list[list]:
        """The values of every text's pieces, in order."""
        if len(self.known) > self.limit:
            self.known, self.earlier = {}, self.known
        new = set().union(*split).difference(self.known)
        again = new.intersection(self.earlier)
        self.known.update((piece, self.earlier[piece]) for piece in again)
        new = list(new - again)
        self.known.update(zip(new, self.encode_many(new)))
        values = [list(map(self.known.__getitem__, pieces)) for pieces in split]
        for long in [p for p in new if len(p) > 200]:
            del self.known[long]
        return values
