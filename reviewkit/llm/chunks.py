"""Remember what was computed for the space-separated chunks of texts.

Byte-level tokenizers never join text across a space that stands before a
visible character: such a space opens a new token.  A text can therefore be
cut there and each chunk handled on its own, and as most chunks recur, most of
the work is a lookup.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain

_BLANK_AFTER_SPACE = re.compile(r" \s")
_BEFORE_SPACED_WORD = re.compile(r"(?= \S)")


class _Memory(dict):
    def __init__(self, make: Callable, prefix: str):
        self.make, self.prefix = make, prefix

    def __missing__(self, chunk: str):
        value = self.make(self.prefix + chunk)
        if len(chunk) <= ChunkMemory.LONGEST:
            if len(self) >= ChunkMemory.MOST:
                self.clear()
            self[chunk] = value
        return value


class ChunkMemory:
    """Values of ``make`` for the chunks of texts, with a bounded memory of earlier ones."""

    #: Chunks remembered at most; the memory starts anew when full.
    MOST = 400_000
    #: Longer chunks are computed each time.
    LONGEST = 64

    def __init__(self, make: Callable[[str], object]):
        self.first, self.spaced = _Memory(make, ""), _Memory(make, " ")

    def of(self, text: str) -> Iterator:
        """The value of each chunk of ``text`` in order; nothing for an empty text."""
        if not text:
            return iter(())
        if _BLANK_AFTER_SPACE.search(text):
            return (
                self.spaced[c[1:]] if c[0] == " " else self.first[c]
                for c in _BEFORE_SPACED_WORD.split(text) if c
            )
        head, *rest = text.split(" ")
        values = map(self.spaced.__getitem__, rest)
        return chain((self.first[head],), values) if head else values
