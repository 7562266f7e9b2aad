"""Column expressions shared by the analyses; all run inside the JVM."""

from reviewkit.functions.text import (
    STRIP_PATTERN,
    WHITESPACE_SPLIT_PATTERN,
    WORD_PATTERN,
    split_whitespace,
    strip_punctuation,
    strip_whitespace,
    tokenize,
)
from reviewkit.functions.time import epoch_to_year, utc_date
from reviewkit.functions.parse import strict_int, strict_long, is_strict_integer

__all__ = [
    "STRIP_PATTERN",
    "WHITESPACE_SPLIT_PATTERN",
    "WORD_PATTERN",
    "epoch_to_year",
    "is_strict_integer",
    "split_whitespace",
    "strict_int",
    "strict_long",
    "strip_punctuation",
    "strip_whitespace",
    "tokenize",
    "utc_date",
]
