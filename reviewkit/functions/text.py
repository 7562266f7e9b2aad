"""Tokenizing review texts.

Two word definitions are supported:

* ``tokenize``: a word is a maximal run of characters that are not a comma,
  a semicolon or white space.  White space is tab, LF, VT, FF, CR, the
  information separators U+001C..U+001F, NEL (U+0085) and every Unicode
  separator (general category Z, e.g. U+00A0 and U+3000).  Case and all
  other punctuation stay, so ``Tea``, ``tea`` and ``tea!`` are different words.
* ``split_whitespace`` after ``strip_punctuation``: the characters ``. ! ? -``
  are deleted and the text is cut at every single space, tab, LF, VT, FF or CR;
  empty pieces between adjacent separators are words too.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: a maximal run of characters other than comma, semicolon and white space.
WORD_PATTERN = r"[^,;\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+"

# Characters deleted before splitting at white space: . ! ? -
STRIP_PATTERN = r"[.!?\-]"

# Single separator characters of the whitespace split: space, tab, LF, VT, FF, CR.
WHITESPACE_SPLIT_PATTERN = r"[ \t\n\x0B\f\r]"

# Leading or trailing white space, in the Unicode sense.
_EDGE_SPACE = r"^[\s\x{85}\p{Z}\x1C-\x1F]+|[\s\x{85}\p{Z}\x1C-\x1F]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(text) -> Column:
    """Array of the words of ``text`` (NULL stays NULL)."""
    return F.regexp_extract_all(_col(text), F.lit(WORD_PATTERN), 0)


def strip_punctuation(text) -> Column:
    """``text`` with every ``.``, ``!``, ``?`` and ``-`` deleted."""
    return F.regexp_replace(_col(text), STRIP_PATTERN, "")


def split_whitespace(text) -> Column:
    """Pieces of ``text`` between single whitespace characters, empty pieces kept."""
    return F.split(_col(text), WHITESPACE_SPLIT_PATTERN, -1)


def strip_whitespace(text) -> Column:
    """``text`` without leading and trailing Unicode white space."""
    return F.regexp_replace(_col(text), _EDGE_SPACE, "")
