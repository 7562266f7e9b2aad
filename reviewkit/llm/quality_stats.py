"""Counts that describe the shape of a text."""

from __future__ import annotations

import numpy as np

from reviewkit.llm.text_arrays import Texts, runs, window_hashes

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS)] = True
_IS_UPPER = np.zeros(256, bool)
_IS_UPPER[ord("A") : ord("Z") + 1] = True
_IS_MARK = np.zeros(256, bool)
_IS_MARK[[c for c in range(33, 127) if not chr(c).isalnum()]] = True
_IS_DIGIT = np.zeros(256, bool)
_IS_DIGIT[ord("0") : ord("9") + 1] = True


def text_counts(texts: Texts) -> dict[str, np.ndarray]:
    """Counts per text, as ``int64`` arrays.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words inside a three-word window that the text holds
    twice or more), ``n_upper`` (A-Z), ``n_marks`` (ASCII punctuation),
    ``n_digits`` and ``n_distinct_words``.
    """
    starts, ends = texts.words()
    owner = texts.owner(starts)
    hashes = texts.hashes(starts, ends)
    return {
        "n_words": np.bincount(owner, minlength=texts.n),
        "word_chars": texts.count(texts.characters() & ~texts.blank()),
        "n_symbols": texts.count(_IS_SYMBOL[texts.data]),
        "n_dup_lines": _repeated_lines(texts, starts),
        "n_repeat_words": _repeated_window_words(texts.n, owner, hashes),
        "n_upper": texts.count(_IS_UPPER[texts.data]),
        "n_marks": texts.count(_IS_MARK[texts.data]),
        "n_digits": texts.count(_IS_DIGIT[texts.data]),
        "n_distinct_words": np.bincount(owner, minlength=texts.n)
        - np.bincount(owner[_later_copies(owner, hashes)], minlength=texts.n),
    }


def _sorted_keys(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that brings equal hashes of one owner together, and whether each equals the one before."""
    keys = hashes + owner.astype(np.uint64) * np.uint64(0xD1342543DE82EF95)
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    return order, same


def _later_copies(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    order, same = _sorted_keys(owner, hashes)
    return order[1:][same]


def _repeated_lines(texts: Texts, word_starts: np.ndarray) -> np.ndarray:
    starts, ends, owner = texts.lines()
    worded = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    starts, ends, owner = starts[worded], ends[worded], owner[worded]
    return np.bincount(owner[_later_copies(owner, texts.hashes(starts, ends))], minlength=texts.n)


def _repeated_window_words(n: int, owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = runs(owner, REPEAT_WINDOW)
    order, same = _sorted_keys(owner[at], window_hashes(hashes, at, REPEAT_WINDOW))
    found = np.zeros(len(at), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    covered = np.zeros(len(owner), bool)
    for k in range(REPEAT_WINDOW):
        covered[at[found] + k] = True
    return np.bincount(owner[covered], minlength=n)
