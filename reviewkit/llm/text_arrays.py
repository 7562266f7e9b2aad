"""Texts of an Arrow batch as flat NumPy arrays: words, lines and their hashes.

Functions that look at every word of a corpus work on these arrays instead of
Python strings.  Batches are cut into pieces of about 256 KB of text, so a
worker's memory depends on its longest single text and not on the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

PIECE_BYTES = 1 << 18
#: Text that Spark hands to Python at a time; a batch holds one row at least.
BATCH_BYTES = 1 << 22
#: Space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = b" \t\n\x0b\x0c\r"

_IS_BLANK = np.zeros(256, bool)
_IS_BLANK[list(BLANKS)] = True
_BASE = 0x9E3779B97F4A7C15 | 5
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def bound_batches(spark: SparkSession) -> None:
    """Let the session hand rows to Python in batches of ``BATCH_BYTES``.

    Spark's own limit is a number of rows, which for long texts are tens of MB
    in every Python worker and again in the executor.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers evenly over the 64-bit range."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        size = max(n, PIECE_BYTES * 2)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


class Texts:
    """The UTF-8 bytes of several texts in one array; NULL counts as empty."""

    def __init__(self, column: pa.Array):
        column = column.fill_null("").cast(pa.large_binary())
        _, offsets, data = column.buffers()
        self.n = len(column)
        bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + self.n + 1]
        self.bounds = bounds - bounds[0]
        raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        self.data = raw[bounds[0] : bounds[-1]]
        self._summed: tuple[np.ndarray, np.ndarray] | None = None

    def count(self, flags: np.ndarray) -> np.ndarray:
        """Per text, how many of its bytes are flagged."""
        return self.count_between(flags, self.bounds[:-1], self.bounds[1:])

    @staticmethod
    def count_between(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        before = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return before[ends] - before[starts]

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The number of the text that holds the byte at each position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def characters(self) -> np.ndarray:
        """Flags the first byte of each code point."""
        return (self.data & 0xC0) != 0x80

    def blank(self) -> np.ndarray:
        return _IS_BLANK[self.data]

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every run of characters other than ``BLANKS``."""
        inside = ~self.blank()
        starts, ends = inside.copy(), inside.copy()
        edges = self.bounds[(self.bounds > 0) & (self.bounds < len(inside))]
        new = np.zeros(len(inside) + 1, bool)
        new[edges] = True
        starts[1:] &= ~inside[:-1] | new[1:-1]
        ends[:-1] &= ~inside[1:] | new[1:-1]
        return np.flatnonzero(starts), np.flatnonzero(ends) + 1

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of every line; a text has one line more than line feeds."""
        breaks = np.flatnonzero(self.data == 10)
        starts = np.concatenate((self.bounds[:-1], breaks + 1))
        owners = np.concatenate((np.arange(self.n), self.owner(breaks)))
        order = np.lexsort((starts, owners))
        ends = np.concatenate((self.bounds[1:], breaks))
        end_order = np.lexsort((ends, owners))
        return starts[order], ends[end_order], owners[order]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each span, equal for equal bytes anywhere."""
        sums, down = self._sums()
        return mix((sums[ends] - sums[starts]) * down[starts])

    def window_hashes(self, length: int, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First character and number of characters of each span, and ``hashes`` of every ``length`` characters in a row.

        Windows are numbered by their first character, whatever spans they lie in.
        """
        sums, down = self._sums()
        first, after = starts, ends
        whole = self.characters()
        if not whole.all():
            chars = np.flatnonzero(whole)
            first, after = np.searchsorted(chars, starts), np.searchsorted(chars, ends)
            sums, down = sums[np.append(whole, True)], down[: len(whole)][whole]
        hashes = sums[length:] - sums[:-length]
        hashes *= down[: len(hashes)]
        return first, after - first, mix(hashes)

    def _sums(self) -> tuple[np.ndarray, np.ndarray]:
        """Sums of the scattered bytes before each position, and what makes their differences independent of it."""
        if self._summed is None:
            up, down = _powers_up_to(len(self.data) + 1)
            sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_BYTE_CODE.take(self.data, mode="wrap") * up[: len(self.data)], out=sums[1:])
            self._summed = sums, down
        return self._summed


def pieces(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into row ranges whose texts have about ``PIECE_BYTES`` bytes, one row at least."""
    sizes = batch.column(column).cast(pa.large_binary())
    bounds = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset : sizes.offset + len(sizes) + 1]
    at = 0
    while at < batch.num_rows:
        to = int(np.searchsorted(bounds, bounds[at] + PIECE_BYTES, "right")) - 1
        to = min(max(to, at + 1), batch.num_rows)
        yield batch.slice(at, to - at)
        at = to


def runs(owners: np.ndarray, length: int) -> np.ndarray:
    """Start of every window of ``length`` neighbouring entries that have one owner."""
    if len(owners) < length:
        return np.zeros(0, np.int64)
    return np.flatnonzero(owners[: len(owners) - length + 1] == owners[length - 1 :])


def window_hashes(hashes: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """One hash for the ordered entries of each window."""
    total = np.zeros(len(at), np.uint64)
    for k in range(length):
        total = mix(total + hashes[at + k] + np.uint64(k + 1))
    return total
