"""Pack tokenized documents into sequences without padding, shortest pack first.

Only how many pieces there are of each length matters, a histogram of at most one
entry per length.  It is walked from the longest length to the shortest, and each
piece goes to the pack that is the shortest so far.  Packs with the same history
are one pattern with a count, so a step moves whole counts and not single pieces.

What shortest-pack-first leaves open is filled without a rest: the emptiest packs
are taken apart, and their documents, one after the other, are cut where the gaps
of the remaining packs end.  All sequences are then full but for less than one
sequence of tokens, which goes to sequences as long as a power of two.

A piece finds its pattern by its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from reviewkit.llm.byte_pairs import vocabulary_path
from reviewkit.llm.packing import token_ids
from reviewkit.sources.tables import read_table
from reviewkit.workspace import stored

CAPACITY = 1024
#: Token that closes every document.
END_ID = 0


class Patterns:
    """Where the pieces of each length go, given how many there are.

    ``placements`` has the rows ``(length, rank, sequence, offset)``: pieces of
    that length, from that rank on, go to consecutive sequences from that one on.
    """

    def __init__(self, counts: dict[int, int], capacity: int = CAPACITY):
        self.placements: list[tuple[int, int, int, int]] = []
        packs: list[tuple[int, int, int]] = []  # tokens, first sequence, number of sequences
        self.opened = 0
        for length, left in sorted(counts.items(), reverse=True):
            rank = 0
            while left:
                if not packs or packs[0][0] + length > capacity:
                    heappush(packs, (0, self.opened, left))
                    self.opened += left
                tokens, first, n = heappop(packs)
                moved = min(n, left)
                self.placements.append((length, rank, first, tokens))
                heappush(packs, (tokens + length, first, moved))
                if moved < n:
                    heappush(packs, (tokens, first + moved, n - moved))
                rank, left = rank + moved, left - moved
        self._table = np.array(sorted(self.placements), np.int64).reshape(-1, 4)
        self._take_apart(sorted(packs), sum(length * n for length, n in counts.items()), capacity)

    def _take_apart(self, packs: list[tuple[int, int, int]], tokens: int, capacity: int) -> None:
        """Line up the tokens of the emptiest packs with the gaps of the others."""
        surplus = self.opened - tokens // capacity
        #: Packs taken apart: first sequence, number, tokens of each, place of the first token in the line.
        self.loose: list[tuple[int, int, int, int]] = []
        #: Gaps: place of the first in the line, length of each, first sequence, offset in it.
        self.gaps: list[tuple[int, int, int, int]] = []
        line = place = 0
        for used, first, n in packs:
            gone = min(n, surplus)
            if gone:
                self.loose.append((first, gone, used, line))
                surplus, line = surplus - gone, line + gone * used
            if n > gone and used < capacity:
                self.gaps.append((place, capacity - used, first + gone, used))
                place += (n - gone) * (capacity - used)
        rest, sequence = tokens % capacity, self.opened
        while rest:
            size = 1 << (rest.bit_length() - 1)
            self.gaps.append((place, size, sequence, 0))
            rest, place, sequence = rest - size, place + size, sequence + 1
        self.loose.sort()

    def find(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these ranks, and their place in the line or -1."""
        base = np.int64(1) << 50
        at = np.searchsorted(self._table[:, 0] * base + self._table[:, 1], lengths * base + ranks, "right") - 1
        _, before, first, offset = self._table[at].T
        sequence = first + ranks - before
        line = np.full(len(lengths), -1)
        if self.loose:
            starts, n, tokens, places = np.array(self.loose, np.int64).T
            pack = np.maximum(np.searchsorted(starts, sequence, "right") - 1, 0)
            inside = (sequence >= starts[pack]) & (sequence < starts[pack] + n[pack])
            line = np.where(inside, places[pack] + (sequence - starts[pack]) * tokens[pack] + offset, -1)
        return sequence, offset, line

    def cut(self, place: int, length: int) -> Iterator[tuple[int, int, int, int]]:
        """Start, length, sequence and offset of the parts of a document that stands at ``place`` in the line."""
        done = 0
        while done < length:
            start, size, first, offset = self.gaps[bisect_right(self.gaps, place + done, key=lambda gap: gap[0]) - 1]
            nth, inside = divmod(place + done - start, size)
            part = min(size - inside, length - done)
            yield done, part, first + nth, offset + inside
            done += part


def token_tails(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """The full pieces of every document and its shorter last one, numbered among equals in their task.

    Only last pieces may be cut further and carry their ``ids``, in as many bytes as the vocabulary needs.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = token_ids(vocabulary), TaskContext.get().partitionId()
        kind = np.min_scalar_type(encoder.encoding.max_token_value)
        end = np.array([END_ID], "<u4").tobytes()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.of(text.as_py() or "") + end
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    piece = ids[4 * start : 4 * (start + capacity)]
                    length = len(piece) // 4
                    tail = np.frombuffer(piece, "<u4").astype(kind).tobytes() if length < capacity else None
                    rows.append((doc_id, start, length, zlib.crc32(piece), total, task, int(seen[length]), tail))
                    seen[length] += 1
            kinds = [batch.schema.field(0).type, *[pa.int64()] * 4, pa.int32(), pa.int64(), pa.binary()]
            columns = list(zip(*rows)) or [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], _TAIL_COLUMNS)

    kind = docs.schema["doc_id"].dataType.simpleString()
    fields = "start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, task int, nth bigint, ids binary"
    return docs.select("doc_id", "text").mapInArrow(tokenize, f"doc_id {kind}, {fields}")


_TAIL_COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "nth", "ids"]


def pack_without_padding(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece with its sequence and its place there.

    Returns ``(doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset)``.  Every row of ``docs`` is a document of its own, also where ids
    or texts repeat; a NULL or empty text consists of its closing token.
    """
    pieces = stored(token_tails(docs, vocabulary, capacity), "pattern_packing")
    by_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    earlier = W.partitionBy("length").orderBy("task").rowsBetween(W.unboundedPreceding, -1)
    starts = stored(by_task.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "pattern_packing")
    counts = {r["length"]: r["n"] for r in starts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    patterns = Patterns(counts, capacity)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = np.min_scalar_type(token_ids(vocabulary).encoding.max_token_value)
        for batch in batches:
            lengths, ranks = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            sequence, offset, line = patterns.find(lengths, ranks)
            whole = pa.array(line < 0)
            placed = [*batch.columns[:5], pa.array(sequence), pa.array(offset)]
            names = [*_TAIL_COLUMNS[:5], "sequence_id", "offset"]
            yield pa.RecordBatch.from_arrays([column.filter(whole) for column in placed], names)
            parts = []
            for row in np.flatnonzero(line >= 0).tolist():
                doc_id, start, _, _, total, ids = (batch.column(c)[row].as_py() for c in (0, 1, 2, 3, 4, "ids"))
                ids = np.frombuffer(ids, kind).astype("<u4")
                for begin, length, *where in patterns.cut(int(line[row]), len(ids)):
                    crc = zlib.crc32(ids[begin : begin + length].tobytes())
                    parts.append((doc_id, start + begin, length, crc, total, *where))
            columns = list(zip(*parts)) or [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, p.type) for c, p in zip(columns, placed)], names)

    rank = (F.col("before") + F.col("nth")).alias("rank")
    ranked = pieces.join(starts, ["length", "task"]).select(*_TAIL_COLUMNS[:5], rank, "ids")
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranked.schema[:5])
    return ranked.mapInArrow(place, f"{fields}, sequence_id bigint, offset bigint")


def unpadded_documents(spark, tables_dir: str) -> DataFrame:
    """All stored documents packed into training sequences without padding."""
    return pack_without_padding(read_table(spark, tables_dir, "documents"), vocabulary_path())
