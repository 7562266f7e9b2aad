"""Pack tokenized documents into as few fixed-length sequences as possible.

Only the number of pieces of each length matters for packing, a table with at
most one row per length however many documents there are.  It is reduced first
by Martello and Toth's dominance rule: where a piece and one partner fill a
sequence at least as well as any other set with that piece could, the two are
joined for good.  Best fit in order of decreasing length places the rest.  The
plan says which sequences take the pieces of a length, by their number among
equals, and the executors look up each piece's place.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from reviewkit.llm.byte_pairs import SPLIT, byte_signs, vocabulary_path
from reviewkit.llm.chunks import ChunkMemory
from reviewkit.sources.tables import read_table
from reviewkit.workspace import stored

CAPACITY = 1024
#: Token that closes every document.
END_ID = 2


class TokenIds:
    """Token ids of texts under a byte-level vocabulary file, as packed 32-bit integers."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        byte = {sign: b for b, sign in enumerate(byte_signs())}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(map(byte.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.special = list(special)
        self.encoding = tiktoken.Encoding(path, pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens=special)
        self.chunks = ChunkMemory(lambda chunk: self._packed(self.encoding.encode_ordinary(chunk)))

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return np.array(ids, "<u4").tobytes()

    def of(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return self._packed(self.encoding.encode(text, allowed_special="all"))
        return b"".join(self.chunks.of(text))


@lru_cache(maxsize=1)
def token_ids(path: str) -> TokenIds:
    """The worker's encoder for a vocabulary file."""
    return TokenIds(path)


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: full ones, after a shorter first one if needed."""
    first = length % capacity or capacity
    bounds = [0, *range(first, length + 1, capacity)]
    return [(a, b - a) for a, b in zip(bounds, bounds[1:])]


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of every document, numbered among those of equal length in their task."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = token_ids(vocabulary), TaskContext.get().partitionId()
        end = TokenIds._packed([END_ID])
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.of(text.as_py() or "") + end
                for piece, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                    crc = zlib.crc32(ids[4 * start : 4 * (start + length)])
                    rows.append((doc_id, piece, start, length, crc, task, int(seen[length])))
                    seen[length] += 1
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"]
            kinds = [batch.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            columns = list(zip(*rows)) or [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    fields = f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, task int, nth bigint"
    return docs.select("doc_id", "text").mapInArrow(tokenize, fields)


class Plan:
    """Which sequences take the pieces of each length.

    Every placement puts ``each`` pieces of one length into each of a row of
    sequences, from ``offset`` on.
    """

    def __init__(self, counts: dict[int, int], capacity: int = CAPACITY):
        self.capacity = capacity
        self.left = {length: n for length, n in sorted(counts.items(), reverse=True) if n > 0}
        self.used = dict.fromkeys(self.left, 0)
        self.sequences = 0
        self.placements: list[tuple[int, int, int, int, int]] = []
        self._fix_dominant_sets()
        self.fixed = self.sequences
        self._best_fit()

    def _place(self, length: int, n: int, each: int, sequence: int, offset: int) -> None:
        self.placements.append((length, self.used[length], each, sequence, offset))
        self.used[length] += n
        self.left[length] -= n

    def _open(self, n: int) -> int:
        first = self.sequences
        self.sequences += n
        return first

    def _fix_dominant_sets(self) -> None:
        """Join each length, longest first, with the one partner that no other set can beat."""
        for length in list(self.left):
            while n := self.left[length]:
                room = self.capacity - length
                rest = {k: m - (k == length) for k, m in self.left.items() if m - (k == length) > 0}
                partner = max((k for k in rest if k <= room), default=None)
                if partner is None:
                    self._place(length, n, 1, self._open(n), 0)
                    break
                if partner < room and best_pair(rest, room) > partner:
                    break
                if partner < room and 3 * min(rest) <= room:
                    break
                pairs = min(n, self.left[partner]) if partner != length else n // 2
                first = self._open(pairs)
                self._place(length, pairs, 1, first, 0)
                self._place(partner, pairs, 1, first, length)

    def _best_fit(self) -> None:
        """Place lengths in decreasing order, each piece where the least room is left over."""
        groups: list[tuple[int, int, int]] = []  # room left, first sequence, number of sequences
        for length in self.left:
            while n := self.left[length]:
                fitting = min((g for g in groups if g[0] >= length), default=None)
                if fitting:
                    groups.remove(fitting)
                    room, first, size = fitting
                else:
                    room = self.capacity
                    size = -(-n // (room // length))
                    first = self._open(size)
                each = room // length
                full = min(size, n // each)
                offset = self.capacity - room
                if full:
                    self._place(length, full * each, each, first, offset)
                    groups.append((room - each * length, first, full))
                    first, size = first + full, size - full
                if size and (some := min(self.left[length], each)):
                    self._place(length, some, some, first, offset)
                    groups.append((room - some * length, first, 1))
                    first, size = first + 1, size - 1
                if size:
                    groups.append((room, first, size))

    def find(self, lengths: np.ndarray, nth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the ``nth`` piece of each length."""
        table = np.array(sorted(self.placements), np.int64).reshape(-1, 5)
        base = np.int64(1) << 50
        at = np.searchsorted(table[:, 0] * base + table[:, 1], lengths * base + nth, "right") - 1
        _, before, each, sequence, offset = table[at].T
        return sequence + (nth - before) // each, offset + (nth - before) % each * lengths


def best_pair(counts: dict[int, int], room: int) -> int:
    """Largest sum of two pieces that fit into ``room``; 0 if none do."""
    sizes = sorted(counts)
    best, low, high = 0, 0, len(sizes) - 1
    while low <= high:
        total = sizes[low] + sizes[high]
        if total > room or (low == high and counts[sizes[low]] < 2):
            high -= 1
        else:
            best = max(best, total)
            low += 1
    return best


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece with its sequence and its place there.

    Every row of ``docs`` is a document; a NULL or empty text consists of its
    closing token.  Documents over ``capacity`` tokens are cut, no other.
    """
    pieces = stored(token_pieces(docs, vocabulary, capacity), "packing")
    by_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    earlier = W.partitionBy("length").orderBy("task").rowsBetween(W.unboundedPreceding, -1)
    starts = stored(by_task.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "packing")
    counts = {r["length"]: r["n"] for r in starts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = Plan(counts, capacity)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, nth = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "nth"))
            sequence, offset = plan.find(lengths, nth)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                [*batch.schema.names[:5], "sequence_id", "offset"],
            )

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    numbered = pieces.join(starts, ["length", "task"]).select(*columns, (F.col("before") + F.col("nth")).alias("nth"))
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in numbered.schema[:5])
    return numbered.mapInArrow(place, f"{fields}, sequence_id bigint, offset bigint")


def packed_documents(spark, tables_dir: str) -> DataFrame:
    """All stored documents packed into training sequences."""
    return pack_documents(read_table(spark, tables_dir, "documents"), vocabulary_path())
