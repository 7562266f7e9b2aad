"""Near-duplicate documents by the weighted Jaccard similarity of their word shingles.

A document is the multiset of its runs of five words.  BagMinHash gives it a
signature in which two documents agree at each place with a probability equal
to their weighted Jaccard similarity: every shingle starts Poisson processes
over its possible weights, the weights being split into ranges that double in
length, and each place keeps the earliest arrival whose weight the document
reaches.  Arrivals come in order of time, so a process ends as soon as it is
later than all places of its document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewkit.llm.hash_filter import HashFilter
from reviewkit.llm.near_groups import (
    BODIES,
    PLACES,
    SIGNATURE,
    near_groups,
    new_items,
    signature_arrays,
)
from reviewkit.llm.rows import row_of
from reviewkit.llm.text_arrays import Texts, mix, pieces, runs, window_hashes
from reviewkit.sources.tables import read_table
from reviewkit.workspace import stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: At the similarity itself, 99.8 % of the pairs share one of these bands.
BANDS, BAND_ROWS = 21, 6


def shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every run of five words, sorted by both."""
    starts, ends = texts.words()
    owner = texts.owner(starts)
    at = runs(owner, SHINGLE_WORDS)
    hashes = window_hashes(texts.hashes(starts, ends), at, SHINGLE_WORDS)
    order = np.lexsort((hashes, owner[at]))
    return owner[at][order], hashes[order]


def _occurrence(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """How many equal entries stand before each entry of a sorted list."""
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    return np.arange(len(hashes)) - np.repeat(first, np.diff(np.append(first, len(hashes))))


def bag_signatures(n: int, owner: np.ndarray, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """BagMinHash signatures of ``n`` bags of distinct ``elements`` with whole ``weights``."""
    levels = np.ceil(np.log2(weights)).astype(np.int64) + 1
    row = np.repeat(np.arange(len(elements)), levels)
    level = np.arange(len(row)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, np.int64(1) << np.maximum(level - 1, 0), 0)
    length = np.maximum(low, 1)
    bag, weight = owner[row], weights[row]
    seed = mix(elements[row] + level.astype(np.uint64) * np.uint64(0xA0761D6478BD642F))
    arrival = np.zeros(len(row))
    earliest = np.full(n * PLACES, np.inf)
    while len(bag):
        seed = mix(seed + np.uint64(0x9E3779B97F4A7C15))
        arrival -= np.log(((seed >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / length
        draw = mix(seed ^ np.uint64(0xE7037ED1A0B428DB))
        reached = low + 1 + ((draw >> np.uint64(8)) % length.astype(np.uint64)).astype(np.int64) <= weight
        place = bag * PLACES + (draw % np.uint64(PLACES)).astype(np.int64)
        np.minimum.at(earliest, place[reached], arrival[reached])
        open_places = arrival < earliest.reshape(n, PLACES).max(1)[bag]
        bag, weight, seed, arrival, low, length = (
            x[open_places] for x in (bag, weight, seed, arrival, low, length)
        )
    return earliest.reshape(n, PLACES).view(np.uint64)


def _digests(texts: Texts) -> list[bytes]:
    data, bounds = texts.data.tobytes(), texts.bounds.tolist()
    return [xxhash.xxh3_128_digest(data[a:b]) for a, b in zip(bounds, bounds[1:])]


def document_signatures(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the columns of ``SIGNATURE`` for every row; no ``item`` for texts without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                texts = Texts(piece.column("text"))
                worded = texts.count(~texts.blank()) > 0
                items = pa.array([d if w else None for d, w in zip(_digests(texts), worded)], pa.binary())
                owner, hashes = shingles(texts)
                again = _occurrence(owner, hashes)
                first = np.flatnonzero(again == 0)
                weights = np.diff(np.append(first, len(hashes)))
                enough = np.bincount(owner, minlength=texts.n) > 0
                used = enough[owner[first]]
                number = np.cumsum(enough) - 1
                bags = bag_signatures(int(enough.sum()), number[owner[first][used]], hashes[first][used], weights[used])
                at = pa.array(np.where(enough, number, -1), mask=~enough)
                signed = [column.take(at) for column in signature_arrays(bags, BANDS, BAND_ROWS)]
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), items, *signed], ["doc_id", *SIGNATURE.names])

    schema = StructType([docs.schema["doc_id"], *SIGNATURE.fields])
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(sign, schema)


def numbered_shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of each text, repeated ones told apart by their number."""
    owner, hashes = shingles(texts)
    return owner, mix(hashes + _occurrence(owner, hashes).astype(np.uint64))


def wanted_texts(docs: DataFrame, wanted: HashFilter) -> DataFrame:
    """``(item, body)`` of the documents whose digests the filter holds."""

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in batches:
            for piece in pieces(batch, "text"):
                digests = _digests(Texts(piece.column("text")))
                found = new_items(digests, wanted, seen)
                items = pa.array([digests[i] for i in found], pa.binary())
                yield pa.RecordBatch.from_arrays([items, piece.column("text").take(pa.array(found, pa.int64()))], BODIES.names)

    return docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(fetch, BODIES)


def near_document_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``(doc_id, class_id, kept)`` for every row of ``docs``.

    Documents are in one class if equal texts or near-duplicate links connect
    them, texts under five words only if they are equal; ``class_id`` is the
    smallest ``doc_id`` of the class and ``kept`` marks that document.  Texts
    without words, NULL included, are classes of their own.
    """
    signed = stored(document_signatures(docs), "near_documents")
    contents = signed.filter(F.col("item").isNotNull()).groupBy("item").agg(F.min("doc_id").alias("first_id"))
    signatures = signed.filter(F.col("bands").isNotNull()).select(*SIGNATURE.names).dropDuplicates(["item"])
    groups = near_groups(signatures, lambda wanted: wanted_texts(docs, wanted), numbered_shingles, similarity)
    groups = stored(groups, "near_documents")
    grouped = contents.join(groups, "item")
    smallest = grouped.groupBy("group").agg(F.min("first_id").alias("group_id"))
    classes = contents.join(grouped.select("item", "group").join(smallest, "group"), "item", "left").select(
        "item", F.coalesce("group_id", "first_id").alias("class_id")
    )
    return (
        signed.select("doc_id", "item")
        .join(classes, "item", "left")
        .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))
    )


def without_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each class, with its columns unchanged; repeated rows count as copies."""
    kept = near_document_classes(docs).filter("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    rows = docs.select(row_of(docs.columns), "doc_id", F.md5("text").alias("content"))
    return (
        rows.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")
        .dropDuplicates(["doc_id", "content"])
        .select("row.*")
    )


def near_documents(spark, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every stored document."""
    return near_document_classes(read_table(spark, tables_dir, "documents"))
