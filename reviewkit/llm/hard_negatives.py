"""Mine hard negatives: vectors of other labels that are nearly as close as those of the own one.

Every vector gets a few one-bit codes.  Its rotated components are replaced by
their signs, scaled by the stored alignment of signs and vector.  What is left over
is coded again, with weights that halve its largest component each time.  Two coded
vectors are compared by counting differing bits, and by the Cauchy-Schwarz
inequality their true product lies no further from that estimate than the lengths
of the left-over parts allow.  Only vectors whose interval can still reach an
anchor's best ones are multiplied out, in integers.

Anchors and vectors meet in cells of bounded size, blocks of the one against
blocks of the other, so that no task depends on the size of the table or a label.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewkit.operators.ranking import top_k_per_group
from reviewkit.workspace import stored

#: Components are multiplied by this and rounded down.
SCALE = 256
#: Larger components would lead to scores beyond 64-bit integers.
LARGEST_COMPONENT = float(1 << 20)
POSITIVES, NEGATIVES = 5, 3
#: A negative's score in hundredths of the positive's.
LOWEST_SHARE, HIGHEST_SHARE = 50, 95
CODES = 5
ANCHOR_BLOCK, VECTOR_BLOCK = 2048, 8192
#: Anchors of a cell that are compared at once.
TILE = 32

_CODED = "vec_id {id}, label {label}, units array<bigint>, bits array<bigint>, weights array<double>, lengths array<double>"


@lru_cache(maxsize=4)
def rotation(dims: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    return np.linalg.qr(np.random.default_rng(dims).standard_normal((dims, dims)))[0]


def one_bit_codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bits and weights of each vector's codes, and the lengths of the vector, its coded and its left-over part."""
    rotated = vectors @ rotation(vectors.shape[1])
    rest, bits, weights = rotated.copy(), [], []
    for code in range(CODES):
        positive = rest >= 0
        weight = np.abs(rest).max(1) / 2 if code else np.abs(rest).mean(1)
        rest -= np.where(positive, weight[:, None], -weight[:, None])
        packed = np.packbits(positive, axis=1)
        bits.append(np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.int64))
        weights.append(weight)
    lengths = [np.linalg.norm(part, axis=1) for part in (rotated, rotated - rest, rest)]
    return np.concatenate(bits, 1), np.stack(weights, 1), np.stack(lengths, 1)


def coded_vectors(vectors: DataFrame) -> DataFrame:
    """Integer components and codes of every vector that takes part; of repeated ids the smallest row counts."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) <= LARGEST_COMPONENT))
    units = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("bigint")).alias("units")
    usable = vectors.filter(F.col("label").isNotNull() & (F.size("embedding") > 0) & sound)
    once = usable.groupBy("vec_id").agg(F.min(F.struct("label", units)).alias("row")).select("vec_id", "row.*")

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("units").value_lengths().to_numpy()
            for dims in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == dims))
                coded = one_bit_codes(_matrix(rows, "units").astype(float))
                yield pa.RecordBatch.from_arrays([*rows.columns, *map(_lists, coded)], [*rows.schema.names, "bits", "weights", "lengths"])

    kinds = {name: vectors.schema[column].dataType.simpleString() for name, column in (("id", "vec_id"), ("label", "label"))}
    return once.mapInArrow(code, _CODED.format(**kinds))


def _matrix(rows: pa.RecordBatch | pa.Table, column: str) -> np.ndarray:
    lists = rows.column(column)
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]), pa.array(matrix.ravel()))


class Coded:
    """Vectors of one length with their codes."""

    def __init__(self, rows: pa.Table):
        self.ids, self.labels = (rows.column(c).to_numpy() for c in ("vec_id", "label"))
        self.units, self.weights, self.lengths = (_matrix(rows, c) for c in ("units", "weights", "lengths"))
        self.bits = _matrix(rows, "bits").reshape(len(self.ids), CODES, -1).view(np.uint64)

    def bounds(self, mine: np.ndarray, others: Coded, theirs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest possible scores of some of these vectors with some of the others."""
        estimate = np.zeros((len(mine), len(theirs)))
        for i in range(CODES):
            inner = np.zeros_like(estimate)
            for j in range(CODES):
                differing = np.zeros(estimate.shape, np.int64)
                for word in range(self.bits.shape[2]):
                    differing += np.bitwise_count(self.bits[mine, i, word][:, None] ^ others.bits[theirs, j, word])
                inner += (self.units.shape[1] - 2 * differing) * others.weights[theirs, j]
            estimate += self.weights[mine, i][:, None] * inner
        whole, coded, rest = self.lengths[mine].T[:, :, None]
        other_whole, _, other_rest = others.lengths[theirs].T
        # The last term covers rounding.
        reach = coded * other_rest + rest * other_whole + 1e-9 * (whole * other_whole + 1)
        return estimate - reach, estimate + reach


def _largest(values: np.ndarray, k: int) -> float:
    """The k-th largest value; below all others if there are fewer."""
    return np.partition(values, -k)[-k] if len(values) >= k else -np.inf


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, smaller ids first where they are equal."""
    return np.lexsort((ids, -scores))[:k]


def _cells(anchors: DataFrame, vectors: DataFrame, n_anchors: int, n_vectors: int, compare: Callable, schema: str) -> DataFrame:
    """Apply ``compare`` to every block of anchors with every block of vectors of the same length."""
    a, v = -(-n_anchors // ANCHOR_BLOCK) or 1, -(-n_vectors // VECTOR_BLOCK) or 1

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return rows.select(
            # New names: both sides may come from one table.
            *[F.col(c).alias(c) for c in rows.columns],
            F.size("units").alias("dims"),
            F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other),
        )

    cell = ["dims", "anchor_block", "vector_block"]
    sides = dealt(anchors, "anchor_block", a, "vector_block", v), dealt(vectors, "vector_block", v, "anchor_block", a)
    return sides[0].groupBy(*cell).cogroup(sides[1].groupBy(*cell)).applyInArrow(compare, schema)


def _table(columns: list[list], like: dict[str, pa.DataType]) -> pa.Table:
    merged = [np.concatenate(c) if c else [] for c in columns]
    return pa.table([pa.array(c, kind) for c, kind in zip(merged, like.values())], list(like))


def hard_negatives(
    vectors: DataFrame,
    anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    lowest_share: int = LOWEST_SHARE,
    highest_share: int = HIGHEST_SHARE,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``vectors`` has the columns ``vec_id, label, embedding``; ``anchor`` says
    which rows are anchors.  An anchor's positives are the closest other rows
    of its label; for each, the closest rows of other labels are returned whose
    score lies between the given shares of the positive's.  Equal scores are
    told apart by the smaller id.

    Rows without a label, or with a vector that is NULL, empty or holds a NULL,
    a non-finite or a component beyond ``LARGEST_COMPONENT``, take no part.
    Vectors of different lengths are not compared.
    """
    coded = stored(coded_vectors(vectors.select("vec_id", "label", "embedding")), "hard_negatives")
    anchors = coded.filter(anchor)
    sizes = anchors.count(), coded.count()
    kind = coded.schema["vec_id"].dataType.simpleString()

    def closest(anchor_rows: pa.Table, vector_rows: pa.Table) -> pa.Table:
        like = {"anchor_id": anchor_rows.schema.field("vec_id").type, "positive_id": anchor_rows.schema.field("vec_id").type, "positive_score": pa.int64()}
        found = [[], [], []]
        if anchor_rows.num_rows and vector_rows.num_rows:
            own, others = Coded(anchor_rows), Coded(vector_rows)
            for label in np.unique(own.labels):
                mine, theirs = np.flatnonzero(own.labels == label), np.flatnonzero(others.labels == label)
                for start in range(0, len(mine), TILE):
                    tile = mine[start : start + TILE]
                    for at, low, high in zip(tile, *own.bounds(tile, others, theirs)):
                        other = others.ids[theirs] != own.ids[at]
                        near = theirs[other & (high >= _largest(low[other], positives))]
                        scores = others.units[near] @ own.units[at]
                        best = _first(scores, others.ids[near], positives)
                        for column, values in zip(found, (np.full(len(best), own.ids[at]), others.ids[near[best]], scores[best])):
                            column.append(values)
        return _table(found, like)

    schema = f"anchor_id {kind}, positive_id {kind}, positive_score bigint"
    near = _cells(anchors, coded, *sizes, closest, schema)
    order = [F.desc("positive_score"), F.asc("positive_id")]
    chosen = stored(top_k_per_group(near, ["anchor_id"], order, positives).drop("rnk"), "hard_negatives")
    lists = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list("positive_id").alias("positive_ids"), F.collect_list("positive_score").alias("positive_scores")
    )

    def hardest(anchor_rows: pa.Table, vector_rows: pa.Table) -> pa.Table:
        id_type = anchor_rows.schema.field("vec_id").type
        like = {"anchor_id": id_type, "positive_id": id_type, "negative_id": id_type, "positive_score": pa.int64(), "negative_score": pa.int64()}
        found = [[], [], [], [], []]
        if anchor_rows.num_rows and vector_rows.num_rows:
            own, others = Coded(anchor_rows), Coded(vector_rows)
            wanted = [anchor_rows.column(c).to_pylist() for c in ("positive_ids", "positive_scores")]
            every = np.arange(len(others.ids))
            for start in range(0, len(own.ids), TILE):
                tile = np.arange(start, min(start + TILE, len(own.ids)))
                for at, low, high in zip(tile, *own.bounds(tile, others, every)):
                    other = others.labels != own.labels[at]
                    for positive_id, score in zip(wanted[0][at], wanted[1][at]):
                        least, most = -(-lowest_share * score // 100), highest_share * score // 100
                        within = low[other & (low >= least) & (high <= most)]
                        reached = max(least, _largest(within, negatives))
                        near = np.flatnonzero(other & (high >= reached) & (low <= most))
                        scores = others.units[near] @ own.units[at]
                        fits = (scores >= least) & (scores <= most)
                        near, scores = near[fits], scores[fits]
                        best = _first(scores, others.ids[near], negatives)
                        n = len(best)
                        values = np.full(n, own.ids[at]), np.full(n, positive_id), others.ids[near[best]], np.full(n, score), scores[best]
                        for column, part in zip(found, values):
                            column.append(part)
        return _table(found, like)

    schema = f"anchor_id {kind}, positive_id {kind}, negative_id {kind}, positive_score bigint, negative_score bigint"
    hard = _cells(anchors.join(lists, "vec_id"), coded, *sizes, hardest, schema)
    order = [F.desc("negative_score"), F.asc("negative_id")]
    ranked = top_k_per_group(hard, ["anchor_id", "positive_id"], order, negatives, "rank")
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
