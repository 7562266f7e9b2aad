"""Near-duplicate embeddings: all pairs of one label whose cosine reaches a threshold.

Vectors of unit length are as far apart as their cosine says, so the pairs are
those within a fixed distance.  A cover tree nests nodes whose radii halve from
level to level.  Two trees are walked together from their roots: a pair of
nodes is dropped as soon as its covering radii show that no members can be
near enough, and taken whole when all must be.  What is left ends at single
vectors, whose cosine decides.

The vectors of a label are dealt into parts of about ``PART_ROWS``, and every
two parts meet in one task, so no task holds more than two parts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewkit.operators.graph import connected_components
from reviewkit.sources.tables import read_table
from reviewkit.workspace import stored

MIN_COSINE = 0.98
PART_ROWS = 1024
#: Slack for rounding when radii decide about whole nodes.
SLACK = 1e-6


class Node:
    """The vectors within ``radius`` of ``center``; ``parts`` are its children, none for a single vector."""

    __slots__ = ("center", "members", "radius", "parts")

    def __init__(self, center: int, members: np.ndarray, radius: float, parts: list[Node]):
        self.center, self.members, self.radius, self.parts = center, members, radius, parts


def cover_tree(vectors: np.ndarray, members: np.ndarray) -> Node:
    """Cover tree over the rows ``members`` of the unit vectors ``vectors``."""
    near = _distances(vectors[members], vectors[members])

    def build(center: int, rows: np.ndarray, reach: float) -> Node:
        away = near[center, rows]
        radius = float(away.max())
        if len(rows) == 1:
            return Node(members[center], members[rows], 0.0, [])
        while reach >= radius:
            reach /= 2
        if reach < SLACK:
            return Node(members[center], members[rows], radius, [Node(members[r], members[[r]], 0.0, []) for r in rows])
        parts, rest, head = [], rows, center
        while len(rest):
            inside = near[head, rest] <= reach
            parts.append(build(head, rest[inside], reach))
            rest = rest[~inside]
            head = rest[0] if len(rest) else head
        return Node(members[center], members[rows], radius, parts)

    return build(0, np.arange(len(members)), 2.0)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


class Links:
    """Number of linked copies of each vector, and the components the links form."""

    def __init__(self, copies: np.ndarray):
        self.copies = copies
        self.linked = np.zeros(len(copies), np.int64)
        self.component = np.arange(len(copies))

    def add(self, a: np.ndarray, b: np.ndarray, linked: np.ndarray | None = None) -> None:
        """Link the rows ``a`` with the rows ``b``, all of them or where ``linked`` says so."""
        if linked is None:
            linked = np.ones((len(a), len(b)), bool)
        np.add.at(self.linked, a, linked @ self.copies[b])
        np.add.at(self.linked, b, self.copies[a] @ linked)
        while True:
            apart = linked & (self.component[a][:, None] != self.component[b][None])
            rows = np.flatnonzero(apart.any(1))
            if not len(rows):
                return
            for i, j in zip(a[rows], b[apart[rows].argmax(1)]):
                low, high = sorted((self.component[i], self.component[j]))
                if low != high:
                    self.component[self.component == high] = low


def link_near(vectors: np.ndarray, links: Links, one: Node, two: Node, min_cosine: float) -> None:
    """Walk two trees together and add every pair with at least ``min_cosine``.

    With one tree given twice, each pair of different vectors is added once.
    """
    limit = float(np.sqrt(2 - 2 * min_cosine))
    waiting = [(one, two)]
    while waiting:
        a, b = waiting.pop()
        left, right = a.parts or [a], b.parts or [b]
        if a is b and not a.parts:
            continue
        centers = [np.array([n.center for n in side]) for side in (left, right)]
        radii = [np.array([n.radius for n in side]) for side in (left, right)]
        cosines = vectors[centers[0]] @ vectors[centers[1]].T
        away = np.sqrt(np.maximum(2 - 2 * cosines, 0))
        reach = radii[0][:, None] + radii[1][None]
        open_pairs = away <= limit + reach + SLACK
        if a is b:
            open_pairs &= np.triu(np.ones_like(open_pairs), 1)
            waiting += [(n, n) for n in left if n.parts]
        single = [np.array([not n.parts for n in side]) for side in (left, right)]
        ends = single[0][:, None] & single[1][None]
        linked = open_pairs & ends & (cosines >= min_cosine)
        if linked.any():
            rows, columns = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
            links.add(centers[0][rows], centers[1][columns], linked[np.ix_(rows, columns)])
        whole = open_pairs & ~ends & (away + reach <= limit - SLACK)
        for i, j in np.argwhere(whole):
            links.add(left[i].members, right[j].members)
        waiting += [(left[i], right[j]) for i, j in np.argwhere(open_pairs & ~ends & ~whole)]


def comparable(vector: str, label: str) -> Column:
    """True where a vector can link with others: a label, and finite entries that are not all 0."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(label).isNotNull() & finite & F.exists(v, lambda x: x != 0), F.lit(False))


def embedding_links(rows: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``rows``.

    ``rows`` has ``vec_id``, ``embedding`` and ``label``.  Vectors without a
    label, of length 0, or with NULL or non-finite entries are components of
    their own.  Equal vectors are compared once and counted as often as they
    occur.
    """
    content = F.when(
        comparable("embedding", "label"), F.md5(F.concat_ws("|", F.col("label").cast("string"), F.col("embedding").cast("string")))
    )
    keyed = rows.select("vec_id", "label", "embedding", content.alias("content"))
    known = keyed.filter(F.col("content").isNotNull())
    distinct = stored(
        known.groupBy("content").agg(
            F.first("label").alias("label"), F.first("embedding").alias("embedding"),
            F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id"),
        ).withColumn("width", F.size("embedding")),
        "embeddings",
    )
    parts = distinct.groupBy("label", "width").agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).alias("parts"))
    dealt = (
        distinct.join(parts, ["label", "width"])
        .withColumn("part", F.pmod(F.xxhash64("content"), "parts"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
        .select(
            "label", "width", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
            "part", "content", "embedding", "copies",
        )
    )

    def meet(group: pa.Table) -> pa.Table:
        raw = np.stack([np.asarray(v, np.float64) for v in group.column("embedding").to_pylist()])
        raw /= np.abs(raw).max(1, keepdims=True)
        vectors = raw / np.linalg.norm(raw, axis=1, keepdims=True)
        links = Links(group.column("copies").to_numpy())
        part = group.column("part").to_numpy()
        trees = [cover_tree(vectors, np.flatnonzero(part == p)) for p in np.unique(part)]
        low, high = group.column("low")[0].as_py(), group.column("high")[0].as_py()
        if low == high or len(trees) == 2:
            link_near(vectors, links, trees[0], trees[-1], min_cosine)
        found = np.flatnonzero(links.linked)
        contents = group.column("content")
        return pa.table(
            {
                "content": contents.take(pa.array(found)),
                "linked": pa.array(links.linked[found]),
                "other": contents.take(pa.array(links.component[found])),
            }
        )

    pair = ["label", "width", "low", "high"]
    found = stored(
        dealt.repartition(*pair).groupBy(*pair).applyInArrow(meet, "content string, linked bigint, other string"),
        "embeddings",
    )
    linked = found.groupBy("content").agg(F.sum("linked").alias("linked"))
    groups = connected_components(found, "content", "other").select(F.col("node").alias("content"), "component")
    members = distinct.select("content", "copies", "first_id").join(groups, "content", "left").withColumn(
        "component", F.coalesce("component", "content")
    )
    smallest = members.groupBy("component").agg(F.min("first_id").alias("smallest_id"))
    settled = members.join(smallest, "component").join(linked, "content", "left").select(
        "content", "smallest_id", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return (
        keyed.select("vec_id", "content")
        .join(settled, "content", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
            F.coalesce("smallest_id", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def near_embeddings(spark, tables_dir: str) -> DataFrame:
    """Links and components of all stored embeddings."""
    return embedding_links(read_table(spark, tables_dir, "embeddings"))
