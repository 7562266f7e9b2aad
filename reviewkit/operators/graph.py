"""Connected components, cores and influence in a graph given as an edge DataFrame.

For components, tasks first join the edges they hold with a union-find of bounded size, each
into one star per component around its smallest id.  Alternating large-star
and small-star steps then connect the stars of different tasks: each step looks
at every node with its neighbours and hangs neighbours on the smallest of them,
the first step for the larger neighbours, the second for the smaller ones.  All
of these keep the components as they are and shorten paths, so the number of
rounds grows with the logarithm of the graph's size, also for long chains.

A step is one ``min`` per node (combined before the shuffle) and one equi-join
whose other side has one row per node, so Spark can split the neighbours of a
hub over many tasks.  Each round is written to the shared folder and read
back: plans stay short, size estimates start afresh and a lost executor costs
at most one round.  The Spark driver only learns whether any node still has
two different ones above it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from reviewkit.workspace import stored

#: Nodes that a task's union-find holds before it hands on its stars and starts anew.
LOCAL_NODES = 500_000
#: Steps of a random walk that are planned at once.
STEPS = 5


def connected_components(
    edges: DataFrame, src: str = "src", dst: str = "dst", local_nodes: int = LOCAL_NODES
) -> DataFrame:
    """``(node, component, component_size)`` for every node that has an edge to another node.

    ``component`` is the smallest node id of the node's component.  Ids are
    integers, strings or binary; edges with a NULL end are ignored.
    """
    ends = edges.select(F.col(src).alias("s"), F.col(dst).alias("d"))
    links = ends.filter(F.col("s") != F.col("d")).select(
        F.greatest("s", "d").alias("child"), F.least("s", "d").alias("parent")
    )
    links = _stored_stars(links, local_nodes)
    while not _complete(links):
        links = _stored_stars(_small_star(_large_star(links)), local_nodes)
    links = links.distinct()
    sizes = links.groupBy("parent").agg((F.count(F.lit(1)) + 1).alias("component_size"))
    members = links.select(F.col("child").alias("node"), F.col("parent").alias("component")).unionByName(
        sizes.select(F.col("parent").alias("node"), F.col("parent").alias("component"))
    )
    return members.join(sizes.withColumnRenamed("parent", "component"), "component").select(
        "node", "component", "component_size"
    )


def _stored_stars(links: DataFrame, local_nodes: int) -> DataFrame:
    """The links with those of each task joined into stars; two tasks may return the same link."""
    return stored(links.distinct().mapInArrow(_local_stars(local_nodes), links.schema), "components")


def _local_stars(local_nodes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above: dict = {}
        schema = None

        def root(node):
            up = above.setdefault(node, node)
            while up != node:
                above[node] = above[up]
                node = above[node]
                up = above[node]
            return node

        def stars() -> pa.RecordBatch:
            found = [(node, root(node)) for node in above]
            columns = zip(*[link for link in found if link[0] != link[1]])
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        for batch in batches:
            schema = batch.schema
            for child, parent in zip(*(column.to_pylist() for column in batch.columns)):
                low, high = sorted((root(child), root(parent)))
                above[high] = low
                if len(above) >= local_nodes:
                    yield stars()
                    above.clear()
        if above:
            yield stars()

    return join


def _complete(links: DataFrame) -> bool:
    """Whether every node has one parent, or none and stands at the centre of its component."""
    parent = F.struct(F.col("parent").alias("node"), F.col("parent").alias("up"))
    child = F.struct(F.col("child").alias("node"), F.col("parent").alias("up"))
    ups = links.select(F.explode(F.array(child, parent)).alias("e")).groupBy("e.node")
    return ups.agg(F.min("e.up").alias("low"), F.max("e.up").alias("high")).filter("low != high").isEmpty()


def _large_star(links: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on the smallest of the node and its neighbours."""
    both_ways = links.select(
        F.explode(
            F.array(
                F.struct(F.col("child").alias("node"), F.col("parent").alias("other")),
                F.struct(F.col("parent").alias("node"), F.col("child").alias("other")),
            )
        ).alias("e")
    ).select("e.node", "e.other")
    smallest = both_ways.groupBy("node").agg(F.min("other").alias("low"))
    return (
        both_ways.filter(F.col("other") > F.col("node"))
        .join(smallest, "node")
        .select(F.col("other").alias("child"), F.least("node", "low").alias("parent"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of these neighbours."""
    smallest = links.groupBy("child").agg(F.min("parent").alias("low"))
    moved = (
        links.join(smallest, "child")
        .filter(F.col("parent") != F.col("low"))
        .select(F.col("parent").alias("child"), F.col("low").alias("parent"))
    )
    return moved.unionByName(smallest.withColumnRenamed("low", "parent"))


def core_numbers(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, degree, core)`` for every node of an undirected graph without repeated edges or loops.

    ``core`` is the largest k for which the node belongs to some set of nodes
    that each have k neighbours in the set.  It starts as the degree and comes
    down to the largest k for which k neighbours still have k or more, until
    nothing changes.  Neighbours are counted by their values before anything is
    ranked, so a hub sends a few counts and not all its edges to one task.
    """
    ends = [F.struct(F.col(a).alias("node"), F.col(b).alias("other")) for a, b in ((src, dst), (dst, src))]
    links = stored(edges.select(F.explode(F.array(*ends)).alias("e")).select("e.*"), "cores")
    cores = stored(links.groupBy("node").agg(F.count(F.lit(1)).alias("degree")).withColumn("core", F.col("degree")), "cores")
    upwards = W.partitionBy("node").orderBy(F.desc("value")).rowsBetween(W.unboundedPreceding, W.currentRow)
    while True:
        others = cores.select(F.col("node").alias("other"), F.col("core").alias("value"))
        values = links.join(others, "other").join(cores, "node").select("node", "degree", "core", F.least("value", "core").alias("value"))
        counts = values.groupBy("node", "degree", "core", "value").agg(F.count(F.lit(1)).alias("n"))
        reached = counts.withColumn("reached", F.least("value", F.sum("n").over(upwards)))
        lowered = stored(reached.groupBy("node", "degree", "core").agg(F.max("reached").alias("lowered")), "cores")
        cores = lowered.select("node", "degree", F.col("lowered").alias("core"))
        if lowered.filter("lowered < core").isEmpty():
            return cores


def influence(edges: DataFrame, nodes: DataFrame, keep: float = 0.85, tolerance: float = 1e-10) -> DataFrame:
    """``(node, influence)``: how much of a random walk along weighted ``edges`` ends at each of ``nodes``.

    ``edges`` has ``source, target, weight``, one row per pair.  The walk goes
    on with probability ``keep`` and starts anew at any node otherwise, also
    where no edge leads on.  Visits are one for every start and what the visits
    before hand on; ``STEPS`` steps are planned at a time, until they add less
    than ``tolerance`` of all visits.
    """
    totals = edges.groupBy("source").agg(F.sum("weight").alias("all"))
    moves = edges.join(totals, "source").select("source", "target", (keep * F.col("weight") / F.col("all")).alias("share"))
    moves = stored(moves, "influence")
    visits = starts = nodes.select("node", F.lit(1.0).alias("visits"))
    total = 0.0
    while True:
        for _ in range(STEPS):
            moved = visits.join(moves, F.col("node") == F.col("source"))
            arrived = starts.unionByName(moved.select(F.col("target").alias("node"), (F.col("visits") * F.col("share")).alias("visits")))
            visits = arrived.groupBy("node").agg(F.sum("visits").alias("visits"))
        visits = stored(visits, "influence")
        before, total = total, visits.agg(F.sum("visits")).first()[0] or 0.0
        if total - before <= tolerance * total:
            return visits.select("node", (F.col("visits") / F.lit(total or 1.0)).alias("influence"))
