"""A Merkle manifest of a documents table: one hash for all rows, and a proof for each.

The rows of a source are leaves in the order of their ``doc_id``.  Every
``FAN_OUT`` neighbouring nodes become the hash of their hashes until one is
left, the source's subroot, and the subroots become the root in the same way.
Whoever knows the root can check a single row with the hashes beside its way up.

The leaves' ranks, read as digits to the base ``FAN_OUT``, say where they belong.
A block of ``BLOCK`` leaves is rolled up by grouping away one digit after the
other, so that every node holds its children as nested structs.  Opening a
finished block again gives each leaf the hashes beside its way, without a join.
The nodes of whole blocks are rolled up in blocks themselves: no row holds more
than one block, however large a source is, and only these few nodes are joined
with what lies above them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from reviewkit.workspace import stored

FAN_OUT = 16
#: Levels that one block spans.
LEVELS = 3
BLOCK = FAN_OUT**LEVELS
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def row_hash(*columns: Column) -> Column:
    """Hash of a row: for each value its length in bytes, a colon and the value, or ``-`` if it is NULL."""

    def field(column: Column) -> Column:
        value = column.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def hash_of(hashes: Column) -> Column:
    """The hash of an array of hexadecimal hashes, one after the other."""
    return F.sha2(F.array_join(hashes, ""), 256)


def root_from(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along its path."""

    def climb(node: Column, step: Column) -> Column:
        return hash_of(F.transform(step["hashes"], lambda h, i: F.when(i == step["place"], node).otherwise(h)))

    return F.aggregate(path, leaf, climb)


def siblings(path: Column) -> Column:
    """All hashes beside a leaf's way to the root, level by level and from left to right."""
    return F.flatten(F.transform(path, lambda step: F.filter(step["hashes"], lambda _, i: i != step["place"])))


def _ranked(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with their ``rank`` from 0 within ``tree`` and the ``size`` of the tree, trees of any size."""
    placed = stored(nodes.orderBy("tree", *order).withColumn("at", F.monotonically_increasing_id()), "manifest")
    # The upper bits of a generated id are the number of its task.
    placed = placed.withColumn("task", F.shiftright("at", 33))
    tree = W.partitionBy("tree")
    earlier = F.sum("n").over(tree.orderBy("task").rowsBetween(W.unboundedPreceding, -1))
    runs = placed.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    runs = runs.select(
        "tree", "task", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size")
    )
    rank = (F.col("at") + F.col("shift")).alias("rank")
    return placed.join(runs, ["tree", "task"]).select(*nodes.columns, rank, "size")


def _rolled_up(nodes: DataFrame) -> DataFrame:
    """One row per block: ``(tree, rank, size, node, hashes, nodes)``.

    ``nodes`` has the columns ``tree, rank, size, node, row``.  The result's
    ``rank`` and ``size`` number the blocks of a tree; ``nodes`` holds the
    block's nodes below ``node``, nested, and ``hashes`` the uppermost of them.
    """
    digits = [F.floor(F.col("rank") / FAN_OUT**level).alias(f"digit_{level}") for level in range(LEVELS + 1)]
    block = f"digit_{LEVELS}"
    rows = nodes.select("tree", "size", *digits, F.struct("node", "row").alias("below")).repartition("tree", block)
    for level in range(LEVELS):
        above = [f"digit_{higher}" for higher in range(level + 1, LEVELS + 1)]
        children = F.sort_array(F.collect_list(F.struct(f"digit_{level}", "below")))
        grouped = rows.groupBy("tree", "size", *above).agg(F.transform(children, lambda c: c["below"]).alias("nodes"))
        hashed = grouped.withColumn("hashes", F.transform("nodes", lambda c: c["node"]))
        # A tree that has come down to one node already has its top.
        node = F.when(F.col("size") > FAN_OUT**level, hash_of(F.col("hashes"))).otherwise(F.col("hashes")[0])
        rows = hashed.select("tree", "size", *above, F.struct(node.alias("node"), "hashes", "nodes").alias("below"))
    blocks = F.ceil(F.col("size") / BLOCK)
    levels = sum((F.col("size") > FAN_OUT**level).cast("int") for level in range(LEVELS))
    return stored(
        rows.select("tree", F.col(block).alias("rank"), blocks.alias("size"), levels.alias("levels"), "below.*"), "manifest"
    )


def _with_tops(blocks: DataFrame) -> DataFrame:
    """``blocks`` with the ``top`` of their tree and the path ``above`` them."""
    if blocks.filter(F.col("size") > 1).isEmpty():
        none = F.array().cast("array<struct<hashes:array<string>,place:int>>")
        return blocks.withColumn("top", F.col("node")).withColumn("above", none)
    nodes = blocks.select("tree", "rank", "size", "node", F.col("rank").alias("row"))
    above = _opened(_with_tops(_rolled_up(nodes)), "top")
    return blocks.join(above.select("tree", F.col("row").alias("rank"), "top", F.col("path").alias("above")), ["tree", "rank"])


def _opened(blocks: DataFrame, *columns: str) -> DataFrame:
    """``(tree, *columns, node, row, path)`` for every node that the blocks were made of."""

    def step(parent: Column, place: Column) -> Column:
        return F.struct(parent["hashes"].alias("hashes"), place.cast("int").alias("place"))

    def open_node(node: Column, path: list[Column]) -> Column:
        if len(path) == LEVELS:
            return F.array(F.struct(node["node"].alias("node"), node["row"].alias("row"), F.array(*path).alias("path")))
        return F.flatten(F.transform(node["nodes"], lambda child, place: open_node(child, [step(node, place), *path])))

    leaves = F.explode(open_node(F.struct("hashes", "nodes"), [])).alias("leaf")
    path = F.concat(F.slice("leaf.path", F.lit(1), F.col("levels")), "above").alias("path")
    return blocks.select("tree", "levels", "above", *columns, leaves).select("tree", *columns, "leaf.node", "leaf.row", path)


def row_proofs(leaves: DataFrame) -> DataFrame:
    """``(row, leaf, subroot, root, path)`` for ``leaves`` with the columns ``source, doc_id, leaf, row``.

    Sources come in the order of their UTF-8 bytes, NULL first.  Rows with one
    ``doc_id`` in a source follow each other in the order of their hashes.
    ``path`` has a step for every level, from the leaf to the root: the
    ``hashes`` that are hashed together there and the own ``place`` among them.
    """
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    nodes = stored(leaves.select(tree.alias("tree"), "doc_id", F.col("leaf").alias("node"), "row"), "manifest")
    blocks = _with_tops(_rolled_up(_ranked(nodes, "doc_id", "node")))
    subroots = blocks.filter("rank = 0").select(F.lit("").alias("tree"), F.col("top").alias("node"), F.col("tree").alias("row"))
    sources = _opened(_with_tops(_rolled_up(_ranked(subroots, "row"))), "top")
    sources = sources.select(F.col("row").alias("tree"), F.col("top").alias("root"), F.col("path").alias("last"))
    whole = blocks.join(sources, "tree").withColumn("above", F.concat("above", "last"))
    return _opened(whole, "top", "root").select("row", F.col("node").alias("leaf"), F.col("top").alias("subroot"), "root", "path")


def checked_documents(docs: DataFrame, received: str = "text") -> DataFrame:
    """Whether the texts in the column ``received`` are those that the manifest of ``docs`` was made of.

    Returns ``(doc_id, leaf, subroot, root, proof_sha256, folded_root,
    verified)`` for every row: ``proof_sha256`` is the hash of the row's
    siblings, ``folded_root`` the root that the received row leads to.  NULL
    values take part; an empty table has no rows and no root.
    """
    own, arrived = ([F.col(f"`{c}`") for c in (*DOCUMENT_FIELDS[:-1], text)] for text in ("text", received))
    leaf = row_hash(*own)
    changed = F.when(~own[-1].eqNullSafe(arrived[-1]), row_hash(*arrived)).alias("changed")
    proofs = row_proofs(docs.select("source", "doc_id", leaf.alias("leaf"), F.struct("doc_id", changed).alias("row")))
    folded = root_from(F.coalesce("row.changed", "leaf"), F.col("path"))
    proof = hash_of(siblings(F.col("path"))).alias("proof_sha256")
    return proofs.select("row.doc_id", "leaf", "subroot", "root", proof, folded.alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root")
    )
