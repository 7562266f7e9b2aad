"""The manifest's hashes and proofs against a plain Merkle tree. All texts are made up for the tests."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from reviewkit.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, received string, tree string, `leaf.node` int"


def hashed(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [row[0], row[1], row[2], row[3], text]
    return hashed(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(nodes):
    """The top and, for each node, the runs on its way with its place in them."""
    paths, holders = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [nodes[a : a + 16] for a in range(0, len(nodes), 16)]
        joined = [[] for _ in runs]
        for i, leaves in enumerate(holders):
            for at in leaves:
                paths[at].append((runs[i // 16], i % 16))
            joined[i // 16] += leaves
        nodes, holders = [hashed(*run) for run in runs], joined
    return nodes[0], paths


def expected(rows):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row[1]].append(row)
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in order:
        members = sorted(by_source[source], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[4])))
        trees.append((members, *plain_tree([leaf(r, r[4]) for r in members])))
    root, last = plain_tree([subroot for _, subroot, _ in trees])
    found = []
    for (members, subroot, paths), end in zip(trees, last):
        for row, path in zip(members, paths):
            node = leaf(row, row[5])
            for run, place in path + end:
                node = hashed(*run[:place], node, *run[place + 1 :])
            others = [h for run, place in path + end for i, h in enumerate(run) if i != place]
            found.append((row[0], leaf(row, row[4]), subroot, root, hashed(*others), node, node == root))
    return found


def check(spark, rows):
    found = manifest.checked_documents(spark.createDataFrame(rows, SCHEMA), "received").collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected(rows), key=repr)
    return found


def row(i, source, text, received=None):
    return (i, source, "en" if i % 3 else None, i % 50, text, text if received is None else received, "x", 1)


def test_one_source_over_several_blocks(spark):
    rows = [row(i, "large" if i > 40 else f"s{i}", f"text {i}", "changed" if i % 100 == 0 else None) for i in range(4600)]
    found = check(spark, rows)
    assert {r.doc_id for r in found if not r.verified} == set(range(0, 4600, 100))


def test_odd_rows(spark):
    rows = [
        row(1, None, None), row(2, None, ""), row(3, "", "é 中文 \U0001f600"), row(4, "é", "word " * 50_000),
        row(5, "z", "Capital", "capital"), (None, "z", None, None, None, "something", None, None),
    ]
    found = check(spark, [*rows, rows[3], rows[3]])
    assert {r.doc_id for r in found if not r.verified} == {5, None}


def test_single_row_and_none(spark):
    (only,) = check(spark, [row(7, "s", "text")])
    assert only.leaf == only.subroot == only.root and only.proof_sha256 == hashed("")
    assert check_empty(spark) == 0


def check_empty(spark):
    return manifest.checked_documents(spark.createDataFrame([], SCHEMA).withColumn("received", F.col("text")), "received").count()
