"""Cores, rings, influence and stored results against plain versions. Graphs and names are made up for the tests."""

import random

import numpy as np
import pytest

from reviewkit.operators.graph import core_numbers, influence
from reviewkit.plans import affinity, refresh, reviewers
from reviewkit.plans.review_table import current_reviews, merge_deliveries, stored_deliveries
from reviewkit.sources.tables import read_reviews
from tests.oracle import assert_same_rows, normalized


def peeled(edges):
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    degree, core, k = {n: len(o) for n, o in near.items()}, {}, 0
    while near:
        node = min(near, key=lambda n: len(near[n]))
        k = max(k, len(near[node]))
        core[node] = k
        for other in near.pop(node):
            near[other].discard(node)
    return {(n, degree[n], core[n]) for n in core}


@pytest.mark.parametrize("seed", range(4))
def test_core_numbers_equal_plain_peeling(spark, seed):
    draw = random.Random(seed)
    edges = {tuple(sorted(draw.sample(range(60), 2))) for _ in range(60 + 120 * seed)} | {(0, i) for i in range(1, 50)}
    found = core_numbers(spark.createDataFrame(sorted(edges), "src long, dst long"))
    assert {tuple(r) for r in found.collect()} == peeled(edges)


def test_rings(spark, sf01):
    found = {r.user_id: r for r in reviewers.reviewer_rings(spark, sf01).collect()}
    pairs = [tuple(r) for r in affinity.similar_user_pairs(spark, sf01).select("user_a", "user_b").collect()]
    assert {(r.user_id, r.n_partners, r.core) for r in found.values()} == peeled(pairs)
    ring = {u: u for u, r in found.items() if r.core >= 5}
    for _ in ring:
        for a, b in pairs:
            if a in ring and b in ring:
                ring[a] = ring[b] = min(ring[a], ring[b])
    assert {u: r.ring_id for u, r in found.items() if r.core >= 5} == ring
    assert all(r.ring_id is None for r in found.values() if r.core < 5)


def dense_influence(nodes, edges, keep=0.85):
    at, n = {node: i for i, node in enumerate(nodes)}, len(nodes)
    moves = np.zeros((n, n))
    for source, target, weight in edges:
        moves[at[source], at[target]] = weight
    totals = moves.sum(1)
    moves = np.where(totals[:, None] > 0, moves / np.maximum(totals, 1e-300)[:, None], 1 / n)
    return dict(zip(nodes, np.linalg.solve(np.eye(n) - keep * moves.T, np.full(n, (1 - keep) / n))))


def test_influence_equals_a_dense_solution(spark):
    draw = random.Random(5)
    edges = [(a, b, draw.randint(1, 5)) for a, b in {tuple(draw.sample(range(30), 2)) for _ in range(150)} if a != 3]
    nodes = spark.range(35).withColumnRenamed("id", "node")
    found = {r.node: r.influence for r in influence(spark.createDataFrame(edges, "source long, target long, weight long"), nodes).collect()}
    expected = dense_influence(range(35), edges)
    assert found.keys() == expected.keys() and max(abs(found[k] - expected[k]) for k in found) < 1e-9


def test_influential_reviewers(spark, sf01):
    reviews = read_reviews(spark, sf01)
    likes = {}
    for r in reviews.filter("score >= 4 and epoch_s is not null").select("user_id", "product_id", "epoch_s").collect():
        likes[r[0], r[1]] = min(r[2], likes.get((r[0], r[1]), r[2]))
    pairs, weights = affinity.similar_user_pairs(spark, sf01).collect(), {}
    for pair in pairs:
        for product in pair.products:
            a, b = likes.get((pair.user_a, product)), likes.get((pair.user_b, product))
            if a is not None and b is not None and a != b:
                edge = (pair.user_b, pair.user_a) if a < b else (pair.user_a, pair.user_b)
                weights[edge] = weights.get(edge, 0) + 1
    users = sorted({u for pair in pairs for u in pair[:2]})
    expected = dense_influence(users, [(*edge, w) for edge, w in weights.items()])
    found = {r.user_id: r for r in reviewers.influential_reviewers(spark, sf01).collect()}
    assert found.keys() == expected.keys() and max(abs(found[u].influence - expected[u]) for u in users) < 1e-9
    assert all(found[u].n_followers == sum(target == u for _, target in weights) for u in users)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_directory_matches_expected_sql(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(reviewers.reviewer_directory(spark, tables_dir), tables_dir, reviewers.REVIEWER_DIRECTORY_SQL)


def test_white_space_around_names(spark):
    names = ["　Ann ", " \tAnn\x1c\n", "An n", "\x85 ", None, "ann"]
    reviews = spark.createDataFrame([(i, "u", n, i) for i, n in enumerate(names)], "review_id long, user_id string, profile_name string, epoch_s long")
    assert [tuple(r) for r in reviewers.directory(reviews).collect()] == [("u", "ann", 3, 6, 0, 5)]


def test_refreshed_results(spark, sf001, tmp_path):
    report = {r.analysis: tuple(r[1:]) for r in refresh.review_analyses_refresh(spark, sf001).collect()}
    merged = current_reviews(spark, "refreshed_reviews")
    for name, analysis in refresh.ANALYSES.items():
        before, after = (set(normalized(analysis(rows).collect())) for rows in (read_reviews(spark, sf001), merged))
        assert report[name] == (len(after), len(after - before), len(before - after))
        assert set(normalized(spark.table(f"current_{name}").collect())) == after
    files = [spark.table(f"current_{n}").inputFiles() for n in refresh.ANALYSES]
    merge_deliveries(spark, "refreshed_reviews", stored_deliveries(spark, sf001))
    again = refresh.refresh_analyses(spark, current_reviews(spark, "refreshed_reviews"), str(tmp_path))
    assert [tuple(r[2:]) for r in again.collect()] == [(0, 0)] * 3
    assert [spark.table(f"current_{n}").inputFiles() for n in refresh.ANALYSES] == files
