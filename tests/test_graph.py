"""Connected components against a plain union-find."""

import random
from collections import Counter

from reviewkit.operators.graph import connected_components
from reviewkit.plans import affinity


def plain_components(pairs):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        if a != b and a is not None and b is not None:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {x: root(x) for x in parent}


def found(spark, pairs, local_nodes=10):
    edges = spark.createDataFrame(pairs, "src long, dst long")
    return {r.node: r.component for r in connected_components(edges, local_nodes=local_nodes).collect()}


def test_long_chain_with_smallest_beside_largest(spark):
    order = [1, 1000, *range(2, 1000)]
    assert found(spark, list(zip(order, order[1:]))) == dict.fromkeys(order, 1)


def test_random_graph_with_loops_repeats_and_nulls(spark):
    rng = random.Random(5)
    pairs = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    pairs += pairs[:20] + [(7, 7), (None, 3), (4, None)]
    assert found(spark, pairs) == plain_components(pairs)


def test_string_ids_joined_within_tasks(spark):
    pairs = [("é", "z"), ("z", "\U0001f600"), ("b", "a"), ("\uffee", "\U0001f600")]
    edges = spark.createDataFrame(pairs, "src string, dst string")
    assert {r.node: r.component for r in connected_components(edges).collect()} == plain_components(pairs)


def test_no_edges(spark):
    assert found(spark, []) == {}


def test_taste_communities(spark, sf01):
    pairs = [(r.user_a, r.user_b) for r in affinity.similar_user_pairs(spark, sf01).collect()]
    rows = affinity.taste_communities(spark, sf01).collect()
    want = plain_components(pairs)
    assert want and {r.user_id: r.community_id for r in rows} == want
    sizes = Counter(want.values())
    assert all(r.community_size == sizes[r.community_id] for r in rows) and len(rows) == len(want)


def test_product_variant_families(spark, sf01):
    groups = [r.product_ids for r in affinity.duplicated_review_groups(spark, sf01).collect()]
    want = plain_components([(a, b) for codes in groups for a, b in zip(codes, codes[1:])])
    rows = affinity.product_variant_families(spark, sf01).collect()
    assert want and {r.product_id: r.family_id for r in rows} == want and len(rows) == len(want)
