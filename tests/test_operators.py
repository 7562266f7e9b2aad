"""Operators on small hand-written rows: ties, repeats, thresholds, skew and plans."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reviewkit.functions.text import tokenize
from reviewkit.functions.time import epoch_to_year
from reviewkit.operators.graph import connected_components
from reviewkit.operators.ranking import rank_whole_groups
from reviewkit.operators.udfs import reduce_groups
from reviewkit.plans.affinity import bag_pairs_from_records, similar_pairs_from_records
from reviewkit.plans.ratings import top_distinct_products_from_records, top_products_from_records
from reviewkit.plans.words import top_words_from_reviews

RATINGS = """
A P1:5 P2:5 P3:4 P4:4 P6:3 P5:3 P7:1
B P1:4 P2:4 P3:4
C P1:5 P2:5 P3:3
D P9:5 P9:5
E P9:4 P9:5
"""


@pytest.fixture(scope="module")
def ratings(spark):
    rows = []
    for line in RATINGS.strip().splitlines():
        user, *items = line.split()
        for item in items:
            product, score = item.split(":")
            rows.append((user, product, int(score)))
    return spark.createDataFrame(rows, "user_id string, product_id string, score int")


def test_top_products_ties_and_repeats(ratings):
    rows = top_products_from_records(ratings).collect()
    assert len(rows) == 15
    a = [r.product_id for r in sorted((r for r in rows if r.user_id == "A"), key=lambda r: r.rnk)]
    assert a == ["P1", "P2", "P3", "P4", "P5"]
    assert sorted(r.product_id for r in rows if r.user_id == "D") == ["P9", "P9"]


def test_top_distinct_products(ratings):
    rows = top_distinct_products_from_records(ratings).collect()
    assert len(rows) == 14
    assert [r.product_id for r in rows if r.user_id == "D"] == ["P9"]
    assert sorted(r.score for r in rows if r.user_id == "E") == [4, 5]


def test_similar_pairs_distinct_and_bag(ratings):
    pairs = [tuple(r) for r in similar_pairs_from_records(ratings).collect()]
    assert pairs == [("A", "B", 3, ["P1", "P2", "P3"])]
    bag = sorted(tuple(r) for r in bag_pairs_from_records(ratings).collect())
    assert bag == [("A", "B", 3, ["P1", "P2", "P3"]), ("D", "E", 4, ["P9"] * 4)]


def test_bag_pairs_equal_a_count_of_all_matches(spark):
    rng = random.Random(5)
    rows = [(f"U{rng.randrange(40)}", f"P{min(rng.randrange(30), rng.randrange(30))}", 5) for _ in range(400)]
    counts = {}
    for (u, p, _), (v, q, _) in itertools.product(rows, rows):
        if u < v and p == q:
            counts.setdefault((u, v), []).append(p)
    found = bag_pairs_from_records(spark.createDataFrame(rows, "user_id string, product_id string, score int"))
    # Pairs are many times more than records: none may be gathered again once it is made.
    assert "Aggregate" not in found._jdf.queryExecution().optimizedPlan().toString().split("Generate")[0]
    assert sorted(map(tuple, found.collect())) == sorted((*k, len(v), sorted(v)) for k, v in counts.items() if len(v) >= 3)


def _brute_pairs(rows, k):
    sets = {}
    for u, p in rows:
        sets.setdefault(u, set()).add(p)
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        shared = sets[a] & sets[b]
        if len(shared) >= k:
            out[(a, b)] = sorted(shared)
    return out


def test_pair_plans_have_no_cartesian_or_python(spark, ratings):
    for df in (similar_pairs_from_records(ratings), bag_pairs_from_records(ratings), top_products_from_records(ratings)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in plan


def test_tokenizer_and_years(spark):
    # Invented review texts with Unicode separators and punctuation.
    df = spark.createDataFrame(
        [("Tea, tea! Tea;x　y\x0bz\x1c w\u0085v", 1293839999), ("", 1293840000)],
        "text string, epoch_s long",
    )
    words, y1, y2 = (
        df.select(tokenize("text").alias("w"), epoch_to_year("epoch_s").alias("y"),
                  epoch_to_year("epoch_s", "America/Los_Angeles").alias("z"))
        .first()
    )
    assert words == ["Tea", "tea!", "Tea", "x", "y", "z", "w", "v"]
    assert (y1, y2) == (2010, 2010)
    assert df.select(epoch_to_year("epoch_s")).collect()[1][0] == 2011


def test_years_ignore_session_zone(spark):
    df = spark.createDataFrame([(1293840000,)], "epoch_s long")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(epoch_to_year("epoch_s"), epoch_to_year("epoch_s", "America/Los_Angeles")).first() == (2011, 2010)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_top_k_is_prefix_of_top_k_plus_one(spark):
    # Invented review texts.
    rows = [(i, 1293840000 + i, " ".join(random.Random(i).choice("abcdefg") for _ in range(9))) for i in range(60)]
    reviews = spark.createDataFrame(rows, "review_id long, epoch_s long, text string")
    k3 = {(r.word, r.rnk) for r in top_words_from_reviews(reviews, k=3).collect()}
    k4 = {(r.word, r.rnk) for r in top_words_from_reviews(reviews, k=4).collect()}
    assert k3 < k4 and len(k4 - k3) == 1


def test_connected_components(spark):
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)]
    other = [("x1", "x2"), ("x3", "x2")]
    comps = {r.node: (r.component, r.component_size) for r in connected_components(
        spark.createDataFrame(chain + other, "src string, dst string"), "src", "dst").collect()}
    assert comps["n040"] == ("n000", 41)
    assert comps["x3"] == ("x1", 3)
    assert len(comps) == 44


def test_ranks_of_a_dominant_group_spread_over_tasks(spark):
    rows = [("a", i * 7919 % 3000) for i in range(3000)] + [("b", 5), ("c", 1), ("c", 0)]
    ranked = rank_whole_groups(spark.createDataFrame(rows, "k string, v int"), ["k"], [F.col("v").asc()]).collect()
    assert {(r.k, r.v): r.rnk for r in ranked} == {("a", i): i + 1 for i in range(3000)} | {("b", 5): 1, ("c", 0): 1, ("c", 1): 2}


def test_group_reduction_sees_one_batch_at_a_time(spark):
    def largest(pdf):
        return pd.DataFrame({"k": [pdf["k"].iloc[0]], "n": [len(pdf)], "most": [len(pdf)]})

    def total(pdf):
        return pd.DataFrame({"k": [pdf["k"].iloc[0]], "n": [pdf["n"].sum()], "most": [pdf["most"].max()]})

    rows = spark.range(5000).select((F.col("id") % 50 == 0).cast("string").alias("k"), "id")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    try:
        found = reduce_groups(rows, ["k"], largest, "k string, n long, most long", total, "k string, n long, most long", 4).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {r.k: r.n for r in found} == {"true": 100, "false": 4900} and max(r.most for r in found) <= 100


def test_small_groups_are_reduced_as_arrays(spark):
    def most(group):
        assert isinstance(group["id"], np.ndarray)
        return group["k"][0], len(group["id"]), group["id"].max()

    def total(group):
        return group["k"][0], group["n"].sum(), group["most"].max()

    rows = spark.range(3000).select((F.col("id") % 700).cast("string").alias("k"), "id").withColumn("k", F.nullif("k", F.lit("5")))
    schema = "k string, n long, most long"
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        found = reduce_groups(rows, ["k"], most, schema, total, schema, 4, arrays=True).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = rows.groupBy("k").agg(F.count("id"), F.max("id")).collect()
    assert set(map(tuple, found)) == set(map(tuple, expected)) and len(found) == 700
