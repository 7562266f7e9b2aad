"""Hard negatives against all scores, and the codes' intervals against true products. Vectors are made up for the tests."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewkit.llm import hard_negatives
from reviewkit.llm.hard_negatives import Coded, _lists, one_bit_codes


def expected(rows, every, positives=5, negatives=3):
    rows = [(i, label, np.floor(np.array(v, float) * 256).astype(int)) for i, label, v in rows]
    found = []
    for anchor, label, vector in rows:
        if anchor % every:
            continue
        scored = sorted((-int(v @ vector), i, other) for i, other, v in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fitting = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score][:negatives]
            found += [(anchor, positive, n, i, -score, -s) for n, (s, i, _) in enumerate(fitting, 1)]
    return sorted(found)


def sound(rows):
    return [r for r in rows if r[1] is not None and r[2] and all(x is not None and np.isfinite(x) for x in r[2])]


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_equals_all_scores(spark, monkeypatch, table):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 30)
    monkeypatch.setattr(hard_negatives, "VECTOR_BLOCK", 150)
    vectors = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], table, "embeddings.parquet"))
    found = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 5 == 0)
    rows = sound(vectors.select("vec_id", "label", "embedding").collect())
    assert sorted(map(tuple, found.collect())) == expected(rows, 5)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, i % 2, [0.5, 0.1 * (i % 4), 0.25]) for i in range(30)]
    unusable = [(50, None, [1.0] * 3), (51, 1, None), (52, 1, [1.0, None, 0.0]), (53, 0, [nan, 0.0, 0.0]), (54, 0, [inf, 0.0, 0.0]), (55, 0, [])]
    schema = "vec_id long, label int, embedding array<double>, units int, `a.b` int"
    frame = spark.createDataFrame([(*r, 1, 1) for r in [*rows, *unusable, rows[3], rows[3]]], schema)
    found = hard_negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == expected(rows, 10)
    assert hard_negatives.hard_negatives(frame.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("dims", [1, 64, 100])
def test_intervals_hold_the_true_product(dims):
    import pyarrow as pa

    vectors = np.random.default_rng(dims).integers(-256, 256, (200, dims))
    table = pa.table([pa.array(range(200)), pa.array([0] * 200), _lists(vectors), *map(_lists, one_bit_codes(vectors.astype(float)))],
                     ["vec_id", "label", "units", "bits", "weights", "lengths"])
    coded, every = Coded(table), np.arange(200)
    low, high = coded.bounds(every, coded, every)
    true = vectors @ vectors.T
    assert (low <= true).all() and (true <= high).all()
    size = np.linalg.norm(vectors, axis=1) + 1
    assert np.median((high - low) / np.outer(size, size)) < 0.3
