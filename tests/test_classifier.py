"""The liked-review classifier: held-out quality, and no use of held-out scores."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from reviewkit.plans.classifier import documents, liked_review_classifier, train_and_score
from reviewkit.sources.tables import read_reviews
from reviewkit.workspace import run_dir


def test_held_out_reviews_are_told_apart(spark, sf01):
    scored = liked_review_classifier(spark, sf01).toPandas()
    reviews = duckdb.sql(
        f"""SELECT DISTINCT ON (review_id) review_id, score, text
            FROM '{sf01}/product_reviews.parquet' WHERE text IS NOT NULL"""
    ).df()
    assert sorted(scored.review_id) == sorted(reviews.review_id)
    assert scored.p_liked.between(0, 1).all()

    rows = reviews.merge(scored, on="review_id")
    test = rows[(rows.review_id % 10 == 0) & rows.score.between(1, 5) & (rows.text != "")]
    liked = test.score >= 4
    ranks = test.p_liked.rank()
    n_liked, n_other = liked.sum(), (~liked).sum()
    # The share of (liked, other) pairs in which the liked review has the higher probability.
    area = (ranks[liked].sum() - n_liked * (n_liked + 1) / 2) / (n_liked * n_other)
    assert area >= 0.85
    assert ((test.p_liked >= 0.5) == liked).mean() >= max(n_liked, n_other) / len(test) + 0.05


def test_held_out_scores_do_not_reach_the_model(spark, sf001):
    docs = documents(read_reviews(spark, sf001))
    turned = docs.withColumn("label", F.when(F.col("held_out"), 1 - F.col("label")).otherwise(F.col("label")))
    (one, quality), (two, turned_quality) = (
        train_and_score(d, run_dir(spark, "classifier_test")) for d in (docs, turned)
    )
    one, two = (dict(d.select("review_id", "p_liked").collect()) for d in (one, two))
    assert one == pytest.approx(two, abs=1e-6)
    assert quality["held_out_auc"] == pytest.approx(1 - turned_quality["held_out_auc"])
