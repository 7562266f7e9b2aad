"""Approximate analyses stay within their stated error against exact answers."""

from __future__ import annotations

from reviewkit.plans import approximate
from tests import approx_checks


def test_distinct_reviewers(spark, sf01):
    approx_checks.check_distinct_reviewers(approximate.approx_distinct_reviewers_per_product(spark, sf01).collect(), sf01)


def test_vocabulary(spark, sf01):
    approx_checks.check_vocabulary(approximate.approx_yearly_vocabulary_size(spark, sf01).collect(), sf01)


def test_quantiles(spark, sf01):
    approx_checks.check_quantiles(approximate.approx_reviews_per_user_quantiles(spark, sf01).collect(), sf01)


def test_top_words(spark, sf01):
    approx_checks.check_top_words(approximate.approx_top_words_per_year(spark, sf01).collect(), sf01)


def test_jaccard_pairs(spark, sf01):
    approx_checks.check_jaccard(approximate.approx_similar_user_pairs_jaccard(spark, sf01).collect(), sf01)
