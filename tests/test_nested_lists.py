"""Ranked rows and their nested lists agree, and the preview shows stored rows."""

from reviewkit.plans import maintenance, ratings, words
from reviewkit.sources.tables import read_reviews


def test_nested_top_words(spark, sf001):
    flat = {}
    for r in sorted(words.top_words_per_year(spark, sf001).collect(), key=lambda r: r.rnk):
        flat.setdefault(r.review_year, []).append((r.word, r.n))
    nested = {r.review_year: [tuple(x) for x in r.top] for r in words.yearly_top_words_nested(spark, sf001).collect()}
    assert nested == flat


def test_nested_top_products(spark, sf001):
    flat = {}
    for r in sorted(ratings.top_products_per_user(spark, sf001).collect(), key=lambda r: r.rnk):
        flat.setdefault(r.user_id, []).append((r.product_id, r.score))
    nested = {r.user_id: [tuple(x) for x in r.top] for r in ratings.user_top_products_nested(spark, sf001).collect()}
    assert nested == flat


def test_preview(spark, sf001):
    stored = {tuple(r) for r in read_reviews(spark, sf001).collect()}
    shown = [tuple(r) for r in maintenance.review_preview(spark, sf001).collect()]
    assert len(shown) == 10 and set(shown) <= stored


def test_full_lists_hold_all_scores_best_first(spark, sf01):
    rated = {}
    for r in read_reviews(spark, sf01).distinct().collect():
        if None not in (r.user_id, r.product_id, r.score):
            rated.setdefault(r.user_id, []).append((-r.score, r.product_id))
    found = {row[0]: row[1] for row in ratings.user_scored_product_lists(spark, sf01).collect()}
    assert {u: [(e.product_id, e.score) for e in entries] for u, entries in found.items()} == {
        u: [(product, -score) for score, product in sorted(entries)] for u, entries in rated.items()
    }
