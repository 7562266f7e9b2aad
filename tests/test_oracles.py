"""Every query with expected-result SQL matches DuckDB over the same tables."""

from __future__ import annotations

import pytest

from reviewkit.plans import affinity, extension, history, maintenance, ratings, review_table, words
from tests.oracle import assert_same_rows

CASES = [
    (words, "top_words_per_year"),
    (words, "top_words_per_year_stripped"),
    (words, "top_words_per_year_local_zone"),
    (words, "yearly_word_counts"),
    (words, "review_tokens"),
    (words, "stripped_review_tokens"),
    (words, "sentiment_top_words_per_year"),
    (words, "product_top_words"),
    (words, "rising_words_per_year"),
    (ratings, "top_products_per_user"),
    (ratings, "top_products_per_user_distinct"),
    (ratings, "distinct_user_product_scores"),
    (ratings, "product_score_histogram"),
    (ratings, "most_active_reviewers"),
    (ratings, "most_reviewed_products"),
    (ratings, "top_helpful_reviews_per_product"),
    (ratings, "yearly_activity_counts"),
    (ratings, "product_rating_trend"),
    (ratings, "reviewer_activity_sessions"),
    (affinity, "liked_user_products"),
    (affinity, "active_likers"),
    (affinity, "shared_liked_products"),
    (affinity, "user_liked_product_sets"),
    (affinity, "product_liker_index"),
    (affinity, "similar_user_pairs"),
    (affinity, "similar_user_pairs_bag"),
    (affinity, "co_liker_pairs_per_product"),
    (affinity, "user_pair_jaccard"),
    (affinity, "similar_product_pairs"),
    (affinity, "recommend_products_from_similar_users"),
    (affinity, "duplicated_review_groups"),
    (maintenance, "distinct_reviews"),
    (maintenance, "reviews_year_partitioned_export"),
    (maintenance, "reviews_csv_export"),
    (maintenance, "late_arriving_reviews"),
    (review_table, "review_changes_apply"),
    (history, "review_version_history"),
    (extension, "user_script_transform"),
    (extension, "row_user_function"),
    (extension, "grouped_user_function"),
]


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_matches_expected_sql(spark, sf01, module, name):
    df = getattr(module, name)(spark, sf01)
    assert_same_rows(df, sf01, getattr(module, name.upper() + "_SQL"))


ODD_CASES = [
    (history, "review_version_history"),
    (words, "top_words_per_year"),
    (words, "yearly_word_counts"),
    (words, "rising_words_per_year"),
    (ratings, "product_rating_trend"),
    (ratings, "reviewer_activity_sessions"),
    (extension, "row_user_function"),
    (extension, "grouped_user_function"),
    (ratings, "top_products_per_user"),
    (ratings, "top_products_per_user_distinct"),
    (affinity, "similar_user_pairs"),
    (affinity, "similar_user_pairs_bag"),
    (affinity, "duplicated_review_groups"),
    (review_table, "review_changes_apply"),
    (maintenance, "late_arriving_reviews"),
]


@pytest.mark.parametrize("module,name", ODD_CASES, ids=[c[1] for c in ODD_CASES])
def test_matches_expected_sql_on_odd_rows(spark, odd, module, name):
    df = getattr(module, name)(spark, odd)
    assert_same_rows(df, odd, getattr(module, name.upper() + "_SQL"))
