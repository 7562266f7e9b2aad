"""Approximate analyses for very large volumes, each within a stated error.

* Distinct reviewers per product and distinct words per year use mergeable
  sketches, built in the scan tasks and merged after the shuffle, so memory per
  group is bounded however large the group.  Reviewers are counted by theta
  sketches, which keep whole 64-bit hashes and so count small sets exactly.
* Reviews-per-user quantiles count per (year, user) exactly with a two-phase
  aggregation, then summarize each year with ``percentile_approx``.
* The yearly top words use a mergeable frequent-items sketch
  (``approx_top_k``), built in the scan tasks, so the shuffle carries one sketch
  per task and year and no long tail.  Estimates stay within ``TOP_WORDS_EPS``
  of the year's word total.
* Strongly overlapping user pairs use exact prefix filtering for Jaccard
  similarity, which trades nothing: every pair at the threshold is found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewkit.operators.dedup import distinct_reviews, liked_pairs
from reviewkit.operators.overlap import jaccard_pairs
from reviewkit.operators.ranking import top_k_per_group
from reviewkit.plans.words import TOP_WORDS, review_year_words
from reviewkit.functions.time import epoch_to_year
from reviewkit.sources.tables import read_reviews

# log2 of the size of the sketches: about 0.8% relative standard error.
SKETCH_LG_K = 14
QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10000
TOP_WORDS_EPS = 0.001
# The sketch errs by at most 3.5 / (its size) of the total, and its size is at least the number of
# words it tracks.
TRACKED_WORDS = int(3.5 / TOP_WORDS_EPS)
JACCARD_THRESHOLD = 0.5
MIN_LIKED = 3


def _sketch_count(col: str):
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), SKETCH_LG_K)).cast("double")


def approx_distinct_reviewers_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct reviewers of every product."""
    reviews = read_reviews(spark, tables_dir).filter(
        F.col("product_id").isNotNull() & F.col("user_id").isNotNull()
    )
    users = F.theta_sketch_estimate(F.theta_sketch_agg("user_id", SKETCH_LG_K))
    return reviews.groupBy("product_id").agg(users.cast("double").alias("n_users"))


def approx_yearly_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct words used by each year's reviews."""
    words = review_year_words(read_reviews(spark, tables_dir))
    return words.groupBy("review_year").agg(_sketch_count("word").alias("n_words"))


def approx_reviews_per_user_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of reviews per user in each year."""
    reviews = read_reviews(spark, tables_dir).filter(
        F.col("user_id").isNotNull() & F.col("epoch_s").isNotNull()
    )
    per_user = (
        distinct_reviews(reviews, "user_id", "epoch_s")
        .groupBy(epoch_to_year("epoch_s").alias("review_year"), "user_id")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    qs = per_user.groupBy("review_year").agg(
        F.percentile_approx("c", list(QUANTILES), QUANTILE_ACCURACY).alias("v")
    )
    return qs.select(
        "review_year",
        F.posexplode("v").alias("i", "value"),
    ).select(
        "review_year",
        F.element_at(F.array(*[F.lit(q) for q in QUANTILES]), F.col("i") + 1).alias("q"),
        F.col("value").cast("bigint").alias("value"),
    )


def frequent_words(words: DataFrame, k: int = TOP_WORDS, tracked: int = TRACKED_WORDS) -> DataFrame:
    """Top ``k`` words per year from ``(review_year, word)`` rows, estimated by a sketch of ``tracked`` words."""
    top = words.groupBy("review_year").agg(F.expr(f"approx_top_k(word, {k}, {tracked})").alias("top"))
    estimates = top.select("review_year", F.inline("top").alias("word", "n_est"))
    order = [F.col("n_est").desc(), F.col("word").asc()]
    return top_k_per_group(estimates, ["review_year"], order, k).select("review_year", "word", "n_est", "rnk")


def approx_top_words_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each year's ten most used words, estimated by a frequent-items sketch."""
    return frequent_words(review_year_words(read_reviews(spark, tables_dir)))


def approx_similar_user_pairs_jaccard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User pairs whose liked-product sets have Jaccard similarity of at least one half."""
    liked = liked_pairs(read_reviews(spark, tables_dir))
    active = liked.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= MIN_LIKED)
    edges = liked.join(active.select("user_id"), "user_id", "left_semi")
    pairs = jaccard_pairs(edges, "user_id", "product_id", JACCARD_THRESHOLD, "user_a", "user_b")
    return pairs.select("user_a", "user_b", F.col("jaccard").alias("jaccard_est"))
