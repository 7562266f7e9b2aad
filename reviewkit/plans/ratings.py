"""Rankings and counts over review scores: per user, per product and per year.

Each analysis counts a record once per ``review_id``.  Deduplication runs on
the few columns an analysis needs, so its shuffle is narrow.  Per-group
top-k is cut on the map side before the shuffle (see
``reviewkit.operators.ranking``), which keeps the heaviest reviewer and the
busiest product from overloading a single task.  Global top-100 reports use
``orderBy().limit()``, planned as a per-partition top-k merged once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewkit.functions.time import epoch_to_month, epoch_to_year
from reviewkit.operators.dedup import distinct_reviews
from reviewkit.operators.ranking import nest_ranked, top_k_per_group
from reviewkit.schema import LIKED_MIN_SCORE
from reviewkit.sources.tables import read_reviews

TOP_PRODUCTS = 5
TOP_LIST = 100
TOP_HELPFUL = 3
MIN_VOTES = 5
# Longest pause, in seconds, within one burst of a user's activity.  Most review times are midnights,
# so reviews of neighbouring days belong together.
SESSION_GAP_S = 86_400

def _best_first():
    return [F.col("score").desc(), F.col("product_id").asc()]


def scored_records(reviews: DataFrame, distinct: bool = True) -> DataFrame:
    """``(user_id, product_id, score)`` of records with none of the three NULL.

    With ``distinct`` each review record counts once; otherwise every row does.
    """
    cols = ["user_id", "product_id", "score"]
    kept = reviews.filter(
        F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & F.col("score").isNotNull()
    )
    if distinct:
        kept = distinct_reviews(kept, *cols)
    return kept.select(*cols)


def top_products_from_records(records: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """Each user's ``k`` best-scored records (score descending, then product id)."""
    return top_k_per_group(records, ["user_id"], _best_first(), k).select(
        "user_id", "product_id", "score", "rnk"
    )


def top_distinct_products_from_records(records: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """Each user's ``k`` best distinct ``(product_id, score)`` pairs."""
    pairs = records.select("user_id", "product_id", "score").distinct()
    return top_products_from_records(pairs, k)


def top_products_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's five best-scored reviews; a product reviewed twice may appear twice."""
    return top_products_from_records(scored_records(read_reviews(spark, tables_dir)))


def top_products_per_user_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's five best distinct (product, score) pairs."""
    return top_distinct_products_from_records(
        scored_records(read_reviews(spark, tables_dir), distinct=False)
    )


def user_top_products_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per user with the five best-scored reviews as an ordered list."""
    ranked = top_products_per_user(spark, tables_dir)
    return nest_ranked(ranked, ["user_id"], ["product_id", "score"])


def user_scored_product_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's full list of (product, score) entries, best first, repeats kept."""
    records = scored_records(read_reviews(spark, tables_dir))
    items = F.sort_array(
        F.collect_list(F.struct((-F.col("score")).alias("neg"), F.col("product_id")))
    )
    listed = records.groupBy("user_id").agg(items.alias("_items"))
    return listed.select(
        "user_id",
        F.transform(
            "_items", lambda s: F.struct(s["product_id"].alias("product_id"), (-s["neg"]).alias("score"))
        ).alias("items"),
        F.size("_items").cast("bigint").alias("n_items"),
    )


def distinct_user_product_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (user, product, score) ratings with how many review records carry each."""
    reviews = read_reviews(spark, tables_dir).filter(
        F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & F.col("score").isNotNull()
    )
    return reviews.groupBy("user_id", "product_id", "score").agg(
        F.countDistinct("review_id").alias("n_reviews")
    )


def product_score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of review records of each product at each star score."""
    reviews = read_reviews(spark, tables_dir).filter(
        F.col("product_id").isNotNull() & F.col("score").isNotNull()
    )
    return (
        distinct_reviews(reviews, "product_id", "score")
        .groupBy("product_id", "score")
        .agg(F.count(F.lit(1)).alias("n_reviews"))
    )


def _global_top(stats: DataFrame, order, n: int) -> DataFrame:
    top = stats.orderBy(*order).limit(n)
    return top.withColumn("rnk", F.row_number().over(Window.orderBy(*order)).cast("int"))


def most_active_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred users with the most review records."""
    records = distinct_reviews(
        read_reviews(spark, tables_dir).filter(F.col("user_id").isNotNull()), "user_id", "product_id"
    )
    stats = records.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.countDistinct("product_id").alias("n_products")
    )
    return _global_top(stats, [F.col("n_reviews").desc(), F.col("user_id").asc()], TOP_LIST)


def most_reviewed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred products with the most review records."""
    records = distinct_reviews(
        read_reviews(spark, tables_dir).filter(F.col("product_id").isNotNull()),
        "product_id",
        "user_id",
        "score",
    )
    stats = records.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.countDistinct("user_id").alias("n_users"),
        F.count(F.when(F.col("score") >= LIKED_MIN_SCORE, 1)).alias("n_liked"),
    )
    return _global_top(stats, [F.col("n_reviews").desc(), F.col("product_id").asc()], TOP_LIST)


def top_helpful_reviews_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's three reviews with the highest share of helpful votes."""
    reviews = read_reviews(spark, tables_dir).filter(
        F.col("product_id").isNotNull()
        & (F.col("helpful_den") >= MIN_VOTES)
        & (F.col("helpful_num") >= 0)
        & (F.col("helpful_num") <= F.col("helpful_den"))
    )
    records = distinct_reviews(reviews, "product_id", "helpful_num", "helpful_den").withColumn(
        "ratio", F.col("helpful_num").cast("double") / F.col("helpful_den").cast("double")
    )
    order = [F.col("ratio").desc(), F.col("helpful_den").desc(), F.col("review_id").asc()]
    return top_k_per_group(records, ["product_id"], order, TOP_HELPFUL).select(
        "product_id", "review_id", "helpful_num", "helpful_den", "ratio", "rnk"
    )


def yearly_activity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews, reviewers, products and liked reviews per calendar year (UTC)."""
    records = distinct_reviews(
        read_reviews(spark, tables_dir).filter(F.col("epoch_s").isNotNull()),
        "epoch_s",
        "user_id",
        "product_id",
        "score",
    ).withColumn("review_year", epoch_to_year("epoch_s"))
    return records.groupBy("review_year").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.countDistinct("user_id").alias("n_users"),
        F.countDistinct("product_id").alias("n_products"),
        F.count(F.when(F.col("score") >= LIKED_MIN_SCORE, 1)).alias("n_liked"),
    )


def product_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's reviews and mean score per UTC calendar month."""
    reviews = read_reviews(spark, tables_dir).filter(
        F.col("product_id").isNotNull() & F.col("score").isNotNull() & F.col("epoch_s").isNotNull()
    )
    records = distinct_reviews(reviews, "product_id", "score", "epoch_s")
    return records.groupBy("product_id", epoch_to_month("epoch_s").alias("review_month")).agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("score").alias("mean_score")
    )


def activity_sessions(records: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Bursts of each user's reviews, separated by pauses of more than ``gap_s`` seconds.

    Times are first gathered in spans of ``gap_s``, whose records always
    belong together.  Only the spans of a user are put in order, so a user with
    very many reviews makes no large group.  Texts are compared by SHA-256.
    """
    keyed = records.select(
        "user_id", "epoch_s", "product_id", F.sha2("text", 256).alias("text"),
        F.floor(F.col("epoch_s") / gap_s).alias("_span"),
    )
    ordered = Window.partitionBy("user_id").orderBy("_span")
    spans = keyed.groupBy("user_id", "_span").agg(F.min("epoch_s").alias("_from"), F.max("epoch_s").alias("_to"))
    pause = F.col("_from") - F.lag("_to").over(ordered)
    starts = spans.withColumn("_start", F.when(pause.isNull() | (pause > gap_s), F.col("_from"))).select(
        "user_id", "_span", F.max("_start").over(ordered).alias("start_s")
    )
    return keyed.join(starts, ["user_id", "_span"]).groupBy("user_id", "start_s").agg(
        F.max("epoch_s").alias("end_s"),
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_distinct("product_id").alias("n_products"),
        F.count_distinct("text").alias("n_texts"),
    )


def reviewer_activity_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts of activity of every reviewer; many reviews with few texts hint at spam."""
    reviews = read_reviews(spark, tables_dir).filter(F.col("user_id").isNotNull() & F.col("epoch_s").isNotNull())
    return activity_sessions(distinct_reviews(reviews, "user_id", "epoch_s", "product_id", "text"))


# Expected-result SQL (DuckDB) over a ``product_reviews`` view.

_SCORED = """(SELECT DISTINCT * FROM product_reviews
              WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND score IS NOT NULL)"""

TOP_PRODUCTS_PER_USER_SQL = f"""
SELECT user_id, product_id, score,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS INT) AS rnk
FROM {_SCORED}
QUALIFY rnk <= 5
"""

TOP_PRODUCTS_PER_USER_DISTINCT_SQL = """
SELECT user_id, product_id, score,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS INT) AS rnk
FROM (SELECT DISTINCT user_id, product_id, score FROM product_reviews
      WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND score IS NOT NULL)
QUALIFY rnk <= 5
"""

DISTINCT_USER_PRODUCT_SCORES_SQL = """
SELECT user_id, product_id, score, count(DISTINCT review_id) AS n_reviews
FROM product_reviews
WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND score IS NOT NULL
GROUP BY user_id, product_id, score
"""

PRODUCT_SCORE_HISTOGRAM_SQL = """
SELECT product_id, score, count(*) AS n_reviews
FROM (SELECT DISTINCT * FROM product_reviews) WHERE product_id IS NOT NULL AND score IS NOT NULL
GROUP BY product_id, score
"""

MOST_ACTIVE_REVIEWERS_SQL = """
SELECT user_id, count(*) AS n_reviews, count(DISTINCT product_id) AS n_products,
       CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) AS INT) AS rnk
FROM (SELECT DISTINCT * FROM product_reviews) WHERE user_id IS NOT NULL
GROUP BY user_id
QUALIFY rnk <= 100
"""

MOST_REVIEWED_PRODUCTS_SQL = """
SELECT product_id, count(*) AS n_reviews, count(DISTINCT user_id) AS n_users,
       count(*) FILTER (WHERE score >= 4) AS n_liked,
       CAST(row_number() OVER (ORDER BY count(*) DESC, product_id) AS INT) AS rnk
FROM (SELECT DISTINCT * FROM product_reviews) WHERE product_id IS NOT NULL
GROUP BY product_id
QUALIFY rnk <= 100
"""

TOP_HELPFUL_REVIEWS_PER_PRODUCT_SQL = """
SELECT product_id, review_id, helpful_num, helpful_den,
       CAST(helpful_num AS DOUBLE) / helpful_den AS ratio,
       CAST(row_number() OVER (PARTITION BY product_id
            ORDER BY CAST(helpful_num AS DOUBLE) / helpful_den DESC, helpful_den DESC, review_id) AS INT) AS rnk
FROM (SELECT DISTINCT * FROM product_reviews)
WHERE product_id IS NOT NULL AND helpful_den >= 5 AND helpful_num BETWEEN 0 AND helpful_den
QUALIFY rnk <= 3
"""

YEARLY_ACTIVITY_COUNTS_SQL = """
SELECT CAST(year(make_timestamp(epoch_s * 1000000)) AS INT) AS review_year,
       count(*) AS n_reviews, count(DISTINCT user_id) AS n_users,
       count(DISTINCT product_id) AS n_products, count(*) FILTER (WHERE score >= 4) AS n_liked
FROM (SELECT DISTINCT * FROM product_reviews) WHERE epoch_s IS NOT NULL
GROUP BY 1
"""

PRODUCT_RATING_TREND_SQL = """
SELECT product_id, CAST(date_trunc('month', make_timestamp(epoch_s * 1000000)) AS DATE) AS review_month,
       count(*) AS n_reviews, avg(score) AS mean_score
FROM (SELECT DISTINCT review_id, product_id, score, epoch_s FROM product_reviews)
WHERE product_id IS NOT NULL AND score IS NOT NULL AND epoch_s IS NOT NULL
GROUP BY ALL
"""

REVIEWER_ACTIVITY_SESSIONS_SQL = """
WITH records AS (SELECT DISTINCT review_id, user_id, epoch_s, product_id, text FROM product_reviews
                 WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL),
     pauses AS (SELECT *, epoch_s - lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s, review_id) AS pause FROM records),
     sessions AS (SELECT *, count(*) FILTER (WHERE pause IS NULL OR pause > 86400)
                            OVER (PARTITION BY user_id ORDER BY epoch_s, review_id) AS session FROM pauses)
SELECT user_id, min(epoch_s) AS start_s, max(epoch_s) AS end_s, count(*) AS n_reviews,
       count(DISTINCT product_id) AS n_products, count(DISTINCT text) AS n_texts
FROM sessions GROUP BY user_id, session
"""
