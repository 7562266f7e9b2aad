"""Taste affinity: who likes what, which users like the same products, and
which products are liked by the same users.

A user *likes* a product when some review record of the pair scores at least
4; records with a NULL user, product or score never count.  The pair queries
use the exact prefix-filtered overlap join of ``reviewkit.operators.overlap``
so the busiest product and the heaviest reviewers never produce quadratic
work in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewkit.operators.dedup import distinct_reviews, liked_pairs
from reviewkit.operators.graph import connected_components
from reviewkit.operators.overlap import join_in_parts, overlap_pairs, overlap_pairs_weighted, pairs_within_groups
from reviewkit.operators.ranking import top_k_per_group
from reviewkit.schema import LIKED_MIN_SCORE
from reviewkit.sources.tables import read_reviews
from reviewkit.workspace import stored

MIN_SHARED = 3
TOP_RECOMMENDATIONS = 5
#: Most liked products that are counted first, to bound the support others need.
POPULAR = 64


def _liked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return liked_pairs(read_reviews(spark, tables_dir))


def similar_pairs_from_likes(liked: DataFrame, min_shared: int = MIN_SHARED) -> DataFrame:
    """``(user_a, user_b, n_shared, products, n_user_a, n_user_b)`` from liked pairs."""
    return overlap_pairs(
        liked, "user_id", "product_id", min_shared, "user_a", "user_b", "n_shared", "products"
    )


def similar_pairs_from_records(records: DataFrame, min_score: int = LIKED_MIN_SCORE) -> DataFrame:
    """Similar user pairs of any review records (columns user_id, product_id, score)."""
    pairs = similar_pairs_from_likes(liked_pairs(records, min_score))
    return pairs.select("user_a", "user_b", "n_shared", "products")


def bag_pairs_from_records(records: DataFrame, min_matches: int = MIN_SHARED) -> DataFrame:
    """User pairs whose liked records match at least ``min_matches`` times, every record counted."""
    liked = records.filter(
        (F.col("score") >= LIKED_MIN_SCORE)
        & F.col("user_id").isNotNull()
        & F.col("product_id").isNotNull()
    ).select("user_id", "product_id")
    return overlap_pairs_weighted(
        liked, "user_id", "product_id", min_matches, "user_a", "user_b", "n_matches", "products"
    )


def liked_user_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct (user, product) where the user scored the product 4 or more."""
    return _liked(spark, tables_dir)


def active_likers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with at least three distinct liked products."""
    return (
        _liked(spark, tables_dir)
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n_liked"))
        .filter(F.col("n_liked") >= MIN_SHARED)
    )


def shared_liked_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products liked by at least two distinct users."""
    return (
        _liked(spark, tables_dir)
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n_users"))
        .filter(F.col("n_users") >= 2)
    )


def user_liked_product_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's sorted set of liked products and its size."""
    return (
        _liked(spark, tables_dir)
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list("product_id")).alias("products"))
        .withColumn("n_products", F.size("products").cast("bigint"))
    )


def product_liker_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inverted index: each product's sorted set of liking users and its size."""
    return (
        _liked(spark, tables_dir)
        .groupBy("product_id")
        .agg(F.sort_array(F.collect_list("user_id")).alias("users"))
        .withColumn("n_users", F.size("users").cast("bigint"))
    )


def similar_user_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User pairs sharing at least three distinct liked products, with those products."""
    return similar_pairs_from_likes(_liked(spark, tables_dir)).select(
        "user_a", "user_b", "n_shared", "products"
    )


def similar_user_pairs_bag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User pairs with at least three matching liked reviews, every pair of records counted."""
    records = distinct_reviews(read_reviews(spark, tables_dir), "user_id", "product_id", "score")
    return bag_pairs_from_records(records)


def co_liker_pairs_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every product, every pair of distinct users who both liked it (all of them)."""
    return pairs_within_groups(
        _liked(spark, tables_dir), "product_id", "user_id", "user_a", "user_b"
    )


def user_pair_jaccard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jaccard similarity of the liked-product sets of every similar user pair."""
    pairs = similar_pairs_from_likes(_liked(spark, tables_dir))
    union = F.col("n_user_a") + F.col("n_user_b") - F.col("n_shared")
    return pairs.select(
        "user_a",
        "user_b",
        "n_shared",
        union.cast("bigint").alias("n_union"),
        (F.col("n_shared") / union).cast("double").alias("jaccard"),
    )


def similar_product_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product pairs liked by at least three of the same users."""
    pairs = overlap_pairs(
        _liked(spark, tables_dir), "product_id", "user_id", MIN_SHARED,
        "product_a", "product_b", "n_users", None,
    )
    return pairs.select("product_a", "product_b", "n_users")


def supported_likes(links: DataFrame, likes: DataFrame, reviewed: DataFrame, k: int, popular: int = POPULAR) -> DataFrame:
    """``(user, product)`` for every like of a partner that can be among the ``k`` best supported of the user.

    ``links`` has users with their partners, ``likes`` partners with their
    products and ``likers``, the number of likes a product has.  No product has
    more support than likers.  The ``k``-th best support among the ``popular``
    most liked products is therefore the least number of likers that any other
    one needs, which spares users with many partners the long tail of products.
    The links say little about the likes behind them, so they go to a fixed
    number of tasks, however small they are.
    """
    links = links.repartition(int(links.sparkSession.conf.get("spark.sql.shuffle.partitions")), "user")
    head = likes.select("product", "likers").distinct().orderBy(F.desc("likers"), "product").limit(popular)
    known = links.join(likes.join(F.broadcast(head.select("product")), "product"), "partner")
    support = known.groupBy("user", "product").agg(F.count(F.lit(1)).alias("support")).join(reviewed, ["user", "product"], "left_anti")
    least = top_k_per_group(support, ["user"], [F.desc("support")], k).filter(F.col("rnk") == k).select("user", F.col("support").alias("least"))
    met = join_in_parts(links.join(least, "user", "left"), likes, "partner", "product")
    return met.filter(F.col("likers") >= F.coalesce("least", F.lit(1))).select("user", "product")


def recommended_products(pairs: DataFrame, liked: DataFrame, reviewed: DataFrame, k: int = TOP_RECOMMENDATIONS) -> DataFrame:
    """``(user_id, product_id, support, rnk)``: products that most partners in ``pairs`` liked and the user has not reviewed.

    Users and products are numbered, products in their order, so that the many
    likes of partners stay small while they are counted.
    """
    pairs = stored(pairs.select("user_a", "user_b"), "recommendations")
    number = F.monotonically_increasing_id()
    users = stored(pairs.select(F.explode(F.array("user_a", "user_b")).alias("user_id")).distinct().withColumn("user", number), "recommendations")
    known = liked.join(users, "user_id").select("product_id", F.col("user").alias("partner"))
    counts = known.groupBy("product_id").agg(F.count(F.lit(1)).alias("likers"))
    products = stored(counts.orderBy("product_id").withColumn("product", number), "recommendations")
    likes = stored(known.join(products, "product_id").select("partner", "product", "likers"), "recommendations")
    seen = stored(reviewed.join(users, "user_id").join(products, "product_id").select("user", "product"), "recommendations")
    ends = [users.select(F.col("user_id").alias(f"user_{x}"), F.col("user").alias(x)) for x in "ab"]
    both = pairs.join(ends[0], "user_a").join(ends[1], "user_b")
    ways = [F.struct(F.col(x).alias("user"), F.col(y).alias("partner")) for x, y in ("ab", "ba")]
    links = stored(both.select(F.inline(F.array(*ways))), "recommendations")
    support = supported_likes(links, likes, seen, k).groupBy("user", "product").agg(F.count(F.lit(1)).alias("support"))
    best = top_k_per_group(support.join(seen, ["user", "product"], "left_anti"), ["user"], [F.desc("support"), F.asc("product")], k)
    return best.join(users, "user").join(products, "product").select("user_id", "product_id", "support", "rnk")


def recommend_products_from_similar_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to five products per user that similar users liked and the user never reviewed.

    ``support`` is the number of the user's partners liking the product.
    """
    reviews = read_reviews(spark, tables_dir)
    liked = liked_pairs(reviews)
    reviewed = (
        reviews.filter(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
        .select("user_id", "product_id")
        .distinct()
    )
    return recommended_products(similar_pairs_from_likes(liked), liked, reviewed)


def taste_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of the similar-user-pair graph."""
    pairs = similar_user_pairs(spark, tables_dir)
    comps = connected_components(pairs, "user_a", "user_b")
    return comps.select(
        F.col("node").alias("user_id"),
        F.col("component").alias("community_id"),
        F.col("component_size").alias("community_size"),
    )


def duplicated_review_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews filed again under other product codes, grouped by (user, time, text).

    Grouping collects distinct review ids and products, so repeated loads of a
    record collapse inside the aggregation without a separate pass.
    """
    reviews = read_reviews(spark, tables_dir).filter(
        F.col("user_id").isNotNull()
        & F.col("product_id").isNotNull()
        & F.col("epoch_s").isNotNull()
        & F.col("text").isNotNull()
        & (F.col("text") != "")
    )
    groups = reviews.groupBy("user_id", "epoch_s", "text").agg(
        F.sort_array(F.collect_set("review_id")).alias("review_ids"),
        F.sort_array(F.collect_set("product_id")).alias("product_ids"),
    )
    return groups.filter(F.size("product_ids") >= 2).select(
        F.get(F.col("review_ids"), 0).alias("first_review_id"),
        "review_ids",
        "product_ids",
        "user_id",
        "epoch_s",
    )


def product_variant_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Families of product codes linked through reviews filed under several of them.

    Each duplicate group links its products as a star around its smallest
    code, which keeps the edge count linear in the group size.
    """
    groups = duplicated_review_groups(spark, tables_dir)
    edges = groups.select(
        F.get(F.col("product_ids"), 0).alias("src"),
        F.explode(F.slice(F.col("product_ids"), 2, 1 << 30)).alias("dst"),
    )
    comps = connected_components(edges, "src", "dst")
    return comps.select(
        F.col("node").alias("product_id"),
        F.col("component").alias("family_id"),
        F.col("component_size").alias("family_size"),
    )


# Expected-result SQL (DuckDB) over a ``product_reviews`` view.

_LIKED_SQL = """(SELECT DISTINCT user_id, product_id FROM product_reviews
    WHERE score >= 4 AND user_id IS NOT NULL AND product_id IS NOT NULL)"""

LIKED_USER_PRODUCTS_SQL = f"SELECT * FROM {_LIKED_SQL}"

ACTIVE_LIKERS_SQL = f"""
SELECT user_id, count(*) AS n_liked FROM {_LIKED_SQL} GROUP BY user_id HAVING count(*) >= 3
"""

SHARED_LIKED_PRODUCTS_SQL = f"""
SELECT product_id, count(*) AS n_users FROM {_LIKED_SQL} GROUP BY product_id HAVING count(*) >= 2
"""

USER_LIKED_PRODUCT_SETS_SQL = f"""
SELECT user_id, list(product_id ORDER BY product_id) AS products, count(*) AS n_products
FROM {_LIKED_SQL} GROUP BY user_id
"""

PRODUCT_LIKER_INDEX_SQL = f"""
SELECT product_id, list(user_id ORDER BY user_id) AS users, count(*) AS n_users
FROM {_LIKED_SQL} GROUP BY product_id
"""

SIMILAR_USER_PAIRS_SQL = f"""
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_shared,
       list(a.product_id ORDER BY a.product_id) AS products
FROM {_LIKED_SQL} a JOIN {_LIKED_SQL} b ON a.product_id = b.product_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id
HAVING count(*) >= 3
"""

SIMILAR_USER_PAIRS_BAG_SQL = """
WITH liked AS (SELECT user_id, product_id FROM (SELECT DISTINCT * FROM product_reviews)
               WHERE score >= 4 AND user_id IS NOT NULL AND product_id IS NOT NULL)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_matches,
       list(a.product_id ORDER BY a.product_id) AS products
FROM liked a JOIN liked b ON a.product_id = b.product_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id
HAVING count(*) >= 3
"""

CO_LIKER_PAIRS_PER_PRODUCT_SQL = f"""
SELECT a.product_id, a.user_id AS user_a, b.user_id AS user_b
FROM {_LIKED_SQL} a JOIN {_LIKED_SQL} b ON a.product_id = b.product_id AND a.user_id < b.user_id
"""

USER_PAIR_JACCARD_SQL = f"""
WITH liked AS {_LIKED_SQL},
     sizes AS (SELECT user_id, count(*) AS n FROM liked GROUP BY user_id),
     pairs AS (SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_shared
               FROM liked a JOIN liked b ON a.product_id = b.product_id AND a.user_id < b.user_id
               GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT user_a, user_b, n_shared, sa.n + sb.n - n_shared AS n_union,
       CAST(n_shared AS DOUBLE) / (sa.n + sb.n - n_shared) AS jaccard
FROM pairs JOIN sizes sa ON sa.user_id = user_a JOIN sizes sb ON sb.user_id = user_b
"""

SIMILAR_PRODUCT_PAIRS_SQL = f"""
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_users
FROM {_LIKED_SQL} a JOIN {_LIKED_SQL} b ON a.user_id = b.user_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 3
"""

RECOMMEND_PRODUCTS_FROM_SIMILAR_USERS_SQL = f"""
WITH liked AS {_LIKED_SQL},
     pairs AS (SELECT a.user_id AS user_a, b.user_id AS user_b
               FROM liked a JOIN liked b ON a.product_id = b.product_id AND a.user_id < b.user_id
               GROUP BY 1, 2 HAVING count(*) >= 3),
     partners AS (SELECT user_a AS user_id, user_b AS partner FROM pairs
                  UNION ALL SELECT user_b, user_a FROM pairs),
     reviewed AS (SELECT DISTINCT user_id, product_id FROM product_reviews
                  WHERE user_id IS NOT NULL AND product_id IS NOT NULL),
     cand AS (SELECT p.user_id, l.product_id, count(*) AS support
              FROM partners p JOIN liked l ON l.user_id = p.partner
              WHERE NOT EXISTS (SELECT 1 FROM reviewed r
                                WHERE r.user_id = p.user_id AND r.product_id = l.product_id)
              GROUP BY 1, 2)
SELECT user_id, product_id, support,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY support DESC, product_id) AS INT) AS rnk
FROM cand QUALIFY rnk <= 5
"""

DUPLICATED_REVIEW_GROUPS_SQL = """
SELECT min(review_id) AS first_review_id, list(DISTINCT review_id ORDER BY review_id) AS review_ids,
       list(DISTINCT product_id ORDER BY product_id) AS product_ids, user_id, epoch_s
FROM product_reviews
WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND epoch_s IS NOT NULL
  AND text IS NOT NULL AND text <> ''
GROUP BY user_id, epoch_s, text
HAVING count(DISTINCT product_id) >= 2
"""
