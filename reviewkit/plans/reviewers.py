"""Who the reviewers are and how they depend on each other: a directory, tight rings, influence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewkit.functions.text import strip_whitespace
from reviewkit.operators.dedup import distinct_reviews
from reviewkit.operators.graph import connected_components, core_numbers, influence
from reviewkit.plans.affinity import similar_pairs_from_records
from reviewkit.schema import LIKED_MIN_SCORE
from reviewkit.sinks.tables import write_table
from reviewkit.sources.tables import read_reviews
from reviewkit.workspace import job_dir, stored

#: Partners inside a ring that each member needs.
MIN_CORE = 5


def directory(reviews: DataFrame) -> DataFrame:
    """Per user the latest name, the number of names and reviews, and the first and last review time.

    Names count without white space around them; those left empty are none.
    """
    records = distinct_reviews(reviews.filter(F.col("user_id").isNotNull()), "user_id", "profile_name", "epoch_s")
    by_name = records.groupBy("user_id", F.nullif(strip_whitespace("profile_name"), F.lit("")).alias("name")).agg(
        F.max(F.struct("epoch_s", "review_id")).alias("latest"), F.count(F.lit(1)).alias("n"),
        F.min("epoch_s").alias("first_s"), F.max("epoch_s").alias("last_s"),
    )
    return by_name.groupBy("user_id").agg(
        F.max_by("name", F.when(F.col("name").isNotNull(), F.col("latest"))).alias("profile_name"),
        F.count("name").alias("n_names"), F.sum("n").alias("n_reviews"), F.min("first_s").alias("first_s"), F.max("last_s").alias("last_s"),
    )


def reviewer_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The directory of all reviewers, stored as a table and read back."""
    path = f"{job_dir(spark, 'reviewer_directory', tables_dir)}/reviewers"
    write_table(directory(read_reviews(spark, tables_dir)), path)
    return spark.read.parquet(path)


def rings(pairs: DataFrame, min_core: int = MIN_CORE) -> DataFrame:
    """Per user of ``pairs`` the number of partners, the core number, and the ring of those with a high one."""
    pairs = stored(pairs.select("user_a", "user_b"), "reviewer_rings")
    cores = core_numbers(pairs, "user_a", "user_b")
    tight = cores.filter(F.col("core") >= min_core).select("node")
    inside = pairs.join(tight.withColumnRenamed("node", "user_a"), "user_a").join(tight.withColumnRenamed("node", "user_b"), "user_b")
    members = connected_components(inside, "user_a", "user_b").select("node", F.col("component").alias("ring_id"))
    return cores.join(members, "node", "left").select(
        F.col("node").alias("user_id"), F.col("degree").alias("n_partners"), "core", "ring_id"
    )


def reviewer_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rings of reviewers who each like three or more of the same products as five others of the ring."""
    return rings(similar_pairs_from_records(read_reviews(spark, tables_dir)))


def followed_likes(reviews: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(source, target, weight)``: how many products of a similar pair ``target`` liked before ``source`` did."""
    likes = reviews.filter((F.col("score") >= LIKED_MIN_SCORE) & F.col("epoch_s").isNotNull())
    first = stored(likes.groupBy("user_id", "product_id").agg(F.min("epoch_s").alias("at")), "influence")
    one, other = (first.select(F.col("user_id").alias(u), "product_id", F.col("at").alias(t)) for u, t in (("user_a", "at_a"), ("user_b", "at_b")))
    shared = pairs.select("user_a", "user_b", F.explode("products").alias("product_id"))
    timed = shared.join(one, ["user_a", "product_id"]).join(other, ["user_b", "product_id"]).filter("at_a != at_b")
    a_first = F.col("at_a") < F.col("at_b")
    source, target = F.when(a_first, F.col("user_b")).otherwise(F.col("user_a")), F.when(a_first, F.col("user_a")).otherwise(F.col("user_b"))
    return timed.groupBy(source.alias("source"), target.alias("target")).agg(F.count(F.lit(1)).alias("weight"))


def influential_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each reviewer's early likes are followed by similar reviewers who are followed themselves."""
    reviews = read_reviews(spark, tables_dir)
    pairs = stored(similar_pairs_from_records(reviews), "influence")
    users = stored(pairs.select(F.explode(F.array("user_a", "user_b")).alias("node")).distinct(), "influence")
    edges = stored(followed_likes(reviews, pairs), "influence")
    followers = edges.groupBy(F.col("target").alias("node")).agg(F.count(F.lit(1)).alias("n_followers"))
    return influence(edges, users).join(followers, "node", "left").select(
        F.col("node").alias("user_id"), "influence", F.coalesce("n_followers", F.lit(0)).cast("bigint").alias("n_followers")
    )


# Expected-result SQL (DuckDB) over views of the tables.

REVIEWER_DIRECTORY_SQL = r"""
WITH named AS (SELECT user_id, review_id, epoch_s,
                      nullif(regexp_replace(profile_name,
                          '^[\s\x0B\x1C-\x1F\x{85}\p{Z}]+|[\s\x0B\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '') AS name
               FROM (SELECT DISTINCT review_id, user_id, profile_name, epoch_s FROM product_reviews)
               WHERE user_id IS NOT NULL)
SELECT user_id, first(name ORDER BY epoch_s DESC NULLS LAST, review_id DESC) FILTER (WHERE name IS NOT NULL) AS profile_name,
       count(DISTINCT name) AS n_names, count(*) AS n_reviews, min(epoch_s) AS first_s, max(epoch_s) AS last_s
FROM named GROUP BY user_id
"""
