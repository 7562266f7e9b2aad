"""Batch jobs over CSV delivery files, each from an input path to an output.

Every job reads the delivery files under ``input_path`` with the delivery
rules (``reviewkit.sources.delivery``), counts every good record (repeated
ids included) and writes its result.  Rerunning a job overwrites its output.
Results go to one ordered text file, key-tab-JSON lines, catalog tables or a
tab-separated folder, as each job states.  All pairing and ranking runs on
the executors; for a single file, one task puts the finished lines together.

Run one from the command line with ``python -m reviewkit``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewkit.operators.ranking import nest_ranked
from reviewkit.plans.affinity import bag_pairs_from_records, similar_pairs_from_records
from reviewkit.plans.ratings import scored_records, top_distinct_products_from_records, top_products_from_records
from reviewkit.plans.words import top_words_from_reviews
from reviewkit.schema import REVIEW_COLUMNS
from reviewkit.sinks.tables import create_table_as, drop_table
from reviewkit.sinks.text import read_key_value, write_key_value, write_single_text, write_tsv_directory
from reviewkit.sources.delivery import good_records, parse_deliveries
from reviewkit.sources.files import scan_delivery_files

TOP_WORDS_SCHEMA = "review_year INT, word STRING, n BIGINT, rnk INT"
TOP_PRODUCTS_SCHEMA = "user_id STRING, product_id STRING, score INT, rnk INT"
PAIRS_SCHEMA = "user_a STRING, user_b STRING, n_shared BIGINT, products ARRAY<STRING>"
TOP_LIST_TYPE = T.ArrayType(
    T.StructType([T.StructField("product_id", T.StringType()), T.StructField("score", T.IntegerType())])
)


def delivered_reviews(spark: SparkSession, input_path: str) -> DataFrame:
    """Good records of the CSV delivery files under ``input_path``, typed."""
    return good_records(parse_deliveries(scan_delivery_files(spark, input_path))).select(*REVIEW_COLUMNS)


def load_review_table(spark: SparkSession, input_path: str, table: str, location: str) -> DataFrame:
    """Drop, recreate and fill the review table ``table`` from the CSV files; return it."""
    drop_table(spark, table)
    create_table_as(delivered_reviews(spark, input_path), table, location)
    return spark.table(table)


def yearly_top_words_csv(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Each year's ten most used words of the deliveries, as one JSON-lines file ordered by year and rank."""
    result = top_words_from_reviews(delivered_reviews(spark, input_path), distinct=False)
    write_single_text(result, output_path, ["review_year", "rnk"])
    return spark.read.schema(TOP_WORDS_SCHEMA).json(output_path)


def yearly_top_words_table(
    spark: SparkSession, input_path: str, location: str,
    reviews_table: str = "delivered_reviews", result_table: str = "yearly_top_words",
) -> DataFrame:
    """Load the deliveries into a review table, then store each year's top ten stripped words."""
    reviews = load_review_table(spark, input_path, reviews_table, f"{location}/{reviews_table}")
    result = top_words_from_reviews(reviews, stripped=True, distinct=False)
    drop_table(spark, result_table)
    create_table_as(result, result_table, f"{location}/{result_table}")
    return spark.table(result_table)


def user_top_products_csv(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Each user's five best-scored delivered reviews, one JSON-lines file ordered by user and rank."""
    records = scored_records(delivered_reviews(spark, input_path), distinct=False)
    result = top_products_from_records(records)
    write_single_text(result, output_path, ["user_id", "rnk"])
    return spark.read.schema(TOP_PRODUCTS_SCHEMA).json(output_path)


def user_top_products_table(
    spark: SparkSession, input_path: str, location: str,
    reviews_table: str = "delivered_reviews", result_table: str = "user_top_products",
) -> DataFrame:
    """Load the deliveries into a review table and store each user's five best-scored reviews."""
    reviews = load_review_table(spark, input_path, reviews_table, f"{location}/{reviews_table}")
    result = top_products_from_records(scored_records(reviews, distinct=False))
    create_table_as(result, result_table, f"{location}/{result_table}")
    return spark.table(result_table)


def user_top_products_distinct_kv(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Each user's five best distinct (product, score) pairs as ``user<TAB>json`` lines."""
    records = scored_records(delivered_reviews(spark, input_path), distinct=False)
    nested = nest_ranked(top_distinct_products_from_records(records), ["user_id"], ["product_id", "score"])
    write_key_value(nested, output_path, "user_id", "top")
    lines = read_key_value(spark, output_path, "user_id", "top")
    return lines.withColumn("top", F.from_json("top", TOP_LIST_TYPE))


def similar_user_pairs_csv(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """User pairs sharing three liked products, one JSON-lines file ordered by the pair."""
    result = similar_pairs_from_records(delivered_reviews(spark, input_path))
    write_single_text(result, output_path, ["user_a", "user_b"])
    return spark.read.schema(PAIRS_SCHEMA).json(output_path)


def similar_user_pairs_tsv_export(
    spark: SparkSession, input_path: str, location: str, output_path: str | None = None,
    reviews_table: str = "delivered_reviews", pairs_table: str = "co_liked_review_pairs",
) -> DataFrame:
    """Count co-liked review pairs per user pair; store and export pairs with three or more.

    The export holds unquoted ``user_a<TAB>user_b<TAB>products`` lines ordered
    by ``user_a``, products joined with commas and NULL written as ``\\N``.  It
    goes to ``output_path``, or to the folder ``export`` beside the tables.
    """
    reviews = load_review_table(spark, input_path, reviews_table, f"{location}/{reviews_table}")
    pairs = bag_pairs_from_records(reviews).select(
        "user_a", "user_b", "n_matches", F.array_join("products", ",").alias("products")
    )
    create_table_as(pairs, pairs_table, f"{location}/{pairs_table}")
    stored = spark.table(pairs_table)
    write_tsv_directory(stored.select("user_a", "user_b", "products"), output_path or f"{location}/export", ["user_a", "user_b"])
    return stored


# Jobs runnable from the command line: name -> function(spark, input, output).
CLI_JOBS = {
    "yearly-top-words": yearly_top_words_csv,
    "user-top-products": user_top_products_csv,
    "user-top-products-distinct": user_top_products_distinct_kv,
    "similar-user-pairs": similar_user_pairs_csv,
    "yearly-top-words-table": yearly_top_words_table,
    "user-top-products-table": user_top_products_table,
    "similar-user-pairs-tsv": similar_user_pairs_tsv_export,
}


def run_job(spark: SparkSession, job: str, input_path: str, output_path: str) -> DataFrame:
    """Run the command-line job ``job`` from ``input_path`` to ``output_path``."""
    if job not in CLI_JOBS:
        raise ValueError(f"unknown job {job!r}; choose one of {sorted(CLI_JOBS)}")
    return CLI_JOBS[job](spark, input_path, output_path)
