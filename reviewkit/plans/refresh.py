"""Stored analyses of the review table, recomputed after deliveries and compared with what they were.

A new result is written beside the old one, compared with it row by row, and the
table is pointed to it in one step.  Readers see one or the other, never a part,
and a result that is the same stays where it is.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewkit.plans.affinity import similar_pairs_from_records
from reviewkit.plans.ratings import scored_records, top_products_from_records
from reviewkit.plans.review_table import current_reviews, merge_deliveries, stored_deliveries, table_of_reviews
from reviewkit.plans.words import top_words_from_reviews
from reviewkit.sinks.tables import create_table, drop_table
from reviewkit.workspace import job_dir

ANALYSES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "top_words_per_year": top_words_from_reviews,
    "top_products_per_user": lambda reviews: top_products_from_records(scored_records(reviews)),
    "similar_user_pairs": similar_pairs_from_records,
}


def compared(before: DataFrame, after: DataFrame) -> tuple[int, int, int]:
    """Rows of ``after``, those that ``before`` lacks, and rows that only ``before`` has."""
    marked = before.withColumn("_new", F.lit(False)).unionByName(after.withColumn("_new", F.lit(True)))
    sides = marked.groupBy(*after.columns).agg(F.count_if("_new").alias("new"), F.count_if(~F.col("_new")).alias("old"))
    sums = sides.agg(F.sum("new"), F.sum(F.when(F.col("old") == 0, F.col("new"))), F.sum(F.when(F.col("new") == 0, F.col("old"))))
    return tuple(n or 0 for n in sums.first())


def replace_result(spark: SparkSession, name: str, location: str, result: DataFrame) -> tuple[int, int, int]:
    """Make ``result`` the content of the table ``name`` and return how it differs from the old one.

    Versions of the table are folders below ``location``.
    """
    path = f"{location}/{uuid.uuid4().hex}"
    result.write.parquet(path)
    after = spark.read.schema(result.schema).parquet(path)
    if not spark.catalog.tableExists(name):
        create_table(spark, name, result.schema, path)
        n = after.count()
        return n, n, 0
    counts = compared(spark.table(name), after)
    if any(counts[1:]):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    return counts


def refresh_analyses(spark: SparkSession, reviews: DataFrame, location: str, prefix: str = "current_") -> DataFrame:
    """``(analysis, n_rows, n_added, n_removed)`` after storing the analyses of ``reviews`` as tables."""
    counts = [
        (name, *replace_result(spark, prefix + name, f"{location}/{name}", analysis(reviews))) for name, analysis in ANALYSES.items()
    ]
    return spark.createDataFrame(counts, "analysis string, n_rows bigint, n_added bigint, n_removed bigint")


def review_analyses_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the standard analyses change when the CSV deliveries are merged into the review table."""
    location = job_dir(spark, "refreshed_analyses", tables_dir)
    reviews = table_of_reviews(spark, tables_dir, "refreshed_reviews")
    for name in ANALYSES:
        drop_table(spark, f"current_{name}")
    refresh_analyses(spark, current_reviews(spark, reviews), location)
    merge_deliveries(spark, reviews, stored_deliveries(spark, tables_dir))
    return refresh_analyses(spark, current_reviews(spark, reviews), location)
