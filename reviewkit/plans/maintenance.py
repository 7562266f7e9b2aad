"""Keeping review data in shape: deduplication, exports and spotting late loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewkit.functions.time import epoch_to_year
from reviewkit.operators.dedup import distinct_reviews as dedup_reviews
from reviewkit.schema import REVIEW_COLUMNS, REVIEW_SCHEMA
from reviewkit.sinks.tables import write_table
from reviewkit.sinks.text import write_delivery_csv
from reviewkit.sources.delivery import parse_deliveries
from reviewkit.sources.files import scan_delivery_files
from reviewkit.sources.tables import read_reviews
from reviewkit.workspace import job_dir, stored

PREVIEW_ROWS = 10
MAX_LAG_S = 30 * 24 * 3600
# Width, in review ids, of the id ranges used by the late-arrival scan.
ID_RANGE = 1 << 20


def distinct_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per review record, written as a table and read back."""
    out = f"{job_dir(spark, 'distinct_reviews', tables_dir)}/reviews"
    write_table(dedup_reviews(read_reviews(spark, tables_dir)), out)
    return spark.read.parquet(out).select(*REVIEW_COLUMNS)


def review_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Any ten rows of the review table, for a quick look."""
    return read_reviews(spark, tables_dir).limit(PREVIEW_ROWS)


def year_partitioned(reviews: DataFrame) -> DataFrame:
    """Distinct reviews with their UTC ``review_year`` (NULL without a time)."""
    return dedup_reviews(reviews).withColumn("review_year", epoch_to_year("epoch_s"))


def reviews_year_partitioned_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct reviews written with one folder per review year; returns the table read back."""
    out = f"{job_dir(spark, 'year_partitioned', tables_dir)}/reviews"
    write_table(year_partitioned(read_reviews(spark, tables_dir)), out, ["review_year"])
    schema = T.StructType([*REVIEW_SCHEMA.fields, T.StructField("review_year", T.IntegerType())])
    return spark.read.schema(schema).parquet(out).select(*REVIEW_COLUMNS, "review_year")


def export_delivery_csv(spark: SparkSession, reviews: DataFrame, out_dir: str) -> DataFrame:
    """Write ``reviews`` as delivery CSV files and return them read back by the delivery rules.

    Raises when a record does not survive the round trip as exactly one good record.
    """
    write_delivery_csv(reviews.select(*REVIEW_COLUMNS), out_dir)
    parsed = parse_deliveries(scan_delivery_files(spark, f"{out_dir}/*.csv")).select("reason", *REVIEW_COLUMNS)
    parsed = stored(parsed, "csv_export")
    rejected = parsed.filter(F.col("reason").isNotNull()).count()
    if rejected:
        raise ValueError(f"{rejected} exported records do not read back as reviews")
    return parsed.filter(F.col("reason").isNull()).select(*REVIEW_COLUMNS)


def reviews_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct reviews exported as CSV in the delivery format, read back."""
    out = f"{job_dir(spark, 'csv_export', tables_dir)}/csv"
    return export_delivery_csv(spark, dedup_reviews(read_reviews(spark, tables_dir)), out)


def late_reviews(reviews: DataFrame, max_lag_s: int = MAX_LAG_S) -> DataFrame:
    """Records whose time is more than ``max_lag_s`` below the highest time loaded before them.

    Load order is ``review_id``.  The running maximum is computed in two
    levels so no task sees more than one id range: the maximum of each range
    of ``ID_RANGE`` ids, a running maximum over those (one row per range),
    and a running maximum inside each range.
    """
    records = dedup_reviews(reviews.filter(F.col("epoch_s").isNotNull()), "epoch_s").withColumn(
        "_range", F.floor(F.col("review_id") / F.lit(ID_RANGE))
    )
    ranges = records.groupBy("_range").agg(F.max("epoch_s").alias("_range_max"))
    prior = ranges.select(
        "_range",
        F.max("_range_max")
        .over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_prior"),
    )
    inside = Window.partitionBy("_range").orderBy("review_id").rowsBetween(Window.unboundedPreceding, -1)
    flagged = (
        records.withColumn("_inside", F.max("epoch_s").over(inside))
        .join(prior, "_range")
        .withColumn("high_before", F.greatest(F.col("_inside"), F.col("_prior")))
        .withColumn("lag_s", F.col("high_before") - F.col("epoch_s"))
    )
    return flagged.filter(F.col("lag_s") > max_lag_s).select("review_id", "epoch_s", "high_before", "lag_s")


def late_arriving_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews loaded more than 30 days after reviews of later dates."""
    return late_reviews(read_reviews(spark, tables_dir))


# Expected-result SQL (DuckDB) over views of the tables.

DISTINCT_REVIEWS_SQL = "SELECT DISTINCT * FROM product_reviews"

REVIEWS_YEAR_PARTITIONED_EXPORT_SQL = """
SELECT DISTINCT *, CAST(year(make_timestamp(epoch_s * 1000000)) AS INT) AS review_year FROM product_reviews
"""

REVIEWS_CSV_EXPORT_SQL = """
SELECT DISTINCT review_id, nullif(product_id, ''), nullif(user_id, ''), nullif(profile_name, ''),
       helpful_num, helpful_den, score, epoch_s, nullif(summary, ''), nullif(text, '')
FROM product_reviews
"""

LATE_ARRIVING_REVIEWS_SQL = """
SELECT review_id, epoch_s, high_before, high_before - epoch_s AS lag_s
FROM (SELECT review_id, epoch_s,
             max(epoch_s) OVER (ORDER BY review_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_before
      FROM (SELECT DISTINCT review_id, epoch_s FROM product_reviews WHERE epoch_s IS NOT NULL))
WHERE high_before - epoch_s > 2592000
"""
