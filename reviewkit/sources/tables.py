"""Readers of the stored tables of a review warehouse folder.

A warehouse folder holds one Parquet dataset per table, named
``<table>.parquet``: ``product_reviews``, ``review_csv_lines`` and
``review_changes``.
"""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The stored table ``name`` of the warehouse folder ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded review records (may hold a record more than once)."""
    return read_table(spark, tables_dir, "product_reviews")


def read_delivery_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Physical lines of the delivered CSV files."""
    return read_table(spark, tables_dir, "review_csv_lines")


def read_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review change feed."""
    return read_table(spark, tables_dir, "review_changes")
