"""Removing records loaded more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewkit.schema import LIKED_MIN_SCORE


def distinct_reviews(reviews: DataFrame, *columns: str) -> DataFrame:
    """One row per ``review_id``.

    Rows with equal ``review_id`` are copies of one record, so any of them
    may stay.  Pass ``columns`` to project first: the deduplicating shuffle
    then moves only those columns.
    """
    if columns:
        keep = list(dict.fromkeys(["review_id", *columns]))
        reviews = reviews.select(*keep)
    return reviews.dropDuplicates(["review_id"])


def liked_pairs(reviews: DataFrame, min_score: int = LIKED_MIN_SCORE) -> DataFrame:
    """Distinct ``(user_id, product_id)`` with a record scoring at least ``min_score``.

    The score filter and the NULL checks reach the Parquet scan; repeated
    records collapse in the map-side partial aggregation.
    """
    return (
        reviews.filter(
            (F.col("score") >= min_score)
            & F.col("user_id").isNotNull()
            & F.col("product_id").isNotNull()
        )
        .select("user_id", "product_id")
        .distinct()
    )
