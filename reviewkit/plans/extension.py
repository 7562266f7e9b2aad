"""Running user code over the review table: a piped script, a record function and a per-user reduction."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewkit.operators.dedup import distinct_reviews
from reviewkit.scripts import epoch_year
from reviewkit.operators.udfs import map_rows, python_script, reduce_groups, transform_rows
from reviewkit.sources.tables import read_reviews


def user_script_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pipe ``(review_id, epoch_s)`` through the year script on the workers.

    Rows whose time the script cannot read are dropped by the script.
    """
    rows = distinct_reviews(read_reviews(spark, tables_dir), "epoch_s").select(
        "review_id", F.coalesce(F.col("epoch_s").cast("string"), F.lit("")).alias("epoch_s")
    )
    return transform_rows(
        rows, python_script(epoch_year.__file__), "review_id BIGINT, review_year INT"
    )


def row_user_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A user-written record function: the review year and the text without outer white space.

    Records without a time or a text are dropped.
    """
    def dated_texts(records: pd.DataFrame) -> pd.DataFrame:
        known = records.dropna(subset=["epoch_s", "text"])
        seconds = known["epoch_s"].to_numpy("int64").astype("datetime64[s]")
        return pd.DataFrame(
            {
                "review_id": known["review_id"],
                "review_year": seconds.astype("datetime64[Y]").astype(np.int64) + 1970,
                "text": [text.strip() for text in known["text"]],
            }
        )

    records = distinct_reviews(read_reviews(spark, tables_dir), "epoch_s", "text")
    return map_rows(records, dated_texts, "review_id BIGINT, review_year INT, text STRING")


def grouped_user_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A user-written reduction per user: review count, score mean and spread, first and last time.

    The reduction functions are defined inline so they travel to the workers
    with the job.
    """
    def _score_partial(group: dict[str, np.ndarray]) -> tuple:
        scores, seconds = group["score"].astype("float64"), group["epoch_s"]
        scores = scores[~np.isnan(scores)]
        return (
            group["user_id"][0], len(seconds), len(scores), scores.sum(), (scores * scores).sum(),
            np.fmin.reduce(seconds), np.fmax.reduce(seconds),
        )

    def _score_merge(group: dict[str, np.ndarray]) -> tuple:
        n, total, squares = (group[c].sum() for c in ("n_scored", "score_sum", "score_sq_sum"))
        mean = total / n if n else None
        return (
            group["user_id"][0], group["n_reviews"].sum(), mean, max(squares / n - mean * mean, 0.0) ** 0.5 if n else None,
            np.fmin.reduce(group["first_epoch_s"]), np.fmax.reduce(group["last_epoch_s"]),
        )

    reviews = distinct_reviews(
        read_reviews(spark, tables_dir).filter(F.col("user_id").isNotNull()), "user_id", "score", "epoch_s"
    )
    return reduce_groups(
        reviews,
        ["user_id"],
        _score_partial,
        "user_id string, n_reviews long, n_scored long, score_sum double, score_sq_sum double, "
        "first_epoch_s long, last_epoch_s long",
        _score_merge,
        "user_id string, n_reviews long, mean_score double, score_stddev double, "
        "first_epoch_s long, last_epoch_s long",
        salt_buckets=4,
        salt_by="review_id",
        arrays=True,
    )


# Expected-result SQL (DuckDB) over a ``product_reviews`` view.

USER_SCRIPT_TRANSFORM_SQL = """
SELECT review_id, CAST(year(make_timestamp(epoch_s * 1000000)) AS INT) AS review_year
FROM (SELECT DISTINCT review_id, epoch_s FROM product_reviews) WHERE epoch_s IS NOT NULL
"""

ROW_USER_FUNCTION_SQL = r"""
SELECT review_id, CAST(year(make_timestamp(epoch_s * 1000000)) AS INT) AS review_year,
       regexp_replace(text, '^[\t\n\x0b\f\r\x1c-\x1f\x{85}\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS text
FROM (SELECT DISTINCT review_id, epoch_s, text FROM product_reviews) WHERE epoch_s IS NOT NULL AND text IS NOT NULL
"""

GROUPED_USER_FUNCTION_SQL = """
SELECT user_id, count(*) AS n_reviews, avg(score) AS mean_score, stddev_pop(score) AS score_stddev,
       min(epoch_s) AS first_epoch_s, max(epoch_s) AS last_epoch_s
FROM (SELECT DISTINCT * FROM product_reviews) WHERE user_id IS NOT NULL GROUP BY user_id
"""
