"""Every version of every review, so that the review table can be read as of any past moment.

The first version is the review as loaded; each later moment at which
something happened to it starts another.  A version holds the values after all
events up to its start, found as the last value set before it.  Only the
values that events set pass through the ordering by time; the loaded record is
joined afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewkit.operators.dedup import distinct_reviews
from reviewkit.schema import REVIEW_COLUMNS
from reviewkit.sinks.tables import write_table
from reviewkit.sources.tables import read_changes, read_reviews
from reviewkit.workspace import job_dir

EDITED = ("score", "summary", "text")


def version_history(reviews: DataFrame, changes: DataFrame) -> DataFrame:
    """The review columns with ``version`` (from 1), ``valid_from`` and ``valid_to``.

    Events of one time make one version, the highest ``change_id`` winning.
    The first deletion ends a review's history; events of unknown reviews are ignored.
    """
    op = F.lower(F.trim("op"))
    helpful = F.when(op == "helpful", F.struct("helpful_num", "helpful_den"))
    edits = {c: F.when(op == "edit", F.col(c)) for c in EDITED}
    set_values = {"helpful": helpful, **edits}
    latest = [F.max_by(v, F.when(v.isNotNull(), F.col("change_id"))).alias(f"new_{c}") for c, v in set_values.items()]
    moments = (
        changes.dropDuplicates(["change_id"])
        .groupBy("review_id", F.col("changed_at").alias("valid_from"))
        .agg(*latest, F.max(op == "delete").alias("deleted"))
    )
    records = distinct_reviews(reviews)
    loaded = records.select("review_id", F.lit(None).cast("timestamp_ntz").alias("valid_from"), F.lit(False).alias("deleted"))
    ordered = Window.partitionBy("review_id").orderBy(F.col("valid_from").asc_nulls_first())
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    versions = (
        moments.unionByName(loaded, allowMissingColumns=True)
        .withColumn("version", F.row_number().over(ordered))
        .withColumn("valid_to", F.lead("valid_from").over(ordered))
        .withColumn("ended", F.max("deleted").over(upto))
        .withColumns({f"new_{c}": F.last(f"new_{c}", ignorenulls=True).over(upto) for c in set_values})
        .filter(~F.col("ended"))
    )
    current = {c: F.coalesce(f"new_{c}", c) for c in EDITED}
    for c in ("helpful_num", "helpful_den"):
        current[c] = F.when(F.col("new_helpful").isNotNull(), F.col("new_helpful")[c]).otherwise(F.col(c))
    return records.join(versions, "review_id").select(
        *[current.get(c, F.col(c)).alias(c) for c in REVIEW_COLUMNS], "version", "valid_from", "valid_to"
    )


def review_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history of every review under the change feed, stored as a table and read back."""
    out = f"{job_dir(spark, 'version_history', tables_dir)}/versions"
    history = version_history(read_reviews(spark, tables_dir), read_changes(spark, tables_dir))
    write_table(history, out)
    return spark.read.schema(history.schema).parquet(out)


# Expected-result SQL (DuckDB) over views of the tables.

REVIEW_VERSION_HISTORY_SQL = """
WITH base AS (SELECT DISTINCT * FROM product_reviews),
     ev AS (SELECT DISTINCT * REPLACE (lower(trim(op)) AS op) FROM review_changes),
     gone AS (SELECT review_id, min(changed_at) AS deleted_at FROM ev WHERE op = 'delete' GROUP BY review_id),
     starts AS (SELECT review_id, CAST(NULL AS TIMESTAMP) AS valid_from FROM base
                UNION SELECT e.review_id, e.changed_at FROM ev e LEFT JOIN gone g ON e.review_id = g.review_id
                WHERE g.deleted_at IS NULL OR e.changed_at < g.deleted_at),
     state AS (SELECT s.review_id, s.valid_from,
                      arg_max(struct_pack(n := e.helpful_num, d := e.helpful_den), (e.changed_at, e.change_id))
                          FILTER (WHERE e.op = 'helpful') AS h,
                      arg_max(e.score, (e.changed_at, e.change_id)) FILTER (WHERE e.op = 'edit' AND e.score IS NOT NULL) AS score,
                      arg_max(e.summary, (e.changed_at, e.change_id)) FILTER (WHERE e.op = 'edit' AND e.summary IS NOT NULL) AS summary,
                      arg_max(e.text, (e.changed_at, e.change_id)) FILTER (WHERE e.op = 'edit' AND e.text IS NOT NULL) AS text
               FROM starts s LEFT JOIN ev e ON e.review_id = s.review_id AND e.changed_at <= s.valid_from
               GROUP BY s.review_id, s.valid_from)
SELECT b.review_id, b.product_id, b.user_id, b.profile_name,
       CASE WHEN s.h IS NULL THEN b.helpful_num ELSE s.h.n END, CASE WHEN s.h IS NULL THEN b.helpful_den ELSE s.h.d END,
       coalesce(s.score, b.score), b.epoch_s, coalesce(s.summary, b.summary), coalesce(s.text, b.text),
       row_number() OVER w AS version, s.valid_from, coalesce(lead(s.valid_from) OVER w, g.deleted_at) AS valid_to
FROM base b JOIN state s ON b.review_id = s.review_id LEFT JOIN gone g ON b.review_id = g.review_id
WINDOW w AS (PARTITION BY b.review_id ORDER BY s.valid_from NULLS FIRST)
"""
