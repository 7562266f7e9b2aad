"""One lasting review table, kept current by CSV deliveries and change events over many runs.

For every review the table keeps the last record that was delivered and the
latest event for each field it can change.  Both are maxima, so feeds may be
merged in any order and number of runs, and merging one again changes nothing.
A delivered record replaces the review whole and cancels the events up to its
delivery.  Events that arrive before their review wait in the table for it.

``current_reviews`` reads the reviews as they are now.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewkit.schema import REVIEW_COLUMNS, REVIEW_SCHEMA
from reviewkit.sinks.tables import create_bucketed_table, drop_table, merge_into_buckets, read_buckets
from reviewkit.sources.delivery import good_records, parse_deliveries
from reviewkit.sources.tables import read_changes, read_delivery_lines, read_reviews
from reviewkit.workspace import job_dir, stored

CHANGE_OPS = ("helpful", "edit", "delete")
_ORIGIN = "struct<delivered:boolean,delivered_at:timestamp_ntz,file_name:string,line_no:bigint>"
_EVENT = "struct<changed_at:timestamp_ntz,change_id:bigint>"
_VALUES = ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in REVIEW_SCHEMA if f.name != "review_id")
#: Every column but the id holds a maximum: where a value comes from, then the value.
STATE = {
    "record": f"struct<origin:{_ORIGIN},row:struct<{_VALUES}>>",
    "helpful": f"struct<event:{_EVENT},value:struct<helpful_num:int,helpful_den:int>>",
    "score": f"struct<event:{_EVENT},value:int>",
    "summary": f"struct<event:{_EVENT},value:string>",
    "text": f"struct<event:{_EVENT},value:string>",
    "deleted_at": "timestamp_ntz",
    "last_changed_at": "timestamp_ntz",
}


def open_review_table(spark: SparkSession, name: str, location: str) -> None:
    """Create the review table unless it exists; one with other columns is refused."""
    columns = ", ".join(f"{column} {kind}" for column, kind in STATE.items())
    create_bucketed_table(spark, name, T.StructType.fromDDL(f"review_id bigint, {columns}"), location)


def merge_reviews(spark: SparkSession, name: str, reviews: DataFrame) -> None:
    """Merge loaded review records; those that were delivered as CSV stay before them."""
    nowhere = [F.lit(None).alias(c) for c in ("delivered_at", "file_name", "line_no")]
    _merge(spark, name, reviews, record=_record(F.struct(F.lit(False).alias("delivered"), *nowhere)))


def merge_deliveries(spark: SparkSession, name: str, delivered: DataFrame) -> None:
    """Merge good delivery records: of each review the last one by time, file and line."""
    origin = F.struct(F.lit(True).alias("delivered"), "delivered_at", "file_name", "line_no")
    _merge(spark, name, delivered, record=_record(origin))


def _record(origin: Column) -> Column:
    return F.struct(origin.alias("origin"), F.struct(*REVIEW_COLUMNS[1:]).alias("row"))


def merge_changes(spark: SparkSession, name: str, changes: DataFrame) -> None:
    """Merge change events; an ``op`` counts without its case and outer spaces."""
    op, event = F.lower(F.trim("op")), F.struct("changed_at", "change_id")

    def latest(kind: str, value: Column) -> Column:
        return F.when((op == kind) & value.isNotNull(), F.struct(event.alias("event"), value.alias("value")))

    edits = {c: latest("edit", F.col(c)) for c in ("score", "summary", "text")}
    _merge(
        spark, name, changes.filter(op.isin(*CHANGE_OPS)),
        helpful=latest("helpful", F.struct("helpful_num", "helpful_den")),
        deleted_at=F.when(op == "delete", F.col("changed_at")),
        last_changed_at=F.col("changed_at"),
        **edits,
    )


def _merge(spark: SparkSession, name: str, feed: DataFrame, **states: Column) -> None:
    columns = [states.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in STATE.items()]
    new = _latest(feed.filter(F.col("review_id").isNotNull()).select("review_id", *columns), ["review_id"])
    merge_into_buckets(spark, name, stored(new, "review_table"), "review_id", _latest)


def _latest(states: DataFrame, keys: list[str]) -> DataFrame:
    return states.groupBy(*keys).agg(*[F.max(c).alias(c) for c in STATE])


def current_reviews(spark: SparkSession, name: str) -> DataFrame:
    """The review columns, ``from_delivery`` and ``last_changed_at`` of every review that is not deleted."""
    delivered_at = F.col("record.origin.delivered_at")

    def counts(changed_at: Column) -> Column:
        return changed_at.isNotNull() & (delivered_at.isNull() | (changed_at > delivered_at))

    def value(column: str) -> Column:
        field = F.col(f"record.row.{column}")
        if column in ("helpful_num", "helpful_den"):
            field = F.when(counts(F.col("helpful.event.changed_at")), F.col(f"helpful.value.{column}")).otherwise(field)
        elif column in ("score", "summary", "text"):
            field = F.when(counts(F.col(f"{column}.event.changed_at")), F.col(f"{column}.value")).otherwise(field)
        return field.alias(column)

    present = read_buckets(spark, name).filter(F.col("record").isNotNull() & ~counts(F.col("deleted_at")))
    return present.select(
        "review_id",
        *map(value, REVIEW_COLUMNS[1:]),
        F.col("record.origin.delivered").alias("from_delivery"),
        F.when(counts(F.col("last_changed_at")), F.col("last_changed_at")).alias("last_changed_at"),
    )


def waiting_changes(spark: SparkSession, name: str) -> DataFrame:
    """The latest events of reviews that have not arrived yet."""
    return read_buckets(spark, name).filter("record IS NULL").drop("record")


def table_of_reviews(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A new review table ``name`` that holds the stored reviews."""
    drop_table(spark, name)
    open_review_table(spark, name, f"{job_dir(spark, name, tables_dir)}/reviews")
    merge_reviews(spark, name, read_reviews(spark, tables_dir))
    return name


def stored_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good records of the stored CSV delivery lines."""
    return good_records(parse_deliveries(read_delivery_lines(spark, tables_dir)))


def reviews_upsert_from_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review table after merging the CSV deliveries by review id."""
    name = table_of_reviews(spark, tables_dir, "reviews_with_deliveries")
    merge_deliveries(spark, name, stored_deliveries(spark, tables_dir))
    return current_reviews(spark, name).drop("last_changed_at")


def review_changes_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review table after applying the change feed (helpful counts, edits, deletions)."""
    name = table_of_reviews(spark, tables_dir, "reviews_with_changes")
    merge_changes(spark, name, read_changes(spark, tables_dir))
    return current_reviews(spark, name).drop("from_delivery")


def review_table_maintenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review table after merging both feeds, one after the other."""
    name = table_of_reviews(spark, tables_dir, "maintained_reviews")
    merge_changes(spark, name, read_changes(spark, tables_dir))
    merge_deliveries(spark, name, stored_deliveries(spark, tables_dir))
    return current_reviews(spark, name)


# Expected-result SQL (DuckDB) over views of the tables.

REVIEW_CHANGES_APPLY_SQL = """
WITH base AS (SELECT DISTINCT * FROM product_reviews),
     ev AS (SELECT DISTINCT change_id, review_id, changed_at, lower(trim(op)) AS op,
                   helpful_num, helpful_den, score, summary, text
            FROM review_changes
            WHERE lower(trim(op)) IN ('helpful', 'edit', 'delete')),
     eff AS (SELECT review_id,
                    arg_max(struct_pack(n := helpful_num, d := helpful_den), (changed_at, change_id))
                        FILTER (WHERE op = 'helpful') AS h,
                    arg_max(score, (changed_at, change_id)) FILTER (WHERE op = 'edit' AND score IS NOT NULL) AS e_score,
                    arg_max(summary, (changed_at, change_id)) FILTER (WHERE op = 'edit' AND summary IS NOT NULL) AS e_summary,
                    arg_max(text, (changed_at, change_id)) FILTER (WHERE op = 'edit' AND text IS NOT NULL) AS e_text,
                    bool_or(op = 'delete') AS deleted,
                    max(changed_at) AS last_changed_at
             FROM ev GROUP BY review_id)
SELECT b.review_id, b.product_id, b.user_id, b.profile_name,
       CASE WHEN e.h IS NOT NULL THEN e.h.n ELSE b.helpful_num END AS helpful_num,
       CASE WHEN e.h IS NOT NULL THEN e.h.d ELSE b.helpful_den END AS helpful_den,
       coalesce(e.e_score, b.score) AS score, b.epoch_s, coalesce(e.e_summary, b.summary) AS summary,
       coalesce(e.e_text, b.text) AS text, e.last_changed_at
FROM base b LEFT JOIN eff e ON b.review_id = e.review_id
WHERE e.deleted IS NOT TRUE
"""

#: Takes the last delivered records from a view ``delivered`` of good delivery records.
REVIEW_TABLE_MAINTENANCE_SQL = """
WITH latest AS (SELECT * FROM delivered WHERE review_id IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY delivered_at DESC, file_name DESC, line_no DESC) = 1),
     rows_now AS (SELECT DISTINCT *, NULL::TIMESTAMP AS delivered_at FROM product_reviews
                  WHERE review_id NOT IN (SELECT review_id FROM latest)
                  UNION ALL SELECT * EXCLUDE (file_name, line_no) FROM latest),
     ev AS (SELECT DISTINCT c.change_id, c.review_id, c.changed_at, lower(trim(c.op)) AS op,
                   c.helpful_num, c.helpful_den, c.score, c.summary, c.text
            FROM review_changes c JOIN rows_now r USING (review_id)
            WHERE r.delivered_at IS NULL OR c.changed_at > r.delivered_at),
     eff AS (SELECT review_id,
                    arg_max(struct_pack(n := helpful_num, d := helpful_den), (changed_at, change_id))
                        FILTER (WHERE op = 'helpful') AS h,
                    arg_max(score, (changed_at, change_id)) FILTER (WHERE op = 'edit' AND score IS NOT NULL) AS e_score,
                    arg_max(summary, (changed_at, change_id)) FILTER (WHERE op = 'edit' AND summary IS NOT NULL) AS e_summary,
                    arg_max(text, (changed_at, change_id)) FILTER (WHERE op = 'edit' AND text IS NOT NULL) AS e_text,
                    bool_or(op = 'delete') AS deleted, max(changed_at) AS last_changed_at
             FROM ev GROUP BY review_id)
SELECT r.review_id, r.product_id, r.user_id, r.profile_name,
       CASE WHEN e.h IS NOT NULL THEN e.h.n ELSE r.helpful_num END AS helpful_num,
       CASE WHEN e.h IS NOT NULL THEN e.h.d ELSE r.helpful_den END AS helpful_den,
       coalesce(e.e_score, r.score) AS score, r.epoch_s, coalesce(e.e_summary, r.summary) AS summary,
       coalesce(e.e_text, r.text) AS text, r.delivered_at IS NOT NULL AS from_delivery, e.last_changed_at
FROM rows_now r LEFT JOIN eff e ON r.review_id = e.review_id
WHERE e.deleted IS NOT TRUE
"""
