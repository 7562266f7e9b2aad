"""The lasting review table: both feeds in any order and again, tables kept and refused. Rows are made up for the tests."""

from itertools import permutations

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from reviewkit.plans import review_table
from reviewkit.schema import CHANGE_SCHEMA, REVIEW_SCHEMA
from reviewkit.sinks.tables import create_table, drop_table
from reviewkit.sources.delivery import good_records, parse_deliveries
from reviewkit.sources.tables import read_delivery_lines
from tests.oracle import normalized

CHANGES = """change_id long, review_id long, changed_at string, op string, helpful_num int, helpful_den int,
             score int, summary string, text string"""


def changes(spark, *rows):
    feed = spark.createDataFrame([(*r, *[None] * (9 - len(r))) for r in rows], CHANGES)
    return feed.withColumn("changed_at", F.to_timestamp_ntz("changed_at"))


def reviews(spark, *ids, text="first"):
    return spark.createDataFrame([(i, "p", "u", "n", 0, 0, 1, 0, "s", text) for i in ids], REVIEW_SCHEMA)


def delivered(spark, i, day, text):
    origin = [F.lit("f.csv").alias("file_name"), F.lit(2).cast("long").alias("line_no"), F.to_timestamp_ntz(F.lit(day)).alias("delivered_at")]
    return reviews(spark, i, text=text).select("*", *origin)


def table(spark, tmp_path, name):
    drop_table(spark, name)
    review_table.open_review_table(spark, name, str(tmp_path / name))
    return name


def rows(spark, name):
    return sorted(map(tuple, review_table.current_reviews(spark, name).collect()))


def test_tasks_rewrite_small_parts_of_the_table(spark, tmp_path):
    name = table(spark, tmp_path, "many_reviews")
    many = reviews(spark, 1).drop("review_id").crossJoin(spark.range(200_000).withColumnRenamed("id", "review_id"))
    review_table.merge_reviews(spark, name, many)
    sizes = [r["count"] for r in spark.table(name).groupBy("bucket").count().collect()]
    assert sum(sizes) == 200_000 and max(sizes) < 60_000


def test_feeds_in_any_order_and_again(spark, tmp_path):
    feeds = [
        (review_table.merge_reviews, reviews(spark, 1, 2, 3, 4)),
        (review_table.merge_changes, changes(spark, (1, 1, "2012-01-01", "edit", None, None, 2), (2, 2, "2012-01-05", " DELETE "),
                                             (3, 3, "2012-01-01", "delete"), (4, 9, "2012-01-01", "edit", None, None, 4))),
        (review_table.merge_changes, changes(spark, (5, 1, "2012-02-01", "edit", None, None, 5), (6, 5, "2012-02-01", "Helpful", 3, 4))),
        (review_table.merge_deliveries, delivered(spark, 3, "2012-01-02", "second").unionByName(delivered(spark, 5, "2012-01-02", "new"))),
    ]
    results = []
    for n, order in enumerate(permutations(feeds)):
        if n % 5:
            continue
        name = table(spark, tmp_path, f"feeds_{n}")
        for merge, feed in [*order, order[0], order[2]]:
            merge(spark, name, feed)
        results.append(rows(spark, name))
        assert [r.review_id for r in review_table.waiting_changes(spark, name).collect()] == [9]
    assert all(result == results[0] for result in results)
    found = {r[0]: r for r in results[0]}
    assert found.keys() == {1, 3, 4, 5}
    assert found[1][6] == 5 and found[3][9] == "second" and found[3][11] is None and found[5][4:6] == (3, 4)


def test_later_runs_keep_the_table_and_refuse_another(spark, tmp_path):
    name = table(spark, tmp_path, "kept_reviews")
    review_table.merge_reviews(spark, name, reviews(spark, 1))
    review_table.open_review_table(spark, name, str(tmp_path / name))
    drop_table(spark, name)  # As in a new session, only the files are left.
    review_table.open_review_table(spark, name, str(tmp_path / name))
    review_table.merge_reviews(spark, name, reviews(spark, 2))
    assert [r[0] for r in rows(spark, name)] == [1, 2]
    with pytest.raises(ValueError, match="score"):
        create_table(spark, name, CHANGE_SCHEMA, str(tmp_path / name))
    with pytest.raises(ValueError, match="review_id"):
        create_table(spark, "another", StructType().add("x", IntegerType()), str(tmp_path / name))


def test_deleted_reviews_stay_deleted_when_replayed(spark, tmp_path):
    name = table(spark, tmp_path, "emptied_reviews")
    review_table.merge_reviews(spark, name, reviews(spark, 1))
    for _ in range(2):
        review_table.merge_changes(spark, name, changes(spark, (1, 1, "2012-01-01", "delete")))
        review_table.merge_reviews(spark, name, reviews(spark, 1))
        assert rows(spark, name) == []


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_both_feeds_match_expected_sql(spark, request, folder, tmp_path):
    tables_dir = request.getfixturevalue(folder)
    found = review_table.review_table_maintenance(spark, tables_dir)
    good_records(parse_deliveries(read_delivery_lines(spark, tables_dir))).write.parquet(str(tmp_path / "delivered"))
    con = duckdb.connect()
    for name in ("product_reviews", "review_changes"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    con.execute(f"CREATE VIEW delivered AS SELECT * FROM '{tmp_path}/delivered/*.parquet'")
    assert normalized(found.collect()) == normalized(con.execute(review_table.REVIEW_TABLE_MAINTENANCE_SQL).fetchall())


def test_each_task_rewrites_one_part_of_the_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("reviewkit.sinks.tables.ROWS_PER_BUCKET", 10)
    name = table(spark, tmp_path, "many_parts")
    for ids in (range(300), range(100, 400)):
        review_table.merge_reviews(spark, name, reviews(spark, *ids))
        files = [file.name.split("-")[1] for file in (tmp_path / name).rglob("part-*.parquet")]
        assert len(files) == len(set(files)) == 30
    assert len(rows(spark, name)) == 400


def test_more_tasks_rewrite_a_table_that_has_grown(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("reviewkit.sinks.tables.ROWS_PER_BUCKET", 10)
    name = table(spark, tmp_path, "grown_parts")
    for ids in (range(20), range(10, 400), range(400)):
        review_table.merge_reviews(spark, name, reviews(spark, *ids))
        sizes = [r["count"] for r in spark.table(name).groupBy(F.input_file_name()).count().collect()]
        assert sum(sizes) == len({r[0] for r in rows(spark, name)}) == max(ids) + 1 and max(sizes) < 40
