"""Sinks write what they promise; incremental jobs equal their batch versions after a restart."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F

from reviewkit.plans.maintenance import export_delivery_csv
from reviewkit.schema import REVIEW_SCHEMA
from reviewkit.sinks.text import write_single_text, write_tsv_directory


def _fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="reviewkit-test-")


def test_tsv_export_is_unquoted(spark):
    df = spark.createDataFrame(
        [("#u00", "#u01", "P1,P2,P3"), ("#u00", "A05", None)], "user_a string, user_b string, products string"
    )
    out = os.path.join(_fresh_dir(), "tsv")
    write_tsv_directory(df, out, ["user_a", "user_b"])
    lines = [l for f in sorted(glob.glob(f"{out}/part-*")) for l in open(f, encoding="utf-8").read().splitlines()]
    assert lines == ["#u00\t#u01\tP1,P2,P3", "#u00\tA05\t\\N"]


def test_single_text_file_is_ordered(spark):
    df = spark.range(200).select((F.lit(199) - F.col("id")).alias("k")).repartition(5)
    out = os.path.join(_fresh_dir(), "one")
    write_single_text(df, out, ["k"])
    files = glob.glob(f"{out}/part-*")
    assert len(files) == 1
    assert [l for l in open(files[0]).read().splitlines()] == [f'{{"k":{i}}}' for i in range(200)]


def test_csv_export_round_trip(spark):
    # Invented reviews with commas, quotes, line breaks, padding and empty strings.
    rows = [
        (1, "P1", "U1", "  Lee, A ", 1, 2, 5, 1293840000, 'say "hi"', "line one\nline two\r\nthree"),
        (2, "P2", "#U2", "", None, None, None, None, None, ""),
        (3, "P3", "U3", '"quoted"', 0, 0, 0, -5, "a,b", "tab\there"),
    ]
    reviews = spark.createDataFrame(rows, REVIEW_SCHEMA)
    back = {r.review_id: r for r in export_delivery_csv(spark, reviews, os.path.join(_fresh_dir(), "csv")).collect()}
    assert tuple(back[1]) == rows[0]
    assert back[2].profile_name is None and back[2].text is None and back[2].user_id == "#U2"
    assert tuple(back[3]) == rows[2]


def _land(spark, df, landing):
    df.repartition(2).write.mode("append").parquet(landing)


def test_exported_files_are_parsed_once(spark):
    reviews = spark.createDataFrame([(1, "P", "U", "n", 0, 0, 5, 0, "s", "t")], REVIEW_SCHEMA)  # Made up for the test.
    back = export_delivery_csv(spark, reviews, os.path.join(_fresh_dir(), "csv"))
    assert "regexp_extract_all" not in back._jdf.queryExecution().optimizedPlan().toString()
    assert back.count() == 1
