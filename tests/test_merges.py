"""Files with equal names, odd lines and scripts. All rows are made up for the tests."""

from pyspark.sql import functions as F

from reviewkit.operators.udfs import transform_rows


def test_script_arguments_with_quotes(spark):
    rows = spark.createDataFrame([("a", "b")], "x string, y string")
    assert transform_rows(rows, ["awk", "{print $1}"], "x string").select(F.trim("x")).collect() == [("a",)]
