"""Text sinks.

* ``write_single_text``: one JSON object per line in a single file, rows in a
  given order.  All tasks sort and format; one puts the finished lines together.
* ``write_key_value``: ``key<TAB>json(value)`` lines.
* ``write_tsv_directory``: unquoted tab-separated lines, NULL written as ``\\N``.
* ``write_delivery_csv``: CSV in the delivery format, header in every file.

All of them overwrite the target folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewkit.schema import CSV_HEADER, REVIEW_COLUMNS

NULL_MARK = "\\N"
#: Signs of a key that would end it or its line, and what is written instead; the backslash comes first.
ESCAPES = (("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r"))


def write_single_text(df: DataFrame, path: str, order_by: Sequence[str | Column]) -> None:
    """Write ``df`` as JSON lines into one file at ``path``, ordered by ``order_by``.

    Lines are numbered in their final order where they are sorted, so the task
    that writes the file only places them by number, spilling to disk if needed.
    """
    lines = df.orderBy(*order_by).select(
        F.to_json(F.struct(*df.columns)).alias("value"), F.monotonically_increasing_id().alias("place")
    )
    lines.repartition(1).sortWithinPartitions("place").select("value").write.mode("overwrite").text(path)


def write_key_value(df: DataFrame, path: str, key: str, value: str) -> None:
    """Write ``key``, a tab and the JSON form of ``value`` per line.

    Backslashes, tabs and line breaks in a key are written as escapes.
    """
    escaped = F.col(key).cast("string")
    for sign, escape in ESCAPES:
        escaped = F.replace(escaped, F.lit(sign), F.lit(escape))
    (
        df.select(F.concat_ws("\t", escaped, F.to_json(F.col(value))).alias("value"))
        .write.mode("overwrite")
        .text(path)
    )


def read_key_value(spark: SparkSession, path: str, key: str, value: str) -> DataFrame:
    """The lines of ``write_key_value``: the key as it was, and the value's JSON form."""
    parts = F.split("value", "\t", 2)
    # Cut at the escapes, so that the backslash of one is never taken for the start of another.
    signs = F.regexp_extract_all(F.get(parts, 0), F.lit(r"(?s)\\.|[^\\]+"), 0)
    meant = F.create_map(*[F.lit(text) for sign, escape in ESCAPES for text in (escape, sign)])
    plain = F.array_join(F.transform(signs, lambda s: F.coalesce(F.try_element_at(meant, s), s)), "")
    return spark.read.text(path).select(plain.alias(key), F.get(parts, 1).alias(value))


def write_tsv_directory(df: DataFrame, path: str, order_by: Sequence[str | Column]) -> None:
    """Overwrite ``path`` with sorted, unquoted tab-separated rows (NULL as ``\\N``)."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit(NULL_MARK)) for c in df.columns]
    (
        df.orderBy(*order_by)
        .select(F.concat_ws("\t", *fields).alias("value"))
        .write.mode("overwrite")
        .text(path)
    )


def write_delivery_csv(reviews: DataFrame, path: str) -> None:
    """Write the ten review columns as CSV files in the delivery format.

    Fields holding a comma, a quote or a line break are quoted with inner
    quotes doubled; spaces are kept; NULL and empty strings are empty fields.
    """
    labels = CSV_HEADER.split(",")
    renamed = reviews.select(*[F.col(c).alias(label) for c, label in zip(REVIEW_COLUMNS, labels)])
    (
        renamed.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("lineSep", "\n")
        .csv(path)
    )
