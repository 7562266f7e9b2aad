"""Turning the physical lines of delivered CSV files into review records.

A delivery file is stored as one row per physical line ``(file_name,
line_no, line, delivered_at)``.  The rules applied here:

* A file is its lines in ``line_no`` order joined by line feeds.  A leading
  byte-order mark is dropped.  When the first line ends with a carriage
  return, one carriage return is dropped from the end of every line.
* Fields are comma-separated; a field in double quotes may hold commas, line
  breaks and doubled quotes.  A record therefore continues on the next line
  while an odd number of quote characters has been seen.  Because every quote
  toggles the quoted state, the state at the start of a line is the parity of
  all quotes in the earlier lines of its file.  A file is cut into blocks of
  lines: quotes are summed within blocks, the sums of the blocks are carried
  along the file, and both together give the state at each line.  One file of
  any size is so spread over many tasks.
* A first line equal to the header is skipped, and so are empty records.
* A record is good when it has exactly ten fields and the numeric fields
  (1, 5, 6, 7 and 8, counting from one) are empty or a strict integer that fits
  the column.  Empty fields become NULL; strings are kept unchanged.

Everything runs as built-in expressions, so whole-stage code generation
covers the parsing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewkit.functions.parse import INTEGER_PATTERN
from reviewkit.schema import CSV_HEADER, NUMERIC_FIELDS, REVIEW_SCHEMA

# Unicode byte-order mark, as it appears at the start of some files.
BOM = "\ufeff"

# Lines of a file that one task takes at a time.
BLOCK_LINES = 1 << 16

# One field after a separating comma: either a quoted field with doubled
# quotes inside, or a run of characters without comma or quote.  The quoted
# form is written as an unrolled loop with possessive quantifiers, so the
# regex engine iterates over long texts instead of recursing per character.
_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'


def _block_states(marked: DataFrame) -> DataFrame:
    """What each block of lines takes over from the earlier blocks of its file.

    ``_open`` tells whether it starts inside quotes, ``_carried`` is the first
    line of the record that reaches into it, ``_first_no`` and ``_crlf``
    describe the first line of the file.  They are few, so they are copied to
    the lines and never the other way round.
    """
    blocks = marked.groupBy("file_name", "_block").agg(
        F.sum("_quotes").alias("_quotes"),
        F.max(F.when(~F.col("_odd"), F.col("line_no"))).alias("_even_start"),
        F.max(F.when(F.col("_odd"), F.col("line_no"))).alias("_odd_start"),
        F.min(F.struct("line_no", "_cr")).alias("_first"),
    )
    ordered = Window.partitionBy("file_name").orderBy("_block")
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    first = F.first("_first").over(ordered)
    return (
        blocks.withColumn("_open", F.coalesce(F.sum("_quotes").over(earlier), F.lit(0)) % 2 == 1)
        .withColumn("_start", F.when(F.col("_open"), F.col("_odd_start")).otherwise(F.col("_even_start")))
        .select(
            "file_name", "_block", "_open", F.max("_start").over(earlier).alias("_carried"),
            first["line_no"].alias("_first_no"), first["_cr"].alias("_crlf"),
        )
    )


def assemble_records(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Group physical lines into CSV records.

    Returns one row per record: ``file_name``, ``line_no`` (of the record's
    first line), ``delivered_at``, ``raw`` (its lines joined by line feeds,
    after the byte-order-mark and carriage-return rules), ``n_lines`` and
    ``is_header``.  Empty records are kept here; ``parse_records`` drops them.
    A quote that is never closed makes one record of the rest of its file.
    """
    inside = Window.partitionBy("file_name", "_block").orderBy("line_no")
    before = inside.rowsBetween(Window.unboundedPreceding, -1)
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = lines.select(
        "file_name", "line_no", "line", "delivered_at",
        F.floor(F.col("line_no") / block_lines).alias("_block"),
        (F.length("line") - F.length(F.replace("line", F.lit('"')))).alias("_quotes"),
        F.col("line").endswith("\r").alias("_cr"),
    ).withColumn("_odd", F.coalesce(F.sum("_quotes").over(before), F.lit(0)) % 2 == 1)
    is_first = F.col("line_no") == F.col("_first_no")
    starts = F.when(F.col("_odd") == F.col("_open"), F.col("line_no"))
    text = F.when(is_first & F.col("line").startswith(BOM), F.expr("substring(line, 2)")).otherwise(F.col("line"))
    marked = (
        marked.join(F.broadcast(_block_states(marked)), ["file_name", "_block"])
        .withColumn("_record", F.coalesce(F.max(starts).over(upto), F.col("_carried")))
        .withColumn("is_first_line", is_first)
        .withColumn("_text", F.when(F.col("_crlf"), F.regexp_replace(text, r"\r\z", "")).otherwise(text))
    )
    records = marked.groupBy("file_name", "_record").agg(
        F.first("delivered_at").alias("delivered_at"),
        F.sort_array(F.collect_list(F.struct("line_no", "_text"))).alias("_parts"),
        F.max(F.col("is_first_line").cast("int")).alias("_has_first"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    raw = F.array_join(F.transform("_parts", lambda p: p["_text"]), "\n")
    return records.select(
        "file_name",
        F.col("_record").alias("line_no"),
        "delivered_at",
        raw.alias("raw"),
        "n_lines",
        ((F.col("_has_first") == 1) & (raw == F.lit(CSV_HEADER))).alias("is_header"),
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Split records into fields, type them and mark bad ones.

    Adds ``fields`` (unquoted field texts), ``reason`` (NULL for a good record,
    ``'fields'`` when it does not have exactly ten fields, ``'number'`` when a
    numeric field is not a strict integer in range) and the ten typed review
    columns (NULL for bad records).  Header and empty records are removed.
    """
    body = records.filter(~F.col("is_header") & (F.col("raw") != ""))
    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), F.col("raw")), F.lit(_FIELD_PATTERN), 1)
    unquoted = F.transform(
        "_raw_fields",
        lambda f: F.when(
            f.startswith('"'),
            F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )
    # The fields must account for every character of the record; otherwise
    # the quoting is broken and the field count cannot be trusted.
    consumed = F.aggregate("_raw_fields", F.lit(0), lambda acc, f: acc + F.length(f) + 1) - 1
    parsed = (
        body.withColumn("_raw_fields", raw_fields)
        .withColumn("fields", unquoted)
        .withColumn("_n", F.when(consumed == F.length("raw"), F.size("_raw_fields")).otherwise(-1))
    )
    bad_number = F.lit(False)
    for pos, dtype in NUMERIC_FIELDS.items():
        value = F.get(F.col("fields"), pos)
        type_name = "bigint" if dtype.typeName() == "long" else "int"
        ok = (value == "") | (value.rlike(INTEGER_PATTERN) & value.try_cast(type_name).isNotNull())
        bad_number = bad_number | ~ok
    parsed = parsed.withColumn(
        "reason",
        F.when(F.col("_n") != 10, F.lit("fields")).when(bad_number, F.lit("number")),
    )
    typed = []
    for pos, field in enumerate(REVIEW_SCHEMA.fields):
        value = F.get(F.col("fields"), pos)
        value = F.when(F.col("reason").isNull() & (value != ""), value)
        if pos in NUMERIC_FIELDS:
            value = value.cast(field.dataType)
        typed.append(value.alias(field.name))
    return parsed.select(
        "file_name", "line_no", "delivered_at", "raw", "n_lines", "reason", *typed
    )


def parse_deliveries(lines: DataFrame) -> DataFrame:
    """Records of the delivery lines, parsed; see ``parse_records``."""
    return parse_records(assemble_records(lines))


def good_records(parsed: DataFrame) -> DataFrame:
    """Typed review records with their origin (file, first line, delivery time)."""
    cols = [f.name for f in REVIEW_SCHEMA.fields]
    return parsed.filter(F.col("reason").isNull()).select(
        *cols, "file_name", "line_no", "delivered_at"
    )


def bad_records(parsed: DataFrame) -> DataFrame:
    """Rejected records: where they are, their raw text and why."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "raw", "reason"
    )
