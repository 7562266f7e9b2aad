"""Stored tables: create if absent, replace, merge, drop.

Tables are Parquet folders, optionally registered in the session catalog under
a name.  ``merge_into_buckets`` changes a table partitioned by a hash bucket of
its key in place: the rows of the touched buckets are combined with the new ones
and replace them.  A bucket that has grown is shared out between several tasks.
Spark writes the new files aside and swaps them in at the end, so the old ones
stay readable, and a lost executor recomputable, until the merge is done.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

#: Partition columns of a bucketed table: how many buckets it has, and the row's own.
BUCKETS, BUCKET = "buckets", "bucket"
#: Rows of a new bucket, and rows that one task rewrites.
ROWS_PER_BUCKET = 50_000


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet dataset."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def drop_table(spark: SparkSession, name: str) -> None:
    """Remove a catalog table if it exists (its files stay for external tables)."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def create_table(
    spark: SparkSession, name: str, schema: StructType, location: str, partition_by: Sequence[str] = ()
) -> None:
    """Declare an external Parquet table unless it exists, and keep what it holds.

    A table of this name, or files of an earlier session at ``location``, must
    have the same columns; otherwise a ``ValueError`` says what differs.
    Inserts that overwrite replace only the partitions they have rows for.
    """
    stored = None
    if spark.catalog.tableExists(name):
        stored = spark.table(name).schema
    elif path_exists(spark, location):
        stored = spark.read.parquet(location).schema
    wanted = {f.name: f.dataType.simpleString() for f in schema}
    found = wanted if stored is None else {f.name: f.dataType.simpleString() for f in stored}
    if found != wanted:
        differing = sorted(dict(found.items() ^ wanted.items()))
        raise ValueError(f"table {name} exists with other columns; these differ: {', '.join(differing)}")
    columns = ", ".join(f"`{column}` {kind}" for column, kind in wanted.items())
    partitions = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
        f"OPTIONS (partitionOverwriteMode 'dynamic') {partitions} LOCATION '{location}'"
    )
    if partition_by and stored is not None and spark.conf.get("spark.sql.hive.manageFilesourcePartitions") == "true":
        spark.catalog.recoverPartitions(name)


def create_table_as(df: DataFrame, name: str, location: str, partition_by: Sequence[str] = ()) -> None:
    """Store ``df`` as the table ``name`` at ``location``, replacing previous contents."""
    writer = df.write.mode("overwrite").format("parquet").option("path", location)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite the Parquet folder ``path`` with ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def create_bucketed_table(spark: SparkSession, name: str, schema: StructType, location: str) -> None:
    """Declare a table for ``merge_into_buckets`` unless it exists; ``schema`` is without its partition columns."""
    partitions = [StructField(c, IntegerType()) for c in (BUCKETS, BUCKET)]
    create_table(spark, name, StructType([*schema.fields, *partitions]), location, [BUCKETS, BUCKET])


def read_buckets(spark: SparkSession, name: str) -> DataFrame:
    """The rows of a bucketed table."""
    return spark.table(name).drop(BUCKETS, BUCKET)


def merge_into_buckets(
    spark: SparkSession, name: str, new: DataFrame, key: str, combine: Callable[[DataFrame, list[str]], DataFrame]
) -> None:
    """Merge ``new``, a stored table of the same columns, into the bucketed table ``name``.

    ``combine`` gets old and new rows and the columns to group them by, and
    returns one row per group.  The first rows decide how many buckets the table
    has, about ``ROWS_PER_BUCKET`` rows for each.  As the table grows, more tasks
    rewrite each bucket, so that a task keeps to about as many rows.
    """
    first, n_new = spark.table(name).select(BUCKETS).first(), new.count()
    buckets = first[0] if first else -(-n_new // ROWS_PER_BUCKET) or 1
    place = F.xxhash64(key)
    bucket = F.pmod(place, F.lit(buckets)).cast("int")
    placed = new.withColumn(BUCKETS, F.lit(buckets)).withColumn(BUCKET, bucket)
    touched = [row[0] for row in placed.select(BUCKET).distinct().collect()]
    if not touched:
        return
    table = spark.table(name)
    old = table.filter(F.col(BUCKET).isin(touched))
    shares = -(-max(old.count(), n_new) // (len(touched) * ROWS_PER_BUCKET))
    task = F.pmod(place, F.lit(buckets * shares)).cast("int")
    rows = old.unionByName(placed).withColumn("_task", task).repartitionById(buckets * shares, "_task")
    combine(rows, ["_task", BUCKETS, BUCKET, key]).select(*table.columns).write.insertInto(name, overwrite=True)
