"""Per-group ranking and top-k.

``top_k_per_group`` numbers each group's rows with ``row_number`` and keeps
the first k.  Spark plans this as a ``WindowGroupLimit`` that already cuts
every group to k rows on the map side, before the shuffle, so a group with
a huge number of rows (the busiest product, the heaviest reviewer) sends at
most k rows per input partition across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewkit.workspace import stored


def rank_within(keys: Sequence[str], order_by: Sequence[Column]) -> Column:
    """Row number (INT) of a row within its group under ``order_by``."""
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)).cast("int")


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str = "rnk",
) -> DataFrame:
    """The first ``k`` rows of every group of ``keys`` under ``order_by``, numbered from 1."""
    return df.withColumn(rank_col, rank_within(keys, order_by)).filter(F.col(rank_col) <= k)


def rank_whole_groups(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], rank_col: str = "rnk") -> DataFrame:
    """Number all rows of every group from 1 under ``order_by``, groups of any size.

    The table is sorted over all tasks and stored with each row's place.  A
    row's rank is its distance from the group's first row in the same task
    plus the group's rows in earlier tasks.  ``keys`` must not be NULL.
    """
    placed = stored(df.orderBy(*keys, *order_by).withColumn("_at", F.monotonically_increasing_id()), "ranking")
    # The upper bits of a generated id are the number of its task.
    placed = placed.withColumn("_task", F.shiftright("_at", 33))
    earlier = Window.partitionBy(*keys).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    runs = (
        placed.groupBy(*keys, "_task")
        .agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
        .withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    )
    rank = (F.col("_before") + F.col("_at") - F.col("_first") + 1).cast("int")
    return placed.join(runs, [*keys, "_task"]).select(*df.columns, rank.alias(rank_col))


def nest_ranked(
    ranked: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    rank_col: str = "rnk",
    as_col: str = "top",
) -> DataFrame:
    """One row per group with its ranked rows as an ordered array of structs.

    Apply after ``top_k_per_group`` so each collected list is bounded by k.
    """
    collected = F.sort_array(F.collect_list(F.struct(F.col(rank_col).alias("_r"), *fields)))
    return ranked.groupBy(*keys).agg(
        F.transform(collected, lambda s: F.struct(*[s[f].alias(f) for f in fields])).alias(as_col)
    )
