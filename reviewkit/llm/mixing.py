"""Mix the documents of several sources so that each source supplies a target number of words.

Entropy balancing: among all document rates that meet the targets, take those
closest in relative entropy, counted by words, to the rates the documents came
with.  The solution tilts every rate by one exponential factor per source, and
Newton's method finds the factors on the convex dual problem.  Each iteration
sums, on the executors, what the sources would supply under the current
factors.  Rates are then rounded to whole copies such that the rounding errors
of neighbours cancel.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from reviewkit.llm.rows import row_of
from reviewkit.sources.tables import read_table
from reviewkit.workspace import stored

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (3, 1, 2)
#: Words of the mix as a share of all words.
TOTAL_SHARE = 1.5
#: Copies of a document at most.
MOST_COPIES = 2
#: Rates are rounded among so many documents of a source together.
BLOCK_ROWS = 1000
TOLERANCE = 1e-9


def word_count(text: str | Column) -> Column:
    """Words between ASCII white space; 0 for NULL."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def source_targets(
    sources: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = TOTAL_SHARE, most: float = MOST_COPIES
) -> DataFrame:
    """Add ``target`` to ``(source, source_size, ...)``, one row per source.

    The sources share ``share`` of all words by weight.  No target exceeds
    ``most`` times its source; what is cut off goes to the others by weight.
    Equivalently, every target is its weight times one common level or the
    source's limit, so the level is the largest of those that hold when the
    sources limited first are taken out.
    """
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    place = F.row_number().over(by_name) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    limited_first = W.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    whole = W.partitionBy()
    return (
        sources.withColumns({"weight": weight, "limit": F.col("source_size") * F.lit(float(most))})
        .withColumns(
            {
                "limits_before": F.coalesce(
                    F.sum("limit").over(limited_first.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0)
                ),
                "weights_left": F.sum("weight").over(limited_first.rowsBetween(0, W.unboundedFollowing)),
                "words": F.sum("source_size").over(whole) * F.lit(float(share)),
            }
        )
        .withColumn("level", F.max((F.col("words") - F.col("limits_before")) / F.col("weights_left")).over(whole))
        .withColumn("target", F.least("limit", F.col("level") * F.col("weight")))
        .drop("weight", "limit", "limits_before", "weights_left", "words", "level")
    )


def balancing_factors(strata: DataFrame, targets: DataFrame, most: float = MOST_COPIES) -> DataFrame:
    """Add ``tilt`` to ``targets``: the logarithm of the factor on the rates of each source.

    ``strata`` holds the words of each source by prior rate.  A document's
    rate is its prior times the factor, at most ``most``.  Words supplied grow
    with the factor, so a Newton step follows the slope of their sum, kept to
    one unit at most, until all sources are at their targets.  Where every
    rate is beyond its limit the sum is flat, and the factor returns to the
    edge of the limits.  Factors that supplied too little or too much bound
    the next ones: a step that leaves these bounds halves them instead.
    """
    bounds = {"low": F.lit(float("-inf")), "high": F.lit(float("inf"))}
    state = stored(targets.withColumns({"tilt": F.lit(0.0), **bounds}), "mixing")
    while True:
        rate = F.col("prior") * F.exp("tilt")
        free = rate <= most * (1 + 1e-12)
        supply = (
            strata.join(state, F.col("of_source").eqNullSafe(F.col("source")))
            .groupBy("of_source")
            .agg(
                F.sum(F.col("words") * F.least(rate, F.lit(float(most)))).alias("supplied"),
                F.sum(F.when(free, F.col("words") * rate).otherwise(0.0)).alias("slope"),
                F.max(F.when(F.col("words") > 0, F.log(F.lit(float(most)) / F.col("prior")))).alias("edge"),
            )
        )
        gap = F.col("target") - F.col("supplied")
        newton = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), gap / F.col("slope")))
        step = F.when(F.col("slope") > 0, newton).when(gap < 0, F.col("edge") - F.col("tilt"))
        moving = F.abs(gap) > TOLERANCE * F.greatest(F.col("target"), F.lit(1.0))
        low = F.when(gap > 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(gap < 0, F.col("tilt")).otherwise(F.col("high"))
        aimed = F.col("tilt") + step
        inside = (aimed > low) & (aimed < high)
        tilt = F.when(moving & step.isNotNull(), F.when(inside, aimed).otherwise((low + high) / 2)).otherwise(F.col("tilt"))
        state = stored(
            state.join(supply, F.col("of_source").eqNullSafe(F.col("source")), "left").select(
                *targets.columns,
                tilt.alias("tilt"), low.alias("low"), high.alias("high"),
                (moving & step.isNotNull() & (tilt != F.col("tilt"))).alias("moving"),
            ),
            "mixing",
        )
        if not state.agg(F.max("moving")).first()[0]:
            return state.drop("moving", "low", "high")
        state = state.drop("moving")


def _rounded(rates: np.ndarray, sizes: np.ndarray, most: int) -> np.ndarray:
    """Whole copies near each rate, such that the words of all together come near their sum.

    Long documents go first and each is rounded against the error so far, so
    the short ones at the end leave next to none.
    """
    copies = np.zeros(len(rates), np.int64)
    owed = 0.0
    for i in np.argsort(-sizes, kind="stable"):
        low = int(np.floor(rates[i] + 1e-9))
        owed += (rates[i] - low) * sizes[i]
        up = owed > sizes[i] / 2 and low < most and rates[i] > low
        copies[i] = low + up
        owed -= up * sizes[i]
    return copies


def copies_for_mix(docs: DataFrame, columns: Sequence[str] | None = None, prior: str | None = None) -> DataFrame:
    """``(row, size, source_size, target, copies)`` for every row of ``docs``.

    ``row`` holds the row as it came, or only its ``columns``.  ``prior`` may name a column with the
    rates before balancing; without it all are equal.  NULL sources form a
    source of their own, NULL texts have no words and get no copies unless
    their source's rate is a whole number.  The result does not depend on how
    the rows are stored.
    """
    rows = docs.select(
        row_of(columns or docs.columns),
        F.xxhash64("doc_id").alias("tie"),
        F.col("source").alias("of_source"),
        word_count("text").alias("size"),
        (F.col(prior).cast("double") if prior else F.lit(1.0)).alias("prior"),
    )
    strata = stored(
        rows.groupBy("of_source", "prior").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows")), "mixing"
    )
    sources = strata.groupBy(F.col("of_source").alias("source")).agg(
        F.sum("words").alias("source_size"), F.ceil(F.sum("rows") / BLOCK_ROWS).alias("blocks")
    )
    factors = balancing_factors(strata, source_targets(sources))
    rated = (
        rows.join(factors, F.col("of_source").eqNullSafe(F.col("source")))
        .withColumn("rate", F.least(F.col("prior") * F.exp("tilt"), F.lit(float(MOST_COPIES))))
        .withColumn("block", F.pmod(F.xxhash64("tie", "size"), "blocks"))
        .select("row", "source", "block", "tie", "size", "source_size", "target", "rate")
    )

    def settle(group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending"), ("tie", "ascending")])
        sizes, rates = (group.column(c).to_numpy() for c in ("size", "rate"))
        copies = pa.array(_rounded(rates, sizes, MOST_COPIES))
        return group.select(["row", "size", "source_size", "target"]).append_column("copies", copies)

    kept = ["row", "size", "source_size", "target"]
    fields = StructType([rated.schema[c] for c in kept] + [StructField("copies", LongType())])
    return rated.repartition("source", "block").groupBy("source", "block").applyInArrow(settle, fields)


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, each repeated as often as the mix takes it."""
    mix = copies_for_mix(docs).filter("copies > 0")
    return mix.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def document_mix(spark, tables_dir: str) -> DataFrame:
    """Words of every stored document and the words that the mix takes from it."""
    docs = read_table(spark, tables_dir, "documents")
    return copies_for_mix(docs, ["doc_id"]).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
