"""Fit the effects of two crossed groupings, such as reviewers and products, to one value per record.

The fit minimises the squared differences plus a penalty on the squared effects.
For given effects of one side those of the other follow directly, which leaves a
system with one unknown per column.  Conjugate gradients solve it: a step takes
two joins and two sums over the table of cells, combined before each shuffle, and
the Spark driver only sees two sums.  Every step is stored, so plans stay short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewkit.workspace import stored

#: The remaining error ends below this share of the first one.
TOLERANCE = 1e-10


def crossed_effects(records: DataFrame, row: str, column: str, value: str, penalty: float) -> DataFrame:
    """``(column, effect)``: the effects ``b`` that minimise the penalised squares with the best ``a``.

    Minimises the sum over records of ``(value - a[row] - b[column]) ** 2`` plus
    ``penalty`` times the sums of all ``a ** 2`` and all ``b ** 2``.  Records
    with NULL in any of the three columns are not allowed.
    """
    counted = records.groupBy(F.col(row).alias("row"), F.col(column).alias("column"))
    cells = stored(counted.agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("total")), "least_squares")
    sizes = [(F.sum("n") + penalty).alias("size"), F.sum("total").alias("total")]
    rows = stored(cells.groupBy("row").agg(*sizes), "least_squares")

    def back(by_row: DataFrame, moved: Column) -> DataFrame:
        """Sum a value of the rows over the cells of each column."""
        return cells.join(by_row.select("row", moved.alias("moved")), "row").groupBy("column").agg(
            F.sum(F.col("n") * F.col("moved")).alias("moved")
        )

    explained = back(rows, F.col("total") / F.col("size"))
    left = F.col("total") - F.col("moved")
    state = cells.groupBy("column").agg(*sizes).join(explained, "column")
    state = stored(
        state.select("column", "size", F.lit(0.0).alias("effect"), left.alias("left"), (left / F.col("size")).alias("step")),
        "least_squares",
    )
    remaining = lambda state: state.agg(F.sum(F.col("left") ** 2 / F.col("size"))).first()[0] or 0.0
    error = remaining(state)
    goal = error * TOLERANCE**2
    while error > goal:
        by_row = cells.join(state.select("column", "step"), "column").groupBy("row").agg(F.sum(F.col("n") * F.col("step")).alias("sum"))
        moved = back(by_row.join(rows, "row"), F.col("sum") / F.col("size"))
        image = F.col("size") * F.col("step") - F.col("moved")
        state = stored(state.join(moved, "column").withColumn("image", image).drop("moved"), "least_squares")
        length = error / state.agg(F.sum(F.col("step") * F.col("image"))).first()[0]
        left = F.col("left") - length * F.col("image")
        state = state.withColumn("effect", F.col("effect") + length * F.col("step")).withColumn("left", left).drop("image")
        before, error = error, remaining(state)
        state = state.withColumn("step", F.col("left") / F.col("size") + error / before * F.col("step"))
    return state.select(F.col("column").alias(column), "effect")
