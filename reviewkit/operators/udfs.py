"""Hooks for user code: piping rows through a script, per-row pandas
functions and user-written per-key reductions.

* ``transform_rows`` pipes rows through an external program on the workers
  (SQL ``TRANSFORM ... USING``): tab-separated lines in, tab-separated lines
  out; the program may change, add or drop rows.
* ``map_rows`` passes records through a user function, batch by batch.
* ``reduce_groups`` runs a user reduction per key in two phases: a partial
  reduction of each batch of a key's rows and a merge of the partial results.
  The rows of a busy key are spread over ``salt_buckets`` tasks, and a task
  holds one batch at a time, so no group is ever gathered whole.
"""

from __future__ import annotations

import os
import shlex
import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def transform_rows(df: DataFrame, command: Sequence[str], output_schema: str) -> DataFrame:
    """Pipe the columns of ``df`` through ``command`` and parse its output as ``output_schema``.

    Fields are tab-separated, so the piped columns must not hold tabs or line
    breaks.
    """
    view = f"_transform_input_{abs(hash((tuple(command), output_schema))) % 10**8}"
    df.createOrReplaceTempView(view)
    cols = ", ".join(f"`{c}`" for c in df.columns)
    script = " ".join(shlex.quote(part) for part in command).replace("\\", "\\\\").replace("'", "\\'")
    tabs = "ROW FORMAT DELIMITED FIELDS TERMINATED BY '\\t' LINES TERMINATED BY '\\n'"
    return df.sparkSession.sql(
        f"SELECT TRANSFORM ({cols}) {tabs} USING '{script}' AS ({output_schema}) {tabs} FROM {view}"
    )


def python_script(path: str) -> list[str]:
    """Command that runs the standalone Python script ``path`` with the workers' Python.

    The script must be readable at the same path on every worker, as it is
    when this package is installed on all nodes.
    """
    return [os.environ.get("PYSPARK_PYTHON", sys.executable), os.path.abspath(path)]


def map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], output_schema: str) -> DataFrame:
    """Pass the records of ``df`` through ``fn``, which may change, add or drop them.

    ``fn`` gets a batch of records as a pandas frame and returns a frame with
    the columns of ``output_schema``.
    """
    return df.mapInPandas(lambda batches: map(fn, batches), output_schema)


def reduce_groups(
    df: DataFrame,
    keys: Sequence[str],
    partial: Callable,
    partial_schema: str,
    merge: Callable,
    output_schema: str,
    salt_buckets: int = 16,
    salt_by: str | None = None,
    arrays: bool = False,
) -> DataFrame:
    """Reduce each key's rows with user functions, in two phases.

    ``partial`` turns some of a key's rows into partial-state rows (its
    output must include the key columns); ``merge`` turns all partial rows of
    a key into the result rows.  Both get a pandas frame and return one.  With
    ``arrays`` they get a dictionary of NumPy arrays instead and return one row
    as a tuple, which is many times faster where most groups are small.
    Rows are spread over ``salt_buckets`` slices by a hash of ``salt_by`` (or of
    all columns), and ``partial`` sees at most one Arrow batch of a slice
    (``spark.sql.execution.arrow.maxRecordsPerBatch``).
    """
    def reduce_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield reduced(batch, _starts(batch, keys), partial, partial_names)

    def merge_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = None  # The last key's rows, which may go on in the next batch.
        for batch in batches:
            if len(batch):
                rows = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
                *starts, last = _starts(rows, keys)
                waiting = rows.iloc[last:]
                if starts:
                    yield reduced(rows.iloc[:last], starts, merge, output_names)
        if waiting is not None:
            yield reduced(waiting, [0], merge, output_names)

    def reduced(rows: pd.DataFrame, starts: list[int], function: Callable, names: list[str]) -> pd.DataFrame:
        spans = zip(starts, [*starts[1:], len(rows)])
        if not arrays:
            return pd.concat([function(rows.iloc[start:end]) for start, end in spans], ignore_index=True)
        columns = {name: rows[name].to_numpy() for name in rows}
        groups = ({name: column[start:end] for name, column in columns.items()} for start, end in spans)
        return pd.DataFrame.from_records(list(map(function, groups)), columns=names)

    partial_names, output_names = (StructType.fromDDL(schema).names for schema in (partial_schema, output_schema))
    salt_src = F.col(salt_by) if salt_by else F.struct(*df.columns)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_src), F.lit(salt_buckets)))
    sliced = salted.repartition(*keys, "_salt").sortWithinPartitions(*keys).drop("_salt")
    partials = sliced.mapInPandas(reduce_batches, partial_schema)
    return partials.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(merge_batches, output_schema)


def _starts(rows: pd.DataFrame, keys: Sequence[str]) -> list[int]:
    """Where each group begins in rows that are sorted by ``keys``."""
    numbers = rows.groupby(list(keys), sort=False, dropna=False).ngroup().to_numpy()
    return [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist()]
