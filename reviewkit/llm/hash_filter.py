"""A set of 64-bit hashes in a fixed amount of memory, to keep rows out of a shuffle.

The filter may hold hashes that were never added, so a join still has to
decide; it never misses one that was.  Its size does not depend on the data:
a set too large for it only lets more rows through.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType

#: 2 ** 24 bits are 2 MB.
FILTER_BITS = 24


def digest_hash(column: str) -> Column:
    """The first eight bytes of a binary digest as an integer."""
    half = lambda at: F.conv(F.hex(F.substring(column, at, 4)), 16, 10).cast("bigint")
    return F.shiftleft(half(1), 32).bitwiseOR(half(5))


class HashFilter:
    """The hashes in a column of type bigint."""

    def __init__(self, rows: DataFrame, column: str):
        place = F.col(column).bitwiseAND((1 << FILTER_BITS) - 1)
        bit = F.expr("shiftleft(1L, cast(place & 31 as int))")
        words = (
            rows.select(place.alias("place"))
            .groupBy(F.shiftright("place", 5).alias("word"))
            .agg(F.bit_or(bit).alias("bits"))
            .toArrow()
        )
        self.words = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
        self.words[words.column("word").to_numpy()] = words.column("bits").to_numpy().astype(np.uint32)
        self.empty = words.num_rows == 0

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash may be in the set."""
        place = hashes & ((1 << FILTER_BITS) - 1)
        return (self.words[place >> 5] >> (place & 31).astype(np.uint32)) & 1 == 1

    def may_hold(self, column: Column) -> Column:
        """``holds`` for a column without NULLs."""

        @F.arrow_udf(BooleanType())
        def tested(hashes: pa.Array) -> pa.Array:
            return pa.array(self.holds(hashes.to_numpy(zero_copy_only=False)))

        return tested(column)

    def kept(self, column: str) -> Column:
        """The entries of an array column that may be in the set."""

        @F.arrow_udf(ArrayType(LongType()))
        def filtered(lists: pa.Array) -> pa.Array:
            values = lists.flatten().to_numpy(zero_copy_only=False)
            held = self.holds(values)
            before = np.concatenate(([0], np.cumsum(held)))
            ends = np.concatenate(([0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))))
            return pa.ListArray.from_arrays(pa.array(before[ends], pa.int32()), pa.array(values[held], pa.int64()))

        return filtered(F.col(column))
