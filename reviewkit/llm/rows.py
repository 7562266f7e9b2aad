"""Whole rows carried as one column, so that no column an operator adds can clash with theirs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> Column:
    """The column of exactly this name, dots and backticks included."""
    return F.col(f"`{name.replace('`', '``')}`")


def row_of(columns: Iterable[str]) -> Column:
    """The named columns as a struct called ``row``."""
    return F.struct(*map(quoted, columns)).alias("row")
