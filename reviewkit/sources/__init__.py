"""Readers for the review table, the CSV delivery lines and the change feed."""

from reviewkit.sources.tables import (
    read_changes,
    read_delivery_lines,
    read_reviews,
    read_table,
)
from reviewkit.sources.delivery import (
    assemble_records,
    bad_records,
    good_records,
    parse_deliveries,
    parse_records,
)

__all__ = [
    "assemble_records",
    "bad_records",
    "good_records",
    "parse_deliveries",
    "parse_records",
    "read_changes",
    "read_delivery_lines",
    "read_reviews",
    "read_table",
]
