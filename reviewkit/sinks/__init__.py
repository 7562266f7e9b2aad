"""Writers: tables, single result files, key-value lines and tab-separated folders."""

from reviewkit.sinks.tables import (
    create_bucketed_table,
    create_table,
    create_table_as,
    drop_table,
    merge_into_buckets,
    path_exists,
    write_table,
)
from reviewkit.sinks.text import write_key_value, write_single_text, write_tsv_directory, write_delivery_csv

__all__ = [
    "create_bucketed_table",
    "create_table",
    "create_table_as",
    "drop_table",
    "merge_into_buckets",
    "path_exists",
    "write_delivery_csv",
    "write_key_value",
    "write_single_text",
    "write_table",
    "write_tsv_directory",
]
