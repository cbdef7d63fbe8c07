"""Readers with explicit schemas, writers and catalog table management."""

from tessera.sources.files import (
    bracketed_line,
    read_delimited,
    read_json_records,
    read_table,
    read_term_list,
    table_from_rows,
    write_bracketed_text,
    write_predictions,
)

__all__ = [
    "bracketed_line",
    "read_delimited",
    "read_json_records",
    "read_table",
    "read_term_list",
    "table_from_rows",
    "write_bracketed_text",
    "write_predictions",
]
