"""Declared schemas, readers and writers."""

from factorpanel.sources.readers import (
    SchemaMismatchError,
    load,
    load_fundamentals,
    read_csv,
    read_table,
    table_path,
)
from factorpanel.sources.writers import write_csv, write_table

__all__ = [
    "SchemaMismatchError", "load", "load_fundamentals", "read_csv", "read_table",
    "table_path", "write_csv", "write_table",
]
