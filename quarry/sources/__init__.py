"""Sources and sinks: declared table schemas, readers and writers."""

from quarry.sources.readers import (
    read_any,
    read_csv,
    read_json,
    read_lines,
    read_lookup,
    read_matrix,
    read_table,
    spread,
    table_path,
)
from quarry.sources.text_files import read_numbered_lines

__all__ = [
    "read_any",
    "read_csv",
    "read_json",
    "read_lines",
    "read_lookup",
    "read_matrix",
    "read_numbered_lines",
    "read_table",
    "spread",
    "table_path",
]
