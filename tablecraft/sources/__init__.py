"""Table loading, declared schemas, and sinks."""

from tablecraft.sources.sinks import publish_view, snapshot, write_csv, write_table
from tablecraft.sources.tables import load, load_csv, table_path

__all__ = [
    "load",
    "load_csv",
    "publish_view",
    "snapshot",
    "table_path",
    "write_csv",
    "write_table",
]
