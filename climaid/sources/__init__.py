"""Readers and writers: input tables, the typed ledger, key lists, the share table
over JDBC, and the published tables."""

from climaid.sources.tables import read_table
from climaid.sources.workspace import work_folder, materialise
from climaid.sources.publish import write_table, publish_wide

__all__ = [
    "read_table",
    "work_folder",
    "materialise",
    "write_table",
    "publish_wide",
]
