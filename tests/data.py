"""The data sets that tests read, and the same tables in DuckDB."""

from __future__ import annotations

import os

import duckdb

TABLES = (
    "ledger",
    "oda_oof_extract",
    "imputed_shares",
    "cim_agreements",
    "capitalisation_agreements",
    "convention_excluded_recipients",
)


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR, no default)."""
    return os.environ["TEST_DATA_DIR"]


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
