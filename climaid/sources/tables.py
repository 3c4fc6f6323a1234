"""Input tables stored as Parquet, one folder or file per table: ``{root}/{name}.parquet``.

Known tables are read under their declared schema, so no job runs to infer it and a
delivery with a changed column type fails at the read instead of mid-statistic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climaid.schemas import INPUT_TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``root``.  Parquet keeps column pruning and
    filter pushdown: only the columns and row groups a statistic needs are read."""
    reader = spark.read
    if name in INPUT_TABLES:
        reader = reader.schema(INPUT_TABLES[name])
    return reader.parquet(table_path(root, name))
