"""Published tables: stored as Parquet, replacing the previous version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from climaid.operators.tables import wide_by_year
from climaid.sources.releases import current_folder


def write_table(df: DataFrame, path: str) -> None:
    """Store ``df`` at ``path``, replacing the previous table there."""
    df.write.mode("overwrite").parquet(path)


def publish_wide(
    long: DataFrame,
    path: str,
    label_col: str,
    value_col: str,
    labels: Sequence[str],
) -> DataFrame:
    """Publish a long ``(label, year, value)`` table wide at ``path``: the label column
    and one column per year, ascending.  The year list is read from the long table,
    which is one row per label and year, so the lookup is bounded by the calendar."""
    years = [r[0] for r in long.select("year").distinct().collect()]
    wide = wide_by_year(long, label_col, value_col, years, labels)
    write_table(wide.coalesce(1), path)  # a row per label: one small file
    return wide


def read_published_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one published (wide) table back, of the current release if ``root`` has releases."""
    return spark.read.parquet(f"{current_folder(spark, root.rstrip('/'))}/{name}")


def write_csv_table(df: DataFrame, path: str) -> None:
    """Store an intermediate as comma-separated text with a header, missing values
    written as ``NA``, replacing the previous version.  Text is written as given, with quotes
    doubled; line breaks in text are only read back with ``multi_line``."""
    df.write.mode("overwrite").options(
        header="true", nullValue="NA", escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false"
    ).csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: StructType, multi_line: bool = False) -> DataFrame:
    """Read a comma-separated intermediate under ``schema`` (header row, ``NA`` is missing).
    A row with another number of fields is an error.  ``multi_line`` allows line breaks in
    text, but then each file is read by one task."""
    return spark.read.schema(schema).options(
        header="true", nullValue="NA", enforceSchema="false", escape='"', mode="FAILFAST", multiLine=str(multi_line).lower()
    ).csv(path)
