"""The report job: eleven stored datasets built from the published tables.

It reads the published tables and the second extract, never the ledger, so a report costs
no further pass over the ledger and always agrees with what was published.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climaid.config import DEFAULT_METHOD, Methodology
from climaid.plans import report as R
from climaid.plans.jobs import table_specs
from climaid.sources.publish import read_published_table, write_table
from climaid.sources.releases import current_folder

LABEL_COLUMNS = ("climate_aid_type", "type", "measure")


def read_published_long(spark: SparkSession, root: str, name: str, method: Methodology = DEFAULT_METHOD) -> DataFrame:
    """A published table as ``(label, year, value)`` under its own column names."""
    spec = table_specs(method)[name]
    wide = read_published_table(spark, root, name)
    years = [c for c in wide.columns if c != spec.label_col]
    if not years:  # a table published without any year
        return wide.select(spec.label_col, F.lit(0).alias("year"), F.lit(0.0).alias(spec.value_col)).limit(0)
    return wide.unpivot(spec.label_col, [F.col(f"`{y}`") for y in years], "year", spec.value_col).withColumn("year", F.col("year").cast("int"))


def publish_report(
    spark: SparkSession, published: str, extract: DataFrame, target: str, method: Methodology = DEFAULT_METHOD
) -> DataFrame:
    """Write the datasets to ``{target}/{name}``, replacing earlier ones, and return all of
    them in long form (see ``long_report``).  The extract is read once."""
    stored: dict[str, DataFrame] = {}
    published = current_folder(spark, published)  # looked up once, so all tables are of one release

    def store(name: str, dataset: DataFrame) -> DataFrame:
        write_table(dataset.coalesce(1), f"{target}/{name}")  # a few rows per year
        stored[name] = spark.read.schema(dataset.schema).parquet(f"{target}/{name}")
        return stored[name]

    def table(name: str) -> DataFrame:
        return read_published_long(spark, published, name, method)

    aid = table("oda_climate")
    channels = store("report_aid_by_channel", R.report_aid_by_channel(aid, method))
    store("report_aid_stacked", R.report_aid_stacked(channels))
    store("report_aid_table", R.report_aid_table(channels))
    total_oda = store("total_oda_by_year", R.total_oda_by_year(extract, method))
    of_oda = store("report_share_of_oda", R.report_share_of_oda(total_oda, aid, method))
    amounts = store("report_objective_amounts", R.report_objective_amounts(table("oda_climate_type_2levs"), method))
    of_climate = store("report_objective_share_of_climate", R.report_objective_share_of_climate(amounts, channels))
    of_earmarked = store(
        "report_objective_share_of_earmarked", R.report_objective_share_of_earmarked(table("oda_climate_type_2levs_pst"), method)
    )
    store("report_finance_by_channel", R.report_finance_by_channel(table("climate_finance"), method))
    store("headline_totals", R.headline_totals(channels, of_oda))
    store("headline_objectives", R.headline_objectives(amounts, of_climate, of_earmarked, method))
    return long_report(stored)


def long_report(datasets: dict[str, DataFrame]) -> DataFrame:
    """One row per dataset row and value column: numbers in ``value``, texts in ``value_text``."""

    def long(name: str, df: DataFrame) -> DataFrame:
        label = next((c for c in LABEL_COLUMNS if c in df.columns), None)
        cells = [
            F.struct(
                F.lit(c).alias("measure"),
                (F.lit(None) if kind == "string" else F.col(c)).cast("double").alias("value"),
                (F.col(c) if kind == "string" else F.lit(None)).cast("string").alias("value_text"),
            )
            for c, kind in df.dtypes
            if c not in (label, "year")
        ]
        return df.select(
            F.lit(name).alias("dataset"),
            (F.col(label) if label else F.lit(None)).cast("string").alias("label"),
            (F.col("year") if "year" in df.columns else F.lit(None)).cast("int").alias("year"),
            F.inline(F.array(*cells)),
        )

    return reduce(DataFrame.unionByName, [long(name, df) for name, df in datasets.items()])
