"""The jobs that produce the stored and published tables.

A run is these steps, each replacing its output (stored intermediates go to new
folders), so a run stopped at any point and started again - or run twice - leaves
the same tables:

1. load the ledger delivery under the explicit schema and store it typed;
2. store one aggregated pass over the ledger (the summary every table reads);
3. the fund job - yearly fund table from the summary and the fund's two agreement
   lists - and the imputed job - line-level imputed multilateral table from the
   share table and the ledger - run concurrently;
4. publish the eight tables, built from the stored fund and imputed tables and the
   summary.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climaid.config import DEFAULT_METHOD, PUBLISHED_TABLES, Methodology
from climaid.operators.tables import label_rank, sort_bounded, wide_by_year
from climaid.plans.fund import fund_table
from climaid.plans.imputed import imputed_multilateral, imputed_total_from_table
from climaid.plans.lines import climate_lines, summarise_lines
from climaid.plans import tables as T
from climaid.plans.scopes import earmarked_aid_total
from climaid.schemas import FUND_TABLE, IMPUTED_TABLE
from climaid.sources.ledger import ingest_ledger
from climaid.sources.lists import read_cim_list_csv, read_key_list
from climaid.sources.publish import write_table
from climaid.sources.releases import new_folder, switch_to
from climaid.sources.workspace import materialise


@dataclass(frozen=True)
class RunLayout:
    """Where a run keeps its tables, all under one root folder."""

    root: str

    @property
    def ledger(self) -> str:
        return f"{self.root}/ledger"

    @property
    def fund(self) -> str:
        return f"{self.root}/fund_table"

    @property
    def imputed(self) -> str:
        return f"{self.root}/imputed_multilateral"

    @property
    def published(self) -> str:
        return f"{self.root}/published"


def run_fund_job(
    spark: SparkSession,
    ledger: DataFrame,
    cim: DataFrame,
    capitalisation: DataFrame,
    target: str,
    method: Methodology = DEFAULT_METHOD,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Compute the yearly fund table, store it at ``target`` and return the stored rows.

    With a stored ledger ``summary`` the table is computed from it instead of the
    ledger lines (the two give the same table), saving a pass over the ledger.
    """
    lines = summary if summary is not None else climate_lines(ledger, method)
    table = fund_table(lines, cim, capitalisation, method)
    write_table(table.coalesce(1), target)  # one row per year: a single small file
    return sort_bounded(spark.read.schema(FUND_TABLE).parquet(target), "year")


def run_fund_job_from_files(
    spark: SparkSession,
    ledger: DataFrame,
    cim_csv: str,
    capitalisation_path: str,
    target: str,
    capitalisation_format: str = "parquet",
    method: Methodology = DEFAULT_METHOD,
) -> DataFrame:
    """The fund job with its lists read from files: the climate-window list as a
    semicolon file with decimal commas, the capitalisation list as a key list."""
    cim = read_cim_list_csv(spark, cim_csv)
    capitalisation = read_key_list(spark, capitalisation_path, capitalisation_format)
    return run_fund_job(spark, ledger, cim, capitalisation, target, method)


def run_imputed_job(
    spark: SparkSession,
    shares: DataFrame,
    ledger: DataFrame,
    target: str,
    method: Methodology = DEFAULT_METHOD,
) -> DataFrame:
    """Compute the line-level imputed multilateral table, store it at ``target`` and
    return the stored rows."""
    write_table(imputed_multilateral(shares, climate_lines(ledger, method), method), target)
    return spark.read.schema(IMPUTED_TABLE).parquet(target)


def store_summary(ledger: DataFrame, method: Methodology = DEFAULT_METHOD) -> DataFrame:
    """One aggregated pass over the ledger, stored in the shared folder."""
    return materialise(summarise_lines(climate_lines(ledger, method), method), "ledger-summary")


def run_fund_and_imputed_jobs(
    spark: SparkSession,
    ledger: DataFrame,
    summary: DataFrame,
    cim: DataFrame,
    capitalisation: DataFrame,
    shares: DataFrame,
    layout: "RunLayout",
    method: Methodology = DEFAULT_METHOD,
) -> None:
    """The fund job (from the stored summary) and the imputed job (from the ledger
    lines) are independent; they run as concurrent Spark jobs."""
    with ThreadPoolExecutor(max_workers=2) as pool:
        fund = pool.submit(run_fund_job, spark, ledger, cim, capitalisation, layout.fund, method, summary)
        imputed = pool.submit(run_imputed_job, spark, shares, ledger, layout.imputed, method)
        fund.result()
        imputed.result()


@dataclass(frozen=True)
class TableSpec:
    label_col: str
    value_col: str
    labels: tuple[str, ...]


def table_specs(method: Methodology = DEFAULT_METHOD) -> dict[str, TableSpec]:
    """Label column, value column and label order of each published table."""
    types2 = (method.type_adaptation, method.type_mitigation)
    types3 = method.type_order
    return {
        "oda_climate": TableSpec(
            "channel",
            "mnok",
            (method.label_earmarked_aid, method.label_fund_capitalisation, method.label_imputed, method.label_total_aid),
        ),
        "oda_climate_type_2levs": TableSpec("climate_aid_type", "mnok", types2),
        "oda_climate_type_2levs_pst": TableSpec("climate_aid_type", "pst_of_earmarked", types2),
        "oda_climate_type_3levs": TableSpec("climate_aid_type", "mnok", (*types3, method.label_total_earmarked_aid)),
        "oda_climate_type_3levs_pst": TableSpec("climate_aid_type", "pst_of_earmarked", types3),
        "climate_finance": TableSpec(
            "channel",
            "mnok",
            (
                method.label_earmarked_finance,
                method.label_fund_investments,
                method.label_imputed,
                method.label_total_finance,
            ),
        ),
        "climate_finance_type_2levs": TableSpec("climate_aid_type", "mnok", types2),
        "climate_finance_type_3levs": TableSpec("climate_aid_type", "mnok", (*types3, method.label_total_earmarked_finance)),
    }


def build_tables(
    lines: DataFrame, fund: DataFrame, imputed_total: DataFrame, method: Methodology = DEFAULT_METHOD
) -> dict[str, DataFrame]:
    """The eight tables in long form from climate lines (or their summary), the yearly
    fund table and the yearly imputed multilateral total."""
    earmarked = earmarked_aid_total(lines, method)
    two = T.oda_climate_type_2levs(lines, fund, method)
    three = T.oda_climate_type_3levs(lines, fund, method)
    return {
        "oda_climate": T.oda_climate(lines, fund, imputed_total, method),
        "oda_climate_type_2levs": two,
        "oda_climate_type_2levs_pst": T.oda_climate_type_2levs_pst(two, earmarked, method),
        "oda_climate_type_3levs": three,
        "oda_climate_type_3levs_pst": T.oda_climate_type_3levs_pst(three, earmarked, method),
        "climate_finance": T.climate_finance(lines, imputed_total, method),
        "climate_finance_type_2levs": T.climate_finance_type_2levs(lines, method),
        "climate_finance_type_3levs": T.climate_finance_type_3levs(lines, method),
    }


def long_tables(tables: dict[str, DataFrame], method: Methodology = DEFAULT_METHOD) -> DataFrame:
    """Stack the tables as ``(table_name, row_label, year, value)``, in workbook order,
    labels in each table's order, years ascending."""
    specs = table_specs(method)
    stacked = []
    for i, name in enumerate(PUBLISHED_TABLES):
        spec = specs[name]
        stacked.append(
            tables[name].select(
                F.lit(name).alias("table_name"),
                F.col(spec.label_col).alias("row_label"),
                F.col("year").cast("int").alias("year"),
                F.col(spec.value_col).cast("double").alias("value"),
                F.lit(i).alias("_table_rank"),
                label_rank(spec.label_col, spec.labels).alias("_label_rank"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), stacked)


def publish_climate_tables(
    spark: SparkSession,
    ledger: DataFrame,
    fund_path: str,
    imputed_path: str,
    publish_root: str,
    method: Methodology = DEFAULT_METHOD,
    parallel_writes: int = 4,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Build the eight tables from the stored fund and imputed tables and the ledger,
    publish them wide under ``publish_root`` and return them long.  All eight change
    together (see ``climaid.sources.releases``): until they are complete, readers find
    the earlier eight.

    The ledger is read once: one aggregated pass (``summarise_lines``) is stored and
    every table is computed from it.  The long tables are stored once too; the eight
    wide tables are then written from them by concurrent jobs.  Pass the ``summary``
    when it is already stored (see ``store_summary``).
    """
    if summary is None:
        summary = store_summary(ledger, method)
    fund = spark.read.schema(FUND_TABLE).parquet(fund_path)
    imputed = spark.read.schema(IMPUTED_TABLE).parquet(imputed_path)
    tables = build_tables(summary, fund, imputed_total_from_table(imputed, method), method)
    long = materialise(long_tables(tables, method), "published-long")
    folder = new_folder(publish_root)
    write_wide_tables(long, folder, method, parallel_writes)
    switch_to(spark, publish_root, folder)
    return in_published_order(long)


def in_published_order(long: DataFrame) -> DataFrame:
    """The rows of ``long_tables`` in workbook order."""
    return sort_bounded(long, "_table_rank", "_label_rank", "year").drop("_table_rank", "_label_rank")


def write_wide_tables(
    long: DataFrame, folder: str, method: Methodology = DEFAULT_METHOD, parallel_writes: int = 4
) -> None:
    """Write the eight tables at ``{folder}/{name}``, one column per year, by concurrent jobs."""
    specs = table_specs(method)
    years: dict[str, list[int]] = {}
    for row in long.select("table_name", "year").distinct().collect():
        years.setdefault(row["table_name"], []).append(row["year"])

    def publish(name: str) -> None:
        spec = specs[name]
        part = long.where(F.col("table_name") == F.lit(name)).select(
            F.col("row_label").alias(spec.label_col), "year", F.col("value").alias(spec.value_col)
        )
        wide = wide_by_year(part, spec.label_col, spec.value_col, years.get(name, []), spec.labels)
        write_table(wide.coalesce(1), f"{folder}/{name}")  # a row per label: one small file

    with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
        list(pool.map(publish, PUBLISHED_TABLES))


def run_climate_statistics(
    spark: SparkSession,
    ledger_source: str,
    read_shares: Callable[[], DataFrame],
    cim_csv: str,
    capitalisation_path: str,
    layout: RunLayout,
    ledger_format: str = "parquet",
    capitalisation_format: str = "parquet",
    method: Methodology = DEFAULT_METHOD,
    ledger_options: dict[str, str] | None = None,
    decimal_comma: bool = False,
) -> DataFrame:
    """Run every step in order from the raw inputs and return the published tables
    in long form.  ``read_shares`` reads the share table (e.g. ``read_share_table``);
    ``ledger_options`` are read options of the ledger's format, such as a CSV file's separator, and
    ``decimal_comma`` says that its numbers are text with decimal commas.

    The ledger is read twice after loading: once for the stored summary (fund job and
    tables) and once for the line-level imputed table.
    """
    ledger = ingest_ledger(spark, ledger_source, layout.ledger, ledger_format, ledger_options, decimal_comma)
    summary = store_summary(ledger, method)
    cim = read_cim_list_csv(spark, cim_csv)
    capitalisation = read_key_list(spark, capitalisation_path, capitalisation_format)
    run_fund_and_imputed_jobs(spark, ledger, summary, cim, capitalisation, read_shares(), layout, method)
    return publish_climate_tables(spark, ledger, layout.fund, layout.imputed, layout.published, method, summary=summary)
