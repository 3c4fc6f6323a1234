"""The eight published tables kept current from new ledger deliveries alone.

A delivery is reduced to the ledger summary's partial sums, which are added to those of the deliveries before it.
The tables follow from the sums, so no earlier delivery is read again, and neither the order of
deliveries nor the way that lines are split among them changes a figure.  Sums and tables form one
release: both count, or neither does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climaid.config import DEFAULT_METHOD, Methodology
from climaid.operators.partials import sum_partials
from climaid.plans.fund import fund_table
from climaid.plans.imputed import imputed_multilateral_total
from climaid.plans.jobs import build_tables, in_published_order, long_tables, write_wide_tables
from climaid.plans.lines import MEASURES, SUMMARY_KEYS, climate_lines, summarise_lines
from climaid.sources.publish import write_table
from climaid.sources.releases import latest_release, new_folder, switch_to


def delivery_digest(delivery: DataFrame) -> str:
    """A name that a delivery has whenever it arrives: the number of its lines and two sums of their hashes."""
    columns = [F.col(c) for c in sorted(delivery.columns)]
    # A null is hashed as such, so that it can't change places with a value.
    values = [x for c in columns for x in (c, c.isNull())]
    hashes = [F.xxhash64(F.lit(seed), *values).cast("decimal(38,0)") for seed in (0, 1)]
    row = delivery.agg(F.count("*"), *(F.sum(h) for h in hashes)).first()
    return "-".join(str(v or 0) for v in row)


def take_in_delivery(
    spark: SparkSession,
    root: str,
    delivery: DataFrame,
    cim: DataFrame,
    capitalisation: DataFrame,
    shares: DataFrame,
    method: Methodology = DEFAULT_METHOD,
    name: str | None = None,
) -> None:
    """Count a delivery of ledger lines and publish the eight tables anew under ``root``.

    A delivery that was taken in before changes nothing.  It is recognised by ``name`` or, without one, by its
    lines; give a name if two deliveries may hold the very same lines and should both count.
    Started again after a stop, this gives the same tables.
    """
    name = name or delivery_digest(delivery)
    current = latest_release(spark, root)
    if current and name in current.contents:
        return
    fresh = summarise_lines(climate_lines(delivery, method), method)
    if current:
        earlier = spark.read.schema(fresh.schema).parquet(f"{current.folder}/summary")
        added = sum_partials(fresh.unionByName(earlier), list(SUMMARY_KEYS), MEASURES)
        fresh = added.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in fresh.schema))
    folder = new_folder(root)
    write_table(fresh, f"{folder}/summary")
    summary = spark.read.schema(fresh.schema).parquet(f"{folder}/summary")
    tables = build_tables(
        summary, fund_table(summary, cim, capitalisation, method), imputed_multilateral_total(shares, summary, method), method
    )
    long = long_tables(tables, method)
    write_table(long.coalesce(1), f"{folder}/long")  # a few hundred rows
    write_wide_tables(spark.read.schema(long.schema).parquet(f"{folder}/long"), folder, method)
    switch_to(spark, root, folder, (*(current.contents if current else ()), name))


def current_tables(spark: SparkSession, root: str, method: Methodology = DEFAULT_METHOD) -> DataFrame:
    """The eight tables of the current release in long form."""
    release = latest_release(spark, root)
    if release is None:
        raise FileNotFoundError(f"no delivery was taken in under {root}")
    return in_published_order(spark.read.parquet(f"{release.folder}/long"))
