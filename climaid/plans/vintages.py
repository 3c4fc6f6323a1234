"""Vintages: how each year's climate aid grew as late lines were registered.

Some lines are registered years after their statistics year.  For every statistics
year and every registration year from that year on, the climate aid known by the end
of the registration year is the sum over lines registered up to then.  Reading the
figures down a statistics year shows how much a first publication understated it.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climaid.config import DEFAULT_METHOD, Methodology
from climaid.operators.partials import mnok, nulls_of, sum_partials
from climaid.plans.scopes import aid_scope, finance_type_lines


def vintages(scoped: DataFrame, measure: str) -> DataFrame:
    """``(year, registered_by, mnok, lines_registered)`` of ``measure`` over already
    scoped climate lines, cumulated over registration years within each statistics
    year (see ``climate_aid_vintages``)."""
    registered = F.year(F.to_utc_timestamp("registered_at", F.current_timezone()))
    dated = scoped.withColumn("registered_by", F.greatest(registered, F.col("year")))
    per_vintage = sum_partials(dated, ["year", "registered_by"], [measure])
    by_year = Window.partitionBy("year").orderBy("registered_by")
    upto = by_year.rowsBetween(Window.unboundedPreceding, 0)
    nulls = nulls_of(measure)
    known = per_vintage.select(
        "year",
        "registered_by",
        mnok(F.when(F.sum(nulls).over(upto) == 0, F.sum(measure).over(upto))).alias("mnok"),
        F.sum("n_lines").over(upto).alias("lines_registered"),
        F.lead("registered_by").over(by_year).alias("_next"),
        F.max("registered_by").over(Window.partitionBy(F.lit(0))).alias("_latest"),  # a row per pair of years
    )
    # A year without new lines keeps the last figure.
    until = F.coalesce(F.col("_next") - 1, F.col("_latest"))
    return known.select("year", F.explode(F.sequence("registered_by", until)).alias("registered_by"), "mnok", "lines_registered")


def climate_finance_vintages(lines: DataFrame, method: Methodology = DEFAULT_METHOD) -> DataFrame:
    """Gross climate finance (finance scope without the climate-window capitalisation)
    per statistics year as known by the end of each registration year."""
    return vintages(finance_type_lines(lines, method), "gross_climate_nok")


def climate_aid_vintages(lines: DataFrame, method: Methodology = DEFAULT_METHOD) -> DataFrame:
    """``(year, registered_by, mnok, lines_registered)``: climate aid of statistics
    year ``year`` counting the lines registered by the end of year ``registered_by``.

    A line registered before its statistics year, or with no registration time,
    counts from its statistics year on.  Registration years (in UTC) run up to the latest in
    the data for every statistics year, with or without new lines.  Sums are
    strict: a null amount among the lines registered so far makes the figure null.
    The cumulative window runs per statistics year over its registration years, so a
    partition holds one row per registration year.
    """
    return vintages(aid_scope(lines, method), "net_climate_nok")


def before_latest_registrations(ledger: DataFrame) -> Column:
    """Whether a line was registered before the calendar year (UTC) of the ledger's latest
    registration.  False for a line without a registration time."""
    latest = ledger.agg(F.unix_seconds(F.max("registered_at"))).first()[0]
    if latest is None:
        return F.lit(False)
    start = datetime(datetime.fromtimestamp(latest, timezone.utc).year, 1, 1, tzinfo=timezone.utc)
    return F.coalesce(F.unix_micros("registered_at") < int(start.timestamp()) * 1_000_000, F.lit(False))
