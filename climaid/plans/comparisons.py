"""Comparisons of figures that should agree or differ for a known reason: the published method with the written
one, climate aid with climate finance, and the ledger with its second extract.

The first two start from one stored summary of the ledger that keeps apart what the two sides treat
differently, so the ledger is read once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climaid.config import DEFAULT_METHOD, Methodology
from climaid.operators.membership import join_lookup
from climaid.operators.partials import mnok, strict_sum, sum_partials
from climaid.plans.fund import fund_capitalisation, fund_climate_capitalisation, fund_renewable_share, fund_table, is_renewable
from climaid.plans.imputed import imputed_multilateral_total, shares_carried_forward
from climaid.plans.lines import MILL_TYPE, summarise_lines
from climaid.plans.scopes import aid_scope
from climaid.plans.tables import climate_finance, oda_climate
from climaid.sources.workspace import materialise


def excluded_countries(listed: DataFrame) -> DataFrame:
    """The countries of a hand-kept list, each once; blank entries name none."""
    return listed.where(F.trim("recipient_country") != "").select(F.col("recipient_country").alias("_excluded")).distinct()


def written_method_comparison(
    lines: DataFrame,
    cim: DataFrame,
    capitalisation: DataFrame,
    shares: DataFrame,
    excluded_recipients: DataFrame,
    method: Methodology = DEFAULT_METHOD,
) -> DataFrame:
    """``(table_name, channel, year, published_mnok, written_mnok)``: the climate aid and climate finance tables as
    published and as the written method describes them.

    The written method carries final shares forward over provisional ones and counts only renewable energy as the
    fund's climate investments.  In climate finance it leaves out the listed recipients and counts core
    contributions gross.
    """
    flagged = join_lookup(lines, excluded_countries(excluded_recipients), F.col("recipient_country") == F.col("_excluded"), "left")
    flagged = flagged.withColumns({"left_out": F.col("_excluded").isNotNull(), "renewable": is_renewable()})
    summary = materialise(summarise_lines(flagged, method, ("renewable", "left_out")), "ledger-summary")
    carried = shares_carried_forward(shares)

    net = imputed_multilateral_total(shares, summary, method)
    published = {
        "oda_climate": oda_climate(summary, fund_table(summary, cim, capitalisation, method), net, method),
        "climate_finance": climate_finance(summary, net, method),
    }
    renewable = fund_renewable_share(summary, cim, method).withColumnsRenamed(
        {"renewable_dim_gross_mnok": "mitigation_dim_gross_mnok", "renewable_share_2yr_avg": "mitigation_share_2yr_avg"}
    )
    fund = fund_climate_capitalisation(renewable, fund_capitalisation(summary, capitalisation, method))
    reported = summary.where(~F.col("left_out"))
    written = {
        "oda_climate": oda_climate(summary, fund, imputed_multilateral_total(carried, summary, method), method),
        "climate_finance": climate_finance(reported, imputed_multilateral_total(carried, reported, method, basis="gross"), method),
    }

    def stacked(tables: dict[str, DataFrame], value: str) -> DataFrame:
        return reduce(
            DataFrame.unionByName,
            [t.select(F.lit(name).alias("table_name"), "channel", "year", F.col("mnok").alias(value)) for name, t in tables.items()],
        )

    return stacked(published, "published_mnok").join(stacked(written, "written_mnok"), ["table_name", "channel", "year"], "full")


def aid_to_finance_bridge(
    lines: DataFrame, cim: DataFrame, capitalisation: DataFrame, shares: DataFrame, method: Methodology = DEFAULT_METHOD
) -> DataFrame:
    """Per year total climate aid, what each difference in method adds to it, and the sum, total climate finance.

    Finance counts gross amounts (``gross_basis``), leaves out the climate window's capitalisation
    and lines without an agreement number, and has the fund's investments in place of its capitalisation.  The
    multilateral channel is the same in both.
    """
    unnumbered = lines.withColumn("unnumbered", F.col("agreement_number").isNull())
    summary = materialise(summarise_lines(unnumbered, method, ("unnumbered",)), "ledger-summary")
    imputed = imputed_multilateral_total(shares, summary, method)
    aid = oda_climate(summary, fund_table(summary, cim, capitalisation, method), imputed, method)
    finance = climate_finance(summary, imputed, method)

    def cell(label: str) -> Column:
        return F.coalesce(F.max(F.when(F.col("channel") == label, F.col("mnok"))), F.lit(0.0))

    aid_side = aid.groupBy("year").agg(cell(method.label_total_aid).alias("total_climate_aid"), (0 - cell(method.label_fund_capitalisation)).alias("fund_capitalisation"))
    finance_side = finance.groupBy("year").agg(cell(method.label_total_finance).alias("total_climate_finance"), cell(method.label_fund_investments).alias("fund_investments"))

    kinds = sum_partials(aid_scope(summary, method), ["year", "finance_agreement", "unnumbered"], ["gross_climate_nok", "net_climate_nok"])
    gross, net = strict_sum("gross_climate_nok"), strict_sum("net_climate_nok")
    differences = kinds.groupBy("year").agg(
        mnok(F.sum(gross - net)).alias("gross_basis"),
        (0 - mnok(F.sum(F.when(~F.col("finance_agreement") & ~F.col("unnumbered"), gross)))).alias("window_capitalisation"),
        (0 - mnok(F.sum(F.when(F.col("unnumbered"), gross)))).alias("unnumbered_lines"),
    )
    joined = aid_side.join(finance_side, "year", "full").join(differences, "year", "left")
    amounts = (
        "total_climate_aid", "gross_basis", "window_capitalisation", "unnumbered_lines", "fund_capitalisation", "fund_investments", "total_climate_finance",
    )
    return joined.select("year", *(F.coalesce(a, F.lit(0.0)).alias(a) for a in amounts))


CATEGORIES = ("year", "type_of_flow", "type_of_agreement", "extending_agency")


def extracts_compared(ledger: DataFrame, extract: DataFrame) -> DataFrame:
    """Lines and million NOK of both ledger extracts in every combination of the categories they share.

    One aggregation over both: each side is reduced where it is read, and a null category is a group."""
    sides = {"ledger": ledger, "extract": extract}
    rows = reduce(
        DataFrame.unionByName,
        [df.select(*CATEGORIES, F.lit(name).alias("side"), F.col("disbursed_mill_nok").cast(MILL_TYPE).alias("amount")) for name, df in sides.items()],
    )
    own = {name: F.col("side") == name for name in sides}
    return rows.groupBy(*CATEGORIES).agg(
        *(F.count_if(test).alias(f"{name}_lines") for name, test in own.items()),
        *(F.sum(F.when(test, F.col("amount"))).cast("double").alias(f"{name}_mnok") for name, test in own.items()),
    )
