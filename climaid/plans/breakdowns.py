"""Climate aid and climate finance broken down by a ledger attribute and year.

These run on line-level climate lines.  A null attribute forms its own group and text
is grouped exactly (no case folding or trimming).  The aggregation combines partial
sums map-side, so an attribute value holding a large share of all lines - one
multilateral partner, one large agreement - is reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climaid.config import DEFAULT_METHOD, Methodology
from climaid.operators.membership import join_lookup, keep_listed
from climaid.operators.partials import mnok, strict_sum, sum_levels
from climaid.plans.fund import fund_mitigation_share, fund_portfolio
from climaid.plans.imputed import imputed_by_partner
from climaid.plans.scopes import aid_scope, core_contribution_lines, finance_type_lines, fund_finance_lines, yearly_columns
from climaid.sources.publish import write_table

AID_COLUMNS = {
    "climate_aid_mnok": "net_climate_nok",
    "adaptation_mnok": "net_adaptation_nok",
    "mitigation_mnok": "net_mitigation_nok",
    "disbursed_mnok": "mill_nok",
}

FINANCE_COLUMNS = {
    "climate_finance_mnok": "gross_climate_nok",
    "adaptation_gross_mnok": "gross_adaptation_nok",
    "mitigation_gross_mnok": "gross_mitigation_nok",
}


def climate_aid_by(lines: DataFrame, keys: Sequence[str], method: Methodology = DEFAULT_METHOD) -> DataFrame:
    """Net climate aid, adaptation, mitigation and disbursement per ``keys`` and year
    over aid-scope lines; strict sums."""
    return yearly_columns(aid_scope(lines, method), AID_COLUMNS, keys=tuple(keys))


def climate_finance_by(lines: DataFrame, keys: Sequence[str], method: Methodology = DEFAULT_METHOD) -> DataFrame:
    """Gross climate finance, adaptation and mitigation per ``keys`` and year over
    finance-scope lines without the climate-window capitalisation; strict sums."""
    return yearly_columns(finance_type_lines(lines, method), FINANCE_COLUMNS, keys=tuple(keys))


LEVELS = {"country": ("recipient_region", "recipient_country", "year"), "region": ("recipient_region", "year"), "total": ("year",)}


def climate_aid_by_level(lines: DataFrame, method: Methodology = DEFAULT_METHOD) -> DataFrame:
    """Net climate aid per recipient country, region and in total, with a row per year on every level."""
    summed = sum_levels(aid_scope(lines, method), LEVELS, AID_COLUMNS.values())
    values = [
        (strict_sum(m).cast("double") if m == "mill_nok" else mnok(strict_sum(m))).alias(name) for name, m in AID_COLUMNS.items()
    ]
    return summed.select("level", "recipient_region", "recipient_country", "year", *values)


EARMARKED_KEYS = ("year", "type_of_flow", "recipient_country", "main_sector", "climate_aid_type")
CORE_KEYS = ("year", "agreement_partner")


def convention_finance_report(
    lines: DataFrame, shares: DataFrame, target: str, method: Methodology = DEFAULT_METHOD
) -> DataFrame:
    """Write the two tables of the report to the climate convention and return both in one.

    ``earmarked`` has gross climate finance by flow, recipient, sector and type, ``core`` the climate share of core
    support by organisation (net).  ``lines`` are the ledger's lines without the recipients that the
    convention's reporting leaves out.
    """
    earmarked = aid_scope(lines, method).where("finance_agreement").unionByName(fund_finance_lines(lines, method))
    typed = earmarked.where(F.col("climate_aid_type") != method.type_none)
    keys = tuple(k for k in EARMARKED_KEYS if k != "year")
    parts = {
        "earmarked": yearly_columns(typed, {"mnok": "gross_climate_nok"}, keys=keys).select(*EARMARKED_KEYS, "mnok"),
        "core": imputed_by_partner(shares, lines, method).groupBy(*CORE_KEYS).agg(mnok(F.sum("amount_nok")).alias("mnok")),
    }
    spark, stored = lines.sparkSession, []
    columns = [*EARMARKED_KEYS, "agreement_partner"]
    for name, part in parts.items():
        write_table(part, f"{target}/{name}")
        table = spark.read.schema(part.schema).parquet(f"{target}/{name}")
        own = [(F.col(c) if c in part.columns else F.lit(None).cast("string")).alias(c) for c in columns]
        stored.append(table.select(F.lit(name).alias("part"), *own, "mnok"))
    return reduce(DataFrame.unionByName, stored)


LINE_COLUMNS = (
    "year", "agreement_number", "agreement_partner", "extending_agency", "type_of_assistance", "recipient_country", "recipient_region", "main_sector",
)


def figures_by_line(
    lines: DataFrame, cim: DataFrame, capitalisation: DataFrame, shares: DataFrame, method: Methodology = DEFAULT_METHOD
) -> DataFrame:
    """What every ledger line adds to each channel of the climate aid and climate finance tables.

    A line gives a row for each channel it counts in, none where it adds nothing.  Only lines that a share or a list
    applies to are joined to it, after the others are left out; the rest of the ledger is never shuffled.
    """
    aid, core = aid_scope(lines, method), core_contribution_lines(lines, method).where(F.col("year") >= method.first_year)
    gross = mnok(F.col("gross_climate_nok"))

    share = fund_mitigation_share(fund_portfolio(lines, cim, method)).select("year", F.col("mitigation_share_2yr_avg").alias("_fund_share"))
    capital = keep_listed(aid.where("fund_partner"), "agreement_number", capitalisation).join(F.broadcast(share), "year")  # a row per year

    partner_shares = (
        shares.where(F.col("share").isNotNull())
        .groupBy(F.col("agreement_partner").alias("_partner"), F.col("year").alias("_share_year"))
        .agg(F.sum("share").cast("decimal(12,6)").alias("_share"))
    )
    same_partner = F.col("agreement_partner").eqNullSafe(F.col("_partner")) & (F.col("year") == F.col("_share_year"))
    supported = join_lookup(core, partner_shares, same_partner, "inner")
    imputed = mnok(F.col("net_nok") * F.col("_share"))

    aid_cells = {
        ("oda_climate", method.label_earmarked_aid): mnok(F.col("net_climate_nok")),
        ("climate_finance", method.label_earmarked_finance): F.when(F.col("finance_agreement"), gross),
    }
    parts = (
        (aid, aid_cells),
        (fund_finance_lines(lines, method), {("climate_finance", method.label_fund_investments): gross}),
        (capital, {("oda_climate", method.label_fund_capitalisation): F.col("disbursed_mill_nok") * F.col("_fund_share")}),
        (supported, {(table, method.label_imputed): imputed for table in ("oda_climate", "climate_finance")}),
    )
    return reduce(DataFrame.unionByName, [_cells_by_line(df, cells) for df, cells in parts])


def _cells_by_line(lines: DataFrame, amounts: dict[tuple[str, str], Column]) -> DataFrame:
    """A row for each line and each (table, channel) of ``amounts`` that it adds something to."""
    cells = F.array(*(F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("channel"), v.alias("mnok")) for (t, c), v in amounts.items()))
    found = lines.select(*LINE_COLUMNS, F.explode(F.filter(cells, lambda c: c["mnok"] != 0)).alias("_cell"))
    return found.select("_cell.table_name", "_cell.channel", *LINE_COLUMNS, "_cell.mnok")
