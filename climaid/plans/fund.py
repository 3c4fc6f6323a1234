"""The development finance fund: climate share of its capitalisation.

Capital paid into the fund is ODA; the fund invests it as OOF.  Climate aid counts a
climate share of the capital paid in each year: the mitigation-weighted part of the
fund's gross investments, pooled over the year and the previous one, times the
capital paid that year.  The fund's climate investment window (CIM) is left out of
the portfolio from its cut-over year, because the agreement that capitalises it is
itself mitigation-marked.

Key lists are joined after the lines are aggregated per agreement and year, so the
join sees one row per agreement-year however many lines an agreement holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climaid.config import DEFAULT_METHOD, Methodology
from climaid.operators.membership import drop_listed, keep_listed
from climaid.operators.partials import mnok, strict_sum, sum_partials
from climaid.operators.periods import pooled_two_period_ratio
from climaid.plans.scopes import aid_scope, fund_investment_lines

RENEWABLE_SECTOR = "Energy generation, renewable sources"
PORTFOLIO_MEASURES = ("gross_nok", "gross_mitigation_nok")


def fund_portfolio(lines: DataFrame, cim_keys: DataFrame, method: Methodology = DEFAULT_METHOD) -> DataFrame:
    """Yearly gross investments of the fund's ordinary portfolio and their
    mitigation-weighted part; climate-window agreements leave from the cut-over year."""
    fund = fund_investment_lines(lines, method)
    after_cutover = F.col("year") >= method.cim_cutover_year
    per_agreement = sum_partials(
        fund.withColumn("agreement_number", F.when(after_cutover, F.col("agreement_number"))),
        ["year", "agreement_number"],
        PORTFOLIO_MEASURES,
    )
    ordinary = drop_listed(per_agreement, "agreement_number", cim_keys, only_where=after_cutover)
    totals = sum_partials(ordinary, ["year"], PORTFOLIO_MEASURES)
    return totals.select(
        "year",
        mnok(strict_sum("gross_nok")).alias("total_dim_gross_mnok"),
        mnok(strict_sum("gross_mitigation_nok")).alias("mitigation_dim_gross_mnok"),
    )


def fund_mitigation_share(portfolio: DataFrame) -> DataFrame:
    """Two-period pooled mitigation share: ``(m[i-1] + m[i]) / (t[i-1] + t[i])`` over
    rows in year order, 0 on the first row.  The window runs over the yearly table."""
    share = pooled_two_period_ratio("mitigation_dim_gross_mnok", "total_dim_gross_mnok")
    return portfolio.select(
        "year", "total_dim_gross_mnok", "mitigation_dim_gross_mnok", share.alias("mitigation_share_2yr_avg")
    )


def is_renewable() -> Column:
    """Whether a line's sector is renewable energy; a null sector isn't."""
    return F.coalesce(F.col("main_sector") == RENEWABLE_SECTOR, F.lit(False))


def fund_renewable_share(lines: DataFrame, cim_keys: DataFrame, method: Methodology = DEFAULT_METHOD) -> DataFrame:
    """The pooled share of the ordinary portfolio with renewable energy as its only climate
    investments.  A summary that has no sectors must keep ``is_renewable`` apart, as ``renewable``."""
    renewable = F.col("renewable") if "renewable" in lines.columns else is_renewable()
    amount = F.when(renewable, F.col("gross_mitigation_nok")).otherwise(F.lit(0).cast(lines.schema["gross_mitigation_nok"].dataType))
    share = fund_mitigation_share(fund_portfolio(lines.withColumn("gross_mitigation_nok", amount), cim_keys, method))
    return share.withColumnsRenamed(
        {"mitigation_dim_gross_mnok": "renewable_dim_gross_mnok", "mitigation_share_2yr_avg": "renewable_share_2yr_avg"}
    )


def fund_capitalisation(lines: DataFrame, cap_keys: DataFrame, method: Methodology = DEFAULT_METHOD) -> DataFrame:
    """Yearly capital paid into the fund under its listed capitalisation agreements
    (aid-scope lines whose partner is exactly the fund)."""
    paid = aid_scope(lines, method).where(F.col("fund_partner"))
    per_agreement = sum_partials(paid, ["year", "agreement_number"], ["mill_nok"])
    listed = keep_listed(per_agreement, "agreement_number", cap_keys)
    totals = sum_partials(listed, ["year"], ["mill_nok"])
    return totals.select("year", strict_sum("mill_nok").cast("double").alias("capitalisation_mnok"))


def fund_climate_capitalisation(share: DataFrame, capitalisation: DataFrame) -> DataFrame:
    """Pooled share times capital paid, for every year of the portfolio.  A year with
    investments but no capitalisation gets null; capital paid in a year without fund
    investments is dropped."""
    joined = share.join(capitalisation, "year", "left")
    return joined.select(
        "year",
        "total_dim_gross_mnok",
        "mitigation_dim_gross_mnok",
        "mitigation_share_2yr_avg",
        "capitalisation_mnok",
        (F.col("mitigation_share_2yr_avg") * F.col("capitalisation_mnok")).alias(
            "mitigation_share_capitalisation_2yr_avg_mnok"
        ),
    )


def fund_table(
    lines: DataFrame, cim_keys: DataFrame, cap_keys: DataFrame, method: Methodology = DEFAULT_METHOD
) -> DataFrame:
    """The yearly fund table: portfolio, pooled share, capitalisation and its climate part."""
    share = fund_mitigation_share(fund_portfolio(lines, cim_keys, method))
    return fund_climate_capitalisation(share, fund_capitalisation(lines, cap_keys, method))


def fund_cim_investments(lines: DataFrame, cim_keys: DataFrame, method: Methodology = DEFAULT_METHOD) -> DataFrame:
    """Yearly gross investments of the climate window from its cut-over year - the part
    the pooled share leaves out - with their mitigation-weighted and climate-weighted
    parts."""
    window = fund_investment_lines(lines, method).where(F.col("year") >= method.cim_cutover_year)
    measures = ("gross_nok", "gross_mitigation_nok", "gross_climate_nok")
    per_agreement = sum_partials(window, ["year", "agreement_number"], measures)
    listed = keep_listed(per_agreement, "agreement_number", cim_keys)
    totals = sum_partials(listed, ["year"], measures)
    return totals.select(
        "year",
        mnok(strict_sum("gross_nok")).alias("gross_mnok"),
        mnok(strict_sum("gross_mitigation_nok")).alias("mitigation_gross_mnok"),
        mnok(strict_sum("gross_climate_nok")).alias("climate_gross_mnok"),
    )
