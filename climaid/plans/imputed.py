"""Multilateral core contributions: imputed climate share.

Multilateral organisations report what fraction of their spending goes to climate.
That fraction, by organisation and year, applied to the core contributions paid to
the organisation, is the imputed multilateral climate aid.

The share table is a small lookup (one row per organisation and year) while core
contributions grow with the ledger, and one organisation may receive a large part of
all lines.  So:

* the yearly totals aggregate payments per partner and year *before* the join - the
  join then sees one row per partner-year and cannot be skewed;
* the line-level table joins payments to the stored share table with a plain inner join:
  Spark broadcasts the shares if their size allows and otherwise splits the partitions of a
  partner that has many payments.  The ledger is read once; which shares have no payment is
  told from the stored matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climaid.config import DEFAULT_METHOD, Methodology
from climaid.operators.membership import join_lookup
from climaid.operators.partials import mnok, sum_partials
from climaid.plans.scopes import core_contribution_lines
from climaid.sources.workspace import materialise


def core_contributions(lines: DataFrame, method: Methodology = DEFAULT_METHOD) -> DataFrame:
    """Core contributions with net and clamped gross amounts, one row per line."""
    return core_contribution_lines(lines, method).select(
        "agreement_partner",
        "year",
        F.col("net_nok").alias("disbursed_nok"),
        F.col("gross_nok").cast("double").alias("amounts_extended_nok"),
    )


def _share_keys(payments_partner: str, payments_year: str) -> Column:
    return F.col("agreement_partner").eqNullSafe(F.col(payments_partner)) & (
        F.col("year") == F.col(payments_year)
    )


def imputed_multilateral(shares: DataFrame, lines: DataFrame, method: Methodology = DEFAULT_METHOD) -> DataFrame:
    """Every share row paired with every core contribution of the same partner
    (null-safe) and year.  ``lines`` must be line-level climate lines.

    A share row without a payment appears once with null payment columns; payments
    without a share row drop out; repeated share rows multiply payments.  Amounts are
    million NOK: ``disbursed_nok x share / 1e6`` and ``amounts_extended_nok x share / 1e6``.
    """
    payments = core_contribution_lines(lines, method).select(
        F.col("agreement_partner").alias("_p_partner"),
        F.col("year").alias("_p_year"),
        F.col("net_nok").alias("_net"),
        F.col("gross_nok").alias("_gross"),
    )
    share_rows = materialise(shares.select("agreement_partner", "year", "share"), "imputed-shares")
    on = _share_keys("_p_partner", "_p_year")
    matched = materialise(payments.join(share_rows, on, "inner").drop("_p_partner", "_p_year"), "matched-shares")
    paid_keys = matched.select(F.col("agreement_partner").alias("_p_partner"), F.col("year").alias("_p_year")).distinct()
    unmatched = share_rows.join(paid_keys, on, "left_anti")
    out = [
        "agreement_partner",
        "year",
        "share",
        F.col("_net").alias("disbursed_nok"),
        F.col("_gross").cast("double").alias("amounts_extended_nok"),
        mnok(F.col("_net") * F.col("share")).alias("climate_aid_mnok"),
        mnok(F.col("_gross") * F.col("share")).alias("climate_finance_mnok"),
    ]
    no_payment = unmatched.select(
        "agreement_partner",
        "year",
        "share",
        F.lit(None).cast("decimal(20,2)").alias("_net"),
        F.lit(None).cast("decimal(24,5)").alias("_gross"),
    )
    return matched.select(*out).unionByName(no_payment.select(*out))


def imputed_multilateral_total(
    shares: DataFrame,
    lines: DataFrame,
    method: Methodology = DEFAULT_METHOD,
    basis: str = "net",
) -> DataFrame:
    """Yearly imputed multilateral climate aid (``basis='net'``) or climate finance
    (``basis='gross'``) from the first statistics year: the amounts of ``imputed_by_partner`` by year."""
    return imputed_by_partner(shares, lines, method, basis).groupBy("year").agg(mnok(F.sum("amount_nok")).alias("mnok"))


def imputed_by_partner(
    shares: DataFrame,
    lines: DataFrame,
    method: Methodology = DEFAULT_METHOD,
    basis: str = "net",
) -> DataFrame:
    """agreement_partner, year and amount_nok from the first statistics year, one row for each share row with payments.

    Equal to summing the non-null amounts of ``imputed_multilateral``: the
    payments are summed per partner and year first (exactly, in decimal), and each
    share row multiplies its partner-year's sum.  Repeated share rows count each time.
    """
    measure = {"net": "net_nok", "gross": "gross_nok"}[basis]
    paid = core_contribution_lines(lines, method).where(F.col("year") >= method.first_year)
    # A partner-year's payments fit 28 digits; declaring that keeps the product with a
    # decimal(9,6) share within 38 digits, so Spark does not round it.
    paid_type = {"net": "decimal(28,2)", "gross": "decimal(28,5)"}[basis]
    per_partner = sum_partials(paid, ["agreement_partner", "year"], [measure]).select(
        F.col("agreement_partner").alias("_p_partner"),
        F.col("year").alias("_p_year"),
        F.col(measure).cast(paid_type).alias("_paid"),
    )
    share_rows = shares.where((F.col("year") >= method.first_year) & F.col("share").isNotNull()).select(
        "agreement_partner", "year", "share"
    )
    joined = join_lookup(per_partner, share_rows, _share_keys("_p_partner", "_p_year"), "inner")
    amount = (F.col("_paid") * F.col("share")).alias("amount_nok")
    return joined.select("agreement_partner", "year", amount).where(F.col("amount_nok").isNotNull())


def imputed_total_from_table(imputed: DataFrame, method: Methodology = DEFAULT_METHOD) -> DataFrame:
    """Yearly imputed multilateral climate aid from a stored imputed table, from the
    first year.

    A row's amount is ``disbursed_nok x share / 1e6``; both factors are stored as
    exact decimals, so the yearly sum is taken over their exact products (rows with
    either factor missing have no amount) and converted once, as everywhere else.
    """
    amount = (F.col("disbursed_nok") * F.col("share")).alias("_amount")
    rows = imputed.where(F.col("year") >= method.first_year).select("year", amount)
    rows = rows.where(F.col("_amount").isNotNull())
    return rows.groupBy("year").agg(mnok(F.sum("_amount")).alias("mnok"))


def imputed_share_key_repeats(shares: DataFrame) -> DataFrame:
    """Partner-years held by two or more share rows (a null partner is its own group),
    with the number of rows and of distinct non-null shares."""
    counted = shares.groupBy("agreement_partner", "year").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("share").alias("n_shares")
    )
    return counted.where(F.col("n_rows") >= 2)


def shares_carried_forward(shares: DataFrame) -> DataFrame:
    """The share table with provisional shares replaced: each takes the share of the partner's
    latest earlier year that has a final one, and ``share_year`` tells which year that is.

    If that year has several final shares, the one loaded last counts, then the largest.  Final
    rows, rows without a partner and partners without an earlier final share keep
    their own; repeated rows are all kept.
    """
    final = shares.where(~F.col("provisional") & F.col("share").isNotNull() & F.col("agreement_partner").isNotNull())
    latest = final.groupBy("agreement_partner", "year").agg(F.max(F.struct("loaded_at", "share")).alias("last"))
    by_partner = latest.groupBy("agreement_partner").agg(
        F.collect_list(F.struct("year", F.col("last.share").alias("share"))).alias("_final")  # one entry a year
    )
    earlier = F.array_max(F.filter("_final", lambda f: f["year"] < F.col("year")))
    carried = F.when(F.col("provisional"), earlier)
    return (
        shares.join(by_partner, "agreement_partner", "left")
        .withColumn("_from", carried)
        .select(
            "agreement_partner",
            "year",
            F.coalesce("_from.share", "share").alias("share"),
            "provisional",
            F.coalesce("_from.year", "year").alias("share_year"),
        )
    )
