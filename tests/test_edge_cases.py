"""Edge cases on tiny ledgers built here (all rows made up for the test)."""

import datetime as dt
from decimal import Decimal

from climaid.plans import fund, imputed, scopes, tables
from climaid.plans.lines import climate_lines
from climaid.schemas import LEDGER

STAMP = dt.datetime(2024, 1, 1)


def ledger(spark, rows):
    """rows: dicts with any of the ledger's fields; amounts default to 1 million NOK."""
    base = dict(
        year=2021, agreement_number="A-1", agreement_title=None, agreement_partner="NGO", extending_agency="Ministry",
        type_of_flow="ODA", type_of_agreement="Standard", type_of_assistance="Bilateral", recipient_country=None,
        recipient_region=None, main_sector=None, adaptation_marker=0, mitigation_marker=0, net=1, gross=1000,
        registered_at=STAMP,
    )
    data = []
    for r in rows:
        d = {**base, **r}
        net = d.pop("net")
        gross = d.pop("gross")
        d["disbursed_nok"] = None if net is None else Decimal(net) * 1_000_000
        d["disbursed_mill_nok"] = None if net is None else float(net)
        d["amounts_extended_1000_nok"] = None if gross is None else Decimal(gross)
        data.append(tuple(d[f] for f in LEDGER.fieldNames()))
    return climate_lines(spark.createDataFrame(data, LEDGER))


def keys(spark, *numbers):
    return spark.createDataFrame([(n,) for n in numbers], "agreement_number string")


def fund_line(year, gross, mitigation=0, agreement="N-1"):
    return dict(year=year, type_of_flow="OOF", extending_agency="Norfund", agreement_partner="FIRM",
                agreement_number=agreement, mitigation_marker=mitigation, net=gross, gross=gross * 1000)


def capital(year, amount, agreement="CAP-1"):
    return dict(year=year, agreement_partner="Norfund", agreement_number=agreement, net=amount, gross=amount * 1000)


def test_no_fund_lines_give_no_fund_rows_and_no_capitalisation_channel(spark):
    lines = ledger(spark, [dict(adaptation_marker=2), capital(2021, 50)])
    table = fund.fund_table(lines, keys(spark, "CIM-1"), keys(spark, "CAP-1"))
    assert table.collect() == []
    imputed_total = spark.createDataFrame([], "year int, mnok double")
    channels = {r.channel for r in tables.oda_climate(lines, table, imputed_total).collect()}
    assert channels == {"Earmarked climate aid (ex. Norfund)", "Total climate aid"}


def test_one_fund_year_has_share_zero_and_capital_elsewhere_is_dropped(spark):
    lines = ledger(spark, [fund_line(2021, 100, mitigation=2), capital(2021, 10), capital(2022, 99)])
    rows = fund.fund_table(lines, keys(spark, "CIM-1"), keys(spark, "CAP-1")).collect()
    assert [(r.year, r.mitigation_share_2yr_avg, r.capitalisation_mnok, r.mitigation_share_capitalisation_2yr_avg_mnok)
            for r in rows] == [(2021, 0.0, 10.0, 0.0)]


def test_year_without_capitalisation_nulls_mitigation_unless_nulls_are_skipped(spark):
    lines = ledger(spark, [
        fund_line(2021, 100, mitigation=2), fund_line(2022, 100, mitigation=2), capital(2021, 10),
        dict(year=2022, mitigation_marker=2, net=5),
    ])
    table = fund.fund_table(lines, keys(spark), keys(spark, "CAP-1"))
    strict = {(r.climate_aid_type, r.year): r.mnok for r in tables.oda_climate_type_2levs(lines, table).collect()}
    skipping = {(r.climate_aid_type, r.year): r.mnok
                for r in tables.oda_climate_type_2levs(lines, table, skip_nulls=True).collect()}
    assert strict[("Mitigation", 2022)] is None
    assert skipping[("Mitigation", 2022)] == 5.0
    assert strict[("Mitigation", 2021)] == skipping[("Mitigation", 2021)] == 0.0


def test_null_partner_pairs_with_null_partner_in_the_share_join(spark):
    lines = ledger(spark, [
        dict(agreement_partner=None, type_of_assistance="Core contributions to multilat", net=4),
        dict(agreement_partner="M", type_of_assistance="Core contributions to multilat", net=2),
    ])
    shares = spark.createDataFrame(
        [(None, 2021, Decimal("0.5")), ("M", 2021, None), ("M", 2020, Decimal("1"))],
        "agreement_partner string, year int, share decimal(9,6)",
    )
    rows = sorted((tuple(r) for r in imputed.imputed_multilateral(shares, lines).collect()), key=str)
    assert [(r[0], r[1], r[5]) for r in rows] == sorted(
        [(None, 2021, 2.0), ("M", 2021, None), ("M", 2020, None)], key=str
    )
    assert [tuple(r) for r in imputed.imputed_multilateral_total(shares, lines).collect()] == [(2021, 2.0)]


def test_zero_earmarked_total_gives_null_fraction(spark):
    lines = ledger(spark, [dict(adaptation_marker=2, net=3), dict(net=-3)])
    total = scopes.earmarked_aid_total(lines)
    assert [tuple(r) for r in total.collect()] == [(2021, 0.0)]
    empty_fund = spark.createDataFrame([], "year int, mitigation_share_capitalisation_2yr_avg_mnok double")
    two = tables.oda_climate_type_2levs(lines, empty_fund)
    fractions = {r.climate_aid_type: r.pst_of_earmarked for r in tables.oda_climate_type_2levs_pst(two, total).collect()}
    assert fractions == {"Adaptation": None, "Mitigation": None}


def test_null_amount_makes_the_yearly_sum_null_and_the_total_row_skips_it(spark):
    lines = ledger(spark, [dict(adaptation_marker=2, net=None, gross=None), dict(year=2022, adaptation_marker=2, net=7, gross=7000)])
    yearly = {r.year: r.mnok for r in scopes.earmarked_climate_aid(lines).collect()}
    assert yearly == {2021: None, 2022: 7.0}
    finance = {(r.climate_aid_type, r.year): r.mnok for r in tables.climate_finance_type_3levs(lines).collect()}
    assert finance[("Adaptation", 2021)] is None
    assert finance[("Total earmarked climate finance", 2021)] == 0.0
    assert finance[("Total earmarked climate finance", 2022)] == 7.0
