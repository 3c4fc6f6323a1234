"""Published against written method, climate aid against climate finance, and breakdowns that must add up to the
published figures: worked out by hand on made-up lines, and by their laws on a data set."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

import climaid.statistics as S
from climaid.config import DEFAULT_METHOD as M
from climaid.plans.comparisons import aid_to_finance_bridge, written_method_comparison
from climaid.plans.fund import RENEWABLE_SECTOR
from climaid.plans.lines import climate_lines
from climaid.schemas import EXCLUDED_RECIPIENTS, LEDGER, SHARE_TABLE

DAY = dt.datetime(2024, 1, 1)


def line(year, net, gross=None, **more):
    """A bilateral, mitigation-marked line; amounts in million NOK."""
    return {
        "year": year, "agreement_number": "A-1", "agreement_partner": "NGO", "extending_agency": "Ministry", "type_of_flow": "ODA",
        "type_of_agreement": "Standard", "type_of_assistance": "Bilateral", "mitigation_marker": 2, "adaptation_marker": 0,
        "disbursed_nok": Decimal(net) * 1_000_000, "disbursed_mill_nok": float(net), "amounts_extended_1000_nok": Decimal(1000) * (net if gross is None else gross), **more,
    }


FUND = {"type_of_flow": "OOF", "extending_agency": "Norfund"}
CORE = {"type_of_assistance": "Core contributions to multilat", "agreement_partner": "MULTI", "mitigation_marker": 0}
LINES = [
    line(2020, 10, **FUND),
    line(2021, 100), line(2021, -20, 5), line(2021, 30, recipient_country="Left out"), line(2021, 7, agreement_number=None),
    line(2021, 50, agreement_number=M.window_capitalisation_agreement),
    line(2021, 200, agreement_number="CAP", agreement_partner="Norfund", mitigation_marker=0),
    line(2021, 10, main_sector=RENEWABLE_SECTOR, **FUND), line(2021, 20, **FUND),
    line(2021, 40, 60, **CORE), line(2021, 40, 80, recipient_country="Left out", **CORE),
]


@pytest.fixture(scope="module")
def tables(spark):
    lines = climate_lines(spark.createDataFrame([tuple(row.get(c) for c in LEDGER.names) for row in LINES], LEDGER))
    cim = spark.createDataFrame([], "agreement_number string")
    capital = spark.createDataFrame([("CAP",)], "agreement_number string")
    shares = spark.createDataFrame([("MULTI", 2020, Decimal("0.5"), False, DAY), ("MULTI", 2021, Decimal("0.25"), True, DAY)], SHARE_TABLE)
    return lines, cim, capital, shares


def test_the_bridge_names_every_difference(tables):
    found = {r["year"]: tuple(r)[1:] for r in aid_to_finance_bridge(*tables).collect()}
    # 2021: aid 100 - 20 + 30 + 7 + 50, capitalisation 200 x (10 + 30) / (10 + 30), core (40 + 40) x 0.25
    assert found == {2020: (0, 0, 0, 0, 0, 10, 10), 2021: (387, 25, -50, -7, -200, 30, 185)}


def test_the_written_method_differs_where_it_should(spark, tables):
    excluded = spark.createDataFrame([("Left out", "x"), ("Left out", "x"), (" ", "x"), (None, "x")], EXCLUDED_RECIPIENTS)
    found = {(r["table_name"], r["channel"], r["year"]): (r["published_mnok"], r["written_mnok"]) for r in written_method_comparison(*tables, excluded).collect()}
    own = {key: value for key, value in found.items() if key[2] == 2021}
    assert own == {
        ("oda_climate", M.label_earmarked_aid, 2021): (167, 167),
        ("oda_climate", M.label_fund_capitalisation, 2021): (200, 50),  # 10 of 40 is renewable energy
        ("oda_climate", M.label_imputed, 2021): (20, 40),  # 2020's final share for the provisional one
        ("oda_climate", M.label_total_aid, 2021): (387, 257),
        ("climate_finance", M.label_earmarked_finance, 2021): (135, 105),
        ("climate_finance", M.label_fund_investments, 2021): (30, 30),
        ("climate_finance", M.label_imputed, 2021): (20, 30),  # 60 gross x 0.5, without the country left out
        ("climate_finance", M.label_total_finance, 2021): (185, 165),
    }


def totals(rows, *keys):
    found = defaultdict(float)
    for row in rows:
        found[tuple(row[k] for k in keys)] += row["mnok"] or 0
    return {key: round(value, 4) for key, value in found.items() if round(value, 4)}


def test_amounts_of_the_bridge_add_up(spark, small_dir):
    for row in S.climate_aid_to_finance_bridge(spark, small_dir).collect():
        assert sum(row[1:-1]) == pytest.approx(row["total_climate_finance"], abs=1e-6)


def test_line_figures_add_up_to_the_published_ones(spark, small_dir):
    found = totals(S.climate_figures_by_ledger_line(spark, small_dir).collect(), "table_name", "channel", "year")
    for name in ("oda_climate", "climate_finance"):
        cells = [r for r in getattr(S, name)(spark, small_dir).collect() if not r["channel"].startswith("Total")]
        assert totals(cells, "channel", "year") == {key[1:]: value for key, value in found.items() if key[0] == name}


def test_line_figures_join_only_lines_that_a_lookup_applies_to(spark, small_dir):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with large lookups
        plan = S.climate_figures_by_ledger_line(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "Inner" in plan and "LeftOuter" not in plan  # an outer join shuffles the whole ledger


def test_the_convention_report_adds_up_to_its_channels(spark, small_dir):
    parts = totals(S.convention_finance_report(spark, small_dir).collect(), "part", "year")
    cells = S.climate_finance_convention_recipients(spark, small_dir).collect()
    for part, labels in (("earmarked", (M.label_earmarked_finance, M.label_fund_investments)), ("core", (M.label_imputed,))):
        assert totals([r for r in cells if r["channel"] in labels], "year") == {key[1:]: value for key, value in parts.items() if key[0] == part}


def test_levels_add_up(spark, small_dir):
    rows = [r.asDict() | {"mnok": r["climate_aid_mnok"]} for r in S.climate_aid_by_level(spark, small_dir).collect()]
    level = {name: [r for r in rows if r["level"] == name] for name in ("country", "region", "total")}
    assert totals(level["country"], "recipient_region", "year") == totals(level["region"], "recipient_region", "year")
    assert totals(level["region"], "year") == totals(level["total"], "year") == totals(S.earmarked_climate_aid(spark, small_dir).collect(), "year")
