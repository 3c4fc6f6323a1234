"""A 25-line ledger in which each line exercises one rule, with expected values
worked out by hand.  Net amounts are million NOK, gross thousand NOK.  All rows are
made up for the test."""

import datetime as dt
import os
from decimal import Decimal

import pytest

import climaid.statistics as S
from climaid.schemas import CAPITALISATION_LIST, CIM_LIST_TEXT, EXTRACT, LEDGER, SHARE_TABLE

# agreement, year, flow, agreement type, assistance, agency, partner, adaptation, mitigation, net, gross
LINES = [
    ("A-1", 2013, "ODA", "Standard", "Bilateral", "Ministry", "NGO-1", 2, 0, 999, 999000),
    ("A-1", 2014, "ODA", "Standard", "Bilateral", "Ministry", "NGO-1", 2, 0, 100, 100000),
    ("A-2", 2014, "ODA", "Rammeavtale", "Bilateral", "Ministry", "NGO-1", 2, 2, 500, 500000),
    ("CAP-1", 2014, "ODA", "Standard", "Bilateral", "Ministry", "Norfund", 0, 0, 100, 100000),
    ("N-1", 2014, "OOF", "Standard", "Bilateral", "Norfund", "FIRM-1", 0, 2, 50, 50000),
    ("N-2", 2014, "OOF", "Standard", "Bilateral", "Norfund", "FIRM-2", 0, 0, 50, 50000),
    ("A-3", 2021, "ODA", "Standard", "Earmarked to multilaterals", "Ministry", "MULTI-1", 1, 2, 200, 200000),
    ("A-4", 2021, "ODA", "Standard", "Triangular co-operation", "Ministry", "NGO-2", 1, 0, -50, -50000),
    ("CAP-1", 2021, "ODA", "Standard", "Bilateral", "Ministry", "Norfund", 0, 0, 200, 200000),
    ("CIM-1", 2021, "OOF", "Standard", "Bilateral", "Norfund", "FIRM-3", 0, 2, 100, 100000),
    ("N-2", 2021, "OOF", "Standard", "Bilateral", "Norfund", "FIRM-2", 0, 0, 200, 200000),
    ("K-1", 2021, "ODA", "Standard", "Core contributions to multilat", "Ministry", "MULTI-1", 0, 0, 300, 300000),
    ("K-2", 2021, "ODA", "Standard", "Core contributions to multilat", "Ministry", "MULTI-1", 0, 0, -100, -100000),
    ("QZA-22/0133", 2022, "ODA", "Standard", "Bilateral", "Ministry", "Norfund", 0, 2, 1000, 1000000),
    ("CAP-1", 2022, "ODA", "Standard", "Bilateral", "Ministry", "Norfund", 0, 0, 400, 400000),
    ("CIM-1", 2022, "OOF", "Standard", "Bilateral", "Norfund", "FIRM-3", 0, 2, 700, 700000),
    ("N-1", 2022, "OOF", "Rammeavtale", "Bilateral", "Norfund", "FIRM-1", 0, 1, 200, 200000),
    ("N-3", 2022, "OOF", "Standard", "Administration", "Norfund", "FIRM-4", 0, 2, 10, 10000),
    ("X-1", 2022, "OOF", "Standard", "Bilateral", "Ministry", "NGO-3", 2, 0, 77, 77000),
    ("A-5", 2022, "ODA", "Standard", "Bilateral", "Ministry", "NGO-2", 1, 0, 250, 250000),
    ("A-6", 2023, "ODA", "Standard", "Bilateral", "Ministry", "NGO-1", 0, 2, 60, 60000),
    ("A-1", 2023, "ODA", "Standard", "Bilateral", "Ministry", "NGO-1", 2, 0, 40, 40000),
    ("N-2", 2023, "OOF", "Standard", "Bilateral", "Norfund", "FIRM-2", 0, 0, 100, 100000),
    (None, 2023, "OOF", "Standard", "Bilateral", "Norfund", "FIRM-5", 0, 2, 100, 100000),
    ("N-2", 2023, "OOF", "Standard", "Bilateral", "Norfund", "FIRM-2", 0, 0, -30, -30000),
]

SHARES = [("MULTI-1", 2021, Decimal("0.25")), ("MULTI-2", 2021, Decimal("1.0")), ("MULTI-1", 2022, Decimal("0.3"))]


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))
    stamp = dt.datetime(2024, 1, 1)
    ledger = [
        (y, a, "title", p, ag, f, t, asst, "Country", "Region", "Sector", ad, mi,
         Decimal(net) * 1_000_000, float(net), Decimal(gross), stamp)
        for (a, y, f, t, asst, ag, p, ad, mi, net, gross) in LINES
    ]
    spark.createDataFrame(ledger, LEDGER).write.parquet(os.path.join(root, "ledger.parquet"))
    extract = [(y, a, f, t, ag, float(net)) for (a, y, f, t, asst, ag, p, ad, mi, net, gross) in LINES]
    spark.createDataFrame(extract, EXTRACT).write.parquet(os.path.join(root, "oda_oof_extract.parquet"))
    shares = [(p, y, s, False, stamp) for (p, y, s) in SHARES]
    spark.createDataFrame(shares, SHARE_TABLE).write.parquet(os.path.join(root, "imputed_shares.parquet"))
    spark.createDataFrame([("CIM-1", "1,0", 2022)], CIM_LIST_TEXT).write.parquet(
        os.path.join(root, "cim_agreements.parquet")
    )
    spark.createDataFrame([("CAP-1", "Capital", 2014)], CAPITALISATION_LIST).write.parquet(
        os.path.join(root, "capitalisation_agreements.parquet")
    )
    return root


def by_year(df, col):
    return {r["year"]: r[col] for r in df.collect()}


def cells(df, label_col, value_col):
    return [(r[label_col], r["year"], r[value_col]) for r in df.collect()]


def approx(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) < 1e-9 * max(1.0, abs(b))


def assert_years(actual: dict, expected: dict):
    assert set(actual) == set(expected), (actual, expected)
    for y, v in expected.items():
        assert approx(actual[y], v), (y, actual[y], v)


def assert_cells(actual, expected):
    assert [(l, y) for l, y, _ in actual] == [(l, y) for l, y, _ in expected]
    for (l, y, a), (_, _, e) in zip(actual, expected):
        assert approx(a, e), (l, y, a, e)


YEARS = (2014, 2021, 2022, 2023)


def table(rows):
    out = []
    for label, values in rows:
        out += [(label, y, v) for y, v in zip(YEARS, values)]
    return out


def test_fund_intermediates(spark, golden_dir):
    share = S.fund_climate_capitalisation(spark, golden_dir)
    assert_years(by_year(share, "total_dim_gross_mnok"), {2014: 100, 2021: 300, 2022: 200, 2023: 200})
    assert_years(by_year(share, "mitigation_dim_gross_mnok"), {2014: 50, 2021: 100, 2022: 80, 2023: 100})
    assert_years(by_year(share, "mitigation_share_2yr_avg"), {2014: 0, 2021: 0.375, 2022: 0.36, 2023: 0.45})
    assert_years(by_year(share, "capitalisation_mnok"), {2014: 100, 2021: 200, 2022: 400, 2023: None})
    assert_years(
        by_year(share, "mitigation_share_capitalisation_2yr_avg_mnok"), {2014: 0, 2021: 75, 2022: 144, 2023: None}
    )
    assert_years(by_year(S.fund_capitalisation(spark, golden_dir), "capitalisation_mnok"), {2014: 100, 2021: 200, 2022: 400})


def test_imputed_and_earmarked(spark, golden_dir):
    assert_years(by_year(S.imputed_multilateral_total(spark, golden_dir), "mnok"), {2021: 50})
    assert_years(by_year(S.climate_finance_gross_imputed(spark, golden_dir), "mnok"), {2021: 75})
    assert_years(
        by_year(S.earmarked_aid_total(spark, golden_dir), "total_earmarked"),
        {2014: 200, 2021: 350, 2022: 1650, 2023: 100},
    )
    rows = sorted(
        (r["agreement_partner"], r["year"], r["climate_aid_mnok"], r["climate_finance_mnok"])
        for r in S.imputed_multilateral(spark, golden_dir).collect()
    )
    assert [(p, y) for p, y, _, _ in rows] == [("MULTI-1", 2021), ("MULTI-1", 2021), ("MULTI-1", 2022), ("MULTI-2", 2021)]
    paid = sorted((a, f) for p, y, a, f in rows if a is not None)
    assert paid == [(-25.0, 0.0), (75.0, 75.0)]
    assert [(a, f) for p, y, a, f in rows if a is None] == [(None, None), (None, None)]


def test_published_tables(spark, golden_dir):
    n = None
    assert_cells(
        cells(S.oda_climate(spark, golden_dir), "channel", "mnok"),
        table(
            [
                ("Earmarked climate aid (ex. Norfund)", (100, 180, 1100, 100)),
                ("Norfund capitalisation (climate share)", (0, 75, 144, n)),
                ("Imputed multialteral climate share", (n, 50, n, n)),
                ("Total climate aid", (100, 305, 1244, 100)),
            ]
        ),
    )
    assert_cells(
        cells(S.oda_climate_type_2levs(spark, golden_dir), "climate_aid_type", "mnok"),
        table([("Adaptation", (100, 60, 100, 40)), ("Mitigation", (0, 275, 1144, n))]),
    )
    assert_cells(
        cells(S.oda_climate_type_2levs_pst(spark, golden_dir), "climate_aid_type", "pst_of_earmarked"),
        table([("Adaptation", (0.5, 60 / 350, 100 / 1650, 0.4)), ("Mitigation", (0, 275 / 350, 1144 / 1650, n))]),
    )
    assert_cells(
        cells(S.oda_climate_type_3levs(spark, golden_dir), "climate_aid_type", "mnok"),
        table(
            [
                ("Adaptation", (100, -20, 100, 40)),
                ("Mitigation", (0, 75, 1144, n)),
                ("Cross-cutting", (n, 200, n, n)),
                ("Total earmarked climate aid", (100, 255, 1244, 40)),
            ]
        ),
    )
    assert_cells(
        cells(S.oda_climate_type_3levs_pst(spark, golden_dir), "climate_aid_type", "pst_of_earmarked"),
        table(
            [
                ("Adaptation", (0.5, -20 / 350, 100 / 1650, 0.4)),
                ("Mitigation", (0, 75 / 350, 1144 / 1650, n)),
                ("Cross-cutting", (n, 200 / 350, n, n)),
            ]
        ),
    )
    assert_cells(
        cells(S.climate_finance(spark, golden_dir), "channel", "mnok"),
        table(
            [
                ("Earmarked climate finance (ex. Norfund)", (100, 200, 100, 100)),
                ("Norfund investments (climate share)", (50, 100, 700, 100)),
                ("Imputed multialteral climate share", (n, 50, n, n)),
                ("Total climate finance", (150, 350, 800, 200)),
            ]
        ),
    )
    assert_cells(
        cells(S.climate_finance_type_2levs(spark, golden_dir), "climate_aid_type", "mnok"),
        table([("Adaptation", (100, 80, 100, 40)), ("Mitigation", (50, 300, 710, 60))]),
    )
    assert_cells(
        cells(S.climate_finance_type_3levs(spark, golden_dir), "climate_aid_type", "mnok"),
        table(
            [
                ("Adaptation", (100, 0, 100, 40)),
                ("Mitigation", (50, 100, 710, 60)),
                ("Cross-cutting", (n, 200, n, n)),
                ("Total earmarked climate finance", (150, 300, 810, 100)),
            ]
        ),
    )


def test_complete_objectives_keep_mitigation(spark, golden_dir):
    got = {(l, y): v for l, y, v in cells(S.oda_climate_type_2levs_complete(spark, golden_dir), "climate_aid_type", "mnok")}
    assert approx(got[("Mitigation", 2023)], 60)
    assert approx(got[("Mitigation", 2021)], 275)


def test_report_values(spark, golden_dir):
    by_channel = {r["year"]: (r["earmarked"], r["multilateral"], r["total"]) for r in S.report_aid_by_channel(spark, golden_dir).collect()}
    assert by_channel == {2021: (255, 50, 305), 2022: (1244, None, 1244), 2023: (None, None, 100)}
    assert_years(by_year(S.total_oda_by_year(spark, golden_dir), "total_oda"), {2021: 550, 2022: 1650, 2023: 100})
    assert by_year(S.report_share_of_oda(spark, golden_dir), "aid_pst") == {2021: 55.5, 2022: 75.4, 2023: 100.0}
    of_climate = {(r["climate_aid_type"], r["year"]): r["pst_of_earmarked_climate"]
          for r in S.report_objective_share_of_climate(spark, golden_dir).collect()}
    assert of_climate == {
        ("Tilpasning", 2021): 23.5, ("Utslippsreduksjon", 2021): 107.8,
        ("Tilpasning", 2022): 8.0, ("Utslippsreduksjon", 2022): 92.0,
        ("Tilpasning", 2023): None, ("Utslippsreduksjon", 2023): None,
    }
    of_earmarked = {(r["climate_aid_type"], r["year"]): r["pst"] for r in S.report_objective_share_of_earmarked(spark, golden_dir).collect()}
    assert of_earmarked == {
        ("Tilpasning", 2021): 17.1, ("Utslippsreduksjon", 2021): 78.6,
        ("Tilpasning", 2022): 6.1, ("Utslippsreduksjon", 2022): 69.3,
        ("Tilpasning", 2023): 40.0, ("Utslippsreduksjon", 2023): None,
    }
    finance_by_channel = {r["year"]: (r["earmarked"], r["multilateral"], r["total"]) for r in S.report_finance_by_channel(spark, golden_dir).collect()}
    assert finance_by_channel == {2021: (300, 50, 350), 2022: (800, None, 800), 2023: (200, None, 200)}
    assert [tuple(r) for r in S.headline_totals(spark, golden_dir).collect()] == [(2023, "0,1", None, None, "100")]
    assert [tuple(r) for r in S.headline_objectives(spark, golden_dir).collect()] == [(40.0, None, None, None, 40.0, None)]
