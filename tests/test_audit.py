"""Checks of a delivery, on lines made up for the test with results worked out by hand."""

import datetime as dt
from decimal import Decimal

from climaid.plans.audit import contributions_without_share, ledger_quality_audit
from climaid.plans.lines import climate_lines
from climaid.plans.vintages import before_latest_registrations
from climaid.schemas import LEDGER, SHARES

STAMP = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)


def ledger(spark, *changes):
    line = {
        "year": 2020, "agreement_number": "A-1", "agreement_partner": "MULTI-1", "extending_agency": "Ministry", "type_of_flow": "ODA",
        "type_of_agreement": "Standard", "type_of_assistance": "Core contributions to multilat", "adaptation_marker": 0,
        "mitigation_marker": 0, "disbursed_nok": Decimal(1_000_000), "disbursed_mill_nok": 1.0,
        "amounts_extended_1000_nok": Decimal(1000), "registered_at": STAMP,
    }
    return spark.createDataFrame([tuple((line | change).get(name) for name in LEDGER.names) for change in changes], LEDGER)


def test_each_check_counts_its_lines(spark):
    lines = ledger(
        spark, {}, {}, {}, {"type_of_flow": None}, {"adaptation_marker": 3, "mitigation_marker": None},
        {"extending_agency": " norfund"}, {"extending_agency": "Norfund"}, {"disbursed_mill_nok": 1.1, "year": 2021},
        {"disbursed_mill_nok": 1.1, "year": 2021},
    )
    assert {tuple(r) for r in ledger_quality_audit(lines).collect()} == {
        ("repeated_line", 2020, 2, 2.0), ("no_scope", 2020, 1, 1.0), ("no_marker", 2020, 1, 1.0), ("unknown_marker", 2020, 1, 1.0),
        ("fund_spelling", 2020, 1, 1.0), ("amounts_differ", 2021, 2, 2.0), ("repeated_line", 2021, 1, 1.0),
    }
    assert ledger_quality_audit(lines.limit(0)).count() == 0


def test_whole_lines_are_not_shuffled(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with a large ledger
        plan = ledger_quality_audit(ledger(spark, {}, {}))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "Exchange" in plan and "Join" not in plan


def test_reasons_for_a_missing_share(spark):
    lines = ledger(
        spark, {}, {"year": 2021}, {"year": 2021}, {"agreement_partner": "multi-1 "}, {"agreement_partner": "OTHER"},
        {"agreement_partner": None}, {"year": 2013}, {"agreement_partner": "ZERO"},
    )
    shares = spark.createDataFrame([("MULTI-1", 2020, Decimal("0.5")), ("OTHER", 2020, None), ("ZERO", 2020, Decimal(0))], SHARES)
    found = {tuple(r) for r in contributions_without_share(shares, climate_lines(lines)).collect()}
    assert found == {
        ("MULTI-1", 2021, 2, 2.0, "year"), ("multi-1 ", 2020, 1, 1.0, "spelling"), ("OTHER", 2020, 1, 1.0, "partner"),
        (None, 2020, 1, 1.0, "partner"),
    }


def test_the_latest_registration_year_is_taken_in_utc(spark):
    utc = dt.timezone.utc
    stamps = [dt.datetime(2023, 12, 31, 23, 59, 59, tzinfo=utc), dt.datetime(2024, 1, 1, tzinfo=utc), STAMP, None]
    lines = ledger(spark, *[{"registered_at": s} for s in stamps])
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert [r[0] for r in lines.select(before_latest_registrations(lines)).collect()] == [True, False, False, False]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert lines.limit(0).select(before_latest_registrations(lines.limit(0))).count() == 0
