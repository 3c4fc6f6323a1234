"""Published tables kept current from deliveries, releases that change at once, exports with decimal commas,
share tables that grow while they are read, and nearest spellings.  All names and amounts are made up."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from climaid.functions.expressions import number_from_comma_text
from climaid.operators.nearest import nearest_values
from climaid.plans import deliveries
from climaid.plans.audit import repeated_rows
from climaid.plans.fund import fund_table
from climaid.plans.imputed import imputed_multilateral_total
from climaid.schemas import LEDGER
from climaid.sources.tables import read_table


@pytest.fixture(scope="module")
def inputs(spark, small_dir):
    cim, capitalisation = (read_table(spark, small_dir, t) for t in ("cim_agreements", "capitalisation_agreements"))
    return cim, capitalisation, read_table(spark, small_dir, "imputed_shares").select("agreement_partner", "year", "share")


def rows_of(table):
    return sorted((tuple(r) for r in table.select("table_name", "row_label", "year", "value").collect()), key=str)


def test_a_run_that_stops_leaves_the_earlier_tables(spark, small_dir, inputs, tmp_path, monkeypatch):
    ledger, root = read_table(spark, small_dir, "ledger"), str(tmp_path)
    with pytest.raises(FileNotFoundError):
        deliveries.current_tables(spark, root)
    deliveries.take_in_delivery(spark, root, ledger.where("year < 2020"), *inputs)
    before, later = rows_of(deliveries.current_tables(spark, root)), ledger.where("year >= 2020")

    def stop(*_):
        raise RuntimeError("stopped")

    for step in ("write_wide_tables", "switch_to"):
        with monkeypatch.context() as patched, pytest.raises(RuntimeError):
            patched.setattr(deliveries, step, stop)
            deliveries.take_in_delivery(spark, root, later, *inputs)
        assert rows_of(deliveries.current_tables(spark, root)) == before
    deliveries.take_in_delivery(spark, root, later, *inputs)
    assert len(rows_of(deliveries.current_tables(spark, root))) > len(before)


def test_equal_deliveries_count_once_unless_named(spark, inputs, tmp_path):
    line = {
        "year": 2020, "type_of_flow": "ODA", "type_of_agreement": "Standard", "mitigation_marker": 2, "disbursed_nok": Decimal(1_000_000),
        "disbursed_mill_nok": 1.0, "amounts_extended_1000_nok": Decimal(1000), "agreement_number": "A-1",
    }
    delivery = spark.createDataFrame([tuple(line.get(c) for c in LEDGER.names)], LEDGER)
    for root, names, expected in ((tmp_path / "a", (None, None), 1.0), (tmp_path / "b", ("May", "June", "May"), 2.0)):
        for name in names:
            deliveries.take_in_delivery(spark, str(root), delivery, *inputs, name=name)
        found = {r[:3]: r[3] for r in rows_of(deliveries.current_tables(spark, str(root)))}
        assert found["oda_climate", "Earmarked climate aid (ex. Norfund)", 2020] == expected


def test_a_digest_tells_nulls_from_values(spark):
    one, other = (spark.createDataFrame([row], "a string, b string") for row in (("x", None), (None, "x")))
    assert deliveries.delivery_digest(one) != deliveries.delivery_digest(other)
    assert deliveries.delivery_digest(one) == deliveries.delivery_digest(one.select("b", "a"))


# Exports with decimal commas


def test_numbers_with_decimal_commas(spark):
    texts = {"1.234,5": "1234.5", "-12,75": "-12.75", "1.234": "1234", "1,5": "1.5", "12 345 678,01": "12345678.01", " 7 ": "7", "−3": "-3", None: None}
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in frame.select(number_from_comma_text(F.col("t"))).collect()] == list(texts.values())
    for wrong in ("1.5", "1,234.5", "12.34.567", "abc", "1,", ""):
        with pytest.raises(Exception, match="decimal comma"):
            spark.createDataFrame([(wrong,)], "t string").select(number_from_comma_text(F.col("t"))).collect()


# A share table that grows


# Nearest spellings and repeated rows


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_values_equal_a_comparison_with_all(spark):
    pick = random.Random(2)

    def word(letters="abé日"):
        return "".join(pick.choice(letters) for _ in range(pick.randrange(12)))

    values = [("f", v, pick.randrange(1, 4)) for v in sorted({word() for _ in range(60)})] + [("g", "only", 1)]
    entries = [("f", word(pick.choice(["abé日", "abxyz"]))) for _ in range(50)] + [("g", "o"), ("h", "no values"), ("f", "q" * 40)]
    expected = set()
    for field, entry in set(entries):
        near = sorted((edits(entry, v), -n, v) for f, v, n in values if f == field)
        count = sum(d == near[0][0] for d, _, _ in near) if near else None
        expected.add((field, entry, near[0][2], near[0][0], count) if near else (field, entry, None, None, None))
    assert {d for *_, d, _ in expected} >= {0, 1, 2, 3}
    tables = spark.createDataFrame(entries, "field string, entry string"), spark.createDataFrame(values, "field string, value string, n_lines long")
    found = nearest_values(*tables, block_rows=7).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert nearest_values(tables[0].limit(0), tables[1]).count() == 0


def test_repeated_rows_are_counted_beyond_the_first(spark):
    rows = spark.createDataFrame([(1, None), (1, None), (1, None), (None, 1), (2, 2), (2, 2), (3, 3)], "a int, b int")
    assert {tuple(r) for r in repeated_rows(rows).collect()} == {(1, None, 2), (2, 2, 1)}


def test_rows_are_repeated_only_if_all_columns_are_equal(spark):
    first, second = (dt.datetime(2023, 10, 29, hour, 30, tzinfo=dt.timezone.utc) for hour in (0, 1))  # both 02:30 in Oslo
    rows = [("a", "1:b", 0.0, first), ("a1:", "b", 0.0, first), ("a", "1:b", 0.0, second), (None, "-", 0.0, first), ("-", None, 0.0, first)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Oslo")
        table = spark.createDataFrame([*rows, ("a", "1:b", -0.0, first)], "a string, b string, c double, d timestamp")
        assert [tuple(r) for r in repeated_rows(table).select("a", "b", "copies").collect()] == [("a", "1:b", 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
