"""Readers and writers: ledger deliveries, the semicolon list, the share table over
JDBC (an in-process Derby database, no server) and published tables."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from climaid.sources.publish import publish_wide

EXPORT_HEADERS = [
    "Year", "Agreement number", "Agreement title", "Agreement partner", "Extending agency", "Type of Flow",
    "Type of agreement", "Type of assistance", "Recipient country", "Recipient region", "Main sector",
    "Adaptation marker", "Mitigation marker", "Disbursed (NOK)", "Disbursed (mill NOK)",
    "Amounts extended (1000 NOK)", "Registered at",
]

ROWS = [
    (2021, "AAA-21/0001", "Title, with comma", "Partner ", "Agency", "ODA", "Standard", "Bilateral", "Ländø",
     None, "Energy", 2, None, Decimal("1234567.89"), 1.23456789, Decimal("-12.34567"), dt.datetime(2022, 3, 1, 12)),
    (2021, "AAA-21/0001", "Title, with comma", "Partner ", "Agency", "ODA", "Standard", "Bilateral", "Ländø",
     None, "Energy", 2, None, Decimal("1234567.89"), 1.23456789, Decimal("-12.34567"), dt.datetime(2022, 3, 1, 12)),
    (2015, None, None, None, None, None, None, None, None, None, None, None, None,
     Decimal("-5.00"), -0.000005, Decimal("0.00000"), dt.datetime(2019, 1, 1)),
]


def test_publish_wide_orders_labels_and_years(spark, tmp_path):
    long = spark.createDataFrame(
        [("B", 2015, 2.0), ("A", 2014, 1.0), ("A", 2015, None), ("B", 2014, 3.0)], "label string, year int, v double"
    )
    path = str(tmp_path / "wide")
    publish_wide(long, path, "label", "v", ["A", "B"])
    stored = spark.read.parquet(path)
    assert stored.columns == ["label", "2014", "2015"]
    assert [tuple(r) for r in stored.collect()] == [("A", 1.0, None), ("B", 3.0, 2.0)]
    publish_wide(long.where("label = 'A'"), path, "label", "v", ["A", "B"])
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [("A", 1.0, None)]
