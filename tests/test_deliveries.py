"""Deliveries as other programs write them, ledgers in several files, and figures carried forward,
with results worked out by hand.  Names and amounts are made up."""

import csv
import datetime as dt
from decimal import Decimal

import pytest

import climaid.statistics as S
from climaid.plans.fund import RENEWABLE_SECTOR, fund_renewable_share
from climaid.plans.imputed import shares_carried_forward
from climaid.plans.lines import climate_lines
from climaid.plans.vintages import climate_aid_vintages
from climaid.schemas import LEDGER
from climaid.sources.publish import read_csv_table, write_csv_table


def ledger(spark, rows):
    """Ledger rows from the given columns; the others are null."""
    data = [tuple({"type_of_flow": "ODA", "type_of_agreement": "Standard", **r}.get(c) for c in LEDGER.fieldNames()) for r in rows]
    return spark.createDataFrame(data, LEDGER)


def line(year, registered, nok, **more):
    return {
        "year": year, "registered_at": dt.datetime(registered, 6, 1), "disbursed_nok": Decimal(nok), "disbursed_mill_nok": nok / 1e6,
        "amounts_extended_1000_nok": Decimal(nok) / 1000, "type_of_assistance": "Bilateral", "mitigation_marker": 2, "adaptation_marker": 0, **more,
    }


def test_text_with_line_breaks_and_quotes_is_written_and_read_back(spark, tmp_path):
    rows = spark.createDataFrame([(1, 'a "b", c'), (2, "two\nlines"), (3, None)], "n int, t string")
    write_csv_table(rows, str(tmp_path / "t"))
    assert sorted(read_csv_table(spark, str(tmp_path / "t"), rows.schema, multi_line=True).collect()) == sorted(rows.collect())


@pytest.mark.parametrize("files", [1, 3])
def test_stream_equals_the_batch_for_a_ledger_of_several_files(spark, tmp_path, files):
    rows = ledger(spark, [line(2015 + i % 4, 2019, 1000 * i) for i in range(1, 40)])
    rows.repartition(files).write.parquet(str(tmp_path / "ledger.parquet"))
    stream = S.earmarked_climate_aid_stream(spark, str(tmp_path)).collect()
    assert stream == S.earmarked_climate_aid(spark, str(tmp_path)).select("year", "mnok").collect() and len(stream) == 4


def test_years_without_registrations_keep_the_last_figure(spark):
    rows = [line(2018, 2018, 1_000_000), line(2018, 2020, 2_000_000), line(2019, 2022, 5_000_000)]
    found = {(r.year, r.registered_by): (r.mnok, r.lines_registered) for r in climate_aid_vintages(climate_lines(ledger(spark, rows))).collect()}
    assert found == {(2018, 2018): (1.0, 1), (2018, 2019): (1.0, 1), (2018, 2020): (3.0, 2), (2018, 2021): (3.0, 2), (2018, 2022): (3.0, 2), (2019, 2022): (5.0, 1)}


def test_provisional_shares_take_the_latest_final_one(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [
        ("P", 2020, "0.1", False, day), ("P", 2021, "0.2", False, day), ("P", 2021, "0.3", False, day + dt.timedelta(1)), ("P", 2022, None, False, day),
        ("P", 2023, "0.9", True, day), ("P", 2024, None, True, day), ("Q", 2023, "0.4", True, day), (None, 2020, "0.5", False, day), (None, 2023, "0.6", True, day),
    ]
    table = spark.createDataFrame([(p, y, s and Decimal(s), v, t) for p, y, s, v, t in rows], "agreement_partner string, year int, share decimal(9,6), provisional boolean, loaded_at timestamp")
    found = sorted((str(r.agreement_partner), r.year, r.share and float(r.share), r.share_year) for r in shares_carried_forward(table).where("provisional").collect())
    assert found == [("None", 2023, 0.6, 2023), ("P", 2023, 0.3, 2021), ("P", 2024, 0.3, 2021), ("Q", 2023, 0.4, 2023)]


def test_only_renewable_energy_counts_in_the_renewable_share(spark):
    fund = {"extending_agency": "Norfund", "type_of_flow": "OOF"}
    rows = [
        line(2018, 2018, 4_000_000, main_sector=RENEWABLE_SECTOR, **fund), line(2018, 2018, 6_000_000, main_sector="Banking", **fund),
        line(2020, 2020, 10_000_000, main_sector=None, **fund),
    ]
    none = spark.createDataFrame([], "agreement_number string")
    found = fund_renewable_share(climate_lines(ledger(spark, rows)), none).orderBy("year").collect()
    assert list(map(tuple, found)) == [(2018, 10.0, 4.0, 0.0), (2020, 10.0, 0.0, 0.2)]
