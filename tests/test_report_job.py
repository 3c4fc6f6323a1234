"""The report job reads published tables, never the ledger, and can run again."""

import os

import climaid.statistics as S
from climaid.plans.report_job import publish_report
from climaid.sources.tables import read_table

from data import data_root


def test_report_needs_only_published_tables_and_replaces_its_datasets(spark, tmp_path):
    folder = os.path.join(data_root(), "sf0.001")
    S.climate_tables_publish(spark, folder)
    published = f"{S.run_folder(spark, folder, 'climate_tables_publish')}/published"
    extract = read_table(spark, folder, "oda_oof_extract")
    first = sorted(map(str, publish_report(spark, published, extract, str(tmp_path)).collect()))
    again = publish_report(spark, published, extract, str(tmp_path))
    assert sorted(map(str, again.collect())) == first
    assert len(os.listdir(tmp_path)) == 11
    assert all(str(tmp_path) in file for file in again.inputFiles())
