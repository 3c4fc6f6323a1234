"""Incremental yearly totals: files landing in batches, late lines updating an earlier
statistics year; after each batch the snapshot equals the batch statistic over the
files landed so far."""

import os

from pyspark.sql import functions as F

from climaid.plans import scopes
from climaid.plans.lines import climate_lines
from climaid.sources.tables import read_table
from climaid.streaming import start_yearly_climate_aid


def test_stream_updates_earlier_years_as_late_lines_land(spark, small_dir, tmp_path):
    ledger = read_table(spark, small_dir, "ledger")
    first = ledger.where(F.year("registered_at") <= F.col("year"))
    late = ledger.where(F.year("registered_at") > F.col("year"))
    assert late.count() > 0
    landing, target, checkpoint = (str(tmp_path / p) for p in ("landing", "snapshot", "checkpoint"))

    def expected(df):
        return {r.year: r.mnok for r in scopes.earmarked_climate_aid(climate_lines(df)).collect()}

    def snapshot():
        return {r.year: r.mnok for r in spark.read.parquet(target).collect()}

    first.write.parquet(os.path.join(landing, "first"))
    start_yearly_climate_aid(spark, landing, target, checkpoint).awaitTermination()
    assert snapshot() == expected(first)

    late.write.parquet(os.path.join(landing, "late"))
    start_yearly_climate_aid(spark, landing, target, checkpoint).awaitTermination()
    got, want = snapshot(), expected(ledger)
    assert set(got) == set(want)
    for year, value in want.items():
        assert abs(got[year] - value) <= 1e-9 * max(1.0, abs(value))

    # A rerun with nothing new leaves the snapshot as it is.
    start_yearly_climate_aid(spark, landing, target, checkpoint).awaitTermination()
    assert snapshot() == got
