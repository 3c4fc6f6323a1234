"""The corpus pipeline on made-up documents."""

import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

from rows import odd_rows, prose, table

import corpus_pipeline


def test_stages_take_effect_and_keep_clean_documents(spark, tmp_path):
    item = "".join(chr(97 + i * i % 23) + " " * (i % 6 == 5) for i in range(150))
    rows = [(i, prose(i, 200 + i), "en", "s", 0, None, None) for i in range(100, 130)]
    rows += [(300, prose(100, 200 + 100), "en", "s", 0, None, None), (301, prose(77, 90) + item, "en", "s", 0, None, None)]
    table(spark, rows + odd_rows()).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(range(100, 130)) <= set(kept) and not {300, 301, 5} & set(kept)
    assert all(len(r.tokens) == r.n_tokens for r in kept.values())


def test_pipeline_on_an_empty_table(spark, nothing, tmp_path):
    nothing.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
