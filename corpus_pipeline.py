"""Prepare a document table for training: known languages, no near duplicates, no benchmark
items, no personal data, and tokens.

Every stage takes what the one before it kept; ``run`` stores each stage's result in the shared
folder and reads it again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climaid.llm.benchmark_leaks import without_leaks
from climaid.llm.language import in_known_language
from climaid.llm.personal_data import mask_personal_data
from climaid.llm.queries import tokenizer_file
from climaid.llm.sentence_pieces import encode_texts
from climaid.llm.simhash import keep_first
from climaid.sources.tables import read_table
from climaid.sources.workspace import materialise


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return in_known_language(docs)


def near_duplicates_dropped(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates."""
    return keep_first(docs, shingle_words=4, max_distance=4)


def benchmark_items_dropped(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def personal_data_masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return mask_personal_data(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts that are left."""
    return encode_texts(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("language", known_languages),
    ("near duplicates", near_duplicates_dropped),
    ("benchmark items", benchmark_items_dropped),
    ("personal data", personal_data_masked),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder: doc_id, tokens and n_tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
