"""The text operators with production settings, applied to the tables of a data folder.

Each function takes the session and the folder, and returns one row per document or page.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climaid.llm import (
    benchmark_leaks,
    context_tree,
    language,
    personal_data,
    quality,
    repeated_lines,
    sentence_pieces,
    simhash,
    sketches,
    token_records,
    warc,
)
from climaid.sources.tables import read_table
from climaid.sources.workspace import materialise, work_folder


def tokenizer_file(name: str) -> str:
    """A file of the tokenizer folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def web_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and read them back: size, digest and type of every record."""
    folder = work_folder(spark, "archives", uuid.uuid4().hex)
    manifest = warc.write_archives(read_table(spark, data_dir, "pages"), folder, shard_bytes=256 << 20, file_bytes=128 << 20)
    return warc.read_archives(manifest)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, from its text, its declared language and its source."""
    documents = read_table(spark, data_dir, "documents")
    return language.identify(documents.select("doc_id", "text", F.col("lang").alias("declared"), F.col("source").alias("address")))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every web page, from its text, markup, host and address suffix."""
    return language.identify(language.page_evidence(read_table(spark, data_dir, "pages"))).withColumnRenamed("doc_id", "page_id")


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a word model and a context tree, with one in ten held out."""
    return context_tree.score_texts(read_table(spark, data_dir, "documents"), fold_count=10)


def version_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited version of it, and compare them and the next document."""
    return sketches.compare_versions(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates it belongs to."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4)


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of good quality, with one in five labels held out."""
    labels = read_table(spark, data_dir, "labels").withColumnRenamed("quality", "label")
    return quality.score_quality(read_table(spark, data_dir, "documents"), labels, fold_count=5, threshold=0.3)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: spans of the patterns, digested, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    counts = [f"n_{kind}" for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256"), "spans")


def benchmark_leaks_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, and how much it was edited there."""
    return benchmark_leaks.find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records and read them back: place, length and checksum."""
    folder = work_folder(spark, "tokens", uuid.uuid4().hex)
    documents = read_table(spark, data_dir, "documents")
    manifest = token_records.write_token_records(documents, folder, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_records.read_token_records(manifest)


def piece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece tokens of every document, and the SHA-256 of the text that the stored tokens give back."""
    model_file = tokenizer_file("piece_bpe_32k.model")
    stored = materialise(sentence_pieces.encode_texts(read_table(spark, data_dir, "documents"), model_file), "piece-tokens")
    decoded = sentence_pieces.decode_texts(stored, model_file)
    return decoded.select("doc_id", "tokens", "n_tokens", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def shared_lines_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that ten or more documents have: line counts and digest of the rest."""
    left = repeated_lines.without_repeated_lines(read_table(spark, data_dir, "documents"), min_documents=10)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
