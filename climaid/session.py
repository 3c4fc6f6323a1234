"""Spark settings for running the statistics over a full ledger on a cluster.

The statistics read the ledger once or twice with column pruning and filter pushdown,
and every shuffle after that carries partial sums, not lines.  The settings below
size scan splits for large Parquet files, let adaptive execution pick shuffle
partition counts from measured sizes (and split skewed join partitions), and pin the
session time zone so year boundaries of registration times do not depend on where
the driver runs.  The checkpoint folder must be shared storage: jobs keep their
intermediate and published tables under it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Upper bound for the line-level shuffles (typed ledger, imputed table); adaptive
    # execution coalesces the small aggregate shuffles down from it.
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.session.timeZone": "UTC",
}


def cluster_session(app_name: str, checkpoint_dir: str, extra: dict[str, str] | None = None) -> SparkSession:
    """A session with ``CLUSTER_SETTINGS`` and a shared checkpoint folder."""
    builder = SparkSession.builder.appName(app_name).config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in {**CLUSTER_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
