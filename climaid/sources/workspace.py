"""Where jobs keep intermediate and published tables.

Jobs write to the shared folder the cluster names in ``spark.checkpoint.dir``; a
machine-local folder would vanish with the executor that wrote it.  Only a local
session without that setting (a test, a laptop) gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh temporary folder only for a
    local session that has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running climate jobs")
        configured = tempfile.mkdtemp(prefix="climaid-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the checkpoint root for a job's tables."""
    root = checkpoint_root(spark).rstrip("/")
    return "/".join([root, "climaid", *[p.strip("/") for p in parts]])


def materialise(df: DataFrame, name: str = "intermediate") -> DataFrame:
    """Store a reused intermediate as a table in the shared folder and read it back,
    cutting its lineage.

    Used for aggregates that several steps read, so that losing an executor re-reads
    the stored rows instead of computing them again.  Writing the table is a single job
    (a checkpoint would compute the plan twice unless cached first).  Each call writes a
    new folder; nothing is overwritten or removed.
    """
    spark = df.sparkSession
    path = work_folder(spark, "intermediate", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
