"""Yearly climate aid kept current as ledger lines land.

Ledger deliveries land as Parquet files in a folder.  A Structured Streaming query
reads each new file once, weights its lines and adds them to running yearly sums.
Lines registered years after their statistics year simply update that year: the
state is keyed by statistics year, so it is bounded by the calendar and needs no
watermark to stay small, and no late line is dropped.

Each micro-batch replaces a snapshot table with the complete yearly totals, so a
batch that is retried after a failure writes the same table again; the checkpoint
folder records which files were read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from climaid.config import DEFAULT_METHOD, Methodology
from climaid.plans.lines import climate_lines
from climaid.plans.scopes import aid_scope, yearly_columns
from climaid.schemas import LEDGER


def yearly_climate_aid_stream(
    spark: SparkSession,
    landing: str,
    file_pattern: str | None = None,
    method: Methodology = DEFAULT_METHOD,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming yearly net climate aid (``year, mnok``) over ledger files landing in
    ``landing`` or in folders below it (one per delivery, say); ``file_pattern``
    restricts which file names are read."""
    reader = spark.readStream.schema(LEDGER).option("recursiveFileLookup", "true")
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = climate_lines(reader.parquet(landing), method)
    return yearly_columns(aid_scope(lines, method), {"mnok": "net_climate_nok"})


def start_yearly_climate_aid(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    file_pattern: str | None = None,
    available_now: bool = True,
    method: Methodology = DEFAULT_METHOD,
) -> StreamingQuery:
    """Start the stream, replacing the snapshot table at ``target`` after every batch.

    With ``available_now`` the query reads what has landed and stops; otherwise it
    keeps running and picks up new files as they arrive.
    """
    totals = yearly_climate_aid_stream(spark, landing, file_pattern, method)

    def replace_snapshot(batch: DataFrame, batch_id: int) -> None:
        batch.repartition(1).write.mode("overwrite").parquet(target)  # one row per year

    writer = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(replace_snapshot)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
