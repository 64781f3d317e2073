"""Helpers for running a streaming query with a ``foreachBatch`` handler."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sensorgrid.runtime import scratch_scope
from sensorgrid.sources.tables import stream_table


@dataclass(frozen=True)
class TriggerSettings:
    """Trigger and rate limit settings for a streaming query.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch.
        poll_seconds: Processing-time trigger interval. If None, process all available files and then stop.
    """

    files_per_batch: int = 1000
    poll_seconds: int | None = None

    def read(self, spark: SparkSession, tables: str, name: str) -> DataFrame:
        return stream_table(spark, tables, name, self.files_per_batch)


AVAILABLE_NOW = TriggerSettings()


def run_stream(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    pace: TriggerSettings,
    mode: str = "append",
) -> None:
    """Call ``process_batch(batch_df, batch_id)`` for each micro-batch, checkpointing to ``<folder>/progress``.

    After a restart, the last micro-batch may be replayed with the same rows and batch ID, so the
    handler must be idempotent.
    """
    spark = stream.sparkSession

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            process_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": f"{pace.poll_seconds} seconds"}
        if pace.poll_seconds
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(process_batch_with_cleanup)
        .trigger(**trigger)
    )
    query = writer.option("checkpointLocation", f"{folder}/progress").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
