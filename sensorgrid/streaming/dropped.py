"""Quarantine for invalid stream readings. Every dropped reading is stored with its reason and counted."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sensorgrid.functions.sql import case_when
from sensorgrid.functions.times import micros_between
from sensorgrid.runtime import read_parquet_or_empty, write_parquet_atomically
from sensorgrid.settings import IngestWindows
from sensorgrid.sinks.reports import count_by, report_stats


def drop_reason(windows: IngestWindows, **extra_conditions: str) -> str:
    """Return a SQL expression for a reading's drop reason, which is null for valid readings.

    ``extra_conditions`` maps additional reasons to their SQL conditions.
    """
    is_future = (
        f"{micros_between('received_at', 'ts')} > {windows.pause_minutes * 60_000_000}L"
    )
    return case_when(
        {
            "bad_time": "ts IS NULL",
            "no_sensor": "sensor IS NULL",
            "future": is_future,
            **extra_conditions,
        }
    )


def quarantine_dropped_readings(
    flagged_readings: DataFrame, folder: str, batch_id: int
) -> None:
    """Idempotently write a micro-batch's rows with a non-null ``reason`` to ``dropped`` and report counts by reason."""
    spark = flagged_readings.sparkSession
    path = f"{folder}/dropped/micro_batch={batch_id}"
    write_parquet_atomically(flagged_readings.where("reason IS NOT NULL"), path)
    counts = count_by(
        read_parquet_or_empty(spark, path, {"reason": "string"}), "reason"
    )
    report_stats(spark, folder, f"micro_batch_{batch_id:08d}", dropped=counts)
