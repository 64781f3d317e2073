"""Streaming upserts that keep the top-ranked row per key. Deduplication is idempotent, so replays are safe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorgrid.functions.times import instant, local_date
from sensorgrid.operators.merge import deduplicate_by_rank, get_latest_rows
from sensorgrid.runtime import (
    materialize,
    resolve_output_folder,
    repartition_small_scan,
)
from sensorgrid.settings import DEFAULTS, WINDOWS, FillSettings, IngestWindows
from sensorgrid.sinks.archive import archive_table
from sensorgrid.sinks.keyed_table import SENSORS_PER_SHARD, KeyedTable, with_shard
from sensorgrid.sources.devices import (
    DEVICE_METRICS,
    PRECEDENCE,
    PRECEDENCE_TYPES,
    deduplicate_entries,
    flatten_history,
)
from sensorgrid.streaming.runner import AVAILABLE_NOW, TriggerSettings, run_stream


def stream_archive_upsert(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    settings: FillSettings = DEFAULTS,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert appended grid rows into a deduplicated archive, keeping the highest ``line_id`` per sensor and slot."""
    output_folder = resolve_output_folder(spark, output)
    archive = archive_table(
        spark, f"{output_folder}/archive", settings, {"line_id": "bigint"}, by_day=True
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        archive.upsert(
            get_latest_rows(batch_df),
            lambda stored_df, updates_df: get_latest_rows(
                stored_df.unionByName(updates_df)
            ),
        )

    run_stream(
        pace.read(spark, tables, "slot_archive"), output_folder, process_batch, pace
    )
    return archive.read()


def stream_device_dedup(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    devices_per_shard: int = SENSORS_PER_SHARD,
    windows: IngestWindows = WINDOWS,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate overlapping histories to one reading per device and timestamp.

    Entries are not filtered to their payload's window, so adjacent fetches can backfill a failed one.
    Each file holds one day for about ``devices_per_shard`` devices, so the file count scales with fleet size.
    """
    output_folder = resolve_output_folder(spark, output)
    column_types = (
        {"device_key": "string", "ts": "timestamp"}
        | PRECEDENCE_TYPES
        | dict.fromkeys(DEVICE_METRICS, "double")
    )
    partition_exprs = {"day": local_date("ts", "UTC"), "shard": "shard"}
    readings_table = KeyedTable(
        spark,
        f"{output_folder}/readings",
        column_types | {"shard": "bigint"},
        ("device_key", "ts"),
        partition_exprs,
    )

    def process_batch(payloads_df: DataFrame, batch_id: int) -> None:
        valid_df = flatten_history(repartition_small_scan(payloads_df)).where(
            f"ts >= {instant(windows.origin)} AND ts <= fetched_at"
        )
        entries_df = materialize(deduplicate_entries(valid_df), "entries")
        sharded_df = with_shard(
            entries_df, "device_key", f"{output_folder}/shards", devices_per_shard
        )
        readings_table.upsert(
            sharded_df,
            lambda stored_df, updates_df: deduplicate_by_rank(
                stored_df.unionByName(updates_df), readings_table.key, lowest=PRECEDENCE
            ),
        )

    run_stream(
        pace.read(spark, tables, "device_payloads"), output_folder, process_batch, pace
    )
    return readings_table.read().drop("entry_no", "shard")
