"""Streaming ingest jobs for the core and extended profiles.

A payload updates only the windows that contain its readings, no matter how late it arrives. Archive writes are
limited to the affected sensors and days.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from sensorgrid.functions.sql import aliased_columns
from sensorgrid.operators.grid import (
    totals_to_means,
    compute_slot_means,
    compute_slot_totals,
)
from sensorgrid.operators.merge import SLOT_KEY, deduplicate_by_rank
from sensorgrid.operators.shape import grid_types
from sensorgrid.plans.profile_run import ProfileRun
from sensorgrid.runtime import materialize, run_concurrently, repartition_small_scan
from sensorgrid.settings import (
    CORE,
    DEFAULTS,
    EXTENDED,
    WINDOWS,
    FillSettings,
    IngestWindows,
)
from sensorgrid.sinks.archive import BATCH_TYPES
from sensorgrid.sinks.keyed_table import KeyedTable, sensor_shard
from sensorgrid.sinks.reports import report_stats
from sensorgrid.sources import devices, feeds
from sensorgrid.sources.tables import sized_for
from sensorgrid.streaming.runner import AVAILABLE_NOW, TriggerSettings, run_stream
from sensorgrid.streaming.slot_state import SlotState

_WINDOW_KEY = ["sensor", "batch_number"]


def _expand_to_affected_batches(
    updates: DataFrame, run: ProfileRun, state: SlotState
) -> DataFrame:
    """Return every (sensor, window) that shares a batch file with an updated one, since files are rewritten in full.

    Each row includes its ``place_columns`` and an ``is_changed`` flag marking the windows that were updated directly.
    """
    # Wrap city in a struct for a null-safe join key. Sensors without a city share the same batches.
    locations = feeds.with_location(run.registry).selectExpr(
        "sensor", *run.place_columns, "struct(city) AS place"
    )
    changed_windows = updates.selectExpr(*_WINDOW_KEY, "true AS is_changed").distinct()
    batches = (
        changed_windows.join(locations, "sensor")
        .select("place", "batch_number")
        .distinct()
    )
    affected_windows = (
        batches.join(locations, "place")
        .drop("place")
        .join(changed_windows, _WINDOW_KEY, "left")
    )
    return materialize(
        affected_windows.select("*", *aliased_columns(period=state.period)), "touched"
    )


def _rewrite_batches(
    run: ProfileRun, slots: DataFrame, affected_windows: DataFrame
) -> int:
    return run.write_windows(
        materialize(run.fill_windows(slots), "batches"),
        changed=affected_windows.where("is_changed"),
    )


def _read_archive(run: ProfileRun) -> DataFrame:
    return run.archive.read().select(*BATCH_TYPES, *grid_types(run.profile.metrics))


def core_stream_ingest(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    settings: FillSettings = DEFAULTS,
    windows: IngestWindows = WINDOWS,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the record feed's batch files and archive as pages arrive, and return the archive."""
    run = ProfileRun(CORE, spark, tables, output, settings, windows, recurs=True)
    state = SlotState(spark, f"{run.folder}/slots", run.per_window())

    def process_batch(pages: DataFrame, batch_id: int) -> None:
        ingested = run.take_in_pages(repartition_small_scan(pages))

        def update_batch_files() -> int:
            totals = materialize(
                compute_slot_totals(
                    run.with_batch_number(ingested.readings), state.settings
                ),
                "totals",
            )
            _, affected_windows = run_concurrently(
                spark,
                lambda: state.add(totals, batch_id),
                lambda: _expand_to_affected_batches(totals, run, state),
            )
            return _rewrite_batches(
                run,
                totals_to_means(
                    state.totals_of(affected_windows), state.settings, run.place_columns
                ),
                affected_windows,
            )

        file_count, input_counts = run_concurrently(
            spark, update_batch_files, ingested.set_aside
        )
        report_stats(
            spark,
            run.folder,
            f"micro_batch_{batch_id:08d}",
            input=input_counts,
            batch_files=file_count,
        )

    with sized_for(spark, tables, "record_pages"):
        run_stream(
            pace.read(spark, tables, "record_pages"), run.folder, process_batch, pace
        )
    return _read_archive(run)


def _entries_table(run: ProfileRun, state: SlotState) -> KeyedTable:
    """Return the table of highest-precedence device entries per sensor and timestamp, partitioned like ``state``."""
    schema = {
        "sensor": "bigint",
        "ts": "timestamp",
        "batch_number": "bigint",
    } | devices.PRECEDENCE_TYPES
    schema |= dict.fromkeys(EXTENDED.metrics, "double")
    partition_exprs = {"period": state.period, "shard": sensor_shard()}
    return KeyedTable(
        run.spark, f"{run.folder}/device_entries", schema, SLOT_KEY, partition_exprs
    )


def _merge_entries_by_precedence(stored: DataFrame, new: DataFrame) -> DataFrame:
    return deduplicate_by_rank(
        stored.unionByName(new), SLOT_KEY, lowest=devices.PRECEDENCE
    )


def extended_stream_ingest(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    aliases: Mapping[str, str] | None = None,
    settings: FillSettings = DEFAULTS,
    windows: IngestWindows = WINDOWS,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the device and station batch files and archive as payloads arrive, and return the archive.

    Station readings are additive, so only their slot totals are stored. Device entries are stored
    individually because an entry with higher precedence can replace an existing one.
    """
    run = ProfileRun(
        EXTENDED, spark, tables, output, settings, windows, aliases, recurs=True
    )
    state = SlotState(spark, f"{run.folder}/station_slots", run.per_window())
    entries_table = _entries_table(run, state)

    def upsert_device_entries(readings: DataFrame) -> DataFrame:
        readings = materialize(run.with_batch_number(readings), "entries")
        entries_table.upsert(readings, _merge_entries_by_precedence)
        return readings

    def add_station_totals(readings: DataFrame, batch_id: int) -> DataFrame:
        totals = materialize(
            compute_slot_totals(run.with_batch_number(readings), state.settings),
            "totals",
        )
        state.add(totals, batch_id)
        return totals

    def process_batch(payloads: DataFrame, batch_id: int) -> None:
        ingested = run.take_in_payloads(
            *feeds.split_feeds(repartition_small_scan(payloads))
        )
        new_entries, new_totals, input_counts = run_concurrently(
            spark,
            lambda: upsert_device_entries(ingested.by_feed[feeds.DEVICE]),
            lambda: add_station_totals(ingested.by_feed[feeds.STATION], batch_id),
            ingested.set_aside,
        )
        affected_windows = _expand_to_affected_batches(
            new_entries.select(*_WINDOW_KEY).unionByName(
                new_totals.select(*_WINDOW_KEY)
            ),
            run,
            state,
        )
        device_entries = entries_table.read_beside(affected_windows).join(
            affected_windows, _WINDOW_KEY
        )
        device_slots = compute_slot_means(
            device_entries, state.settings, run.place_columns
        )
        station_slots = totals_to_means(
            state.totals_of(affected_windows), state.settings, run.place_columns
        )
        file_count = _rewrite_batches(
            run, device_slots.unionByName(station_slots), affected_windows
        )
        report_stats(
            spark,
            run.folder,
            f"micro_batch_{batch_id:08d}",
            input=input_counts,
            batch_files=file_count,
        )

    stream = feeds.union_feeds(
        pace.read(spark, tables, "device_payloads"),
        pace.read(spark, tables, "station_payloads"),
    )
    with sized_for(spark, tables, "device_payloads", "station_payloads"):
        run_stream(stream, run.folder, process_batch, pace)
    return _read_archive(run)
