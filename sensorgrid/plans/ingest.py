"""Idempotent ingestion jobs that turn stored payloads into gap-filled batch files and archives.

A run filtered by time range or location parses only the payloads that are new to its output folder and those that
contain matching readings.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sensorgrid.operators.provenance import TALLY, count_outcomes, with_outcome_counts
from sensorgrid.operators.shape import grid_types, to_output_schema
from sensorgrid.plans.profile_run import ProfileRun
from sensorgrid.runtime import run_concurrently, new_scratch_path, scratch_scope, store
from sensorgrid.settings import (
    CORE,
    DEFAULTS,
    EXTENDED,
    WINDOWS,
    FillSettings,
    IngestWindows,
)
from sensorgrid.sinks.reports import report_stats
from sensorgrid.sources.tables import sized_for


def _build_window_batches(
    run: ProfileRun,
    start: datetime | None,
    end: datetime | None,
    city: str | None = None,
    country: str | None = None,
) -> DataFrame:
    result_path = new_scratch_path(run.spark, "batches")

    def fill_and_write() -> tuple[DataFrame, int]:
        filled = store(run.fill_windows(run.window_slots(intake.readings)), result_path)
        return filled, run.write_windows(filled)

    with scratch_scope(run.spark), sized_for(run.spark, run.tables, *run.feed_tables):
        # Expand the range to window boundaries so a partial window never overwrites a complete window's file.
        intake = run.take_in(
            start and run.windows.floor(start),
            end and run.windows.ceil(end),
            city,
            country,
        )
        (filled, file_count), input_stats = run_concurrently(
            run.spark, fill_and_write, intake.set_aside
        )
    report_stats(
        run.spark,
        run.folder,
        "window_batches",
        input=input_stats,
        batch_files=file_count,
    )
    return filled


def _backfill(
    run: ProfileRun,
    start: datetime | None,
    end: datetime | None,
    city: str | None = None,
    country: str | None = None,
) -> DataFrame:
    result_path = new_scratch_path(run.spark, "history")
    metrics = run.profile.metrics

    def fill_and_store() -> DataFrame:
        grid = with_outcome_counts(run.fill_history(intake.readings), metrics)
        return store(
            to_output_schema(grid, run.settings, keep=["city", TALLY]), result_path
        )

    with scratch_scope(run.spark), sized_for(run.spark, run.tables, *run.feed_tables):
        intake = run.take_in(start, end, city, country)
        filled, input_stats = run_concurrently(
            run.spark, fill_and_store, intake.set_aside
        )
        _, cell_counts = run_concurrently(
            run.spark,
            lambda: run.archive.upsert(
                filled.selectExpr("*", "NULL AS batch_number"), in_runs=True
            ),
            lambda: count_outcomes(filled, metrics),
        )
    report_stats(
        run.spark, run.folder, "backfill", input=input_stats, cells=cell_counts
    )
    return filled.select(*grid_types(metrics))


def core_window_batches(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    start: datetime | None = None,
    end: datetime | None = None,
    city: str | None = None,
    country: str | None = None,
    settings: FillSettings = DEFAULTS,
    windows: IngestWindows = WINDOWS,
) -> DataFrame:
    """Convert record-feed pages to one gap-filled CSV batch per city and window, filling each window independently.

    Every window that overlaps ``[start, end)`` is processed in full. Records are assigned
    to windows by event time, regardless of which page they came from.
    """
    run = ProfileRun(
        CORE, spark, tables, output, settings, windows, recurs=start is not None
    )
    return _build_window_batches(run, start, end, city, country)


def extended_window_batches(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    start: datetime | None = None,
    end: datetime | None = None,
    aliases: Mapping[str, str] | None = None,
    settings: FillSettings = DEFAULTS,
    windows: IngestWindows = WINDOWS,
) -> DataFrame:
    """Convert device and station payloads to one gap-filled, 16-metric CSV batch per city and window.

    ``aliases`` maps alternative station header spellings to their canonical names.
    """
    run = ProfileRun(
        EXTENDED,
        spark,
        tables,
        output,
        settings,
        windows,
        aliases,
        recurs=start is not None,
    )
    return _build_window_batches(run, start, end)


def core_backfill(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    start: datetime | None = None,
    end: datetime | None = None,
    city: str | None = None,
    country: str | None = None,
    settings: FillSettings = DEFAULTS,
    windows: IngestWindows = WINDOWS,
) -> DataFrame:
    """Rebuild the record feed's archive from its full history in a single run.

    All four tiers apply here, whereas a single window is too short to correlate sensors or detect an outage.
    """
    return _backfill(
        ProfileRun(CORE, spark, tables, output, settings, windows),
        start,
        end,
        city,
        country,
    )


def extended_backfill(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    start: datetime | None = None,
    end: datetime | None = None,
    aliases: Mapping[str, str] | None = None,
    settings: FillSettings = DEFAULTS,
    windows: IngestWindows = WINDOWS,
) -> DataFrame:
    """Rebuild the device and station archive from the full history. Donors can come from either feed."""
    return _backfill(
        ProfileRun(EXTENDED, spark, tables, output, settings, windows, aliases),
        start,
        end,
    )
