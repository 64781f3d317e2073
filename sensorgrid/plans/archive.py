"""Archive maintenance: deduplication, replay, export and inventory.

Deduplication, replay and late-data merges all update the same deduplicated table, ``<output>/archive``, and build
on each other's results. They never modify their input, so an interrupted job loses no data and can be rerun to finish.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sensorgrid.functions.names import batch_file_name, monthly_file_name
from sensorgrid.functions.sql import with_pushdown_barrier, count_true, aliased_columns
from sensorgrid.functions.times import (
    HOUR_SECONDS,
    WEEK_SECONDS,
    bucket,
    local_date,
    micros_between,
    format_month,
)
from sensorgrid.operators.chain import fill_gaps
from sensorgrid.operators.grid import HAS_KEY, filter_time_range
from sensorgrid.operators.merge import SLOT_KEY, get_latest_rows
from sensorgrid.operators.networks import sensor_cities
from sensorgrid.operators.ordered import (
    with_window_columns,
    explode_range_in_chunks,
    next_non_null,
)
from sensorgrid.operators.shape import grid_types
from sensorgrid.plans.filling import fill_readings
from sensorgrid.runtime import materialize, resolve_output_folder, run_concurrently
from sensorgrid.settings import (
    CORE,
    DEFAULTS,
    WINDOWS,
    FillSettings,
    IngestWindows,
    get_profile,
)
from sensorgrid.sinks import csv_files
from sensorgrid.sinks.archive import (
    SENSOR_MONTH_KEY,
    MergedArchive,
    append_by_month,
    archive_table,
    read_by_month,
    seed_by_month,
    with_month,
)
from sensorgrid.sources.inputs import read_readings_and_registry
from sensorgrid.sources.tables import read_table, sized_for


def _merge_new_rows(
    spark: SparkSession,
    tables: str,
    output: str | None,
    settings: FillSettings,
    new_rows: DataFrame,
) -> DataFrame:
    archive = MergedArchive(spark, resolve_output_folder(spark, output), settings)
    return archive.update(read_table(spark, tables, "slot_archive"), new_rows)


def dedup_archive(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    settings: FillSettings = DEFAULTS,
) -> DataFrame:
    """Deduplicate the append-only archive, keeping the latest row per sensor and slot and counting its copies."""
    archive = MergedArchive(spark, resolve_output_folder(spark, output), settings)
    return archive.repair(read_table(spark, tables, "slot_archive"))


def replay_range(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    start: datetime,
    end: datetime,
    settings: FillSettings = DEFAULTS,
) -> DataFrame:
    """Rerun gap filling on the readings from ``start`` up to ``end`` and upsert the results into the archive."""
    readings, registry = read_readings_and_registry(spark, tables)
    replayed = fill_gaps(filter_time_range(readings, start, end), registry, settings)
    return _merge_new_rows(spark, tables, output, settings, replayed)


def merge_late_readings(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    settings: FillSettings = DEFAULTS,
    windows: IngestWindows = WINDOWS,
) -> DataFrame:
    """Rerun gap filling only for windows where a sensor has late readings, and upsert the results into the archive."""
    readings = read_table(spark, tables, "readings").where(HAS_KEY)
    readings = readings.select("*", *aliased_columns(batch_number=windows.number("ts")))
    join_key = ["sensor", "batch_number"]
    late_windows = materialize(
        readings.where(windows.is_late("ts", "received_at"))
        .select(*join_key)
        .distinct(),
        "late",
    )
    window_settings = settings.but(
        scope=("batch_number",), scope_minutes=windows.minutes
    )
    refilled = fill_gaps(readings.join(late_windows, join_key), None, window_settings)
    return _merge_new_rows(
        spark, tables, output, settings, refilled.drop("batch_number")
    )


def _describe_files(
    spark: SparkSession, root: str, settings: FillSettings
) -> DataFrame:
    """Read the CSV files under ``root`` and return summary statistics for each file."""
    return (
        csv_files.read_csv_files(spark, root, settings)
        .groupBy("file_path")
        .agg(
            *aliased_columns(
                row_count="count(*)",
                sensors="count(DISTINCT sensor)",
                first_ts="min(ts)",
                last_ts="max(ts)",
                empty_cells=f"sum({count_true(f'{metric} IS NULL' for metric in settings.metrics)})",
            )
        )
    )


def write_batches(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    settings: FillSettings = DEFAULTS,
    windows: IngestWindows = WINDOWS,
) -> DataFrame:
    """Export the archive as one CSV per city and window, then read the files back and return per-file statistics."""
    root = f"{resolve_output_folder(spark, output)}/batches"
    archive = filter_time_range(
        read_table(spark, tables, "slot_archive"), windows.origin, None
    )
    cities = sensor_cities(read_table(spark, tables, "sensor_registry"))

    def assign_batches(rows: DataFrame) -> DataFrame:
        return rows.join(cities, "sensor").select(
            "*", *aliased_columns(batch_number=windows.number("ts"))
        )

    rows = csv_files.with_window_bounds(
        assign_batches(get_latest_rows(archive)), windows
    )
    csv_files.write_batch_files(rows, root, CORE, settings)
    batches = csv_files.with_window_bounds(
        assign_batches(archive).select("city", "batch_number").distinct(), windows
    )
    name_expr = batch_file_name(
        CORE.batch_prefix, "batch_number", "window_start", "window_end"
    )
    path_expr = with_pushdown_barrier(csv_files.batch_path("city", name_expr))
    batch_files = batches.select(
        "city",
        "batch_number",
        *aliased_columns(file_name=name_expr, file_path=path_expr),
    )
    return batch_files.join(_describe_files(spark, root, settings), "file_path").drop(
        "file_path"
    )


def write_sensor_months(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    profile: str | None = None,
    settings: FillSettings = DEFAULTS,
) -> DataFrame:
    """Export one CSV per sensor and local month, then read the files back and return per-file statistics.

    The source is ``slot_archive`` or, if ``profile`` (core or extended) is given, the archive that the
    ingest jobs maintain in ``output``. Files are written to ``monthly`` under the output or profile folder.
    """
    folder = resolve_output_folder(spark, output)
    if profile is None:
        rows = get_latest_rows(read_table(spark, tables, "slot_archive"))
    else:
        folder = f"{folder}/{profile}"
        settings = settings.but(metrics=get_profile(profile).metrics)
        rows = archive_table(spark, f"{folder}/archive", settings).read()
    csv_files.write_monthly_files(
        csv_files.with_monthly_path(rows, settings.zone), f"{folder}/monthly", settings
    )
    return _describe_files(spark, f"{folder}/monthly", settings)


def append_sensor_months(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    settings: FillSettings = DEFAULTS,
) -> DataFrame:
    """Append gap-filled readings to an append-only archive and return before and after row counts per sensor and month.

    The archive is ``<output>/appended``. A new one is seeded from ``slot_archive``, even after an interrupted run.
    Appending is cheap because it skips the merge, but it is not idempotent: running it twice adds the rows twice.
    """
    path = f"{resolve_output_folder(spark, output)}/appended"
    column_types = grid_types(settings.metrics)

    def count_by_month(rows: DataFrame, count_col: str) -> DataFrame:
        # Aggregate first so each month is formatted once per sensor rather than once per row.
        monthly_counts = rows.groupBy(
            "sensor",
            *aliased_columns(
                month=f"trunc({local_date('ts', settings.zone)}, 'month')"
            ),
        ).count()
        return monthly_counts.groupBy(
            "sensor", *aliased_columns(local_month=format_month("month"))
        ).agg(*aliased_columns({count_col: "sum(count)"}))

    def seed_and_count_rows() -> DataFrame:
        existing_rows = read_table(spark, tables, "slot_archive")
        if not seed_by_month(existing_rows, path, list(column_types), settings.zone):
            existing_rows = read_by_month(spark, path, column_types)
        return materialize(count_by_month(existing_rows, "rows_before"), "counts")

    with sized_for(spark, tables, "readings", "slot_archive"):
        counts_before, filled = run_concurrently(
            spark,
            seed_and_count_rows,
            lambda: fill_readings(spark, tables, settings=settings),
        )
        append_by_month(filled, path, list(column_types), settings.zone)
    counts = (
        count_by_month(read_by_month(spark, path, column_types), "rows_after")
        .join(counts_before, SENSOR_MONTH_KEY, "left")
        .join(count_by_month(filled, "rows_added"), SENSOR_MONTH_KEY, "left")
        .fillna(0)
    )
    archive_name = aliased_columns(archive_name=monthly_file_name(*SENSOR_MONTH_KEY))
    return counts.select(
        *SENSOR_MONTH_KEY, *archive_name, "rows_before", "rows_added", "rows_after"
    )


def sensor_month_counts(
    spark: SparkSession, tables: str, *, settings: FillSettings = DEFAULTS
) -> DataFrame:
    """Count archive rows, distinct slots, conflicting slots and rows by source label, per sensor and local month."""
    labels = {
        "raw_rows": "raw",
        "interpolated_rows": "interpolated",
        "spatial_rows": "spatial",
        "climatology_rows": "climatology",
        "down_rows": "sensor_down",
    }
    value_struct = f"struct(data_source, {', '.join(settings.metrics)})"
    slot_stats = (
        read_table(spark, tables, "slot_archive")
        .groupBy(*SLOT_KEY)
        .agg(
            *aliased_columns(
                {
                    name: f"count_if(data_source = '{label}')"
                    for name, label in labels.items()
                },
                copies="count(*)",
                differ=f"min({value_struct}) < max({value_struct})",
            )
        )
    )
    return (
        with_month(slot_stats, settings.zone)
        .groupBy(*SENSOR_MONTH_KEY)
        .agg(
            *aliased_columns(
                row_count="sum(copies)",
                slots="count(*)",
                conflicting_slots="count_if(differ)",
            ),
            *aliased_columns({name: f"sum({name})" for name in labels}),
        )
    )


def archive_holes(
    spark: SparkSession, tables: str, *, settings: FillSettings = DEFAULTS
) -> DataFrame:
    """Find the time gaps in each sensor's archive and count the readings available to backfill them."""
    slot_micros = f"{settings.slot_seconds * 1_000_000}L"
    slots = read_table(spark, tables, "slot_archive").select(*SLOT_KEY).distinct()
    gaps = (
        with_window_columns(
            slots,
            ["sensor"],
            "ts",
            bucket("ts", WEEK_SECONDS),
            hole_end=next_non_null("ts"),
        )
        .where(f"{micros_between('ts', 'hole_end')} > {slot_micros}")
        .select(
            "sensor",
            *aliased_columns(
                hole_start=f"timestamp_micros(unix_micros(ts) + {slot_micros})"
            ),
            "hole_end",
        )
    )
    # Hourly buckets turn the range join into an equi-join and spread even one sensor's readings across partitions.
    first_hour, last_hour = (
        bucket(bound, HOUR_SECONDS) for bound in ("hole_start", "hole_end")
    )
    exploded_gaps = explode_range_in_chunks(
        gaps, first_hour, last_hour, "hour", settings.block_slots, ["sensor"]
    )
    readings = read_table(spark, tables, "readings").select(
        "sensor", "ts", *aliased_columns(hour=bucket("ts", HOUR_SECONDS))
    )
    gap_key = ["sensor", "hole_start", "hole_end"]
    gap_hours = materialize(exploded_gaps, "holes")
    matched_readings = (
        readings.join(gap_hours, ["sensor", "hour"])
        .where("ts >= hole_start AND ts < hole_end")
        .select(*gap_key, "ts")
    )
    reading_counts = (
        gap_hours.select(*gap_key)
        .unionByName(matched_readings, allowMissingColumns=True)
        .groupBy(*gap_key)
        .agg(*aliased_columns(reading_count="count(ts)"))
    )
    missing_slots = f"({micros_between('hole_start', 'hole_end')} + {slot_micros} - 1) div {slot_micros}"
    return reading_counts.select(
        *gap_key, *aliased_columns(missing_slots=missing_slots), "reading_count"
    )
