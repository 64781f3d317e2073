"""Readers for combinations of input tables shared by several jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sensorgrid.functions.sql import aliased_columns
from sensorgrid.functions.times import instant
from sensorgrid.operators.chain import materialize_grid
from sensorgrid.operators.grid import compute_slot_means, with_measured_span
from sensorgrid.operators.shape import slot_start
from sensorgrid.runtime import repartition_small_scan
from sensorgrid.settings import WINDOWS, FillSettings, IngestWindows
from sensorgrid.sources.records import get_valid_records
from sensorgrid.sources.tables import read_bodies, read_table


def read_readings_and_registry(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "readings"), read_table(
        spark, tables_dir, "sensor_registry"
    )


def read_readings(
    spark: SparkSession, tables_dir: str, settings: FillSettings
) -> tuple[DataFrame, FillSettings]:
    """Return the flat readings and the settings updated with their time span."""
    readings = read_table(spark, tables_dir, "readings")
    return readings, with_measured_span(readings, settings)


def read_grid(
    spark: SparkSession, tables_dir: str, settings: FillSettings
) -> tuple[DataFrame, FillSettings]:
    """Return the flat readings as a materialized, interpolated grid without metadata, and the matching settings."""
    readings, settings = read_readings(spark, tables_dir, settings.values_only())
    return (
        materialize_grid(
            compute_slot_means(readings, settings),
            read_table(spark, tables_dir, "sensor_registry"),
            settings,
        ),
        settings,
    )


def read_observed(
    spark: SparkSession, tables_dir: str, metric: str, settings: FillSettings
) -> DataFrame:
    """Return ``sensor``, ``slot``, ``ts`` and the ``observed`` mean for every slot in which the metric was measured."""
    settings = settings.values_only().but(metrics=(metric,))
    slots = compute_slot_means(
        read_table(spark, tables_dir, "readings"), settings
    ).where(f"{metric} IS NOT NULL")
    return slots.select(
        "sensor", "slot", *aliased_columns(ts=slot_start(settings), observed=metric)
    )


def read_device_payloads(
    spark: SparkSession, tables_dir: str, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Read device payloads whose fetch window overlaps the time range. Entries are only valid within that window."""
    payloads = read_table(spark, tables_dir, "device_payloads")
    if start is not None:
        payloads = payloads.where(f"window_end >= {instant(start)}")
    if end is not None:
        payloads = payloads.where(f"window_start < {instant(end)}")
    return repartition_small_scan(payloads)


def read_payloads(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the device and station payload tables."""
    return read_bodies(spark, tables_dir, "device_payloads"), read_bodies(
        spark, tables_dir, "station_payloads"
    )


def read_valid_records(
    spark: SparkSession, tables_dir: str, windows: IngestWindows = WINDOWS
) -> DataFrame:
    """Read the record feed and return the valid readings used by the core jobs."""
    pages = read_bodies(spark, tables_dir, "record_pages")
    registry = read_table(spark, tables_dir, "sensor_registry")
    return get_valid_records(pages, registry, windows)
