"""Combine the device and station feeds into the input for the extended profile."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorgrid.operators.shape import conform_to_schema, reading_types
from sensorgrid.settings import EXTENDED_METRICS, LOCAL_ZONE
from sensorgrid.sources.devices import device_readings, device_status
from sensorgrid.sources.stations import station_readings, station_status

DEVICE, STATION = "device", "station"

# These feeds carry no metadata, so sensor locations come entirely from the registry.
_LOCATION_EXPRS = ("sensor AS location_id", "country AS location_country")
LOCATION_COLUMNS = ("city", "location_id", "location_country")


def with_location(registry: DataFrame) -> DataFrame:
    """Return the registry with all ``LOCATION_COLUMNS``. They are constant per sensor and need no per-slot lookup."""
    return registry.selectExpr("*", *_LOCATION_EXPRS)


def attach_registry(
    readings: DataFrame, registry: DataFrame, feed: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Join one feed's readings to the registry on ``device_key`` and conform them to the extended schema.

    Each reading yields one row per matching sensor. ``keep`` lists extra columns to retain from either table.
    """
    feed_sensors = with_location(registry.where(F.col("feed") == feed))
    types = reading_types(EXTENDED_METRICS)
    return conform_to_schema(
        readings.join(feed_sensors, "device_key"),
        types,
        [name for name in keep if name not in types],
    )


def unified_readings(
    devices: DataFrame, stations: DataFrame, registry: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Parse both payload tables and union their readings into one DataFrame with 16 metrics."""
    return attach_registry(device_readings(devices), registry, DEVICE).unionByName(
        attach_registry(station_readings(stations, zone), registry, STATION)
    )


def union_feeds(devices: DataFrame, stations: DataFrame) -> DataFrame:
    """Union device and station rows, adding a ``feed`` column that identifies the source."""
    return devices.withColumn("feed", F.lit(DEVICE)).unionByName(
        stations.withColumn("feed", F.lit(STATION))
    )


def split_feeds(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of :func:`union_feeds` back into device and station rows."""
    return df.where(F.col("feed") == DEVICE).drop("feed"), df.where(
        F.col("feed") == STATION
    ).drop("feed")


def payload_status(devices: DataFrame, stations: DataFrame) -> DataFrame:
    """Return every payload from both feeds with its ``feed``, ``status`` and ``entry_count``."""
    return union_feeds(device_status(devices), station_status(stations))
