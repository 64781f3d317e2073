"""Jobs that parse stored payloads into typed readings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sensorgrid.functions.sql import aliased_columns
from sensorgrid.operators.grid import filter_time_range, clean_readings
from sensorgrid.operators.networks import filter_by_location
from sensorgrid.runtime import materialize, resolve_output_folder, run_concurrently
from sensorgrid.settings import (
    CORE_METRICS,
    DEFAULTS,
    WINDOWS,
    FillSettings,
    IngestWindows,
)
from sensorgrid.sinks.keyed_table import KeyedTable
from sensorgrid.sinks.quarantine import set_payloads_aside
from sensorgrid.sinks.reports import count_by, report_stats, report_rows
from sensorgrid.sources import devices, feeds, records, stations
from sensorgrid.sources.inputs import read_payloads
from sensorgrid.sources.payloads import without_good_bodies
from sensorgrid.sources.tables import read_bodies, read_table

_PAGES_PER_FILE = 4096


def scan_record_pages(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Parse the record feed into one typed row per record and report malformed pages."""
    scanned = records.scan_records(
        read_bodies(spark, tables, "record_pages"), with_broken=True
    )
    scanned = materialize(scanned.drop("measurements"), "records")
    report_rows(
        scanned.where("record_no = 0").select("page_id"),
        resolve_output_folder(spark, output),
        "broken_pages",
    )
    return scanned.where("record_no > 0")


def clean_records(spark: SparkSession, tables: str) -> DataFrame:
    """Flatten records into readings: average duplicate measurements, rename particulate codes and unnest location."""
    flattened = records.with_metrics(
        records.scan_records(read_bodies(spark, tables, "record_pages"))
    )
    return flattened.select(*records.RECORD_COLUMNS, *CORE_METRICS)


def mean_within_record(spark: SparkSession, tables: str) -> DataFrame:
    """Return each record's mean per measurement name, including names not mapped to a grid column."""
    averaged = records.with_measurement_means(
        records.scan_records(read_bodies(spark, tables, "record_pages"))
    )
    explode_expr = "explode_outer(means) AS (value_type, mean_value)"
    return averaged.selectExpr(
        "page_id", "record_no", "sensor", "ts", explode_expr
    ).where("value_type IS NOT NULL")


def quarantine_records(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    windows: IngestWindows = WINDOWS,
) -> DataFrame:
    """Split the record feed into ``accepted`` and ``rejected`` (by reason) tables and return the rejected records.

    Rerunning with the same folder overwrites both tables, so an interrupted run is safe to retry.
    """
    folder = resolve_output_folder(spark, output)
    flattened = records.with_metrics(
        records.scan_records(read_bodies(spark, tables, "record_pages"))
    )
    registry = read_table(spark, tables, "sensor_registry")
    validated = materialize(
        records.validate_records(flattened, registry, windows), "screened"
    )
    rejected = validated.where("reason IS NOT NULL").select(
        "page_id", "record_no", "id", "sensor", "ts_text", "reason"
    )
    accepted = validated.where("reason IS NULL").select(
        *records.RECORD_COLUMNS, *CORE_METRICS
    )
    key_columns = ("page_id", "record_no")
    file_name_expr = f"format_string('pages-%d', page_id div {_PAGES_PER_FILE})"
    accepted_table = KeyedTable(
        spark,
        f"{folder}/accepted",
        dict(accepted.dtypes),
        key_columns,
        {},
        file_name_expr,
    )
    rejected_table = KeyedTable(
        spark,
        f"{folder}/rejected",
        dict(rejected.dtypes),
        key_columns,
        {"reason": "reason"},
        file_name_expr,
    )
    # A registry update can move a record between accepted and rejected, so rewrite all files from earlier runs.
    *_, counts = run_concurrently(
        spark,
        lambda: rejected_table.replace(rejected, also_beside=rejected_table.read()),
        lambda: accepted_table.replace(accepted, also_beside=accepted_table.read()),
        lambda: count_by(validated, "coalesce(reason, 'accepted')"),
    )
    report_stats(spark, folder, "quarantine_records", records=counts)
    return rejected


def scan_device_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return each device history entry with its timestamp and full JSON, which helps detect new schema variants."""
    entries = devices.scan_history(
        read_bodies(spark, tables, "device_payloads"), as_variant=True
    )
    return entries.select(
        "payload_id",
        "tier",
        "entry_no",
        "device_key",
        "ts",
        *aliased_columns(entry_json="to_json(entry)"),
    )


def flatten_device_history(spark: SparkSession, tables: str) -> DataFrame:
    """Flatten the device history entries, normalizing the three schema variants into seven metric columns."""
    entries = devices.flatten_history(read_bodies(spark, tables, "device_payloads"))
    return entries.select(
        "payload_id", "tier", "entry_no", "device_key", "ts", *devices.DEVICE_METRICS
    )


def dedup_device_history(spark: SparkSession, tables: str) -> DataFrame:
    """Filter overlapping device histories to their windows and deduplicate by device and timestamp.

    Instant readings take precedence over hourly ones.
    """
    return devices.device_readings(read_bodies(spark, tables, "device_payloads"))


def scan_station_csv(
    spark: SparkSession, tables: str, *, settings: FillSettings = DEFAULTS
) -> DataFrame:
    """Parse the station CSV payloads into typed readings, using each payload's own header."""
    return stations.station_readings(
        read_bodies(spark, tables, "station_payloads"), settings.zone
    )


def isolate_bad_payloads(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return the status of every device and station payload, and quarantine the failed and corrupt ones."""
    statuses = materialize(
        without_good_bodies(feeds.payload_status(*read_payloads(spark, tables))),
        "statuses",
    )
    set_payloads_aside(statuses, resolve_output_folder(spark, output))
    return statuses.select("feed", "payload_id", "device_key", "status", "entry_count")


def unify_feeds(
    spark: SparkSession, tables: str, *, settings: FillSettings = DEFAULTS
) -> DataFrame:
    """Combine the readings of all registered devices and stations into one table with 16 metrics."""
    registry = read_table(spark, tables, "sensor_registry")
    return feeds.unified_readings(
        *read_payloads(spark, tables), registry, settings.zone
    )


def extract_public_readings(
    spark: SparkSession,
    tables: str,
    *,
    start: datetime,
    end: datetime,
    city: str | None = None,
    country: str | None = None,
) -> DataFrame:
    """Return public sensor readings between ``start`` and ``end`` (both inclusive), with their country and city."""
    registry = filter_by_location(
        read_table(spark, tables, "sensor_registry"), city, country
    )
    public_sensors = registry.where(
        "is_public AND city IS NOT NULL AND country IS NOT NULL"
    )
    readings = clean_readings(
        filter_time_range(
            read_table(spark, tables, "readings"), start, end, include_end=True
        )
    )
    return readings.join(public_sensors, "sensor").select(
        "country", "city", "id", "sensor", "ts", *CORE_METRICS
    )
