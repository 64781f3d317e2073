"""Input table schemas and readers. Each table is a Parquet file or folder named ``<name>.parquet``."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from sensorgrid.runtime import (
    bounded_tasks,
    get_size_in_bytes,
    escape_glob,
    repartition_small_scan,
    apply_session_tuning,
)

# Target input size per task. One megabyte of stored payload bodies expands to about 100,000 wide grid rows.
_TASK_BYTES = 16 << 20
_TASK_BYTES_OF_BODIES = 1 << 20

_MEASUREMENT_DDL = (
    "sampling_rate string, software_version string, location_id bigint, location_country string, "
    "humidity double, temperature double, pm1 double, pm10 double, pm2_5 double"
)
_PAYLOAD_DDL = (
    "payload_id bigint, device_key string, window_start timestamp, window_end timestamp, "
    "fetched_at timestamp, body string"
)

SCHEMAS = {
    "sensor_registry": (
        "sensor bigint, sensor_name string, feed string, device_key string, "
        "city string, country string, is_public boolean"
    ),
    "readings": f"id bigint, sensor bigint, ts timestamp, received_at timestamp, {_MEASUREMENT_DDL}",
    "record_pages": (
        "page_id bigint, fetch_id bigint, city string, window_start timestamp, window_end timestamp, "
        "page_no int, fetched_at timestamp, body string"
    ),
    "device_payloads": _PAYLOAD_DDL,
    "station_payloads": _PAYLOAD_DDL,
    "slot_archive": (
        f"line_id bigint, sensor bigint, ts timestamp, id bigint, {_MEASUREMENT_DDL}, "
        "data_source string, timestamp_utc string"
    ),
    "archive_files": "file_path string, body string",
    "ingest_cursors": (
        "city string, last_timestamp string, core_counter bigint, extended_counter bigint, woke_at timestamp"
    ),
    "batch_manifest": "city string, file_name string, size_bytes bigint, modified_at timestamp",
    "delivery_ledger": "city string, entry string",
    "upload_replies": "reply_id bigint, city string, file_name string, replied_at timestamp, http_status int",
}


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read a table from the ``tables`` folder using its declared schema."""
    return (
        apply_session_tuning(spark)
        .read.schema(SCHEMAS[name])
        .parquet(f"{tables}/{name}.parquet")
    )


def read_bodies(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read JSON or CSV bodies and repartition across all cores, since they are small on disk but slow to parse."""
    return repartition_small_scan(read_table(spark, tables, name))


def stream_table(
    spark: SparkSession, tables: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a table as a stream of its existing and newly arriving files."""
    reader = (
        apply_session_tuning(spark)
        .readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
    )
    # A literal path must be a directory, but a glob can also match a single-file table.
    return reader.parquet(f"{escape_glob(tables)}/{name}.{{parquet}}")


@contextmanager
def sized_for(spark: SparkSession, tables: str, *names: str) -> Iterator[None]:
    """Temporarily scale the task count with the size of these tables to keep per-task memory bounded."""
    bytes_per_task = min(
        _TASK_BYTES_OF_BODIES if "body string" in SCHEMAS[name] else _TASK_BYTES
        for name in names
    )
    total_bytes = sum(
        get_size_in_bytes(spark, f"{tables}/{name}.parquet") for name in names
    )
    shuffle_bytes = min(8 * bytes_per_task, _TASK_BYTES)
    with bounded_tasks(
        spark,
        math.ceil(total_bytes / bytes_per_task),
        shuffled_bytes=shuffle_bytes,
        scanned_bytes=_TASK_BYTES,
    ):
        yield
