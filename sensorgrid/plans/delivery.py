"""Batch file delivery: pending files, delivery outcomes and sequence continuity checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorgrid.functions.names import parse_batch_bounds, batch_number, batch_profile
from sensorgrid.functions.sql import case_when, aliased_columns, string_array
from sensorgrid.functions.text import strip_whitespace
from sensorgrid.operators.ordered import (
    with_window_columns,
    preceding_max,
    with_range_partition_id,
    with_row_number,
)
from sensorgrid.runtime import exists, materialize, resolve_output_folder
from sensorgrid.settings import PROFILES
from sensorgrid.sinks.reports import count_by, report_stats, report_rows
from sensorgrid.sources.tables import read_table

# HTTP status codes that indicate a successful upload.
ACCEPTED_STATUSES = (200, 201)
FILE_KEY = ["city", "file_name"]

_QUEUE_KEY = ["city", "profile"]


def _parse_batch_files(manifest: DataFrame) -> DataFrame:
    parsed_columns = aliased_columns(
        profile=batch_profile("file_name"), batch_number=batch_number("file_name")
    )
    return manifest.select(*FILE_KEY, *parsed_columns).where("profile IS NOT NULL")


def undelivered(manifest: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the batch files missing from their city's ledger. ``batch_number`` is null if the file name has none."""
    return _parse_batch_files(manifest).join(
        ledger.select("city", *aliased_columns(file_name=strip_whitespace("entry"))),
        FILE_KEY,
        "left_anti",
    )


def offer(files: DataFrame, responses: DataFrame) -> DataFrame:
    """Add ``outcome`` and ``http_status`` based on each file's latest upload response.

    For profiles with ordered delivery, the first failure blocks all later files. It is found
    with a ``min`` aggregate per queue, which avoids iterating over the queue.
    """
    latest_responses = responses.groupBy(*FILE_KEY).agg(
        *aliased_columns(status="max_by(http_status, struct(replied_at, reply_id))")
    )
    file_statuses = files.join(latest_responses, FILE_KEY, "left").selectExpr(
        "*", f"(status IN {ACCEPTED_STATUSES}) IS TRUE AS accepted"
    )
    ordered_profiles = string_array(
        profile.name for profile in PROFILES if profile.delivers_in_order
    )
    first_failures = (
        file_statuses.where(
            f"NOT accepted AND array_contains({ordered_profiles}, profile)"
        )
        .groupBy(*_QUEUE_KEY)
        .agg(*aliased_columns(stop="min(file_name)"))
    )
    return file_statuses.join(first_failures, _QUEUE_KEY, "left").select(
        *files.columns,
        *aliased_columns(
            outcome=case_when(
                {"held": "file_name > stop", "delivered": "accepted"},
                otherwise="failed",
            ),
            http_status="IF(file_name > stop, NULL, status)",
        ),
    )


def with_queue_position(files: DataFrame) -> DataFrame:
    """Add each file's ``queue_position`` within its city and profile, ordered by file name."""
    ranked = with_row_number(
        with_range_partition_id(files, *_QUEUE_KEY, "file_name"),
        _QUEUE_KEY,
        "file_name",
        "range_no",
        "place",
    )
    return ranked.select(*files.columns, *aliased_columns(queue_position="int(place)"))


def run_delivery_session(
    manifest: DataFrame, ledger: DataFrame, responses: DataFrame, folder: str
) -> DataFrame:
    """Return delivery outcomes for files in neither ``ledger`` nor the ledger in ``folder``, and update the latter."""
    spark, new_entries = manifest.sparkSession, ledger
    if exists(spark, f"{folder}/delivery_ledger.parquet"):
        existing_ledger = read_table(spark, folder, "delivery_ledger")
        new_entries = ledger.exceptAll(existing_ledger)
        ledger = ledger.unionByName(existing_ledger)
    files = materialize(undelivered(manifest, ledger), "undelivered")
    outcomes = materialize(
        offer(files.where("batch_number IS NOT NULL"), responses), "outcomes"
    )
    delivered = outcomes.where("outcome = 'delivered'").selectExpr(
        "city", "file_name AS entry"
    )
    new_entries.unionByName(delivered).write.mode("append").parquet(
        f"{folder}/delivery_ledger.parquet"
    )
    report_rows(
        files.where("batch_number IS NULL").select(*FILE_KEY),
        folder,
        "files_without_number",
    )
    report_stats(
        spark, folder, "deliver_batches", outcomes=count_by(outcomes, "outcome")
    )
    return outcomes


def pending_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Return each city's undelivered batch files with their queue position (ordered by file name)."""
    files = undelivered(
        read_table(spark, tables, "batch_manifest"),
        read_table(spark, tables, "delivery_ledger"),
    )
    return with_queue_position(files.where("batch_number IS NOT NULL"))


def deliver_batches(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run one delivery session and return each pending file's outcome, based on ``upload_replies``.

    Existing entries and delivered file names are written to ``<output>/delivery_ledger.parquet``. The next
    session with the same folder resumes from that ledger, so it retries only the failed and held files.
    """
    inputs = (
        read_table(spark, tables, name)
        for name in ("batch_manifest", "delivery_ledger", "upload_replies")
    )
    return run_delivery_session(*inputs, resolve_output_folder(spark, output))


def batch_sequence_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Check each city's batch files for duplicate batch numbers, overlapping windows and time gaps."""
    start, end = parse_batch_bounds("file_name")
    files = (
        _parse_batch_files(read_table(spark, tables, "batch_manifest"))
        .select("*", *aliased_columns(window_start=start, window_end=end))
        .where("window_start IS NOT NULL AND window_end IS NOT NULL")
    )
    partitioned = with_range_partition_id(
        files, *_QUEUE_KEY, "window_start", "file_name"
    )
    with_sort_key = partitioned.select(
        "*", *aliased_columns(place="struct(window_start, file_name)")
    )
    sequenced = with_window_columns(
        with_sort_key,
        _QUEUE_KEY,
        "place",
        "range_no",
        covered=preceding_max("window_end"),
    )
    reuse_flags = files.groupBy(*_QUEUE_KEY, "batch_number").agg(
        *aliased_columns(number_reused="count(*) > 1")
    )
    continuity = case_when(
        {
            "follows": "window_start = covered",
            "overlaps": "window_start < covered",
            "after_hole": "window_start > covered",
        },
        otherwise="first",
    )
    return sequenced.join(reuse_flags, [*_QUEUE_KEY, "batch_number"]).select(
        *files.columns,
        "number_reused",
        *aliased_columns(
            continuity=continuity,
            hole_seconds="greatest(unix_seconds(window_start) - unix_seconds(covered), 0)",
        ),
    )
