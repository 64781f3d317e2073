"""One iteration of a deployment's main loop: catch up on ingestion, update the monthly files and deliver batches."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from sensorgrid.functions.sql import with_pushdown_barrier, aliased_columns
from sensorgrid.plans.catch_up import catch_up_from_cursor
from sensorgrid.plans.delivery import (
    ACCEPTED_STATUSES,
    FILE_KEY,
    run_delivery_session,
    with_queue_position,
)
from sensorgrid.runtime import materialize, resolve_output_folder
from sensorgrid.settings import (
    DEFAULTS,
    PROFILES,
    WINDOWS,
    FillSettings,
    IngestWindows,
    Profile,
)
from sensorgrid.sinks.csv_files import batch_path, read_csv_files
from sensorgrid.sources import folders
from sensorgrid.sources.tables import read_table


def _list_batch_files(
    batches: DataFrame, root: str, profile: Profile, settings: FillSettings
) -> DataFrame:
    """List the files in a profile's batch folders, with row counts for the new files listed in ``batches``."""
    spark = batches.sparkSession
    new_batches = batches.where(f"profile = '{profile.name}'")
    new_batches = new_batches.select(
        *FILE_KEY,
        *aliased_columns(file_path=with_pushdown_barrier(batch_path(*FILE_KEY))),
    )
    rows = read_csv_files(
        spark,
        root,
        settings.but(metrics=profile.metrics),
        only=new_batches.select("file_path"),
    )
    row_counts = new_batches.join(
        rows.groupBy("file_path").agg(*aliased_columns(row_count="count(*)")),
        "file_path",
    ).drop("file_path")
    return (
        folders.batch_manifest(spark, root)
        .where("city IS NOT NULL")
        .select(*FILE_KEY)
        .join(row_counts, FILE_KEY, "left")
    )


def ingest_and_deliver(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    until: datetime | None = None,
    aliases: Mapping[str, str] | None = None,
    settings: FillSettings = DEFAULTS,
    windows: IngestWindows = WINDOWS,
) -> DataFrame:
    """Ingest up to ``until`` (default: now), then attempt delivery of every pending batch file.

    A city's files are the union of ``batch_manifest`` and the files in ``output``. Files in ``output`` count as
    accepted unless ``upload_replies`` says otherwise. The result has one row per file that was pending; batches from
    this run are marked ``is_new``, with a ``row_count`` read back from the file. Rerunning with the same ``until``
    writes no new batches and retries only the failed and held files.
    """
    folder = resolve_output_folder(spark, output)
    until = until or datetime.now(timezone.utc)
    batches = catch_up_from_cursor(
        spark,
        tables,
        folder,
        until=until,
        aliases=aliases,
        settings=settings,
        windows=windows,
    )
    batch_files = (
        _list_batch_files(
            batches, f"{folder}/{profile.name}/batches", profile, settings
        )
        for profile in PROFILES
    )
    batch_files = materialize(reduce(DataFrame.unionByName, batch_files), "written")
    manifest = (
        read_table(spark, tables, "batch_manifest")
        .select(*FILE_KEY)
        .unionByName(batch_files.select(*FILE_KEY))
        .distinct()
    )
    # Default replies have no timestamp, so any real reply takes precedence.
    default_replies = batch_files.select(
        *FILE_KEY, *aliased_columns(http_status=str(ACCEPTED_STATUSES[0]))
    )
    replies = read_table(spark, tables, "upload_replies").unionByName(
        default_replies, allowMissingColumns=True
    )
    outcomes = run_delivery_session(
        manifest, read_table(spark, tables, "delivery_ledger"), replies, folder
    )
    return (
        with_queue_position(outcomes)
        .join(batch_files, FILE_KEY, "left")
        .select(
            *FILE_KEY,
            "profile",
            "batch_number",
            "queue_position",
            "outcome",
            *aliased_columns(is_new="row_count IS NOT NULL", row_count="row_count"),
        )
    )
