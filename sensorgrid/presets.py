"""Presets for jobs that take time parameters, using dates in late July and early August 2025.

They serve as usage examples and fixed benchmark workloads. For other time ranges, call the jobs directly.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from sensorgrid.models.forecast import next_hour_forecast
from sensorgrid.models.gap_model import learned_gap_model
from sensorgrid.plans.archive import replay_range
from sensorgrid.plans.feeds import extract_public_readings
from sensorgrid.plans.filling import fill_from_history
from sensorgrid.plans.fleet import silent_sensors
from sensorgrid.plans.main_loop import ingest_and_deliver
from sensorgrid.plans.monthly import describe_monthly_files, refresh_monthly_files
from sensorgrid.plans.renamed_columns import recover_renamed_columns
from sensorgrid.runtime import materialize, resolve_output_folder
from sensorgrid.settings import PROFILES
from sensorgrid.sinks.csv_files import restore_monthly_files
from sensorgrid.sources.tables import read_table

EXTRACT_START = datetime(2025, 7, 25, 4, tzinfo=timezone.utc)
REPLAY_START = datetime(2025, 7, 31, 20, tzinfo=timezone.utc)
HISTORY_END = datetime(2025, 8, 1, 1, tzinfo=timezone.utc)
PASS_TIME = datetime(2025, 8, 1, 12, tzinfo=timezone.utc)
TRAINING_END = datetime(2025, 8, 1, 21, tzinfo=timezone.utc)
RANGE_END = datetime(2025, 8, 2, 2, tzinfo=timezone.utc)
REPORT_TIME = datetime(2025, 8, 3, tzinfo=timezone.utc)

# Aliases for two station headers that one firmware version names differently.
FIRMWARE_ALIASES = {"PM2.5": "PM2_5", "Timestamp": "TIMESTAMP"}


def extract_late_july(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the public readings for the last week of July and the first day of August."""
    return extract_public_readings(spark, tables, start=EXTRACT_START, end=RANGE_END)


def replay_month_boundary(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the six ingest windows around the month boundary."""
    return replay_range(spark, tables, start=REPLAY_START, end=RANGE_END)


def fill_august_from_july(spark: SparkSession, tables: str) -> DataFrame:
    """Fill gaps in August using donor sensors and medians computed from July."""
    return fill_from_history(spark, tables, split=HISTORY_END)


def fleet_status_in_early_august(spark: SparkSession, tables: str) -> DataFrame:
    """Report the fleet status as of the start of 3 August."""
    return silent_sensors(spark, tables, as_of=REPORT_TIME)


def gap_model_for_august(spark: SparkSession, tables: str) -> DataFrame:
    """Train the gap model and evaluate it on data from 2 August (local time) onwards."""
    return learned_gap_model(spark, tables, split=TRAINING_END)


def forecast_for_august(spark: SparkSession, tables: str) -> DataFrame:
    """Train the next-hour forecast and evaluate it on data from 2 August (local time) onwards."""
    return next_hour_forecast(spark, tables, split=TRAINING_END)


def run_main_loop_on_august_first(spark: SparkSession, tables: str) -> DataFrame:
    """Run one iteration of the main loop as of noon on 1 August."""
    return ingest_and_deliver(spark, tables, until=PASS_TIME)


def recover_firmware_headers(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild the station windows whose payloads use ``FIRMWARE_ALIASES``."""
    return recover_renamed_columns(spark, tables, aliases=FIRMWARE_ALIASES)


def refresh_july_then_august(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    split: datetime = HISTORY_END,
) -> DataFrame:
    """Restore the monthly files from ``archive_files``, then refresh them in two runs: before and from ``split``.

    Read back each file that gained rows and return its summary.
    """
    folder = resolve_output_folder(spark, output)
    restore_monthly_files(
        read_table(spark, tables, "archive_files"), f"{folder}/core/monthly"
    )
    first_run = refresh_monthly_files(
        spark, tables, folder, end=split
    ).withColumnRenamed("row_count", "first_rows")
    second_run = refresh_monthly_files(
        spark, tables, folder, start=split
    ).withColumnRenamed("row_count", "second_rows")
    added_counts = materialize(
        first_run.join(second_run, ["profile", "file_path"], "full").fillna(0), "gains"
    )
    summaries = []
    for profile in PROFILES:
        files = added_counts.where(f"profile = '{profile.name}'")
        file_stats = describe_monthly_files(
            files, f"{folder}/{profile.name}/monthly", profile
        )
        summaries.append(
            files.join(file_stats, "file_path").select(
                *files.columns, *file_stats.columns[1:]
            )
        )
    return reduce(DataFrame.unionByName, summaries)
