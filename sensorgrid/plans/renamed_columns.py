"""Backfill station values that were dropped because a source header was renamed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from sensorgrid.functions.sql import columns, count_true, aliased_columns
from sensorgrid.operators.merge import SLOT_KEY
from sensorgrid.plans.profile_run import ProfileRun
from sensorgrid.runtime import materialize, materialize_concurrently
from sensorgrid.settings import DEFAULTS, EXTENDED, WINDOWS, FillSettings, IngestWindows
from sensorgrid.sources import feeds
from sensorgrid.sources.stations import (
    STATION_HEADERS,
    TIME_HEADER,
    find_aliased_stations,
    station_readings,
)
from sensorgrid.sources.tables import read_bodies


def _mask_aliased_columns(readings: DataFrame) -> DataFrame:
    """Return the readings as they would be parsed without the header aliases."""
    masked_exprs = {
        metric: f"IF(array_contains(aliased, '{header}'), NULL, {metric})"
        for metric, header in STATION_HEADERS.items()
    }
    return readings.where(f"NOT array_contains(aliased, '{TIME_HEADER}')").withColumns(
        columns(masked_exprs)
    )


def recover_renamed_columns(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    aliases: Mapping[str, str],
    settings: FillSettings = DEFAULTS,
    windows: IngestWindows = WINDOWS,
) -> DataFrame:
    """Rebuild the station windows affected by renamed headers and upsert them into the extended archive.

    ``aliases`` maps each renamed header to its canonical name; use ``station_header_drift`` to find them. An alias
    applies only to payloads that lack the canonical header. If such a payload has a reading in a sensor's window,
    the window is rebuilt from all its readings. ``gained_cells`` counts a row's previously null or missing values.
    """
    run = ProfileRun(EXTENDED, spark, tables, output, settings, windows)
    payloads = read_bodies(spark, tables, "station_payloads")
    # For stations that use no alias, only the header lines are parsed.
    stations = materialize(find_aliased_stations(payloads, aliases), "stations")
    parsed = station_readings(
        payloads.join(stations, "device_key", "left_semi"),
        settings.zone,
        aliases,
        ["aliased"],
    )
    readings = feeds.attach_registry(
        parsed, run.registry, feeds.STATION, keep=["city", "aliased"]
    )
    readings = materialize(
        run.with_batch_number(readings).where("batch_number > 0"), "readings"
    )

    window_key = ["sensor", "batch_number"]
    affected = readings.join(
        readings.where("size(aliased) > 0").select(*window_key).distinct(), window_key
    )
    affected = affected.drop("batch_number")
    rebuilt, baseline = materialize_concurrently(
        rebuilt=run.fill_windows(run.window_slots(affected)),
        before=run.fill_windows(
            run.window_slots(_mask_aliased_columns(affected))
        ).select(*SLOT_KEY, *STATION_HEADERS),
    )
    run.archive.upsert(rebuilt)
    baseline = baseline.select(
        *SLOT_KEY,
        *aliased_columns({f"{metric}_before": metric for metric in STATION_HEADERS}),
    )
    gained_expr = count_true(
        f"{metric} IS NOT NULL AND {metric}_before IS NULL"
        for metric in STATION_HEADERS
    )
    return rebuilt.join(baseline, list(SLOT_KEY), "left").select(
        *rebuilt.columns, *aliased_columns(gained_cells=gained_expr)
    )
