"""Parse the station feed: one CSV per fetch, with local timestamps and columns that vary by station."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from sensorgrid.functions.numbers import parse_finite_double
from sensorgrid.functions.sql import case_when, aliased_columns
from sensorgrid.functions.times import parse_local_time
from sensorgrid.settings import LOCAL_ZONE
from sensorgrid.sources.csv_bodies import (
    data_lines,
    split_bodies,
    split_headers,
    resolve_header_aliases,
)
from sensorgrid.sources.payloads import STATUS_COLUMNS, without_good_bodies

TIME_HEADER = "TIMESTAMP"

# CSV header for each metric. In this feed, ``CO`` is carbon monoxide.
STATION_HEADERS = {
    "pm2_5": "PM2_5",
    "pm10": "PM10",
    "temperature": "TEMPERATURE",
    "humidity": "HUMIDITY",
    "no2": "NO2",
    "o3": "O3",
    "so2": "SO2",
    "co": "CO",
    "nox": "NOX",
    "tsp": "TSP",
    "voc": "PIDVOC",
    "wind_speed": "WINDSPEED",
    "wind_direction": "WINDDIRECTION",
}


def _validate_aliases(aliases: Mapping[str, str] | None) -> Mapping[str, str]:
    if unknown_headers := set((aliases or {}).values()) - {
        TIME_HEADER,
        *STATION_HEADERS.values(),
    }:
        raise ValueError(
            f"aliases must stand for station headers, not for {sorted(unknown_headers)}"
        )
    return aliases or {}


def _split(payloads: DataFrame, aliases: Mapping[str, str] | None) -> DataFrame:
    return resolve_header_aliases(split_bodies(payloads), _validate_aliases(aliases))


def time_parsing_fingerprint(zone: str, aliases: Mapping[str, str] | None) -> str:
    """Return a short hash of the settings that affect timestamp parsing: the time zone and timestamp header aliases."""
    time_aliases = sorted(
        alias
        for alias, name in _validate_aliases(aliases).items()
        if name == TIME_HEADER
    )
    return hashlib.sha256(repr([zone, *time_aliases]).encode()).hexdigest()[:12]


def find_aliased_stations(payloads: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Return the ``device_key`` of each station with a payload in which a header alias was resolved."""
    remapped = resolve_header_aliases(
        split_headers(payloads), _validate_aliases(aliases)
    ).where("size(aliased) > 0")
    return remapped.select("device_key").distinct()


def _parse_lines(
    split: DataFrame, zone: str, keep: Sequence[str], outer: bool = False
) -> DataFrame:
    headers = {"local_time": TIME_HEADER, **STATION_HEADERS}
    lines = data_lines(split, ["payload_id", "device_key", *keep], headers, outer)
    parse_exprs = {"ts": parse_local_time("local_time", zone)} | {
        name: parse_finite_double(name) for name in STATION_HEADERS
    }
    return lines.select(
        "payload_id", "line_no", "device_key", *aliased_columns(parse_exprs), *keep
    )


def station_readings(
    payloads: DataFrame,
    zone: str = LOCAL_ZONE,
    aliases: Mapping[str, str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per data line with a valid timestamp, parsed as local time in ``zone``.

    ``aliases`` maps alternative header names to canonical ones. ``keep`` may include payload columns
    and ``aliased``, which lists the headers present only through an alias.
    """
    return _parse_lines(_split(payloads, aliases), zone, keep).where("ts IS NOT NULL")


def parse_payloads(
    payloads: DataFrame,
    zone: str = LOCAL_ZONE,
    aliases: Mapping[str, str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Extract payload statuses and readings (rows with a non-null ``ts``) in a single pass; see ``sources.payloads``."""
    classified = without_good_bodies(_with_status(_split(payloads, aliases)))
    lines = _parse_lines(
        classified, zone, ["fetched_at", *STATUS_COLUMNS, *keep], outer=True
    )
    return lines.select("*", *aliased_columns(is_first="coalesce(line_no, 1) = 1"))


def _with_status(split: DataFrame) -> DataFrame:
    status = case_when(
        {
            "failed": "body IS NULL",
            "empty": "coalesce(array_size(data_lines), 0) = 0",
            "corrupt": f"NOT array_contains(header, '{TIME_HEADER}')",
        },
        otherwise="ok",
    )
    classified = split.select("*", *aliased_columns(status=status))
    return classified.select(
        "*", *aliased_columns(entry_count="IF(status = 'ok', size(data_lines), 0)")
    )


def station_status(payloads: DataFrame) -> DataFrame:
    """Add each payload's ``status`` (failed, empty, corrupt or ok) and ``entry_count``."""
    return _with_status(split_bodies(payloads)).select(
        *payloads.columns, "status", "entry_count"
    )
