"""Timestamp parsing, formatting and bucketing, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from sensorgrid.functions.sql import quoted

HOUR_SECONDS = 3_600
DAY_SECONDS = 24 * HOUR_SECONDS
WEEK_SECONDS = 7 * DAY_SECONDS

_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_MINUTE = f"{_DATE}[T ][0-9]{{2}}:[0-9]{{2}}"
_SECOND = rf"{_MINUTE}:[0-9]{{2}}(?:\.[0-9]+)?"
_OFFSET = "(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)"
_WALL_CLOCK = f"{_DATE} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}"
OFFSET_TIME = _WALL_CLOCK + "[+-][0-9]{2}:[0-9]{2}"
_TWO_DIGITS = f"split('{','.join(f'{number:02}' for number in range(60))}', ',')"
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _matches_pattern(text: str, pattern: str) -> str:
    anchored_pattern = rf"\A{pattern}\z"
    return f"{text} RLIKE {quoted(anchored_pattern)}"


def instant(dt: datetime) -> str:
    """Convert a datetime to a SQL timestamp literal. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)
    return f"timestamp_micros({(aware_dt - _EPOCH) // timedelta(microseconds=1)}L)"


def parse_instant(text: str) -> str:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset. Invalid input yields null."""
    with_seconds = f"overlay({text} PLACING ':00' FROM 17 FOR 0)"
    return f"""try_cast(CASE
        WHEN {_matches_pattern(text, _SECOND + _OFFSET)} THEN {text}
        WHEN {_matches_pattern(text, _SECOND)} THEN concat({text}, 'Z')
        WHEN {_matches_pattern(text, _MINUTE + _OFFSET)} THEN {with_seconds}
        WHEN {_matches_pattern(text, _MINUTE)} THEN concat({text}, ':00Z')
    END AS timestamp)"""


def parse_local_time(text: str, tz: str) -> str:
    """Parse a local time such as ``2025-07-21 03:00:00`` in the given time zone into a timestamp."""
    local_ts = f"try_cast(IF({_matches_pattern(text, _WALL_CLOCK)}, concat({text}, 'Z'), NULL) AS timestamp)"
    return f"to_utc_timestamp({local_ts}, {quoted(tz)})"


def parse_offset_time(text: str) -> str:
    """Parse a timestamp formatted like ``2025-07-31 03:00:00+03:00``. Any other format yields null."""
    return f"try_cast(IF({_matches_pattern(text, OFFSET_TIME)}, {text}, NULL) AS timestamp)"


def bucket(ts: str, interval_seconds: int) -> str:
    """Return the index of the left-closed, epoch-aligned interval that contains the timestamp."""
    return f"floor(unix_seconds({ts}) / {interval_seconds}D)"


def bucket_start(bucket_index: str, interval_seconds: int) -> str:
    return f"timestamp_seconds(({bucket_index}) * {interval_seconds}L)"


def micros_between(start_ts: str, end_ts: str) -> str:
    return f"(unix_micros({end_ts}) - unix_micros({start_ts}))"


def _local_seconds(ts: str, tz: str) -> str:
    return f"unix_seconds(from_utc_timestamp({ts}, {quoted(tz)}))"


def _format_wall_clock(epoch_seconds: str) -> str:
    return f"string(timestampadd(SECOND, {epoch_seconds}, TIMESTAMP_NTZ '1970-01-01 00:00:00'))"


def format_utc(ts: str) -> str:
    """Format a timestamp in UTC, e.g. ``2025-07-01T00:05:00Z``, truncating fractional seconds."""
    return (
        f"concat(replace({_format_wall_clock(f'unix_seconds({ts})')}, ' ', 'T'), 'Z')"
    )


def format_utc_minutes(epoch_minutes: str) -> str:
    """Format whole minutes since the epoch like :func:`format_utc`, at half the cost."""
    date = f"string(date_from_unix_date(int(floor(({epoch_minutes}) / 1440D))))"
    hour = f"int(pmod({epoch_minutes}, 1440) div 60)"
    minute = f"int(pmod({epoch_minutes}, 60))"
    return f"concat({date}, 'T', {_TWO_DIGITS}[{hour}], ':', {_TWO_DIGITS}[{minute}], ':00Z')"


def format_utc_precise(ts: str) -> str:
    """Format like :func:`format_utc`, but keep any fractional seconds so that the timestamp round-trips."""
    micros = f"pmod(unix_micros({ts}), 1000000)"
    return f"replace({format_utc(ts)}, 'Z', IF({micros} = 0, 'Z', format_string('.%06dZ', {micros})))"


def format_local_time(ts: str, tz: str) -> str:
    """Format a timestamp in local time, e.g. ``2025-07-01 03:05:00``, truncating fractional seconds."""
    return _format_wall_clock(_local_seconds(ts, tz))


def format_local_time_with_offset(ts: str, tz: str) -> str:
    """Format a timestamp in local time with its UTC offset, e.g. ``2025-07-01 03:05:00+03:00``."""
    offset = f"({_local_seconds(ts, tz)} - unix_seconds({ts}))"
    hours = f"abs({offset}) div 3600"
    minutes = f"abs({offset}) div 60 % 60"
    return (
        f"concat({format_local_time(ts, tz)}, IF({offset} < 0, '-', '+'), "
        f"lpad(string({hours}), 2, '0'), ':', lpad(string({minutes}), 2, '0'))"
    )


def local_date(ts: str, tz: str) -> str:
    return f"date_from_unix_date(int(floor({_local_seconds(ts, tz)} / {DAY_SECONDS}D)))"


def format_month(date: str) -> str:
    """Format a date as year and month, e.g. ``2025-08``."""
    return f"left(string({date}), 7)"


def local_month(ts: str, tz: str) -> str:
    """Return the year and month of a timestamp in the given time zone, e.g. ``2025-08``."""
    return format_month(local_date(ts, tz))


def hour_of_day(ts: str, tz: str) -> str:
    return f"int(pmod(floor({_local_seconds(ts, tz)} / 3600D), 24))"


def hour_of_week(ts: str, tz: str) -> str:
    """Return the local hour of the week as ``24 * weekday + hour``, where Monday is weekday 0."""
    return f"int(pmod(floor({_local_seconds(ts, tz)} / 3600D) + 72, 168))"
