"""Timestamp, numeric and grouping helpers for the reference implementations."""

import math
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from itertools import groupby

UTC = timezone.utc
LOCAL_TZ = timezone(timedelta(hours=3))
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
ORIGIN = datetime(2025, 7, 1, tzinfo=UTC)
SLOT, HOUR, WINDOW, DAY = (timedelta(minutes=minutes) for minutes in (5, 60, 300, 1440))

CORE_METRICS = ("humidity", "temperature", "pm1", "pm10", "pm2_5")
EXTENDED_METRICS = tuple(
    "humidity temperature pm1 pm2_5 pm10 co2 pressure no2 o3 so2 co nox tsp voc wind_speed wind_direction".split()
)
METADATA = (
    "id",
    "sampling_rate",
    "software_version",
    "location_id",
    "location_country",
)


def group_by(rows, *keys):
    """Group rows by a tuple of keys, each a column name, an index or a function of the row."""
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(key(row) if callable(key) else row[key] for key in keys)].append(
            row
        )
    return groups


def run_length_encode(values):
    """Yield (value, start index, length) for each run of consecutive equal values."""
    start = 0
    for value, run in groupby(values):
        length = len(list(run))
        yield value, start, length
        start += length


def known(values):
    return [value for value in values if value is not None]


def mean(values):
    values = known(values)
    return math.fsum(values) / len(values) if values else None


def finite_or_none(value):
    return value if value is not None and math.isfinite(value) else None


def has_value(row, metrics=CORE_METRICS):
    return any(finite_or_none(row.get(metric)) is not None for metric in metrics)


def round_to_digits(value, digits):
    if value is None:
        return None
    scale = 10**digits
    scaled_floor = math.floor(value * scale)
    if abs(value - (scaled_floor + 0.5) / scale) <= 1e-9:
        return (scaled_floor + scaled_floor % 2) / scale
    return round(value * scale) / scale


def number(value):
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return float(value)
    if isinstance(value, str) and re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", value, re.ASCII
    ):
        return float(value)
    return None


def whole(value):
    if number(value) is None:
        return None
    decimal_value = Decimal(str(value).strip())
    return (
        int(decimal_value)
        if decimal_value == decimal_value.to_integral_value()
        and -(2**63) <= decimal_value < 2**63
        else None
    )


def parse_time(
    text,
    pattern=r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?",
    default_tz=UTC,
):
    if not isinstance(text, str) or not re.fullmatch(pattern, text):
        return None
    try:
        ts = datetime.fromisoformat(text)
    except ValueError:
        return None
    return (ts if ts.tzinfo else ts.replace(tzinfo=default_tz)).astimezone(UTC)


def floor_to(ts, interval, origin=EPOCH):
    return ts - (ts - origin) % interval


def window_number(ts):
    return (ts - ORIGIN) // WINDOW + 1


def is_late(reading):
    return reading["received_at"] > floor_to(
        reading["ts"], WINDOW, ORIGIN
    ) + WINDOW + timedelta(minutes=30)


def weekday_and_hour(row):
    local_ts = row["ts"].astimezone(LOCAL_TZ)
    return local_ts.weekday(), local_ts.hour


def local_month(row):
    return f"{row['ts'].astimezone(LOCAL_TZ):%Y-%m}"


def drop_null_keys(readings):
    return [
        row for row in readings if row["sensor"] is not None and row["ts"] is not None
    ]


def get_sensor_cities(tables):
    return {
        row["sensor"]: row["city"]
        for row in tables.sensor_registry
        if row["city"] is not None
    }


def batch_name(prefix, batch_number, start, end):
    return f"{prefix}{batch_number:05d}_{start:%Y-%m-%dT%H-%M-%SZ}_to_{end:%Y-%m-%dT%H-%M-%SZ}.csv"
