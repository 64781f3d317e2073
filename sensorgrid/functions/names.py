"""Building and parsing of batch and monthly file names."""

from __future__ import annotations

from sensorgrid.functions.sql import case_when, quoted
from sensorgrid.functions.times import format_utc
from sensorgrid.settings import PROFILES

_PREFIX = "(?:" + "|".join(profile.batch_prefix for profile in PROFILES) + ")"
_BOUND = "([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}-[0-9]{2}-[0-9]{2}Z)"
_NUMBERED = quoted(rf"\A{_PREFIX}([0-9]{{1,18}})_")
_WELL_FORMED = quoted(rf"\A{_PREFIX}[0-9]{{1,18}}_{_BOUND}_to_{_BOUND}\.csv\z")


def batch_file_name(prefix: str, number: str, start: str, end: str) -> str:
    """Build a batch file name, e.g. ``batch_00001_2025-07-01T00-00-00Z_to_2025-07-01T05-00-00Z.csv``."""
    padded_number = (
        f"lpad(string({number}), greatest(5, length(string({number}))), '0')"
    )
    bounds = (
        f"replace(concat({format_utc(start)}, '_to_', {format_utc(end)}), ':', '-')"
    )
    return f"concat({quoted(prefix)}, {padded_number}, '_', {bounds}, '.csv')"


def monthly_file_name(sensor_id: str, month: str) -> str:
    """Like ``sensor_17_2025-07.csv``."""
    return f"concat('sensor_', string({sensor_id}), '_', {month}, '.csv')"


def batch_profile(file_name: str) -> str:
    """Return the profile that matches the file's prefix and extension, or null if none matches."""
    return case_when(
        {
            profile.name: f"startswith({file_name}, {quoted(profile.batch_prefix)}) AND endswith({file_name}, '.csv')"
            for profile in PROFILES
        }
    )


def batch_number(file_name: str) -> str:
    """Extract the number after the batch prefix. Return null if that field is not 1 to 18 digits."""
    return f"bigint(nullif(regexp_extract({file_name}, {_NUMBERED}, 1), ''))"


def parse_batch_bounds(file_name: str) -> tuple[str, str]:
    """Parse the window start and end from a batch file name. Malformed names and invalid timestamps yield null."""

    def parse_bound(group: int) -> str:
        text = f"nullif(regexp_extract({file_name}, {_WELL_FORMED}, {group}), '')"
        return (
            f"try_cast(regexp_replace({text}, 'T(..)-(..)-', 'T$1:$2:') AS timestamp)"
        )

    return parse_bound(1), parse_bound(2)
