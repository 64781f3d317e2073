"""Configuration for metrics, gap-filling limits and ingest windows."""

from __future__ import annotations

import re
from dataclasses import dataclass, replace
from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

LOCAL_ZONE = "Africa/Nairobi"

# Metric columns of the two output profiles, in order of precedence for a row's label.
CORE_METRICS = ("humidity", "temperature", "pm1", "pm10", "pm2_5")
EXTENDED_METRICS = (
    "humidity",
    "temperature",
    "pm1",
    "pm2_5",
    "pm10",
    "co2",
    "pressure",
    "no2",
    "o3",
    "so2",
    "co",
    "nox",
    "tsp",
    "voc",
    "wind_speed",
    "wind_direction",
)

# Schema of the metadata columns passed through with the readings.
METADATA_TYPES = {
    "id": "bigint",
    "sampling_rate": "string",
    "software_version": "string",
    "location_id": "bigint",
    "location_country": "string",
}

_COLUMN_NAME_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9_]*")


@dataclass(frozen=True)
class FillSettings:
    """Settings for resampling readings to a time grid and filling its gaps.

    Attributes:
        metrics: Value columns, in order of precedence for a row's label.
        metadata: Columns propagated to empty slots. Leave empty for jobs that return no metadata.
        slot_minutes: Length of a grid slot. Slots are left-closed and aligned to the epoch.
        interpolation_minutes: Maximum interpolation distance from a known value.
        donor_minutes: Maximum gap length to fill from correlated sensors.
        climatology_minutes: Maximum gap length to fill with medians. Longer gaps are outages.
        min_correlation: Minimum Pearson correlation between a sensor and a donor.
        min_shared_slots: Minimum number of overlapping slots required for a correlation.
        zone: Time zone used for local hours, weekdays and months.
        whole_gaps_only: Interpolate only gaps that fit in ``interpolation_minutes``,
            rather than both ends of every gap.
        skip_unmeasured: Exclude metrics that a sensor never reports from its labels.
        scope: Non-null columns that partition the readings into independently filled groups.
        scope_minutes: Optional upper bound on the time span of one such group.
            Lets the pipeline skip steps that cannot apply to a series this short.
        active_minutes: Approximate time within that span that has readings. An outlier timestamp can extend
            the span by decades without affecting this value, so each series is still sorted as a single block.
        block_slots: Maximum number of slots per sensor sorted by one task. Like the next two settings,
            it affects partitioning but never the result.
        panel_sensors: Approximate number of a city's sensors on each side of a tile.
        tile_slots: Number of slots per tile.
    """

    metrics: tuple[str, ...] = CORE_METRICS
    metadata: tuple[str, ...] = tuple(METADATA_TYPES)
    slot_minutes: int = 5
    interpolation_minutes: int = 30
    donor_minutes: int = 360
    climatology_minutes: int = 1440
    min_correlation: float = 0.70
    min_shared_slots: int = 100
    zone: str = LOCAL_ZONE
    whole_gaps_only: bool = False
    skip_unmeasured: bool = False
    scope: tuple[str, ...] = ()
    scope_minutes: int | None = None
    active_minutes: int | None = None
    block_slots: int = 262_144
    panel_sensors: int = 384
    tile_slots: int = 8_192

    def __post_init__(self) -> None:
        names = (*self.metrics, *self.metadata, *self.scope)
        if not self.metrics:
            raise ValueError("at least one metric is needed")
        if len(set(names)) < len(names) or not all(
            _COLUMN_NAME_PATTERN.fullmatch(name) for name in names
        ):
            raise ValueError(
                f"column names must be distinct plain identifiers: {names}"
            )
        if (
            min(
                self.slot_minutes, self.block_slots, self.panel_sensors, self.tile_slots
            )
            < 1
        ):
            raise ValueError("slot, block, panel and tile sizes must be positive")
        if (
            min(
                self.interpolation_minutes, self.donor_minutes, self.climatology_minutes
            )
            < 0
        ):
            raise ValueError("gap limits cannot be negative")
        if not set(self.metadata) <= set(METADATA_TYPES):
            raise ValueError(f"metadata must be among {tuple(METADATA_TYPES)}")
        if not 0 < self.min_correlation <= 1:
            raise ValueError("min_correlation must be above 0 and at most 1")
        ZoneInfo(self.zone)

    def but(self, **changes) -> FillSettings:
        """Return a copy with the given fields replaced."""
        return replace(self, **changes)

    def values_only(self) -> FillSettings:
        """Return a copy without metadata columns, for jobs that do not output them."""
        return replace(self, metadata=())

    def spans_at_most(self, max_slots: int) -> bool:
        """Return whether every series is guaranteed to span at most ``max_slots`` slots."""
        return (
            self.scope_minutes is not None
            and self.scope_minutes // self.slot_minutes + 2 <= max_slots
        )

    @property
    def slot_seconds(self) -> int:
        return self.slot_minutes * 60

    @property
    def interpolation_slots(self) -> int:
        return self.interpolation_minutes // self.slot_minutes

    @property
    def donor_slots(self) -> int:
        return self.donor_minutes // self.slot_minutes

    @property
    def climatology_slots(self) -> int:
        return self.climatology_minutes // self.slot_minutes

    @property
    def series_key(self) -> tuple[str, ...]:
        """The key columns that identify a time series."""
        return (*self.scope, "sensor")

    @property
    def network_key(self) -> tuple[str, ...]:
        """The key columns that identify a group of sensors eligible to be each other's donors."""
        return (*self.scope, "city")

    @property
    def donors_possible(self) -> bool:
        """False if the series are too short to correlate or the donor limit does not exceed the interpolation limit."""
        return self.donor_slots > self.interpolation_slots and not self.spans_at_most(
            self.min_shared_slots - 1
        )


@dataclass(frozen=True)
class IngestWindows:
    """Left-closed tumbling windows for feed ingestion, numbered from 1 at ``origin``.

    Methods with string parameters accept and return SQL expressions.

    Attributes:
        pause_minutes: Grace period after a window ends. Readings that arrive after it are late.
    """

    origin: datetime = datetime(2025, 7, 1, tzinfo=timezone.utc)
    minutes: int = 300
    pause_minutes: int = 30

    def __post_init__(self) -> None:
        if self.origin.tzinfo is None or self.origin.microsecond:
            raise ValueError("origin must be a whole second with a time zone")
        if self.minutes < 1:
            raise ValueError("minutes must be positive")

    @property
    def seconds(self) -> int:
        return self.minutes * 60

    def number(self, ts: str) -> str:
        """Return the number of the window containing ``ts``; 0 or less before the origin."""
        return f"(floor((unix_seconds({ts}) - {int(self.origin.timestamp())}L) / {self.seconds}D) + 1)"

    def start(self, window_number: str) -> str:
        return self.end(f"{window_number} - 1")

    def end(self, window_number: str) -> str:
        return f"timestamp_seconds({int(self.origin.timestamp())}L + ({window_number}) * {self.seconds}L)"

    def is_late(self, event_time: str, arrival_time: str) -> str:
        window_end_micros = f"unix_micros({self.end(self.number(event_time))})"
        return f"(unix_micros({arrival_time}) - {window_end_micros} > {self.pause_minutes * 60_000_000}L)"

    def floor(self, ts: datetime) -> datetime:
        """Return the last window boundary at or before ``ts``."""
        return ts - (ts - self.origin) % timedelta(minutes=self.minutes)

    def ceil(self, ts: datetime) -> datetime:
        """Return the first window boundary at or after ``ts``."""
        return ts + (self.origin - ts) % timedelta(minutes=self.minutes)


@dataclass(frozen=True)
class Profile:
    """An output profile with its own metrics, batch files and archive."""

    name: str
    metrics: tuple[str, ...]
    batch_prefix: str
    delivers_in_order: bool


CORE = Profile("core", CORE_METRICS, "batch_", delivers_in_order=False)
EXTENDED = Profile(
    "extended", EXTENDED_METRICS, "new_source_batch_", delivers_in_order=True
)
PROFILES = (CORE, EXTENDED)

DEFAULTS = FillSettings()
WINDOWS = IngestWindows()


def get_profile(name: str) -> Profile:
    by_name = {profile.name: profile for profile in PROFILES}
    if name not in by_name:
        raise ValueError(f"the profile must be one of {list(by_name)}")
    return by_name[name]
