"""Parse the record feed: paginated JSON records, each with a list of named measurements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sensorgrid.functions.numbers import (
    parse_double,
    finite,
    round_half_even,
    parse_long,
)
from sensorgrid.functions.sql import columns, case_when, aliased_columns, quoted
from sensorgrid.functions.times import instant, parse_instant
from sensorgrid.settings import METADATA_TYPES, WINDOWS, IngestWindows
from sensorgrid.sources.json_bodies import array_size_or_zero, with_document

# All leaf fields are read as strings because the feed sends both quoted and unquoted numbers.
PAGE_SCHEMA = """struct<
    next: string,
    results: array<struct<
        id: string, sampling_rate: string, timestamp: string, sensor: string, software_version: string,
        location: struct<id: string, country: string>,
        sensordatavalues: array<struct<value: string, value_type: string>>>>>"""

# The feed's name for each metric. The particulate matter codes are not ordered by particle size.
VALUE_TYPES = {
    "humidity": "humidity",
    "temperature": "temperature",
    "pm1": "P0",
    "pm10": "P1",
    "pm2_5": "P2",
}

RECORD_COLUMNS = ("page_id", "record_no", "sensor", "ts", *METADATA_TYPES)
BROKEN_PAGE = "broken_page"
# Not an error: the record is valid but outside the run's time range or locations.
NOT_DUE = "not_due"


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add the parsed ``document``. A page is valid if ``document.results`` is not null."""
    return with_document(pages, PAGE_SCHEMA)


def scan_records(
    pages: DataFrame, keep: Sequence[str] = (), with_broken: bool = False
) -> DataFrame:
    """Explode pages into one typed row per record, with its raw ``measurements`` and the page's ``keep`` columns.

    With ``with_broken``, a malformed page yields one row with ``record_no`` 0, so that a single
    pass over the JSON produces both the job's input and its quarantine rows.
    """
    exploded = (
        parse_pages(pages)
        .selectExpr(
            "page_id",
            *keep,
            "document.results IS NULL AS is_broken",
            "document.results AS results",
        )
        .selectExpr(
            "page_id",
            *keep,
            "is_broken",
            "posexplode_outer(results) AS (position, record)",
        )
    )
    return exploded.where(
        "position IS NOT NULL" + (" OR is_broken" if with_broken else "")
    ).select(
        "page_id",
        *keep,
        *aliased_columns(
            record_no="coalesce(position + 1, 0)",
            sensor=parse_long("record.sensor"),
            ts_text="record.timestamp",
            ts=parse_instant("record.timestamp"),
            id=parse_long("record.id"),
            sampling_rate="record.sampling_rate",
            software_version="record.software_version",
            location_id=parse_long("record.location.id"),
            location_country="record.location.country",
            measurement_count=array_size_or_zero("record.sensordatavalues"),
            measurements="record.sensordatavalues",
        ),
    )


def _measurement_mean_expr(value_type: str) -> str:
    """Return SQL for the mean of a record's numeric values for ``value_type``. The string ``nan`` is parsed as NaN."""
    number_expr = f"coalesce({parse_double('text')}, IF(lower(trim(text)) = 'nan', double('nan'), NULL))"
    return f"""aggregate(
        transform(filter(measurements, m -> m.value_type = {value_type}).value, text -> {number_expr}),
        named_struct('total', 0D, 'n', 0),
        (so_far, number) -> IF(number IS NULL, so_far, named_struct('total', so_far.total + number, 'n', so_far.n + 1)),
        whole -> try_divide(whole.total, whole.n))"""


def _measurement_value_expr(value_type: str) -> str:
    """Return SQL for a measurement's value. Requires the record's ``names`` column.

    Most names occur once and are looked up directly. Duplicates use :func:`_measurement_mean_expr`.
    """
    single_value = (
        f"get(measurements, int(array_position(names, {value_type})) - 1).value"
    )
    has_duplicates = (
        f"array_size(array_remove(names, {value_type})) < array_size(names) - 1"
    )
    return f"IF({has_duplicates}, {_measurement_mean_expr(value_type)}, {parse_double(single_value)})"


def _with_measurement_names(records: DataFrame) -> DataFrame:
    return records.selectExpr("*", "measurements.value_type AS names")


def _round_mean_expr(mean: str) -> str:
    """Return SQL that rounds a record's mean to 4 decimals. The result is null if any averaged value was NaN."""
    return round_half_even(finite(mean), 4)


def with_metrics(records: DataFrame) -> DataFrame:
    """Replace ``measurements`` with one column per core metric, averaging duplicates within a record."""
    mean_exprs = {
        metric: _measurement_value_expr(quoted(value_type))
        for metric, value_type in VALUE_TYPES.items()
    }
    averaged = (
        _with_measurement_names(records)
        .select("*", *aliased_columns(mean_exprs))
        .drop("measurements", "names")
    )
    return averaged.withColumns(
        columns({metric: _round_mean_expr(metric) for metric in mean_exprs})
    )


def with_measurement_means(records: DataFrame) -> DataFrame:
    """Add ``means``, a map from each numeric measurement's name to its mean, including names not in ``VALUE_TYPES``."""
    is_numeric = (
        f"{parse_double('m.value')} IS NOT NULL OR lower(trim(m.value)) = 'nan'"
    )
    numeric_names = f"array_distinct(filter(measurements, m -> m.value_type IS NOT NULL AND ({is_numeric})).value_type)"
    means = f"map_from_entries(transform({numeric_names}, name -> struct(name, {_measurement_value_expr('name')})))"
    rounded_means = (
        f"transform_values({means}, (name, mean) -> {_round_mean_expr('mean')})"
    )
    return (
        _with_measurement_names(records)
        .select("*", *aliased_columns(means=rounded_means))
        .drop("names")
    )


def validate_records(
    records: DataFrame,
    registry: DataFrame,
    windows: IngestWindows = WINDOWS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Add the registry's ``city``, ``country`` and ``keep`` columns, and a rejection ``reason`` (null if valid)."""
    reason = case_when(
        {
            BROKEN_PAGE: "record_no = 0",
            "bad_time": "ts IS NULL",
            "no_sensor": "sensor IS NULL",
            "before_origin": f"ts < {instant(windows.origin)}",
            "unregistered": "registered IS NULL",
            "not_public": "is_public IS NOT TRUE",
            "no_city": "city IS NULL",
        }
    )
    registry_columns = ["city", "country", *keep]
    registered_sensors = registry.selectExpr(
        "sensor", *registry_columns, "is_public", "true AS registered"
    )
    return records.join(registered_sensors, "sensor", "left").select(
        *records.columns, *registry_columns, *aliased_columns(reason=reason)
    )


def get_valid_records(
    pages: DataFrame, registry: DataFrame, windows: IngestWindows = WINDOWS
) -> DataFrame:
    """Return the core jobs' input: readings timestamped at or after the origin, from public sensors with a city."""
    return validate_records(with_metrics(scan_records(pages)), registry, windows).where(
        "reason IS NULL"
    )
