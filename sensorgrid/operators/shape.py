"""Schemas for readings and grids, and helpers to unpivot metric columns into rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame

from sensorgrid.functions.numbers import finite, parse_long
from sensorgrid.functions.sql import any_of, aliased_columns
from sensorgrid.functions.times import bucket_start, parse_instant, format_utc_minutes
from sensorgrid.operators.provenance import row_label
from sensorgrid.settings import METADATA_TYPES, FillSettings

# Leading columns of the readings and output grid schemas, in output order.
_READING_LEADING_COLUMNS = (
    "id",
    "sampling_rate",
    "ts",
    "sensor",
    "software_version",
    "location_id",
    "location_country",
)
_GRID_LEADING_COLUMNS = (
    "ts",
    "id",
    "sampling_rate",
    "sensor",
    "software_version",
    "location_id",
    "location_country",
)
_COLUMN_TYPES = {
    "ts": "timestamp",
    "sensor": "bigint",
    "data_source": "string",
    "timestamp_utc": "string",
    **METADATA_TYPES,
}

# CSV headers that differ from their column names.
_CSV_NAMES = {
    "ts": "timestamp",
    "pm1": "PM1",
    "pm2_5": "PM2_5",
    "pm10": "PM10",
    "co2": "CO2",
    "no2": "NO2",
    "o3": "O3",
    "so2": "SO2",
    "co": "CO",
    "nox": "NOX",
    "tsp": "TSP",
    "voc": "VOC",
}

WEEKDAY_AND_HOUR = (
    "int(week_hour div 24) AS local_weekday",
    "week_hour % 24 AS local_hour",
)


def reading_types(metrics: Sequence[str]) -> dict[str, str]:
    """Return the readings schema as an ordered mapping of column name to type."""
    return {
        name: _COLUMN_TYPES.get(name, "double")
        for name in (*_READING_LEADING_COLUMNS, *metrics)
    }


def grid_types(metrics: Sequence[str]) -> dict[str, str]:
    """Return the output grid schema as an ordered mapping of column name to type."""
    return {
        name: _COLUMN_TYPES.get(name, "double")
        for name in (*_GRID_LEADING_COLUMNS, *metrics, "data_source", "timestamp_utc")
    }


def csv_headers(metrics: Sequence[str]) -> dict[str, str]:
    """Return an ordered mapping of output grid column name to CSV header."""
    return {name: _CSV_NAMES.get(name, name) for name in grid_types(metrics)}


def conform_to_schema(
    rows: DataFrame, column_types: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep``, then the given columns cast to their types. Missing columns and failed casts become null."""
    source_types = dict(rows.dtypes)

    def cast_expr(name: str, target_type: str) -> str:
        if name not in source_types:
            return f"CAST(NULL AS {target_type})"
        if source_types[name] == target_type:
            return name
        if target_type == "bigint":
            return parse_long(f"string({name})")
        if target_type == "timestamp":
            return parse_instant(f"string({name})")
        converted = f"try_cast({name} AS {target_type})"
        return finite(converted) if target_type == "double" else converted

    return rows.select(
        *keep,
        *aliased_columns(
            {
                name: cast_expr(name, target_type)
                for name, target_type in column_types.items()
            }
        ),
    )


def slot_start(settings: FillSettings, slot: str = "slot") -> str:
    return bucket_start(slot, settings.slot_seconds)


def slot_range_columns(
    first_slot: str, last_slot: str, settings: FillSettings
) -> list[Column]:
    """Return the report columns for a slot range: the start times of its first and last slots, and the slot count."""
    return aliased_columns(
        first_ts=slot_start(settings, first_slot),
        last_ts=slot_start(settings, last_slot),
        slots=f"({last_slot}) - ({first_slot}) + 1",
    )


def to_output_schema(
    grid: DataFrame, settings: FillSettings, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert an intermediate grid to the output schema: timestamp, metadata, metrics, source label and UTC string."""
    ts_expr = slot_start(settings)
    utc_expr = format_utc_minutes(f"slot * {settings.slot_minutes}L")
    labelled = grid.select(
        "*",
        *aliased_columns(
            ts=ts_expr, data_source=row_label(settings.metrics), timestamp_utc=utc_expr
        ),
    )
    return conform_to_schema(labelled, grid_types(settings.metrics), keep)


def select_output_values(grid: DataFrame, settings: FillSettings) -> DataFrame:
    """Return the sensor, timestamp, metrics and source label of an intermediate grid."""
    return to_output_schema(grid, settings).select(
        "sensor", "ts", *settings.metrics, "data_source"
    )


def expand_metric_templates(
    templates: Mapping[str, str], metrics: Sequence[str]
) -> dict[str, str]:
    """Expand each template per metric, replacing ``{m}`` with the metric name. Keys are ``<metric>_<name>``."""
    return {
        f"{metric}_{name}": template.replace("{m}", metric)
        for metric in metrics
        for name, template in templates.items()
    }


def metric_lookup_expr(template: str, metrics: Sequence[str]) -> str:
    """Build a CASE expression that evaluates the template for the metric named in the ``metric`` column."""
    cases = " ".join(
        f"WHEN '{metric}' THEN {template.replace('{m}', metric)}" for metric in metrics
    )
    return f"CASE metric {cases} END"


def unpivot_metrics(
    rows: DataFrame,
    metrics: Sequence[str],
    keep: Sequence[str],
    where: str | None = None,
    **fields: str,
) -> DataFrame:
    """Unpivot to one row per input row and metric, with the metric name in the ``metric`` column.

    In ``fields`` and ``where``, ``{m}`` is a placeholder for the metric name. Rows in which no metric
    satisfies ``where`` are filtered out before the unpivot.
    """
    predicate = where or "true"
    stack_args = ", ".join(
        ", ".join(
            [
                f"'{metric}'",
                *(
                    template.replace("{m}", metric)
                    for template in (predicate, *fields.values())
                ),
            ]
        )
        for metric in metrics
    )
    return (
        rows.where(any_of(predicate.replace("{m}", metric) for metric in metrics))
        .selectExpr(
            *keep,
            f"stack({len(metrics)}, {stack_args}) AS ({', '.join(['metric', '_wanted', *fields])})",
        )
        .where("_wanted")
        .drop("_wanted")
    )
