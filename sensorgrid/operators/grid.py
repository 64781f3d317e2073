"""Resample irregular readings to a regular grid per sensor and apply Tier 1 interpolation.

Readings are reduced to slots with a map-side aggregate before any sorting, so even a sensor
that produces a third of all rows causes no skew downstream.

The tiers exchange a *working grid*: one row per sensor and ``slot`` (numbered from the epoch)
with the sensor's ``first_slot`` and ``last_slot``, the metadata, and two columns per metric:

* ``<metric>``: the value, or null;
* ``<metric>_state``: the value's provenance or, for a null cell, the bounds of its gap
  (see :mod:`sensorgrid.operators.provenance`).

Because every null cell stores its gap bounds, later tiers do not need to re-sort the series.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from sensorgrid.functions.numbers import finite, round_half_even
from sensorgrid.functions.sql import columns, coalesce_sql, aliased_columns
from sensorgrid.functions.times import DAY_SECONDS, bucket, instant
from sensorgrid.operators import line_math
from sensorgrid.operators.ordered import (
    WindowFunction,
    with_window_columns,
    last_non_null,
    explode_range,
    explode_range_in_chunks,
    next_non_null,
    first_non_null,
    previous_non_null,
)
from sensorgrid.operators.provenance import INTERPOLATED, RAW, encode_gap_state
from sensorgrid.runtime import pickle_by_value
from sensorgrid.settings import DEFAULTS, FillSettings

HAS_KEY = "sensor IS NOT NULL AND ts IS NOT NULL"

# Up to this many slots, the cost of sending a series to Python outweighs the gain from vectorization.
_SHORT_SERIES_THRESHOLD = 1024


def is_in_time_range(
    start: datetime | None, end: datetime | None, include_end: bool = False
) -> str:
    """Return a SQL predicate for rows from ``start`` up to ``end``. None leaves that side unbounded."""
    bounds = {">=": start, "<=" if include_end else "<": end}
    return (
        " AND ".join(
            f"ts {op} {instant(bound)}" for op, bound in bounds.items() if bound
        )
        or "true"
    )


def filter_time_range(
    readings: DataFrame,
    start: datetime | None,
    end: datetime | None,
    include_end: bool = False,
) -> DataFrame:
    return readings.where(is_in_time_range(start, end, include_end))


def has_value(settings: FillSettings) -> str:
    """Return a SQL predicate for rows with at least one non-null metric."""
    return f"({coalesce_sql(settings.metrics)} IS NOT NULL)"


def clean_readings(readings: DataFrame, settings: FillSettings = DEFAULTS) -> DataFrame:
    """Drop readings without a sensor or timestamp, replace NaN and infinity with null, and add ``slot``."""
    finite_exprs = {metric: finite(metric) for metric in settings.metrics}
    return readings.where(HAS_KEY).withColumns(
        columns(finite_exprs, slot=bucket("ts", settings.slot_seconds))
    )


def non_empty_reading_keys(
    readings: DataFrame, settings: FillSettings = DEFAULTS
) -> DataFrame:
    """Return the sensor, timestamp and slot of each reading that has at least one finite metric."""
    return (
        clean_readings(readings, settings)
        .where(has_value(settings))
        .select("sensor", "ts", "slot")
    )


def with_measured_span(
    readings: DataFrame, settings: FillSettings = DEFAULTS
) -> FillSettings:
    """Return settings with ``scope_minutes`` and ``active_minutes`` derived from a single scan of ``ts``.

    Without a bound, every series is sorted in blocks, regardless of its length.
    """
    if settings.scope_minutes is not None:
        return settings
    active_days = f"approx_count_distinct({bucket('ts', DAY_SECONDS)}, 0.15)"
    seconds, days = readings.selectExpr(
        "unix_seconds(max(ts)) - unix_seconds(min(ts))", active_days
    ).first()
    return settings.but(
        scope_minutes=(seconds or 0) // 60 + 1, active_minutes=days * DAY_SECONDS // 60
    )


def compute_slot_totals(
    readings: DataFrame, settings: FillSettings = DEFAULTS, keep: Sequence[str] = ()
) -> DataFrame:
    """Aggregate sums, counts and each metadata column's earliest value per sensor and occupied slot.

    Totals from two sets of readings can be combined with :func:`merge_slot_totals`. Columns in
    ``keep`` must be constant within a series.
    """
    aggs = {"reading_count": "count(*)"}
    for name in settings.metadata:
        sort_struct = (
            f"named_struct('ts', ts, 'no_id', id IS NULL, 'id', id, 'value', {name})"
        )
        aggs[f"{name}_first"] = f"min(IF({name} IS NULL, NULL, {sort_struct}))"
    for metric in settings.metrics:
        aggs |= {
            f"{metric}_sum": f"sum({metric})",
            f"{metric}_count": f"count({metric})",
        }
    # Metadata forces a sort aggregate. Grouping by sensor first keeps similar rows adjacent, so they compress well.
    return (
        clean_readings(readings, settings)
        .groupBy("sensor", "slot", *settings.scope, *keep)
        .agg(*aliased_columns(aggs))
    )


def merge_slot_totals(
    totals: DataFrame, settings: FillSettings, **extra_aggs: str
) -> DataFrame:
    """Merge :func:`compute_slot_totals` rows by series and slot, also computing any ``extra_aggs``."""
    sum_cols = [
        "reading_count",
        *(
            f"{metric}_{suffix}"
            for metric in settings.metrics
            for suffix in ("sum", "count")
        ),
    ]
    aggs = {name: f"sum({name})" for name in sum_cols}
    aggs |= {f"{name}_first": f"min({name}_first)" for name in settings.metadata}
    return totals.groupBy(*settings.series_key, "slot").agg(
        *aliased_columns(aggs, **extra_aggs)
    )


def totals_to_means(
    totals: DataFrame, settings: FillSettings, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert slot totals to slot means."""
    return totals.select(
        *settings.series_key,
        *keep,
        "slot",
        "reading_count",
        *aliased_columns({name: f"{name}_first.value" for name in settings.metadata}),
        *aliased_columns(
            {
                metric: f"try_divide({metric}_sum, {metric}_count)"
                for metric in settings.metrics
            }
        ),
    )


def compute_slot_means(
    readings: DataFrame, settings: FillSettings = DEFAULTS, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute each metric's unrounded mean and the earliest metadata per sensor and occupied slot."""
    return totals_to_means(
        compute_slot_totals(readings, settings, keep), settings, keep
    )


def slot_block(settings: FillSettings, slot: str = "slot") -> str | None:
    """Return the block expression for :func:`~sensorgrid.operators.ordered.with_window_columns`.

    Return None if each series' occupied slots fit in a single block.
    """
    active_minutes = settings.active_minutes
    fits_in_block = (
        active_minutes is not None
        and active_minutes <= settings.block_slots * settings.slot_minutes
    )
    return (
        None
        if fits_in_block or settings.spans_at_most(settings.block_slots)
        else f"floor({slot} / {settings.block_slots}D)"
    )


def _with_known_slots(slots: DataFrame, settings: FillSettings) -> DataFrame:
    """Add ``<metric>_slot``: the slot if the metric has a value, otherwise null."""
    known_slot_exprs = {
        f"{metric}_slot": f"IF({metric} IS NULL, NULL, slot)"
        for metric in settings.metrics
    }
    return slots.select("*", *aliased_columns(known_slot_exprs))


def _neighbour_lookups(
    settings: FillSettings, inclusive: bool
) -> dict[str, WindowFunction]:
    window_funcs = {}
    for metric in settings.metrics:
        for source_col, suffix in ((metric, "value"), (f"{metric}_slot", "slot")):
            window_funcs[f"{metric}_left_{suffix}"] = previous_non_null(
                source_col, inclusive
            )
            window_funcs[f"{metric}_right_{suffix}"] = next_non_null(source_col)
    return window_funcs


def with_neighbours(slots: DataFrame, settings: FillSettings) -> DataFrame:
    """Add each metric's previous and next non-null value and slot as ``<metric>_{left,right}_{value,slot}``."""
    window_funcs = _neighbour_lookups(settings, inclusive=False)
    return with_window_columns(
        _with_known_slots(slots, settings),
        settings.series_key,
        "slot",
        slot_block(settings),
        **window_funcs,
    )


def _build_slot_spans(
    slots: DataFrame, settings: FillSettings, **window_funcs: WindowFunction
) -> DataFrame:
    """Extend each occupied slot into a span covering the empty slots after it; forward- then back-fill metadata.

    All window functions run here, on occupied slots only, so no calendar join is needed.
    """
    metadata_funcs = {}
    for name in settings.metadata:
        metadata_funcs |= {
            f"{name}_latest": previous_non_null(name, inclusive=True),
            f"{name}_earliest": first_non_null(name),
        }
    windowed = with_window_columns(
        slots.drop("reading_count"),
        settings.series_key,
        "slot",
        slot_block(settings),
        next_slot=next_non_null("slot"),
        first_slot=first_non_null("slot"),
        last_slot=last_non_null("slot"),
        **metadata_funcs,
        **window_funcs,
    )
    metadata = {
        name: f"coalesce({name}_latest, {name}_earliest)" for name in settings.metadata
    }
    bounds = {"stretch_first": "slot", "stretch_last": "coalesce(next_slot - 1, slot)"}
    return windowed.withColumns(columns(metadata | bounds)).drop(
        "slot", "next_slot", *metadata_funcs
    )


def explode_slot_range(
    spans: DataFrame, first: str, last: str, settings: FillSettings
) -> DataFrame:
    """Explode each span into one row per ``slot`` from ``first`` to ``last``, repartitioning long spans in blocks."""
    if settings.spans_at_most(settings.block_slots):
        return explode_range(spans, first, last, "slot")
    return explode_range_in_chunks(
        spans, first, last, "slot", settings.block_slots, settings.series_key
    )


def _explode_spans(spans: DataFrame, settings: FillSettings) -> DataFrame:
    return explode_slot_range(spans, "stretch_first", "stretch_last", settings)


def densify(slots: DataFrame, settings: FillSettings = DEFAULTS) -> DataFrame:
    """Return a row for every slot from each sensor's first to its last. Added rows have metadata but null metrics."""
    value_exprs = {
        metric: f"IF(slot = stretch_first, {metric}, NULL)"
        for metric in settings.metrics
    }
    dense = _explode_spans(_build_slot_spans(slots, settings), settings)
    return dense.withColumns(columns(value_exprs)).drop("stretch_first", "stretch_last")


def interpolate(
    slots: DataFrame,
    settings: FillSettings = DEFAULTS,
    from_slot: str | None = None,
    for_storing: bool = False,
) -> DataFrame:
    """Build a working grid from slot means, linearly interpolating cells near a known value (Tier 1).

    A cell with a known value on only one side takes that value. All cells are rounded to
    2 decimals. Other columns of ``slots`` are forward-filled into the empty slots that follow.
    ``from_slot`` optionally names a column, constant per series, that holds the first slot to output.
    Earlier slots are still used for interpolation.

    Set ``for_storing`` when the grid will be materialized in full, so Spark can neither prune it nor reuse
    its partitioning. Series that fit in a block then use a cheaper vectorized path with identical results.
    """
    passthrough_cols = [
        name
        for name in slots.columns
        if name not in ("slot", "reading_count", *settings.metrics)
    ]
    if (
        for_storing
        and settings.spans_at_most(settings.block_slots)
        and not settings.spans_at_most(_SHORT_SERIES_THRESHOLD)
    ):
        return _interpolate_by_column(slots, passthrough_cols, settings, from_slot)
    window_funcs = _neighbour_lookups(settings, inclusive=True)
    line_params = {}
    interpolation_exprs = {}
    cell_exprs = {}
    for metric in settings.metrics:
        line_params |= _interpolation_line(metric, settings)
        interpolation_exprs[f"{metric}_on_line"] = (
            f"{metric}_slope * (slot - {metric}_origin) + {metric}_base"
        )
        is_unfilled = f"slot >= {metric}_null_from AND slot <= {metric}_null_to"
        gap_state = encode_gap_state(f"{metric}_null_from", f"{metric}_null_to")
        cell_exprs |= {
            metric: f"IF({is_unfilled}, NULL, {round_half_even(f'{metric}_on_line', 2)})",
            f"{metric}_state": f"IF({is_unfilled}, {gap_state}, IF(slot = {metric}_origin, {RAW}L, {INTERPOLATED}L))",
        }
    passthrough_cols += ["first_slot", "last_slot"]
    spans = _build_slot_spans(
        _with_known_slots(slots, settings), settings, **window_funcs
    )
    if from_slot is not None:
        spans = spans.where(f"stretch_last >= {from_slot}")
        spans = spans.withColumns(
            columns(stretch_first=f"greatest(stretch_first, {from_slot})")
        )
    dense = _explode_spans(
        spans.select(
            *passthrough_cols,
            "stretch_first",
            "stretch_last",
            *aliased_columns(line_params),
        ),
        settings,
    )
    return dense.select("*", *aliased_columns(interpolation_exprs)).select(
        *passthrough_cols, "slot", *aliased_columns(cell_exprs)
    )


def _interpolate_by_column(
    slots: DataFrame,
    passthrough_cols: Sequence[str],
    settings: FillSettings,
    from_slot: str | None,
) -> DataFrame:
    schema = (
        slots.select(*passthrough_cols)
        .schema.toNullable()
        .add("first_slot", "long")
        .add("last_slot", "long")
    )
    schema.add("slot", "long")
    for metric in settings.metrics:
        schema.add(metric, "double").add(f"{metric}_state", "long")
    interpolate_group = partial(
        pickle_by_value(line_math.interpolate_series),
        schema=to_arrow_schema(schema),
        metrics=settings.metrics,
        metadata=settings.metadata,
        reach=settings.interpolation_slots,
        whole_gaps_only=settings.whole_gaps_only,
        from_slot=from_slot,
        states=(RAW, INTERPOLATED),
    )
    grouped = slots.select(*passthrough_cols, "slot", *settings.metrics).groupBy(
        *settings.series_key
    )
    grid = grouped.applyInArrow(lambda table: interpolate_group(table), schema)
    return grid.withColumns(
        columns({metric: round_half_even(metric, 2) for metric in settings.metrics})
    )


def _interpolation_line(metric: str, settings: FillSettings) -> dict[str, str]:
    """Return SQL expressions for the line through a metric's known neighbours and the slot range to leave null.

    All five expressions are non-nullable, which keeps the generated per-slot code small enough for the JVM to compile.
    """
    left = f"{metric}_left"
    right = f"{metric}_right"
    limit = settings.interpolation_slots
    null_offset = 1 if settings.whole_gaps_only else limit + 1
    null_from = f"coalesce({left}_slot + {null_offset}, first_slot, 0)"
    null_to = f"coalesce({right}_slot - {null_offset}, last_slot, 0)"
    if settings.whole_gaps_only:
        is_fillable = f"{null_to} - {null_from} < {limit} AND coalesce({left}_slot, {right}_slot) IS NOT NULL"
        null_to = f"IF({is_fillable}, {null_from} - 1, {null_to})"
    return {
        f"{metric}_origin": f"coalesce({left}_slot, first_slot - 1, 0)",
        f"{metric}_base": f"coalesce({left}_value, {right}_value, 0)",
        f"{metric}_slope": f"coalesce(({right}_value - {left}_value) / ({right}_slot - {left}_slot), 0)",
        f"{metric}_null_from": null_from,
        f"{metric}_null_to": null_to,
    }


def resample(readings: DataFrame, settings: FillSettings = DEFAULTS) -> DataFrame:
    """Resample readings to an interpolated working grid."""
    return interpolate(compute_slot_means(readings, settings), settings)
