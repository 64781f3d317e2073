"""Tiers 3 and 4: fill gaps with the sensor's hour-of-week median and mark longer gaps as outages.

Medians are exact. Each group holds one sensor's slots for one hour of the week: 12 values per week of history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from sensorgrid.functions.numbers import median_of_sorted
from sensorgrid.functions.sql import any_of, columns, aliased_columns
from sensorgrid.functions.times import hour_of_week
from sensorgrid.operators.gaps import is_outage, medians_may_fill, never_measured
from sensorgrid.operators.grid import has_value
from sensorgrid.operators.provenance import CLIMATOLOGY, SENSOR_DOWN, gap_length
from sensorgrid.operators.shape import expand_metric_templates, slot_start
from sensorgrid.runtime import materialize
from sensorgrid.settings import FillSettings


def with_week_hour(grid: DataFrame, settings: FillSettings) -> DataFrame:
    """Add ``week_hour``, the number of hours from Monday 00:00 to the slot's start in local time."""
    return grid.select(
        "*",
        *aliased_columns(week_hour=hour_of_week(slot_start(settings), settings.zone)),
    )


def _needs_median(metric: str, settings: FillSettings) -> str:
    return medians_may_fill(gap_length(metric), settings)


def filter_needing_medians(grid: DataFrame, settings: FillSettings) -> DataFrame:
    """Return the rows with a gap that is eligible for a median fill."""
    return grid.where(
        any_of(_needs_median(metric, settings) for metric in settings.metrics)
    )


def _filter_to_needed_hours(
    values: DataFrame, gap_rows: DataFrame, settings: FillSettings
) -> DataFrame:
    """Return the rows of ``values`` whose series key and ``week_hour`` occur in ``gap_rows``.

    The hours are encoded as one bitmap per series. This is small enough to broadcast even for a very large fleet,
    so unneeded rows are dropped before any shuffle.
    """
    bit_mask = "shiftleft(1L, week_hour & 63)"
    bitmap_words = {
        f"_hours_{i}": f"bit_or(IF(week_hour div 64 = {i}, {bit_mask}, 0L))"
        for i in range(3)
    }
    hour_bitmaps = gap_rows.groupBy(*settings.series_key).agg(
        *aliased_columns(bitmap_words)
    )
    is_needed = f"bit_get(array({', '.join(bitmap_words)})[shiftright(week_hour, 6)], week_hour & 63) = 1"
    # Materialize the bitmaps so that their size is known when the join is planned.
    return (
        values.join(materialize(hour_bitmaps, "hours"), list(settings.series_key))
        .where(is_needed)
        .drop(*bitmap_words)
    )


def compute_hourly_medians(
    grid: DataFrame, settings: FillSettings, needed_by: DataFrame | None = None
) -> DataFrame:
    """Compute each metric's ``_median`` and sample count (``_slots``) per sensor and ``week_hour``.

    If ``needed_by`` is given, include only the hours in which its rows have a gap eligible for a median fill.
    """
    group_key = [*settings.series_key, "week_hour"]
    values = with_week_hour(grid.where(has_value(settings)), settings)
    if needed_by is not None:
        values = _filter_to_needed_hours(
            values,
            with_week_hour(filter_needing_medians(needed_by, settings), settings),
            settings,
        )
    # For groups this small, a sorted list is three times as fast as the ``median`` aggregate.
    sorted_values = values.groupBy(*group_key).agg(
        *aliased_columns(
            {
                metric: f"sort_array(collect_list({metric}))"
                for metric in settings.metrics
            }
        )
    )
    stat_templates = {"median": median_of_sorted("{m}"), "slots": "bigint(size({m}))"}
    return sorted_values.select(
        *group_key,
        *aliased_columns(expand_metric_templates(stat_templates, settings.metrics)),
    )


def _median_fills(settings: FillSettings) -> dict[str, Column]:
    """Build the expressions that fill each metric from its ``_median`` column and update its state."""
    fill_exprs = {}
    for metric in settings.metrics:
        can_fill = f"{_needs_median(metric, settings)} AND {metric}_median IS NOT NULL"
        fill_exprs |= {
            metric: f"IF({can_fill}, {metric}_median, {metric})",
            f"{metric}_state": f"IF({can_fill}, {CLIMATOLOGY}, {metric}_state)",
        }
    return columns(fill_exprs)


def fill_from_medians(
    grid: DataFrame, medians: DataFrame, settings: FillSettings
) -> DataFrame:
    """Tier 3: fill gaps of up to ``climatology_minutes`` with the hour-of-week median, where available."""
    with_medians = with_week_hour(grid, settings).join(
        medians, [*settings.series_key, "week_hour"], "left"
    )
    return with_medians.withColumns(_median_fills(settings)).select(*grid.columns)


def fill_from_own_medians(grid: DataFrame, settings: FillSettings) -> DataFrame:
    """Tier 3: fill gaps with the grid's own medians. Adds no shuffle when run directly after interpolation."""
    median = (
        f"median({{m}}) OVER (PARTITION BY {', '.join(settings.series_key)}, week_hour)"
    )
    medians = expand_metric_templates({"median": median}, settings.metrics)
    with_medians = with_week_hour(grid, settings).select("*", *aliased_columns(medians))
    return with_medians.withColumns(_median_fills(settings)).select(*grid.columns)


def mark_outages(grid: DataFrame, settings: FillSettings) -> DataFrame:
    """Tier 4: mark cells in gaps too long to fill as ``SENSOR_DOWN``, leaving their values null."""
    state_exprs = {}
    for metric in settings.metrics:
        is_down = is_outage(gap_length(metric), settings)
        if settings.skip_unmeasured:
            is_down += f" AND NOT {never_measured(metric)}"
        state_exprs[f"{metric}_state"] = f"IF({is_down}, {SENSOR_DOWN}, {metric}_state)"
    return grid.withColumns(columns(state_exprs))
