"""Run the four gap-filling tiers in order: interpolation, donor fills, median fills and outage marking."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sensorgrid.functions.sql import aliased_columns
from sensorgrid.operators.climatology import (
    fill_from_medians,
    fill_from_own_medians,
    compute_hourly_medians,
    mark_outages,
)
from sensorgrid.operators.donors import (
    compute_donor_fills,
    find_eligible_gaps,
    merge_fills,
)
from sensorgrid.operators.gaps import has_hole
from sensorgrid.operators.grid import (
    interpolate,
    compute_slot_means,
    with_measured_span,
)
from sensorgrid.operators.networks import sensor_cities, with_network
from sensorgrid.operators.shape import (
    conform_to_schema,
    to_output_schema,
    reading_types,
)
from sensorgrid.operators.tiles import TiledGrid
from sensorgrid.runtime import materialize
from sensorgrid.settings import DEFAULTS, FillSettings


def materialize_grid(
    slots: DataFrame,
    registry: DataFrame | None,
    settings: FillSettings,
    fill_unmeasured: bool = False,
) -> DataFrame:
    """Run Tier 1 and materialize the grid for reuse, setting ``has_hole`` on rows that later tiers may fill.

    If a registry is given, also add each sensor's network, which donor filling requires.
    """
    enriched_slots = (
        slots
        if registry is None
        else with_network(slots.drop("city"), registry, settings)
    )
    grid = interpolate(enriched_slots, settings, for_storing=True)
    return materialize(
        grid.select(
            "*", *aliased_columns(has_hole=has_hole(settings, fill_unmeasured))
        ),
        "grid",
    )


def fill_holes_from_donors(
    grid: DataFrame, settings: FillSettings, donors: DataFrame | None = None
) -> DataFrame:
    """Tier 2: apply donor fills to a materialized grid's incomplete rows, then materialize and return those rows."""
    gaps = find_eligible_gaps(grid, settings, include_unmeasured=donors is not None)
    fills = compute_donor_fills(TiledGrid(grid, settings), gaps, settings, donors)
    return materialize(
        merge_fills(grid.where("has_hole"), fills, settings), "donor-filled"
    )


def replace_incomplete_rows(grid: DataFrame, updated_rows: DataFrame) -> DataFrame:
    """Union a materialized grid's complete rows with the updated version of its incomplete rows."""
    return grid.where("NOT has_hole").unionByName(updated_rows)


def with_outages_marked(
    grid: DataFrame, incomplete_rows: DataFrame, settings: FillSettings
) -> DataFrame:
    """Tier 4: mark outages in the result of :func:`replace_incomplete_rows`.

    A complete row can only be marked as down for an unmeasured metric.
    """
    if settings.skip_unmeasured:
        return replace_incomplete_rows(grid, mark_outages(incomplete_rows, settings))
    return mark_outages(replace_incomplete_rows(grid, incomplete_rows), settings)


def fill_slots(
    slots: DataFrame,
    registry: DataFrame | None,
    settings: FillSettings = DEFAULTS,
    donors: DataFrame | None = None,
    medians: DataFrame | None = None,
) -> DataFrame:
    """Run slot means through all four tiers and return the working grid.

    When donors cannot be used, each series is independent and all tiers run in the task
    that sorts it. Otherwise the grid is materialized after Tier 1. Most rows are complete by then
    and are not shuffled; only incomplete rows go through the joins of the later tiers.

    Args:
        registry: Maps each ``sensor`` to its ``city``. If None, no donors are used.
        donors: Precomputed donor pairs, as returned by ``find_donors``. Derived from the grid by default.
        medians: Precomputed medians, as returned by ``compute_hourly_medians``. Derived from the grid by default.
    """
    use_donors = registry is not None and (
        donors is not None or settings.donors_possible
    )
    if not use_donors and medians is None:
        skip_city_join = registry is None or "city" in slots.columns
        enriched_slots = (
            slots
            if skip_city_join
            else slots.join(sensor_cities(registry), "sensor", "left")
        )
        return mark_outages(
            fill_from_own_medians(interpolate(enriched_slots, settings), settings),
            settings,
        )
    # Precomputed donors or medians can fill a metric even if it has no values in this grid.
    grid = materialize_grid(
        slots,
        registry,
        settings,
        fill_unmeasured=donors is not None or medians is not None,
    )
    incomplete_rows = (
        fill_holes_from_donors(grid, settings, donors)
        if use_donors
        else grid.where("has_hole")
    )
    if medians is None:
        medians = compute_hourly_medians(
            replace_incomplete_rows(grid, incomplete_rows),
            settings,
            needed_by=incomplete_rows,
        )
    return with_outages_marked(
        grid, fill_from_medians(incomplete_rows, medians, settings), settings
    )


def fill_grid(
    readings: DataFrame, registry: DataFrame | None, settings: FillSettings = DEFAULTS
) -> DataFrame:
    """Build a gap-filled working grid from readings, recording the provenance of each cell."""
    settings = with_measured_span(readings, settings)
    return fill_slots(compute_slot_means(readings, settings), registry, settings)


def fill_gaps(
    readings: DataFrame,
    registry: DataFrame | None = None,
    settings: FillSettings = DEFAULTS,
) -> DataFrame:
    """Resample readings to a regular, gap-filled, labelled grid with one row per sensor and slot in its span.

    ``readings`` requires ``sensor``, ``ts`` and the ``settings.scope`` columns. Mismatched types are cast, naive
    timestamps are treated as UTC, and missing metric and metadata columns are null.
    ``registry`` requires ``sensor`` and ``city``.
    """
    if missing := {"sensor", "ts"} - set(readings.columns):
        raise ValueError(f"the readings lack the columns {sorted(missing)}")
    typed_readings = conform_to_schema(
        readings, reading_types(settings.metrics), keep=settings.scope
    )
    return to_output_schema(
        fill_grid(typed_readings, registry, settings), settings, keep=settings.scope
    )
