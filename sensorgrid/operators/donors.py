"""Tier 2: fill medium-length gaps from correlated sensors in the same city.

"Spatial" refers to correlation, not distance: the feeds have no coordinates. Grids passed to
this module come from :func:`~sensorgrid.operators.chain.materialize_grid`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sensorgrid.functions.numbers import round_half_even
from sensorgrid.functions.sql import columns, aliased_columns
from sensorgrid.operators.gaps import donors_may_fill, list_gaps
from sensorgrid.operators.grid import explode_slot_range
from sensorgrid.operators.networks import (
    build_time_axis,
    with_axis_run_length,
    with_full_axis_length,
)
from sensorgrid.operators.provenance import (
    RAW,
    SPATIAL,
    encode_gap_state,
    state_columns,
)
from sensorgrid.operators.shape import metric_lookup_expr
from sensorgrid.operators.tiles import TiledGrid, merge_sums
from sensorgrid.settings import FillSettings

WEIGHTED_MEAN = round_half_even("weighted_sum / weight_sum", 2)


def with_correlation(
    moments: DataFrame, settings: FillSettings, range_tolerance: float = 0.0
) -> DataFrame:
    """Add the Pearson correlation ``r``.

    It is null if the pair shares too few slots or either sensor's value range is at most ``range_tolerance``.
    """
    min_range = "least(sensor_high - sensor_low, donor_high - donor_low)"
    is_defined = f"shared_slots >= {settings.min_shared_slots} AND {min_range} > {range_tolerance}D"
    r = "nanvl(try_divide(products, sqrt(sensor_squares) * sqrt(donor_squares)), NULL)"
    return moments.select(
        "*",
        *aliased_columns(r=f"IF({is_defined}, IF(abs({r}) > 1, sign({r}), {r}), NULL)"),
    )


def compute_correlations(tiles: TiledGrid, settings: FillSettings) -> DataFrame:
    """Compute moments and ``r`` per metric for each ordered pair of same-city sensors that share a slot."""
    return symmetrize_pairs(with_correlation(tiles.moments(), settings), settings)


def symmetrize_pairs(pairs: DataFrame, settings: FillSettings) -> DataFrame:
    """Emit each pair and its ``r`` in both directions, so each sensor appears as the other's ``donor``."""

    def pair_columns(target: str, source: str) -> str:
        return f"{target}, {source}, {target}_mean, {source}_mean, {target}_squares, {source}_squares"

    forward = pair_columns("sensor", "donor")
    backward = pair_columns("donor", "sensor")
    return pairs.selectExpr(
        *settings.network_key,
        "panels",
        "metric",
        "shared_slots",
        "r",
        "products",
        f"stack(2, {forward}, {backward}) AS ({forward})",
    )


def select_donors(pairs: DataFrame, settings: FillSettings) -> DataFrame:
    """Keep pairs that meet the correlation threshold and add the least-squares fit of sensor on donor."""
    slope = "products / donor_squares"
    return pairs.where(f"r >= {settings.min_correlation}D").select(
        "*",
        *aliased_columns(slope=slope, intercept=f"sensor_mean - {slope} * donor_mean"),
    )


def find_donors(tiles: TiledGrid, settings: FillSettings) -> DataFrame:
    return select_donors(compute_correlations(tiles, settings), settings)


def find_eligible_gaps(
    grid: DataFrame, settings: FillSettings, include_unmeasured: bool = False
) -> DataFrame:
    """Return the gaps whose length on the city's time axis makes them eligible for donor filling.

    A city-wide outage does not count towards gap length, but axis slots outside the sensor's own span do.
    An all-null channel is a single gap covering the whole axis. It is excluded unless ``include_unmeasured``
    is set, since its donors can only be learned from other data.
    """
    gaps = list_gaps(
        grid.where("has_hole AND city IS NOT NULL"),
        settings,
        keep=["city", "panels", "first_slot"],
    )
    axis = build_time_axis(grid, settings)
    runs = with_axis_run_length(gaps, axis, settings)
    if include_unmeasured:
        unmeasured = gaps.where("known_before IS NULL AND known_after IS NULL")
        runs = runs.unionByName(with_full_axis_length(unmeasured, axis, settings))
    return runs.where(donors_may_fill("run_slots", settings)).drop(
        "known_before", "known_after", "run_slots"
    )


def compute_donor_fills(
    tiles: TiledGrid,
    gaps: DataFrame,
    settings: FillSettings,
    donors: DataFrame | None = None,
    also: Sequence[str] = (),
) -> DataFrame:
    """Return one row per fillable gap cell; ``fill_value`` is the donors' r-weighted mean, rounded to 2 decimals.

    ``donors`` holds pairs as returned by :func:`find_donors`. If omitted, they are derived from ``tiles``.
    ``also`` names additional sums to request from :meth:`~sensorgrid.operators.tiles.TiledGrid.donor_sums`.
    """
    if donors is None and not tiles.hold_whole_series:
        donors = find_donors(tiles, settings)
    # Partition by gap so that the aggregation across panels and :func:`merge_fills` share this shuffle.
    sums = merge_sums(
        tiles.donor_sums(gaps, donors, also).repartition(
            *settings.series_key, "gap_first"
        )
    )
    return sums.select("*", *aliased_columns(fill_value=WEIGHTED_MEAN))


def lookup_donor_values(
    cells: DataFrame, donors: DataFrame, grid: DataFrame, settings: FillSettings
) -> DataFrame:
    """Join each cell to every donor with a value in the same slot, adding that value and the pair's ``r``."""
    join_key = [*settings.series_key, "metric"]
    state_cols = state_columns(settings.metrics)
    donor_values = grid.selectExpr(
        *settings.scope, "sensor AS donor", "slot", *settings.metrics, *state_cols
    )
    return (
        cells.join(donors.select(*join_key, "donor", "r"), join_key)
        .join(donor_values, [*settings.scope, "donor", "slot"])
        .select(
            *cells.columns,
            "donor",
            "r",
            *aliased_columns(
                donor_value=metric_lookup_expr("{m}", settings.metrics),
                donor_observed=f"{metric_lookup_expr('{m}_state', settings.metrics)} = {RAW}",
            ),
        )
        .where("donor_value IS NOT NULL")
    )


def _split_gaps(fills: DataFrame, settings: FillSettings) -> DataFrame:
    """Return every cell of each gap that has a fill, with its ``fill_value`` (if any) and ``new_state``.

    Each fill generates its own cell and the nulls after it; a gap's first fill also generates the leading nulls.
    """
    gap_key = [*settings.series_key, "metric", "gap_first"]
    # A gap contains at most ``donor_slots`` fills, so each window partition is small.
    gap_window = f"OVER (PARTITION BY {', '.join(gap_key)} ORDER BY slot)"
    fill_ranges = fills.select(
        *gap_key,
        "first_slot",
        "slot",
        "fill_value",
        *aliased_columns(
            null_from=f"IF(lag(slot) {gap_window} IS NULL, gap_first, slot)",
            null_to=f"coalesce(lead(slot) {gap_window} - 1, gap_last)",
        ),
    )
    segments_expr = """stack(3,
        null_from, slot - 1, NULL,
        slot, slot, fill_value,
        slot + 1, null_to, NULL) AS (piece_first, piece_last, fill_value)"""
    segments = (
        fill_ranges.selectExpr(
            *settings.series_key, "metric", "first_slot", segments_expr
        )
        .where("piece_first <= piece_last")
        .select(
            "*",
            *aliased_columns(
                new_state=f"IF(fill_value IS NULL, {encode_gap_state('piece_first', 'piece_last')}, {SPATIAL})"
            ),
        )
    )
    return explode_slot_range(segments, "piece_first", "piece_last", settings)


def merge_fills(grid: DataFrame, fills: DataFrame, settings: FillSettings) -> DataFrame:
    """Merge donor fills into a working grid and update the bounds of the remaining gaps."""
    pivot_aggs, merged_exprs = {}, {}
    for metric in settings.metrics:
        for field in ("fill_value", "new_state"):
            pivot_aggs[f"{metric}_{field}"] = (
                f"max(IF(metric = '{metric}', {field}, NULL))"
            )
        merged_exprs[metric] = f"coalesce({metric}, {metric}_fill_value)"
        merged_exprs[f"{metric}_state"] = (
            f"coalesce({metric}_new_state, {metric}_state)"
        )
    row_key = [*settings.series_key, "slot"]
    updates = (
        _split_gaps(fills, settings).groupBy(*row_key).agg(*aliased_columns(pivot_aggs))
    )
    return (
        grid.join(updates, row_key, "left")
        .withColumns(columns(merged_exprs))
        .select(*grid.columns)
    )
