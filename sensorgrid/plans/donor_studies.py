"""Tier 2 (spatial fill) analysis: donor selection, donor weights and alternative fill strategies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sensorgrid.functions.sql import aliased_columns, string_array
from sensorgrid.operators import donors
from sensorgrid.operators.donor_graph import cascade_fills, find_connected_groups
from sensorgrid.operators.gaps import list_gaps, measured_series, never_measured
from sensorgrid.operators.grid import has_value, interpolate, compute_slot_means
from sensorgrid.operators.networks import (
    explode_axis_slots,
    build_time_axis,
    with_axis_run_length,
    with_network,
)
from sensorgrid.operators.shape import unpivot_metrics, slot_start
from sensorgrid.operators.tiles import TiledGrid
from sensorgrid.runtime import (
    materialize,
    materialize_concurrently,
    resolve_output_folder,
    store,
)
from sensorgrid.settings import DEFAULTS, FillSettings
from sensorgrid.sources.inputs import read_grid, read_readings
from sensorgrid.sources.tables import read_table


def _compute_correlations(
    spark: SparkSession, tables: str, settings: FillSettings
) -> DataFrame:
    """Compute pairwise sensor correlations. The grid has no other consumer, so it is not materialized."""
    readings, settings = read_readings(spark, tables, settings.values_only())
    slots = with_network(
        compute_slot_means(readings, settings),
        read_table(spark, tables, "sensor_registry"),
        settings,
    )
    return donors.compute_correlations(
        TiledGrid(interpolate(slots, settings), settings), settings
    )


def sensor_matrix(
    spark: SparkSession, tables: str, *, settings: FillSettings = DEFAULTS
) -> DataFrame:
    """Return each city's interpolated grid as a time-by-sensor matrix per metric.

    There is one row per slot, with parallel arrays of sensors and values. Each row holds an entire city,
    so this is intended for export and inspection. ``matrix_cells`` has no such row size limit.
    """
    grid, settings = read_grid(spark, tables, settings)
    grid = grid.where("city IS NOT NULL")
    metrics = settings.metrics
    measured_flags = ", ".join(
        f"NOT {never_measured(metric)} AS {metric}" for metric in metrics
    )
    city_sensors = (
        grid.where("slot = first_slot")
        .groupBy("city")
        .agg(
            *aliased_columns(
                roster=f"sort_array(collect_list(struct(sensor, {measured_flags})))"
            )
        )
    )
    slots = (
        grid.where(has_value(settings))
        .groupBy("city", "slot")
        .agg(
            *aliased_columns(
                present=f"collect_list(struct(sensor, {', '.join(metrics)}))"
            )
        )
    )
    null_metrics = ", ".join(f"CAST(NULL AS double) AS {metric}" for metric in metrics)
    missing_sensors = f"transform(array_except(roster.sensor, present.sensor), id -> struct(id AS sensor, {null_metrics}))"
    aligned = slots.join(city_sensors, "city").select(
        "*",
        *aliased_columns(
            ts=slot_start(settings),
            everyone=f"sort_array(concat(present, {missing_sensors}))",
        ),
    )
    unpivoted = unpivot_metrics(
        aligned,
        metrics,
        ["city", "ts", "roster.sensor AS ids"],
        where="array_max(present.{m}) IS NOT NULL",
        measured="roster.{m}",
        cells="everyone.{m}",
    )
    return unpivoted.select(
        "city",
        "metric",
        "ts",
        *aliased_columns(
            sensors="filter(ids, (id, place) -> measured[place])",
            cell_values="filter(cells, (cell, place) -> measured[place])",
        ),
    )


def matrix_cells(
    spark: SparkSession, tables: str, *, settings: FillSettings = DEFAULTS
) -> DataFrame:
    """Return one row per city matrix cell, including nulls, with each gap's length on the shared time axis."""
    grid, settings = read_grid(spark, tables, settings)
    grid = grid.where("city IS NOT NULL")
    axis = materialize(build_time_axis(grid, settings), "axis")
    series_key = ["city", "sensor"]

    def get_boundary_gaps(boundary_column: str, **bounds: str) -> DataFrame:
        return unpivot_metrics(
            grid.where(f"slot = {boundary_column}"),
            settings.metrics,
            series_key,
            where="{m} IS NOT NULL",
            **bounds,
        )

    gaps = (
        list_gaps(grid, settings, keep=["city"])
        .drop("gap_first", "gap_last")
        .unionByName(
            get_boundary_gaps("first_slot", known_after="slot"),
            allowMissingColumns=True,
        )
        .unionByName(
            get_boundary_gaps("last_slot", known_before="slot"),
            allowMissingColumns=True,
        )
    )
    axis_bounds = axis.groupBy("city", "metric").agg(
        *aliased_columns(axis_from="min(word) * 64", axis_to="max(word) * 64 + 63")
    )
    gap_runs = (
        with_axis_run_length(gaps, axis, settings)
        .where("run_slots > 0")
        .join(axis_bounds, ["city", "metric"])
    )
    null_cells = explode_axis_slots(
        gap_runs,
        "coalesce(known_before + 1, axis_from)",
        "coalesce(known_after - 1, axis_to)",
        axis,
        settings,
    )
    non_null_cells = unpivot_metrics(
        grid,
        settings.metrics,
        [*series_key, "slot"],
        where="{m} IS NOT NULL",
        cell_value="{m}",
        run_slots="0L",
    )
    return non_null_cells.unionByName(null_cells, allowMissingColumns=True).select(
        "city",
        "metric",
        *aliased_columns(ts=slot_start(settings)),
        "sensor",
        "cell_value",
        "run_slots",
    )


def sensor_correlation(
    spark: SparkSession, tables: str, *, settings: FillSettings = DEFAULTS
) -> DataFrame:
    """Compute Pearson's r per metric and ordered sensor pair within a city, over their shared interpolated slots."""
    return _compute_correlations(spark, tables, settings).select(
        "city", "metric", "sensor", "donor", "shared_slots", "r"
    )


def select_donors(
    spark: SparkSession, tables: str, *, settings: FillSettings = DEFAULTS
) -> DataFrame:
    """Return the eligible donors for each sensor and metric. The list is empty if there are none."""
    grid, settings = read_grid(spark, tables, settings)
    pairs = donors.find_donors(TiledGrid(grid, settings), settings).select(
        "sensor", "metric", "donor", "r"
    )
    return (
        measured_series(grid, settings)
        .unionByName(pairs, allowMissingColumns=True)
        .groupBy("sensor", "metric")
        .agg(
            *aliased_columns(
                donors="sort_array(collect_list(donor))",
                donor_count="int(count(donor))",
                best_r="max(r)",
            )
        )
    )


def donor_contributions(
    spark: SparkSession, tables: str, *, settings: FillSettings = DEFAULTS
) -> DataFrame:
    """Return the donor values and weights that contribute to each fill."""
    grid, settings = read_grid(spark, tables, settings)
    pairs, _, fills = _compute_pairs_cells_and_fills(grid, settings)
    fills = fills.select("sensor", "metric", "slot", "weight_sum", "fill_value")
    return donors.lookup_donor_values(fills, pairs, grid, settings).select(
        "sensor",
        *aliased_columns(ts=slot_start(settings)),
        "metric",
        "donor",
        "donor_value",
        "donor_observed",
        "r",
        *aliased_columns(weight="r / weight_sum"),
        "fill_value",
    )


def _compute_pairs_cells_and_fills(
    grid: DataFrame, settings: FillSettings, also: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the donor pairs, the eligible cells on the time axis, and the subset of cells filled by donors."""
    tiles = TiledGrid(grid, settings)
    pairs, gaps = materialize_concurrently(
        donors=donors.find_donors(tiles, settings),
        gaps=donors.find_eligible_gaps(grid, settings),
    )
    cells = explode_axis_slots(
        gaps, "gap_first", "gap_last", build_time_axis(grid, settings), settings
    )
    return pairs, cells, donors.compute_donor_fills(tiles, gaps, settings, pairs, also)


def donor_threshold_sweep(
    spark: SparkSession,
    tables: str,
    *,
    percents: Sequence[int] = (50, 60, 70, 80, 90),
    settings: FillSettings = DEFAULTS,
) -> DataFrame:
    """Count donor pairs and fillable cells at each minimum correlation threshold, given in percent.

    All thresholds are evaluated in one pass: a cell is fillable up to the highest r among its available donors.
    """
    settings = settings.but(min_correlation=min(percents) / 100)
    grid, settings = read_grid(spark, tables, settings)
    pairs, cells, fills = _compute_pairs_cells_and_fills(
        grid, settings, also=["best_r"]
    )
    # Seed with every metric so that those with no qualifying rows still appear in the output.
    combined = spark.range(1).select(
        *aliased_columns(metric=f"explode({string_array(settings.metrics)})")
    )
    for df in (
        pairs.select("metric", "r"),
        cells.select("metric", "slot"),
        fills.select("metric", "best_r"),
    ):
        combined = combined.unionByName(df, allowMissingColumns=True)
    threshold_structs = ", ".join(
        f"""struct({percent} AS min_r_percent, count_if(r >= {percent / 100}D) AS donor_pairs,
                   count(slot) AS eligible_cells, count_if(best_r >= {percent / 100}D) AS filled_cells)"""
        for percent in percents
    )
    return (
        combined.groupBy("metric")
        .agg(*aliased_columns(levels=f"array({threshold_structs})"))
        .selectExpr("metric", "inline(levels)")
    )


def donor_groups(
    spark: SparkSession, tables: str, *, settings: FillSettings = DEFAULTS
) -> DataFrame:
    """Find the donor graph's connected components: sensors in a network linked directly or transitively as donors."""
    grid, settings = read_grid(spark, tables, settings)
    edges = donors.find_donors(TiledGrid(grid, settings), settings).select(
        "metric", "sensor", "donor"
    )
    members = find_connected_groups(
        *materialize_concurrently(series=measured_series(grid, settings), links=edges)
    )
    group_sizes = members.groupBy("metric", "group_id").agg(
        *aliased_columns(group_size="count(*)")
    )
    return members.join(group_sizes, ["metric", "group_id"]).select(
        "metric", "sensor", "group_id", "group_size", "hops"
    )


def cascade_spatial_fill(
    spark: SparkSession, tables: str, *, settings: FillSettings = DEFAULTS
) -> DataFrame:
    """Iterate Tier 2 until convergence, so that fills propagate to sensors whose donors were also missing data."""
    grid, settings = read_grid(spark, tables, settings)
    pairs, cells, fills = _compute_pairs_cells_and_fills(grid, settings)
    return cascade_fills(cells, fills, pairs).select(
        "sensor",
        *aliased_columns(ts=slot_start(settings)),
        "metric",
        "fill_value",
        "fill_round",
    )


def donor_calibration(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    settings: FillSettings = DEFAULTS,
) -> DataFrame:
    """Fit and store each donor-to-sensor slope and intercept, capturing the bias that uncalibrated fills ignore."""
    diff_variance = (
        "greatest(sensor_squares + donor_squares - 2 * products, 0) / shared_slots"
    )
    calibrations = donors.select_donors(
        _compute_correlations(spark, tables, settings), settings
    ).select(
        "metric",
        "sensor",
        "donor",
        "shared_slots",
        "slope",
        "intercept",
        *aliased_columns(
            rmse_before=f"sqrt({diff_variance} + pow(sensor_mean - donor_mean, 2))",
            rmse_after=f"sqrt(least(greatest(sensor_squares - slope * products, 0) / shared_slots, {diff_variance}))",
        ),
    )
    return store(calibrations, f"{resolve_output_folder(spark, output)}/calibration")


def calibrated_spatial_fill(
    spark: SparkSession, tables: str, *, settings: FillSettings = DEFAULTS
) -> DataFrame:
    """Return each donor fill with and without calibrating the donors to the target sensor's scale."""
    grid, settings = read_grid(spark, tables, settings)
    gaps = donors.find_eligible_gaps(grid, settings)
    return donors.compute_donor_fills(
        TiledGrid(grid, settings),
        gaps,
        settings,
        also=["donor_count", "calibrated_sum"],
    ).select(
        "sensor",
        *aliased_columns(ts=slot_start(settings)),
        "metric",
        "donor_count",
        *aliased_columns(
            plain_value="fill_value", calibrated_value="calibrated_sum / weight_sum"
        ),
    )
