"""Evaluate fill accuracy and compare incremental (per-window) processing with a full backfill."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from sensorgrid.functions.numbers import median_of_sorted
from sensorgrid.functions.sql import count_true, aliased_columns, quoted
from sensorgrid.functions.times import local_date
from sensorgrid.operators import grid
from sensorgrid.operators.climatology import with_week_hour
from sensorgrid.operators.donors import find_donors
from sensorgrid.operators.networks import with_network
from sensorgrid.operators.shape import (
    expand_metric_templates,
    unpivot_metrics,
    select_output_values,
    slot_start,
)
from sensorgrid.operators.tiles import TiledGrid, merge_sums
from sensorgrid.plans.profile_run import ProfileRun
from sensorgrid.runtime import materialize, run_concurrently
from sensorgrid.settings import CORE, DEFAULTS, WINDOWS, FillSettings, IngestWindows
from sensorgrid.sources.inputs import read_readings
from sensorgrid.sources.tables import read_table

# Absolute tolerance within which two values are considered equal.
_EQUALITY_TOLERANCE = 0.001


def _estimation_errors(
    df: DataFrame, estimate_expr: str, settings: FillSettings
) -> DataFrame:
    """Return estimate minus observation per metric, where both are non-null."""
    errors = df.select(
        *aliased_columns(
            expand_metric_templates(
                {"error": f"{estimate_expr} - {{m}}"}, settings.metrics
            )
        )
    )
    return unpivot_metrics(errors, settings.metrics, [], error="{m}_error").where(
        "error IS NOT NULL"
    )


def _interpolation_errors(slots: DataFrame, settings: FillSettings) -> DataFrame:
    slots_with_neighbours = grid.with_neighbours(slots, settings)
    within_limit = f"greatest(slot - {{m}}_left_slot, {{m}}_right_slot - slot) <= {settings.interpolation_slots}"
    slope = "({m}_right_value - {m}_left_value) / ({m}_right_slot - {m}_left_slot)"
    interpolated = slope + " * (slot - {m}_left_slot) + {m}_left_value"
    return _estimation_errors(
        slots_with_neighbours, f"IF({within_limit}, {interpolated}, NULL)", settings
    )


def _donor_errors(
    slots: DataFrame, settings: FillSettings, spans: DataFrame, registry: DataFrame
) -> DataFrame:
    """Compute the errors of donor-based estimates.

    Tiles already contain the observed values, so only multi-panel cities need a shuffle to merge partial sums.
    """
    slots, spans = (with_network(df, registry, settings) for df in (slots, spans))
    spans = unpivot_metrics(spans, settings.metrics, spans.columns)
    pairs = find_donors(
        TiledGrid(grid.interpolate(slots, settings), settings), settings
    )

    def compute_donor_sums(city_filter: str) -> DataFrame:
        tiles = TiledGrid(
            slots.where(city_filter).sortWithinPartitions("sensor", "slot"), settings
        )
        return tiles.donor_sums(spans.where(city_filter), pairs, also=["own_value"])

    sums = compute_donor_sums("panels = 1").unionByName(
        merge_sums(compute_donor_sums("panels > 1"))
    )
    return sums.select(
        "metric", *aliased_columns(error="weighted_sum / weight_sum - own_value")
    )


def _median_errors(slots: DataFrame, settings: FillSettings) -> DataFrame:
    """Compute leave-one-day-out errors for the hour-of-week median.

    Each hour of the week is collected once (12 values per week) and reused for every held-out date.
    """
    dated_slots = with_week_hour(slots, settings).select(
        "*", *aliased_columns(day=local_date(slot_start(settings), settings.zone))
    )
    agg_templates = {
        "cells": "sort_array(collect_list(IF({m} IS NULL, NULL, struct({m} AS value, day))))"
    }
    week_hours = dated_slots.groupBy("sensor", "week_hour").agg(
        *aliased_columns(expand_metric_templates(agg_templates, settings.metrics))
    )
    return (
        unpivot_metrics(week_hours, settings.metrics, [], cells="{m}_cells")
        .selectExpr("*", "explode(array_distinct(cells.day)) AS held_out")
        .selectExpr(
            "metric",
            "filter(cells, cell -> cell.day = held_out).value AS own",
            "filter(cells, cell -> cell.day != held_out).value AS others",
        )
        .selectExpr(
            "metric",
            f"{median_of_sorted('others')} AS median",
            "explode_outer(own) AS observed",
        )
        .selectExpr("metric", "median - observed AS error")
    )


def tier_holdout_errors(
    spark: SparkSession, tables: str, *, settings: FillSettings = DEFAULTS
) -> DataFrame:
    """Compute holdout bias, MAE and RMSE per metric and method, estimating each observed slot mean from the others."""
    readings, settings = read_readings(spark, tables, settings.values_only())
    registry = read_table(spark, tables, "sensor_registry")
    slot_means = (
        grid.compute_slot_means(readings, settings)
        .drop("reading_count")
        .sortWithinPartitions("sensor", "slot")
    )
    slot_means = materialize(slot_means, "slots")
    # If a whole series fits in one task, repartition once so that the methods reuse the shuffle.
    slots = (
        slot_means if grid.slot_block(settings) else slot_means.repartition("sensor")
    )
    spans = slot_means.groupBy("sensor").agg(
        *aliased_columns(gap_first="min(slot)", gap_last="max(slot)")
    )
    donor_error_fn = partial(_donor_errors, spans=spans, registry=registry)
    methods = {
        "interpolated": _interpolation_errors,
        "spatial": donor_error_fn,
        "climatology": _median_errors,
    }
    scores = [
        error_fn(slots, settings)
        .groupBy("metric")
        .agg(
            *aliased_columns(
                method=quoted(method),
                cells="count(error)",
                bias="avg(error)",
                mae="avg(abs(error))",
                rmse="sqrt(avg(error * error))",
            )
        )
        for method, error_fn in methods.items()
    ]
    return reduce(DataFrame.unionByName, scores).where("cells > 0")


def window_vs_backfill(
    spark: SparkSession,
    tables: str,
    *,
    settings: FillSettings = DEFAULTS,
    windows: IngestWindows = WINDOWS,
) -> DataFrame:
    """Compare a full backfill of the record feed with the incremental run, grouped by their data source labels."""
    run = ProfileRun(CORE, spark, tables, None, settings.values_only(), windows)
    readings = run.take_in(None, None).readings
    backfill, incremental = run_concurrently(
        spark,
        lambda: select_output_values(run.fill_history(readings), run.settings),
        lambda: run.fill_windows(run.window_slots(readings)),
    )
    baseline = incremental.selectExpr(
        "sensor",
        "ts",
        "data_source AS label_before",
        *(f"{metric} AS {metric}_before" for metric in CORE.metrics),
    )
    change_conditions = {
        "gained_cells": "{m} IS NOT NULL AND {m}_before IS NULL",
        "lost_cells": "{m} IS NULL AND {m}_before IS NOT NULL",
        "changed_cells": f"abs({{m}} - {{m}}_before) > {_EQUALITY_TOLERANCE}D",
    }
    change_counts = {
        name: f"sum({count_true(condition.replace('{m}', metric) for metric in CORE.metrics)})"
        for name, condition in change_conditions.items()
    }
    return (
        backfill.join(baseline, ["sensor", "ts"], "left")
        .groupBy(
            *aliased_columns(
                backfill_label="data_source",
                window_label="coalesce(label_before, 'absent')",
            )
        )
        .agg(*aliased_columns(row_count="count(*)"), *aliased_columns(change_counts))
    )
