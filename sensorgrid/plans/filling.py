"""Jobs that apply the gap-filling tiers to flat readings and report on the results."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sensorgrid.functions.sql import case_when, aliased_columns
from sensorgrid.functions.times import local_date
from sensorgrid.operators.chain import (
    fill_gaps,
    fill_grid,
    fill_holes_from_donors,
    fill_slots,
    materialize_grid,
    replace_incomplete_rows,
)
from sensorgrid.operators.climatology import compute_hourly_medians
from sensorgrid.operators.donors import find_donors
from sensorgrid.operators.gaps import is_outage, never_measured
from sensorgrid.operators.grid import (
    has_value,
    filter_time_range,
    compute_slot_means,
    with_measured_span,
)
from sensorgrid.operators.networks import with_network
from sensorgrid.operators.provenance import (
    RAW,
    count_outcomes,
    gap_first,
    gap_length,
    outcome,
    outcome_name,
    row_label,
    state_columns,
)
from sensorgrid.operators.shape import (
    expand_metric_templates,
    unpivot_metrics,
    to_output_schema,
    select_output_values,
    slot_range_columns,
    slot_start,
)
from sensorgrid.operators.tile_math import DONOR_TERMS
from sensorgrid.operators.tiles import TiledGrid
from sensorgrid.runtime import (
    materialize,
    resolve_output_folder,
    run_concurrently,
    store,
)
from sensorgrid.settings import DEFAULTS, FillSettings
from sensorgrid.sinks.reports import report_stats
from sensorgrid.sources.inputs import read_grid, read_readings_and_registry
from sensorgrid.sources.tables import read_table, sized_for


def fill_readings(
    spark: SparkSession, tables: str, *, settings: FillSettings = DEFAULTS
) -> DataFrame:
    """Run all four tiers on the full history and return a regular, gap-filled, labelled grid per sensor."""
    with sized_for(spark, tables, "readings"):
        return fill_gaps(*read_readings_and_registry(spark, tables), settings)


def fill_quarter_hours(spark: SparkSession, tables: str) -> DataFrame:
    """Run all four tiers on 15-minute slots, keeping the same limits in minutes and skipping unmeasured metrics."""
    return fill_readings(
        spark, tables, settings=FillSettings(slot_minutes=15, skip_unmeasured=True)
    )


def spatial_fill(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    settings: FillSettings = DEFAULTS,
) -> DataFrame:
    """Run tiers 1 and 2, filling medium gaps with the correlation-weighted mean of donors in the same city."""
    grid, settings = read_grid(spark, tables, settings)
    donor_filled = fill_holes_from_donors(grid, settings)
    report_stats(
        spark,
        output,
        "spatial_fill",
        filled_cells=count_outcomes(donor_filled, settings.metrics)["spatial"],
    )
    return select_output_values(replace_incomplete_rows(grid, donor_filled), settings)


def climatology_fill(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    settings: FillSettings = DEFAULTS,
) -> DataFrame:
    """Run tiers 1, 3 and 4 (no donors): fill gaps of up to a day with hour-of-week medians and flag longer ones."""
    settings = settings.values_only()
    filled = fill_grid(read_table(spark, tables, "readings"), None, settings)
    filled = materialize(
        filled.select(
            "sensor", "slot", *settings.metrics, *state_columns(settings.metrics)
        ),
        "filled",
    )
    cell_counts = count_outcomes(filled, settings.metrics)
    report_stats(
        spark,
        output,
        "climatology_fill",
        filled_cells=cell_counts["climatology"],
        down_cells=cell_counts["sensor_down"],
    )
    return select_output_values(filled, settings)


def flag_outages(
    spark: SparkSession, tables: str, *, settings: FillSettings = DEFAULTS
) -> DataFrame:
    """List gaps still too long to fill after spatial filling (tier 4), as channel, whole-sensor or never-measured."""
    grid, settings = read_grid(spark, tables, settings)
    donor_filled = fill_holes_from_donors(grid, settings)
    cells = unpivot_metrics(
        replace_incomplete_rows(grid, donor_filled).select(
            "*", *aliased_columns(alive=has_value(settings))
        ),
        settings.metrics,
        ["sensor", "alive"],
        where=is_outage(gap_length("{m}"), settings),
        gap_first=gap_first("{m}"),
        length=gap_length("{m}"),
        whole_span=never_measured("{m}"),
    )
    kind = case_when(
        {"never_measured": "bool_or(whole_span)", "channel": "bool_or(alive)"},
        otherwise="whole_sensor",
    )
    outages = cells.groupBy("sensor", "metric", "gap_first", "length").agg(
        *aliased_columns(kind=kind)
    )
    return outages.select(
        "sensor",
        "metric",
        *slot_range_columns("gap_first", "gap_first + length - 1", settings),
        "kind",
    )


def _build_labelled_grid(
    spark: SparkSession, tables: str, settings: FillSettings
) -> DataFrame:
    filled = fill_grid(
        *read_readings_and_registry(spark, tables), settings.values_only()
    )
    return filled.select(
        "*",
        *aliased_columns(
            ts=slot_start(settings), data_source=row_label(settings.metrics)
        ),
    )


def cell_provenance(
    spark: SparkSession, tables: str, *, settings: FillSettings = DEFAULTS
) -> DataFrame:
    """Unpivot the filled grid to one row per cell with its fill outcome, which may differ from the row-level label."""
    return unpivot_metrics(
        _build_labelled_grid(spark, tables, settings),
        settings.metrics,
        ["sensor", "ts", "data_source"],
        cell_value="{m}",
        code=outcome("{m}"),
    ).select(
        "sensor",
        "ts",
        "metric",
        "cell_value",
        *aliased_columns(outcome=outcome_name("code")),
        "data_source",
    )


def fill_summary(
    spark: SparkSession, tables: str, *, settings: FillSettings = DEFAULTS
) -> DataFrame:
    """For each metric and outcome, count cells, sensors, and cells whose row label differs from their outcome."""
    outcomes = aliased_columns({metric: outcome(metric) for metric in settings.metrics})
    slot_counts = (
        _build_labelled_grid(spark, tables, settings)
        .groupBy("sensor", "data_source", *outcomes)
        .agg(*aliased_columns(slots="count(*)"))
    )
    cells = unpivot_metrics(
        slot_counts,
        settings.metrics,
        ["sensor", "data_source", "slots"],
        outcome=outcome_name("{m}"),
    )
    return cells.groupBy("metric", "outcome").agg(
        *aliased_columns(
            cells="sum(slots)",
            sensors="count(DISTINCT sensor)",
            other_label_cells="sum(IF(data_source = outcome, 0, slots))",
        )
    )


def city_daily_means(
    spark: SparkSession, tables: str, *, settings: FillSettings = DEFAULTS
) -> DataFrame:
    """Compute daily means per city, both from the filled grid and from observed values only."""
    agg_templates = {
        "known_cells": "count({m})",
        "raw_cells": f"count_if({{m}}_state = {RAW})",
        "filled_mean": "avg({m})",
        "raw_mean": f"avg(IF({{m}}_state = {RAW}, {{m}}, NULL))",
    }
    daily_stats = (
        _build_labelled_grid(spark, tables, settings)
        .where("city IS NOT NULL")
        .groupBy("city", *aliased_columns(local_date=local_date("ts", settings.zone)))
        .agg(
            *aliased_columns(
                expand_metric_templates(agg_templates, settings.metrics),
                cells="count(*)",
            )
        )
    )
    by_metric = unpivot_metrics(
        daily_stats,
        settings.metrics,
        ["city", "local_date", "cells"],
        **{name: f"{{m}}_{name}" for name in agg_templates},
    )
    return by_metric.select("city", "metric", "local_date", "cells", *agg_templates)


def learn_history(
    spark: SparkSession,
    tables: str,
    output: str,
    *,
    end: datetime | None = None,
    settings: FillSettings = DEFAULTS,
) -> DataFrame:
    """Write ``donors`` and ``medians`` for the readings before ``end`` to a new folder and return the donors."""
    readings, registry = read_readings_and_registry(spark, tables)
    history = filter_time_range(readings, None, end)
    settings = with_measured_span(history, settings.values_only())
    grid = materialize_grid(compute_slot_means(history, settings), registry, settings)
    donor_pairs = find_donors(TiledGrid(grid, settings), settings).select(
        "metric", "sensor", *DONOR_TERMS, "shared_slots"
    )
    donors, _ = run_concurrently(
        spark,
        lambda: store(donor_pairs, f"{output}/donors"),
        lambda: store(compute_hourly_medians(grid, settings), f"{output}/medians"),
    )
    return donors


def fill_with_history(
    spark: SparkSession,
    tables: str,
    *,
    history: str,
    start: datetime | None = None,
    settings: FillSettings = DEFAULTS,
) -> DataFrame:
    """Fill readings from ``start`` onward using stored donors and medians, so a short run can apply every tier."""
    readings, registry = read_readings_and_registry(spark, tables)
    recent_readings = filter_time_range(readings, start, None)
    settings = with_measured_span(recent_readings, settings)
    donors = with_network(spark.read.parquet(f"{history}/donors"), registry, settings)
    medians = spark.read.parquet(f"{history}/medians")
    return to_output_schema(
        fill_slots(
            compute_slot_means(recent_readings, settings),
            registry,
            settings,
            donors,
            medians,
        ),
        settings,
    )


def fill_from_history(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    split: datetime,
    settings: FillSettings = DEFAULTS,
) -> DataFrame:
    """Compute donors and medians from the readings before ``split``, then fill the readings from ``split`` onward."""
    folder = resolve_output_folder(spark, output)
    learn_history(spark, tables, folder, end=split, settings=settings)
    return fill_with_history(
        spark, tables, history=folder, start=split, settings=settings
    )
