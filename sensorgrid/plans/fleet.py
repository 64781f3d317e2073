"""Sensor health reports: inactive sensors, network blackouts, metadata changes and stuck values."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from sensorgrid.functions.sql import any_of, case_when, aliased_columns
from sensorgrid.functions.times import instant, micros_between
from sensorgrid.operators import grid
from sensorgrid.operators.chain import materialize_grid
from sensorgrid.operators.networks import sensor_cities
from sensorgrid.operators.ordered import (
    with_window_columns,
    last_non_null,
    next_non_null,
    with_row_number,
    first_non_null,
    previous_non_null,
    preceding_sum,
)
from sensorgrid.operators.provenance import RAW
from sensorgrid.operators.shape import (
    expand_metric_templates,
    metric_lookup_expr,
    unpivot_metrics,
    slot_range_columns,
    slot_start,
)
from sensorgrid.plans.feeds import clean_records, unify_feeds
from sensorgrid.runtime import materialize
from sensorgrid.settings import CORE_METRICS, DEFAULTS, EXTENDED_METRICS, FillSettings
from sensorgrid.sources.inputs import read_readings
from sensorgrid.sources.tables import read_table


def silent_sensors(
    spark: SparkSession,
    tables: str,
    *,
    as_of: datetime,
    settings: FillSettings = DEFAULTS,
) -> DataFrame:
    """Classify the registered sensors of all feeds as ``live``, ``down`` (no data for over a day) or ``never_seen``."""

    def get_reading_keys(readings: DataFrame, metrics: tuple[str, ...]) -> DataFrame:
        return grid.non_empty_reading_keys(
            grid.filter_time_range(readings, None, as_of, include_end=True),
            settings.but(metrics=metrics),
        )

    last_seen = (
        reduce(
            DataFrame.unionByName,
            [
                get_reading_keys(read_table(spark, tables, "readings"), CORE_METRICS),
                get_reading_keys(clean_records(spark, tables), CORE_METRICS),
                get_reading_keys(
                    unify_feeds(spark, tables, settings=settings), EXTENDED_METRICS
                ),
            ],
        )
        .groupBy("sensor")
        .agg(*aliased_columns(last_seen="max(ts)"))
    )
    is_stale = f"{micros_between('last_seen', instant(as_of))} > {settings.climatology_minutes * 60_000_000}L"
    status = case_when(
        {"never_seen": "last_seen IS NULL", "down": is_stale}, otherwise="live"
    )
    registry = read_table(spark, tables, "sensor_registry")
    return registry.join(last_seen, "sensor", "left").select(
        "sensor", "feed", "city", "last_seen", *aliased_columns(status=status)
    )


def network_blackouts(
    spark: SparkSession, tables: str, *, settings: FillSettings = DEFAULTS
) -> DataFrame:
    """Find city-wide gaps that are too long to interpolate. No sensor reported, so donors cannot fill them."""
    readings, settings = read_readings(spark, tables, settings)
    active_slots = (
        grid.non_empty_reading_keys(readings, settings)
        .select("sensor", "slot")
        .distinct()
    )
    # Emit +1 at each sensor's first slot and -1 at its last, so a running sum counts the sensors in service.
    count_deltas = (
        active_slots.groupBy("sensor")
        .agg(*aliased_columns(joins="min(slot)", leaves="max(slot)"))
        .selectExpr("sensor", "stack(2, joins, 1L, leaves, -1L) AS (slot, change)")
    )
    city_slots = (
        active_slots.selectExpr("*", "0L AS change")
        .unionByName(count_deltas)
        .join(sensor_cities(read_table(spark, tables, "sensor_registry")), "sensor")
        .groupBy("city", "slot")
        .agg(*aliased_columns(change="sum(change)"))
    )
    windowed_slots = with_window_columns(
        city_slots,
        ["city"],
        "slot",
        grid.slot_block(settings),
        resumed=next_non_null("slot"),
        earlier=preceding_sum("change"),
    )
    return windowed_slots.where(
        f"resumed - slot - 1 > {settings.interpolation_slots}"
    ).select(
        "city",
        *slot_range_columns("slot + 1", "resumed - 1", settings),
        *aliased_columns(sensors_affected="coalesce(earlier, 0) + change"),
    )


def metadata_history(
    spark: SparkSession, tables: str, *, settings: FillSettings = DEFAULTS
) -> DataFrame:
    """Build an SCD Type 2 history of each sensor's location and software version, with validity ranges."""
    tracked_columns = ("location_id", "software_version")
    readings, settings = read_readings(
        spark, tables, settings.but(metadata=tracked_columns)
    )
    block = grid.slot_block(settings)
    window_columns = {
        "first_slot": first_non_null("slot"),
        "last_slot": last_non_null("slot"),
    }
    for name in tracked_columns:
        window_columns |= {
            f"{name}_before": previous_non_null(name),
            f"{name}_earliest": first_non_null(name),
        }
    slots = grid.compute_slot_means(readings, settings).select(
        "sensor", "slot", *tracked_columns
    )
    changes = (
        with_window_columns(slots, ["sensor"], "slot", block, **window_columns)
        .where(
            any_of(
                [
                    "slot = first_slot",
                    *(f"{name} != {name}_before" for name in tracked_columns),
                ]
            )
        )
        .select(
            "sensor",
            "slot",
            "last_slot",
            *aliased_columns(
                {
                    name: f"coalesce({name}, {name}_before, {name}_earliest)"
                    for name in tracked_columns
                }
            ),
        )
    )
    return with_row_number(
        changes, ["sensor"], "slot", block, "version", next_change=next_non_null("slot")
    ).select(
        "sensor",
        *aliased_columns(version_no="int(version)"),
        *tracked_columns,
        *aliased_columns(
            valid_from=slot_start(settings),
            valid_to=slot_start(settings, "next_change"),
            slots="coalesce(next_change, last_slot + 1) - slot",
        ),
    )


def stuck_value_runs(
    spark: SparkSession, tables: str, *, settings: FillSettings = DEFAULTS
) -> DataFrame:
    """Find constant-value runs longer than the donor limit. They count as observed but carry no information.

    Any such run fully covers a chunk of half that length, so an aggregation finds the constant chunks
    first, and only the cells in those chunks and the adjacent ones need to be sorted.
    """
    readings, settings = read_readings(spark, tables, settings.values_only())
    chunk_size = max((settings.donor_slots + 1) // 2, 1)
    cells = materialize_grid(
        grid.compute_slot_means(readings, settings), None, settings
    ).select("*", *aliased_columns(chunk=f"floor(slot / {chunk_size}D)"))
    constant_value_agg = {
        "flat": f"IF(count({{m}}) = {chunk_size} AND min({{m}}) = max({{m}}), min({{m}}), NULL)"
    }
    chunks = cells.groupBy("sensor", "chunk").agg(
        *aliased_columns(expand_metric_templates(constant_value_agg, settings.metrics))
    )
    run_keys = ["sensor", "metric", "stuck_value"]
    candidate_chunks = (
        unpivot_metrics(
            chunks,
            settings.metrics,
            ["sensor", "chunk"],
            where="{m}_flat IS NOT NULL",
            stuck_value="{m}_flat",
        )
        .selectExpr(*run_keys, "explode(sequence(chunk - 1, chunk + 1)) AS chunk")
        .distinct()
    )
    matching_cells = (
        cells.join(materialize(candidate_chunks, "flat-chunks"), ["sensor", "chunk"])
        .where(f"{metric_lookup_expr('{m}', settings.metrics)} = stuck_value")
        .select(
            *run_keys,
            "slot",
            *aliased_columns(
                observed=f"{metric_lookup_expr('{m}_state', settings.metrics)} = {RAW}"
            ),
        )
    )
    return (
        with_row_number(
            matching_cells, run_keys, "slot", grid.slot_block(settings), "place"
        )
        .groupBy(*run_keys, *aliased_columns(island="slot - place"))
        .agg(
            *aliased_columns(
                run_first="min(slot)",
                run_last="max(slot)",
                observed_slots="count_if(observed)",
            )
        )
        .select(
            "sensor",
            "metric",
            *slot_range_columns("run_first", "run_last", settings),
            "observed_slots",
            "stuck_value",
        )
        .where(f"slots > {settings.donor_slots}")
    )
