"""Jobs that build the regular grid and report its gaps, before spatial or climatology filling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorgrid.functions.sql import coalesce_sql, aliased_columns
from sensorgrid.operators import grid
from sensorgrid.operators.climatology import compute_hourly_medians
from sensorgrid.operators.gaps import classify_gaps, list_gaps
from sensorgrid.operators.ordered import with_row_number
from sensorgrid.operators.provenance import INTERPOLATED, RAW, gap_length
from sensorgrid.operators.shape import (
    WEEKDAY_AND_HOUR,
    unpivot_metrics,
    to_output_schema,
    select_output_values,
    slot_range_columns,
    slot_start,
)
from sensorgrid.runtime import run_concurrently
from sensorgrid.settings import DEFAULTS, FillSettings
from sensorgrid.sinks.reports import report_stats
from sensorgrid.sources.inputs import read_readings
from sensorgrid.sources.tables import read_table


def _select_slot_columns(
    slots: DataFrame, settings: FillSettings, *count_columns: str
) -> DataFrame:
    return slots.select(
        "sensor",
        *aliased_columns(ts=slot_start(settings)),
        *count_columns,
        *aliased_columns(has_raw=grid.has_value(settings)),
        *settings.metadata,
        *settings.metrics,
    )


def slot_means(
    spark: SparkSession, tables: str, *, settings: FillSettings = DEFAULTS
) -> DataFrame:
    """Average the readings per sensor and slot, keeping each slot's earliest metadata."""
    return _select_slot_columns(
        grid.compute_slot_means(read_table(spark, tables, "readings"), settings),
        settings,
        "reading_count",
    )


def densify_grid(
    spark: SparkSession, tables: str, *, settings: FillSettings = DEFAULTS
) -> DataFrame:
    """Return every slot in each sensor's time span, filling metadata into empty slots but leaving metrics null."""
    readings, settings = read_readings(spark, tables, settings)
    return _select_slot_columns(
        grid.densify(grid.compute_slot_means(readings, settings), settings), settings
    )


def resample_grid(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    settings: FillSettings = DEFAULTS,
) -> DataFrame:
    """Build the labelled grid, interpolating near known values (tier 1), and report readings dropped for null keys."""
    readings = read_table(spark, tables, "readings")
    null_key_counts = readings.where(f"NOT ({grid.HAS_KEY})").agg(
        *aliased_columns(
            dropped_readings="count(*)",
            without_sensor="count_if(sensor IS NULL)",
            without_time="count_if(ts IS NULL)",
        )
    )
    span_settings, dropped_stats = run_concurrently(
        spark,
        lambda: grid.with_measured_span(readings, settings),
        null_key_counts.first,
    )
    report_stats(spark, output, "resample_grid", **dropped_stats.asDict())
    return to_output_schema(grid.resample(readings, span_settings), span_settings)


def interpolate_whole_gaps(
    spark: SparkSession, tables: str, *, settings: FillSettings = DEFAULTS
) -> DataFrame:
    """Run a stricter tier 1: fill only gaps within the interpolation limit and leave longer gaps entirely null."""
    readings, settings = read_readings(
        spark, tables, settings.values_only().but(whole_gaps_only=True)
    )
    return select_output_values(grid.resample(readings, settings), settings)


def gap_runs(
    spark: SparkSession, tables: str, *, settings: FillSettings = DEFAULTS
) -> DataFrame:
    """List the gaps left after interpolation, with each gap's length and the tiers it is eligible for."""
    readings, settings = read_readings(spark, tables, settings.values_only())
    gaps = list_gaps(grid.resample(readings, settings), settings)
    numbered_gaps = with_row_number(
        gaps,
        ["sensor", "metric"],
        "gap_first",
        grid.slot_block(settings, "gap_first"),
        "gap_no",
    )
    runs = numbered_gaps.select(
        "sensor",
        "metric",
        *aliased_columns(gap_no="int(gap_no)"),
        *slot_range_columns("gap_first", "gap_last", settings),
    )
    return classify_gaps(runs, "slots", settings)


def gap_lengths(
    spark: SparkSession, tables: str, *, settings: FillSettings = DEFAULTS
) -> DataFrame:
    """Return the enclosing gap's length for each slot and metric after interpolation, or 0 for a non-null cell."""
    readings, settings = read_readings(spark, tables, settings.values_only())
    lengths = {f"{metric}_gap_slots": gap_length(metric) for metric in settings.metrics}
    return grid.resample(readings, settings).select(
        "sensor", *aliased_columns(ts=slot_start(settings)), *aliased_columns(lengths)
    )


def sensor_coverage(
    spark: SparkSession, tables: str, *, settings: FillSettings = DEFAULTS
) -> DataFrame:
    """Count the observed, interpolated and missing slots for each sensor."""
    readings, settings = read_readings(spark, tables, settings.values_only())
    # Coverage only depends on whether any metric is non-null, so resample a single indicator column.
    presence = grid.clean_readings(readings, settings).select(
        "sensor", "ts", *aliased_columns(signal=f"{coalesce_sql(settings.metrics)} * 0")
    )
    return (
        grid.resample(presence, settings.but(metrics=("signal",)))
        .groupBy("sensor")
        .agg(
            *aliased_columns(
                first_ts=slot_start(settings, "min(slot)"),
                last_ts=slot_start(settings, "max(slot)"),
                total_slots="count(*)",
                raw_slots=f"count_if(signal_state = {RAW})",
                interpolated_slots=f"count_if(signal_state = {INTERPOLATED})",
                missing_slots="count_if(signal IS NULL)",
            )
        )
    )


def climatology_profile(
    spark: SparkSession, tables: str, *, settings: FillSettings = DEFAULTS
) -> DataFrame:
    """Compute exact medians of the interpolated grid per sensor, metric, local weekday (Monday is 0) and hour."""
    readings, settings = read_readings(spark, tables, settings.values_only())
    medians = compute_hourly_medians(grid.resample(readings, settings), settings)
    return unpivot_metrics(
        medians,
        settings.metrics,
        ["sensor", "week_hour"],
        where="{m}_slots > 0",
        slots="{m}_slots",
        median_value="{m}_median",
    ).selectExpr("sensor", "metric", *WEEKDAY_AND_HOUR, "slots", "median_value")
