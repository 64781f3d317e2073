"""Data quality checks. The fill tiers treat every finite value as valid; these reports show where that fails."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorgrid.functions.numbers import finite, parse_finite_double
from sensorgrid.functions.sql import case_when, aliased_columns
from sensorgrid.functions.times import (
    HOUR_SECONDS,
    bucket,
    hour_of_day,
    local_date,
    micros_between,
)
from sensorgrid.operators import grid
from sensorgrid.operators.chain import fill_grid
from sensorgrid.operators.networks import sensor_cities
from sensorgrid.operators.ordered import with_window_columns, previous_non_null
from sensorgrid.operators.provenance import RAW
from sensorgrid.operators.shape import (
    expand_metric_templates,
    unpivot_metrics,
    slot_start,
)
from sensorgrid.runtime import materialize
from sensorgrid.settings import DEFAULTS, FillSettings
from sensorgrid.sources.inputs import read_readings, read_readings_and_registry
from sensorgrid.sources.tables import read_table

# Plausible (min, max) values for a low-cost outdoor sensor, in %, degrees Celsius and ug/m^3.
PLAUSIBLE_RANGES = {
    "humidity": (0, 100),
    "temperature": (-40, 60),
    "pm1": (0, 1000),
    "pm2_5": (0, 1000),
    "pm10": (0, 2000),
}
# Each PM size fraction is a subset of the next coarser one, so its concentration cannot be higher.
_NEXT_COARSER_PM = {"pm1": "pm2_5", "pm2_5": "pm10"}

# Deviation from its neighbours above which a slot mean counts as a spike, in the same units.
SPIKE_THRESHOLDS = {
    "humidity": 20,
    "temperature": 8,
    "pm1": 20,
    "pm2_5": 30,
    "pm10": 50,
}

# The World Health Organization's 2021 guideline levels for a 24-hour mean, in ug/m^3.
DAILY_GUIDELINES = {"pm2_5": 15, "pm10": 45}


def _quality_issue_expr(metric: str) -> str:
    min_value, max_value = PLAUSIBLE_RANGES[metric]
    issue_conditions = {
        "not_finite": f"{metric} IS NOT NULL AND {finite(metric)} IS NULL",
        "too_low": f"{metric} < {min_value}",
        "too_high": f"{metric} > {max_value}",
    }
    if metric in _NEXT_COARSER_PM:
        issue_conditions["above_coarser_dust"] = (
            f"{metric} > {_NEXT_COARSER_PM[metric]} AND {_NEXT_COARSER_PM[metric]} >= 0"
        )
    return case_when(issue_conditions)


def implausible_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Count implausible values per sensor, metric and issue type, with their first and last timestamps."""
    readings = read_table(spark, tables, "readings").where(grid.HAS_KEY)
    readings = readings.select(
        "sensor",
        "ts",
        *aliased_columns(
            {metric: _quality_issue_expr(metric) for metric in PLAUSIBLE_RANGES}
        ),
    )
    return (
        unpivot_metrics(
            readings,
            list(PLAUSIBLE_RANGES),
            ["sensor", "ts"],
            where="{m} IS NOT NULL",
            problem="{m}",
        )
        .groupBy("sensor", "metric", "problem")
        .agg(
            *aliased_columns(
                reading_count="count(*)", first_ts="min(ts)", last_ts="max(ts)"
            )
        )
    )


def spike_slots(
    spark: SparkSession,
    tables: str,
    *,
    jump_factor: float = 1.0,
    min_ratio: float = 2.0,
    settings: FillSettings = DEFAULTS,
) -> DataFrame:
    """Find slot means far above or below both non-null neighbours and count the interpolated cells each affects.

    ``jump`` is the deviation from the closer of the two neighbouring values. It must exceed both ``jump_factor``
    times the metric's entry in ``SPIKE_THRESHOLDS`` and ``min_ratio`` times the difference between the neighbours.
    """
    readings, settings = read_readings(spark, tables, settings.values_only())
    thresholds = {
        f"{metric}_scale": f"{jump_factor * SPIKE_THRESHOLDS[metric]}D"
        for metric in settings.metrics
    }
    slots_with_neighbours = grid.with_neighbours(
        grid.compute_slot_means(readings, settings), settings
    ).select("*", *aliased_columns(thresholds))
    neighbour_values = "{m}_left_value, {m}_right_value"
    jump = f"greatest({{m}} - greatest({neighbour_values}), least({neighbour_values}) - {{m}})"
    jump_threshold = f"greatest({{m}}_scale, {min_ratio}D * abs({{m}}_left_value - {{m}}_right_value))"
    max_cells_per_gap = 2 * settings.interpolation_slots
    spikes = unpivot_metrics(
        slots_with_neighbours,
        settings.metrics,
        ["sensor", "slot"],
        where=f"({{m}}_left_slot < {{m}}_right_slot AND {jump} > {jump_threshold})",
        slot_mean="{m}",
        jump=jump,
        spoiled_cells=f"least(slot - {{m}}_left_slot - 1, {max_cells_per_gap}) + least({{m}}_right_slot - slot - 1, {max_cells_per_gap})",
    )
    return spikes.select(
        "sensor",
        *aliased_columns(ts=slot_start(settings)),
        "metric",
        "slot_mean",
        "jump",
        "spoiled_cells",
    )


def sensor_drift(
    spark: SparkSession, tables: str, *, settings: FillSettings = DEFAULTS
) -> DataFrame:
    """Compute the offset of each sensor's daily median from the mean of its same-city peers, and its drift per day.

    Correlation is unaffected by an offset, so a drifting sensor remains a donor and propagates its error.
    The result has one row per sensor and measured metric. ``days`` counts the days on which another sensor in the
    city also had data. The offset is null with no such days, and the drift is null with fewer than two.
    """
    readings, registry = read_readings_and_registry(spark, tables)
    wide_medians = (
        grid.compute_slot_means(readings, settings.values_only())
        .groupBy(
            "sensor",
            *aliased_columns(
                day=f"unix_date({local_date(slot_start(settings), settings.zone)})"
            ),
        )
        .agg(
            *aliased_columns(
                {metric: f"median({metric})" for metric in settings.metrics}
            )
        )
        .join(sensor_cities(registry), "sensor", "left")
    )
    daily_medians = unpivot_metrics(
        wide_medians,
        settings.metrics,
        ["city", "sensor", "day"],
        where="{m} IS NOT NULL",
        level="{m}",
    )
    daily_medians = materialize(daily_medians, "daily-medians")
    join_keys = ["city", "metric", "day"]
    city_totals = (
        daily_medians.groupBy(*join_keys)
        .agg(*aliased_columns(total="sum(level)", others="count(*) - 1"))
        .where("others > 0")
    )
    # Derive the leave-one-out mean from the city total to avoid a pairwise self-join.
    offset = "level - (total - level) / others"
    return (
        daily_medians.join(city_totals, join_keys, "left")
        .groupBy("city", "sensor", "metric")
        .agg(
            *aliased_columns(
                days="count(others)",
                mean_offset=f"avg({offset})",
                drift_per_day=f"regr_slope({offset}, day)",
            )
        )
    )


def reporting_cadence(spark: SparkSession, tables: str) -> DataFrame:
    """Return each sensor's median and longest reporting interval in whole seconds, and its last declared sampling rate.

    A sensor that reports less than once per slot has a mostly interpolated grid even when it is healthy.
    """
    reading_times = (
        read_table(spark, tables, "readings")
        .where(grid.HAS_KEY)
        .groupBy("sensor", "ts")
        .agg(*aliased_columns(declared=f"max({parse_finite_double('sampling_rate')})"))
    )
    histogram = (
        with_window_columns(
            reading_times,
            ["sensor"],
            "ts",
            bucket("ts", HOUR_SECONDS),
            before=previous_non_null("ts"),
        )
        .groupBy(
            "sensor",
            *aliased_columns(
                seconds=f"({micros_between('before', 'ts')} + 500000) div 1000000"
            ),
        )
        .agg(
            *aliased_columns(
                times="count(before)",
                latest="max(IF(declared IS NULL, NULL, struct(ts, declared)))",
            )
        )
    )
    # Window partitions stay small: intervals sum to the time span, so a year has fewer than 8,000 distinct lengths.
    cumulative_counts = histogram.select(
        "*",
        *aliased_columns(
            so_far="sum(times) OVER (PARTITION BY sensor ORDER BY seconds)",
            overall="sum(times) OVER (PARTITION BY sensor)",
        ),
    )
    return cumulative_counts.groupBy("sensor").agg(
        *aliased_columns(
            intervals="sum(times)",
            median_seconds="min(IF(2 * so_far >= overall, seconds, NULL))",
            longest_seconds="max(seconds)",
            declared_seconds="max(latest).declared",
        )
    )


def guideline_exceedances(
    spark: SparkSession,
    tables: str,
    *,
    min_hours: int = 18,
    settings: FillSettings = DEFAULTS,
) -> DataFrame:
    """Count the days above the WHO PM guidelines per sensor and local month, before and after gap filling.

    A day is evaluated only if at least ``min_hours`` of its hours have a value. The observed and filled counts show
    how many days filling makes usable, and how many results depend on imputed values.
    """
    settings = settings.values_only().but(metrics=tuple(DAILY_GUIDELINES))
    ts = slot_start(settings)
    hour_bit = f"shiftleft(1, {hour_of_day(ts, settings.zone)})"
    variants = {"observed": f"IF({{m}}_state = {RAW}, {{m}}, NULL)", "filled": "{m}"}
    mean_templates = {
        variant: f"IF(bit_count(bit_or(IF({value_expr} IS NULL, 0, hour_bit))) >= {min_hours}, avg({value_expr}), NULL)"
        for variant, value_expr in variants.items()
    }
    daily_means = (
        fill_grid(*read_readings_and_registry(spark, tables), settings)
        .select(
            "*", *aliased_columns(day=local_date(ts, settings.zone), hour_bit=hour_bit)
        )
        .groupBy("sensor", "day")
        .agg(
            *aliased_columns(expand_metric_templates(mean_templates, settings.metrics))
        )
        .select(
            "*",
            *aliased_columns(
                {
                    f"{metric}_guideline": str(level)
                    for metric, level in DAILY_GUIDELINES.items()
                }
            ),
        )
    )
    exceedance_flags = {
        variant: f"round({{m}}_{variant}, 6) > {{m}}_guideline" for variant in variants
    }
    counts = {"days": "count(*)"}
    for variant in variants:
        counts |= {
            f"{variant}_days": f"count({variant})",
            f"{variant}_exceedances": f"count_if({variant})",
        }
    return (
        unpivot_metrics(
            daily_means, settings.metrics, ["sensor", "day"], **exceedance_flags
        )
        .groupBy(
            "sensor", "metric", *aliased_columns(local_month="left(string(day), 7)")
        )
        .agg(*aliased_columns(counts))
    )
