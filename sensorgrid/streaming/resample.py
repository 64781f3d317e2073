"""Incremental resampling of a stream of readings onto the interpolated grid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sensorgrid.functions.sql import aliased_columns
from sensorgrid.operators.grid import interpolate, compute_slot_totals
from sensorgrid.operators.ordered import (
    with_window_columns,
    next_non_null,
    previous_non_null,
)
from sensorgrid.operators.shape import expand_metric_templates, select_output_values
from sensorgrid.runtime import materialize, resolve_output_folder, run_concurrently
from sensorgrid.settings import DEFAULTS, FillSettings
from sensorgrid.streaming.runner import AVAILABLE_NOW, TriggerSettings, run_stream
from sensorgrid.streaming.slot_state import DayIndex, SlotState, grid_table

_DAY_KEY = ["sensor", "period"]


def _get_day_dependencies(days: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return, per sensor and ``day``, the days required to compute its grid range, as the ``needs`` array.

    A day's range runs from its first reading up to the next day's first reading. It depends on
    the day itself, the next day with a reading and, for each metric, the nearest earlier and
    later days with a value, regardless of distance.
    """
    window_exprs = {"next_day": next_non_null("period")}
    for metric in metrics:
        window_exprs |= {
            f"{metric}_before": previous_non_null(f"{metric}_day"),
            f"{metric}_after": next_non_null(f"{metric}_day"),
        }
    metric_days = days.select(
        "*",
        *aliased_columns(
            expand_metric_templates(
                {"day": "IF({m}_newest IS NULL, NULL, period)"}, metrics
            )
        ),
    )
    dependencies_expr = (
        f"array_distinct(array_compact(array(period, {', '.join(window_exprs)})))"
    )
    # A sensor has only 365 rows per year, so the window partitions do not need to be split into blocks.
    return with_window_columns(
        metric_days, ["sensor"], "period", None, **window_exprs
    ).select("sensor", *aliased_columns(day="period", needs=dependencies_expr))


def _update_index_and_get_affected_days(
    index: DayIndex, totals: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    """Add new slot totals to the day index and return the sensor days to load.

    ``is_stale`` is true for days to recompute and false for days loaded only as dependencies.
    """
    index.add(totals)
    dependencies = _get_day_dependencies(index.read_beside(totals), metrics)
    updated_days = index.summarise(totals)
    stale_days = (
        dependencies.selectExpr("*", "explode(needs) AS period")
        .join(updated_days, _DAY_KEY, "left_semi")
        .drop("period")
    )
    days_to_load = stale_days.selectExpr("*", "explode(needs) AS period")
    return materialize(
        days_to_load.groupBy(*_DAY_KEY).agg(
            *aliased_columns(is_stale="bool_or(period = day)")
        ),
        "revised-days",
    )


def stream_resample(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    settings: FillSettings = DEFAULTS,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the interpolated grid. Each reading, however late, updates its slot and any fills that depend on it."""
    folder = resolve_output_folder(spark, output)
    state = SlotState(spark, f"{folder}/slots", settings.values_only())
    index = DayIndex(spark, f"{folder}/days", state)
    grid = grid_table(spark, f"{folder}/grid", settings)

    def process_batch(readings: DataFrame, batch_id: int) -> None:
        totals = materialize(compute_slot_totals(readings, state.settings), "totals")
        _, affected_days = run_concurrently(
            spark,
            lambda: state.add(totals, batch_id),
            lambda: _update_index_and_get_affected_days(
                index, totals, settings.metrics
            ),
        )
        slots = state.totals_of(affected_days).select(
            "sensor", "slot", "is_stale", *settings.metrics
        )
        updated_rows = interpolate(slots, state.spanning(affected_days)).where(
            "is_stale"
        )
        grid.upsert(select_output_values(updated_rows, settings))

    run_stream(
        pace.read(spark, tables, "readings").select("sensor", "ts", *settings.metrics),
        folder,
        process_batch,
        pace,
    )
    return grid.read()
