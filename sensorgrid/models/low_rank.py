"""Low-rank completion of each city's time-by-sensor matrix from a few shared patterns (latent factors).

A cell is modelled as the sensor's level plus its loadings times the city's patterns in that slot. Both are
fitted by ridge-regularized alternating least squares (ALS). To bound tile size, a city's history is split
into periods that get shorter as its sensor count grows. Each tile fits the patterns for its own slots; the
normal equations for a sensor's loadings are summed over its tiles and solved in SQL. Each iteration
shuffles packed series rather than individual cells.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sensorgrid.functions.sql import columns, to_ddl, aliased_columns
from sensorgrid.functions.times import HOUR_SECONDS, bucket
from sensorgrid.models import pattern_math
from sensorgrid.models.common import (
    clamp,
    from_model_scale,
    save_and_evaluate,
    to_model_scale,
)
from sensorgrid.operators import tile_math
from sensorgrid.operators.networks import sensor_cities
from sensorgrid.operators.ordered import explode_range
from sensorgrid.operators.shape import slot_start
from sensorgrid.operators.tiles import pack_series
from sensorgrid.runtime import materialize, pickle_by_value
from sensorgrid.settings import DEFAULTS, FillSettings
from sensorgrid.sources.inputs import read_observed
from sensorgrid.sources.tables import read_table

_MAX_ANOMALY = 2.0
_LOADING_RIDGE = "0.02D * sum(cells)"
_TILE_KEY = ["city", "period"]

# Hold out one in ten three-hour blocks for evaluation, staggered across sensors.
_IS_HELD_OUT = f"pmod(pmod(sensor, 10) + {bucket('ts', 3 * HOUR_SECONDS)}, 10) = 0"


def _period(slot: str) -> str:
    return f"floor({slot} / period_slots)"


def _with_period_slots(sensors: DataFrame, settings: FillSettings) -> DataFrame:
    """Add each city's period length, chosen so that a tile has no more cells than a single-panel tile."""
    period_length = f"greatest(least({settings.panel_sensors * settings.tile_slots}L div count(*), {settings.tile_slots}), 1)"
    return sensors.join(
        sensors.groupBy("city").agg(*aliased_columns(period_slots=period_length)),
        "city",
    )


def _packed(slots: DataFrame, sensors: DataFrame) -> DataFrame:
    """Pack each sensor's series per period: the ``anomaly`` of its training cells and its ``held_out`` values."""
    cells = (
        slots.repartition("sensor")
        .join(sensors, "sensor")
        .where("slot BETWEEN first_slot AND last_slot")
    )
    cells = cells.select(
        "city",
        "sensor",
        "slot",
        *aliased_columns(
            period=_period("slot"),
            anomaly=f"IF(hidden, NULL, {clamp(to_model_scale('observed') + ' - level', _MAX_ANOMALY)})",
            held_out="IF(hidden, observed, NULL)",
        ),
    )
    return pack_series(
        cells.sortWithinPartitions("sensor", "slot"),
        [*_TILE_KEY, "sensor"],
        ["anomaly", "held_out"],
    )


def _apply_per_tile(
    func: Callable,
    schema: str,
    series: DataFrame,
    sensors: DataFrame,
    loadings: DataFrame,
) -> DataFrame:
    pickle_by_value(tile_math.Tile)
    func = pickle_by_value(func)
    sensor_periods = explode_range(
        sensors.join(loadings, "sensor"),
        _period("first_slot"),
        _period("last_slot"),
        "period",
    )
    tiles = sensor_periods.groupBy(*_TILE_KEY).cogroup(series.groupBy(*_TILE_KEY))
    return tiles.applyInArrow(lambda members, packed: func(members, packed), schema)


def _solve_loadings(partial_sums: DataFrame, rank: int) -> DataFrame:
    """Sum each sensor's normal equations over its tiles and solve for ``loadings`` by Gauss-Jordan elimination."""
    system = partial_sums.groupBy("sensor").agg(
        *aliased_columns(
            {
                f"a{i}_{j}": f"sum(a{i}_{j})"
                + (f" + {_LOADING_RIDGE}" if i == j else "")
                for i in range(rank)
                for j in range(rank + 1)
            }
        )
    )
    for pivot in range(rank):
        system = system.withColumns(
            columns(
                {
                    f"a{i}_{j}": f"a{i}_{j} - a{i}_{pivot} / a{pivot}_{pivot} * a{pivot}_{j}"
                    for i in range(rank)
                    if i != pivot
                    for j in range(pivot + 1, rank + 1)
                }
            )
        )
    solution = ", ".join(f"a{i}_{rank} / a{i}_{i}" for i in range(rank))
    return system.select("sensor", *aliased_columns(loadings=f"array({solution})"))


def fit_loadings(
    series: DataFrame, sensors: DataFrame, rank: int, sweeps: int
) -> DataFrame:
    """Fit each sensor's ``loadings`` with ALS. The patterns are derived from the loadings within each tile."""
    # Initialize the first pattern to the city mean and the other loadings to small pseudorandom values per sensor.
    initial_values = ", ".join(
        f"(pmod(xxhash64(sensor, {k}), 1001) - 500) / 1000D" if k else "1D"
        for k in range(rank)
    )
    loadings = (
        sensors.select("sensor")
        .distinct()
        .select("sensor", *aliased_columns(loadings=f"array({initial_values})"))
    )
    term_types = {f"a{i}_{j}": "double" for i in range(rank) for j in range(rank + 1)}
    schema = to_ddl({"sensor": "bigint", "cells": "bigint"} | term_types)
    for _ in range(sweeps):
        partial_sums = _apply_per_tile(
            pattern_math.normal_equations, schema, series, sensors, loadings
        )
        loadings = materialize(_solve_loadings(partial_sums, rank), "loadings")
    return loadings


def low_rank_fill(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    metric: str = "pm2_5",
    rank: int = 3,
    sweeps: int = 4,
    hold_out: bool = True,
    settings: FillSettings = DEFAULTS,
) -> DataFrame:
    """Impute every missing slot in which another sensor in the same city has a value.

    With ``hold_out``, 10% of the cells are excluded from training and returned as ``observed``
    alongside their estimates. The baseline is the sensor's mean.
    """
    cities = sensor_cities(read_table(spark, tables, "sensor_registry")).distinct()
    slots = read_observed(spark, tables, metric, settings)
    holdout_flag = aliased_columns(hidden=_IS_HELD_OUT if hold_out else "false")
    slots = materialize(
        slots.select("sensor", "slot", "observed", *holdout_flag), "slots"
    )
    sensors = (
        slots.where("NOT hidden")
        .groupBy("sensor")
        .agg(
            *aliased_columns(
                baseline="avg(observed)",
                level=f"avg({to_model_scale('observed')})",
                first_slot="min(slot)",
                last_slot="max(slot)",
                cells="count(*)",
            )
        )
    )
    sensors = sensors.where(f"cells >= {settings.min_shared_slots}").join(
        cities, "sensor"
    )
    sensors = materialize(_with_period_slots(sensors, settings), "sensors")
    series = materialize(_packed(slots, sensors), "series")
    loadings = fit_loadings(series, sensors, rank, sweeps)
    schema = (
        "sensor bigint, slot bigint, observed double, baseline double, estimate double"
    )
    estimates = _apply_per_tile(
        pattern_math.estimates, schema, series, sensors, loadings
    ).select(
        "sensor",
        *aliased_columns(ts=slot_start(settings)),
        "observed",
        "baseline",
        *aliased_columns(predicted=from_model_scale("estimate")),
    )
    return save_and_evaluate(estimates, output, "low_rank_fill")
