"""Incrementally update correlations between each city's sensors from a stream of readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorgrid.functions.sql import aliased_columns
from sensorgrid.operators.donors import with_correlation
from sensorgrid.operators.grid import compute_slot_totals
from sensorgrid.operators.networks import sensor_cities, with_network
from sensorgrid.operators.ordered import explode_range
from sensorgrid.operators.tiles import TiledGrid
from sensorgrid.runtime import materialize, resolve_output_folder, run_concurrently
from sensorgrid.settings import DEFAULTS, FillSettings
from sensorgrid.sinks.keyed_table import KeyedTable, sensor_shard
from sensorgrid.sources.tables import read_table
from sensorgrid.streaming.pair_history import ERA_DAYS, PairHistory
from sensorgrid.streaming.runner import AVAILABLE_NOW, TriggerSettings, run_stream
from sensorgrid.streaming.slot_state import SlotState

# Unrounded means of a repeated value can differ by floating-point error and must still be treated as constant.
_CONSTANT_TOLERANCE = 1e-9

_RESULT_TYPES = {
    "city": "string",
    "sensor": "bigint",
    "donor": "bigint",
    "shared_slots": "bigint",
    "r": "double",
    "is_donor": "boolean",
}


def _collect_eras_by_key(key: str, df: DataFrame) -> DataFrame:
    return (
        df.selectExpr(key, "explode(eras) AS era")
        .groupBy(key)
        .agg(*aliased_columns(eras="sort_array(collect_set(era))"))
    )


def _plan(
    totals: DataFrame, cities: DataFrame, eras_table: KeyedTable, state: SlotState
) -> DataFrame:
    """Record the eras in which each sensor has readings, and return the eras to recompute.

    Each affected city is recomputed from the era of its earliest new reading onward.
    """
    batch_eras = totals.groupBy("city", "sensor").agg(
        *aliased_columns(eras=f"collect_set(floor({state.period} / {ERA_DAYS}D))")
    )
    eras_table.upsert(
        batch_eras,
        lambda existing, new: _collect_eras_by_key("sensor", existing.unionByName(new)),
    )
    affected_sensors = cities.join(
        batch_eras.groupBy("city").agg(*aliased_columns(since="min(array_min(eras))")),
        "city",
    )
    city_eras = _collect_eras_by_key(
        "city",
        eras_table.read_beside(affected_sensors).join(affected_sensors, "sensor"),
    )
    era_columns = aliased_columns(
        eras="filter(eras, era -> era >= since)",
        settled_era="array_max(filter(eras, era -> era < since))",
    )
    return materialize(
        affected_sensors.join(city_eras, "city").select("city", "sensor", *era_columns),
        "plan",
    )


def stream_donor_correlation(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    metric: str = "pm2_5",
    settings: FillSettings = DEFAULTS,
    trigger: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each sensor pair's correlation over all slot means to date, and its donor eligibility.

    Cumulative totals are stored per pair at the end of every week. For each affected city, a micro-batch reads one
    snapshot row per pair plus the slots since that snapshot: at most one week of data, unless older readings arrive.
    """
    output_dir = resolve_output_folder(spark, output)
    registry = read_table(spark, tables, "sensor_registry")
    cities = sensor_cities(registry)
    state = SlotState(
        spark, f"{output_dir}/slots", settings.values_only().but(metrics=(metric,))
    )
    settings = state.settings.but(
        tile_slots=ERA_DAYS * state.day_slots, scope_minutes=None
    )
    history = PairHistory(spark, f"{output_dir}/moments")
    partition_exprs = {"shard": sensor_shard()}
    eras_table = KeyedTable(
        spark,
        f"{output_dir}/eras",
        {"sensor": "bigint", "eras": "array<bigint>"},
        ("sensor",),
        partition_exprs,
    )
    pairs_table = KeyedTable(
        spark,
        f"{output_dir}/pairs",
        _RESULT_TYPES,
        ("sensor", "donor"),
        partition_exprs,
    )

    def process_batch(readings: DataFrame, batch_id: int) -> None:
        totals = materialize(
            compute_slot_totals(readings, settings).join(cities, "sensor"), "totals"
        )
        _, plan = run_concurrently(
            spark,
            lambda: state.add(totals, batch_id),
            lambda: _plan(totals, cities, eras_table, state),
        )
        eras = plan.selectExpr("sensor", "explode(eras) AS era")
        days = explode_range(
            eras, f"era * {ERA_DAYS}", f"(era + 1) * {ERA_DAYS} - 1", "period"
        ).drop("era")
        slots = with_network(
            state.totals_of(days), registry, settings
        ).sortWithinPartitions("sensor", "slot")
        updated_moments = history.advance(
            TiledGrid(slots, settings)
            .period_moments()
            .withColumnRenamed("period", "era"),
            plan,
        )
        latest_moments = updated_moments.join(
            plan.selectExpr("city", "sensor", "array_max(eras) AS era"),
            ["sensor", "era"],
        )
        correlations = with_correlation(
            latest_moments.where(f"shared_slots >= {settings.min_shared_slots}"),
            settings,
            _CONSTANT_TOLERANCE,
        )
        pairs_table.upsert(
            correlations.select(
                "*",
                *aliased_columns(
                    is_donor=f"(r >= {settings.min_correlation}D) IS TRUE"
                ),
            )
        )

    run_stream(
        trigger.read(spark, tables, "readings").select("sensor", "ts", metric),
        output_dir,
        process_batch,
        trigger,
    )
    return pairs_table.read()
