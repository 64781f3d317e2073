"""Cumulative moments per sensor pair, used to compute correlations over the full history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorgrid.functions.sql import columns, aliased_columns
from sensorgrid.operators.tile_math import MOMENTS
from sensorgrid.operators.tiles import compute_cumulative_moments
from sensorgrid.runtime import materialize
from sensorgrid.sinks.keyed_table import KeyedTable, sensor_shard

# Longer eras require re-reading more slots; shorter ones store more rows per pair, which is too costly for large cities.
ERA_DAYS = 7

_PAIR_KEY = ("metric", "sensor", "donor")
_HISTORY_TYPES = {
    "metric": "string",
    "sensor": "bigint",
    "donor": "bigint",
    "era": "bigint",
} | dict.fromkeys(MOMENTS, "double")


class PairHistory:
    """Snapshots of each pair's cumulative moments at the end of every *era* (a one-week period).

    An update reads one stored row per pair: the snapshot for the last era before those being recomputed. The same
    micro-batch never writes that row, so replays are idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark,
            path,
            _HISTORY_TYPES,
            (*_PAIR_KEY, "era"),
            {"era": "era", "shard": sensor_shard()},
        )

    def advance(self, moments: DataFrame, plan: DataFrame) -> DataFrame:
        """Upsert and return the cumulative moments at the end of each recomputed era.

        Args:
            moments: Non-cumulative moments per pair and recomputed ``era``.
            plan: Per sensor, the ``eras`` to recompute for its city and the preceding ``settled_era``, if any.
        """
        baseline_keys = plan.where("settled_era IS NOT NULL").selectExpr(
            "sensor", "settled_era AS era"
        )
        baseline = self._table.read_beside(baseline_keys).join(
            baseline_keys, ["sensor", "era"], "left_semi"
        )
        totals = compute_cumulative_moments(
            baseline.unionByName(moments.select(*_HISTORY_TYPES)).withColumnRenamed(
                "era", "period"
            )
        )
        # Forward-fill each total through subsequent eras in which the pair has no overlapping slots.
        next_period = (
            f"lead(period) OVER (PARTITION BY {', '.join(_PAIR_KEY)} ORDER BY period)"
        )
        totals_with_ranges = totals.select(
            "*", *aliased_columns(until=next_period)
        ).join(plan.select("sensor", "eras"), "sensor")
        era_expr = "explode(filter(eras, one -> one >= period AND (until IS NULL OR one < until)))"
        updated_totals = materialize(
            totals_with_ranges.withColumns(columns(era=era_expr)).select(
                *_HISTORY_TYPES
            ),
            "pair-totals",
        )
        self._table.upsert(updated_totals)
        return updated_totals
