"""Pairwise sensor computations that avoid materializing a row per pair and slot.

A self-join on the slot would emit n^2 rows for each slot of a city with n sensors. Instead, the
city's sensors are hash-partitioned into *panels* and time is split into *periods*. A *tile* covers one
metric for two panels over one period. Its size is bounded regardless of city size or history length, and
processing it takes a few matrix products. Spark shuffles the series to their tiles and aggregates the results.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorgrid.functions.sql import columns, to_ddl, aliased_columns
from sensorgrid.operators import tile_math
from sensorgrid.operators.grid import has_value
from sensorgrid.operators.ordered import explode_range
from sensorgrid.runtime import pickle_by_value
from sensorgrid.settings import FillSettings

PANEL_PAIR = {
    "low_panel": "least(panel, other_panel)",
    "high_panel": "greatest(panel, other_panel)",
}

# The partial donor aggregates a tile can compute per cell, and the expressions that merge them across tiles.
_SUM_AGGREGATES = {
    "weight_sum": "sum(weight_sum)",
    "weighted_sum": "sum(weighted_sum)",
    "calibrated_sum": "sum(calibrated_sum)",
    "donor_count": "int(sum(donor_count))",
    "best_r": "max(best_r)",
    "own_value": "max(own_value)",
}


def _panel_expr(sensor_col: str) -> str:
    return f"int(pmod(xxhash64({sensor_col}), panels))"


def replicate_to_tiles(rows: DataFrame) -> DataFrame:
    """Add each sensor's ``panel`` and replicate its rows to every panel pair that includes that panel."""
    replicated = rows.select(
        "*",
        *aliased_columns(
            panel=_panel_expr("sensor"), other_panel="explode(sequence(0, panels - 1))"
        ),
    )
    return replicated.select("*", *aliased_columns(PANEL_PAIR)).drop("other_panel")


def _build_output_schema(
    source: DataFrame, source_cols: Sequence[str], added_types: dict[str, str]
) -> StructType:
    return StructType.fromDDL(
        to_ddl({name: dict(source.dtypes)[name] for name in source_cols} | added_types)
    )


def pack_series(
    rows: DataFrame, key: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Pack consecutive rows with the same non-null key into one row per metric, to avoid shuffling a row per slot."""
    pack = pickle_by_value(tile_math.pack)
    schema = _build_output_schema(
        rows, key, {"metric": "string", "steps": "binary", "values": "binary"}
    )
    return rows.select(*key, "slot", *metrics).mapInArrow(
        lambda batches: pack(batches, key, metrics), schema
    )


def compute_tile_moments(
    series: DataFrame, tile_key: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Compute the moments of each tile's sensor pairs from packed single-metric series.

    The ``_low`` and ``_high`` bounds are exact for near-constant pairs and infinite for all others.
    """
    added_types = {"sensor": "bigint", "donor": "bigint"} | dict.fromkeys(
        tile_math.MOMENTS, "double"
    )
    schema = _build_output_schema(
        series, keep, added_types | {"shared_slots": "bigint"}
    )
    compute = pickle_by_value(tile_math.pair_moments)
    arrow_schema = to_arrow_schema(schema)
    return series.groupBy(*tile_key).applyInArrow(
        lambda packed: compute(packed, arrow_schema), schema
    )


class TiledGrid:
    """Grid values partitioned into tiles. Moments and donor sums in the same query reuse one shuffle.

    The grid must have the columns added by :func:`~sensorgrid.operators.networks.with_network`. Row order
    does not affect the result, but packing is most efficient when each sensor's rows are contiguous.
    """

    def __init__(self, grid: DataFrame, settings: FillSettings):
        self._settings = settings
        self._key = [*settings.network_key, "metric", "period", *PANEL_PAIR]
        rows = grid.where(f"city IS NOT NULL AND {has_value(settings)}")
        rows = rows.withColumns(columns(period=self._period("slot")))
        series_key = [*settings.network_key, "panels", "sensor", "period"]
        self._rows = replicate_to_tiles(pack_series(rows, series_key, settings.metrics))

    @property
    def hold_whole_series(self) -> bool:
        """Whether there is only one period, so each tile can evaluate its pairs independently."""
        return self._settings.spans_at_most(self._settings.tile_slots)

    def _period(self, slot: str) -> str:
        return (
            "0L"
            if self.hold_whole_series
            else f"floor({slot} / {self._settings.tile_slots}D)"
        )

    def period_moments(self) -> DataFrame:
        """Compute moments over shared slots per metric, ``period`` and same-city sensor pair (``sensor < donor``)."""
        return compute_tile_moments(
            self._rows,
            self._key,
            keep=[*self._settings.network_key, "panels", "metric", "period"],
        )

    def moments(self) -> DataFrame:
        """Compute pair moments across all periods. With a single period, pairs can be filtered before any shuffle."""
        per_period = self.period_moments()
        return (
            per_period.drop("period")
            if self.hold_whole_series
            else merge_moments(per_period)
        )

    def donor_sums(
        self,
        spans: DataFrame,
        donors: DataFrame | None = None,
        also: Sequence[str] = (),
    ) -> DataFrame:
        """Compute partial donor sums per span, slot and donor panel, omitting slots where no donor has a value.

        Args:
            spans: Slot ranges from ``gap_first`` to ``gap_last``, each with a ``sensor``, its network and a ``metric``.
            donors: The ``r``, ``slope`` and ``intercept`` per ``sensor``, ``metric`` and ``donor``.
                Can be omitted when tiles contain complete series, which avoids materializing pairs as rows.
            also: Any of ``donor_count``, ``best_r`` and ``calibrated_sum`` (sum of r times the value calibrated to
                the sensor's scale). With ``own_value``, only slots where the sensor itself has a value are returned.

        Returns:
            The span columns, ``slot``, ``weight_sum`` (sum of r), ``weighted_sum`` (sum of r times the value)
            and the columns in ``also``.
        """
        settings = self._settings
        span_cols = [name for name in spans.columns if name not in ("city", "panels")]
        if donors is not None:
            tiled_spans, find_donors = (
                self._with_donor_lists(spans, donors),
                tile_math.listed_donors,
            )
        elif self.hold_whole_series:
            thresholds = {
                "least_r": settings.min_correlation,
                "least_shared": settings.min_shared_slots,
            }
            tiled_spans, find_donors = replicate_to_tiles(spans), partial(
                tile_math.correlated_donors, **thresholds
            )
        else:
            raise ValueError("series longer than one tile need their donors listed")
        period_spans = explode_range(
            tiled_spans, self._period("gap_first"), self._period("gap_last"), "period"
        )
        sum_types = dict.fromkeys(["weight_sum", "weighted_sum", *also], "double")
        schema = _build_output_schema(
            period_spans, span_cols, {"slot": "bigint"} | sum_types
        )
        compute = pickle_by_value(tile_math.donor_sums)
        arrow_schema = to_arrow_schema(schema)
        # Both sides derive from the same grid, so re-alias the columns to avoid ambiguous references.
        cogrouped = (
            period_spans.toDF(*period_spans.columns)
            .groupBy(*self._key)
            .cogroup(self._rows.groupBy(*self._key))
        )
        return cogrouped.applyInArrow(
            lambda span_group, packed: compute(
                span_group, packed, find_donors, arrow_schema
            ),
            schema,
        )

    def _with_donor_lists(self, spans: DataFrame, donors: DataFrame) -> DataFrame:
        """Replicate each span to every tile containing donors for its sensor, and attach that tile's ``donors`` list."""
        join_key = [*self._settings.series_key, "metric"]
        donor_lists = donors.groupBy(
            *join_key, *aliased_columns(panel=_panel_expr("donor"))
        ).agg(
            *aliased_columns(
                donors=f"collect_list(struct({', '.join(tile_math.DONOR_TERMS)}))"
            )
        )
        joined = spans.select(
            "*", *aliased_columns(other_panel=_panel_expr("sensor"))
        ).join(donor_lists, join_key)
        return joined.select("*", *aliased_columns(PANEL_PAIR))


def merge_moments(moments: DataFrame) -> DataFrame:
    """Merge each pair's moments across periods, re-centring them first to avoid catastrophic cancellation."""
    pair_key = [
        name for name in moments.columns if name not in ("period", *tile_math.MOMENTS)
    ]
    window = f"OVER (PARTITION BY {', '.join(pair_key)})"
    shifts = {}
    aggregates = {"shared_slots": "sum(shared_slots)"}
    for side in ("sensor", "donor"):
        shifts[f"{side}_shift"] = (
            f"{side}_mean - sum(shared_slots * {side}_mean) {window} / sum(shared_slots) {window}"
        )
        aggregates |= {
            f"{side}_mean": f"sum(shared_slots * {side}_mean) / sum(shared_slots)",
            f"{side}_squares": f"sum({side}_squares + shared_slots * {side}_shift * {side}_shift)",
            f"{side}_low": f"min({side}_low)",
            f"{side}_high": f"max({side}_high)",
        }
    aggregates["products"] = "sum(products + shared_slots * sensor_shift * donor_shift)"
    return (
        moments.select("*", *aliased_columns(shifts))
        .groupBy(*pair_key)
        .agg(*aliased_columns(aggregates))
    )


def merge_sums(sums: DataFrame) -> DataFrame:
    """Aggregate the per-panel results of :meth:`TiledGrid.donor_sums` into one row per span and slot."""
    group_key = [name for name in sums.columns if name not in _SUM_AGGREGATES]
    return sums.groupBy(*group_key).agg(
        *aliased_columns(
            {
                name: expr
                for name, expr in _SUM_AGGREGATES.items()
                if name in sums.columns
            }
        )
    )


def compute_cumulative_moments(moments: DataFrame) -> DataFrame:
    """Compute each pair's cumulative moments up to and including each ``period``."""
    pair_key = [
        name for name in moments.columns if name not in ("period", *tile_math.MOMENTS)
    ]
    window = f"OVER (PARTITION BY {', '.join(pair_key)} ORDER BY period ROWS UNBOUNDED PRECEDING)"
    slot_count = f"sum(shared_slots) {window}"

    def centred_sum_expr(moment_col: str, a: str, b: str) -> str:
        correction = f"sum(shared_slots * {a}_shift) {window} * sum(shared_slots * {b}_shift) {window} / {slot_count}"
        return f"sum({moment_col} + shared_slots * {a}_shift * {b}_shift) {window} - {correction}"

    # Shift by the first period's means to keep the sums small and avoid catastrophic cancellation.
    shifts = {
        f"{side}_shift": f"{side}_mean - first({side}_mean) {window}"
        for side in ("sensor", "donor")
    }
    aggregates = {
        "shared_slots": slot_count,
        "products": centred_sum_expr("products", "sensor", "donor"),
    }
    for side in ("sensor", "donor"):
        aggregates |= {
            f"{side}_mean": f"sum(shared_slots * {side}_mean) {window} / {slot_count}",
            f"{side}_squares": f"greatest({centred_sum_expr(f'{side}_squares', side, side)}, 0)",
            f"{side}_low": f"min({side}_low) {window}",
            f"{side}_high": f"max({side}_high) {window}",
        }
    return moments.select("*", *aliased_columns(shifts)).select(
        *pair_key, "period", *aliased_columns(aggregates)
    )
