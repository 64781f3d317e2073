"""Iterative algorithms on the donor graph.

Each iteration propagates only the previous iteration's changes and is materialized to keep query plans short.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame

from sensorgrid.functions.sql import aliased_columns
from sensorgrid.operators.donors import WEIGHTED_MEAN
from sensorgrid.runtime import materialize


def find_connected_groups(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Find the connected components of each metric's donor graph.

    Each sensor gets ``group_id``, the lowest reachable sensor ID, and ``hops``, the shortest path length to it.
    Both inputs must be materialized. ``edges`` holds each (``sensor``, ``donor``) pair in both directions.
    """
    vertex_key = ["metric", "sensor"]
    state = vertices.select(
        *vertex_key, *aliased_columns(group_id="sensor", hops="0", changed="true")
    )
    while True:
        messages = (
            state.where("changed")
            .join(edges, vertex_key)
            .selectExpr(
                "metric",
                "donor AS sensor",
                "group_id",
                "hops + 1 AS hops",
                "true AS changed",
            )
        )
        current_labels = state.selectExpr(
            *vertex_key, "group_id", "hops", "false AS changed"
        )
        min_labels = (
            current_labels.unionByName(messages)
            .groupBy(*vertex_key)
            .agg(*aliased_columns(best="min(struct(group_id, hops, changed))"))
        )
        state = materialize(min_labels.select(*vertex_key, "best.*"), "groups")
        if state.where("changed").isEmpty():
            return state.drop("changed")


def cascade_fills(
    cells: DataFrame, initial_fills: DataFrame, donors: DataFrame
) -> DataFrame:
    """Propagate fills by reusing them as donor values until no more cells can be filled.

    Returns every row of ``cells`` with its ``fill_value`` and the iteration that set it, ``fill_round``.
    A cell that is still null had no donor value in earlier iterations, so only the latest fills can affect it.
    Only cells that share a city, metric and slot with one of those fills are joined to their donors.
    """
    cell_key = ["sensor", "metric", "slot"]
    city_slot_key = ["city", "metric", "slot"]
    fills_by_round = []
    state = cells.select("city", *cell_key).join(
        initial_fills.select(*cell_key, "fill_value"), cell_key, "left"
    )
    for round_number in count(1):
        state = materialize(state, "cascade")
        new_fills = state.where("fill_value IS NOT NULL")
        unfilled_cells = state.where("fill_value IS NULL").drop("fill_value")
        if new_fills.isEmpty():
            break
        fills_by_round.append(
            new_fills.select("*", *aliased_columns(fill_round=str(round_number)))
        )
        donor_sums = (
            unfilled_cells.join(
                new_fills.select(*city_slot_key).distinct(), city_slot_key, "left_semi"
            )
            .join(donors.select("sensor", "metric", "donor", "r"), ["sensor", "metric"])
            .join(
                new_fills.selectExpr("sensor AS donor", "metric", "slot", "fill_value"),
                ["donor", "metric", "slot"],
            )
            .groupBy(*cell_key)
            .agg(
                *aliased_columns(
                    weighted_sum="sum(r * fill_value)", weight_sum="sum(r)"
                )
            )
        )
        state = unfilled_cells.join(
            donor_sums.select(*cell_key, *aliased_columns(fill_value=WEIGHTED_MEAN)),
            cell_key,
            "left",
        )
    result = state.select("*", *aliased_columns(fill_round="CAST(NULL AS int)"))
    for fills in fills_by_round:
        result = result.unionByName(fills)
    return result
