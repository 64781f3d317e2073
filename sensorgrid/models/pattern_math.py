"""Linear algebra for one tile of the low-rank model (a city's sensors over one period). Runs on executors.

``members`` has one row per sensor whose span overlaps the period, and ``packed`` holds their series.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sensorgrid.operators.tile_math import Tile

_PATTERN_RIDGE = 0.25


def _outer_products(matrix: np.ndarray) -> np.ndarray:
    """Return the flattened outer product of each row with itself."""
    return (matrix[:, :, None] * matrix[:, None, :]).reshape(
        len(matrix), matrix.shape[1] ** 2
    )


class _PatternFit:
    """Ridge fit of ``patterns`` to a tile's anomalies, over the ``slots`` with at least one training value."""

    def __init__(self, members: pa.Table, packed: pa.Table):
        self.members = members.sort_by("sensor")
        self._packed = packed
        self.sensors = self.members["sensor"].to_numpy()
        self.loadings = (
            pc.list_flatten(self.members["loadings"])
            .to_numpy()
            .reshape(len(self.sensors), -1)
        )
        train_tile = self._tile("anomaly")
        self.slots = (
            train_tile.slots[~np.isnan(train_tile.values).all(axis=0)]
            if train_tile
            else np.zeros(0, np.int64)
        )
        anomalies = self._aligned(train_tile)
        self.known = ~np.isnan(anomalies)
        self.anomalies = np.nan_to_num(anomalies)
        rank = self.loadings.shape[1]
        gram_matrices = (self.known.T @ _outer_products(self.loadings)).reshape(
            -1, rank, rank
        ) + _PATTERN_RIDGE * np.eye(rank)
        self.patterns = np.linalg.solve(
            gram_matrices, (self.anomalies.T @ self.loadings)[:, :, None]
        )[:, :, 0]

    def held_out(self) -> np.ndarray:
        return self._aligned(self._tile("held_out"))

    def _tile(self, metric: str) -> Tile | None:
        rows = self._packed.filter(pc.equal(self._packed["metric"], metric))
        return Tile(rows) if rows.num_rows else None

    def _aligned(self, tile: Tile | None) -> np.ndarray:
        values = np.full((len(self.sensors), len(self.slots)), np.nan)
        if tile:
            start, end = np.searchsorted(
                self.slots, [tile.slots[0], tile.slots[-1] + 1]
            )
            columns = self.slots[start:end] - tile.slots[0]
            values[np.searchsorted(self.sensors, tile.sensors), start:end] = (
                tile.values[:, columns]
            )
        return values


def normal_equations(members: pa.Table, packed: pa.Table) -> pa.Table:
    """Return each sensor's ``cells`` count and partial normal equations (``a<row>_<column>``) for this period."""
    fit = _PatternFit(members, packed)
    rank = fit.loadings.shape[1]
    gram_matrices = (fit.known @ _outer_products(fit.patterns)).reshape(-1, rank, rank)
    system = np.dstack([gram_matrices, fit.anomalies @ fit.patterns])
    terms = {f"a{i}_{j}": system[:, i, j] for i in range(rank) for j in range(rank + 1)}
    return pa.table({"sensor": fit.sensors, "cells": fit.known.sum(axis=1), **terms})


def estimates(members: pa.Table, packed: pa.Table) -> pa.Table:
    """Estimate the missing and held-out cells in each sensor's span, in slots where the city has training data.

    Held-out values are returned as ``observed``.
    """
    fit = _PatternFit(members, packed)
    sensor_stats = {
        name: fit.members[name].to_numpy()
        for name in ("first_slot", "last_slot", "baseline", "level")
    }
    in_span = (sensor_stats["first_slot"][:, None] <= fit.slots) & (
        fit.slots <= sensor_stats["last_slot"][:, None]
    )
    row, column = np.nonzero(in_span & ~fit.known)
    return pa.table(
        {
            "sensor": fit.sensors[row],
            "slot": fit.slots[column],
            "observed": pa.array(fit.held_out()[row, column], from_pandas=True),
            "baseline": sensor_stats["baseline"][row],
            "estimate": sensor_stats["level"][row]
            + np.sum(fit.loadings[row] * fit.patterns[column], axis=1),
        }
    )
