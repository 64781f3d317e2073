"""Matrix operations on a single tile. Runs on executors and imports nothing from this package."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MOMENTS = (
    "shared_slots",
    "products",
    "sensor_mean",
    "sensor_squares",
    "sensor_low",
    "sensor_high",
    "donor_mean",
    "donor_squares",
    "donor_low",
    "donor_high",
)
DONOR_TERMS = ("donor", "r", "slope", "intercept")
CORRELATED_PAIRS_SCHEMA = pa.schema(
    dict.fromkeys(("sensor", "donor", "shared_slots"), pa.int64()) | {"r": pa.float64()}
)

# A sum of squares is recomputed directly if it is below this fraction of its uncentred value or this per-slot minimum.
_MIN_STABLE_VARIANCE_RATIO = 1e-4
_MIN_STABLE_VARIANCE = 1e-12


def pack(
    batches: Iterable[pa.RecordBatch], key: Sequence[str], metrics: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Pack consecutive rows with the same key into one row per ``metric``, with non-missing ``values`` as raw bytes.

    Slots are delta-encoded in ``steps``, so they compress very well during a shuffle.
    """
    for batch in batches:
        is_run_start = np.arange(batch.num_rows) == 0
        for name in key:
            is_run_start[1:] |= pc.not_equal(
                batch[name][1:], batch[name][:-1]
            ).to_numpy(zero_copy_only=False)
        run_ids = np.cumsum(is_run_start)
        for metric in metrics:
            values = batch[metric].to_numpy(zero_copy_only=False)
            valid_idx = np.flatnonzero(~np.isnan(values))
            run_starts = np.flatnonzero(np.diff(run_ids[valid_idx], prepend=0))
            slots = batch["slot"].to_numpy()[valid_idx]
            deltas = np.diff(slots, prepend=0)
            deltas[run_starts] = slots[run_starts]
            yield (
                batch.select(key)
                .take(valid_idx[run_starts])
                .append_column("metric", pa.repeat(metric, len(run_starts)))
                .append_column("steps", _to_binary_array(deltas, run_starts))
                .append_column(
                    "values", _to_binary_array(values[valid_idx], run_starts)
                )
            )


def _to_binary_array(values: np.ndarray, run_starts: np.ndarray) -> pa.Array:
    offsets = (np.append(run_starts, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(run_starts),
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )


class Tile:
    """A tile unpacked into a dense sensor-by-slot ``values`` matrix, with NaN for missing values."""

    def __init__(self, packed: pa.Table):
        slot_runs = [
            np.frombuffer(deltas, np.int64).cumsum()
            for deltas in packed["steps"].to_pylist()
        ]
        slots = np.concatenate(slot_runs)
        self.sensors, first_run_idx, row_idx = np.unique(
            packed["sensor"].to_numpy(), return_index=True, return_inverse=True
        )
        self.per_sensor = packed.drop_columns(["steps", "values"]).take(first_run_idx)
        self.slots = np.arange(slots.min(), slots.max() + 1)
        self.values = np.full((len(self.sensors), len(self.slots)), np.nan)
        cell_idx = (
            np.repeat(row_idx, [len(run) for run in slot_runs]),
            slots - self.slots[0],
        )
        self.values[cell_idx] = np.frombuffer(
            b"".join(packed["values"].to_pylist()), np.float64
        )

    def compare(self, column: str, comparator: np.ufunc) -> np.ndarray:
        """Compare a column's values for every pair of sensors, returning a sensor-by-sensor matrix."""
        values = self.per_sensor[column].to_numpy()
        return comparator.outer(values, values)

    def own_pairs(self) -> np.ndarray:
        """Return a mask of the sensor pairs assigned to this tile.

        Uses the ``partners`` column if present. Otherwise selects each pair once: across the two
        panels, or within the panel for a single-panel tile.
        """
        if "partners" in self.per_sensor.column_names:
            return np.array(
                [
                    np.isin(self.sensors, partners)
                    for partners in self.per_sensor["partners"].to_pylist()
                ]
            )
        is_single_panel = (
            self.per_sensor["low_panel"][0] == self.per_sensor["high_panel"][0]
        )
        return self.compare("sensor" if is_single_panel else "panel", np.less)


def _centre_rows(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row means, mean-centred values and a validity mask. The last two are 0 for missing values."""
    valid_mask = ~np.isnan(values)
    means = np.sum(values, axis=1, where=valid_mask) / valid_mask.sum(axis=1)
    return (
        means,
        np.where(valid_mask, values - means[:, None], 0.0),
        valid_mask.astype(float),
    )


def _compute_pair_moments(
    values: np.ndarray, pair_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """Return the lower row index, higher row index and ``MOMENTS`` of each selected pair that shares a slot."""
    rows = np.flatnonzero(pair_mask.any(axis=1))
    columns = np.flatnonzero(pair_mask.any(axis=0))
    (mean_a, a, mask_a), (mean_b, b, mask_b) = _centre_rows(values[rows]), _centre_rows(
        values[columns]
    )
    overlap = mask_a @ mask_b.T
    idx = np.nonzero(pair_mask[np.ix_(rows, columns)] & (overlap > 0))
    shared_slots = overlap[idx]
    pairs = np.array([rows[idx[0]], columns[idx[1]]])

    # These arrays have one row per side of the pair and cover only the slots that both sides share.
    shifts = np.array([(a @ mask_b.T)[idx], (mask_a @ b.T)[idx]]) / shared_slots
    raw_squares = np.array([((a * a) @ mask_b.T)[idx], (mask_a @ (b * b).T)[idx]])
    means = np.array([mean_a[idx[0]], mean_b[idx[1]]]) + shifts
    squares = raw_squares - shared_slots * shifts * shifts
    lows = np.full(pairs.shape, -np.inf)
    highs = np.full(pairs.shape, np.inf)
    products = (a @ b.T)[idx] - shared_slots * shifts[0] * shifts[1]

    # Cancellation makes zero variance indistinguishable from rounding error, so recompute near-constant pairs directly.
    is_unstable = (
        squares
        <= _MIN_STABLE_VARIANCE_RATIO * raw_squares
        + _MIN_STABLE_VARIANCE * shared_slots
    )
    for i in np.flatnonzero(is_unstable.any(axis=0)):
        pair_values = values[pairs[:, i]]
        pair_values = pair_values.compress(~np.isnan(pair_values).any(axis=0), axis=1)
        means[:, i], lows[:, i], highs[:, i] = (
            pair_values.mean(axis=1),
            pair_values.min(axis=1),
            pair_values.max(axis=1),
        )
        centred_a, centred_b = pair_values - means[:, i, None]
        squares[:, i], products[i] = (
            centred_a @ centred_a,
            centred_b @ centred_b,
        ), centred_a @ centred_b

    side_stats = np.stack([means, squares, lows, highs], axis=1)
    sensor_stats, donor_stats = np.where(
        pairs[0] < pairs[1], side_stats, side_stats[::-1]
    )
    return (
        pairs.min(axis=0),
        pairs.max(axis=0),
        dict(zip(MOMENTS, [shared_slots, products, *sensor_stats, *donor_stats])),
    )


def _compute_correlation(moments: dict[str, np.ndarray]) -> np.ndarray:
    """Return Pearson's r, or NaN where either sensor is constant."""
    has_variance = (moments["sensor_low"] < moments["sensor_high"]) & (
        moments["donor_low"] < moments["donor_high"]
    )
    denominator = np.sqrt(moments["sensor_squares"]) * np.sqrt(moments["donor_squares"])
    return np.clip(
        moments["products"]
        / np.where(has_variance & (denominator > 0), denominator, np.nan),
        -1,
        1,
    )


def pair_moments(packed: pa.Table, schema: pa.Schema) -> pa.Table:
    """Compute means and centred second moments over shared slots for the sensor pairs assigned to this tile."""
    tile = Tile(packed)
    sensor_idx, donor_idx, fields = _compute_pair_moments(tile.values, tile.own_pairs())
    fields |= {"sensor": tile.sensors[sensor_idx], "donor": tile.sensors[donor_idx]}
    fields |= {
        name: pa.repeat(packed[name][0], len(donor_idx))
        for name in schema.names
        if name not in fields
    }
    return pa.table(fields, schema=schema)


def find_correlated_pairs(
    packed: pa.Table, block_size: int, least_r: float, least_shared: int
) -> pa.Table:
    """Return the pairs with different ``network`` values that meet the correlation and shared-slot thresholds.

    The tile must contain complete series. Sensors are compared in ``block_size`` by ``block_size``
    blocks, so the matrix products stay small regardless of tile size.
    """
    tile = Tile(packed)
    results = [CORRELATED_PAIRS_SCHEMA.empty_table()]
    pair_mask = tile.own_pairs() & tile.compare("network", np.not_equal)
    rows, columns = (np.flatnonzero(pair_mask.any(axis=axis)) for axis in (1, 0))
    for row_start, col_start in product(
        range(0, len(rows), block_size), range(0, len(columns), block_size)
    ):
        sides = (
            rows[row_start : row_start + block_size],
            columns[col_start : col_start + block_size],
        )
        block_idx = np.union1d(*sides)
        block_mask = pair_mask[np.ix_(block_idx, block_idx)] & np.logical_and.outer(
            *(np.isin(block_idx, side) for side in sides)
        )
        sensor_idx, donor_idx, moments = _compute_pair_moments(
            tile.values[block_idx], block_mask
        )
        shared_slots = moments["shared_slots"].astype(np.int64)
        r = _compute_correlation(moments)
        fields = (
            tile.sensors[block_idx[sensor_idx]],
            tile.sensors[block_idx[donor_idx]],
            shared_slots,
            r,
        )
        meets_thresholds = (shared_slots >= least_shared) & (r >= least_r)
        results.append(
            pa.table(
                [field[meets_thresholds] for field in fields],
                schema=CORRELATED_PAIRS_SCHEMA,
            )
        )
    return pa.concat_tables(results).combine_chunks()


def listed_donors(targets: pa.Table, tile: Tile) -> np.ndarray:
    """Return the r, slope and intercept from each target's ``donors`` list as three target-by-sensor matrices."""
    donor_lists = targets["donors"].combine_chunks()
    donor_ids, *terms = (
        donor_lists.flatten().field(name).to_numpy() for name in DONOR_TERMS
    )
    in_tile = np.isin(donor_ids, tile.sensors)
    target_idx = donor_lists.value_parent_indices().to_numpy()[in_tile]
    donor_idx = np.searchsorted(tile.sensors, donor_ids[in_tile])
    coefficients = np.zeros((3, targets.num_rows, len(tile.sensors)))
    coefficients[:, target_idx, donor_idx] = np.array(terms)[:, in_tile]
    return coefficients


def correlated_donors(
    targets: pa.Table, tile: Tile, least_r: float, least_shared: int
) -> np.ndarray:
    """Compute the :func:`listed_donors` matrices from the tile itself, which must contain the targets' full history."""
    target_ids = targets["sensor"].to_numpy()
    is_target = np.isin(tile.sensors, target_ids)
    sensor_idx, donor_idx, moments = _compute_pair_moments(
        tile.values, tile.own_pairs() & np.logical_or.outer(is_target, is_target)
    )
    r = _compute_correlation(moments)
    meets_thresholds = (moments["shared_slots"] >= least_shared) & (r >= least_r)
    pairs = {
        name: column[meets_thresholds]
        for name, column in dict(
            moments, r=r, sensor=sensor_idx, donor=donor_idx
        ).items()
    }
    coefficients = np.zeros((3, len(tile.sensors), len(tile.sensors)))
    for target, predictor in (("sensor", "donor"), ("donor", "sensor")):
        slope = pairs["products"] / pairs[f"{predictor}_squares"]
        coefficients[:, pairs[target], pairs[predictor]] = (
            pairs["r"],
            slope,
            pairs[f"{target}_mean"] - slope * pairs[f"{predictor}_mean"],
        )
    return coefficients[:, np.searchsorted(tile.sensors, target_ids)]


def donor_sums(
    spans: pa.Table,
    packed: pa.Table,
    find_donors: Callable[[pa.Table, Tile], np.ndarray],
    schema: pa.Schema,
) -> pa.Table:
    """Compute the aggregates named in ``schema`` for each span and slot, over donors with a value in that slot."""
    if spans.num_rows == 0 or packed.num_rows == 0:
        return schema.empty_table()
    tile = Tile(packed)
    _, first_span_idx, target_idx = np.unique(
        spans["sensor"].to_numpy(), return_index=True, return_inverse=True
    )
    r, slope, intercept = find_donors(spans.take(first_span_idx), tile)

    starts = np.searchsorted(tile.slots, spans["gap_first"].to_numpy())
    stops = np.searchsorted(tile.slots, spans["gap_last"].to_numpy(), side="right")
    span_idx = np.repeat(np.arange(spans.num_rows), stops - starts)
    slot_idx = np.concatenate(
        [np.arange(start, stop) for start, stop in zip(starts, stops)]
    )
    cell_idx = target_idx[span_idx], slot_idx

    valid_mask = np.isfinite(tile.values).astype(float)
    values = np.where(valid_mask, tile.values, 0.0)
    sums = {
        "weight_sum": (r @ valid_mask)[cell_idx],
        "weighted_sum": (r @ values)[cell_idx],
    }
    if "donor_count" in schema.names:
        sums["donor_count"] = ((r > 0) @ valid_mask)[cell_idx]
    if "calibrated_sum" in schema.names:
        sums["calibrated_sum"] = ((r * slope) @ values + (r * intercept) @ valid_mask)[
            cell_idx
        ]
    if "best_r" in schema.names:
        span_weights = (
            r[target, :, None] * valid_mask[:, start:stop]
            for target, start, stop in zip(target_idx, starts, stops)
        )
        sums["best_r"] = np.concatenate(
            [weights.max(axis=0) for weights in span_weights]
        )

    output_mask = sums["weight_sum"] > 0
    if "own_value" in schema.names:
        sensors = spans["sensor"].to_numpy()
        sensor_idx = np.searchsorted(tile.sensors, sensors).clip(
            max=len(tile.sensors) - 1
        )
        sums["own_value"] = tile.values[sensor_idx[span_idx], slot_idx]
        output_mask &= (tile.sensors[sensor_idx] == sensors)[span_idx] & ~np.isnan(
            sums["own_value"]
        )
    fields = {
        name: column[output_mask]
        for name, column in dict(sums, slot=tile.slots[slot_idx]).items()
    }
    fields |= {
        name: spans[name].take(span_idx[output_mask])
        for name in schema.names
        if name not in fields
    }
    return pa.table(fields, schema=schema)
