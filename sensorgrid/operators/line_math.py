"""Vectorized Tier 1 interpolation of one bounded series. Runs on executors and imports nothing from this package."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def interpolate_series(
    slots: pa.Table,
    schema: pa.Schema,
    *,
    metrics: Sequence[str],
    metadata: Sequence[str],
    reach: int,
    whole_gaps_only: bool,
    from_slot: str | None,
    states: tuple[int, int],
) -> pa.Table:
    """Interpolate one series' occupied slots into an unrounded working grid.

    ``states`` holds the state codes for raw and interpolated cells, in that order.
    """
    slots = slots.sort_by("slot")
    occupied_slots = slots["slot"].to_numpy()
    first = occupied_slots[0]
    last = occupied_slots[-1]
    grid_slots = np.arange(
        first if from_slot is None else max(first, slots[from_slot][0].as_py()),
        last + 1,
    )
    row_idx = np.searchsorted(occupied_slots, grid_slots, side="right") - 1
    arrays = {
        "slot": grid_slots,
        "first_slot": np.full_like(grid_slots, first),
        "last_slot": np.full_like(grid_slots, last),
    }
    for name in metadata:
        is_valid = slots[name].is_valid().to_numpy()
        fill_idx = np.maximum.accumulate(
            np.where(is_valid, np.arange(len(is_valid)), is_valid.argmax())
        )
        arrays[name] = slots[name].take(fill_idx[row_idx])
    null_offset = 1 if whole_gaps_only else reach + 1
    for metric in metrics:
        is_valid = slots[metric].is_valid().to_numpy()
        known_slots = occupied_slots[is_valid]
        values = slots[metric].to_numpy()[is_valid]

        # One segment precedes the first known value, and one starts at each. The two outer segments have zero slope.
        origin = np.append(first - 1, known_slots)
        base = np.append(values[0] if len(known_slots) else 0.0, values)
        slope = np.zeros(len(origin))
        segment_idx = np.cumsum(is_valid)[row_idx]
        with np.errstate(invalid="ignore", over="ignore"):
            slope[1:-1] = np.diff(values) / np.diff(known_slots)
            steps = grid_slots - origin[segment_idx]
            interpolated = slope[segment_idx] * steps + base[segment_idx]

        null_from = np.append(first, known_slots + null_offset)
        null_to = np.append(known_slots - null_offset, last)
        if whole_gaps_only and len(known_slots):
            null_to = np.where(null_to - null_from < reach, null_from - 1, null_to)
        is_unfilled = (grid_slots >= null_from[segment_idx]) & (
            grid_slots <= null_to[segment_idx]
        )
        gap_state = -(((null_from - first) << 32) + null_to - null_from + 1)
        arrays[metric] = pa.array(interpolated, mask=is_unfilled)
        arrays[f"{metric}_state"] = np.where(
            is_unfilled, gap_state[segment_idx], np.where(steps == 0, *states)
        )
    arrays |= {
        name: slots[name].take(row_idx) for name in schema.names if name not in arrays
    }
    return pa.table(arrays, schema=schema)
