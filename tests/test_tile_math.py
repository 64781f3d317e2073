"""Property-based tests for per-tile computations on small generated series. These do not require Spark."""

import random
from itertools import combinations
from statistics import fmean

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorgrid.operators import tile_math

VALUES = st.sampled_from([0.0, 7.1, 1999.9]) | st.integers(-5000, 5000).map(
    lambda hundredths: hundredths / 100
)
SERIES = st.dictionaries(st.integers(-6, 12), VALUES, min_size=1)
FLEETS = st.dictionaries(st.integers(-3, 9), SERIES, min_size=1, max_size=6)
PAIR_SCHEMA = pa.schema(
    {"sensor": pa.int64(), "donor": pa.int64()}
    | dict.fromkeys(tile_math.MOMENTS, pa.float64())
)


def make_tile(fleet, low_panel, high_panel):
    """Pack the series of two panels from shuffled rows split into batches. Sensor ID parity determines the panel."""
    key_columns = ["sensor", "panel", "low_panel", "high_panel"]
    rows = [
        dict(
            zip(key_columns, (sensor, sensor % 2, low_panel, high_panel)),
            slot=slot,
            value=value,
        )
        for sensor, series in fleet.items()
        if sensor % 2 in (low_panel, high_panel)
        for slot, value in series.items()
    ]
    random.Random(0).shuffle(rows)
    batches = pa.Table.from_pylist(rows).to_batches(max_chunksize=7)
    return (
        pa.Table.from_batches(tile_math.pack(batches, key_columns, ["value"]))
        if rows
        else None
    )


def compute_expected_moments(sensor_series, donor_series):
    shared_slots = sensor_series.keys() & donor_series.keys()
    sensor_mean, donor_mean = (
        fmean(series[slot] for slot in shared_slots)
        for series in (sensor_series, donor_series)
    )
    return {
        "shared_slots": len(shared_slots),
        "sensor_mean": sensor_mean,
        "donor_mean": donor_mean,
        "sensor_squares": sum(
            (sensor_series[slot] - sensor_mean) ** 2 for slot in shared_slots
        ),
        "donor_squares": sum(
            (donor_series[slot] - donor_mean) ** 2 for slot in shared_slots
        ),
        "products": sum(
            (sensor_series[slot] - sensor_mean) * (donor_series[slot] - donor_mean)
            for slot in shared_slots
        ),
    }


@settings(deadline=None, database=None, derandomize=True)
@given(FLEETS)
def test_moments_for_each_overlapping_pair_are_computed_in_exactly_one_tile(fleet):
    tiles = [
        tile
        for panels in ((0, 0), (0, 1), (1, 1))
        if (tile := make_tile(fleet, *panels)) is not None
    ]
    actual_pairs = [
        pair
        for tile in tiles
        for pair in tile_math.pair_moments(tile, PAIR_SCHEMA).to_pylist()
    ]
    overlapping_pairs = [
        (a, b)
        for a, b in combinations(sorted(fleet), 2)
        if fleet[a].keys() & fleet[b].keys()
    ]
    assert (
        sorted((pair["sensor"], pair["donor"]) for pair in actual_pairs)
        == overlapping_pairs
    )
    for pair in actual_pairs:
        sensor_series, donor_series = fleet[pair["sensor"]], fleet[pair["donor"]]
        expected = compute_expected_moments(sensor_series, donor_series)
        assert {name: pair[name] for name in expected} == pytest.approx(
            expected, abs=1e-6
        )
        for side, series in (("sensor", sensor_series), ("donor", donor_series)):
            is_constant = (
                len(
                    {
                        series[slot]
                        for slot in sensor_series.keys() & donor_series.keys()
                    }
                )
                == 1
            )
            assert (pair[f"{side}_low"] == pair[f"{side}_high"]) == is_constant
