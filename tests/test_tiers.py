"""Tests for each gap-filling tier against small, hand-computed examples."""

import pytest

from sensorgrid import FillSettings, fill_gaps
from sensorgrid.functions.sql import to_ddl
from sensorgrid.operators.chain import fill_slots
from sensorgrid.operators.donors import compute_correlations
from sensorgrid.operators.grid import interpolate
from sensorgrid.operators.networks import with_network
from sensorgrid.operators.shape import to_output_schema
from sensorgrid.operators.tiles import TiledGrid
from tests.brute_force import filling
from tests.brute_force.basics import ORIGIN, get_sensor_cities, group_by, drop_null_keys
from tests.support import assert_rows_equal, collect

SINGLE_METRIC_SETTINGS = FillSettings(
    metrics=("pm2_5",), metadata=(), scope_minutes=10_000
)
NO_INTERPOLATION_SETTINGS = SINGLE_METRIC_SETTINGS.but(interpolation_minutes=0)
# Tuesday, 03:00 local time.
ORIGIN_SLOT = int(ORIGIN.timestamp()) // 300


def make_slots_df(spark, series, settings=SINGLE_METRIC_SETTINGS):
    """Build a DataFrame from ``{sensor: {slot: value}}``. Each value is a number or a tuple with one per metric."""

    def to_doubles(values):
        return [
            None if value is None else float(value)
            for value in (values if type(values) is tuple else [values])
        ]

    rows = [
        (sensor, ORIGIN_SLOT + slot, *to_doubles(cells[slot]))
        for sensor, cells in series.items()
        for slot in cells
    ]
    types = {"sensor": "bigint", "slot": "bigint"} | dict.fromkeys(
        settings.metrics, "double"
    )
    return spark.createDataFrame(rows, to_ddl(types))


def collect_published_cells(grid_df, settings=SINGLE_METRIC_SETTINGS):
    return {
        (row["sensor"], row["slot"] - ORIGIN_SLOT): (row["pm2_5"], row["data_source"])
        for row in collect(to_output_schema(grid_df, settings, keep=["slot"]))
    }


def test_interpolation_fills_up_to_six_slots_from_each_side(spark):
    unfilled_by_gap_length = {6: [], 12: [], 13: [7], 20: range(7, 15)}
    cells = collect_published_cells(
        interpolate(
            make_slots_df(
                spark,
                {
                    length: {0: 0, length + 1: length + 1}
                    for length in unfilled_by_gap_length
                },
            ),
            SINGLE_METRIC_SETTINGS,
        )
    )
    for length, unfilled in unfilled_by_gap_length.items():
        for slot in range(1, length + 1):
            assert cells[length, slot] == (
                (None, "sensor_down") if slot in unfilled else (slot, "interpolated")
            )


def test_interpolation_uses_nearest_value_at_series_edges(spark):
    settings = SINGLE_METRIC_SETTINGS.but(metrics=("humidity", "pm2_5"))
    slots_df = make_slots_df(
        spark,
        {1: {slot: (50, 5 if slot == 8 else None) for slot in range(10)}},
        settings,
    )
    cells = collect_published_cells(interpolate(slots_df, settings), settings)
    assert [cells[1, slot] for slot in range(10)] == [(None, "raw")] * 2 + [
        (5.0, "raw")
    ] * 8


def city(city_id, length=120, gap=range(40, 48), also_null=()):
    """Build series for a target sensor and five neighbours with correlations of 1, 0.8, 0.6, -1 and undefined."""
    coefficients = [
        (50, 10, 0),
        (60, 10, 0),
        (40, 4, 3),
        (40, 3, 4),
        (50, -10, 0),
        (7.1, 0, 0),
    ]
    return {
        city_id * 10
        + sensor_index: {
            slot: level + a * (1, 1, -1, -1)[slot % 4] + b * (1, -1)[slot % 2]
            for slot in range(length)
            if not (sensor_index == 1 and slot in gap)
            and (sensor_index, slot) not in also_null
        }
        for sensor_index, (level, a, b) in enumerate(coefficients, 1)
    }


def make_registry_df(spark, series):
    return spark.createDataFrame(
        [(sensor, f"city {sensor // 10}") for sensor in series],
        "sensor bigint, city string",
    )


TILINGS = {
    "one tile": {},
    "panels": {"panel_sensors": 2},
    "panels and periods": {"panel_sensors": 2, "tile_slots": 45},
}


@pytest.fixture(scope="module", params=TILINGS)
def donor_filled(request, spark):
    citywide_outage = [
        (sensor_index, slot) for sensor_index in range(1, 7) for slot in (50, 51)
    ]
    series = (
        city(1)
        | city(2, also_null=[(2, 40)])
        | city(3, length=107)
        | city(4, length=108)
        | city(5, 200, range(40, 112))
        | city(6, 200, range(40, 113))
        | city(7, 200, range(40, 114), citywide_outage)
    )
    settings = NO_INTERPOLATION_SETTINGS.but(**TILINGS[request.param])
    return collect_published_cells(
        fill_slots(
            make_slots_df(spark, series), make_registry_df(spark, series), settings
        )
    )


def test_donors_are_weighted_by_correlation(donor_filled):
    assert [donor_filled[11, slot] for slot in range(40, 48)] == [
        (value, "spatial") for value in (59.78, 57.11, 45.11, 42.44)
    ] * 2


def test_donor_with_missing_value_has_no_weight(donor_filled):
    assert donor_filled[21, 40] == (47.0, "spatial")


def test_donors_require_100_shared_slots(donor_filled):
    assert (donor_filled[31, 40][1], donor_filled[41, 40][1]) == (
        "climatology",
        "spatial",
    )


def test_donors_fill_up_to_72_slots_excluding_citywide_outages(donor_filled):
    assert [donor_filled[sensor, 40][1] for sensor in (51, 61, 71)] == [
        "spatial",
        "climatology",
        "spatial",
    ]


def test_correlation_is_numerically_stable_with_outlier_outside_shared_slots(spark):
    series = city(1)
    series[12][44] = series[16][44] = 1e13
    tiles = TiledGrid(
        with_network(
            make_slots_df(spark, series),
            make_registry_df(spark, series),
            SINGLE_METRIC_SETTINGS,
        ),
        SINGLE_METRIC_SETTINGS,
    )
    correlations = {
        row["donor"]: row["r"]
        for row in collect(
            compute_correlations(tiles, SINGLE_METRIC_SETTINGS).where("sensor = 11")
        )
    }
    assert correlations == pytest.approx(
        {12: 1.0, 13: 0.8, 14: 0.6, 15: -1.0, 16: None}, abs=1e-12
    )


def test_medians_fill_gaps_of_up_to_a_day(spark):
    series = {
        1: {0: 10, 1: 20, 2: 30, 3: 45, 24: 7},
        2: {0: 10, 289: 20},
        3: {0: 10, 290: 20},
    }
    cells = collect_published_cells(
        fill_slots(make_slots_df(spark, series), None, NO_INTERPOLATION_SETTINGS)
    )
    assert [cells[1, slot] for slot in range(4, 24)] == [(25.0, "climatology")] * 8 + [
        (None, "sensor_down")
    ] * 12
    assert [cells[2, slot][0] for slot in (1, 11, 12, 287, 288)] == [
        10,
        10,
        None,
        None,
        20,
    ]
    assert {cells[3, slot] for slot in range(1, 290)} == {(None, "sensor_down")}


@pytest.mark.parametrize(
    ("skip_unmeasured", "label"), [(False, "sensor_down"), (True, "raw")]
)
def test_last_metric_with_a_fallback_outcome_determines_data_source(
    spark, skip_unmeasured, label
):
    settings = NO_INTERPOLATION_SETTINGS.but(
        metrics=("humidity", "pm2_5"), skip_unmeasured=skip_unmeasured
    )
    outage_and_short_gap = {
        slot: (1 if slot == 0 else None, None if slot == 5 else 1)
        for slot in range(300)
    }
    series = {
        1: outage_and_short_gap,
        2: {slot: values[::-1] for slot, values in outage_and_short_gap.items()},
        3: dict.fromkeys(range(300), (None, 1)),
        4: dict.fromkeys(range(61), (None, 1)),
    }
    cells = collect_published_cells(
        fill_slots(make_slots_df(spark, series, settings), None, settings), settings
    )
    assert [cells[sensor, 5][1] for sensor in series] == [
        "climatology",
        "sensor_down",
        label,
        "raw",
    ]


def test_fill_gaps_casts_string_columns_and_supports_custom_metric(spark):
    rows = [
        ("7", "2025-07-01 00:01:00", "10"),
        ("7.0", "2025-07-01T03:11:00+03:00", "30"),
        ("x", "never", "1"),
    ]
    grid_df = fill_gaps(
        spark.createDataFrame(rows, "sensor string, ts string, value string"),
        settings=FillSettings(metrics=("value",)),
    )
    assert sorted(
        (row["timestamp_utc"][11:16], row["value"], row["data_source"], row["id"])
        for row in collect(grid_df)
    ) == [
        ("00:00", 10, "raw", None),
        ("00:05", 20, "interpolated", None),
        ("00:10", 30, "raw", None),
    ]


def test_scope_groups_are_filled_independently(spark, odd):
    readings_df = spark.read.parquet(f"{odd.folder}/readings.parquet").selectExpr(
        "*", "unix_seconds(ts) div 100000 AS part"
    )
    filled_df = fill_gaps(
        readings_df,
        spark.read.parquet(f"{odd.folder}/sensor_registry.parquet"),
        FillSettings(scope=("part",)),
    )
    groups = group_by(
        drop_null_keys(odd.readings), lambda row: int(row["ts"].timestamp() / 100_000)
    )
    expected = [
        row | {"part": part}
        for (part,), rows in groups.items()
        for row in filling.filled(rows, get_sensor_cities(odd))
    ]
    assert "spatial" in {row["data_source"] for row in expected}
    assert_rows_equal(filled_df, expected)
