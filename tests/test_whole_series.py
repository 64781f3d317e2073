"""Tests that processing whole series and packed runs produces the same cells and files as row-wise processing."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from sensorgrid import FillSettings
from sensorgrid.functions.times import format_utc_minutes, format_utc
from sensorgrid.operators.grid import interpolate
from sensorgrid.plans.archive import append_sensor_months
from sensorgrid.runtime import SESSION_TUNING, bounded_tasks
from sensorgrid.sinks.named_files import FileLayout, write_named
from tests.support import collect, noting_stages, write_series
from tests.test_plans import get_executed_plan

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def make_hourly_series(num_sensors=3, num_slots=3001):
    """Generate series with a value in every twelfth slot, so the grid has far more rows than the readings."""
    series = np.full((num_sensors, num_slots), np.nan)
    series[:, ::12] = np.random.default_rng(3).uniform(5, 50, series[:, ::12].shape)
    return series


def test_append_does_not_shuffle_one_row_per_slot(spark, tmp_path):
    series = make_hourly_series()
    tables = write_series(tmp_path, series, cities="aaa")
    with noting_stages(spark) as stages:
        counts = collect(append_sensor_months(spark, tables.folder))
    assert (
        sum(row["rows_added"] for row in counts)
        == sum(row["rows_after"] for row in counts)
        == series.size
    )
    assert max(stage.shuffleWriteRecords() for stage in stages) < series.size / 4


@pytest.mark.parametrize("arrival", ["id", "-id", "hash(id)", "hash(id div 50), id"])
def test_packed_writes_match_row_wise_writes_for_any_input_order(
    spark, tmp_path, arrival
):
    df = spark.range(0, 25_000, 1, 2).selectExpr(
        "id", "IF(id % 7 = 0, NULL, string(id)) AS text"
    )
    df = spark.sql(f"SELECT * FROM {{rows}} SORT BY {arrival}", rows=df)
    layout = FileLayout(
        {"_part": "nullif(id div 12490, 1)"},
        "concat(coalesce(string(_part), 'none'), '.parquet')",
    )

    def write_and_read(in_runs):
        folder = tmp_path / str(in_runs)
        assert (
            write_named(df, str(folder), layout, df.columns, ["id"], in_runs=in_runs)
            == 3
        )
        return {file.name: pq.read_table(file).to_pydict() for file in folder.iterdir()}

    assert write_and_read(in_runs=True) == write_and_read(in_runs=False)


@pytest.mark.parametrize(
    ("whole_gaps_only", "from_slot"), [(False, None), (True, None), (False, "since")]
)
def test_columnar_interpolation_matches_row_wise_without_window_operator(
    spark, whole_gaps_only, from_slot
):
    rng = random.Random(5)

    def random_value(non_null_rate):
        typical = rng.choice([rng.uniform(-9, 99), 1.015, 1.025])
        extreme = rng.choice([float("inf"), float("nan"), 1e308, -1e308, -0.0])
        return (
            None
            if rng.random() >= non_null_rate
            else typical if rng.random() < 0.9 else extreme
        )

    rows = [
        (
            sensor,
            slot,
            sensor * 15 - 300,
            rng.choice([None, None, 2**60 + slot]),
            random_value(0.7),
            random_value(sensor % 3 / 4),
        )
        for sensor in range(40)
        for slot in rng.sample(range(-200, 200), sensor + 1)
    ]
    slots_df = spark.createDataFrame(
        rows, "sensor long, slot long, since long, id long, pm1 double, pm10 double"
    )
    settings = FillSettings(
        ("pm1", "pm10"), ("id",), whole_gaps_only=whole_gaps_only, scope_minutes=10_000
    )
    row_wise_df, columnar_df = (
        interpolate(slots_df, settings, from_slot, for_storage)
        for for_storage in (False, True)
    )
    assert (
        "Window" not in get_executed_plan(columnar_df)
        and columnar_df.dtypes == row_wise_df.dtypes
    )
    assert sorted(map(repr, columnar_df.collect())) == sorted(
        map(repr, row_wise_df.collect())
    )


def test_format_utc_minutes_matches_format_utc(spark):
    minutes_df = spark.range(-3000, 3000).selectExpr(
        "explode(array(id, id * 1999993)) AS minute"
    )
    formats_match = f"{format_utc_minutes('minute')} = {format_utc('timestamp_seconds(minute * 60)')}"
    assert minutes_df.where(formats_match).count() == 12_000


@pytest.mark.parametrize(
    ("own", "inside"),
    [("1MB", 1 << 20), (SESSION_TUNING[ARROW_BATCH_BYTES_KEY], 2**31 - 1)],
)
def test_bounded_tasks_limits_arrow_batch_bytes_only_with_session_override(
    spark, own, inside
):
    spark.conf.set(ARROW_BATCH_BYTES_KEY, own)
    try:
        with bounded_tasks(spark, 1, shuffled_bytes=1 << 20, scanned_bytes=1 << 20):
            assert spark.conf.get(ARROW_BATCH_BYTES_KEY, None) == str(inside)
        assert spark.conf.get(ARROW_BATCH_BYTES_KEY, None) == own
    finally:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, SESSION_TUNING[ARROW_BATCH_BYTES_KEY])
