"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from sensorgrid import FillSettings, runtime
from sensorgrid.operators.climatology import _filter_to_needed_hours
from sensorgrid.operators.grid import interpolate
from sensorgrid.operators.ordered import (
    with_window_columns,
    last_non_null,
    next_non_null,
    preceding_max,
    first_non_null,
    previous_non_null,
    preceding_sum,
)
from sensorgrid.sinks.keyed_table import KeyedTable
from tests.support import assert_rows_equal, collect
from tests.test_jobs import JOB_ARGUMENTS, REFERENCE_IMPLEMENTATIONS, JOBS


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def capture_intermediate_plans(monkeypatch):
    """Patch ``runtime.store`` and return a list that collects the physical plan of each intermediate result."""
    plans, original_store = [], runtime.store

    def capture_and_store(df, path):
        plans.append(get_executed_plan(df))
        return original_store(df, path)

    monkeypatch.setattr(runtime, "store", capture_and_store)
    return plans


@pytest.fixture
def nothing_fits_a_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
@pytest.mark.parametrize(
    "name",
    [
        "core_backfill",
        "matrix_cells",
        "archive_holes",
        "deliver_batches",
        "batch_sequence_audit",
    ],
)
def test_plans_avoid_broadcasts_cross_joins_single_partitions_and_python_udfs(
    spark, odd, monkeypatch, name
):
    plans = capture_intermediate_plans(monkeypatch)
    result_df = JOBS[name](spark, odd.folder)
    for plan in [*plans, get_executed_plan(result_df)]:
        assert not re.search(
            "Broadcast|CartesianProduct|SinglePartition|BatchEvalPython", plan
        )
    assert_rows_equal(result_df, REFERENCE_IMPLEMENTATIONS[name](odd))


def test_large_table_with_few_files_is_not_broadcast(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path / "table"),
        {"id": "bigint", "noise": "bigint"},
        ("id",),
        {"part": "id % 2"},
    )
    table.replace(spark.range(2_000_000).selectExpr("id", "xxhash64(id) AS noise"))
    joined_df = table.read_beside(spark.range(2)).join(spark.range(10**9), "id")
    assert "Broadcast" not in get_executed_plan(joined_df)


def test_readings_are_partially_aggregated_before_first_shuffle(
    spark, odd, monkeypatch
):
    plans = capture_intermediate_plans(monkeypatch)
    plans.append(get_executed_plan(JOBS["resample_grid"](spark, odd.folder)))
    pre_shuffle_plan = plans[0].rsplit("Exchange", 1)[1]
    assert "partial_sum(pm2_5" in pre_shuffle_plan


def test_readings_are_sorted_by_sensor_before_partial_aggregation(
    spark, odd, monkeypatch
):
    plans = capture_intermediate_plans(monkeypatch)
    JOBS["fill_readings"](spark, odd.folder)
    assert "Sort [sensor#" in plans[0].split("partial_sum(pm2_5")[1].splitlines()[1]


def test_needed_hours_filter_supports_every_hour_of_week_without_duplicating_rows(
    spark,
):
    values_df = spark.range(3 * 168).selectExpr(
        "id div 168 AS sensor", "int(id % 168) AS week_hour"
    )
    needed_df = values_df.where("week_hour % 2 = sensor")
    assert_rows_equal(
        _filter_to_needed_hours(values_df, needed_df.union(needed_df), FillSettings()),
        collect(needed_df),
    )


def test_resample_grid_scans_long_history_once(spark, odd, monkeypatch):
    plans = capture_intermediate_plans(monkeypatch)
    result_df = JOBS["resample_grid"](
        spark, odd.folder, settings=FillSettings(block_slots=100)
    )
    assert (
        "".join([*plans, get_executed_plan(result_df)]).count("partial_sum(pm2_5") == 1
    )


def test_time_filter_is_pushed_down_and_columns_are_pruned(spark, odd):
    plan = get_executed_plan(
        JOBS["extract_public_readings"](
            spark, odd.folder, **JOB_ARGUMENTS["extract_public_readings"]
        )
    )
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(ts", plan)
    assert "software_version" not in plan


def test_blockwise_window_columns_match_full_series_windows(spark):
    sparse_expr = "IF(id % 11 = 3 AND id % 3 > 0, hash(id) % 50, NULL)"
    df = (
        spark.range(-60, 60)
        .where("id NOT BETWEEN 5 AND 30")
        .selectExpr(
            "id", "id % 3 AS key", *(f"{sparse_expr} AS {name}" for name in "abcd")
        )
    )
    window_columns = {
        "a_before": previous_non_null("a"),
        "a_after": next_non_null("a"),
        "a_first": first_non_null("a"),
        "b_first": first_non_null("b"),
        "b_last": last_non_null("b"),
        "c_total": preceding_sum("c"),
        "d_highest": preceding_max("d"),
        "own": previous_non_null("id", inclusive=True),
    }
    assert_rows_equal(
        with_window_columns(df, ["key"], "id", "floor(id / 7)", **window_columns),
        collect(with_window_columns(df, ["key"], "id", None, **window_columns)),
    )


def test_very_long_gap_is_distributed_across_partitions(spark):
    slots_df = spark.createDataFrame(
        [(1, 0, 1.0), (1, 2_000_000, 2.0)], "sensor long, slot long, pm1 double"
    )
    grid_df = interpolate(
        slots_df, FillSettings(metrics=("pm1",), metadata=(), block_slots=20_000)
    )
    partition_sizes = [
        row["count"] for row in grid_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2_000_001 and max(partition_sizes) < 500_000
