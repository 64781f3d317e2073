"""The archive must avoid small files: no file per sensor per historical day, and no task for every few files."""

from sensorgrid.operators.shape import conform_to_schema, grid_types
from sensorgrid.settings import CORE_METRICS
from sensorgrid.sinks.archive import archive_table
from tests.support import assert_rows_equal, collect


def hourly(spark, hours, value):
    hours_df = spark.createDataFrame([(hour,) for hour in hours], "hour int")
    ts_expr = "timestampadd(HOUR, hour, TIMESTAMP '2025-07-01 00:00:00+03:00') AS ts"
    return conform_to_schema(
        hours_df.selectExpr("7L AS sensor", ts_expr, f"{value}D AS pm1"),
        grid_types(CORE_METRICS),
    )


def test_backlog_uses_one_file_per_month_and_supports_upserts(spark, tmp_path):
    path = str(tmp_path / "archive")
    hours = [*range(20 * 24), 90_000]
    backlog_df = hourly(spark, hours, 1)
    archive_table(spark, path, by_day=True, backlog=backlog_df).upsert(backlog_df)
    updates_df = hourly(spark, [5, 19 * 24, 20 * 24], 2)
    archive_table(spark, path, by_day=True, backlog=updates_df).upsert(updates_df)
    files = sorted(
        file.stem
        for file in tmp_path.glob("archive/sensor=7/local_month=2025-07/*.parquet")
    )
    assert files == ["2025-07-20", "2025-07-21", "rows"]
    unchanged_df = hourly(spark, set(hours) - {5, 19 * 24}, 1)
    assert_rows_equal(
        archive_table(spark, path).read(), collect(unchanged_df) + collect(updates_df)
    )
