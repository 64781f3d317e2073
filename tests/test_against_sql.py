"""Compare job output with the equivalent SQL queries, run by DuckDB on the sample tables."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from sensorgrid.plans import (
    archive,
    bookkeeping_sql,
    delivery,
    feed_audits,
    filling,
    grid_sql,
    grids,
    quality,
    quality_sql,
)
from sensorgrid.sources.tables import SCHEMAS
from tests.support import assert_rows_equal, write_tables

SQL_BY_JOB = {
    grids.resample_grid: grid_sql.INTERPOLATED_GRID,
    grids.gap_runs: grid_sql.GAP_RUNS,
    grids.sensor_coverage: grid_sql.SLOTS_PER_SENSOR,
    filling.fill_readings: grid_sql.FILLED_GRID,
    filling.fill_summary: grid_sql.CELLS_PER_OUTCOME,
    archive.dedup_archive: bookkeeping_sql.LATEST_ARCHIVE_ROWS,
    archive.archive_holes: bookkeeping_sql.ARCHIVE_GAPS,
    feed_audits.ingest_summary: bookkeeping_sql.READINGS_PER_WINDOW,
    feed_audits.late_arrival_loss: bookkeeping_sql.LATE_READINGS_PER_SENSOR,
    delivery.pending_batches: bookkeeping_sql.PENDING_FILES,
    delivery.deliver_batches: bookkeeping_sql.DELIVERY_OUTCOMES,
}
VALUE_CHECKS = {
    quality.implausible_readings: quality_sql.IMPLAUSIBLE_VALUES,
    quality.spike_slots: quality_sql.SPIKES,
    quality.sensor_drift: quality_sql.OFFSETS_FROM_CITY,
    quality.reporting_cadence: quality_sql.READING_INTERVALS,
    quality.guideline_exceedances: quality_sql.DAYS_ABOVE_GUIDELINE,
}


def assert_same_as_sql(result_df, query, tables):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(tables.folder, f"{name}.parquet")
            conn.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        expected = pa.table(conn.sql(query))
    assert expected.num_rows > 0
    assert result_df.columns == expected.column_names
    assert_rows_equal(result_df, expected.to_pylist())


@pytest.mark.parametrize("job", SQL_BY_JOB | VALUE_CHECKS, ids=lambda job: job.__name__)
def test_job_matches_sql(spark, sample, job):
    assert_same_as_sql(
        job(spark, sample.folder), (SQL_BY_JOB | VALUE_CHECKS)[job], sample
    )


@pytest.fixture(scope="module")
def spiky(odd, tmp_path_factory):
    faults = [
        {"pm2_5": 999.0},
        {"pm10": 5000.0},
        {"temperature": -142.0},
        {"pm2_5": -1.0},
        {"sampling_rate": "slow"},
    ]
    readings = [
        row | faults[index % 5] if index % 97 == 0 else row
        for index, row in enumerate(odd.readings)
    ]
    return write_tables(
        tmp_path_factory.mktemp("spiky"),
        readings=readings,
        sensor_registry=odd.sensor_registry,
    )


@pytest.mark.parametrize("job", VALUE_CHECKS, ids=lambda job: job.__name__)
def test_value_check_matches_sql_on_dirty_data(spark, spiky, job):
    assert_same_as_sql(job(spark, spiky.folder), VALUE_CHECKS[job], spiky)
