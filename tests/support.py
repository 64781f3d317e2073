"""Test helpers for reading and writing small tables and comparing rows."""

import math
import uuid
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from sensorgrid.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


class Tables:
    """A folder of input tables. Each table is exposed as an attribute and lazily loaded as a list of dicts."""

    def __init__(self, folder):
        self.folder = str(folder)

    def __getattr__(self, name):
        if name not in SCHEMAS:
            raise AttributeError(name)
        setattr(self, name, pq.read_table(f"{self.folder}/{name}.parquet").to_pylist())
        return getattr(self, name)


def append_table_file(folder, name, rows):
    """Append one Parquet file to a table. Columns missing from the rows are written as null."""
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, SCHEMAS[name].split(", "))
        ]
    )
    table_dir = Path(folder, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(folder, **rows):
    """Write every input table to a folder, leaving unspecified tables empty."""
    for name in SCHEMAS:
        append_table_file(folder, name, rows.get(name, []))
    return Tables(folder)


def collect(df):
    return df.toArrow().to_pylist()


def read_files(folder):
    """Return the contents of every file under a folder, keyed by relative path."""
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


@contextmanager
def noting_stages(spark):
    """Yield a list that is populated on exit with the metrics of each Spark stage run inside the block."""
    context, stages = spark.sparkContext._jsc.sc(), []

    def run_marker_stage():
        job_group = uuid.uuid4().hex
        spark.sparkContext.setJobGroup(job_group, "marker")
        spark.range(1).collect()
        context.clearJobGroup()
        context.listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        return tracker.getJobInfo(tracker.getJobIdsForGroup(job_group)[0]).stageIds[0]

    start_stage_id = run_marker_stage()
    yield stages
    # Long-running sessions quickly evict skipped stages from the status store.
    stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(start_stage_id + 1, run_marker_stage()),
    )
    stages.extend(
        context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    )


def _values_match(a, b):
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_values_match, a, b))
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _row_sort_key(row):
    """Build a sort key with exactly comparable values first, so floating-point error cannot reorder rows."""
    exact_values = [
        value.timestamp() if isinstance(value, datetime) else value
        for value in row
        if not isinstance(value, (float, list))
    ]
    return repr(exact_values), [
        f"{value:.6g}" for value in row if isinstance(value, float)
    ]


def assert_rows_equal(actual, expected):
    """Assert that rows match in any order, comparing only the columns of ``actual`` (a DataFrame or list of dicts)."""
    actual = actual if isinstance(actual, list) else collect(actual)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    columns = list(actual[0]) if actual else []
    actual_rows, expected_rows = (
        sorted(([row[name] for name in columns] for row in rows), key=_row_sort_key)
        for rows in (actual, expected)
    )
    for a, b in zip(actual_rows, expected_rows):
        assert a == b or _values_match(
            a, b
        ), f"{dict(zip(columns, a))} differs in { {n: y for n, x, y in zip(columns, a, b) if not _values_match(x, y)} }"


def write_series(folder, series, cities=(), **constants):
    """Write input tables where row ``n`` of ``series`` is the per-slot pm2_5 of sensor ``n`` in city ``cities[n]``."""
    tables = write_tables(
        folder,
        sensor_registry=[{"sensor": n, "city": city} for n, city in enumerate(cities)],
    )
    slots, sensors = np.nonzero(~np.isnan(series.T))
    timestamps = pa.array(
        (1_753_056_000 + 300 * slots) * 10**6, _ARROW_TYPES["timestamp"]
    )
    readings = {"sensor": sensors, "ts": timestamps, "pm2_5": series[sensors, slots]}
    readings |= {
        name: np.array(sensor_values)[sensors]
        for name, sensor_values in constants.items()
    }
    pq.write_table(pa.table(readings), Path(folder, "readings.parquet/series.parquet"))
    return tables
