"""Archive of processed grid rows, partitioned by sensor and local month."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from sensorgrid.functions.sql import aliased_columns, quoted
from sensorgrid.functions.times import local_date, local_month
from sensorgrid.operators.merge import SLOT_KEY, merge_archive
from sensorgrid.operators.shape import grid_types
from sensorgrid.runtime import exists, materialize, qualify_path, read_parquet_or_empty
from sensorgrid.settings import DEFAULTS, FillSettings
from sensorgrid.sinks.file_tasks import read_text, write_text
from sensorgrid.sinks.keyed_table import KeyedTable, sensor_shard
from sensorgrid.sinks.named_files import FileLayout, partition_folder_expr, write_named

# Columns that an incremental run uses to identify the batch file containing a row.
BATCH_TYPES = {"city": "string", "batch_number": "bigint"}

SENSOR_MONTH_KEY = ["sensor", "local_month"]
ROWS_PER_FILE = 1_000_000

# Marker files in a table's folder that record its layout and whether it has been seeded.
_BY_DAY, _SEEDED = "_by_day", "_seeded"


def with_month(df: DataFrame, zone: str) -> DataFrame:
    return df.select("*", *aliased_columns(local_month=local_month("ts", zone)))


def month_partition_exprs(zone: str) -> dict[str, str]:
    return {"sensor": "sensor", "local_month": local_month("ts", zone)}


def archive_table(
    spark: SparkSession,
    path: str,
    settings: FillSettings = DEFAULTS,
    extra_types: Mapping[str, str] | None = None,
    by_day: bool = False,
    backlog: DataFrame | None = None,
) -> KeyedTable:
    """Return a deduplicated archive table, partitioned by sensor and month and sorted by time.

    Each partition has one file or, with ``by_day``, one per local day, so that adding a window rewrites at most a
    day's rows regardless of archive size. The layout is fixed at creation and reused by later writers.

    ``backlog`` is the initial load for a new archive. Its historical days are rarely rewritten, so they
    share one file per month, and daily files start where the backlog ends.
    """
    day_expr = local_date("ts", settings.zone)
    stem_expr = "'rows'"
    if by_day and not exists(spark, path):
        # Unlike the maximum date, a high percentile is robust to a sensor clock that is years ahead.
        cutoff_expr = (
            f"string(date_from_unix_date(int(percentile(unix_date({day_expr}), 0.99))))"
        )
        first_day = (
            None if backlog is None else backlog.selectExpr(cutoff_expr).first()[0]
        )
        write_text(qualify_path(spark, path), _BY_DAY, first_day or "")
    if exists(spark, f"{path}/{_BY_DAY}"):
        first_day = read_text(qualify_path(spark, path), _BY_DAY)
        stem_expr = (
            f"IF({day_expr} < date({quoted(first_day)}), {stem_expr}, string({day_expr}))"
            if first_day
            else day_expr
        )
    types = {**grid_types(settings.metrics), **(extra_types or {})}
    return KeyedTable(
        spark, path, types, SLOT_KEY, month_partition_exprs(settings.zone), stem_expr
    )


class MergedArchive:
    """A deduplicated copy of an append-only log of grid rows, stored in ``<folder>/archive``.

    A state table records each sensor-month partition's log row count as of its last merge. It is
    written after the archive, so partitions left unfinished by an interrupted merge remain pending.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: FillSettings = DEFAULTS
    ):
        self._zone = settings.zone
        self._columns = list(grid_types(settings.metrics))
        self._table = archive_table(
            spark, f"{folder}/archive", settings, {"line_id": "bigint"}
        )
        self._tally = KeyedTable(
            spark,
            f"{folder}/merged_lines",
            types={"sensor": "bigint", "local_month": "string", "lines": "bigint"},
            key=tuple(SENSOR_MONTH_KEY),
            folders={"shard": sensor_shard()},
        )

    def repair(self, log_rows: DataFrame) -> DataFrame:
        """Merge the full log and return the archive with each slot's latest ``line_id`` and number of ``copies``."""
        return self._merge(log_rows, self._table.read()).select(
            *self._columns, "line_id", "copies"
        )

    def update(self, log_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
        """Incrementally merge log rows and new rows, and return the full archive with each row's ``merge_action``.

        Only sensor-month partitions with additions from either input are shuffled and rewritten.
        """
        if not self._tally.exists():
            return self._merge(log_rows, self._table.read(), new_rows).select(
                *self._columns, "merge_action"
            )
        pending_months = materialize(self._due_months(log_rows, new_rows), "due-months")
        pending_rows = with_month(log_rows, self._zone).join(
            pending_months.select(*SENSOR_MONTH_KEY), SENSOR_MONTH_KEY
        )
        merged = self._merge(
            pending_rows, self._table.read_beside(pending_months), new_rows
        )
        unaffected = with_month(self._table.read(), self._zone).join(
            pending_months, SENSOR_MONTH_KEY, "left_anti"
        )
        unchanged = unaffected.selectExpr(*self._columns, "'kept' AS merge_action")
        return merged.select(*unchanged.columns).unionByName(unchanged)

    def _due_months(self, log_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
        """Return the sensor-month partitions to merge, each with a representative ``ts``."""
        counts = (
            with_month(log_rows, self._zone)
            .groupBy(*SENSOR_MONTH_KEY)
            .agg(*aliased_columns(lines="count(*)", ts="min(ts)"))
        )
        changed_months = counts.join(
            self._tally.read(), [*SENSOR_MONTH_KEY, "lines"], "left_anti"
        )
        affected_keys = changed_months.select(*SLOT_KEY).unionByName(
            new_rows.select(*SLOT_KEY)
        )
        return (
            with_month(affected_keys, self._zone)
            .groupBy(*SENSOR_MONTH_KEY)
            .agg(*aliased_columns(ts="min(ts)"))
        )

    def _merge(
        self,
        log_rows: DataFrame,
        existing_rows: DataFrame,
        new_rows: DataFrame | None = None,
    ) -> DataFrame:
        merged = materialize(
            merge_archive(log_rows, existing_rows, new_rows), "archive"
        )
        self._table.replace(merged)
        self._tally.upsert(
            with_month(merged, self._zone)
            .groupBy(*SENSOR_MONTH_KEY)
            .agg(*aliased_columns(lines="sum(copies)"))
        )
        return merged


def seed_by_month(
    log_rows: DataFrame, path: str, columns: Sequence[str], zone: str
) -> bool:
    """Seed an append-only archive with ``log_rows`` unless it is already seeded. Return whether seeding ran.

    File names are deterministic and the completion marker is written last, so an interrupted run can be retried.
    A slot can have any number of duplicates, so oversized partitions are split across files and tasks by ``line_id``.
    """
    spark = log_rows.sparkSession
    if exists(spark, f"{path}/{_SEEDED}"):
        return False
    log_rows = with_month(log_rows, zone)
    file_counts = log_rows.groupBy(*SENSOR_MONTH_KEY).agg(
        *aliased_columns(parts=f"ceil(count(*) / {ROWS_PER_FILE})")
    )
    # Materialize the oversized partition list so the planner knows it is small before shuffling the log for the join.
    log_rows = log_rows.join(
        materialize(file_counts.where("parts > 1"), "crowded"), SENSOR_MONTH_KEY, "left"
    )
    _write_by_month(
        log_rows,
        path,
        columns,
        "seed",
        part="pmod(xxhash64(line_id), coalesce(parts, 1))",
    )
    write_text(qualify_path(spark, path), _SEEDED, "")
    return True


def append_by_month(
    grid: DataFrame, path: str, columns: Sequence[str], zone: str
) -> None:
    """Append a time-sorted file to each sensor-month partition without reading or rewriting existing files."""
    _write_by_month(
        with_month(grid, zone), path, columns, uuid.uuid4().hex, part="0", in_runs=True
    )


def read_by_month(
    spark: SparkSession, path: str, types: Mapping[str, str]
) -> DataFrame:
    """Read all rows of an append-only archive. Its files contain every column, so partition discovery is not needed."""
    return read_parquet_or_empty(spark, path, types, recursiveFileLookup=True)


def _write_by_month(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    stem: str,
    part: str,
    in_runs: bool = False,
) -> None:
    folder_exprs = ", ".join(
        partition_folder_expr(name, f"_{name}") for name in SENSOR_MONTH_KEY
    )
    layout = FileLayout(
        key={"_sensor": "sensor", "_local_month": "local_month", "_part": part},
        path=f"concat_ws('/', {folder_exprs}, format_string('{stem}-%d.parquet', _part))",
    )
    write_named(df, path, layout, columns, order=["ts"], in_runs=in_runs)
