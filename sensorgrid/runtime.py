"""Spark session setup, shared scratch storage and other runtime utilities used by all jobs."""

from __future__ import annotations

import contextvars
import posixpath
import re
import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from sensorgrid.functions.sql import to_ddl

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

SESSION_TUNING = {
    # JSON objects may contain duplicate keys. Keep the last value, as most parsers do.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # The JVM does not JIT-compile methods above this size, which 16 metrics in one stage would exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A small shuffle of non-empty slots can expand into a large grid, so preserve its parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256KB",
    # When the registry is too large to broadcast, join partitions skewed by a high-volume sensor must always be split.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # An Arrow batch is held off-heap and again in the Python worker, so cap its size for wide rows.
    _ARROW_BATCH_BYTES_CONF: "6MB",
    # Spark would launch a task per file or sensor folder, which costs far more than the listing itself.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}

_RUN_FOLDER = f"sensorgrid-{uuid.uuid4().hex}"
_active_scratch_scope: contextvars.ContextVar[str | None] = contextvars.ContextVar(
    "scratch_scope", default=None
)
_overrides: dict[SparkSession, tuple[int, dict[str, str | None]]] = {}
_overrides_lock = threading.Lock()


def build_session(
    name: str = "sensorgrid", options: dict[str, str] | None = None
) -> SparkSession:
    """Build a session with the Spark UI disabled. Any other session also works: no job depends on its time zone."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # The pipeline generates more classes than the default codegen cache holds, so a stream would recompile them all.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Capturing the call site costs several JVM calls per column, and the plans have thousands of columns.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return apply_session_tuning(
        SparkSession.builder.appName(name)
        .config(map={**defaults, **(options or {})})
        .getOrCreate()
    )


def apply_session_tuning(spark: SparkSession) -> SparkSession:
    """Apply ``SESSION_TUNING`` to a session without overriding explicitly set values."""
    for name, value in SESSION_TUNING.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def bounded_tasks(
    spark: SparkSession, partitions: int, shuffled_bytes: int, scanned_bytes: int
) -> Iterator[None]:
    """Temporarily set the initial shuffle partition count and cap the shuffle and scan bytes per task.

    Spark sizes tasks by compressed bytes, a poor estimate of the memory that wide rows need. Small partitions
    are still coalesced, and existing session settings take precedence if they produce smaller tasks.
    """
    partitions_conf = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    limits = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": shuffled_bytes,
        "spark.sql.files.maxPartitionBytes": scanned_bytes,
    }
    as_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    overrides = {
        name: min(limit, as_bytes(spark.conf.get(name)))
        for name, limit in limits.items()
    }
    session_partitions = spark.conf.get(partitions_conf, None) or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    # Beyond a few hundred partitions per core, shuffle blocks become too small to fetch efficiently.
    overrides[partitions_conf] = max(
        int(session_partitions),
        min(partitions, 256 * spark.sparkContext.defaultParallelism),
    )
    # Any lower limit makes Spark check the Arrow batch size after each row. Task size and the row limit bound it here.
    batch_bytes = apply_session_tuning(spark).conf.get(_ARROW_BATCH_BYTES_CONF, None)
    overrides[_ARROW_BATCH_BYTES_CONF] = (
        2**31 - 1
        if batch_bytes == SESSION_TUNING[_ARROW_BATCH_BYTES_CONF]
        else as_bytes(batch_bytes)
    )
    with _override_session_conf(spark, overrides):
        yield


@contextmanager
def _override_session_conf(
    spark: SparkSession, settings: Mapping[str, int]
) -> Iterator[None]:
    """Temporarily override session config. With concurrent jobs, the first saves it and the last restores it."""
    with _overrides_lock:
        ref_count, original_conf = _overrides.get(spark) or (
            0,
            {name: spark.conf.get(name, None) for name in settings},
        )
        _overrides[spark] = ref_count + 1, original_conf
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        with _overrides_lock:
            if ref_count := _overrides.pop(spark)[0] - 1:
                _overrides[spark] = ref_count, original_conf
            else:
                for name, value in original_conf.items():
                    if value is None:
                        spark.conf.unset(name)
                    else:
                        spark.conf.set(name, value)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


def _get_hadoop_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or folder, or 0 if the path does not exist."""
    filesystem, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return (
        filesystem.getContentSummary(hadoop_path).getLength()
        if filesystem.exists(hadoop_path)
        else 0
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that it resolves to the same location on every executor."""
    filesystem, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder, deleted when the active scratch scope or the application exits."""
    parent = _active_scratch_scope.get()
    if parent is None:
        parent = f"{get_shared_folder(spark)}/{_RUN_FOLDER}"
        filesystem, hadoop_path = _get_hadoop_fs_and_path(spark, parent)
        filesystem.mkdirs(hadoop_path)
        filesystem.deleteOnExit(hadoop_path)
    return f"{parent}/{label}-{uuid.uuid4().hex[:12]}"


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the given output folder, or a scratch path for a trial run if none is given."""
    return output.rstrip("/") if output else new_scratch_path(spark, "output")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so that a long-running stream does not accumulate them."""
    folder = new_scratch_path(spark, "scope")
    token = _active_scratch_scope.set(folder)
    try:
        yield
    finally:
        _active_scratch_scope.reset(token)
        filesystem, hadoop_path = _get_hadoop_fs_and_path(spark, folder)
        filesystem.delete(hadoop_path, True)


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write rows to a new Parquet table and read it back. Fail if the path already exists."""
    rows.write.mode("errorifexists").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_parquet_atomically(rows: DataFrame, path: str) -> None:
    """Write a Parquet table through an atomic rename. An existing table is already complete and is left unchanged."""
    spark = rows.sparkSession
    if exists(spark, path):
        return
    staging_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}.tmp"
    rows.write.parquet(staging_path)
    filesystem, hadoop_staging_path = _get_hadoop_fs_and_path(spark, staging_path)
    if not filesystem.rename(
        hadoop_staging_path, _get_hadoop_fs_and_path(spark, path)[1]
    ):
        raise OSError(f"{staging_path} could not be renamed to {path}")


def create_empty_df(spark: SparkSession, types: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .selectExpr(
            *(f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in types.items())
        )
        .limit(0)
    )


def read_parquet_or_empty(
    spark: SparkSession, path: str, types: Mapping[str, str], **options
) -> DataFrame:
    """Read a Parquet table with the given schema and options, or return an empty DataFrame if it does not exist."""
    if not exists(spark, path):
        return create_empty_df(spark, types)
    scan = spark.read.schema(to_ddl(types)).options(**options).parquet(path)
    return coalesce_small_files(scan.select(*types), scan)


def coalesce_small_files(rows: DataFrame, scan: DataFrame) -> DataFrame:
    """Coalesce rows read directly from a ``scan`` of many small files into partitions of about 16 MB or 1,000 files.

    Spark assumes a 4 MB open cost per file, so it would launch a task and write an output file for every few inputs.
    """
    num_files = len(scan._jdf.inputFiles())
    size_bytes = int(scan._jdf.queryExecution().analyzed().stats().sizeInBytes())
    num_partitions = max(
        2 * scan.sparkSession.sparkContext.defaultParallelism,
        size_bytes >> 24,
        num_files // 1000,
    )
    return rows.coalesce(num_partitions) if num_files > num_partitions else rows


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute a DataFrame once by writing it to shared scratch storage and reading it back.

    Unlike a cache, the table survives executor loss, allows column pruning for each reader,
    and gives the planner accurate size statistics before a join strategy is chosen.
    """
    return store(rows, new_scratch_path(rows.sparkSession, label))


def materialize_concurrently(**tables: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` concurrently on independent DataFrames, using each keyword as the label."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark, *(partial(materialize, df, label) for label, df in tables.items())
    )


def repartition_small_scan(rows: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores. Return larger scans unchanged."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores) if rows.rdd.getNumPartitions() < cores else rows


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
        return [future.result() for future in futures]


def pickle_by_value(function: Callable) -> Callable:
    """Register a task function's module for pickling by value, so that executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
