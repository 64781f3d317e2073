"""A partitioned Parquet table that supports in-place upserts."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sensorgrid.functions.sql import to_ddl, aliased_columns
from sensorgrid.runtime import (
    exists,
    materialize,
    create_empty_df,
    read_parquet_or_empty,
    scratch_scope,
)
from sensorgrid.sinks.named_files import (
    FileLayout,
    existing_paths,
    partition_folder_expr,
    write_named,
)

SENSORS_PER_SHARD = 256


def sensor_shard(sensor: str = "sensor") -> str:
    """Return a SQL shard expression that bounds the sensors per partition, regardless of fleet size."""
    return f"{sensor} div {SENSORS_PER_SHARD}"


@dataclass(frozen=True)
class KeyedTable:
    """A Hive-partitioned table of deterministically named Parquet files, each sorted by key.

    An update reads and rewrites only the affected files. Each file is replaced atomically, so
    readers never see duplicate keys and an interrupted job leaves every file at either its old or
    its new version. Concurrent writers are not supported.

    Attributes:
        types: Ordered mapping of column names to SQL types.
        key: Primary key columns. They must not be null.
        folders: Mapping of partition names to the SQL expressions that compute their values.
        file_stem: SQL expression for a row's file name within its partition.
            Together with ``folders``, it should bound the number of rows per file.
    """

    spark: SparkSession
    path: str
    types: Mapping[str, str]
    key: tuple[str, ...]
    folders: Mapping[str, str]
    file_stem: str = "'rows'"

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(to_ddl(self.types))

    def exists(self) -> bool:
        return exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the full table, or return an empty DataFrame if nothing has been written yet."""
        return read_parquet_or_empty(self.spark, self.path, self.types)

    def read_beside(self, rows: DataFrame) -> DataFrame:
        """Read the files that ``rows`` map to. The result must be consumed before those files are overwritten."""
        paths_df = self._layout.files_of(rows).select(
            *aliased_columns(path=self._layout.path)
        )
        paths = existing_paths(paths_df, self.path) if self.exists() else []
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, self.types)
        )

    def replace(
        self,
        rows: DataFrame,
        also_beside: DataFrame | None = None,
        in_runs: bool = False,
    ) -> None:
        """Overwrite the files that ``rows`` or ``also_beside`` map to, so that they contain only ``rows``."""
        extra_file_keys = (
            None if also_beside is None else self._layout.files_of(also_beside)
        )
        rows = self._typed(rows)
        write_named(
            rows,
            self.path,
            self._layout,
            list(self.types),
            self.key,
            emptied=extra_file_keys,
            in_runs=in_runs,
        )

    def upsert(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
        in_runs: bool = False,
    ) -> None:
        """Insert or update ``rows``, which must be unique by key.

        ``merge_fn(existing, new)`` returns the new contents of the affected files. By default, a new row replaces
        the existing row with the same key. Set ``in_runs`` if each file's new rows are mostly contiguous.
        """
        rows = self._typed(rows)
        if not self.exists():
            self.replace(rows, in_runs=in_runs)
            return
        with scratch_scope(self.spark):
            rows = materialize(rows, "new")
            merged = (merge_fn or self._prefer_new)(self.read_beside(rows), rows)
            self.replace(merged, in_runs=in_runs and merge_fn is None)

    def _prefer_new(self, existing: DataFrame, new: DataFrame) -> DataFrame:
        return existing.join(new, list(self.key), "left_anti").unionByName(new)

    def _typed(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in self.types.items()
            )
        )

    @cached_property
    def _layout(self) -> FileLayout:
        segments = [
            partition_folder_expr(name, f"_{name}") for name in self.folders
        ] + ["concat(string(_stem), '.parquet')"]
        return FileLayout(
            key={f"_{name}": expr for name, expr in self.folders.items()}
            | {"_stem": self.file_stem},
            path=f"concat_ws('/', {', '.join(segments)})",
        )


def with_shard(
    rows: DataFrame,
    key: str,
    mapping_path: str,
    keys_per_shard: int = SENSORS_PER_SHARD,
) -> DataFrame:
    """Add a ``shard`` column for a string key, so that the file count scales with key cardinality.

    Each key is assigned a shard when first seen, and the assignment is persisted in the table at ``mapping_path``.
    New keys fill the last shard and overflow into additional shards as needed.
    """
    spark = rows.sparkSession
    types = {key: "string", "shard": "bigint"}
    existing_keys = read_parquet_or_empty(spark, mapping_path, types)
    new_keys = materialize(
        rows.select(key).distinct().join(existing_keys, key, "left_anti"), "new-keys"
    )
    if new_key_count := new_keys.count():
        shard_expr = f"({existing_keys.count()}L + pmod(xxhash64({key}), {new_key_count}L)) div {keys_per_shard}"
        new_keys.select(key, *aliased_columns(shard=shard_expr)).write.mode(
            "append"
        ).parquet(mapping_path)
    return rows.join(read_parquet_or_empty(spark, mapping_path, types), key)
