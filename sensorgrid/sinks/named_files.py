"""Write files with deterministic names derived from their rows.

Spark's built-in writer generates random file names and overwrites a partition by deleting it before
the new files are in place. Batches need stable names, and the archive must not lose data if a job
fails midway. Instead, rows are shuffled and sorted by target file, and each task streams its output
to hidden staging files. These are renamed only after all tasks finish, and only for the attempts
that Spark accepted, so a straggler can never overwrite a newer file with stale data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorgrid.functions.sql import aliased_columns
from sensorgrid.runtime import (
    exists,
    escape_glob,
    materialize,
    qualify_path,
    pickle_by_value,
)
from sensorgrid.sinks import file_tasks

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_MAX_PARTITION_VALUE_LENGTH = 200


def _escape_partition_value(value: str) -> str:
    return f"replace(replace(url_encode(string({value})), '+', '%20'), '*', '%2A')"


def overlong_value_expr(value: str) -> str:
    """Return SQL that yields the value if it is too long for a partition folder name, and null otherwise."""
    return f"IF(length({_escape_partition_value(value)}) > {_MAX_PARTITION_VALUE_LENGTH}, string({value}), NULL)"


def partition_folder_expr(column: str, value: str) -> str:
    """Return SQL for an escaped ``column=value`` path segment. Overlong values are replaced by their hash."""
    return f"concat('{column}=', coalesce(sha2({overlong_value_expr(value)}, 256), {_escape_partition_value(value)}, '{NULL_PARTITION}'))"


@dataclass(frozen=True)
class FileLayout:
    """Mapping from rows to output files.

    Attributes:
        key: Named SQL expressions that identify a row's file. Evaluated per row, so they should be cheap.
        path: SQL expression over the key names for the file's path. Evaluated once per file.
        full_name: Per-file SQL expression for the original partition value when the folder name is hashed;
            see :func:`overlong_value_expr`.
    """

    key: Mapping[str, str]
    path: str
    full_name: str = "NULL"

    def files_of(self, df: DataFrame) -> DataFrame:
        """Return the distinct file keys that the rows of ``df`` map to."""
        return df.select(*aliased_columns(self.key)).distinct()


def partition_and_sort_by_file(
    df: DataFrame,
    layout: FileLayout,
    data_columns: Sequence[str],
    order: Sequence[str],
    emptied: DataFrame | None = None,
) -> DataFrame:
    """Partition rows by file and sort within each file, as ``file_tasks.split_batches_by_file`` expects."""
    keyed = df.select("*", *aliased_columns(layout.key, _is_row="true"))
    if emptied is not None:
        keyed = keyed.unionByName(
            emptied.selectExpr("*", "false AS _is_row"), allowMissingColumns=True
        )
    row_number = F.row_number().over(Window.partitionBy(*layout.key).orderBy(*order))
    sorted_df = keyed.withColumn("_place", row_number).sortWithinPartitions(
        *layout.key, *order
    )
    file_expr = (
        f"named_struct('path', {layout.path}, 'full_name', string({layout.full_name}))"
    )
    return sorted_df.select(
        *aliased_columns(_new_file=f"IF(_place = 1, {file_expr}, NULL)"),
        "_is_row",
        *data_columns,
    )


def _packed(
    df: DataFrame, layout: FileLayout, data_columns: Sequence[str]
) -> tuple[DataFrame, FileLayout, list[str]]:
    """Pack each long run of same-file rows into one row, and return the updated DataFrame, layout and columns."""
    pack = pickle_by_value(file_tasks.pack_runs)
    key_names = list(layout.key)
    keyed = df.select(
        *aliased_columns({f"_run{name}": expr for name, expr in layout.key.items()}),
        *data_columns,
    )
    run_columns = keyed.columns[: len(key_names)]
    schema = keyed.schema.toNullable().add(file_tasks.PACKED_ROWS_COLUMN, "binary")
    packed = keyed.mapInArrow(lambda batches: pack(batches, run_columns), schema)
    return (
        packed,
        replace(layout, key=dict(zip(key_names, run_columns))),
        [*data_columns, file_tasks.PACKED_ROWS_COLUMN],
    )


def write_named(
    df: DataFrame,
    root: str,
    layout: FileLayout,
    data_columns: Sequence[str],
    order: Sequence[str],
    header: str | None = None,
    emptied: DataFrame | None = None,
    in_runs: bool = False,
) -> int:
    """Write each row to its target file under ``root`` and return the number of files written.

    Args:
        data_columns: Columns to write.
        order: Sort order within each file. With ``in_runs``, it may only reference ``data_columns``.
        header: If set, write text files with this header followed by the single data column. Otherwise write Parquet.
        emptied: Keys of additional files to write even if they have no remaining rows.
        in_runs: Hint that each file's rows are mostly contiguous and that one file fits in a task's memory.
            Spark then shuffles and sorts whole runs instead of rows. The output does not depend on input order.
    """
    spark = df.sparkSession
    stage = pickle_by_value(file_tasks.stage_files)
    commit = file_tasks.commit_files
    root_uri = qualify_path(spark, root)
    if in_runs:
        df, layout, data_columns = _packed(df, layout, data_columns)
    partitioned = partition_and_sort_by_file(df, layout, data_columns, order, emptied)
    flattened = partitioned.select(
        *aliased_columns(_path="_new_file.path", _full_name="_new_file.full_name"),
        "_is_row",
        *data_columns,
    )
    restore_file_struct = file_tasks.with_new_file
    unpack_order = order if in_runs else None
    staged = flattened.mapInArrow(
        lambda batches: stage(
            restore_file_struct(batches), root_uri, header, unpack_order
        ),
        "hidden string, path string",
    )
    # The input may be read from the files being overwritten, so executor loss must not trigger recomputation.
    staged = (
        materialize(staged, "staged")
        if exists(spark, root)
        else staged.repartition("path")
    )
    file_counts = staged.mapInArrow(
        lambda batches: commit(batches, root_uri), "files bigint"
    )
    return sum(row.files for row in file_counts.collect())


def existing_paths(names: DataFrame, root: str) -> list[str]:
    """Return the paths of the files in ``names`` that exist under ``root``, glob-escaped for Spark readers.

    ``names`` has one column of relative paths. No directory is listed, so the cost depends only on its row count.
    """
    root_uri = qualify_path(names.sparkSession, root)
    existing_names = file_tasks.filter_existing_files(
        root_uri, names.toArrow().column(0).to_pylist()
    )
    return [escape_glob(f"{root_uri}/{name}") for name in existing_names]
