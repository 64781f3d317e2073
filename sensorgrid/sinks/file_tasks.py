"""Task functions for writing named files. This module runs on executors and imports nothing from this package."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}

# Sidecar file that stores the full partition value when it is too long for a folder name.
FULL_NAME_FILE = "folder.name"

# The column in which a run's first row stores the remaining rows, and the minimum run length worth packing.
PACKED_ROWS_COLUMN = "_followers"
_MIN_RUN_LENGTH = 32


def resolve_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    scheme, _, location = root.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEME_ALIASES.get(scheme, scheme)}:{location}"
    )


@contextmanager
def _open_staging_file(
    filesystem: fs.FileSystem, path: str, buffer_size: int = 0
) -> Iterator[tuple[pa.NativeFile, str]]:
    """Open a hidden staging file next to ``path`` and yield its stream and path. Delete the file if writing fails."""
    folder = posixpath.dirname(path)
    staging_path = f"{folder}/.{uuid.uuid4().hex}.tmp"
    filesystem.create_dir(folder)
    stream = filesystem.open_output_stream(staging_path, buffer_size=buffer_size)
    try:
        with stream:
            yield stream, staging_path
    except BaseException:
        filesystem.delete_file(staging_path)
        raise


@contextmanager
def replacing(filesystem: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a staging file that atomically replaces ``path`` once the write succeeds."""
    with _open_staging_file(filesystem, path) as (stream, staging_path):
        yield stream
    filesystem.move(staging_path, path)


def pack_runs(
    batches: Iterable[pa.RecordBatch], key: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Keep the first row of each long run of equal keys and compress the rest into its ``PACKED_ROWS_COLUMN``."""
    for batch in batches:
        is_run_start = np.arange(batch.num_rows) == 0
        for column in batch.select(key).columns:
            is_run_start[1:] |= (
                pc.not_equal(column[1:], column[:-1])
                .fill_null(True)
                .to_numpy(zero_copy_only=False)
            )
        starts = np.flatnonzero(is_run_start)
        lengths = np.diff(starts, append=batch.num_rows)
        is_long = lengths >= _MIN_RUN_LENGTH
        short_run_rows = batch.filter(np.repeat(~is_long, lengths))
        yield short_run_rows.append_column(
            PACKED_ROWS_COLUMN, pa.nulls(short_run_rows.num_rows, pa.binary())
        )
        values, payloads = batch.drop_columns(key), []
        for start, length in zip(starts[is_long], lengths[is_long]):
            serialized = values.slice(start + 1, length - 1).serialize()
            payloads.append(
                serialized.size.to_bytes(8)
                + pa.compress(serialized, "lz4", asbytes=True)
            )
        yield batch.take(starts[is_long]).append_column(
            PACKED_ROWS_COLUMN, pa.array(payloads, pa.binary())
        )


def _unpack_runs(
    parts: Iterable[pa.RecordBatch], order: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Unpack the output of :func:`pack_runs` for one file, loading all its rows into memory to sort them."""
    batches = []
    for part in parts:
        batches.append(part.drop_columns([PACKED_ROWS_COLUMN]))
        for payload in part[PACKED_ROWS_COLUMN].drop_null().to_pylist():
            serialized = pa.decompress(payload[8:], int.from_bytes(payload[:8]), "lz4")
            batches.append(pa.ipc.read_record_batch(serialized, batches[0].schema))
    table = pa.Table.from_batches(batches).combine_chunks()
    return iter(
        table.sort_by([(name, "ascending") for name in order]).to_batches() or batches
    )


def with_new_file(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine ``_path`` and ``_full_name`` into a ``_new_file`` struct. Spark is much slower to send nested columns."""
    for batch in batches:
        path = batch["_path"]
        full_name = batch["_full_name"]
        file_info = pa.StructArray.from_arrays(
            [path, full_name], ["path", "full_name"], mask=path.is_null()
        )
        yield batch.drop_columns(["_path", "_full_name"]).append_column(
            "_new_file", file_info
        )


def split_batches_by_file(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, Iterator[pa.RecordBatch]]]:
    """Split batches into one iterator per output file, without buffering a whole file.

    At the start of each file, ``_new_file`` holds its ``path`` and, if a sidecar is needed, its folder's ``full_name``.
    """

    def iter_file_slices() -> Iterator[tuple[dict, pa.RecordBatch]]:
        file_info = None
        for batch in batches:
            starts = pc.indices_nonzero(batch["_new_file"].is_valid()).to_pylist()
            for start, end in pairwise(sorted({0, *starts, batch.num_rows})):
                file_slice = batch.slice(start, end - start)
                file_info = file_slice["_new_file"][0].as_py() or file_info
                yield file_info, file_slice.drop_columns(
                    ["_new_file", "_is_row"]
                ).filter(file_slice["_is_row"])

    for file_info, group in groupby(iter_file_slices(), key=itemgetter(0)):
        yield file_info, map(itemgetter(1), group)


def stage_files(
    batches: Iterable[pa.RecordBatch],
    root: str,
    header: str | None,
    unpack_by: Sequence[str] | None = None,
) -> Iterator[pa.RecordBatch]:
    """Stage each file as Parquet, or as text if given a header. Yield its staging path (``hidden``) and final ``path``.

    Input from :func:`pack_runs` requires ``unpack_by``, the columns to sort each file by.
    """
    filesystem, base_path = resolve_filesystem(root)
    staged = []
    for file_info, parts in split_batches_by_file(batches):
        path = f"{base_path}/{file_info['path']}"
        if file_info["full_name"] is not None:
            write_text(
                root,
                f"{posixpath.dirname(file_info['path'])}/{FULL_NAME_FILE}",
                file_info["full_name"],
            )
        if unpack_by is not None:
            parts = _unpack_runs(parts, unpack_by)
        with _open_staging_file(filesystem, path, buffer_size=1 << 18) as (
            stream,
            staging_path,
        ):
            if header is None:
                _write_parquet(stream, parts)
            else:
                _write_text(stream, header, parts)
        staged.append({"hidden": staging_path, "path": path})
    if staged:
        yield pa.RecordBatch.from_pylist(staged)


def commit_files(
    batches: Iterable[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    """Move staged files to their final paths and yield the count. Idempotent: a retry skips files already moved."""
    filesystem, _ = resolve_filesystem(root)
    for batch in batches:
        for staged_file in batch.to_pylist():
            with suppress(FileNotFoundError):
                filesystem.move(staged_file["hidden"], staged_file["path"])
        yield pa.record_batch({"files": pa.array([batch.num_rows], pa.int64())})


def _write_parquet(stream: pa.NativeFile, parts: Iterator[pa.RecordBatch]) -> None:
    first_part = next(parts)
    with pq.ParquetWriter(stream, first_part.schema) as writer:
        writer.write_batch(first_part)
        for part in parts:
            writer.write_batch(part)


def _write_text(
    stream: pa.NativeFile, header: str, parts: Iterator[pa.RecordBatch]
) -> None:
    stream.write(header.encode())
    for part in parts:
        stream.write("".join(part.column(0).to_numpy(zero_copy_only=False)).encode())


def filter_existing_files(root: str, names: list[str]) -> list[str]:
    """Return the names that exist as files under ``root``."""
    filesystem, base_path = resolve_filesystem(root)
    file_infos = filesystem.get_file_info([f"{base_path}/{name}" for name in names])
    return [name for name, file_info in zip(names, file_infos) if file_info.is_file]


def read_text(root: str, name: str) -> str:
    filesystem, base_path = resolve_filesystem(root)
    with filesystem.open_input_stream(f"{base_path}/{name}") as stream:
        return stream.read().decode()


def write_text(root: str, name: str, text: str) -> None:
    filesystem, base_path = resolve_filesystem(root)
    with replacing(filesystem, f"{base_path}/{name}") as stream:
        stream.write(text.encode())
