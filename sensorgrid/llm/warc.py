"""Write web pages to ``.warc.gz`` archives and read archives in parallel by byte range."""

from __future__ import annotations

import math
import string
import uuid
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sensorgrid.llm.arrays import slice_by_bytes
from sensorgrid.llm.frames import text_or_empty, stored, with_group_aggregates
from sensorgrid.llm.warc_records import BLANK_LINE, WarcReader, compress_record
from sensorgrid.runtime import exists, qualify_path, store
from sensorgrid.sinks.file_tasks import resolve_filesystem, replacing

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DAMAGED = "damaged"

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "stored_bytes": pa.int64(),
        "record_type": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.string(),
        "payload": pa.binary(),
    }
)

_BATCH_BYTES = 4 << 20


def write_warc(
    pages: DataFrame,
    folder: str,
    revisit_bytes: int = 100,
    date: str = "1970-01-01T00:00:00Z",
    level: int = 3,
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new folder, one file per task.

    The payload is the UTF-8 encoded HTML. Payloads of at least ``revisit_bytes`` are deduplicated: the page with the
    smallest id is a ``response``, and the others are ``revisit`` records that reference it and have no payload.
    ``date`` is the capture time of all records, and ``level`` is the gzip level. Returns a manifest of each ``file``
    and its number of ``records``, which is also saved to ``_files`` and marks the folder as complete.

    Null HTML becomes an empty payload, long HTML is never truncated, and a null URL becomes ``about:blank``. Duplicate
    rows each get a record of the same type. A page with a null id can be a revisit, but never the target of one.
    Empty input produces no archives, and other columns are ignored.
    """
    spark = pages.sparkSession
    if exists(spark, folder):
        raise FileExistsError(folder)
    root = qualify_path(spark, folder)
    pages = pages.select(
        "page_id", "url", text_or_empty(F.col("html")).cast("binary").alias("payload")
    )
    pages = pages.withColumns(
        {"url": F.make_valid_utf8("url"), "digest": F.sha2("payload", 256)}
    )
    pages = pages.withColumn(
        "page_key", F.concat_ws(":", F.col("page_id").cast("string"), "digest", "url")
    )

    # Only metadata is shuffled by digest. Payloads are shuffled once, by page key, so duplicates do not cause skew.
    duplicates = with_group_aggregates(
        stored(
            pages.where(F.length("payload") >= revisit_bytes).drop("payload"), "digests"
        ),
        "digest",
        having=F.col("copies") > 1,
        copies=F.count("*"),
        original=F.min(
            F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url", "page_key"))
        ),
    )
    revisits = duplicates.where(
        F.col("original").isNotNull()
        & ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
    )
    revisits = stored(revisits.select("page_key", "original").distinct(), "revisits")
    records = (
        pages.repartition("page_key")
        .join(revisits, "page_key", "left")
        .sortWithinPartitions("page_key")
    )
    manifest = records.mapInArrow(
        lambda batches: _write_file(batches, root, date, level),
        "file string, records long",
    )
    return store(manifest, f"{folder}/_files")


def _record_id(page_key: str, duplicate_index: int = 0) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{duplicate_index}:{page_key}').urn}>"


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode a URL to prevent header injection through line breaks."""
    return quote(url or "about:blank", safe=string.punctuation)


def _build_page_record(
    page: dict, duplicate_index: int, date: str, level: int
) -> bytes:
    payload = page["payload"]
    original = page["original"]
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_key"], duplicate_index),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["page_key"]),
            "WARC-Refers-To-Target-URI": _escape_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    return compress_record(
        headers, http_head.encode() + (b"" if original else payload), level
    )


def _write_file(
    batches: Iterator[pa.RecordBatch], root: str, date: str, level: int
) -> Iterator[pa.RecordBatch]:
    """Write a partition's pages to one archive and yield its manifest row.

    Retries are idempotent: every attempt writes the same records, and the file gets its final name only once complete.
    """
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["payload"], _BATCH_BYTES)
    )
    pages = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
    first_page = next(pages, None)
    if first_page is None:
        return
    name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
    n_records = 0
    filesystem, base_path = resolve_filesystem(root)
    with replacing(filesystem, f"{base_path}/{name}") as stream:
        for _, duplicates in groupby(
            chain([first_page], pages), itemgetter("page_key")
        ):
            for duplicate_index, page in enumerate(duplicates):
                stream.write(_build_page_record(page, duplicate_index, date, level))
                n_records += 1
    yield pa.record_batch({"file": [name], "records": [n_records]})


def read_warc(spark: SparkSession, path: str, split_bytes: int = 64 << 20) -> DataFrame:
    """Read all records from the ``.warc.gz`` files under ``path`` into a DataFrame with ``RECORD_SCHEMA``.

    Files are divided into splits of ``split_bytes``. Each task finds record boundaries by scanning for gzip members
    and decoding their headers, then reads the records that start in its split, so the result is independent of the
    split size. ``offset`` and ``stored_bytes`` locate the record's gzip member. Header names are lowercased. The block
    of an HTTP record is split into ``http_headers`` and ``payload``; any other block is returned whole as the payload.

    A corrupt byte range produces one row of type ``damaged``, and reading resumes after it. Archives nested in a
    payload are not parsed. A file compressed as a single gzip member is not splittable, so one task must hold it all.
    """
    listing = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
        .load(path)
    )
    files = listing.select("path", "length").where(F.col("length") > 0)
    split_starts = F.sequence(
        F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes).cast("long")
    )
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(total_bytes / max(split_bytes, _BATCH_BYTES)),
    )
    splits = files.select("path", F.explode(split_starts).alias("start")).repartition(
        n_partitions
    )
    return splits.mapInArrow(
        lambda batches: _read_splits(batches, split_bytes),
        from_arrow_schema(RECORD_SCHEMA),
    )


def _read_split_rows(path: str, start: int, end: int) -> Iterator[tuple]:
    filesystem, file_path = resolve_filesystem(path)
    with filesystem.open_input_file(file_path) as file:
        for member in WarcReader(file).members(start, end):
            location = path, member.start, member.end - member.start
            if not member.records:
                yield *location, DAMAGED, {}, None, b""
            for headers, block in member.records:
                http_headers = None
                if headers.get("content-type", "").startswith("application/http"):
                    header_bytes, _, block = block.partition(BLANK_LINE)
                    http_headers = header_bytes.decode("latin-1")
                yield *location, headers["warc-type"], headers, http_headers, block


def _read_splits(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        for row in _read_split_rows(
            split["path"], split["start"], split["start"] + split_bytes
        ):
            rows.append(row)
            buffered_bytes += len(row[-1]) + 1024
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*rows)), schema=RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=RECORD_SCHEMA)


def describe_pages(records: DataFrame) -> DataFrame:
    """Extract pages from records written by :func:`write_warc`, without a shuffle.

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to``, the stored ``payload``, and ``payload_bytes`` and
    ``payload_digest`` of the full payload. The last two are computed for responses and read from headers for revisits.
    """
    headers = F.col("headers")
    is_revisit = F.col("record_type") == "revisit"
    declared_bytes = F.regexp_extract(
        "http_headers", r"(?im)^content-length: *(\d+)", 1
    ).try_cast("long")
    declared_digest = F.substring_index(headers["warc-payload-digest"], ":", -1)
    return records.where(F.col("record_type").isin("response", "revisit")).select(
        headers["page-id"].try_cast("long").alias("page_id"),
        headers["warc-target-uri"].alias("url"),
        "record_type",
        headers["refers-to-page-id"].try_cast("long").alias("refers_to"),
        "payload",
        F.when(is_revisit, declared_bytes)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.when(is_revisit, declared_digest)
        .otherwise(F.sha2("payload", 256))
        .alias("payload_digest"),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return all records, filling each revisit's payload from the record it references, or null if that is missing."""
    headers = F.col("headers")
    is_revisit = F.col("record_type") == "revisit"
    non_revisits = records.where(~is_revisit)
    originals = non_revisits.select(
        headers["warc-record-id"].alias("original"), "payload"
    ).dropDuplicates(["original"])
    revisits = (
        records.where(is_revisit)
        .drop("payload")
        .withColumn("original", headers["warc-refers-to"])
    )
    return non_revisits.unionByName(
        revisits.join(stored(originals, "originals"), "original", "left").drop(
            "original"
        )
    )
