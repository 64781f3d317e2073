"""Write WARC records (ISO 28500) as gzip members and read them from any file offset."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"

_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_VERSION_PREFIX = b"WARC/"
# Deflate stores incompressible data verbatim, but in blocks shorter than this, each with its own header.
_VERBATIM_BYTES = 1 << 16
_FETCH_BYTES, _INFLATE_BYTES = 1 << 20, 1 << 13


class WarcRecord(NamedTuple):
    """A parsed WARC record with lowercase header names."""

    headers: dict[str, str]
    block: bytes


class GzipMember(NamedTuple):
    """The byte range ``[start, end)`` of a file and its records. A corrupt range has no records."""

    start: int
    end: int
    records: list[WarcRecord]


def compress_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as a single gzip member, omitting headers whose value is ``None``."""
    fields = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    header = f"WARC/1.1\r\n{fields}Content-Length: {len(block)}".encode()
    return zlib.compress(
        b"".join((header, BLANK_LINE, block, BLANK_LINE)), level, _GZIP_FORMAT
    )


def _parse_records(data: bytes) -> list[WarcRecord]:
    """Parse ``data`` into records. Return an empty list if any part is malformed."""
    records, pos = [], 0
    while pos < len(data):
        header_end = data.find(BLANK_LINE, pos)
        if header_end < 0 or not data.startswith(_VERSION_PREFIX, pos):
            return []
        unfolded = (
            data[pos:header_end]
            .decode(errors="replace")
            .replace("\r\n ", " ")
            .replace("\r\n\t", " ")
        )
        fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
        headers = {name.lower(): value.strip() for name, _, value in fields}
        length = headers.get("content-length", "")
        if not (length.isdecimal() and len(length) < 20 and "warc-type" in headers):
            return []
        block_start = header_end + len(BLANK_LINE)
        block_end = block_start + int(length)
        if not data.startswith(BLANK_LINE, block_end):
            return []
        records.append(WarcRecord(headers, data[block_start:block_end]))
        pos = block_end + len(BLANK_LINE)
    return records


class WarcReader:
    """Buffered random-access reader for an open ``.warc.gz`` file."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._held, self._held_from = b"", 0

    def _read(self, start: int, num_bytes: int) -> bytes:
        end = min(start + num_bytes, self._size)
        if start < end and not (
            self._held_from <= start and end <= self._held_from + len(self._held)
        ):
            self._held, self._held_from = (
                self._file.read_at(min(_FETCH_BYTES, self._size - start), start),
                start,
            )
        return self._held[start - self._held_from : end - self._held_from]

    def _member_at(self, start: int) -> GzipMember | None:
        """Return the member at ``start`` if it decompresses, passes its checksum and has well-formed records."""
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        parts = []
        pos = start
        prefix = b""
        while not decompressor.eof:
            chunk = self._read(pos, _INFLATE_BYTES)
            try:
                parts.append(decompressor.decompress(chunk))
            except zlib.error:
                return None
            prefix += parts[-1][: len(_VERSION_PREFIX) - len(prefix)]
            if not chunk or not _VERSION_PREFIX.startswith(prefix):
                return None
            pos += len(chunk)
        records = _parse_records(b"".join(parts))
        return (
            GzipMember(start, pos - len(decompressor.unused_data), records)
            if records
            else None
        )

    def _first_member(self, start: int, end: int) -> GzipMember | None:
        """Scan a byte range for the gzip magic number and return the first valid member."""
        for pos in range(start, end, _VERBATIM_BYTES):
            chunk = self._read(
                pos, min(_VERBATIM_BYTES, end - pos) + len(GZIP_MAGIC) - 1
            )
            magic_index = -1
            while (magic_index := chunk.find(GZIP_MAGIC, magic_index + 1)) >= 0:
                if member := self._member_at(pos + magic_index):
                    return member
        return None

    def _is_outermost(self, candidate: GzipMember) -> bool:
        """Check that contiguous members reach EOF or span more bytes than an archive nested in a payload could."""
        member = candidate
        while member and member.end < min(
            self._size, candidate.start + _VERBATIM_BYTES
        ):
            member = self._member_at(member.end)
        return member is not None

    def _foothold(self, offset: int) -> int:
        """Find a sync point: the start of a top-level member at or shortly before ``offset``."""
        lookback = _VERBATIM_BYTES
        while lookback < offset:
            member = self._first_member(offset - lookback, offset + 1)
            if member and self._is_outermost(member):
                return member.start
            lookback *= 4
        return 0

    def members(self, start: int, end: int) -> Iterator[GzipMember]:
        """Yield the members and corrupt ranges that start in ``[start, end)``, even if they extend past it."""
        pos = self._foothold(start)
        while pos < min(end, self._size):
            member = self._member_at(pos)
            if not member:
                next_member = self._first_member(pos + 1, self._size)
                member = GzipMember(
                    pos, next_member.start if next_member else self._size, []
                )
            if pos >= start:
                yield member
            pos = member.end
