"""Scan a byte range of an archive for valid records.

When validation fails, the scan resumes at the next gzip member or version line. A range that starts in the middle
of a record resynchronizes the same way, which makes archives splittable.
"""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Generator, Iterator
from contextlib import suppress
from typing import BinaryIO, NamedTuple

from tallyhouse.llm.warc.records import (
    VERSION_LINE,
    CorruptRecordError,
    Record,
    read_record,
)

_GZIP_MAGIC = b"\x1f\x8b\x08"
_RECORD_MARKER = re.compile(re.escape(_GZIP_MAGIC) + b"|" + VERSION_LINE.pattern)
_MAX_MARKER_BYTES = 16
_STEP_BYTES = 1 << 14
# Larger members are decompressed twice, once to validate and once to parse, instead of being buffered in memory.
_MAX_BUFFERED_MEMBER_BYTES = 1 << 20
# The decompressor may consume a few compressed bytes beyond the requested position.
_READ_AHEAD_BYTES = 8


class Extent(NamedTuple):
    """A byte range containing either a valid `record` or corrupt data, with the error code in `damage`."""

    offset: int
    length: int
    record: Record | None = None
    damage: str | None = None


# Yields extents, then returns the offset reached and the error code, if any, that stopped the read.
type _Attempt = Generator[Extent, None, tuple[int, str | None]]


def scan_range(
    file: BinaryIO, file_size: int, start: int, stop: int
) -> Iterator[Extent]:
    """Yield extents for the records that start in [`start`, `stop`) and for the gaps between them.

    A compressed record has the extent of its gzip member, which several records may share. If the member is
    corrupt, the extent ends with the record.
    """
    offset = start
    while offset < stop:
        file.seek(offset)
        is_gzip = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
        offset, error_code = yield from (
            _try_read_member(file, offset)
            if is_gzip
            else _try_read_record(file, offset, file_size)
        )
        if error_code:
            end = max(_find_next_marker(file, offset + 1, stop), offset + 1)
            yield Extent(offset, end - offset, damage=error_code)
            offset = end


def _find_next_marker(file: BinaryIO, start: int, stop: int) -> int:
    for offset in range(start, stop, _STEP_BYTES):
        file.seek(offset)
        if marker := _RECORD_MARKER.search(file.read(_STEP_BYTES + _MAX_MARKER_BYTES)):
            return min(offset + marker.start(), stop)
    return stop


def _try_read_record(file: BinaryIO, start: int, file_size: int) -> _Attempt:
    file.seek(start)
    try:
        record = read_record(file, file_size)
        end = file.tell()
    except CorruptRecordError as error:
        return start, str(error)
    yield Extent(start, end - start, record)
    return end, None


def _try_read_member(file: BinaryIO, start: int) -> _Attempt:
    """Verify a gzip member's checksum, then read its records."""
    member = _GzipMemberReader(file, start)
    chunks, size, error_code = [], 0, None
    try:
        while chunk := member.inflate(_MAX_BUFFERED_MEMBER_BYTES):
            size += len(chunk)
            if size <= _MAX_BUFFERED_MEMBER_BYTES:
                chunks.append(chunk)
    except CorruptRecordError as error:
        error_code = str(error)
    end = member.consumed
    member.seek(0)
    content = (
        io.BytesIO(b"".join(chunks))
        if size <= _MAX_BUFFERED_MEMBER_BYTES
        else io.BufferedReader(member)
    )
    return (
        _recover_records(content, size, file, start, error_code)
        if error_code
        else _read_member_records(content, size, start, end)
    )


def _read_member_records(
    content: BinaryIO, size: int, start: int, end: int
) -> _Attempt:
    """Yield the valid records in an intact gzip member, followed by an extent for the first error, if any."""
    first_error = None
    while (offset := content.tell()) < size:
        try:
            yield Extent(start, end - start, read_record(content, size))
        except CorruptRecordError as error:
            first_error = first_error or str(error)
            content.seek(_find_next_marker(content, offset + 1, size))
    if first_error:
        yield Extent(start, end - start, damage=first_error)
    return end, None


def _recover_records(
    content: BinaryIO, size: int, file: BinaryIO, start: int, error_code: str
) -> _Attempt:
    """Yield the valid records at the start of a corrupt gzip member.

    Unless the member was only truncated, each record must have a block digest to verify it. A record with no data
    after it is discarded, because the corruption may then be in its header, which no digest covers.
    """
    offset_tracker = _GzipMemberReader(file, start)
    end = start
    with suppress(CorruptRecordError):
        while (record := read_record(content, size)) and content.tell() < size:
            if error_code != "truncated" and "warc-block-digest" not in record.headers:
                break
            offset_tracker.seek(content.tell())
            end = offset_tracker.consumed - _READ_AHEAD_BYTES
            yield Extent(start, end - start, record)
    return end, error_code


class _GzipMemberReader(io.RawIOBase):
    """File-like reader that decompresses a gzip member. Backward seeks resume from the nearest earlier checkpoint."""

    _STATE_EVERY = 16 << 20

    def __init__(self, file: BinaryIO, start: int):
        self.file = file
        self.position = 0
        self.consumed = start
        self.inflater = zlib.decompressobj(wbits=31)
        self.states = [(0, self.consumed, None)]

    def inflate(self, max_bytes: int) -> bytes:
        """Return up to `max_bytes` of decompressed data, or empty bytes at the end of the member."""
        if self.position >= self.states[-1][0] + self._STATE_EVERY:
            self.states.append((self.position, self.consumed, self.inflater.copy()))
        chunk = b""
        while not chunk and not self.inflater.eof:
            self.file.seek(self.consumed)
            compressed = self.file.read(_STEP_BYTES)
            if not compressed:
                raise CorruptRecordError("truncated")
            try:
                chunk = self.inflater.decompress(compressed, max_bytes)
            except zlib.error as error:
                raise CorruptRecordError("bad_gzip") from error
            unconsumed = (
                self.inflater.unused_data
                if self.inflater.eof
                else self.inflater.unconsumed_tail
            )
            self.consumed += len(compressed) - len(unconsumed)
        self.position += len(chunk)
        return chunk

    def readinto(self, buffer: memoryview) -> int:
        chunk = self.inflate(len(buffer))
        buffer[: len(chunk)] = chunk
        return len(chunk)

    def seek(self, target: int, whence: int = io.SEEK_SET) -> int:
        target += self.position if whence == io.SEEK_CUR else 0
        if target < self.position:
            self.position, self.consumed, saved = next(
                state for state in reversed(self.states) if state[0] <= target
            )
            self.inflater = saved.copy() if saved else zlib.decompressobj(wbits=31)
        while self.position < target and not self.inflater.eof:
            self.inflate(min(target - self.position, _MAX_BUFFERED_MEMBER_BYTES))
        return self.position

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True
