"""Serialize, parse and validate individual WARC records."""

from __future__ import annotations

import hashlib
import re
from base64 import b32encode, b64encode
from collections.abc import Mapping
from typing import BinaryIO, NamedTuple

VERSION_LINE = re.compile(rb"WARC/[01]\.[0-9]{1,2}\r\n")

_BLANK_LINE = b"\r\n\r\n"
_FIELD_NAME = re.compile(rb"[\w!#$%&'*+.^`|~-]+")
_READ_BYTES = 1 << 20


class CorruptRecordError(Exception):
    """Raised when the input is not a valid record. The message identifies the failed check."""


class Record(NamedTuple):
    """A parsed record: headers keyed by lowercase name, and the block split into optional HTTP headers and payload."""

    headers: dict[str, str]
    http_head: bytes | None
    payload: bytes


def format_digest(sha1: bytes) -> str:
    return f"sha1:{b32encode(sha1).decode()}"


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the block digest and content length and omitting fields that are None."""
    fields = {
        **fields,
        "WARC-Block-Digest": format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def read_record(stream: BinaryIO, stream_size: int) -> Record:
    """Read the record at the current stream position, raising `CorruptRecordError` if it is invalid."""
    if not VERSION_LINE.fullmatch(stream.readline(16)):
        raise CorruptRecordError("no_record")
    headers = _read_headers(stream)
    if "warc-type" not in headers or not re.fullmatch(
        "[0-9]{1,18}", headers.get("content-length", "")
    ):
        raise CorruptRecordError("bad_header")
    block = _read_block(stream, int(headers["content-length"]), stream_size)

    http_head, payload = None, block
    if (
        headers.get("content-type", "").startswith("application/http")
        and _BLANK_LINE in block
    ):
        http_head, _, payload = block.partition(_BLANK_LINE)
    if "warc-block-digest" in headers:
        _check_digest(headers["warc-block-digest"], block)
    elif "warc-payload-digest" in headers and _has_plain_payload(headers, http_head):
        _check_digest(headers["warc-payload-digest"], payload)
    return Record(headers, http_head, payload)


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    values_by_name: dict[str, list[bytes]] = {}
    current_values = None
    while (line := _read_line(stream)) != b"\r\n":
        if line[:1] in b" \t" and current_values is not None:
            current_values.append(line.strip())
            continue
        name, colon, value = line.partition(b":")
        if not colon or not _FIELD_NAME.fullmatch(name):
            raise CorruptRecordError("bad_header")
        current_values = values_by_name.setdefault(name.decode().lower(), [])
        # A duplicate WARC-Type indicates a truncated header that runs into the next record's header.
        if current_values and name.lower() == b"warc-type":
            raise CorruptRecordError("bad_header")
        current_values.append(value.strip())
    return {
        name: b" ".join(parts).decode(errors="replace")
        for name, parts in values_by_name.items()
    }


def _read_line(stream: BinaryIO) -> bytes:
    """Read a header line of any length. Fail fast on NUL bytes to avoid loading a zeroed region into memory."""
    parts = [stream.readline(_READ_BYTES)]
    while (
        len(parts[-1]) == _READ_BYTES
        and not parts[-1].endswith(b"\n")
        and b"\0" not in parts[-1]
    ):
        parts.append(stream.readline(_READ_BYTES))
    line = b"".join(parts)
    if not line.endswith(b"\r\n") or b"\0" in line:
        raise CorruptRecordError("bad_header")
    return line


def _read_block(stream: BinaryIO, length: int, stream_size: int) -> bytes:
    start = stream.tell()
    if start + length + len(_BLANK_LINE) > stream_size:
        raise CorruptRecordError("truncated")
    # Check a large block's trailer first, so an invalid length cannot load the rest of the file into memory.
    if length > _READ_BYTES:
        stream.seek(start + length)
        _read_trailer(stream)
        stream.seek(start)
    block = stream.read(length)
    _read_trailer(stream)
    return block


def _read_trailer(stream: BinaryIO) -> None:
    if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise CorruptRecordError("bad_length")


def _has_plain_payload(headers: Mapping[str, str], http_head: bytes | None) -> bool:
    """Return whether the payload digest covers the stored bytes, rather than an earlier, longer or decoded payload."""
    is_partial = (
        headers["warc-type"] == "revisit"
        or "warc-truncated" in headers
        or "warc-segment-number" in headers
    )
    return not is_partial and b"transfer-encoding" not in (http_head or b"").lower()


def _check_digest(digest_header: str, content: bytes) -> None:
    """Verify `content` against a digest header. Unsupported algorithms are accepted without verification."""
    algorithm, _, expected = digest_header.lower().partition(":")
    algorithm = algorithm.replace("-", "")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        actual = hashlib.new(algorithm, content).digest()
        encoded_digests = (
            b32encode(actual).decode(),
            actual.hex(),
            b64encode(actual).decode(),
        )
        if expected.rstrip("=") not in (
            digest.lower().rstrip("=") for digest in encoded_digests
        ):
            raise CorruptRecordError("bad_digest")
