"""Write pages to gzipped WARC files, deduplicating payloads with revisit records."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from itertools import chain
from typing import Any
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, length, lit, struct

from tallyhouse.llm.storage import store
from tallyhouse.llm.warc.locations import arrow_uri
from tallyhouse.llm.warc.records import format_digest, encode_record
from tallyhouse.llm.words import rebatch_by_size
from tallyhouse.sources.files import make_folder, qualify_path
from tallyhouse.sources.scratch import scratch_scope

PAGE_ID_FIELD = "Page-ID"
MIN_REVISIT_BYTES = 1000

# The standard WARC profile for a revisit with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")
_GZIP_LEVEL = 4


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> int:
    """Write one record per (`page_id`, `url`, `html`) row to new files in `output_dir` and return the record count.

    The payload is the UTF-8 encoded HTML, with no size limit, or empty if the HTML is null. Among duplicate
    payloads of at least `min_revisit_bytes`, rows with the largest id become responses and the rest become revisits
    referring to one of them. Null ids sort lowest. The header for a null id or URL is omitted, and spaces and
    control characters in URLs are percent-encoded. Duplicate rows produce identical records. Other columns are
    ignored, and empty input produces no files.

    Each task writes one hidden temporary file, with one gzip member per record, and renames it on completion.
    Task retries therefore never expose partial or duplicate files to readers.
    """
    spark = pages.sparkSession
    make_folder(spark, output_dir)
    output_uri = arrow_uri(quote(qualify_path(spark, output_dir), safe="/:@"))
    job_id = uuid4().hex
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in rebatch_by_size(batches, column="payload")
            for row in batch.to_pylist()
        )
        if (first_row := next(rows, None)) is None:
            return
        task, (file_system, path) = TaskContext.get(), FileSystem.from_uri(output_uri)
        file_name = f"pages-{job_id}-{task.partitionId():05d}.warc.gz"
        temp_path = f"{path}/.{file_name}.{task.taskAttemptId()}"
        record_count = 0
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as file:
            for row in chain([first_row], rows):
                file.write(
                    zlib.compress(_encode_page(row, date), _GZIP_LEVEL, wbits=31)
                )
                record_count += 1
        file_system.move(temp_path, f"{path}/{file_name}")
        yield pa.record_batch({"records": [record_count]})

    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    rows = pages.select(struct("page_id", "url").alias("page"), payload).withColumn(
        "sha1", F.sha1("payload")
    )
    by_digest = rows.filter(length("payload") >= min_revisit_bytes).groupBy("sha1")
    duplicates = by_digest.agg(
        F.max("page").alias("original"), count("*").alias("copies")
    ).filter("copies > 1")
    with scratch_scope(spark):
        with_originals = rows.join(store(duplicates.drop("copies")), "sha1", "left")
        return (
            with_originals.mapInArrow(write_partition, "records bigint")
            .agg(F.sum("records"))
            .first()[0]
            or 0
        )


def _encode_page(row: Mapping[str, Any], date: str) -> bytes:
    page = row["page"]
    original = row["original"]
    payload = row["payload"]
    is_revisit = original is not None and original["page_id"] != page["page_id"]
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page, row["sha1"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_url(page["url"]),
        "WARC-Payload-Digest": format_digest(bytes.fromhex(row["sha1"])),
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_FIELD: page["page_id"],
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(original, row["sha1"], date)
        fields["WARC-Refers-To-Target-URI"] = _escape_url(original["url"])
        fields["WARC-Refers-To-Date"] = date
    return encode_record(
        fields, _HTTP_HEAD % len(payload) + (b"" if is_revisit else payload)
    )


def _record_id(page: Mapping[str, Any], sha1: str, date: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, repr((page['page_id'], page['url'], sha1, date))).urn}>"


def _escape_url(url: str | None) -> str | None:
    return url and _UNSAFE_IN_URL.sub(lambda match: quote(match[0]), url)
