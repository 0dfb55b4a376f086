"""Fault-tolerant WARC reader that returns all valid records and reports unrecoverable byte ranges."""

from __future__ import annotations

import io
from collections.abc import Iterator
from math import ceil
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    sequence,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.storage import store
from tallyhouse.llm.warc.locations import arrow_uri
from tallyhouse.llm.warc.salvage import scan_range
from tallyhouse.operators.joins import join_aggregate

SPLIT_BYTES = 64 << 20

_BUFFER_BYTES = 4 << 20
_EXTENT_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "split": pa.int64(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "damage": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)


class ArchiveReadResult(NamedTuple):
    """Valid records and corrupt byte ranges, both located by `file`, `offset` and `length`.

    `records` adds `record_type`, `record_id`, `url`, `refers_to`, `headers` (keyed by lowercase name), `http_head`
    and `payload`. `gaps` has one row per quarantined byte range, where `damage` is the error found at its start:
    no_record, bad_gzip, bad_header, bad_length, bad_digest or truncated.
    """

    records: DataFrame
    gaps: DataFrame


def read_archives(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> ArchiveReadResult:
    """Read plain or gzipped archives from a directory or glob pattern on any file system PyArrow supports.

    Corruption never fails the job: only the affected records and the rest of their gzip member are skipped. A
    truncated file that was gzipped as a single member still yields the records before the truncation. Files are
    streamed record by record in splits of `split_bytes` and are never modified. An archive nested in a valid
    record is treated as that record's payload. Empty files and directories produce no rows.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    files = files.select(
        col("_metadata.file_path").alias("file"), col("length").alias("size")
    )
    splits = files.withColumn(
        "split", explode(sequence(lit(0), col("size") - 1, lit(split_bytes)))
    )
    splits = splits.withColumn("stop", least(col("split") + split_bytes, "size"))
    total_bytes = files.agg(F.sum("size")).first()[0] or 0
    num_partitions = max(
        ceil(total_bytes / SPLIT_BYTES), 2 * spark.sparkContext.defaultParallelism
    )
    extents = store(
        splits.repartitionByRange(num_partitions, "file", "split").mapInArrow(
            _scan, from_arrow_schema(_EXTENT_SCHEMA)
        )
    )

    # Bytes covered by a record that started in an earlier split must not be reported as another record or a gap.
    extents = extents.withColumn("end", col("offset") + col("length"))
    extents = extents.join(
        store(_find_split_overlaps(extents)), ["file", "split"], "left"
    ).fillna({"taken": 0})
    records = extents.where("damage IS NULL AND offset >= taken").selectExpr(
        "file",
        "offset",
        "length",
        "headers['warc-type'] AS record_type",
        "headers['warc-record-id'] AS record_id",
        "headers['warc-target-uri'] AS url",
        "headers['warc-refers-to'] AS refers_to",
        "headers",
        "http_head",
        "payload",
    )
    corrupt = extents.where(
        "(damage IS NOT NULL OR offset < taken) AND end > taken"
    ).fillna({"damage": "no_record"})
    return ArchiveReadResult(
        records,
        _find_gaps(
            corrupt.withColumn("offset", greatest("offset", "taken")), split_bytes
        ),
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add `original`, a struct of `columns` from the record that holds the payload.

    Non-revisit records resolve to themselves. `original` is null if a revisit's response is missing from `records`.
    """
    is_revisit = col("record_type") == "revisit"
    non_revisits = records.where(~is_revisit).withColumn("original", struct(*columns))
    originals = (
        non_revisits.selectExpr("record_id AS refers_to", "original")
        .dropna()
        .dropDuplicates(["refers_to"])
    )
    return non_revisits.unionByName(
        join_aggregate(records.where(is_revisit), originals, ["refers_to"], "left")
    )


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        file_system, path = FileSystem.from_uri(
            arrow_uri(quote(split["file"], safe="%/:@"))
        )
        with io.BufferedReader(
            file_system.open_input_file(path), _BUFFER_BYTES
        ) as file:
            for offset, length, record, error_code in scan_range(
                file, split["size"], split["split"], split["stop"]
            ):
                record_fields = record._asdict() if record else {}
                rows.append(
                    {
                        **split,
                        **record_fields,
                        "offset": offset,
                        "length": length,
                        "damage": error_code,
                    }
                )
                buffered_bytes += 1024 + len(record_fields.get("payload", b""))
                if buffered_bytes >= _BUFFER_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _EXTENT_SCHEMA)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _EXTENT_SCHEMA)


def _find_split_overlaps(extents: DataFrame) -> DataFrame:
    """Return the splits that start inside a record, with that record's end offset as `taken`."""
    split_ends = extents.groupBy("file", "split").agg(
        F.max(when(isnull("damage"), col("end"))).alias("reach")
    )
    prior_splits = (
        Window.partitionBy("file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return split_ends.select(
        "file", "split", F.max("reach").over(prior_splits).alias("taken")
    ).where("taken > split")


def _find_gaps(corrupt_extents: DataFrame, split_bytes: int) -> DataFrame:
    """Merge each run of consecutive corrupt extents into a single gap.

    Extents are merged within each split first. Only those at a split boundary are then merged across the file, so
    no single task has to process every corrupt extent of a large file.
    """
    at_boundary = expr(
        f"offset <= greatest(split, taken) OR end >= split + {split_bytes}"
    )
    split_gaps = _merge_adjacent_ranges(
        corrupt_extents.withColumn("at_border", at_boundary), col("split")
    )
    file_gaps = _merge_adjacent_ranges(
        split_gaps, when(~col("at_border"), col("offset"))
    )
    return file_gaps.selectExpr("file", "offset", "end - offset AS length", "damage")


def _merge_adjacent_ranges(ranges: DataFrame, partition_key: Column) -> DataFrame:
    """Merge adjacent or overlapping byte ranges that share a file and `partition_key`."""
    window = Window.partitionBy("file", "part").orderBy("offset")
    max_prior_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        ranges.withColumn("part", partition_key)
        .withColumn("opens", col("offset") > max_prior_end)
        .withColumn("gap", count_if("opens").over(window))
        .groupBy("file", "part", "gap")
        .agg(
            F.min("split").alias("split"),
            F.min("offset").alias("offset"),
            F.max("end").alias("end"),
            min_by("damage", struct("offset", "split")).alias("damage"),
            bool_or("at_border").alias("at_border"),
        )
    )
