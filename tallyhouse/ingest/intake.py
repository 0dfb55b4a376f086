"""Ingest the JSON files saved by one extraction into the extract tables.

The extraction folder contains `<entity>/page_<n>.json` for each page of each listing, including the final
empty page, and `invoice_docs/*.jsonl` with one invoice response per line.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    struct,
    zeroifnull,
)

from tallyhouse.ingest.runs import Run, extraction_time
from tallyhouse.operators.frames import create_local_df, union_all
from tallyhouse.operators.ordered import with_row_number
from tallyhouse.periods import Period
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.files import exists
from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.sources.tables import EXTRACT_RUNS, INVOICE_DOCS, LIST_PAGES

_PAGE_FILE_PATTERN = r"/([^/]+)/page_(\d+)\.json$"


def add_run(
    extracts: Dataset, folder: str, kind: str, interval: Period, extracted_at: datetime
) -> Run:
    """Append the folder's unparsed responses as a new run, with ids continuing from the highest stored ids.

    The run record is written last, so an interrupted run is invisible to loads and can safely be retried.
    """
    spark = extracts.spark
    if not exists(spark, folder):
        raise FileNotFoundError(f"no extraction has been saved at {folder}")
    runs, pages, responses = (
        extracts.stored(table).create()
        for table in (EXTRACT_RUNS, LIST_PAGES, INVOICE_DOCS)
    )
    existing_rows = union_all(table.read() for table in (runs, pages, responses))
    max_ids = existing_rows.agg(
        *(
            zeroifnull(F.max(name)).alias(name)
            for name in ("run_id", "page_id", "response_id")
        )
    ).first()
    run = Run(max_ids.run_id + 1, interval, extracted_at)

    def with_ids(df: DataFrame, order_by: list[str], id_column: str) -> DataFrame:
        id_exprs = {
            id_column: col("number") + max_ids[id_column],
            "run_id": lit(run.run_id).cast("bigint"),
        }
        return with_row_number(df, order_by, "number").withColumns(id_exprs)

    with scratch_scope(spark):
        pages.append(
            with_ids(_read_page_files(spark, folder), ["entity", "page_no"], "page_id")
        )
        # An interval without invoices has no response files.
        if exists(spark, f"{folder}/invoice_docs"):
            new_responses = with_ids(
                _read_response_lines(spark, f"{folder}/invoice_docs"),
                ["place"],
                "response_id",
            )
            responses.append(
                new_responses.withColumn("fetched_at", extraction_time([run]))
            )
    run_record = (run.run_id, kind, interval.start, interval.end, extracted_at)
    runs.append(create_local_df(spark, [run_record], EXTRACT_RUNS.schema))
    return run


def _read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    files = spark.read.text(
        folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter="page_*.json"
    )
    return files.select(
        regexp_extract("_metadata.file_path", _PAGE_FILE_PATTERN, 1).alias("entity"),
        lit(1).cast("bigint").alias("listing_id"),
        regexp_extract("_metadata.file_path", _PAGE_FILE_PATTERN, 2)
        .cast("int")
        .alias("page_no"),
        col("value").alias("body"),
    )


def _read_response_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each line as `body`, with a `place` sort key that orders by file name, then position in the file."""
    sort_key = struct(
        "_metadata.file_name",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    return spark.read.text(folder, pathGlobFilter="*.jsonl").select(
        col("value").alias("body"), sort_key.alias("place")
    )
