"""Split saved responses into parseable records and rejects, without loading them into the raw tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql.functions import col

from tallyhouse.ingest import documents
from tallyhouse.ingest.listings import Listings
from tallyhouse.ingest.quarantine import QUARANTINE
from tallyhouse.operators.frames import persisted
from tallyhouse.session import run_concurrently
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.sources.tables import INVOICE_DOCS, LIST_PAGES, Table

# Objects are stored as JSON strings, preserving all source keys.
READABLE_RECORDS = Table(
    "readable_records",
    {"run_id": "bigint", "entity": "string", "page_id": "bigint", "record": "string"},
)
READABLE_LINES = Table(
    "readable_lines",
    {
        "run_id": "bigint",
        "response_id": "bigint",
        "invoiceid": "bigint",
        "position": "int",
        "line": "string",
    },
)


def split_responses(extracts: Dataset, target: Dataset) -> None:
    """Write the list records and invoice lines that are JSON objects to their tables, and quarantine the rest."""
    responses = documents.deduplicate_responses(
        documents.parse_responses(extracts.read(INVOICE_DOCS))
    )
    with scratch_scope(extracts.spark), persisted(responses) as parsed:
        listings = Listings(extracts.read(LIST_PAGES))
        lines = documents.explode_lines(documents.filter_valid_documents(parsed))
        dfs_by_table = {
            READABLE_RECORDS: listings.records().withColumn(
                "record", col("record").cast("string")
            ),
            READABLE_LINES: lines.withColumn("line", col("line").cast("string")),
            QUARANTINE: listings.rejects().unionByName(
                documents.get_document_rejects(parsed)
            ),
        }
        write_tasks = [
            partial(target.stored(table).overwrite, df)
            for table, df in dfs_by_table.items()
        ]
        run_concurrently(extracts.spark, write_tasks)
