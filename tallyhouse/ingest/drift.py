"""Schema drift detection: profile the fields and value types in each run's responses, including unmapped fields."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tallyhouse.ingest.documents import (
    LINES_KEY,
    parse_responses,
    deduplicate_responses,
)
from tallyhouse.ingest.json_paths import count_paths
from tallyhouse.ingest.listings import Listings
from tallyhouse.operators.frames import repartition_small_scan
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import INVOICE, INVOICE_DETAIL, MASTER_TABLES, RawTable

_FIELD_KEY_COLUMNS = ["entity", "path", "json_type"]


def profile_fields(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Count the values of all master records and invoice documents per run, entity, `path` and `json_type`.

    Flattening only reads declared paths, so a renamed field silently becomes null and a new field is dropped.
    Both appear here as a path with a later `first_run_id` that is not `mapped` to a column. A type change appears
    as a mapped path with a new type. Listings are included up to their stop page, even if incomplete, as is every
    version of a document. Duplicate responses are counted once.
    """
    bodies = _get_master_bodies(pages).unionByName(_get_document_bodies(responses))
    counts = (
        count_paths(bodies)
        .groupBy("run_id", *_FIELD_KEY_COLUMNS)
        .agg(F.sum("value_count").alias("value_count"))
    )
    first_run_id = F.min("run_id").over(Window.partitionBy(*_FIELD_KEY_COLUMNS))
    return counts.withColumns({"first_run_id": first_run_id, "mapped": _is_mapped()})


def _get_master_bodies(pages: DataFrame) -> DataFrame:
    master_pages = pages.filter(
        col("entity").isin([table.entity for table in MASTER_TABLES])
    )
    valid_pages = repartition_small_scan(master_pages, "page_id").join(
        Listings(master_pages).read_page_ids(), "page_id", "left_semi"
    )
    return valid_pages.select("run_id", "entity", lit(True).alias("is_page"), "body")


def _get_document_bodies(responses: DataFrame) -> DataFrame:
    """Return deduplicated invoice bodies. Duplicates are found by id first, so only their bodies are grouped."""
    duplicate_ids = materialize(
        responses.groupBy("response_id").count().filter("count > 1")
    )
    documents = parse_responses(responses, keep=["body"]).filter(
        "invoiceid IS NOT NULL"
    )
    unique_docs, duplicate_docs = (
        documents.join(duplicate_ids, "response_id", how)
        for how in ("left_anti", "left_semi")
    )
    return unique_docs.unionByName(deduplicate_responses(duplicate_docs)).select(
        "run_id",
        lit(INVOICE.entity).alias("entity"),
        lit(False).alias("is_page"),
        "body",
    )


def _is_mapped() -> Column:
    cases = (
        when(col("entity") == table.entity, col("path").isin(_get_mapped_paths(table)))
        for table in (*MASTER_TABLES, INVOICE)
    )
    return coalesce(*cases)


def _get_mapped_paths(table: RawTable) -> list[str]:
    """Return the JSON paths mapped to the entity's columns, including all ancestor paths."""
    paths = [field.json_path for field in table.fields if field.in_json]
    if table is INVOICE:
        paths += [
            f"{LINES_KEY}[].{field.json_path}"
            for field in INVOICE_DETAIL.fields
            if field.in_json
        ]
    return sorted(
        {
            path[: boundary.start()]
            for path in paths
            for boundary in re.finditer(r"[.\[]|$", path)
        }
    )
