"""Invoice documents: saved API responses that each contain one invoice and its lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    format_string,
    inline,
    isnotnull,
    lit,
    posexplode,
    struct,
    to_date,
    when,
)

from tallyhouse.functions.values import DAY_FIRST_DATE, ID
from tallyhouse.functions.variants import (
    array_at,
    is_object,
    variant_at,
    non_objects_at,
    text_at,
)
from tallyhouse.ingest.bodies import BODY_PATH, parse_bodies
from tallyhouse.ingest.conform import conform_json
from tallyhouse.ingest.quarantine import to_quarantine_rows
from tallyhouse.operators.frames import (
    with_column_computed_once,
    repartition_small_scan,
    union_all,
)
from tallyhouse.operators.ordered import last_row_per_group
from tallyhouse.sources.tables import INVOICE, INVOICE_DETAIL

# Invoice versions are ordered by these columns, never by arrival time.
VERSION_ORDER = ["run_id", "response_id"]

LINES_KEY = "detailItem"
_LINES_PATH = f"$.{LINES_KEY}"


def parse_responses(responses: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each `body` into `document` and `invoiceid`, retaining invalid bodies in `unreadable`.

    A valid document is a JSON object with an integer ID, either at the top level or wrapped in `d`. The `keep`
    columns are passed through unchanged.
    """
    wrapper_path = f"{BODY_PATH}.d"
    document = when(
        is_object("json", wrapper_path), variant_at("json", wrapper_path)
    ).otherwise(variant_at("json", BODY_PATH))
    unwrapped = with_column_computed_once(
        parse_bodies(repartition_small_scan(responses, "response_id")),
        "document",
        document,
    )
    with_id_text = unwrapped.withColumn("id_text", text_at("document", "$.id"))
    return with_column_computed_once(
        with_id_text, "invoiceid", ID.read("id_text")
    ).selectExpr(
        "response_id",
        "run_id",
        "fetched_at",
        "invoiceid",
        "document",
        "if(invoiceid IS NULL, body, NULL) AS unreadable",
        *keep,
    )


def filter_valid_documents(parsed: DataFrame) -> DataFrame:
    """Return the parsed responses that contain a valid document."""
    return parsed.filter("invoiceid IS NOT NULL").drop("unreadable")


def deduplicate_responses(parsed: DataFrame) -> DataFrame:
    """Deduplicate by `response_id`, keeping the row from the latest run."""
    return last_row_per_group(parsed, ["response_id"], ["run_id"])


def get_latest_documents(parsed: DataFrame) -> DataFrame:
    """Return the latest document for each invoice across all runs."""
    return last_row_per_group(
        filter_valid_documents(parsed), ["invoiceid"], VERSION_ORDER
    )


def lookup_documents(listed_ids: DataFrame, parsed: DataFrame) -> DataFrame:
    """Join each run's listed invoices to their latest document in that run, shuffling the documents only once.

    An invoice listed multiple times yields one row, with the count in `copies`. Unmatched rows are kept for
    `get_lookup_rejects`: IDs without a response, and responses with null `copies`.
    """
    invoice_key = col("invoiceid").cast("string")
    listed_counts = listed_ids.groupBy("run_id", invoice_key.alias("subject")).agg(
        count("*").alias("copies"), F.min("page_id").alias("page_id")
    )
    # Give each unparseable response its own join key so it is not grouped or matched with other rows.
    responses = parsed.withColumn(
        "subject", coalesce(invoice_key, format_string("response %d", "response_id"))
    )
    return last_row_per_group(responses, ["run_id", "subject"], ["response_id"]).join(
        listed_counts, ["run_id", "subject"], "full"
    )


def get_lookup_rejects(lookups: DataFrame) -> DataFrame:
    """Return quarantine rows for malformed content and listed IDs with no document in `lookup_documents` output."""
    missing_documents = to_quarantine_rows(
        lookups.filter("response_id IS NULL"), "no_document", "page_id", "subject"
    )
    return get_document_rejects(lookups.filter("response_id IS NOT NULL")).unionByName(
        missing_documents
    )


def find_lookup_mismatches(listed_ids: DataFrame, parsed: DataFrame) -> DataFrame:
    """Find each run's invoices that were listed but not fetched, fetched but not listed, or listed more than once."""
    fetched = (
        filter_valid_documents(parsed)
        .select("run_id", "invoiceid", "response_id")
        .distinct()
    )
    counts = (
        union_all([listed_ids, fetched])
        .groupBy("run_id", col("invoiceid").alias("invoice_id"))
        .agg(
            count("page_id").alias("times_listed"),
            count("response_id").alias("document_count"),
        )
    )
    mismatch_type = (
        when(col("document_count") == 0, "no_document")
        .when(col("times_listed") == 0, "not_listed")
        .when(col("times_listed") > 1, "listed_again")
    )
    classified = counts.select(
        "run_id",
        "invoice_id",
        mismatch_type.alias("problem"),
        "times_listed",
        "document_count",
    )
    return classified.filter("problem IS NOT NULL")


def flatten_headers(
    documents: DataFrame, keep: Sequence[str], only: Sequence[str] = INVOICE.columns
) -> DataFrame:
    """Return one typed header row per document, with the `keep` columns first. Fields not in `only` are not parsed."""
    return conform_json(documents, INVOICE.fields_among(only), "document", keep)


def with_age_at_extraction(headers: DataFrame) -> DataFrame:
    """Add `invoiceagedays`, which the source omits, as the number of days from `transdate` to `extractedat`."""
    return headers.withColumn(
        "invoiceagedays", datediff(to_date("extractedat"), "transdate")
    )


def with_invoice_date(documents: DataFrame) -> DataFrame:
    """Add each document's `transdate` so it can be propagated to its lines."""
    with_date_text = documents.withColumn(
        "date_text", text_at("document", "$.transDate")
    )
    return with_column_computed_once(
        with_date_text, "transdate", DAY_FIRST_DATE.read("date_text")
    )


def explode_lines(documents: DataFrame) -> DataFrame:
    """Explode `detailItem` into one row per object, adding `line` and its 1-based `position` in the array."""
    exploded = documents.select(
        "*", posexplode(array_at("document", _LINES_PATH)).alias("place", "line")
    )
    return exploded.filter(is_object("line")).withColumn("position", col("place") + 1)


def flatten_lines(
    documents: DataFrame,
    keep: Sequence[str],
    only: Sequence[str] = INVOICE_DETAIL.columns,
) -> DataFrame:
    """Return typed lines from `explode_lines`, with the `keep` columns first. Fields not in `only` are not parsed."""
    lines = explode_lines(
        documents.withColumn("number", variant_at("document", "$.number"))
    )
    fields = INVOICE_DETAIL.fields_among(only)
    return conform_json(
        lines, fields, "line", [*keep, "invoiceid"], {"invoicenumber": "number"}
    )


def get_document_rejects(parsed: DataFrame) -> DataFrame:
    """Return quarantine rows for responses without a valid document and for non-object lines, in a single pass."""
    is_document = isnotnull("invoiceid")
    response_reject = array(
        struct(lit(0).alias("position"), col("unreadable").alias("text"))
    )
    return parsed.select(
        when(is_document, "line").otherwise("invoice").alias("kind"),
        col("response_id").alias("source_id"),
        inline(
            when(is_document, non_objects_at("document", _LINES_PATH)).otherwise(
                response_reject
            )
        ),
        "run_id",
    )
