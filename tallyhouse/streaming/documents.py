"""Streaming jobs over invoice responses, which may be duplicated, out of order or malformed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, isnotnull, lit, when
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.money import TOTAL_TYPE, as_total, sum_columns, sum_or_zero
from tallyhouse.ingest import documents
from tallyhouse.ingest.documents import VERSION_ORDER
from tallyhouse.ingest.quarantine import QUARANTINE
from tallyhouse.operators.frames import persisted, union_all
from tallyhouse.operators.joins import (
    semi_join_on_key,
    join_aggregate,
    filter_by_key_ranges,
)
from tallyhouse.operators.ordered import last_row_per_group, with_previous_row
from tallyhouse.session import run_concurrently
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.tables import INVOICE, INVOICE_DETAIL, Table
from tallyhouse.streaming.sinks import BATCH_ID_COLUMN, BatchLog, create_batch_sink

_VERSION_COLUMN_TYPES = {
    "invoiceid": "bigint",
    "run_id": "bigint",
    "response_id": "bigint",
}

SEEN_RESPONSES = Table(
    "seen_responses", {"response_id": "bigint"}, partition=BATCH_ID_COLUMN
)
LINE_LOG = Table(
    "invoice_line_log",
    {
        "response_id": "bigint",
        "position": "int",
        "run_id": "bigint",
        **INVOICE.types_of(["invoiceid", "transdate"]),
        **INVOICE_DETAIL.types_of(["detailid", "itemid", "quantity", "salesamount"]),
    },
    partition=BATCH_ID_COLUMN,
)
LINE_LOG_QUARANTINE = Table(
    "invoice_line_log_quarantine",
    {**QUARANTINE.types, "run_id": "bigint"},
    partition=BATCH_ID_COLUMN,
)

_ACCOUNT_KEY_TYPES = INVOICE.types_of(["customerid", "currencycode"])
_BALANCE_METRIC_TYPES = {
    "invoice_count": "bigint",
    "open_invoices": "bigint",
    "total_amount": TOTAL_TYPE,
    "outstanding": TOTAL_TYPE,
}

COUNTED_VERSIONS = Table(
    "counted_invoice_versions",
    {
        **_VERSION_COLUMN_TYPES,
        **_ACCOUNT_KEY_TYPES,
        **INVOICE.types_of(["totalamount", "outstanding"]),
    },
    partition=BATCH_ID_COLUMN,
)
# Balance deltas for the accounts affected by each micro-batch.
CUSTOMER_BALANCES = Table(
    "customer_balances",
    {**_ACCOUNT_KEY_TYPES, **_BALANCE_METRIC_TYPES},
    partition=BATCH_ID_COLUMN,
)

STATUS_VERSIONS = Table(
    "invoice_status_versions",
    {
        **_VERSION_COLUMN_TYPES,
        "fetched_at": "timestamp_ntz",
        **INVOICE.types_of(["status", "outstanding"]),
    },
    partition=BATCH_ID_COLUMN,
)
# An invoice's latest batch holds its full change history, plus a marker row with a null response_id.
STATUS_CHANGES = Table(
    "invoice_status_changes",
    {
        "invoiceid": "bigint",
        "response_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "old_status": "string",
        "new_status": "string",
        "outstanding_change": TOTAL_TYPE,
    },
    partition=BATCH_ID_COLUMN,
)


def log_lines(responses: DataFrame, target: Dataset) -> DataStreamWriter:
    """Deduplicate responses across micro-batches, append their invoice lines to a log, and quarantine rejects."""
    response_log = BatchLog(target, SEEN_RESPONSES)
    line_log = BatchLog(target, LINE_LOG)
    quarantine_log = BatchLog(target, LINE_LOG_QUARANTINE)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_ids = response_log.write(
            batch_id, batch_df.select("response_id").distinct()
        )
        seen_ids = filter_by_key_ranges(
            response_log.before(batch_id), incoming_ids, "response_id"
        ).withColumn("seen", lit(True))
        # Avoid an anti join, which Spark would push down below the deduplication.
        flagged_df = documents.deduplicate_responses(
            documents.parse_responses(batch_df)
        ).join(seen_ids, "response_id", "left")
        with persisted(flagged_df.filter("seen IS NULL")) as new_responses:
            valid_df = documents.with_invoice_date(
                documents.filter_valid_documents(new_responses)
            )
            lines = documents.flatten_lines(
                valid_df,
                ["response_id", "position", "run_id", "transdate"],
                LINE_LOG.columns,
            )
            rejects = documents.get_document_rejects(new_responses)
            run_concurrently(
                target.spark,
                [
                    lambda: line_log.write(batch_id, lines),
                    lambda: quarantine_log.write(batch_id, rejects),
                ],
            )

    return create_batch_sink(responses, target, "log_lines", process_batch)


def update_balances(responses: DataFrame, target: Dataset) -> DataStreamWriter:
    """Maintain billed and outstanding amounts per customer and currency from the latest invoice versions.

    A newer version produces a delta that retracts the previously counted version and adds its own amounts.
    Each batch only appends deltas, so its cost is independent of the number of stored balances, and a large
    customer's other invoices are never reread. `current_balances` sums the deltas.
    """
    version_log = BatchLog(target, COUNTED_VERSIONS)
    delta_log = BatchLog(target, CUSTOMER_BALANCES)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = version_log.write(
            batch_id, _get_latest_versions(_headers(batch_df, COUNTED_VERSIONS))
        )
        delta_log.write(
            batch_id,
            _compute_balance_deltas(
                semi_join_on_key(
                    version_log.before(batch_id), incoming_df, "invoiceid"
                ),
                incoming_df,
            ),
        )

    return create_batch_sink(responses, target, "update_balances", process_batch)


def current_balances(target: Dataset) -> DataFrame:
    """Sum the deltas written by `update_balances` for each customer and currency with at least one invoice."""
    return (
        target.read(CUSTOMER_BALANCES)
        .groupBy(*_ACCOUNT_KEY_TYPES)
        .agg(*sum_columns(*_BALANCE_METRIC_TYPES))
        .filter("invoice_count > 0")
    )


def track_status_changes(responses: DataFrame, target: Dataset) -> DataStreamWriter:
    """Maintain a log of status changes between consecutive versions of each invoice.

    A late-arriving version can fall between two existing ones, so changes are recomputed from the full history
    of each invoice in a micro-batch. The results are appended, and `current_status_changes` reads the latest set.
    """
    version_log = BatchLog(target, STATUS_VERSIONS)
    change_log = BatchLog(target, STATUS_CHANGES)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = version_log.write(
            batch_id, _headers(batch_df, STATUS_VERSIONS).distinct()
        )
        history = semi_join_on_key(
            version_log.through(batch_id), incoming_df, "invoiceid", repeat=True
        ).distinct()
        change_log.write(
            batch_id,
            union_all(
                [
                    _detect_status_changes(history),
                    incoming_df.select("invoiceid").distinct(),
                ]
            ),
        )

    return create_batch_sink(responses, target, "track_status_changes", process_batch)


def current_status_changes(target: Dataset) -> DataFrame:
    """Return the latest set of changes written by `track_status_changes` for each invoice."""
    changes = target.stored(STATUS_CHANGES).read()
    latest_batches = changes.groupBy("invoiceid").agg(
        F.max(BATCH_ID_COLUMN).alias(BATCH_ID_COLUMN)
    )
    return join_aggregate(
        changes.filter("response_id IS NOT NULL"),
        latest_batches,
        ["invoiceid", BATCH_ID_COLUMN],
    ).drop(BATCH_ID_COLUMN)


def _headers(responses: DataFrame, table: Table) -> DataFrame:
    """Parse the responses and select the columns of `table` from each valid document's header."""
    valid_df = documents.filter_valid_documents(documents.parse_responses(responses))
    return documents.flatten_headers(
        valid_df, [*VERSION_ORDER, "fetched_at"], table.columns
    ).select(*table.columns)


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return last_row_per_group(versions, ["invoiceid"], VERSION_ORDER)


def _compute_balance_deltas(
    existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Return per-account deltas: totals of the latest invoice versions minus those of the previously counted ones."""
    additions = _get_latest_versions(existing_df.unionByName(incoming_df)).withColumn(
        "sign", lit(1)
    )
    retractions = _get_latest_versions(existing_df).withColumn("sign", lit(-1))
    sign = col("sign")
    return (
        additions.unionByName(retractions)
        .groupBy(*_ACCOUNT_KEY_TYPES)
        .agg(
            F.sum(sign).alias("invoice_count"),
            F.sum(when(col("outstanding") > 0, sign).otherwise(0)).alias(
                "open_invoices"
            ),
            sum_or_zero(sign * col("totalamount")).alias("total_amount"),
            sum_or_zero(sign * col("outstanding")).alias("outstanding"),
        )
    )


def _detect_status_changes(versions: DataFrame) -> DataFrame:
    return (
        with_previous_row(
            versions, ["invoiceid"], VERSION_ORDER, ["status", "outstanding"]
        )
        .filter(isnotnull("previous") & ~equal_null("previous.status", "status"))
        .select(
            "invoiceid",
            "response_id",
            "fetched_at",
            col("previous.status").alias("old_status"),
            col("status").alias("new_status"),
            as_total(col("outstanding") - col("previous.outstanding")).alias(
                "outstanding_change"
            ),
        )
    )
