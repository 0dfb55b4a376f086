"""Streaming jobs over typed invoice headers and lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, year
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.dates import week_start
from tallyhouse.functions.money import TOTAL_TYPE, sum_or_zero
from tallyhouse.marts.dimensions import derive_dimensions
from tallyhouse.marts.fact import HEADER_COLUMNS, LINE_COLUMNS, sales_fact
from tallyhouse.marts.tables import FACT_SALES
from tallyhouse.operators.frames import persisted, union_all
from tallyhouse.operators.joins import filter_by_key_ranges
from tallyhouse.session import run_concurrently
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import INVOICE, INVOICE_DETAIL, Table
from tallyhouse.streaming.sinks import (
    BATCH_ID_COLUMN,
    BatchLog,
    KeyedTable,
    create_batch_sink,
)

STREAMED_FACT = Table(
    "streamed_fact_sales", FACT_SALES.types, partition=BATCH_ID_COLUMN
)
SEEN_HEADERS = Table(
    "seen_headers", INVOICE.types_of(HEADER_COLUMNS), partition=BATCH_ID_COLUMN
)
# Lines that arrived before their header. They are written once and looked up when a header arrives.
PENDING_LINES = Table(
    "waiting_lines", INVOICE_DETAIL.types_of(LINE_COLUMNS), partition=BATCH_ID_COLUMN
)

WEEKLY_SALES = Table(
    "weekly_sales",
    {
        "week_start": "date",
        "branchid": "bigint",
        "currencycode": "string",
        "invoice_count": "bigint",
        "total_amount": TOTAL_TYPE,
        "outstanding": TOTAL_TYPE,
    },
    partition="week_year",
)


def append_facts(
    headers: DataFrame, lines: DataFrame, masters: Dataset, target: Dataset
) -> DataStreamWriter:
    """Append a fact row for each line as soon as both it and its header have arrived, in either order.

    A stream-stream join without a watermark would keep every line in state indefinitely. Here a line is buffered
    only if it arrives before its header. Dimension keys are looked up in `masters` at processing time.
    """
    fact_log = BatchLog(target, STREAMED_FACT)
    header_log = BatchLog(target, SEEN_HEADERS)
    pending_line_log = BatchLog(target, PENDING_LINES)

    def join_and_write(
        new_headers: DataFrame, new_lines: DataFrame, batch_id: int
    ) -> None:
        # Pending lines were already checked against earlier headers, so only new lines need those headers.
        known_headers = new_headers.unionByName(
            filter_by_key_ranges(header_log.before(batch_id), new_lines, "invoiceid")
        )
        pending_lines = filter_by_key_ranges(
            pending_line_log.before(batch_id), new_headers, "invoiceid"
        )
        candidate_lines = new_lines.unionByName(
            pending_lines.join(new_headers, "invoiceid", "left_semi")
        )
        run_concurrently(
            target.spark,
            [
                lambda: fact_log.write(
                    batch_id,
                    sales_fact(
                        known_headers, candidate_lines, derive_dimensions(masters)
                    ),
                ),
                lambda: pending_line_log.write(
                    batch_id, new_lines.join(known_headers, "invoiceid", "left_anti")
                ),
                lambda: header_log.write(batch_id, new_headers),
            ],
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with persisted(batch_df) as cached_df:
            new_headers = cached_df.filter("detailid IS NULL").select(*HEADER_COLUMNS)
            join_and_write(
                new_headers,
                cached_df.filter("detailid IS NOT NULL").select(*LINE_COLUMNS),
                batch_id,
            )

    combined_stream = union_all(
        [headers.select(*HEADER_COLUMNS), lines.select(*LINE_COLUMNS)]
    )
    return create_batch_sink(combined_stream, target, "append_facts", process_batch)


def update_weekly_sales(headers: DataFrame, target: Dataset) -> DataStreamWriter:
    """Maintain billing totals by week (starting Sunday), branch and currency. Late data can update any week.

    The state store holds one row per group, and each micro-batch upserts only the groups it changed.
    """
    totals = (
        headers.filter("transdate IS NOT NULL")
        .groupBy(
            week_start("transdate").alias("week_start"), "branchid", "currencycode"
        )
        .agg(
            count("*").alias("invoice_count"),
            sum_or_zero("totalamount").alias("total_amount"),
            sum_or_zero("outstanding").alias("outstanding"),
        )
    )
    totals_table = KeyedTable(target, WEEKLY_SALES)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = materialize(
            batch_df.withColumn("week_year", year("week_start").cast("bigint"))
        )
        totals_table.replace(
            updates.select("week_start", "branchid", "currencycode"), updates
        )

    return create_batch_sink(
        totals, target, "update_weekly_sales", process_batch
    ).outputMode("update")
