"""Reload planning: map invoices to load intervals and preview the changes a batch would make."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    date_add,
    date_sub,
    equal_null,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from tallyhouse.functions.dates import format_yyyymmdd, week_start
from tallyhouse.ingest.batches import Batches
from tallyhouse.operators.frames import create_local_df
from tallyhouse.sources.tables import INVOICE, INVOICE_TABLES, RawTable

# An invoice is classified as edited if any of these columns differs.
_COMPARED_COLUMNS = ("customerid", "status", "totalamount", "outstanding")


def weekly_intervals(headers: DataFrame) -> DataFrame:
    """Return one row per dated invoice and weekly interval containing it, with the interval's batch name.

    Intervals run from Sunday to Sunday inclusive, so an invoice dated on a Sunday falls in two intervals.
    """
    interval_starts = array_distinct(
        array(week_start("transdate"), week_start(date_sub("transdate", 1)))
    )
    batch_name = concat_ws(
        "_",
        lit(INVOICE.entity),
        format_yyyymmdd("interval_start"),
        format_yyyymmdd("interval_end"),
    )
    return (
        headers.filter("transdate IS NOT NULL")
        .withColumn("interval_start", explode(interval_starts))
        .withColumn("interval_end", date_add("interval_start", 7))
        .select(
            "invoiceid",
            "interval_start",
            "interval_end",
            "transdate",
            batch_name.alias("batch_name"),
        )
    )


def header_changes(stored: DataFrame, batches: Batches) -> DataFrame:
    """Compare each valid invoice batch with the stored headers, without loading it.

    An invoice is `late` if it exists only in the batch, `deleted` if it exists only in the stored window, `redated`
    if its date changed, and `edited` if its customer, status, total or outstanding amount changed.
    """
    runs = batches.valid_runs(*INVOICE_TABLES)
    compared_columns = [
        "invoiceid",
        "transdate",
        "totalamount",
        struct(*_COMPARED_COLUMNS),
    ]
    old = stored.select(*compared_columns).toDF(
        "invoiceid", "old_date", "old_total", "old"
    )
    new = batches.as_given(runs, INVOICE).select("run_id", *compared_columns)
    new = new.toDF("run_id", "invoiceid", "new_date", "new_total", "new")

    change_type = (
        when(isnull("old"), "late")
        .when(~equal_null("old_date", "new_date"), "redated")
        .when(~equal_null("old", "new"), "edited")
    )
    changed = (
        new.join(old, "invoiceid", "left")
        .withColumn("change", change_type)
        .filter("change IS NOT NULL")
    )

    run_intervals = [(run.run_id, run.interval.start, run.interval.end) for run in runs]
    run_dates = create_local_df(
        stored.sparkSession, run_intervals, "run_id bigint, first date, last date"
    )
    run_dates = run_dates.selectExpr(
        "run_id", "explode(sequence(first, last)) AS old_date"
    )
    boundary_dates = [day for _, *bounds in run_intervals for day in bounds]
    deleted = (
        old.filter(
            col("old_date").between(
                min(boundary_dates, default=None), max(boundary_dates, default=None)
            )
        )
        .join(run_dates, "old_date")
        .join(new, ["run_id", "invoiceid"], "left_anti")
        .withColumn("change", lit("deleted"))
    )
    return changed.unionByName(deleted, allowMissingColumns=True).select(
        "run_id",
        "invoiceid",
        "change",
        "old_date",
        "new_date",
        "old_total",
        "new_total",
    )


def snapshot_changes(
    stored: DataFrame, snapshot: DataFrame, table: RawTable
) -> DataFrame:
    """Return the master rows that would be `added`, `removed` or `edited` by a full refresh from `snapshot`.

    Edited rows list their `changed_columns`. The extraction timestamp is excluded from the comparison.
    """
    compared_columns = [
        column for column in table.columns if column not in (table.key, "extractedat")
    ]
    old = stored.select(table.key, struct(*compared_columns).alias("old"))
    new = snapshot.select(table.key, struct(*compared_columns).alias("new"))
    changed_columns = concat_ws(
        ",",
        *(
            when(~equal_null(f"old.{name}", f"new.{name}"), name)
            for name in compared_columns
        ),
    )
    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("edited")
    )
    return (
        old.join(new, table.key, "full")
        .filter(~equal_null("old", "new"))
        .select(
            lit(table.entity).alias("entity"),
            table.key,
            coalesce("new.name", "old.name").alias("name"),
            change_type.alias("change"),
            when(change_type == "edited", changed_columns).alias("changed_columns"),
        )
    )
