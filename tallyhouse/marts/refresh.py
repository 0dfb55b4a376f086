"""Incremental refresh: merge changed invoice lines into the stored fact table instead of rebuilding it."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from tallyhouse.functions.columns import all_equal
from tallyhouse.loading.invoices import InvoiceStore
from tallyhouse.marts.fact import sales_fact
from tallyhouse.marts.star import recover_star
from tallyhouse.marts.tables import DIMENSIONS, FACT_KEYS, FACT_MEASURES, FACT_SALES
from tallyhouse.operators.edits import PartitionUpdate
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.rewrite import AtomicPartitionRewrite
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import MONTH_COLUMN


def refresh_fact(
    warehouse: Dataset,
    months: Collection[int] | None = None,
    loaded_lines: DataFrame | None = None,
    built_at: datetime | None = None,
) -> DataFrame:
    """Sync the fact table with the stored invoices and return the `inserted`, `updated` and `deleted` rows.

    After a window load, pass the rewritten `months` and the `loaded_lines` to compare only loaded and deleted
    lines. Otherwise the whole fact is compared. Unchanged rows keep both audit timestamps, updated rows keep
    `created_at`, and month partitions without changes are not rewritten.
    """
    recover_star(warehouse)
    invoices = InvoiceStore(warehouse).read()
    headers, lines = invoices if months is None else invoices.in_months(months)
    old_fact = stored_fact = warehouse.stored(FACT_SALES).read(months)
    if loaded_lines is not None:
        old_fact = _exclude_lines(
            stored_fact, lines.join(loaded_lines, "detailid", "left_anti")
        )
        lines = loaded_lines
    dimensions = {dimension: warehouse.read(dimension) for dimension in DIMENSIONS}
    changes = materialize(
        _diff_facts(old_fact, sales_fact(headers, lines, dimensions, built_at))
    )

    update = PartitionUpdate(changes, FACT_SALES.key, MONTH_COLUMN)
    upserts = changes.filter("entering IS NOT NULL").withColumnRenamed(
        "entering", MONTH_COLUMN
    )
    AtomicPartitionRewrite(warehouse, FACT_SALES).apply(
        update.content(stored_fact, upserts),
        partitions=update.partitions,
        gathered=True,
    )
    return changes.filter("change IS NOT NULL").select(
        "detail_nk",
        "change",
        "old_sales_amount",
        col("sales_amount").alias("new_sales_amount"),
    )


def _exclude_lines(fact: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the fact rows with no match in `lines`. The anti join uses only keys to avoid shuffling wide rows."""
    fact_keys = fact.select(
        "detail_nk",
        col(MONTH_COLUMN).alias("leaving"),
        lit(None).cast("bigint").alias("entering"),
    )
    unmatched_keys = materialize(
        fact_keys.join(
            lines.selectExpr("detailid AS detail_nk"), "detail_nk", "left_anti"
        )
    )
    return PartitionUpdate(unmatched_keys, FACT_SALES.key, MONTH_COLUMN).removed(fact)


def _diff_facts(old_fact: DataFrame, new_fact: DataFrame) -> DataFrame:
    """Return the rows that differ between two facts, with the `change` type, new values, and old and new month."""
    compared_columns = (*FACT_KEYS, *FACT_MEASURES)
    change_type = (
        when(isnull("old.id"), "inserted")
        .when(isnull("new.id"), "deleted")
        .when(
            ~all_equal(
                (f"old.{column}", f"new.{column}") for column in compared_columns
            ),
            "updated",
        )
    )
    comparison = (
        old_fact.alias("old")
        .join(new_fact.alias("new"), "detail_nk", "full")
        .select(
            "detail_nk",
            change_type.alias("change"),
            *(f"new.{column}" for column in ("id", *compared_columns)),
            coalesce("old.created_at", "new.created_at").alias("created_at"),
            when(change_type.isNull(), col("old.updated_at"))
            .otherwise(col("new.updated_at"))
            .alias("updated_at"),
            col("old.sales_amount").alias("old_sales_amount"),
            col(f"old.{MONTH_COLUMN}").alias("leaving"),
            col(f"new.{MONTH_COLUMN}").alias("entering"),
        )
    )
    # A date outside the calendar has no key, so a row can move to another month partition with identical values.
    return comparison.filter("change IS NOT NULL OR leaving <> entering")
