"""Entry points that build marts from a directory of tables. Each writes to scratch and returns the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.audit.profile import profile_columns
from tallyhouse.ingest.landing import read_delivered_batches
from tallyhouse.ingest.responses import read_master_snapshots
from tallyhouse.ingest.runs import MANUAL, list_runs
from tallyhouse.loading.loads import replace_invoices
from tallyhouse.loading.warehouse import import_tables
from tallyhouse.marts import history, star
from tallyhouse.marts.inferred import sales_by_member
from tallyhouse.marts.refresh import refresh_fact
from tallyhouse.marts.staging import publish_views
from tallyhouse.marts.tables import (
    CUSTOMER_HISTORY,
    DIM_BRANCH,
    DIM_CUSTOMER,
    DIM_ITEM,
    DIM_WAREHOUSE,
    FACT_SALES,
)
from tallyhouse.periods import CALENDAR, Bound, Period
from tallyhouse.session import run_concurrently
from tallyhouse.sources import tables
from tallyhouse.sources.dataset import Dataset


def staging_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw tables as `stg_` views with analyst-friendly names, and profile every column."""
    return profile_columns(
        {name: spark.table(name) for name in publish_views(Dataset(spark, data_dir))}
    )


def dim_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the branch dimension with surrogate keys and addresses."""
    return _materialize_dimension(spark, data_dir, DIM_BRANCH)


def dim_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse dimension with surrogate keys and readable type and status labels."""
    return _materialize_dimension(spark, data_dir, DIM_WAREHOUSE)


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension with surrogate keys, billing location and terms."""
    return _materialize_dimension(spark, data_dir, DIM_CUSTOMER)


def dim_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the item dimension with surrogate keys, prices, tax label and ledger accounts."""
    return _materialize_dimension(spark, data_dir, DIM_ITEM)


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the line-level sales fact with date, item, customer, branch and warehouse foreign keys."""
    marts = Dataset.in_scratch(spark, "marts")
    star.write_star(Dataset(spark, data_dir), marts)
    return marts.read(FACT_SALES)


def build_marts(
    spark: SparkSession,
    data_dir: str,
    calendar_start: Bound = CALENDAR.start,
    calendar_end: Bound = CALENDAR.end,
) -> DataFrame:
    """Rebuild and publish the whole star schema, and read it back as a reporting tool would."""
    calendar = Period.parse(calendar_start, calendar_end)
    star_schema = star.build_marts(
        Dataset(spark, data_dir), Dataset.in_scratch(spark, "marts"), calendar
    )
    attributes = {
        "inv_date_id": ["date_day AS invoice_date"],
        "due_date_id": ["date_day AS due_date"],
        "ship_date_id": ["date_day AS ship_date"],
        "customer_id": ["customer_name"],
        "branch_id": ["branch_name"],
        "item_id": ["item_name", "ppn_status"],
        "warehouse_id": ["warehouse_name", "warehouse_status"],
    }
    attribute_names = [
        star.attribute_name(column)
        for columns in attributes.values()
        for column in columns
    ]
    return star_schema.with_attributes(attributes).select(
        "detail_nk", *attribute_names, "quantity", "sales_amount"
    )


def infer_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema with members inferred from invoices, and return sales per dimension member."""
    marts = Dataset.in_scratch(spark, "marts")
    star.write_star(Dataset(spark, data_dir), marts, infer_members=True)
    return sales_by_member(marts)


def fact_sales_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the first manual run's window, merge only the changed lines into the stored fact, and return them."""
    source = Dataset(spark, data_dir)
    warehouse = Dataset.in_scratch(spark, "warehouse")
    runs = list_runs(source.read(tables.EXTRACT_RUNS), MANUAL)[:1]
    batches, *_ = run_concurrently(
        spark,
        [
            lambda: read_delivered_batches(source, runs, tables.INVOICE_TABLES),
            lambda: import_tables(source, warehouse, tables.INVOICE_TABLES),
            lambda: star.write_star(source, warehouse),
        ],
    )
    if runs and (load_result := replace_invoices(warehouse, batches, runs[0])).loaded:
        return refresh_fact(
            warehouse, load_result.months, batches.batch(runs[0], tables.INVOICE_DETAIL)
        )
    return refresh_fact(warehouse, months=[])


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 customer history from the stored customers and every later valid snapshot."""
    source = Dataset(spark, data_dir)
    marts = Dataset.in_scratch(spark, "marts")
    history.init_customer_history(marts, source.read(tables.CUSTOMER))
    history.merge_customer_snapshots(
        marts, read_master_snapshots(source, tables.CUSTOMER)
    )
    return marts.read(CUSTOMER_HISTORY).drop("merged_run")


def lines_at_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fetched invoice line to the list price known as of its invoice date."""
    source = Dataset(spark, data_dir)
    observations = history.get_price_observations(
        source.read(tables.ITEM), read_master_snapshots(source, tables.ITEM)
    )
    return history.get_lines_with_list_price(
        source.read(tables.INVOICE_DOCS), observations
    )


def _materialize_dimension(
    spark: SparkSession, data_dir: str, dimension: tables.Table
) -> DataFrame:
    return star.write_dimensions(
        Dataset(spark, data_dir), Dataset.in_scratch(spark, "marts"), [dimension]
    )[dimension]
