"""Predefined ingestion jobs over a folder of tables. Output files are written to scratch storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.ingest import documents, landing, records
from tallyhouse.ingest.conform import conform_csv
from tallyhouse.ingest.drift import profile_fields
from tallyhouse.ingest.listings import Listings
from tallyhouse.ingest.quarantine import QUARANTINE
from tallyhouse.ingest.responses import SavedResponses
from tallyhouse.ingest.runs import BACKFILL, WEEKLY, list_runs
from tallyhouse.ingest.triage import split_responses
from tallyhouse.operators.frames import distinct_values, union_all
from tallyhouse.sources import tables
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.scratch import materialize


def extract_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the complete customer listings of every run into typed rows, and land them as CSV."""
    return _extract(spark, data_dir, tables.CUSTOMER)[tables.CUSTOMER]


def extract_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the complete item listings of every run into typed rows, and land them as CSV."""
    return _extract(spark, data_dir, tables.ITEM)[tables.ITEM]


def extract_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the complete warehouse listings of every run into typed rows, and land them as CSV."""
    return _extract(spark, data_dir, tables.WAREHOUSE)[tables.WAREHOUSE]


def extract_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the complete customer and item category listings of every run, and land them as CSV."""
    extracted = _extract(
        spark, data_dir, tables.CUSTOMER_CATEGORY, tables.ITEM_CATEGORY
    )
    return union_all(
        df.select("run_id", lit(table.entity).alias("entity"), *table.columns)
        for table, df in extracted.items()
    )


def extract_invoice_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the document of every listed invoice, flatten it into a header, and land the headers as CSV."""
    return _extract(spark, data_dir, tables.INVOICE)[tables.INVOICE]


def extract_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the nested lines of every listed invoice into flat rows, and land them as CSV."""
    return _extract(spark, data_dir, tables.INVOICE_DETAIL)[tables.INVOICE_DETAIL]


def scan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every paginated listing for completeness, so that a truncated extract never overwrites valid data."""
    return Listings(Dataset(spark, data_dir).read(tables.LIST_PAGES)).summary()


def missing_invoice_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's listed invoice ids with its documents to find the lookups to retry."""
    extracts = Dataset(spark, data_dir)
    listings = Listings(
        extracts.read(tables.LIST_PAGES).filter(col("entity") == tables.INVOICE.entity)
    )
    return documents.find_lookup_mismatches(
        listings.invoice_ids(),
        documents.parse_responses(extracts.read(tables.INVOICE_DOCS)),
    )


def split_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unparseable list elements, invoice responses and lines, and write valid records separately."""
    target = Dataset.in_scratch(spark, "triage")
    split_responses(Dataset(spark, data_dir), target)
    return target.stored(QUARANTINE).read().drop("text")


def validate_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every JSON extract against the raw tables' types, required columns, lengths and keys."""
    extracts = Dataset(spark, data_dir)
    runs = list_runs(extracts.read(tables.EXTRACT_RUNS), BACKFILL, WEEKLY)
    checks = SavedResponses(extracts, runs, tables.EXTRACTED_TABLES).batches().checks()
    return checks.drop("malformed_rows", "min_key", "max_key")


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and value types of each run's responses to detect new fields, renames and type changes."""
    return profile_fields(
        *Dataset(spark, data_dir).read_all(tables.LIST_PAGES, tables.INVOICE_DOCS)
    )


def read_landing_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the delivered item records as CSV files, one folder per run, and read them back as typed rows."""
    items = (
        Dataset(spark, data_dir)
        .read(tables.LANDED_CSV)
        .filter(col("entity") == tables.ITEM.entity)
    )
    run_ids = distinct_values(items, "run_id")
    landing_zone = Dataset.in_scratch(spark, "landing")
    landing.land_records(items, run_ids, [tables.ITEM], landing_zone)
    well_formed = landing.read_landed(landing_zone, run_ids, tables.ITEM).filter(
        "NOT malformed"
    )
    return materialize(
        conform_csv(well_formed, tables.ITEM, ["run_id"]).select(
            "run_id", *tables.ITEM.columns
        )
    )


def coerce_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the day-first dates and timestamps of delivered invoices, counting the values that fail to parse."""
    return records.parse_invoice_times(Dataset(spark, data_dir).read(tables.LANDED_CSV))


def conform_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record every delivered CSV value that violates a raw table's schema, and the batches rejected as a result."""
    report = Dataset.in_scratch(spark, "violations")
    report.stored(records.VIOLATIONS).overwrite(
        records.find_violations(Dataset(spark, data_dir).read(tables.LANDED_CSV))
    )
    violations = report.read(records.VIOLATIONS)
    report.stored(records.REJECTED_BATCHES).overwrite(
        records.refused_batches(violations)
    )
    return violations


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered primary keys that would conflict on append: duplicated within a batch or already stored."""
    dataset = Dataset(spark, data_dir)
    existing_tables = {table: dataset.read(table) for table in tables.EXTRACTED_TABLES}
    return records.find_duplicate_keys(dataset.read(tables.LANDED_CSV), existing_tables)


def _extract(
    spark: SparkSession, data_dir: str, *raw_tables: tables.RawTable
) -> dict[tables.RawTable, DataFrame]:
    extracts = Dataset(spark, data_dir)
    runs = list_runs(extracts.read(tables.EXTRACT_RUNS), BACKFILL, WEEKLY)
    batches = landing.land_extracts(
        extracts, runs, raw_tables, Dataset.in_scratch(spark, "landing")
    )
    return {
        table: batches.as_given(batches.complete_runs(table), table)
        for table in raw_tables
    }
