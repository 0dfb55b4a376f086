"""Queries that run the end-to-end jobs against a scratch warehouse seeded from a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyhouse.functions.money import TOTAL_TYPE, total
from tallyhouse.ingest.quarantine import QUARANTINE
from tallyhouse.ingest.responses import SavedResponses
from tallyhouse.ingest.runs import BACKFILL, WEEKLY, Run, list_runs
from tallyhouse.loading.loads import append_batches, count_stored_keys
from tallyhouse.loading.warehouse import (
    create_tables,
    import_tables,
    create_scratch_copy,
)
from tallyhouse.marts.metastore import published_sizes
from tallyhouse.marts.star import write_star
from tallyhouse.marts.tables import FACT_SALES
from tallyhouse.operators.frames import create_local_df, union_all
from tallyhouse.plans import reloads, weekly
from tallyhouse.plans.backfill import REPORT_SCHEMA, append_run, backfill_range
from tallyhouse.session import run_concurrently
from tallyhouse.sources import tables
from tallyhouse.sources.dataset import Dataset

# The column whose sum serves as a table's control total.
_CONTROL_TOTAL_COLUMNS = {
    tables.CUSTOMER: "customerlimitamountvalue",
    tables.ITEM: "unitprice",
    tables.INVOICE: "totalamount",
    tables.INVOICE_DETAIL: "salesamount",
}

_PUBLISHED_ROW_COUNTS = tables.Table(
    "published_sizes",
    {
        "build": "int",
        "table_name": "string",
        "month_start": "date",
        "row_count": "bigint",
        "sales_amount": TOTAL_TYPE,
    },
)


def weekly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the first weekly interval and return the rebuilt fact table, or no rows if a load was rejected."""
    source = Dataset(spark, data_dir)
    if not (run := _first_run(source, WEEKLY)):
        return create_local_df(spark, [], FACT_SALES.schema)
    warehouse = Dataset.in_scratch(spark, "warehouse")
    outcome = weekly.run_interval(
        source,
        warehouse,
        run.interval.start,
        run.interval.end,
        run.run_id,
        start_from=source,
    )
    return weekly.read_rebuilt_fact(warehouse, outcome)


def weekly_run_via_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first weekly interval to CSV, load the files in a separate step, and return the fact table."""
    source = Dataset(spark, data_dir)
    if not (run := _first_run(source, WEEKLY)):
        return create_local_df(spark, [], FACT_SALES.schema)
    landing = Dataset.in_scratch(spark, "landing")
    validation_error = reloads.extract_interval(
        source, landing, run.interval.start, run.interval.end, run.run_id
    )
    if validation_error:
        return create_local_df(spark, [], FACT_SALES.schema)
    warehouse = create_scratch_copy(source)
    outcome = reloads.load_landed_interval(
        landing, warehouse, run.interval.start, run.interval.end
    )
    return weekly.read_rebuilt_fact(warehouse, outcome)


def weekly_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all weekly runs in order, continuing through failed batches and retries, and return the run log."""
    source = Dataset(spark, data_dir)
    return weekly.catch_up(
        source, Dataset.in_scratch(spark, "warehouse"), start_from=source
    ).drop("refusals")


def backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first backfill run into empty raw tables, and summarize each table with a control total."""
    source = Dataset(spark, data_dir)
    warehouse = Dataset.in_scratch(spark, "warehouse")
    if run := _first_run(source, BACKFILL):
        report = backfill_range(
            source, warehouse, run.interval.start, run.interval.end, run.run_id
        )
    else:
        create_tables(warehouse)
        report = create_local_df(spark, [], REPORT_SCHEMA)
    records = union_all(
        warehouse.read(table)
        .select(
            lit(table.entity), table.key, _CONTROL_TOTAL_COLUMNS.get(table, lit(None))
        )
        .toDF("entity", "id", "amount")
        for table in tables.EXTRACTED_TABLES
    )
    control_totals = records.groupBy("entity").agg(
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        total("amount").alias("amount"),
    )
    return report.select("entity", "status", "stored_rows").join(
        control_totals, "entity", "left"
    )


def backfill_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the first backfill run to populated tables twice, to show that existing keys are rejected."""
    source = Dataset(spark, data_dir)
    if not (run := _first_run(source, BACKFILL)):
        return create_local_df(spark, [], f"attempt int, {REPORT_SCHEMA}").drop(
            "refusal"
        )
    warehouse = Dataset.in_scratch(spark, "warehouse")
    batches, _ = run_concurrently(
        spark,
        [
            lambda: SavedResponses(source, [run], tables.EXTRACTED_TABLES).batches(
                warehouse.stored(QUARANTINE)
            ),
            lambda: import_tables(source, warehouse, tables.EXTRACTED_TABLES),
        ],
    )
    attempts = [
        append_run(warehouse, batches, run).select(lit(attempt).alias("attempt"), "*")
        for attempt in (1, 2)
    ]
    return union_all(attempts).drop("refusal")


def publish_catalog(
    spark: SparkSession, data_dir: str, catalog_prefix: str = ""
) -> DataFrame:
    """Build the star schema before and after appending the first backfill's invoices.

    Returns the row counts that a separate session sees through the catalog after each build.
    """
    source = Dataset(spark, data_dir)
    warehouse = Dataset.in_scratch(spark, "warehouse", catalog_prefix)

    def build_and_record_counts(build_number: int) -> None:
        write_star(warehouse, warehouse)
        counts = published_sizes(spark.newSession(), catalog_prefix)
        warehouse.stored(_PUBLISHED_ROW_COUNTS).append(
            counts.withColumn("build", lit(build_number))
        )

    def import_and_build() -> None:
        import_tables(source, warehouse)
        build_and_record_counts(1)

    if run := _first_run(source, BACKFILL):
        actions = [
            lambda: SavedResponses(source, [run], tables.INVOICE_TABLES).batches(),
            import_and_build,
        ]
        batches, _ = run_concurrently(spark, actions)
        append_batches(
            warehouse,
            batches,
            run,
            tables.INVOICE_TABLES,
            count_stored_keys(warehouse, batches, run),
        )
    else:
        import_and_build()
    build_and_record_counts(2)
    return warehouse.read(_PUBLISHED_ROW_COUNTS)


def _first_run(source: Dataset, kind: str) -> Run | None:
    return next(iter(list_runs(source.read(tables.EXTRACT_RUNS), kind)), None)
