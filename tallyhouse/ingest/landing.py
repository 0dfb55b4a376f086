"""Write extracts to the landing zone as CSV files and read them back as batches.

API extracts are partitioned by interval, so a later run of the same interval overwrites the earlier files.
Manual deliveries are partitioned by run, so they can be loaded one at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract

from tallyhouse.ingest.batches import Batches, SourceCoverage
from tallyhouse.ingest.conform import conform_csv, csv_field_exprs
from tallyhouse.ingest.quarantine import QUARANTINE
from tallyhouse.ingest.records import split_records
from tallyhouse.ingest.responses import SavedResponses
from tallyhouse.ingest.runs import Run
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_files import (
    format_as_strings,
    interval_folder,
    read_csv,
    run_folder,
    write_csv,
)
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.files import exists
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import LANDED_CSV, RawTable, Table

# Malformed records are stored outside the CSV files because an unclosed quote would consume subsequent records.
MALFORMED_RECORDS = Table("malformed_records", LANDED_CSV.types)


def land_extracts(
    extracts: Dataset, runs: Sequence[Run], tables: Sequence[RawTable], landing: Dataset
) -> Batches:
    """Flatten the runs' responses, land them by interval and write rejects to the landing zone's quarantine.

    A run's batch for a table is skipped unless all of its listings are complete. No other validation is applied.
    """
    batches = SavedResponses(extracts, runs, tables).batches(landing.stored(QUARANTINE))
    # Runs that share a folder would overwrite each other, so only write the latest.
    latest_by_folder = {
        interval_folder(landing.folder, table, run.interval): (run, table)
        for table in tables
        for run in batches.complete_runs(table)
    }

    def write_batch(folder: str, run: Run, table: RawTable) -> None:
        write_csv(format_as_strings(batches.as_given([run], table), table), folder)

    run_concurrently(
        extracts.spark,
        [
            partial(write_batch, folder, run, table)
            for folder, (run, table) in latest_by_folder.items()
        ],
    )
    return batches


def read_interval_batches(
    landing: Dataset, run: Run, tables: Sequence[RawTable]
) -> Batches:
    """Read the landed batches for the run's interval, each from a folder or a `.csv` file of the same name."""

    def read_records(table: RawTable) -> DataFrame:
        folder = interval_folder(landing.folder, table, run.interval)
        source_path = folder if exists(landing.spark, folder) else f"{folder}.csv"
        return read_csv(landing.spark, source_path, table, run.extracted_at).withColumn(
            "run_id", _run_id_literal(run.run_id)
        )

    return _build_csv_batches(landing.spark, [run], tables, read_records)


def read_file_batch(
    spark: SparkSession, source_path: str, table: RawTable, run: Run
) -> Batches:
    """Read a CSV file, or a folder of part files, as the run's batch for a table."""
    records = read_csv(spark, source_path, table, run.extracted_at).withColumn(
        "run_id", _run_id_literal(run.run_id)
    )
    return _build_csv_batches(spark, [run], [table], lambda _: records)


def land_records(
    records: DataFrame,
    run_ids: Sequence[int],
    tables: Sequence[RawTable],
    landing: Dataset,
) -> None:
    """Write delivered records as CSV files, one folder per table and run, and store malformed records separately."""
    records = records.filter(col("run_id").isin(*run_ids))

    def write_table(table: RawTable) -> None:
        well_formed = split_records(records, table).filter("NOT malformed")
        csv_rows = well_formed.selectExpr(
            "run_id",
            *(
                f"{expr} AS {field.name}"
                for field, expr in csv_field_exprs(table).items()
            ),
        )
        write_csv(csv_rows, run_folder(landing.folder, table), "run_id")
        for folder in (run_folder(landing.folder, table, run_id) for run_id in run_ids):
            if not exists(landing.spark, folder):
                write_csv(csv_rows.drop("run_id").limit(0), folder)

    def write_malformed() -> None:
        landing.stored(MALFORMED_RECORDS).overwrite(
            split_records(records, *tables).filter("malformed")
        )

    run_concurrently(
        landing.spark,
        [*(partial(write_table, table) for table in tables), write_malformed],
    )


def read_landed(landing: Dataset, run_ids: Sequence[int], table: RawTable) -> DataFrame:
    """Read the table's landed records for the given runs, with `run_id`, `fields` and a `malformed` flag."""
    records = read_csv(
        landing.spark,
        [run_folder(landing.folder, table, run_id) for run_id in run_ids],
        table,
    )
    run_id_from_path = (
        regexp_extract("file", r"/run_id=(-?\d+)/[^/]+$", 1)
        .cast("bigint")
        .alias("run_id")
    )
    malformed_records = (
        landing.read(MALFORMED_RECORDS)
        .filter((col("entity") == table.entity) & col("run_id").isin(*run_ids))
        .selectExpr(
            "CAST(NULL AS array<string>) AS fields", "true AS malformed", "run_id"
        )
    )
    return records.select("fields", "malformed", run_id_from_path).unionByName(
        malformed_records
    )


def read_landed_batches(
    landing: Dataset, runs: Sequence[Run], tables: Sequence[RawTable]
) -> Batches:
    """Read the batches of manual runs from the files written by `land_records`."""
    run_ids = [run.run_id for run in runs]
    return _build_csv_batches(
        landing.spark, runs, tables, partial(read_landed, landing, run_ids)
    )


def read_delivered_batches(
    extracts: Dataset, runs: Sequence[Run], tables: Sequence[RawTable]
) -> Batches:
    """Read the batches of manual runs directly from their delivered records."""
    records = extracts.read(LANDED_CSV).filter(
        col("run_id").isin([run.run_id for run in runs])
    )
    return _build_csv_batches(
        extracts.spark, runs, tables, partial(split_records, records)
    )


def _build_csv_batches(
    spark: SparkSession,
    runs: Sequence[Run],
    tables: Sequence[RawTable],
    read_records: Callable[[RawTable], DataFrame],
) -> Batches:
    def materialize_table(table: RawTable) -> DataFrame:
        records = read_records(table).withColumn("copies", lit(1))
        return materialize(
            conform_csv(records, table, ["run_id", "malformed", "copies"])
        )

    conformed_dfs = run_concurrently(
        spark, [partial(materialize_table, table) for table in tables]
    )
    coverage = {
        (run, table): SourceCoverage(listings=1) for run in runs for table in tables
    }
    return Batches(runs, dict(zip(tables, conformed_dfs, strict=True)), coverage)


def _run_id_literal(run_id: int) -> Column:
    return lit(run_id).cast("bigint")
