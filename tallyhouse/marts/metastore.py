"""Register the warehouse in the Spark catalog so that other sessions and reporting tools can query it by name."""

from __future__ import annotations

import json
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import total
from tallyhouse.marts.fact import join_dimension
from tallyhouse.marts.inferred import resolve_dimension_table
from tallyhouse.marts.staging import view_name
from tallyhouse.marts.tables import DIM_DATE, DIMENSIONS, FACT_SALES
from tallyhouse.operators.frames import union_all
from tallyhouse.sources.dataset import Dataset, StoredTable
from tallyhouse.sources.files import exists, qualify_path
from tallyhouse.sources.scratch import is_scratch
from tallyhouse.sources.tables import RAW_TABLES, Table

LAYERS = ("raw", "staging", "marts")


def register_warehouse(warehouse: Dataset) -> None:
    """Register existing tables in the `raw` and `marts` databases, and views over the raw tables in `staging`.

    Database names start with the warehouse's `catalog_prefix`; if it is None, nothing is registered. No data is
    copied, and rerunning syncs added and removed month partitions. Raises ValueError if a table name belongs to
    another warehouse, unless that is a temporary warehouse in scratch.
    """
    if warehouse.catalog_prefix is None:
        return
    spark = warehouse.spark
    raw_db, staging_db, marts_db = _database_names(warehouse.catalog_prefix)
    for database in (raw_db, staging_db, marts_db):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    existing_tables = {
        f"{raw_db if table in RAW_TABLES else marts_db}.{table.name}": warehouse.stored(
            resolve_dimension_table(table, warehouse)
        )
        for table in (*RAW_TABLES, *DIMENSIONS, FACT_SALES)
        if exists(spark, warehouse.path(table))
    }
    # Validate all names before changing any, so that a conflict cannot leave a mix of two warehouses in the catalog.
    tables_to_register = {
        name: stored
        for name, stored in existing_tables.items()
        if not _is_registered(name, stored)
    }
    for name, stored in existing_tables.items():
        table = stored.table
        if name in tables_to_register:
            # The table is external, so dropping it does not delete any files.
            spark.sql(f"DROP TABLE IF EXISTS {name}")
            partition_clause = (
                f"PARTITIONED BY ({table.partition})" if table.partition else ""
            )
            statement = f"CREATE TABLE {name} ({stored.schema}) USING parquet {partition_clause} LOCATION :path"
            spark.sql(statement, {"path": qualify_path(spark, stored.path)})
        if table.partition:
            spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
        spark.catalog.refreshTable(name)
        if table in RAW_TABLES:
            columns = ", ".join(
                f"{field.name} AS {field.staged_name}" for field in table.fields
            )
            spark.sql(
                f"CREATE OR REPLACE VIEW {staging_db}.{view_name(table)} AS SELECT {columns} FROM {name}"
            )


def published_sizes(spark: SparkSession, catalog_prefix: str = "") -> DataFrame:
    """Return the `row_count` of every non-empty staging view and mart table, read through the catalog.

    The fact has one row per `month_start`, with its `sales_amount`. The month is null for dates outside the calendar.
    """
    _, staging_db, marts_db = _database_names(catalog_prefix)

    def read_with_table_name(name: str) -> DataFrame:
        return spark.table(name).withColumn("table_name", lit(name))

    months = (
        read_with_table_name(f"{marts_db}.{DIM_DATE.name}")
        .select("id", month_start("date_day"))
        .toDF("inv_date_id", "month_start")
    )
    fact = join_dimension(
        read_with_table_name(f"{marts_db}.{FACT_SALES.name}"),
        DIM_DATE,
        months,
        "inv_date_id",
    )
    table_names = [f"{staging_db}.{view_name(table)}" for table in RAW_TABLES] + [
        f"{marts_db}.{dim.name}" for dim in DIMENSIONS
    ]
    other_dfs = (
        read_with_table_name(name).select("table_name") for name in table_names
    )
    return (
        union_all(
            [fact.select("table_name", "month_start", "sales_amount"), *other_dfs]
        )
        .groupBy("table_name", "month_start")
        .agg(count("*").alias("row_count"), total("sales_amount").alias("sales_amount"))
    )


def _database_names(prefix: str) -> list[str]:
    names = [prefix + layer for layer in LAYERS]
    if not (prefix.isascii() and names[0].isidentifier()):
        raise ValueError(f"a plain database name cannot begin with {prefix!r}")
    return names


def _is_registered(name: str, stored: StoredTable) -> bool:
    """Return whether `name` is registered with this table's location and columns. Raises on a name conflict."""
    spark = stored.spark
    if not spark.catalog.tableExists(name):
        return False
    metadata = json.loads(spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0])
    location = metadata.get("location")
    if metadata["type"] == "EXTERNAL":
        if qualify_path(spark, stored.path) in (
            qualify_path(spark, location),
            qualify_path(spark, unquote(location)),
        ):
            return {column["name"] for column in metadata["columns"]} - {
                stored.table.partition
            } == {*stored.table.columns}
        if is_scratch(location):
            return False
    raise ValueError(
        f"{name} already stands for {location or 'a view'}; give {stored.path} another catalog prefix"
    )
