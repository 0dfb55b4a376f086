"""Strict parsing and pre-load validation of delivered CSV records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    equal_null,
    expr,
    inline,
    isnull,
    lit,
    size,
    struct,
    when,
)

from tallyhouse.functions.values import (
    DAY_FIRST_DATE,
    DAY_FIRST_TIMESTAMP,
    ID,
    TIMESTAMP,
)
from tallyhouse.ingest.conform import rule_violations, conform, csv_field_exprs
from tallyhouse.operators.frames import (
    with_column_computed_once,
    repartition_small_scan,
    union_all,
)
from tallyhouse.sources.csv_files import split_fields
from tallyhouse.sources.tables import EXTRACTED_TABLES, INVOICE, RawTable, Table

VIOLATIONS = Table(
    "csv_violations",
    {
        "record_id": "bigint",
        "column_name": "string",
        "run_id": "bigint",
        "entity": "string",
        "rule": "string",
    },
)
REJECTED_BATCHES = Table(
    "refused_batches", {"run_id": "bigint", "entity": "string", "violations": "bigint"}
)


def split_records(records: DataFrame, *tables: RawTable) -> DataFrame:
    """Split the given tables' records into unquoted `fields` and add a `malformed` flag.

    Spark's CSV parser silently repairs stray quotes. Here they mark a record as malformed, as does an
    incorrect field count.
    """
    expected_field_count = coalesce(
        *(when(col("entity") == table.entity, len(table.fields)) for table in tables)
    )
    table_records = records.filter(
        col("entity").isin([table.entity for table in tables])
    )
    parsed = with_column_computed_once(
        repartition_small_scan(table_records, "record_id"),
        "fields",
        split_fields(col("csv_text")),
    )
    return parsed.withColumn(
        "malformed", ~equal_null(size("fields"), expected_field_count)
    )


def find_violations(records: DataFrame) -> DataFrame:
    """Return one row per malformed record and per field that violates a `required`, `length` or `type` rule."""
    malformed_violation = struct(
        lit("*").alias("column_name"), lit("malformed").alias("rule")
    )
    violations = when(col("malformed"), array(malformed_violation))
    for table in EXTRACTED_TABLES:
        violations = violations.when(
            col("entity") == table.entity, rule_violations(table)
        )
    return (
        split_records(records, *EXTRACTED_TABLES)
        .select("*", inline(violations))
        .select(*VIOLATIONS.columns)
    )


def refused_batches(violations: DataFrame) -> DataFrame:
    """Count violations per batch. Loads reject any batch that has a violation."""
    return violations.groupBy("run_id", "entity").agg(count("*").alias("violations"))


def find_duplicate_keys(
    records: DataFrame, existing_tables: Mapping[RawTable, DataFrame]
) -> DataFrame:
    """Find primary keys that would conflict on append: duplicated within their batch or already stored."""
    key_counts = (
        split_records(records, *existing_tables)
        .filter("NOT malformed")
        .groupBy("run_id", "entity", ID.read("fields[0]").alias("key_value"))
        .agg(count("*").alias("batch_count"))
    )
    existing_keys = union_all(
        df.select(lit(table.entity), table.key, lit(True)).toDF(
            "entity", "key_value", "is_stored"
        )
        for table, df in existing_tables.items()
    )
    return (
        key_counts.join(existing_keys, ["entity", "key_value"], "left")
        .fillna({"is_stored": False})
        .filter("is_stored OR (key_value IS NOT NULL AND batch_count > 1)")
        .select("run_id", "entity", "key_value", "batch_count", "is_stored")
    )


def parse_invoice_times(records: DataFrame) -> DataFrame:
    """Parse each invoice record's dates and timestamps. `unparsed` counts the non-empty values that fail to parse."""
    field_exprs = csv_field_exprs(INVOICE)
    key_field = INVOICE.fields[0]
    temporal_fields = [
        field
        for field in INVOICE.fields
        if field.type in (DAY_FIRST_DATE, DAY_FIRST_TIMESTAMP, TIMESTAMP)
    ]
    invoices = split_records(records, INVOICE).filter("NOT malformed")
    typed_invoices = conform(
        invoices,
        {field: field_exprs[field] for field in (key_field, *temporal_fields)},
        ["record_id", "fields"],
    )
    unparsed_count = sum(
        ((expr(field_exprs[field]) != "") & isnull(field.name)).cast("int")
        for field in temporal_fields
    )
    return typed_invoices.select(
        "record_id",
        key_field.name,
        *(field.name for field in temporal_fields),
        unparsed_count.alias("unparsed"),
    )
