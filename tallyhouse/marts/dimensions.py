"""Build the five dimensions. Four are projections of staged master tables; the date dimension is generated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    dayofmonth,
    dayofweek,
    dayofyear,
    lit,
    month,
    monthname,
    quarter,
    trunc,
    weekofyear,
    when,
    year,
)

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.functions.dates import iso_week
from tallyhouse.functions.keys import surrogate_key
from tallyhouse.marts.staging import stage
from tallyhouse.marts.tables import (
    DIM_BRANCH,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_ITEM,
    DIM_WAREHOUSE,
    DIMENSIONS,
)
from tallyhouse.periods import CALENDAR, Period
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.tables import BRANCH, CUSTOMER, ITEM, WAREHOUSE, Table


def branch_dimension(branches: DataFrame) -> DataFrame:
    return _project(
        branches,
        DIM_BRANCH,
        id=surrogate_key("branch_id"),
        branch_nk="branch_id",
        branch_name="name",
    )


def warehouse_dimension(warehouses: DataFrame) -> DataFrame:
    """Build the warehouse dimension, mapping boolean flags to labels."""
    return _project(
        warehouses,
        DIM_WAREHOUSE,
        id=surrogate_key("warehouse_id"),
        warehouse_nk="warehouse_id",
        warehouse_type=_flag_label(
            "scrap_warehouse", "Scrap Warehouse", "Regular Warehouse"
        ),
        warehouse_status=_flag_label("suspended", "Suspended", "Active"),
    )


def customer_dimension(customers: DataFrame) -> DataFrame:
    """Build the customer dimension using billing addresses. The two limit columns are flags, not amounts."""
    return _project(
        with_validity_columns(customers, "extracted_at"),
        DIM_CUSTOMER,
        id=surrogate_key("customer_id"),
        customer_nk="customer_id",
        city="bill_city",
        province="bill_province",
        country="bill_country",
        zip_code="bill_zip_code",
    )


def item_dimension(items: DataFrame) -> DataFrame:
    """Build the item dimension with prices, ledger accounts and a value-added tax (PPN) status label."""
    return _project(
        with_validity_columns(items, "extracted_at"),
        DIM_ITEM,
        id=surrogate_key("item_id"),
        item_nk="item_id",
        ppn_status=_flag_label("use_ppn", "PPN Applied", "No PPN"),
    )


def with_validity_columns(df: DataFrame, effective_date_column: str) -> DataFrame:
    """Add SCD validity columns marking each row as the only, current version. See `marts.history` for versioning."""
    return df.withColumns(
        {
            "effective_date": col(effective_date_column),
            "end_date": lit(None).cast("date"),
            "is_current": lit(True),
        }
    )


def date_spine(spark: SparkSession, period: Period) -> DataFrame:
    """Generate one row per `date_day` in the period."""
    days = spark.range(period.days, numPartitions=1)
    return days.select(
        date_add(lit(period.start), col("id").cast("int")).alias("date_day")
    )


def date_dimension(days: DataFrame) -> DataFrame:
    """Derive calendar attributes for each `date_day`, using ISO weeks, calendar years and Sunday as day 0."""
    day = col("date_day")
    next_day = date_add("date_day", 1)
    is_weekend = dayofweek(day).isin(1, 7)
    boundary_flags = {}
    for unit in ("month", "quarter", "year"):
        boundary_flags[f"is_{unit}_start"] = day == trunc(day, unit)
        boundary_flags[f"is_{unit}_end"] = next_day == trunc(next_day, unit)
    return _project(
        days,
        DIM_DATE,
        id=surrogate_key(day),
        day_of_week=dayofweek(day) - 1,
        day_of_week_name=date_format(day, "EEEE"),
        day_of_month=dayofmonth(day),
        day_of_year=dayofyear(day),
        week_of_year=weekofyear(day),
        iso_week_of_year=iso_week(day),
        month=month(day),
        month_name=date_format(day, "MMMM"),
        month_name_short=monthname(day),
        quarter=quarter(day),
        year=year(day),
        is_weekend=is_weekend,
        is_weekday=~is_weekend,
        **boundary_flags,
    )


_MASTER_DIMENSION_BUILDERS = {
    DIM_BRANCH: (BRANCH, branch_dimension),
    DIM_WAREHOUSE: (WAREHOUSE, warehouse_dimension),
    DIM_CUSTOMER: (CUSTOMER, customer_dimension),
    DIM_ITEM: (ITEM, item_dimension),
}


def derive_dimensions(
    raw: Dataset, dimensions: Sequence[Table] = DIMENSIONS, calendar: Period = CALENDAR
) -> dict[Table, DataFrame]:
    """Build the given dimensions from the raw tables without writing them."""
    dimension_dfs = {}
    for dimension in dimensions:
        if dimension is DIM_DATE:
            dimension_dfs[dimension] = date_dimension(date_spine(raw.spark, calendar))
        else:
            master_table, build_fn = _MASTER_DIMENSION_BUILDERS[dimension]
            dimension_dfs[dimension] = build_fn(
                stage(raw.read(master_table), master_table)
            )
    return dimension_dfs


def _flag_label(flag_column: str, true_label: str, false_label: str) -> Column:
    """Map a boolean column to one of two labels. Nulls map to `false_label`."""
    return when(col(flag_column), true_label).otherwise(false_label)


def _project(df: DataFrame, table: Table, **derived_columns: ColumnOrName) -> DataFrame:
    """Select the table's columns, using the expressions in `derived_columns` where provided."""
    return df.select(
        *(derived_columns.get(column, column) for column in table.columns)
    ).toDF(*table.columns)
