"""Mart table schemas. Every `id` is a surrogate key; every `_nk` column is a natural key from the source."""

from __future__ import annotations

from tallyhouse.functions.money import AMOUNT_TYPE
from tallyhouse.sources.tables import MONTH_COLUMN, Table

_LOCATION_COLUMNS = {
    "city": "string",
    "province": "string",
    "country": "string",
    "zip_code": "string",
}
_VALIDITY_COLUMNS = {
    "effective_date": "timestamp_ntz",
    "end_date": "date",
    "is_current": "boolean",
}

DIM_BRANCH = Table(
    "dim_branch",
    {
        "id": "string",
        "branch_nk": "bigint",
        "branch_name": "string",
        "street": "string",
        **_LOCATION_COLUMNS,
    },
)

DIM_WAREHOUSE = Table(
    "dim_warehouse",
    {
        "id": "string",
        "warehouse_nk": "bigint",
        "warehouse_name": "string",
        **_LOCATION_COLUMNS,
        "pic": "string",
        "warehouse_type": "string",
        "warehouse_status": "string",
    },
)

DIM_CUSTOMER = Table(
    "dim_customer",
    {
        "id": "string",
        "customer_nk": "bigint",
        "customer_name": "string",
        "customer_no": "string",
        "category_name": "string",
        "npwp_no": "string",
        "pkp_no": "string",
        "email": "string",
        "mobile_phone": "string",
        **_LOCATION_COLUMNS,
        "customer_limit_amount": "boolean",
        "customer_limit_age": "boolean",
        "default_inc_tax": "boolean",
        "term_name": "string",
        "currency_code": "string",
        **_VALIDITY_COLUMNS,
    },
)

DIM_ITEM = Table(
    "dim_item",
    {
        "id": "string",
        "item_nk": "bigint",
        "item_number": "string",
        "item_name": "string",
        "item_type": "string",
        "item_category_name": "string",
        "unit_name": "string",
        "unit_price": AMOUNT_TYPE,
        "vendor_price": AMOUNT_TYPE,
        "ppn_status": "string",
        "sales_gl_account_no": "string",
        "cogs_gl_account_no": "string",
        **_VALIDITY_COLUMNS,
    },
)

DIM_DATE = Table(
    "dim_date",
    {
        "id": "string",
        "date_day": "date",
        "day_of_week": "int",
        "day_of_week_name": "string",
        "day_of_month": "int",
        "day_of_year": "int",
        "week_of_year": "int",
        "iso_week_of_year": "int",
        "month": "int",
        "month_name": "string",
        "month_name_short": "string",
        "quarter": "int",
        "year": "int",
        "is_weekend": "boolean",
        "is_weekday": "boolean",
        "is_month_start": "boolean",
        "is_month_end": "boolean",
        "is_quarter_start": "boolean",
        "is_quarter_end": "boolean",
        "is_year_start": "boolean",
        "is_year_end": "boolean",
    },
)

DIMENSIONS = (DIM_DATE, DIM_CUSTOMER, DIM_ITEM, DIM_BRANCH, DIM_WAREHOUSE)

FACT_KEYS = (
    "inv_date_id",
    "due_date_id",
    "ship_date_id",
    "item_id",
    "customer_id",
    "branch_id",
    "warehouse_id",
)
FACT_MEASURES = ("quantity", "unit_ratio", "unit_price", "gross_amount", "sales_amount")

FACT_SALES = Table(
    "fact_sales",
    {
        "id": "string",
        "detail_nk": "bigint",
        **dict.fromkeys(FACT_KEYS, "string"),
        **dict.fromkeys(FACT_MEASURES, AMOUNT_TYPE),
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    partition=MONTH_COLUMN,
    key="detail_nk",
)

# `merged_run` is the last run that was merged while the row could still change.
CUSTOMER_HISTORY = Table(
    "customer_history",
    {
        "customer_nk": "bigint",
        "version": "int",
        "customer_name": "string",
        "category_name": "string",
        "city": "string",
        "term_name": "string",
        **_VALIDITY_COLUMNS,
        "merged_run": "bigint",
    },
)
