"""Schema definitions for the raw tables and their source extracts.

Each raw column is declared once, with its stored name and type, its JSON path, the constraints enforced
on load and its name in the staging view. Schemas are never inferred from data.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable
from dataclasses import dataclass

from tallyhouse.functions.values import (
    AMOUNT,
    INTEGER,
    DAY_FIRST_DATE,
    DAY_FIRST_TIMESTAMP,
    BOOLEAN,
    ID,
    TIMESTAMP,
    TEXT,
    ValueType,
)

# Headers, lines and facts are all partitioned by the month of the header's invoice date.
MONTH_COLUMN = "invoice_month"


class Table:
    """A table definition: its name, columns and SQL types.

    `partition` names an additional integer column that partitions the stored table. Rows within
    a partition are sorted by `key`, which defaults to the first column.
    """

    def __init__(
        self,
        name: str,
        types: dict[str, str],
        partition: str | None = None,
        key: str | None = None,
    ):
        self.name = name
        self.types = types
        self.columns = list(types)
        self.schema = ", ".join(
            f"`{column}` {sql_type}" for column, sql_type in types.items()
        )
        self.partition = partition
        self.key = key or self.columns[0]

    def types_of(self, columns: Iterable[str]) -> dict[str, str]:
        """Return the SQL types of the given columns, for reuse in another table definition."""
        return {column: self.types[column] for column in columns}

    def __repr__(self) -> str:
        return f"Table({self.name})"


@dataclass(frozen=True)
class Field:
    """A raw column, declared with its camelCase name from the accounting system."""

    source_name: str
    type: ValueType
    limit: int | None = None
    required: bool = False
    at: str | None = None
    staged_as: str | None = None
    in_json: bool = True

    @property
    def name(self) -> str:
        return self.source_name.lower()

    @property
    def json_path(self) -> str:
        return self.at or self.source_name

    @property
    def staged_name(self) -> str:
        return (
            self.staged_as
            or re.sub(r"(?<=[a-z])(?=[A-Z])", "_", self.source_name).lower()
        )


class RawTable(Table):
    """The raw table for one accounting system entity. Its first column is the primary key."""

    def __init__(
        self, name: str, entity: str, *fields: Field, partition: str | None = None
    ):
        self.entity = entity
        self.fields = (
            *fields,
            Field("extractedAt", TIMESTAMP, required=True, in_json=False),
        )
        super().__init__(
            name, {field.name: field.type.sql_type for field in self.fields}, partition
        )

    def fields_among(self, columns: Collection[str]) -> list[Field]:
        return [field for field in self.fields if field.name in columns]


def _category_fields(staged_id_col: str) -> tuple[Field, ...]:
    return (
        Field("id", ID, required=True, staged_as=staged_id_col),
        Field("name", TEXT, 255, required=True),
        Field("defaultCategory", BOOLEAN),
        Field("parentName", TEXT, 255),
    )


_ADDRESS_FIELDS = (
    Field("street", TEXT, 255),
    Field("city", TEXT, 100),
    Field("province", TEXT, 100),
    Field("country", TEXT, 100),
    Field("zipCode", TEXT, 20),
)

CUSTOMER_CATEGORY = RawTable(
    "raw_customer_category",
    "customerCategory",
    *_category_fields("customer_category_id"),
)

ITEM_CATEGORY = RawTable(
    "raw_item_category", "itemCategory", *_category_fields("item_category_id")
)

BRANCH = RawTable(
    "raw_branch",
    "branch",
    Field("id", ID, required=True, staged_as="branch_id"),
    Field("name", TEXT, 255, required=True),
    *_ADDRESS_FIELDS,
)

WAREHOUSE = RawTable(
    "raw_warehouse",
    "warehouse",
    Field("id", ID, required=True, staged_as="warehouse_id"),
    Field("name", TEXT, 255, required=True, staged_as="warehouse_name"),
    *_ADDRESS_FIELDS,
    Field("pic", TEXT, 255),
    Field("scrapWarehouse", BOOLEAN),
    Field("suspended", BOOLEAN),
)

CUSTOMER = RawTable(
    "raw_customer",
    "customer",
    Field("id", ID, required=True, staged_as="customer_id"),
    Field("name", TEXT, 255, required=True, staged_as="customer_name"),
    Field("customerNo", TEXT, 100),
    Field("categoryName", TEXT, 255),
    Field("email", TEXT, 255),
    Field("mobilePhone", TEXT, 50),
    Field("workPhone", TEXT, 50),
    Field("npwpNo", TEXT, 50),
    Field("pkpNo", TEXT, 50),
    Field("billStreet", TEXT, 255, at="billAddress.street"),
    Field("billCity", TEXT, 100, at="billAddress.city"),
    Field("billProvince", TEXT, 100, at="billAddress.province"),
    Field("billCountry", TEXT, 100, at="billAddress.country"),
    Field("billZipCode", TEXT, 20, at="billAddress.zipCode"),
    Field("currencyCode", TEXT, 10, at="currency.code"),
    Field("termName", TEXT, 255, at="term.name"),
    Field("defaultIncTax", BOOLEAN),
    Field("customerLimitAge", BOOLEAN),
    Field("customerLimitAgeValue", INTEGER),
    Field("customerLimitAmount", BOOLEAN),
    Field("customerLimitAmountValue", AMOUNT),
    Field("priceCategoryName", TEXT, 255, at="priceCategory.name"),
    Field("discountCategoryName", TEXT, 255, at="discountCategory.name"),
    Field("branchId", ID),
    Field("branchName", TEXT, 255),
)

ITEM = RawTable(
    "raw_item",
    "item",
    Field("id", ID, required=True, staged_as="item_id"),
    Field("no", TEXT, 100, staged_as="item_number"),
    Field("name", TEXT, 255, required=True, staged_as="item_name"),
    Field("itemType", TEXT, 50, required=True),
    Field("itemCategoryName", TEXT, 255, at="itemCategory.name"),
    Field("upcNo", TEXT, 100),
    Field("unitPrice", AMOUNT),
    Field("vendorPrice", AMOUNT),
    Field("unit1Name", TEXT, 100, at="unit1.name", staged_as="unit_name"),
    Field("vendorUnitName", TEXT, 100, at="vendorUnit.name"),
    Field("defaultDiscount", TEXT, 50),
    Field("usePpn", BOOLEAN),
    Field("manageSN", BOOLEAN),
    Field("controlQuantity", BOOLEAN),
    Field("salesGlAccountNo", TEXT, 100, at="salesGlAccount.no"),
    Field("cogsGlAccountNo", TEXT, 100, at="cogsGlAccount.no"),
    Field("inventoryGlAccountNo", TEXT, 100, at="inventoryGlAccount.no"),
    Field("weight", AMOUNT),
    Field("notes", TEXT),
)

INVOICE = RawTable(
    "raw_invoice",
    "invoice",
    Field("invoiceId", ID, required=True, at="id"),
    Field("invoiceNumber", TEXT, 100, at="number"),
    Field("transDate", DAY_FIRST_DATE),
    Field("dueDate", DAY_FIRST_DATE),
    Field("shipDate", DAY_FIRST_DATE),
    Field("customerId", ID, at="customer.id"),
    Field("customerName", TEXT, 255, at="customer.name"),
    Field("subTotal", AMOUNT),
    Field("totalAmount", AMOUNT),
    Field("outstanding", AMOUNT),
    Field("status", TEXT, 50),
    Field("approvalStatus", TEXT, 50),
    Field("poNumber", TEXT, 100),
    Field("salesOrderId", ID),
    Field("deliveryOrderId", ID),
    Field("paymentTermId", ID, at="paymentTerm.id"),
    Field("paymentTermName", TEXT, 255, at="paymentTerm.name"),
    Field("currencyId", ID, at="currency.id"),
    Field("currencyCode", TEXT, 10, at="currency.code"),
    Field("rate", AMOUNT),
    Field("branchId", ID),
    Field("branchName", TEXT, 255),
    Field("invoiceAgeDays", INTEGER, in_json=False),
    Field("createdBy", TEXT, 255),
    Field("printedTime", DAY_FIRST_TIMESTAMP),
    partition=MONTH_COLUMN,
)

# JSON paths are relative to an element of the `detailItem` array. The invoice ID and number come from the header.
INVOICE_DETAIL = RawTable(
    "raw_invoice_detail",
    "invoiceDetail",
    Field("detailId", ID, required=True, at="id"),
    Field("invoiceId", ID, required=True, in_json=False),
    Field("invoiceNumber", TEXT, 100, in_json=False),
    Field("itemId", ID, at="item.id"),
    Field("itemNo", TEXT, 100, at="item.no"),
    Field("itemName", TEXT, 255, at="item.name"),
    Field("itemCategoryId", ID, at="item.itemCategoryId"),
    Field("quantity", AMOUNT),
    Field("unitId", ID, at="itemUnit.id"),
    Field("unitName", TEXT, 100, at="itemUnit.name"),
    Field("unitRatio", AMOUNT),
    Field("unitPrice", AMOUNT),
    Field("grossAmount", AMOUNT),
    Field("salesAmount", AMOUNT),
    Field("warehouseId", ID, at="warehouse.id"),
    Field("warehouseName", TEXT, 255, at="warehouse.name"),
    Field("salesOrderDetailId", ID),
    Field("deliveryOrderDetailId", ID),
    Field("seq", INTEGER),
    partition=MONTH_COLUMN,
)

MASTER_TABLES = (CUSTOMER_CATEGORY, CUSTOMER, WAREHOUSE, ITEM_CATEGORY, ITEM)
INVOICE_TABLES = (INVOICE, INVOICE_DETAIL)
EXTRACTED_TABLES = (*MASTER_TABLES, *INVOICE_TABLES)
# Branches are maintained manually and do not appear in any extract.
RAW_TABLES = (*EXTRACTED_TABLES, BRANCH)

EXTRACT_RUNS = Table(
    "extract_runs",
    {
        "run_id": "bigint",
        "run_kind": "string",
        "interval_start": "date",
        "interval_end": "date",
        "extracted_at": "timestamp_ntz",
    },
)

LIST_PAGES = Table(
    "list_pages",
    {
        "page_id": "bigint",
        "run_id": "bigint",
        "entity": "string",
        "listing_id": "bigint",
        "page_no": "int",
        "body": "string",
    },
)

INVOICE_DOCS = Table(
    "invoice_docs",
    {
        "response_id": "bigint",
        "run_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
)

LANDED_CSV = Table(
    "landed_csv",
    {
        "record_id": "bigint",
        "run_id": "bigint",
        "entity": "string",
        "csv_text": "string",
    },
)
