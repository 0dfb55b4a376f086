"""Tests for building, refreshing and publishing the star schema, and for the customer history table."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import assert_true, col, lit, year

from tallyhouse.ingest.responses import SavedResponses, read_master_snapshots
from tallyhouse.ingest.runs import BACKFILL, WEEKLY, list_runs
from tallyhouse.loading.invoices import Invoices, InvoiceStore
from tallyhouse.loading.warehouse import import_tables, create_scratch_copy
from tallyhouse.marts import history, star
from tallyhouse.marts.dimensions import derive_dimensions
from tallyhouse.marts.fact import build_fact_from_joined, sales_fact
from tallyhouse.marts.inferred import sales_by_member
from tallyhouse.marts.joined import JoinedLines
from tallyhouse.marts.refresh import refresh_fact
from tallyhouse.marts.star import StarSchema, build_marts, write_star
from tallyhouse.marts.tables import CUSTOMER_HISTORY, DIM_DATE, DIM_ITEM, FACT_SALES
from tallyhouse.periods import Period
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.tables import (
    CUSTOMER,
    EXTRACT_RUNS,
    INVOICE_DETAIL,
    INVOICE_TABLES,
    ITEM,
    MONTH_COLUMN,
)
from tests.support.builder import DatasetBuilder
from tests.support.compare import (
    AUDIT_TIMESTAMP_COLUMNS,
    assert_records_match,
    assert_rows_equal,
)
from tests.support.faults import stopped_at
from tests.support.model import ReferenceModel

YEAR = Period.parse("2026-01-01", "2026-12-31")
BUILT = datetime(2030, 6, 1, tzinfo=UTC)
REFRESHED = datetime(2031, 6, 1, tzinfo=UTC)


@pytest.fixture
def raw(dataset):
    builder = DatasetBuilder()
    builder.store(ITEM, 1, itemtype="GOODS")
    builder.store(CUSTOMER, 1, billcity="Port")
    builder.invoice(
        1,
        "2026-01-15",
        {"itemid": 1, "salesamount": "1"},
        customerid=1,
        duedate="2026-04-01",
    )
    builder.invoice(
        2,
        "2026-02-15",
        {"salesamount": "2"},
        {"salesamount": "3"},
        {"salesamount": "4"},
    )
    builder.invoice(3, "2205-01-01", {"salesamount": "5"})
    return dataset(builder)


@pytest.mark.parametrize("told_of_the_load", [True, False])
def test_fact_refresh_matches_full_rebuild_and_preserves_audit_timestamps(
    raw, dataset, told_of_the_load
):
    warehouse = create_scratch_copy(raw)
    build_marts(warehouse, warehouse, YEAR, BUILT)
    builder = DatasetBuilder()
    builder.invoice(2, "2026-02-15", {"salesamount": "2"}, {"salesamount": "30"})
    builder.invoice(3, "2206-01-01", {"salesamount": "5"})
    builder.invoice(4, "2026-02-16", {"salesamount": "6"})
    headers, lines = dataset(builder).read_all(*INVOICE_TABLES)
    affected_months = InvoiceStore(warehouse).replace_window(
        Period.parse("2026-02-01", "2026-02-28"), headers, lines
    )
    refresh_args = (affected_months, lines) if told_of_the_load else ()

    changes = refresh_fact(warehouse, *refresh_args, built_at=REFRESHED)

    assert_rows_equal(
        changes,
        [
            (202, "updated", 3, 30),
            (203, "deleted", 4, None),
            (401, "inserted", None, 6),
        ],
    )
    assert refresh_fact(warehouse, *refresh_args).isEmpty()
    fact = warehouse.stored(FACT_SALES).read()
    assert_rows_equal(
        fact.drop(*AUDIT_TIMESTAMP_COLUMNS),
        StarSchema.derived(warehouse, calendar=YEAR).fact.drop(
            *AUDIT_TIMESTAMP_COLUMNS
        ),
    )
    assert_rows_equal(
        fact.select("detail_nk", year("created_at"), year("updated_at")),
        [
            (101, 2030, 2030),
            (201, 2030, 2030),
            (202, 2030, 2031),
            (301, 2030, 2030),
            (401, 2031, 2031),
        ],
    )


def test_rebuild_overwrites_all_tables_and_is_visible_in_catalog(spark, raw, tmp_path):
    warehouse = Dataset(spark, tmp_path, catalog_prefix="east_")
    import_tables(raw, warehouse)
    build_marts(warehouse, warehouse, YEAR)
    assert spark.table("east_marts.fact_sales").count() == 5

    InvoiceStore(warehouse).purge(Period.parse("2026-02-01", "2026-02-28"))
    build_marts(warehouse, warehouse, Period.parse("2026-01-01", "2026-01-31"))

    for staging_prefix, marts_prefix in (("", ""), ("east_staging.", "east_marts.")):
        assert_rows_equal(
            spark.table(f"{marts_prefix}fact_sales").select("detail_nk"),
            [(101,), (301,)],
        )
        assert_rows_equal(
            spark.table(f"{staging_prefix}stg_invoice").select("invoice_id"),
            [(1,), (3,)],
        )
        assert spark.table(f"{marts_prefix}dim_date").count() == 31
    assert_rows_equal(
        spark.sql("SHOW PARTITIONS east_marts.fact_sales"),
        [(f"{MONTH_COLUMN}=202601",), (f"{MONTH_COLUMN}=220501",)],
    )


def test_failed_fact_build_preserves_existing_marts(spark, raw, dataset, monkeypatch):
    warehouse = dataset()
    import_tables(raw, warehouse)
    write_star(warehouse, warehouse, YEAR)

    def build_failing_fact(*args, **kwargs):
        return sales_fact(*args, **kwargs).filter(
            assert_true(col("detail_nk") != 202).isNull()
        )

    monkeypatch.setattr(star, "sales_fact", build_failing_fact)
    with pytest.raises(Exception, match="is not true"):
        write_star(warehouse, warehouse, Period.parse("2026-01-01", "2026-01-31"))

    reader_session = spark.newSession()
    assert [
        reader_session.table(f"marts.{name}").count()
        for name in ("dim_date", "fact_sales")
    ] == [365, 5]


def test_refresh_first_completes_interrupted_rebuild(raw):
    warehouse = create_scratch_copy(raw)
    with stopped_at(DIM_ITEM):
        write_star(warehouse, warehouse, YEAR)
    assert refresh_fact(warehouse).isEmpty()
    assert warehouse.read(FACT_SALES).count() == 5


def test_scratch_build_does_not_replace_warehouse_or_unrelated_catalog_tables(
    spark, raw, dataset
):
    write_star(raw, Dataset.in_scratch(spark, "trial", catalog_prefix=""), YEAR)
    write_star(raw, dataset(), Period.parse("2026-01-01", "2026-01-31"))
    spark.sql("CREATE DATABASE foreign_marts")
    spark.range(3).write.saveAsTable("foreign_marts.dim_item")

    for prefix in ("", "foreign_"):
        with pytest.raises(ValueError, match="another catalog prefix"):
            write_star(raw, Dataset.in_scratch(spark, "trial", prefix), YEAR)

    assert [
        spark.table(name).count()
        for name in ("marts.dim_date", "foreign_marts.dim_item")
    ] == [31, 3]


def test_inferred_members_use_latest_name_and_are_replaced_by_late_arriving_master_data(
    spark, dataset
):
    builder = DatasetBuilder()
    later_extract = {"extractedat": "2026-03-05 00:00:00"}
    builder.invoice(
        1,
        "2026-01-15",
        {"itemid": 7, "itemname": "newest", "salesamount": "1", **later_extract},
        customerid=9,
    )
    builder.invoice(
        2,
        "2026-01-16",
        {"itemid": 7, "itemname": "older"},
        {"itemid": 7, "salesamount": "2", **later_extract},
        {},
    )
    builder.invoice(3, None, branchid=4, branchname="first")
    builder.invoice(4, None, branchid=4, branchname="second ")
    builder.store(INVOICE_TABLES[1], 999, invoiceid=99, itemid=8, warehouseid=8)
    marts = dataset()
    write_star(dataset(builder), marts, YEAR, infer_members=True)

    inferred_rows = [
        ("customer", 9, None, True, 1, 1),
        ("branch", 4, "second ", True, 0, 0),
    ]
    assert_rows_equal(
        sales_by_member(marts).drop("id"),
        [*inferred_rows, ("item", 7, "newest", True, 3, 3)],
    )
    assert_rows_equal(
        marts.read(FACT_SALES).filter("item_id IS NULL").select("detail_nk"), [(203,)]
    )
    (placeholder,) = spark.table("marts.dim_item").filter("is_inferred").collect()

    builder.store(ITEM, 7, name="from the catalogue")
    write_star(dataset(builder), marts, YEAR)
    assert_rows_equal(
        sales_by_member(marts).drop("id"),
        [*inferred_rows, ("item", 7, "from the catalogue", False, 3, 3)],
    )
    assert_rows_equal(marts.read(DIM_ITEM).select("id"), [(placeholder.id,)])

    write_star(dataset(builder), marts, YEAR, infer_members=False)
    assert spark.table("marts.dim_item").columns == DIM_ITEM.columns
    assert spark.table("marts.dim_customer").isEmpty()


def test_fact_uses_surrogate_keys_from_current_dimension_rows_only(raw):
    items = derive_dimensions(raw, [DIM_ITEM])[DIM_ITEM]
    expired_items = items.withColumns({"id": lit("earlier"), "is_current": lit(False)})
    fact = sales_fact(
        *raw.read_all(*INVOICE_TABLES), {DIM_ITEM: items.unionByName(expired_items)}
    )
    assert_rows_equal(
        fact.filter("detail_nk = 101").select("item_id"), items.select("id")
    )


def test_sales_can_be_grouped_by_any_attributes_and_date_role(raw):
    sales = StarSchema.derived(raw).sales_by(
        ["customer.city AS town", "date.quarter", "item.item_type"], date_role="due"
    )
    assert sales.columns[:3] == ["town", "quarter", "item_type"]
    assert_rows_equal(
        sales,
        [("Port", 2, "GOODS", 1, None, None, 1), (None, None, None, 4, None, None, 14)],
    )


@pytest.mark.parametrize(
    ("attribute", "date_role"),
    [("supplier.city", "due"), ("year", "due"), ("date.year", "paid")],
)
def test_unknown_attribute_or_date_role_raises(raw, attribute, date_role):
    with pytest.raises(ValueError):
        StarSchema.derived(raw, ["due_date_id"]).sales_by([attribute], date_role)


def test_date_dimension_uses_sunday_based_weekdays_and_iso_weeks(raw):
    sunday = (
        derive_dimensions(raw, [DIM_DATE])[DIM_DATE]
        .filter(col("date_day") == date(2021, 1, 3))
        .first()
    )
    assert (
        sunday.day_of_week,
        sunday.iso_week_of_year,
        sunday.year,
        sunday.is_weekend,
    ) == (0, 202053, 2021, True)


def test_incremental_history_merge_is_idempotent_and_matches_full_build(
    spark, awkward_dir
):
    extracts = Dataset(spark, awkward_dir)
    warehouse = create_scratch_copy(extracts, [CUSTOMER])
    early_runs = list_runs(extracts.read(EXTRACT_RUNS), BACKFILL, WEEKLY)[:2]

    history.init_customer_history(warehouse, warehouse.read(CUSTOMER))
    history.merge_customer_snapshots(
        warehouse, SavedResponses(extracts, early_runs, [CUSTOMER]).batches()
    )
    history.update_customer_history(extracts, warehouse)
    history.merge_customer_snapshots(
        warehouse, read_master_snapshots(extracts, CUSTOMER)
    )

    assert_records_match(
        warehouse.read(CUSTOMER_HISTORY).drop("merged_run"),
        ReferenceModel(awkward_dir).customer_history(),
    )


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_fact_from_prejoined_lines_matches_fact_from_raw_tables(
    raw, dataset, broadcast_keys
):
    warehouse = create_scratch_copy(raw, INVOICE_TABLES)
    dimensions = derive_dimensions(raw, calendar=YEAR)
    joined_lines = JoinedLines(warehouse, broadcast_keys)
    assert joined_lines.read().count() == 5

    # Invoice 1 gains a line, 2 is deleted by the window overwrite, 3 gets a null date, 4 is new and 9 has no header.
    builder = DatasetBuilder()
    builder.store(INVOICE_DETAIL, 102, invoiceid=1, itemid=1)
    builder.invoice(3, None, {"salesamount": "50"}, customerid=1)
    builder.invoice(4, "2026-02-16", {"salesamount": "6"})
    builder.store(INVOICE_DETAIL, 901, invoiceid=9)
    window = Period.parse("2026-02-01", "2026-02-28")
    batch = Invoices(*dataset(builder).read_all(*INVOICE_TABLES))
    InvoiceStore(warehouse).replace_window(window, *batch)
    joined_lines.note_load(window, batch)

    fact_rows = build_fact_from_joined(
        joined_lines.read(), dimensions, BUILT, broadcast_keys
    ).collect()
    assert sorted(row.detail_nk for row in fact_rows) == [101, 102, 301, 401]
    assert_rows_equal(
        fact_rows, sales_fact(*warehouse.read_all(*INVOICE_TABLES), dimensions, BUILT)
    )
