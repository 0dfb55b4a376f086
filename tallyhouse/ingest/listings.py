"""Paginated listings: select valid pages, check completeness and extract records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    size,
    when,
    zeroifnull,
)

from tallyhouse.functions.values import ID
from tallyhouse.functions.variants import (
    array_at,
    is_object,
    array_shape_at,
    non_objects_at,
    text_at,
)
from tallyhouse.ingest.bodies import BODY_PATH, parse_bodies
from tallyhouse.ingest.quarantine import to_quarantine_rows
from tallyhouse.operators.frames import (
    with_column_computed_once,
    repartition_small_scan,
)
from tallyhouse.operators.joins import join_aggregate
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import INVOICE

LISTING_KEY_COLUMNS = ["run_id", "entity", "listing_id"]

_ELEMENTS_PATH = f"{BODY_PATH}.d"


class Listings:
    """Paginated listings reconstructed from saved pages.

    Only the latest fetch of each page number is used. A listing is read from page 1 up to its stop page: the
    first page that is empty (`complete`), missing (`gap`) or unparseable (`corrupt`). Stop pages are computed
    from one small metadata row per page, so page bodies are parsed once and never grouped or sorted.
    """

    def __init__(self, pages: DataFrame):
        self._pages = materialize(
            parse_bodies(repartition_small_scan(pages, "page_id")).drop("body")
        )
        page_states = materialize(_get_page_states(self._pages))
        stop_pages = (
            page_states.filter("state <> 'filled'")
            .groupBy(*LISTING_KEY_COLUMNS)
            .agg(
                min_by("state", "page_no").alias("status"),
                F.min("page_no").alias("stop_page"),
            )
        )
        self._slots = materialize(
            join_aggregate(page_states, stop_pages, LISTING_KEY_COLUMNS)
        )

    def summary(self) -> DataFrame:
        """Return each listing's status and stop page, with counts of elements and records before it and pages after."""
        is_before_stop = col("page_no") < col("stop_page")
        record_count = col("elements") - zeroifnull(array_size("strays"))
        return self._slots.groupBy(
            *LISTING_KEY_COLUMNS,
            "status",
            col("stop_page").cast("int").alias("stop_page"),
        ).agg(
            F.sum(when(is_before_stop, col("elements")).otherwise(0)).alias(
                "element_count"
            ),
            F.sum(when(is_before_stop, record_count).otherwise(0)).alias(
                "record_count"
            ),
            count(when(col("page_no") > col("stop_page"), col("page_id"))).alias(
                "ignored_pages"
            ),
        )

    def stops(self) -> DataFrame:
        """Return one row per listing with its `status`."""
        return self._slots.filter("page_no = stop_page").select(
            *LISTING_KEY_COLUMNS, "status"
        )

    def read_page_ids(self) -> DataFrame:
        """Return the `page_id` of the latest fetch of each page before its listing's stop page."""
        return self._read_slots().select("page_id")

    def records(self, entity: str | None = None) -> DataFrame:
        """Return each object before the stop page as `record` with its run, entity and page, optionally for one entity."""
        entity_filter = col("entity") == entity if entity else lit(True)
        valid_pages = self._pages.filter(entity_filter).join(
            self._read_slots().filter(entity_filter), "page_id", "left_semi"
        )
        element = explode(array_at("json", _ELEMENTS_PATH)).alias("record")
        return valid_pages.select("run_id", "entity", "page_id", element).filter(
            is_object("record")
        )

    def invoice_ids(self) -> DataFrame:
        """Return the non-null `invoiceid` of every listed invoice record, keeping duplicates."""
        return (
            self.records(INVOICE.entity)
            .withColumn("id_text", text_at("record", "$.id"))
            .select("run_id", "page_id", ID.read("id_text").alias("invoiceid"))
            .filter("invoiceid IS NOT NULL")
        )

    def rejects(self) -> DataFrame:
        """Return quarantine rows for the non-object elements before each stop page."""
        non_objects = self._read_slots().select("run_id", "page_id", inline("strays"))
        return to_quarantine_rows(non_objects, "record", "page_id", "text", "position")

    def _read_slots(self) -> DataFrame:
        return self._slots.filter("page_no < stop_page")


def _get_page_states(pages: DataFrame) -> DataFrame:
    """Return one row per fetched or expected page number, with the state of its latest fetch."""
    is_empty = isnotnull("json") & (
        isnotnull("d") | isnull(text_at("json", _ELEMENTS_PATH))
    )
    fetches = with_column_computed_once(
        pages, "d", array_shape_at("json", _ELEMENTS_PATH)
    ).select(
        *LISTING_KEY_COLUMNS,
        "page_id",
        col("page_no").cast("bigint").alias("fetched_no"),
        when(size("d") > 0, "filled")
        .when(is_empty, "complete")
        .otherwise("corrupt")
        .alias("state"),
        size("d").alias("elements"),
        non_objects_at("json", _ELEMENTS_PATH).alias("strays"),
    )
    # For each fetch, expect its own page, the next page and page 1. An expected page with no fetch is a gap.
    expected_pages = fetches.selectExpr(
        "*", "explode(array(fetched_no, fetched_no + 1, 1)) AS page_no"
    ).filter("page_no >= 1")
    fetched_page_id = expr("if(page_no = fetched_no, page_id, NULL)")
    return expected_pages.groupBy(*LISTING_KEY_COLUMNS, "page_no").agg(
        F.max(fetched_page_id).alias("page_id"),
        coalesce(max_by("state", fetched_page_id), lit("gap")).alias("state"),
        max_by("elements", fetched_page_id).alias("elements"),
        max_by("strays", fetched_page_id).alias("strays"),
    )
