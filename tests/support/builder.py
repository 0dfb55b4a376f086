"""Helpers for building small Parquet test datasets."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.functions.values import TEXT
from tallyhouse.sources import tables
from tallyhouse.sources.tables import RawTable, Table

ALL_TABLES = (
    *tables.RAW_TABLES,
    tables.EXTRACT_RUNS,
    tables.LIST_PAGES,
    tables.INVOICE_DOCS,
    tables.LANDED_CSV,
)
STORED_AT = "2026-02-28 23:00:00"

_TYPES = {
    "bigint": (pa.int64(), int),
    "int": (pa.int32(), int),
    "string": (pa.string(), str),
    "boolean": (pa.bool_(), bool),
    "decimal(22,6)": (pa.decimal128(22, 6), Decimal),
    "date": (pa.date32(), lambda value: date.fromisoformat(str(value))),
    "timestamp_ntz": (
        pa.timestamp("us"),
        lambda value: datetime.fromisoformat(str(value)),
    ),
}


def build_arrow_table(table: Table, rows: Iterable[Mapping[str, Any]]) -> pa.Table:
    """Cast rows to the table's schema. Dates and decimals may be strings; omitted columns are null."""
    typed_rows = [
        {
            name: None if value is None else _TYPES[table.types[name]][1](value)
            for name, value in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(
        typed_rows,
        pa.schema([(name, _TYPES[dtype][0]) for name, dtype in table.types.items()]),
    )


class DatasetBuilder:
    """Accumulates rows for the raw and extract tables, then writes them as a Parquet dataset."""

    def __init__(self) -> None:
        self.rows: dict[Table, list[dict[str, Any]]] = defaultdict(list)
        self._ids = count(1)

    def store(self, table: RawTable, key: int, **columns: Any) -> None:
        """Add a row to a raw table. Required text columns and `extractedat` get defaults if omitted."""
        self.rows[table].append(
            {table.key: key, **_make_default_values(table, key), **columns}
        )

    def invoice(
        self,
        invoiceid: int,
        transdate: str | None,
        *lines: Mapping[str, Any],
        **columns: Any,
    ) -> None:
        """Add a raw invoice header and its lines, keyed by `invoiceid * 100` plus the 1-based line number."""
        self.store(tables.INVOICE, invoiceid, transdate=transdate, **columns)
        for line_no, line in enumerate(lines, start=1):
            self.store(
                tables.INVOICE_DETAIL,
                invoiceid * 100 + line_no,
                invoiceid=invoiceid,
                **line,
            )

    def run(
        self, run_id: int, run_type: str, start: str, end: str, at: str | None = None
    ) -> None:
        extracted_at = at or f"2026-03-{run_id:02d} 22:00:00.25"
        self._add(tables.EXTRACT_RUNS, run_id, run_type, start, end, extracted_at)

    def page(
        self, run_id: int, entity: str, page_no: int, body: Any, listing_id: int = 1
    ) -> None:
        """Add an API list page. A list is serialized as JSON under the `d` key; a string or None is stored as is."""
        text = json.dumps({"d": body}) if isinstance(body, list) else body
        self._add(
            tables.LIST_PAGES,
            next(self._ids),
            run_id,
            entity,
            listing_id,
            page_no,
            text,
        )

    def listing(
        self, run_id: int, entity: str, *pages: Any, listing_id: int = 1
    ) -> None:
        """Add the given pages, followed by the empty page that ends pagination."""
        for page_no, body in enumerate([*pages, []], start=1):
            self.page(run_id, entity, page_no, body, listing_id)

    def masters(self, run_id: int, **records_by_entity: list[Any] | None) -> None:
        """Add listings for all five master tables. Omitted entities get one default record; None skips the entity."""
        for table in tables.MASTER_TABLES:
            records = records_by_entity.get(
                table.entity,
                [
                    {
                        "id": 1,
                        "name": f"{table.entity} of run {run_id}",
                        "itemType": "GOODS",
                    }
                ],
            )
            if records is not None:
                self.listing(run_id, table.entity, records)

    def response(self, run_id: int, body: Any, copies: int = 1) -> None:
        """Add an invoice API response. A dict is serialized as JSON; a string or None is stored as is."""
        response_id = next(self._ids)
        text = json.dumps(body) if isinstance(body, dict) else body
        for _ in range(copies):
            self._add(
                tables.INVOICE_DOCS,
                response_id,
                run_id,
                f"2026-{response_id % 3 + 3:02d}-{run_id:02d} 21:00:00",
                text,
            )

    def invoices(self, run_id: int, *documents: Mapping[str, Any]) -> None:
        """Add a listing of the invoice IDs and an API response for each document."""
        self.listing(run_id, "invoice", [{"id": doc["id"]} for doc in documents])
        for doc in documents:
            self.response(run_id, doc)

    def csv(self, run_id: int, table: RawTable, key: Any, **raw_values: Any) -> None:
        """Add a landed CSV record. Values are not escaped, so the caller must quote them where needed."""
        fields = {table.key: key, **_make_default_values(table, key), **raw_values}
        self.csv_text(
            run_id,
            table.entity,
            ",".join(str(fields.get(column, "")) for column in table.columns),
        )

    def csv_text(self, run_id: int, entity: str, text: str) -> None:
        self._add(tables.LANDED_CSV, next(self._ids), run_id, entity, text)

    def write(self, output_dir: Path) -> str:
        output_dir.mkdir(parents=True, exist_ok=True)
        for table in ALL_TABLES:
            pq.write_table(
                build_arrow_table(table, self.rows[table]),
                output_dir / f"{table.name}.parquet",
            )
        return str(output_dir)

    def _add(self, table: Table, *row: Any) -> None:
        self.rows[table].append(dict(zip(table.columns, row, strict=True)))


def document(
    invoiceid: Any, transdate: str | None, *line_ids: int, **overrides: Any
) -> dict[str, Any]:
    """Build an invoice API payload with one default line per line ID. `transdate` is in day/month/year format."""
    lines = [
        {"id": line_id, "item": {"id": 1}, "quantity": 1, "salesAmount": 10}
        for line_id in line_ids
    ]
    return {"id": invoiceid, "transDate": transdate, "detailItem": lines, **overrides}


def _make_default_values(table: RawTable, key: Any) -> dict[str, str]:
    defaults = {
        field.name: f"{field.name} {key}"
        for field in table.fields
        if field.required and field.type is TEXT
    }
    return {**defaults, "extractedat": STORED_AT}
