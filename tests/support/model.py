"""An in-memory, record-at-a-time reference implementation of ingestion and loading in plain Python.

It shares only the column definitions with the library. Each public method named after a query returns the
expected rows for that query.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from functools import cached_property
from hashlib import md5
from itertools import count, pairwise
from typing import Any, NamedTuple

import pyarrow.parquet as pq

from tallyhouse.functions import values
from tallyhouse.sources import tables
from tallyhouse.sources.tables import (
    CUSTOMER,
    EXTRACTED_TABLES,
    INVOICE,
    INVOICE_DETAIL,
    ITEM,
    MASTER_TABLES,
    RawTable,
)

type Record = dict[str, Any]
type Stored = dict[RawTable, list[Record]]

UNPARSEABLE = object()
EXACT_DECIMAL_CONTEXT = Context(prec=1100, rounding=ROUND_HALF_UP)


def parse_value(raw: Any, value_type: values.ValueType) -> Any:
    """Parse a JSON value or CSV field: None if missing, UNPARSEABLE if invalid (None for lenient types)."""
    if raw is None or raw == "":
        return None
    fallback = None if value_type.lenient else UNPARSEABLE
    if isinstance(raw, dict | list):
        return fallback
    text = str(raw).lower() if isinstance(raw, bool) else str(raw)
    try:
        return _parse_text(text, value_type)
    except (ValueError, KeyError):
        return fallback


def _parse_text(text: str, value_type: values.ValueType) -> Any:
    def match_groups(pattern: str) -> tuple[str, ...]:
        if not (match := re.fullmatch(pattern, text, re.ASCII)):
            raise ValueError(text)
        return match.groups()

    def check_range(number: Any, low: Any, high: Any) -> Any:
        if not low <= number <= high:
            raise ValueError(text)
        return number

    if value_type is values.TEXT:
        return text
    if value_type is values.BOOLEAN:
        return {"true": True, "false": False}[text.lower()]
    if value_type in (values.ID, values.INTEGER):
        bound = 2**63 if value_type is values.ID else 2**31
        return check_range(
            int(match_groups(r"([-+]?\d+)(?:\.0+)?")[0]), -bound, bound - 1
        )
    if value_type is values.AMOUNT:
        (number,) = match_groups(r"([-+]?\d+(?:\.\d+)?(?:[eE][-+]?\d{1,3})?)")
        max_amount = Decimal("9999999999999999.999999")
        return check_range(
            Decimal(number).quantize(
                Decimal("0.000001"), context=EXACT_DECIMAL_CONTEXT
            ),
            -max_amount,
            max_amount,
        )
    if value_type is values.TIMESTAMP:
        return datetime.fromisoformat(
            *match_groups(r"(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d+)?)")
        )
    day, month, year, *time = map(
        int,
        match_groups(
            r"(\d\d?)/(\d\d?)/(\d{4})"
            + ("" if value_type is values.DAY_FIRST_DATE else r", (\d\d?):(\d\d?)")
        ),
    )
    return datetime(year, month, day, *time) if time else date(year, month, day)


def build_typed_row(table: RawTable, raw: Record, **overrides: Any) -> Record:
    """Parse the given raw values into a table row, listing unparseable columns under `unfit`."""
    parsed = {
        field.name: parse_value(raw[field.name], field.type)
        for field in table.fields
        if field.name in raw
    }
    invalid_columns = [name for name, value in parsed.items() if value is UNPARSEABLE]
    return {
        **parsed,
        **dict.fromkeys(invalid_columns),
        **overrides,
        "unfit": invalid_columns,
    }


def flatten(table: RawTable, record: Record, **overrides: Any) -> Record:
    def get_by_path(path: str) -> Any:
        value = record
        for key in path.split("."):
            value = value.get(key) if isinstance(value, dict) else None
        return value

    return build_typed_row(
        table,
        {
            field.name: get_by_path(field.json_path)
            for field in table.fields
            if field.in_json
        },
        **overrides,
    )


def parse_json(body: str | None) -> Any:
    try:
        return json.loads(body, parse_float=Decimal)
    except (TypeError, ValueError):
        return None


def split_csv(text: str) -> list[str] | None:
    """Split a CSV record into fields, or return None if its quoting is malformed."""
    fields, state = [""], "start"
    for character in text:
        if state == "quoted":
            if character == '"':
                state = "closed"
            else:
                fields[-1] += character
        elif character == ",":
            fields.append("")
            state = "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character in '"\r\n' or state == "closed":
            return None
        else:
            fields[-1] += character
            state = "plain"
    return None if state == "quoted" else fields


def count_violations(table: RawTable, rows: list[Record]) -> Record:
    key_counts = Counter(row[table.key] for row in rows if row[table.key] is not None)
    return {
        "missing_rows": sum(
            any(field.required and row[field.name] is None for field in table.fields)
            for row in rows
        ),
        "long_rows": sum(
            any(
                len(row[field.name] or "") > field.limit
                for field in table.fields
                if field.limit
            )
            for row in rows
        ),
        "unfit_rows": sum(bool(row["unfit"]) for row in rows),
        "repeated_keys": sum(occurrences > 1 for occurrences in key_counts.values()),
    }


def total(rows: list[Record], column: str) -> Decimal | None:
    amounts = [row[column] for row in rows if row[column] is not None]
    return sum(amounts) if amounts else None


def group_rows(rows: list[Record], *columns: str) -> dict[Any, list[Record]]:
    groups = defaultdict(list)
    for row in rows:
        key = tuple(row[column] for column in columns)
        groups[key if len(key) > 1 else key[0]].append(row)
    return groups


def in_interval(run: Record, day: date | None) -> bool:
    return day is not None and run["interval_start"] <= day <= run["interval_end"]


def fact_rows(stored: Stored) -> list[Record]:
    def surrogate_key(value: Any) -> str:
        return md5(str(value).encode()).hexdigest()

    def date_key(day: date | None) -> str | None:
        return (
            surrogate_key(day)
            if day and date(2010, 1, 1) <= day <= date(2110, 12, 30)
            else None
        )

    dim_keys = {
        table: {row["id"]: surrogate_key(row["id"]) for row in stored[table]}
        for table in (*MASTER_TABLES, tables.BRANCH)
    }
    headers = {header["invoiceid"]: header for header in stored[INVOICE]}
    return [
        {
            "id": surrogate_key(line["detailid"]),
            "detail_nk": line["detailid"],
            "inv_date_id": date_key(header["transdate"]),
            "due_date_id": date_key(header["duedate"]),
            "ship_date_id": date_key(header["shipdate"]),
            "item_id": dim_keys[ITEM].get(line["itemid"]),
            "customer_id": dim_keys[CUSTOMER].get(header["customerid"]),
            "branch_id": dim_keys[tables.BRANCH].get(header["branchid"]),
            "warehouse_id": dim_keys[tables.WAREHOUSE].get(line["warehouseid"]),
            "quantity": line["quantity"],
            "unit_ratio": line["unitratio"],
            "unit_price": line["unitprice"],
            "gross_amount": line["grossamount"],
            "sales_amount": line["salesamount"],
        }
        for line in stored[INVOICE_DETAIL]
        if (header := headers.get(line["invoiceid"]))
    ]


def with_line_summary(headers: list[Record], lines: list[Record]) -> list[Record]:
    lines_by_invoice = group_rows(lines, "invoiceid")
    return [
        {
            **header,
            "line_count": len(invoice_lines),
            "sales_amount": total(invoice_lines, "salesamount"),
        }
        for header in headers
        for invoice_lines in [lines_by_invoice[header["invoiceid"]]]
    ]


class Element(NamedTuple):
    page_id: int
    position: int
    value: Any


class ReferenceModel:
    """Computes the expected job outputs from the input tables in a folder."""

    def __init__(self, folder: str):
        self.folder = folder

    def read(self, table: tables.Table) -> list[Record]:
        return pq.read_table(f"{self.folder}/{table.name}.parquet").to_pylist()

    def stored(self) -> Stored:
        return {table: self.read(table) for table in tables.RAW_TABLES}

    def runs(self, *kinds: str) -> list[Record]:
        return sorted(
            (run for run in self.read(tables.EXTRACT_RUNS) if run["run_kind"] in kinds),
            key=lambda run: run["run_id"],
        )

    @cached_property
    def listings(self) -> list[Record]:
        results = []
        fetches = sorted(self.read(tables.LIST_PAGES), key=lambda page: page["page_id"])
        for listing_fetches in group_rows(
            fetches, "run_id", "entity", "listing_id"
        ).values():
            pages = {page["page_no"]: page for page in listing_fetches}
            elements = []
            for page_no in count(1):
                body = parse_json(pages[page_no]["body"]) if page_no in pages else None
                if page_no not in pages:
                    status = "gap"
                elif not isinstance(body, dict) or not isinstance(
                    body.get("d"), list | None
                ):
                    status = "corrupt"
                elif not body.get("d"):
                    status = "complete"
                else:
                    elements += [
                        Element(pages[page_no]["page_id"], *entry)
                        for entry in enumerate(body["d"], start=1)
                    ]
                    continue
                break
            records = [
                element.value for element in elements if isinstance(element.value, dict)
            ]
            ignored_pages = sum(number > page_no for number in pages)
            results.append(
                {
                    **listing_fetches[0],
                    "status": status,
                    "stop_page": page_no,
                    "ignored_pages": ignored_pages,
                    "elements": elements,
                    "records": records,
                }
            )
        return results

    @cached_property
    def responses(self) -> list[Record]:
        """Deduplicated responses in version order, with a parsed `header` and `lines` for valid invoice documents."""
        results = []
        for response in {
            row["response_id"]: row for row in self.read(tables.INVOICE_DOCS)
        }.values():
            body = parse_json(response["body"])
            body = body if isinstance(body, dict) else {}
            document = body["d"] if isinstance(body.get("d"), dict) else body
            header = flatten(INVOICE, document)
            if header["invoiceid"] is None:
                results.append({**response, "header": None})
                continue
            elements = (
                list(enumerate(document["detailItem"], start=1))
                if isinstance(document.get("detailItem"), list)
                else []
            )
            header_fields = {
                name: header[name]
                for name in ("invoiceid", "invoicenumber", "transdate")
            }
            lines = [
                flatten(INVOICE_DETAIL, line, position=position, **header_fields)
                for position, line in elements
                if isinstance(line, dict)
            ]
            invalid_positions = [
                position for position, line in elements if not isinstance(line, dict)
            ]
            parsed = {
                "document": document,
                "header": header,
                "lines": lines,
                "strays": invalid_positions,
            }
            results.append({**response, "invoiceid": header["invoiceid"], **parsed})
        return sorted(
            results, key=lambda response: (response["run_id"], response["response_id"])
        )

    @cached_property
    def documents(self) -> list[Record]:
        return [response for response in self.responses if response["header"]]

    @cached_property
    def latest(self) -> dict[int, Record]:
        return {document["invoiceid"]: document for document in self.documents}

    @cached_property
    def csv_records(self) -> list[Record]:
        """CSV records for known entities, with their `table` and, if well-formed, raw `texts` and a typed `row`."""
        tables_by_entity = {table.entity: table for table in EXTRACTED_TABLES}
        results = []
        for record in self.read(tables.LANDED_CSV):
            if table := tables_by_entity.get(record["entity"]):
                fields = split_csv(record["csv_text"]) or []
                raw = (
                    dict(zip(table.columns, fields, strict=True))
                    if len(fields) == len(table.columns)
                    else None
                )
                results.append(
                    {
                        **record,
                        "table": table,
                        "texts": raw,
                        "row": raw and build_typed_row(table, raw),
                    }
                )
        return results

    def listings_of(self, run: Record, table: RawTable) -> list[Record]:
        entity = "invoice" if table is INVOICE_DETAIL else table.entity
        return [
            listing
            for listing in self.listings
            if (listing["run_id"], listing["entity"]) == (run["run_id"], entity)
        ]

    def records_of(self, run: Record, table: RawTable) -> list[Record]:
        return [
            record
            for record in self.csv_records
            if (record["run_id"], record["table"]) == (run["run_id"], table)
        ]

    def batch(self, run: Record, table: RawTable) -> list[Record]:
        if run["run_kind"] == "manual":
            return [
                record["row"] for record in self.records_of(run, table) if record["row"]
            ]
        metadata = {"run_id": run["run_id"], "extractedat": run["extracted_at"]}
        records = [
            record
            for listing in self.listings_of(run, table)
            for record in listing["records"]
        ]
        if table in MASTER_TABLES:
            return [flatten(table, record, **metadata) for record in records]
        run_docs = {
            document["invoiceid"]: document
            for document in self.documents
            if document["run_id"] == run["run_id"]
        }
        listed_docs = [
            run_docs[key]
            for record in records
            if (key := parse_value(record.get("id"), values.ID)) in run_docs
        ]
        if table is INVOICE_DETAIL:
            return [
                {**line, **metadata}
                for document in listed_docs
                for line in document["lines"]
            ]
        headers = [document["header"] for document in listed_docs]
        extract_date = run["extracted_at"].date()
        return [
            {
                **header,
                **metadata,
                "invoiceagedays": header["transdate"]
                and (extract_date - header["transdate"]).days,
            }
            for header in headers
        ]

    def is_whole(self, run: Record, table: RawTable) -> bool:
        if run["run_kind"] == "manual":
            return all(record["row"] for record in self.records_of(run, table))
        return {listing["status"] for listing in self.listings_of(run, table)} == {
            "complete"
        }

    def is_valid(self, run: Record, *raw_tables: RawTable) -> bool:
        return all(
            self.is_whole(run, table)
            and not any(count_violations(table, self.batch(run, table)).values())
            for table in raw_tables
        )

    def refresh_masters(self, stored: Stored, run: Record) -> bool:
        if valid := self.is_valid(run, *MASTER_TABLES):
            stored.update({table: self.batch(run, table) for table in MASTER_TABLES})
        return valid

    def replace_window(self, stored: Stored, run: Record) -> bool:
        if not self.is_valid(run, INVOICE, INVOICE_DETAIL):
            return False
        window_headers = [
            header
            for header in stored[INVOICE]
            if in_interval(run, header["transdate"])
        ]
        ids_to_delete = {
            header["invoiceid"] for header in window_headers + self.batch(run, INVOICE)
        }
        merged = {
            table: [
                row for row in stored[table] if row["invoiceid"] not in ids_to_delete
            ]
            + self.batch(run, table)
            for table in (INVOICE, INVOICE_DETAIL)
        }
        if len({line["detailid"] for line in merged[INVOICE_DETAIL]}) < len(
            merged[INVOICE_DETAIL]
        ):
            return False
        stored.update(merged)
        return True

    def append(self, stored: Stored, run: Record) -> list[Record]:
        report = []
        for group in [*([table] for table in MASTER_TABLES), [INVOICE, INVOICE_DETAIL]]:
            batches = {table: self.batch(run, table) for table in group}
            colliding_keys = {
                table: {row[table.key] for row in batches[table]}
                & {row[table.key] for row in stored[table]}
                for table in group
            }
            accepted = self.is_valid(run, *group) and not any(colliding_keys.values())
            for table in group:
                stored[table] = stored[table] + (batches[table] if accepted else [])
                counts = {
                    "batch_rows": len(batches[table]),
                    "colliding_keys": len(colliding_keys[table]),
                    "stored_rows": len(stored[table]),
                }
                report.append(
                    {
                        "table": table,
                        "entity": table.entity,
                        "status": "loaded" if accepted else "failed",
                        **counts,
                    }
                )
        return report

    def extract(self, table: RawTable) -> list[Record]:
        complete_runs = [
            run for run in self.runs("backfill", "weekly") if self.is_whole(run, table)
        ]
        return [
            {**row, "entity": table.entity}
            for run in complete_runs
            for row in self.batch(run, table)
        ]

    def snapshots(self, table: RawTable) -> list[tuple[Record | None, list[Record]]]:
        valid_runs = [
            run for run in self.runs("backfill", "weekly") if self.is_valid(run, table)
        ]
        return [
            (None, self.read(table)),
            *((run, self.batch(run, table)) for run in valid_runs),
        ]

    def extract_customers(self) -> list[Record]:
        return self.extract(CUSTOMER)

    def extract_items(self) -> list[Record]:
        return self.extract(ITEM)

    def extract_warehouses(self) -> list[Record]:
        return self.extract(tables.WAREHOUSE)

    def extract_categories(self) -> list[Record]:
        return self.extract(tables.CUSTOMER_CATEGORY) + self.extract(
            tables.ITEM_CATEGORY
        )

    def extract_invoice_headers(self) -> list[Record]:
        return self.extract(INVOICE)

    def extract_invoice_lines(self) -> list[Record]:
        return self.extract(INVOICE_DETAIL)

    def scan_pages(self) -> list[Record]:
        return [
            {
                **listing,
                "element_count": len(listing["elements"]),
                "record_count": len(listing["records"]),
            }
            for listing in self.listings
        ]

    def missing_invoice_documents(self) -> list[Record]:
        listed = Counter(
            (listing["run_id"], key)
            for listing in self.listings
            for record in listing["records"]
            if listing["entity"] == "invoice"
            and isinstance(key := parse_value(record.get("id"), values.ID), int)
        )
        fetched = Counter(
            (document["run_id"], document["invoiceid"]) for document in self.documents
        )
        return [
            {
                "run_id": key[0],
                "invoice_id": key[1],
                "problem": problem,
                "times_listed": listed[key],
                "document_count": fetched[key],
            }
            for key in listed | fetched
            if not (listed[key] == 1 and fetched[key])
            for problem in [
                (
                    "no_document"
                    if not fetched[key]
                    else "not_listed" if not listed[key] else "listed_again"
                )
            ]
        ]

    def split_bad_records(self) -> list[Record]:
        rejects = [
            ("record", element.page_id, element.position, listing["run_id"])
            for listing in self.listings
            for element in listing["elements"]
            if not isinstance(element.value, dict)
        ]
        rejects += [
            ("invoice", row["response_id"], 0, row["run_id"])
            for row in self.responses
            if not row["header"]
        ]
        rejects += [
            ("line", row["response_id"], position, row["run_id"])
            for row in self.documents
            for position in row["strays"]
        ]
        return [
            dict(zip(("kind", "source_id", "position", "run_id"), reject, strict=True))
            for reject in rejects
        ]

    def validate_batches(self) -> list[Record]:
        return [
            {
                "run_id": run["run_id"],
                "entity": table.entity,
                "listings": len(self.listings_of(run, table)),
                "broken_listings": sum(
                    listing["status"] != "complete"
                    for listing in self.listings_of(run, table)
                ),
                "batch_rows": len(self.batch(run, table)),
                **count_violations(table, self.batch(run, table)),
                "passed": self.is_valid(run, table),
            }
            for run in self.runs("backfill", "weekly")
            for table in EXTRACTED_TABLES
        ]

    def schema_drift(self) -> list[Record]:
        json_types = {
            dict: "object",
            list: "array",
            str: "string",
            bool: "boolean",
            type(None): "null",
        }
        counts: Counter = Counter()

        def visit(run_id: int, entity: str, path: str, value: Any) -> None:
            counts[run_id, entity, path, json_types.get(type(value), "number")] += 1
            for key, member in value.items() if isinstance(value, dict) else ():
                visit(run_id, entity, f"{path}.{key}", member)
            for element in value if isinstance(value, list) else ():
                visit(run_id, entity, f"{path}[]", element)

        mapped_paths = {
            table.entity: [field.json_path for field in table.fields if field.in_json]
            for table in EXTRACTED_TABLES
        }
        mapped_paths["invoice"] += [
            f"detailItem[].{path}" for path in mapped_paths["invoiceDetail"]
        ]
        master_listings = [
            listing
            for listing in self.listings
            if listing["entity"] in {t.entity for t in MASTER_TABLES}
        ]
        records = [
            (listing["run_id"], listing["entity"], record)
            for listing in master_listings
            for record in listing["records"]
        ]
        records += [
            (document["run_id"], "invoice", document["document"])
            for document in self.documents
        ]
        for run_id, entity, record in records:
            for key, value in record.items():
                visit(run_id, entity, key, value)
        first_runs = {key[1:]: key[0] for key in sorted(counts, reverse=True)}
        return [
            {
                "run_id": run_id,
                "entity": entity,
                "path": path,
                "json_type": json_type,
                "value_count": value_count,
                "first_run_id": first_runs[entity, path, json_type],
                "mapped": any(
                    f"{source}.".startswith((f"{path}.", f"{path}["))
                    for source in mapped_paths[entity]
                ),
            }
            for (run_id, entity, path, json_type), value_count in counts.items()
        ]

    def read_landing_csv(self) -> list[Record]:
        return [
            {**record, **record["row"]}
            for record in self.csv_records
            if record["table"] is ITEM and record["row"]
        ]

    def coerce_temporal(self) -> list[Record]:
        temporal_columns = (
            "transdate",
            "duedate",
            "shipdate",
            "printedtime",
            "extractedat",
        )
        return [
            {
                **record,
                **record["row"],
                "unparsed": sum(
                    record["texts"][name] != "" and record["row"][name] is None
                    for name in temporal_columns
                ),
            }
            for record in self.csv_records
            if record["table"] is INVOICE and record["row"]
        ]

    def conform_violations(self) -> list[Record]:
        violations = [
            {**record, "column_name": "*", "rule": "malformed"}
            for record in self.csv_records
            if not record["row"]
        ]
        for record in self.csv_records:
            for field in record["table"].fields if record["row"] else ():
                text = record["texts"][field.name]
                rules = {
                    "required": field.required and text == "",
                    "length": field.limit and len(text) > field.limit,
                    "type": field.name in record["row"]["unfit"],
                }
                violations += [
                    {**record, "column_name": field.name, "rule": rule}
                    for rule, violated in rules.items()
                    if violated
                ]
        return violations

    def duplicate_keys(self) -> list[Record]:
        stored_keys = {
            (table, row[table.key])
            for table, rows in self.stored().items()
            for row in rows
        }
        key_counts = Counter(
            (row["run_id"], row["table"], row["row"][row["table"].key])
            for row in self.csv_records
            if row["row"]
        )
        return [
            {
                "run_id": run_id,
                "entity": table.entity,
                "key_value": key,
                "batch_count": occurrences,
                "is_stored": (table, key) in stored_keys,
            }
            for (run_id, table, key), occurrences in key_counts.items()
            if key is not None and (occurrences > 1 or (table, key) in stored_keys)
        ]

    def weekly_run(self) -> list[Record]:
        stored = self.stored()
        run = self.runs("weekly")[0]
        return (
            fact_rows(stored)
            if self.refresh_masters(stored, run) and self.replace_window(stored, run)
            else []
        )

    def weekly_run_via_csv(self) -> list[Record]:
        return self.weekly_run()

    def weekly_catch_up(self) -> list[Record]:
        stored, log = self.stored(), []
        for run in self.runs("weekly"):
            load_status = {
                "masters_loaded": self.refresh_masters(stored, run),
                "invoices_loaded": self.replace_window(stored, run),
            }
            tables_by_metric = {
                "customer_rows": CUSTOMER,
                "item_rows": ITEM,
                "invoice_rows": INVOICE,
                "line_rows": INVOICE_DETAIL,
            }
            facts = fact_rows(stored)
            mart_stats = {
                "fact_rows": len(facts),
                "fact_sales_amount": total(facts, "sales_amount"),
            }
            row_counts = {
                name: len(stored[table]) for name, table in tables_by_metric.items()
            }
            log.append(
                {
                    **run,
                    **load_status,
                    **row_counts,
                    **(
                        mart_stats
                        if all(load_status.values())
                        else dict.fromkeys(mart_stats)
                    ),
                }
            )
        return log

    def backfill(self) -> list[Record]:
        stored = {table: [] for table in EXTRACTED_TABLES}
        amount_columns = {
            CUSTOMER: "customerlimitamountvalue",
            ITEM: "unitprice",
            INVOICE: "totalamount",
            INVOICE_DETAIL: "salesamount",
        }
        report = self.append(stored, self.runs("backfill")[0])
        for entry in report:
            table = entry["table"]
            keys = [row[table.key] for row in stored[table]]
            amount = (
                total(stored[table], amount_columns[table])
                if table in amount_columns
                else None
            )
            entry.update(
                min_id=min(keys, default=None),
                max_id=max(keys, default=None),
                amount=amount,
            )
        return report

    def backfill_append(self) -> list[Record]:
        stored = self.stored()
        return [
            {**entry, "attempt": attempt}
            for attempt in (1, 2)
            for entry in self.append(stored, self.runs("backfill")[0])
        ]

    def publish_catalog(self) -> list[Record]:
        def month_start(day: date | None) -> date | None:
            return (
                day.replace(day=1)
                if day and date(2010, 1, 1) <= day <= date(2110, 12, 30)
                else None
            )

        def summarize_catalog(build: int) -> list[Record]:
            row_counts = {
                f"staging.stg_{table.name[4:]}": len(rows)
                for table, rows in stored.items()
            }
            for master in ("branch", "warehouse", "customer", "item"):
                row_counts[f"marts.dim_{master}"] = row_counts[f"staging.stg_{master}"]
            row_counts["marts.dim_date"] = (date(2110, 12, 31) - date(2010, 1, 1)).days
            months = {
                header["invoiceid"]: month_start(header["transdate"])
                for header in stored[INVOICE]
            }
            matched_lines = [
                line for line in stored[INVOICE_DETAIL] if line["invoiceid"] in months
            ]
            by_month = group_rows(
                [
                    {**line, "month": months[line["invoiceid"]]}
                    for line in matched_lines
                ],
                "month",
            )
            rows = [
                (name, None, row_count, None)
                for name, row_count in row_counts.items()
                if row_count
            ]
            rows += [
                ("marts.fact_sales", month, len(lines), total(lines, "salesamount"))
                for month, lines in by_month.items()
            ]
            columns = (
                "build",
                "table_name",
                "month_start",
                "row_count",
                "sales_amount",
            )
            return [dict(zip(columns, (build, *row), strict=True)) for row in rows]

        stored = self.stored()
        first_build = summarize_catalog(1)
        for run in self.runs("backfill")[:1]:
            appended = dict(stored)
            self.append(appended, run)
            stored.update(
                {table: appended[table] for table in (INVOICE, INVOICE_DETAIL)}
            )
        return first_build + summarize_catalog(2)

    def incremental_load(self) -> list[Record]:
        stored = self.stored()
        for run in self.runs("weekly"):
            self.replace_window(stored, run)
        return with_line_summary(stored[INVOICE], stored[INVOICE_DETAIL])

    def load_masters(self) -> list[Record]:
        stored = self.stored()
        for run in self.runs("manual"):
            self.refresh_masters(stored, run)
        code_columns = {
            CUSTOMER: "customerno",
            ITEM: "upcno",
            tables.WAREHOUSE: "zipcode",
        }
        amount_columns = {CUSTOMER: "customerlimitamountvalue", ITEM: "unitprice"}
        return [
            {
                **row,
                "entity": table.entity,
                "code": row.get(code_columns.get(table)),
                "amount": row.get(amount_columns.get(table)),
            }
            for table in MASTER_TABLES
            for row in stored[table]
        ]

    def load_invoice_window(self) -> list[Record]:
        stored = self.stored()
        for run in self.runs("manual"):
            self.replace_window(stored, run)
        headers = group_rows(stored[INVOICE], "invoiceid")
        lines = group_rows(stored[INVOICE_DETAIL], "invoiceid")
        null_row = dict.fromkeys(INVOICE.columns + INVOICE_DETAIL.columns)
        return [
            {
                **null_row,
                **line,
                "extractedat": None,
                **header,
                "has_header": bool(header),
            }
            for invoiceid in {*headers, *lines}
            for header in headers[invoiceid] or [{}]
            for line in lines[invoiceid] or [{}]
        ]

    def upsert_invoices(self) -> list[Record]:
        headers, lines = self.read(INVOICE), self.read(INVOICE_DETAIL)
        stored_ids = {header["invoiceid"] for header in headers}
        headers = [
            {**header, "action": "kept"}
            for header in headers
            if header["invoiceid"] not in self.latest
        ]
        lines = [line for line in lines if line["invoiceid"] not in self.latest]
        for invoiceid, document in self.latest.items():
            headers.append(
                {
                    **document["header"],
                    "action": "updated" if invoiceid in stored_ids else "inserted",
                }
            )
            lines += document["lines"]
        return with_line_summary(headers, lines)

    def window_changes(self) -> list[Record]:
        stored = {header["invoiceid"]: header for header in self.read(INVOICE)}
        changes = []
        for run in (
            run
            for run in self.runs("manual")
            if self.is_valid(run, INVOICE, INVOICE_DETAIL)
        ):
            batch = {header["invoiceid"]: header for header in self.batch(run, INVOICE)}
            for invoiceid in stored | batch:
                old, new = stored.get(invoiceid, {}), batch.get(invoiceid, {})
                if not old or not new:
                    change = (
                        "late"
                        if new
                        else "deleted" if in_interval(run, old["transdate"]) else None
                    )
                elif old["transdate"] != new["transdate"]:
                    change = "redated"
                else:
                    change = (
                        "edited"
                        if any(
                            old[name] != new[name]
                            for name in (
                                "customerid",
                                "status",
                                "totalamount",
                                "outstanding",
                            )
                        )
                        else None
                    )
                if change:
                    dates = {
                        "old_date": old.get("transdate"),
                        "new_date": new.get("transdate"),
                    }
                    totals = {
                        "old_total": old.get("totalamount"),
                        "new_total": new.get("totalamount"),
                    }
                    changes.append(
                        {
                            "run_id": run["run_id"],
                            "invoiceid": invoiceid,
                            "change": change,
                            **dates,
                            **totals,
                        }
                    )
        return changes

    def master_changes(self) -> list[Record]:
        changes = []
        for table in tables.MASTER_TABLES:
            snapshots = [
                {row["id"]: row for row in rows} for _, rows in self.snapshots(table)
            ]
            old, new = snapshots[0], snapshots[-1]
            for key, row in (old | new).items():
                base_row = {
                    "entity": table.entity,
                    "id": key,
                    "name": row["name"],
                    "changed_columns": None,
                }
                if key not in old or key not in new:
                    changes.append(
                        {**base_row, "change": "added" if key in new else "removed"}
                    )
                elif changed_columns := [
                    column
                    for column in table.columns[:-1]
                    if old[key][column] != row[column]
                ]:
                    changes.append(
                        {
                            **base_row,
                            "change": "edited",
                            "changed_columns": ",".join(changed_columns),
                        }
                    )
        return changes

    def fact_sales(self) -> list[Record]:
        return fact_rows(self.stored())

    def fact_sales_refresh(self) -> list[Record]:
        stored = self.stored()
        before = {row["detail_nk"]: row for row in fact_rows(stored)}
        for run in self.runs("manual")[:1]:
            self.replace_window(stored, run)
        after = {row["detail_nk"]: row for row in fact_rows(stored)}
        return [
            {
                "detail_nk": key,
                "change": (
                    "updated" if old and new else "inserted" if new else "deleted"
                ),
                "old_sales_amount": old.get("sales_amount"),
                "new_sales_amount": new.get("sales_amount"),
            }
            for key in before | after
            if (old := before.get(key, {})) != (new := after.get(key, {}))
        ]

    def customer_history(self) -> list[Record]:
        tracked_columns = {
            "customer_name": "name",
            "category_name": "categoryname",
            "city": "billcity",
            "term_name": "termname",
        }
        history, current, versions = [], {}, Counter()
        for run, rows in self.snapshots(CUSTOMER):
            snapshot = {row["id"]: row for row in rows}
            for key, version in list(current.items()):
                if key not in snapshot or any(
                    version[name] != snapshot[key][source]
                    for name, source in tracked_columns.items()
                ):
                    current.pop(key).update(
                        end_date=run["extracted_at"].date(), is_current=False
                    )
            for key in snapshot.keys() - current.keys():
                versions[key] += 1
                validity = {
                    "effective_date": snapshot[key]["extractedat"],
                    "end_date": None,
                    "is_current": True,
                }
                current[key] = {
                    "customer_nk": key,
                    "version": versions[key],
                    **validity,
                }
                current[key].update(
                    {
                        name: snapshot[key][source]
                        for name, source in tracked_columns.items()
                    }
                )
                history.append(current[key])
        return history

    def lines_at_list_price(self) -> list[Record]:
        item_history = sorted(
            (row for _, rows in self.snapshots(ITEM) for row in rows),
            key=lambda row: row["extractedat"],
        )
        observations = group_rows(item_history, "id")
        results = []
        for line in (
            line for document in self.latest.values() for line in document["lines"]
        ):
            candidates = [
                row
                for row in observations[line["itemid"]]
                if line["transdate"] and row["extractedat"].date() <= line["transdate"]
            ]
            as_of_row = candidates[-1] if candidates else {}
            results.append(
                {
                    **line,
                    "list_price": as_of_row.get("unitprice"),
                    "observed_at": as_of_row.get("extractedat"),
                }
            )
        return results

    def staging_views(self) -> list[Record]:
        return [
            {
                "view_name": table.name.replace("raw_", "stg_"),
                "position": position,
                "column_name": field.staged_name,
                "row_count": len(rows),
                "filled_rows": len(non_null_values),
                "distinct_values": len(set(non_null_values)),
            }
            for table, rows in self.stored().items()
            for position, field in enumerate(table.fields, start=1)
            for non_null_values in [
                [row[field.name] for row in rows if row[field.name] is not None]
            ]
        ]

    def stream_master_refresh(self) -> list[Record]:
        return self.snapshots(CUSTOMER)[-1][1]

    def stream_invoice_lines(self) -> list[Record]:
        return [
            {**document, **line}
            for document in self.documents
            for line in document["lines"]
        ]

    def stream_customer_balances(self) -> list[Record]:
        accounts = group_rows(
            [document["header"] for document in self.latest.values()],
            "customerid",
            "currencycode",
        )
        return [
            {
                **headers[0],
                "invoice_count": len(headers),
                "open_invoices": sum(
                    (header["outstanding"] or 0) > 0 for header in headers
                ),
                "total_amount": total(headers, "totalamount") or 0,
                "outstanding": total(headers, "outstanding") or 0,
            }
            for headers in accounts.values()
        ]

    def stream_status_changes(self) -> list[Record]:
        changes = []
        for versions in group_rows(self.documents, "invoiceid").values():
            for previous, current in pairwise(versions):
                old, new = previous["header"], current["header"]
                if old["status"] != new["status"]:
                    outstanding_change = (
                        None
                        if None in (old["outstanding"], new["outstanding"])
                        else new["outstanding"] - old["outstanding"]
                    )
                    changes.append(
                        {
                            **current,
                            "old_status": old["status"],
                            "new_status": new["status"],
                            "outstanding_change": outstanding_change,
                        }
                    )
        return changes
