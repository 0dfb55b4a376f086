"""A small dataset consisting entirely of edge cases.

All data is synthetic, including the contact details and the intentionally malformed JSON
and CSV.
"""

from __future__ import annotations

from datetime import date, timedelta
from random import Random

from tallyhouse.sources import tables
from tallyhouse.sources.tables import CUSTOMER, INVOICE, INVOICE_DETAIL, ITEM
from tests.support.builder import DatasetBuilder, document

SPECIAL_CHARS_TEXT = ' "Ünï, \\"\r\n\U0001f9fe\r0042 '
EDGE_CASE_DATES = (
    None,
    "2009-12-31",
    "2010-01-01",
    "2110-12-30",
    "2110-12-31",
    "2205-03-14",
    "1066-10-14",
    "2025-12-31",
    "2026-03-01",
)
AMOUNTS = (
    None,
    "0",
    "0.000001",
    "0.000010",
    "-0.000030",
    "1",
    "3",
    "9.000001",
    "-12.5",
    "99.99",
    "123456.654321",
)


def build_edge_case_dataset() -> DatasetBuilder:
    builder = DatasetBuilder()
    _add_master_rows(builder, Random(1))
    _add_invoice_rows(builder, Random(2))
    _add_valid_runs(builder)
    _add_invalid_runs(builder)
    _add_landed_csv(builder)
    return builder


def _add_master_rows(builder: DatasetBuilder, rng: Random) -> None:
    choice = rng.choice
    chain = [(f"level {depth}", f"level {depth + 1}") for depth in range(9)]
    hierarchy = [
        ("A", "B"),
        ("B", "C"),
        ("C", "A"),
        ("A", "level 0"),
        ("a", None),
        ("Self", "Self"),
        ("B ", "No row"),
        *chain,
    ]
    for key, (name, parent) in enumerate(hierarchy, start=1):
        builder.store(tables.ITEM_CATEGORY, key, name=name, parentname=parent)
        if key % 2:
            builder.store(tables.CUSTOMER_CATEGORY, key, name=name, parentname=parent)
    for key in (1, 2, 3, 5):
        builder.store(
            tables.BRANCH,
            key,
            name=choice(["North", "South"]),
            zipcode=choice([None, "00101", ""]),
        )
        builder.store(
            tables.WAREHOUSE,
            key,
            suspended=choice([None, True, False]),
            scrapwarehouse=choice([None, True, False]),
        )
    for key in (*range(7), 1234567):
        category = choice([None, "A", "a", "B ", "Self", "Unknown", "level 4"])
        attrs = {"useppn": choice([None, True, False]), "notes": SPECIAL_CHARS_TEXT}
        builder.store(
            ITEM,
            key,
            itemcategoryname=category,
            unitprice=choice(AMOUNTS),
            vendorprice=choice(AMOUNTS),
            **attrs,
        )
    for key in range(40):
        builder.store(
            CUSTOMER,
            key,
            categoryname=choice([None, "A", "a", "A ", ""]),
            billprovince=choice([None, "East", "West"]),
            email=choice(
                [
                    None,
                    "",
                    "  ",
                    "000",
                    "É@shop.example",
                    "é@shop.example",
                    f" Buyer{key // 2}@shop.example",
                    f"buyer{key // 2}@SHOP.example ",
                ]
            ),
            mobilephone=choice(
                [
                    None,
                    "-",
                    "00-00",
                    f"0555-{(key + 1) // 2}",
                    f"(0555) {(key + 1) // 2}",
                    f"555{(key + 1) // 2}",
                ]
            ),
            npwpno=choice([None, None, "0.000", f"0555{key // 3}"]),
            termname=choice(
                [
                    None,
                    "Net 30",
                    "Net 007",
                    "Net 0",
                    "net 30",
                    "Net 30 ",
                    "Net 1000",
                    "Net 30\n",
                    "Net ٣",
                ]
            ),
            customerlimitamount=choice([None, True, True, False]),
            customerlimitamountvalue=choice(AMOUNTS),
            customerlimitage=choice([None, True, True, False]),
            customerlimitagevalue=choice([None, 0, 400]),
            branchid=choice([None, 1, 2, 99]),
        )


def _add_invoice_rows(builder: DatasetBuilder, rng: Random) -> None:
    choice = rng.choice

    def sample_date() -> str | None:
        return (
            choice(EDGE_CASE_DATES)
            if rng.random() < 0.15
            else str(date(2024, 11, 1) + timedelta(days=rng.randrange(480)))
        )

    for key in range(1000, 1240):
        lines = [
            {
                "itemid": choice([None, 99, 1, 1, 1, *range(7)]),
                "warehouseid": choice([None, 1, 2, 3, 77]),
                "unitid": choice([None, 1]),
                "seq": choice([None, 0, -3, 1, 2, 3, 5, 15]),
                "unitratio": choice([None, "1", "1", "0.5", "12"]),
                **{
                    column: choice(AMOUNTS)
                    for column in (
                        "quantity",
                        "unitprice",
                        "grossamount",
                        "salesamount",
                    )
                },
            }
            for _ in range(choice([0, 1, 2, 4, 8, 14]))
        ]
        builder.invoice(
            key,
            sample_date(),
            *lines,
            invoicenumber=choice(
                [
                    None,
                    "DRAFT",
                    f"A-{key}",
                    f"A-0{key}",
                    f"a-{key}",
                    f"{key}",
                    f"A-{key}\n",
                    f"B{key:019d}",
                    f"7/{key:018d}",
                ]
            ),
            duedate=sample_date(),
            shipdate=choice(
                [
                    None,
                    "2009-12-31",
                    "2110-12-31",
                    "2025-06-01",
                    "2025-06-08",
                    "2025-07-20",
                ]
            ),
            customerid=choice(
                [None, 777, 1, 1, 1, rng.randrange(30), rng.randrange(30)]
            ),
            customername=choice([None, "name 1", SPECIAL_CHARS_TEXT, ""]),
            branchid=choice([None, 1, 1, 1, 2, 3, 4, 99]),
            currencycode=choice([None, "KRZ", "KRZ", "krz"]),
            status=choice([None, "PAID", "PAID ", "OPEN", "PARTIAL", "Partial"]),
            rate=choice([None, "0", "-1", "1", "1", "0.5", "3.546301"]),
            printedtime=choice(
                [None, "2025-03-09 02:30:00.000001", "2025-11-02 01:30:00"]
            ),
            **{
                column: choice(AMOUNTS)
                for column in ("subtotal", "totalamount", "outstanding")
            },
        )

    line_a = {"itemid": 1, "quantity": "2", "unitprice": None}
    line_b = {"itemid": 1, "quantity": None, "unitprice": "2"}
    near_duplicates = [
        ("01", line_a, line_b),
        ("08", line_b, line_a),
        ("08", line_b, line_a),
        ("16", line_a, line_b),
        ("16", line_a, line_a),
        ("17", line_b, line_b),
    ]
    for key, (day_of_month, *lines) in enumerate(near_duplicates, start=1):
        builder.invoice(
            key,
            f"2025-05-{day_of_month}",
            *lines,
            customerid=2,
            totalamount=f"999999999999.99999{key}",
            currencycode="BIG",
        )
    builder.invoice(
        10,
        "2023-04-10",
        {"grossamount": "5.01", "salesamount": "5.010001"},
        subtotal="5",
        totalamount="5",
    )
    builder.invoice(11, None, {"salesamount": "1"})
    builder.invoice(12, "2005-01-01", {"salesamount": "1"})
    for key, invoiceid in enumerate([20, 20, 21, 22, 23], start=90):
        builder.store(
            INVOICE_DETAIL,
            key,
            invoiceid=invoiceid,
            itemid=1,
            quantity="1",
            salesamount="7",
        )


def _add_valid_runs(builder: DatasetBuilder) -> None:
    def make_customer(key: object, city: str) -> dict:
        return {"id": key, "name": f"name {key}", "billAddress": {"city": city}}

    def make_item(price: object) -> dict:
        return {
            "id": 1,
            "name": "Pan",
            "itemType": "GOODS",
            "unitPrice": price,
            "notes": SPECIAL_CHARS_TEXT,
            "unit1": [],
            "no": 42,
            "upcNo": True,
        }

    builder.run(1, "backfill", "2023-01-01", "2023-12-31", at="2026-02-28 23:00:00")
    builder.masters(
        1,
        customer=[make_customer(500, "Old")],
        item=[make_item("1.0000005")],
        warehouse=[],
        itemCategory=None,
    )
    builder.invoices(
        1,
        document(20, "1/2/2023", 2001),
        document(0, None, 2002),
        document("30.0", "31/02/2023"),
    )

    builder.run(2, "weekly", "2025-05-04", "2025-05-11")
    large_limit_page = (
        '{"d": [{"id": 9007199254740993, "name": "[x]", "name": "{y}", '
        '"customerLimitAmountValue": 123456789012.123456}]}'
    )
    builder.masters(2, customer=None, item=[make_item(None)])
    builder.page(2, "customer", 1, "<html>busy</html>")
    builder.listing(
        2,
        "customer",
        [
            make_customer(500, "New"),
            7,
            None,
            [],
            {"id": "2", "name": "\U0001f9fe" * 255, "billAddress": "-"},
        ],
        large_limit_page,
    )
    builder.page(2, "customer", 5, [make_customer(500, "Stale"), 7])
    builder.page(2, "customer", 1, '{"d": null}', listing_id=2)
    mixed_lines = [
        None,
        {"id": 4001, "seq": "2.0", "quantity": "-0.0000005", "item": {"id": "1"}},
        "x",
        {"id": 4002, "item": 3},
    ]
    builder.response(
        2,
        document(
            40, "5/5/2025", 4009, status="OPEN", outstanding=5, customer={"id": 1}
        ),
        copies=3,
    )
    builder.invoices(
        2,
        document(
            40, "05/03/2026", detailItem=mixed_lines, status="PAID", outstanding=0
        ),
        document(11, "6/5/2025", 1101),
        document(21, None, 201),
    )

    builder.run(3, "weekly", "2023-04-09", "2023-04-16")
    builder.masters(3, customer=[], item=[make_item(1e2)])
    builder.invoices(3)

    builder.run(4, "weekly", "2025-05-11", "2025-05-18")
    builder.masters(4, customer=[make_customer(500, "New"), make_customer(1, "")])
    builder.invoices(
        4, document(41, "12/5/2025", 101, status="", printedTime="12/5/2025, 9:5")
    )

    builder.run(8, "weekly", "2025-05-04", "2025-05-11")
    builder.masters(
        8,
        customer=[make_customer(500, "New")],
        warehouse=[{"id": 1, "name": "Yard", "suspended": "TRUE", "scrapWarehouse": 0}],
    )
    builder.listing(
        8, "invoice", [{"id": 40}, {"id": 404}, {"id": None}, {"ID": 41}, {"id": "x"}]
    )
    builder.response(
        8,
        {
            "s": True,
            "d": document(
                40,
                "02/03/2026",
                4001,
                status="PAID ",
                currency={"code": "KRZ"},
                printedTime="1/1/2026, 24:00",
            ),
        },
    )
    builder.response(1, document(40, None, status=None, totalAmount="-3"))


def _add_invalid_runs(builder: DatasetBuilder) -> None:
    builder.run(5, "weekly", "2025-06-01", "2025-06-08")
    invalid_customer = {
        "id": 2**63,
        "name": {"first": "x"},
        "customerLimitAgeValue": 2**31,
        "customerLimitAmountValue": "1,5",
        "defaultIncTax": "yes",
    }
    builder.masters(
        5,
        customer=[
            invalid_customer,
            {"id": 3, "name": "x" * 256},
            {"id": 3.0, "name": ""},
            {"id": 1.5, "name": "x", "email": []},
        ],
    )
    builder.listing(5, "invoice", [{"id": 50}, {"id": "50"}, {"id": 51}])
    builder.response(
        5,
        document(
            50,
            "0/0/0000",
            5001,
            None,
            number="N" * 101,
            rate="9999999999999999.9999995",
        ),
    )
    builder.response(
        5,
        document(
            51, "1/1/0000", detailItem={"id": 1}, dueDate={"day": 1}, shipDate=20250601
        ),
    )
    for body in (
        None,
        "",
        "[]",
        "null",
        '{"id": 50, "deta',
        '{"id": 50} trailing',
        '{"id": 50},{"id": 51}',
        '{"d": {}, "id": 50}',
        '{"id": true}',
    ):
        builder.response(5, body, copies=2)
    builder.response(5, '{"d": ["failed"], "id": 52}')

    builder.run(6, "weekly", "2025-06-08", "2025-06-15")
    builder.page(6, "customer", 1, [{"id": 1, "name": "Cut off"}])
    builder.page(6, "item", 2, [])
    builder.page(6, "warehouse", 1, '{"d": ""}')
    builder.page(6, "itemCategory", 1, '{"d": {}}')
    builder.page(6, "customerCategory", 1, "[]")
    builder.page(6, "Customer", 1, [1])
    builder.page(6, "invoice", 1, [{"id": 60}, 0])
    builder.page(6, "invoice", 2, None)
    builder.page(6, "invoice", 2**31 - 1, [])
    builder.response(6, document(60, "9/6/2025", 6001))

    builder.run(7, "Weekly", "2020-01-01", "2030-01-01")
    builder.masters(7)
    builder.invoices(
        7,
        document(
            40, "28/2/2026", 7001, status="OPEN", outstanding="2.5", customer={"id": 2}
        ),
    )


def _add_landed_csv(builder: DatasetBuilder) -> None:
    quoted = '"' + SPECIAL_CHARS_TEXT.replace('"', '""') + '"'

    builder.run(9, "manual", "2025-05-01", "2025-05-08")
    builder.csv(
        9,
        ITEM,
        "1.0",
        notes=quoted,
        upcno="007",
        unitprice="1e-06",
        useppn="True",
        no='""',
        name=" #\\N ",
    )
    builder.csv(
        9,
        ITEM,
        2,
        notes='"' + 'long, ""text""\n' * 5000 + '"',
        extractedat="2026-03-09 01:02:03.1234567",
    )
    builder.csv(
        9,
        CUSTOMER,
        1,
        customerno="0001",
        customerlimitamountvalue="999999999999.999999",
    )
    builder.csv(
        9,
        INVOICE,
        1,
        transdate="1/5/2025",
        customerid="2.0",
        totalamount="999999999999.999991",
        printedtime='"1/5/2025, 7:03"',
    )
    builder.csv(9, INVOICE, 2, transdate="08/05/2025", customerid=2, status="PAID")
    builder.csv(9, INVOICE, 12, transdate="1/2/2005")
    builder.csv(
        9,
        INVOICE,
        22,
        transdate="2025-05-02",
        duedate="05/02/26",
        printedtime="not printed",
    )
    builder.csv(9, INVOICE_DETAIL, 101, invoiceid=1, itemid=1, quantity=2)
    builder.csv(9, INVOICE_DETAIL, 102, invoiceid=2, salesamount=4)
    builder.csv(9, INVOICE_DETAIL, 1201, invoiceid=12, salesamount=1)
    for key, invoiceid in ((9001, 10), (9002, 3), (9003, 23), (9004, 999)):
        builder.csv(9, INVOICE_DETAIL, key, invoiceid=invoiceid, salesamount=6)

    builder.run(10, "manual", "2023-04-01", "2023-04-30")
    for text in (
        '1,"open',
        "",
        '1,a"b,,,2026-03-10 00:00:00',
        '1,"a"b,,,2026-03-10 00:00:00',
        "1,a\nb,,,2026-03-10 00:00:00",
        "1,a,,,,",
    ):
        builder.csv_text(10, "itemCategory", text)
        builder.csv_text(10, "item", text)
    builder.csv_text(10, "Item", "not a known entity")

    builder.run(11, "manual", "2024-01-01", "2026-12-31")
    for key in (12, "12.0", "", "twelve"):
        builder.csv(
            11,
            INVOICE,
            key,
            currencycode="ELEVEN CHAR",
            status=" " * 50,
            rate="n/a",
            extractedat="2026-03-11T00:00:00",
        )
        builder.csv(
            11,
            ITEM,
            key,
            name="",
            useppn="maybe",
            weight="10000000000000000",
            extractedat="",
        )

    builder.run(12, "manual", "2025-01-01", "2025-01-31")
    builder.csv(12, INVOICE, 70, transdate="2/1/2025")
    builder.csv(12, INVOICE_DETAIL, 401, invoiceid=70)
