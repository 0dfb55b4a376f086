"""Property-based tests of the parsers against the Python reference model. Each example is a batch of cases."""

import json
from decimal import Decimal

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from tallyhouse.functions.values import (
    AMOUNT,
    INTEGER,
    DAY_FIRST_DATE,
    DAY_FIRST_TIMESTAMP,
    ID,
)
from tallyhouse.ingest import documents
from tallyhouse.ingest.records import split_records
from tallyhouse.operators.frames import create_local_df
from tallyhouse.sources.csv_files import read_csv, write_csv
from tallyhouse.sources.tables import INVOICE_DOCS, ITEM_CATEGORY, LANDED_CSV
from tests.support.compare import assert_rows_equal
from tests.support.model import UNPARSEABLE, parse_value, split_csv

# Each example triggers Spark jobs, so limit the number of examples and disable shrinking.
large_batch_settings = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)


def batches_of(strategy):
    return st.lists(strategy, min_size=120, max_size=120)


csv_fields = st.text(
    ',"\r\n\\ a#\t\x00\N{ZERO WIDTH NO-BREAK SPACE}\N{LINE SEPARATOR}\N{RECEIPT}',
    max_size=4,
)
numbers = st.text("0159.-+e ", max_size=6) | st.integers(-(2**64), 2**64).map(str)
days = st.from_regex(
    r"[0-3]?[0-9]/[01]?[0-9]/(1582|1900|2024|26)(, [0-2]?[0-9]:[0-6]?[0-9])?",
    fullmatch=True,
)
amounts = st.decimals(
    Decimal("-9999999999999999.999999"), Decimal("9999999999999999.999999"), places=6
)


@large_batch_settings
@given(
    batches_of(st.lists(st.text(',"\r\n\\ a', max_size=3), min_size=5, max_size=5)),
    st.booleans(),
)
def test_split_records_matches_reference_model(spark, records, quoted):
    csv_texts = [
        ",".join(
            '"' + text.replace('"', '""') + '"' if quoted else text for text in row
        )
        for row in records
    ]
    rows = [(key, 1, ITEM_CATEGORY.entity, text) for key, text in enumerate(csv_texts)]
    valid_df = split_records(
        create_local_df(spark, rows, LANDED_CSV.schema), ITEM_CATEGORY
    ).filter("NOT malformed")
    expected = [
        (text, *fields)
        for text in csv_texts
        if len(fields := split_csv(text) or []) == 5
    ]
    assert_rows_equal(
        [(row.csv_text, *row.fields) for row in valid_df.collect()], expected
    )


@large_batch_settings
@given(batches_of(st.tuples(*[csv_fields] * 5)))
def test_csv_round_trip_preserves_special_characters(spark, tmp_path_factory, records):
    landing_dir = str(tmp_path_factory.mktemp("landing"))
    schema = ", ".join(f"{column} string" for column in ITEM_CATEGORY.columns)
    write_csv(create_local_df(spark, records, schema), landing_dir)
    actual = [
        [text or "" for text in row.fields]
        for row in read_csv(spark, landing_dir, ITEM_CATEGORY).collect()
    ]
    assert_rows_equal(actual, records)


@large_batch_settings
@given(batches_of(numbers | days))
def test_value_parsing_matches_reference_model(spark, texts):
    value_types = (ID, INTEGER, AMOUNT, DAY_FIRST_DATE, DAY_FIRST_TIMESTAMP)
    df = create_local_df(spark, [(text,) for text in texts], "text string")
    reference_rows = (
        (text, *(parse_value(text, value_type) for value_type in value_types))
        for text in texts
    )
    expected = [
        [None if value is UNPARSEABLE else value for value in row]
        for row in reference_rows
    ]
    assert_rows_equal(
        df.select("text", *(value_type.read("text") for value_type in value_types)),
        expected,
    )


@large_batch_settings
@given(batches_of(st.tuples(amounts, st.text(min_size=1, max_size=5))))
def test_document_parsing_preserves_decimal_precision_and_text(spark, cases):
    responses = [
        (
            key,
            1,
            None,
            f'{{"id": {key}, "totalAmount": {amount:f}, "status": {json.dumps(status)}}}',
        )
        for key, (amount, status) in enumerate(cases)
    ]
    parsed_df = documents.parse_responses(
        create_local_df(spark, responses, INVOICE_DOCS.schema)
    )
    assert_rows_equal(
        documents.flatten_headers(parsed_df, keep=[]).select("totalamount", "status"),
        cases,
    )
