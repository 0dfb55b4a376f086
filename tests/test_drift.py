"""Tests for profiling the fields of saved responses to detect schema drift."""

from tallyhouse.ingest.drift import profile_fields
from tallyhouse.sources.tables import INVOICE_DOCS, LIST_PAGES
from tests.support.builder import DatasetBuilder
from tests.support.compare import assert_rows_equal


def profile_extracts(extracts):
    return profile_fields(*extracts.read_all(LIST_PAGES, INVOICE_DOCS))


def test_reports_field_renames_and_type_changes_with_first_run_id(dataset):
    builder = DatasetBuilder()
    builder.listing(
        1, "item", [{"unitPrice": 1.5, "unit1": {"name": "box"}}, "no record"]
    )
    builder.page(2, "item", 1, [{"unitPrice": "1.5", "unit1": {"Name": None}}] * 2)
    builder.page(2, "item", 3, [{"after": "the gap"}])
    assert_rows_equal(
        profile_extracts(dataset(builder)).drop("entity"),
        [
            (1, "unitPrice", "number", 1, 1, True),
            (1, "unit1", "object", 1, 1, True),
            (1, "unit1.name", "string", 1, 1, True),
            (2, "unitPrice", "string", 2, 2, True),
            (2, "unit1", "object", 2, 1, True),
            (2, "unit1.Name", "null", 2, 2, False),
        ],
    )


def test_keys_are_unescaped_and_duplicate_keys_and_responses_count_once(dataset):
    builder = DatasetBuilder()
    body = r'{"d": {"id": 1, "a": {"lost": 1}, "a": {"b": true}, "a.b": false, "detailItem": [[1e999]]}, "s": 1}'
    builder.response(1, body, copies=3)
    builder.response(1, '{"id": 1.5, "no": "document"}')
    assert_rows_equal(
        profile_extracts(dataset(builder)).select(
            "path", "json_type", "value_count", "mapped"
        ),
        [
            ("id", "number", 1, True),
            ("a", "object", 1, False),
            ("a.b", "boolean", 2, False),
            ("detailItem", "array", 1, True),
            ("detailItem[]", "array", 1, True),
            ("detailItem[][]", "number", 1, False),
        ],
    )


def test_profiles_values_nested_beyond_parser_depth_limits(dataset):
    depth, builder = 12_000, DatasetBuilder()
    builder.response(
        1,
        '{"id": 1, "x": '
        + "[" * depth
        + r'{"k": 0, "k" : "a\"]", "": null}'
        + "]" * depth
        + "}",
    )
    scalars_df = (
        profile_extracts(dataset(builder))
        .filter("json_type NOT IN ('array', 'object')")
        .select("path", "json_type")
    )
    nested_path = "x" + "[]" * depth
    assert_rows_equal(
        scalars_df,
        [("id", "number"), (f"{nested_path}.k", "string"), (f"{nested_path}.", "null")],
    )
