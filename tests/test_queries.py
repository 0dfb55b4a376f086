"""Test every query that has an exact result against its reference SQL or the Python reference model."""

import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext, suppress
from functools import cache

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.catalog import discover_queries, read_reference_sql
from tests.support.catalog import own_catalog
from tests.support.compare import (
    AUDIT_TIMESTAMP_COLUMNS,
    assert_rows_equal,
    get_physical_plan,
    connect_duckdb,
)
from tests.support.model import ReferenceModel

QUERIES = discover_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if read_reference_sql(query)
]
QUERIES_WITH_MODEL = [name for name in QUERIES if hasattr(ReferenceModel, name)]
DATASETS = ["awkward", "sample", "empty", "odd"]
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|BatchEvalPython|collect_list|collect_set"
)
# The only Python UDF allowed is the fallback parser for response bodies that Spark's parser rejects.
PYTHON_UDF_PATTERN = re.compile(r"EvalPython \[(?!_parse_beyond_limits)")

get_reference_model = cache(ReferenceModel)


def assert_scalable_plan(df):
    plan = get_physical_plan(df)
    assert not UNSCALABLE_OPERATOR_PATTERN.findall(plan) + PYTHON_UDF_PATTERN.findall(
        plan
    )


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield (schema, rows) futures for the selected cases, run concurrently because one query leaves cores idle.

    Also check the physical plan of each result and of every table written while computing it.
    """
    original_write = DataFrameWriter.parquet

    def write_with_plan_check(writer, *args, **kwargs):
        assert_scalable_plan(writer._df)
        original_write(writer, *args, **kwargs)

    def run_query(name, data_dir):
        with own_catalog(spark) if name == "publish_catalog" else nullcontext():
            result_df = QUERIES[name](spark.newSession(), data_dir)
        assert_scalable_plan(result_df)
        return result_df.schema, result_df.collect()

    futures, pool = {}, ThreadPoolExecutor(6)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_with_plan_check)
        for case in (
            item.callspec.params
            for item in request.session.items
            if "results" in item.fixturenames
        ):
            with suppress(pytest.skip.Exception):
                data_dir = request.getfixturevalue(f"{case['data']}_dir")
                futures[case["name"], case["data"]] = pool.submit(
                    run_query, case["name"], data_dir
                )
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", DATASETS)
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, results, name, data):
    expected = (
        connect_duckdb(request.getfixturevalue(f"{data}_dir"))
        .sql(read_reference_sql(QUERIES[name]))
        .to_arrow_table()
    )
    schema, rows = results[name, data].result()
    assert (
        schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )
    assert_rows_equal(rows, [row.values() for row in expected.to_pylist()])


@pytest.mark.parametrize("data", DATASETS)
@pytest.mark.parametrize("name", QUERIES_WITH_MODEL)
def test_query_matches_reference_model(request, results, name, data):
    expected = getattr(
        get_reference_model(request.getfixturevalue(f"{data}_dir")), name
    )()
    schema, rows = results[name, data].result()
    columns = [
        column for column in schema.names if column not in AUDIT_TIMESTAMP_COLUMNS
    ]
    assert_rows_equal(
        *(
            [[row[column] for column in columns] for row in records]
            for records in (rows, expected)
        )
    )


def test_only_approximate_and_ml_queries_lack_reference_results():
    inexact_queries = {
        name
        for name, query in QUERIES.items()
        if name.startswith("approx_") or ".learning." in query.__module__
    }
    assert set(QUERIES) - {*QUERIES_WITH_SQL, *QUERIES_WITH_MODEL} == inexact_queries
