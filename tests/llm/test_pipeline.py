"""Test the pipeline stages end to end, and every query on empty tables."""

from inspect import getmembers, isfunction
from pathlib import Path

import pytest

import corpus_pipeline
from tallyhouse.llm import queries
from tallyhouse.llm.quotations import link_conversations
from tallyhouse.llm.storage import keeps_only_result, store
from tallyhouse.operators.frames import create_local_df
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    read_table_rows,
    split_words,
    write_table,
)
from tests.support.compare import to_multiset

QUERIES = [
    query
    for _, query in getmembers(queries, isfunction)
    if query.__module__ == queries.__name__
]


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty_corpus")
    write_table(
        folder,
        "documents",
        [],
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )
    write_table(folder, "pages", [], "page_id bigint, url string, html string")
    write_table(folder, "benchmark", [], "item_id bigint, text string")
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text", "lang", "source")
    rows += [
        *rows[:30],
        *(
            (*row, None, None)
            for row in make_edge_case_rows(5000, " ".join(reversed(rows[0][1].split())))
        ),
    ]
    docs_df = documents(spark, rows)
    snapshots = [docs_df.collect()]
    for _, stage in corpus_pipeline.STAGES:
        docs_df = store(stage(spark, docs_df, sample_dir))
        snapshots.append(docs_df.collect())
    raw, filtered, deduplicated, decontaminated, mixed, sharded = snapshots

    assert (
        to_multiset(mixed)
        < to_multiset(decontaminated)
        < to_multiset(deduplicated)
        < to_multiset(filtered)
        < to_multiset(raw)
    )
    assert min(len(split_words(row.text)) for row in filtered) >= 50
    components = brute_force.find_similarity_components(
        [row[:2] for row in filtered], 5, 80
    )
    assert sorted(row.doc_id for row in deduplicated) == sorted(
        {component_id for _, _, component_id in components}
    )
    items = read_table_rows(sample_dir, "benchmark", "item_id", "text")
    contamination_rows = brute_force.contamination(
        [row[:2] for row in deduplicated], items, 10
    )
    assert {row.doc_id for row in decontaminated} == {
        doc_id for doc_id, _, n_hit, _ in contamination_rows if not n_hit
    }
    assert sum(len(row.text) for row in mixed) / sum(
        len(row.text) for row in decontaminated
    ) == pytest.approx(0.6, abs=0.08)
    assert to_multiset(row[:-2] for row in sharded) == to_multiset(mixed)
    assert {row.shard for row in sharded} == set(range(corpus_pipeline.NUM_SHARDS))


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_link_conversations_handles_empty_input(spark):
    empty_df = create_local_df(
        spark, [], "thread_id bigint, message_id bigint, role string, text string"
    )
    assert link_conversations(empty_df).collect() == []


def test_step_cleans_up_intermediate_checkpoints(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    result_df = keeps_only_result(lambda df: store(store(df)))(spark.range(5))
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
    assert result_df.count() == 5
