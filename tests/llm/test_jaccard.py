"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from itertools import combinations
from random import Random

import pytest

from tallyhouse.catalog import read_reference_sql
from tallyhouse.llm import jaccard, queries
from tallyhouse.llm.jaccard import (
    drop_near_duplicates,
    similarity_groups,
    similarity_join,
)
from tests.llm import brute_force
from tests.llm.support import documents, edited, make_edge_case_rows, generate_words
from tests.support.compare import assert_rows_equal, connect_duckdb

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id")


def generate_near_duplicate_texts(seed):
    """Generate clusters with and without their original, edit chains, shared boilerplate and small-vocabulary texts."""
    rng = Random(seed)
    footer, texts = generate_words(rng, 60), []
    for size in (3, 8, 30, 90, 200, 200):
        original = generate_words(rng, size)
        texts += [original] * rng.randrange(3)
        texts += [
            edited(rng, original, rng.randint(1, 1 + size // 25), vocabulary=3)
            for _ in range(40)
        ]
    revision = generate_words(rng, 120)
    texts += [revision := edited(rng, revision, 1) for _ in range(40)]
    texts += [generate_words(rng, rng.randrange(12)) + footer for _ in range(60)]
    texts += [
        generate_words(rng, rng.randrange(5, 60), vocabulary=2) for _ in range(80)
    ]
    rng.shuffle(texts)
    return [rng.choice([" ", "\n", " \t"]).join(words) for words in texts]


@pytest.mark.parametrize(
    ("width", "percent", "fragments"),
    [(4, 85, 8), (5, 80, 3), (1, 35, 1), (2, 100, 64)],
)
def test_similarity_groups_match_brute_force(spark, width, percent, fragments):
    texts = generate_near_duplicate_texts(seed=width)
    rows = [*enumerate(texts, -5), *make_edge_case_rows(1000, texts[0].upper())]
    groups_df = similarity_groups(documents(spark, rows), width, percent, fragments)
    assert_rows_equal(
        groups_df.select(*RESULT_COLUMNS),
        brute_force.find_similarity_components(rows, width, percent),
    )


def test_join_returns_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = [*enumerate(generate_near_duplicate_texts(seed=9)), (1000, None), (1001, "")]
    canonical_ids = {
        brute_force.get_shingles(text, 3): doc_id
        for doc_id, text in reversed(rows)
        if text
    }
    pairs_df, duplicates_df = similarity_join(
        documents(spark, rows), width=3, percent=75
    )
    assert_rows_equal(
        pairs_df,
        [
            (
                *sorted([canonical_ids[left], canonical_ids[right]]),
                len(left & right),
                len(left & right) / len(left | right),
            )
            for left, right in combinations(canonical_ids, 2)
            if 4 * len(left & right) >= 3 * len(left | right)
        ],
    )
    id_pairs = [
        (doc_id, canonical_ids[brute_force.get_shingles(text, 3)])
        for doc_id, text in rows
        if text
    ]
    assert_rows_equal(
        duplicates_df,
        [
            (doc_id, canonical_id)
            for doc_id, canonical_id in id_pairs
            if doc_id != canonical_id
        ],
    )


def test_boilerplate_in_dissimilar_documents_yields_no_candidate_pairs(
    spark, monkeypatch
):
    boilerplate = " ".join(generate_words(Random(3), 100))
    rows = [
        (doc_id, boilerplate + "".join(f" own{doc_id}x{i}" for i in range(10)))
        for doc_id in range(500)
    ]
    monkeypatch.setattr(
        jaccard, "_candidate_pairs", lambda *_: pytest.fail("documents were paired")
    )
    assert (
        similarity_groups(documents(spark, rows), width=4, percent=85)
        .filter("keeper")
        .count()
        == 500
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{i}" for i in range(200_000)]
    word_ranges = {
        1: (0, 100_000),
        2: (0, 85_000),
        3: (100_000, 200_000),
        4: (100_000, 184_999),
    }
    rows = [
        (doc_id, " ".join(words[start:stop]))
        for doc_id, (start, stop) in word_ranges.items()
    ]
    groups_df = similarity_groups(documents(spark, rows), width=1, percent=85)
    assert_rows_equal(
        groups_df.select(*RESULT_COLUMNS),
        [(1, 100_000, 1), (2, 85_000, 1), (3, 100_000, 3), (4, 84_999, 4)],
    )


def test_large_near_duplicate_group_avoids_all_pairs_comparison(
    cluster_like, monkeypatch
):
    rng = Random(1)
    pair_counts = []
    original_links = jaccard._links
    base_words = generate_words(rng, 150)
    rows = [(doc_id, " ".join(edited(rng, base_words, 1))) for doc_id in range(1500)]

    def spy_on_links(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_links(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_links", spy_on_links)
    groups_df = similarity_groups(documents(cluster_like, rows))
    assert_rows_equal(groups_df.groupBy("component_id").count(), [(0, 1500)])
    assert sum(pair_counts) < 20 * len(rows)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = " ".join(generate_words(Random(2), 80))
    rows = [
        (7, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (8, None),
        (9, ""),
        (None, "alone"),
    ]
    corpus_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(3, f"{text} more"), (8, None), (9, ""), (None, "alone")],
    )


def test_query_matches_reference_sql(spark, sample_dir):
    expected = (
        connect_duckdb(sample_dir)
        .sql(read_reference_sql(queries.near_duplicate_groups))
        .fetchall()
    )
    assert_rows_equal(queries.near_duplicate_groups(spark, sample_dir), expected)
