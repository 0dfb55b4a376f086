"""Test that raked probabilities match their target margins and that topics cluster by subject, not language."""

from collections import Counter
from random import Random

import pytest

from tallyhouse.llm.mixing import (
    Margin,
    sample_mixture,
    fit_probabilities,
    mix_documents,
    compute_mixture_shares,
)
from tallyhouse.llm.topics import describe_documents
from tallyhouse.operators.frames import create_local_df
from tests.llm.support import documents, make_edge_case_rows
from tests.support.compare import assert_rows_equal, to_multiset

TARGETS = {
    "source": {"web": 0.5, "books": 0.3, None: 0.2},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": {0: 0.3, 1: 0.3, 2: 0.4},
}
MARGINS = [Margin(column, weights) for column, weights in TARGETS.items()]


def make_metadata_df(spark, rows):
    return create_local_df(
        spark,
        rows,
        "key bigint, source string, lang string, topic int, n_tokens bigint",
    )


@pytest.fixture(scope="module")
def corpus(spark):
    rng = Random(1)
    sources = rng.choices(["web", "books", None, "spam"], [60, 20, 15, 5], k=30_000)
    rows = [
        (
            key,
            source,
            "de" if rng.random() < (0.5 if source == "books" else 0.25) else "en",
            key % 3,
            key % 500,
        )
        for key, source in enumerate(sources)
    ]
    return make_metadata_df(spark, rows)


def test_sample_matches_target_margins(corpus):
    result = sample_mixture(corpus, MARGINS, token_share=0.5).collect()
    token_budget = sum(row.n_tokens for row in result) / 2
    assert all(0 <= row.probability <= 1 for row in result)
    assert not any(row.sampled for row in result if row.source == "spam")
    for column, shares in TARGETS.items():
        for value, share in shares.items():
            stratum = [row for row in result if row[column] == value]
            assert sum(
                row.n_tokens * row.probability for row in stratum
            ) == pytest.approx(share * token_budget, rel=0.003)
            assert sum(row.n_tokens for row in stratum if row.sampled) == pytest.approx(
                share * token_budget, rel=0.05
            )


def test_distributed_raking_matches_in_memory_raking(corpus):
    assert_rows_equal(
        fit_probabilities(corpus, MARGINS, 0.3, max_local_cells=0),
        fit_probabilities(corpus, MARGINS, 0.3),
    )


def test_undersized_stratum_is_fully_sampled(spark):
    rows = [
        (1, "web", "en", 0, 900),
        (2, "books", "en", 0, 100),
        (3, "void", "en", 0, None),
    ]
    mixture_df = sample_mixture(
        make_metadata_df(spark, rows), [Margin("source", exponent=0)], token_share=0.55
    )
    assert_rows_equal(
        mixture_df.select("source", "probability"),
        [("web", 0.5), ("books", 1.0), ("void", 0.0)],
    )


def test_shares_are_reported_before_and_after_sampling(spark):
    rows = [
        ("web", 600, 0.25, False),
        ("web", 300, 0.5, True),
        (None, 100, 1.0, True),
        ("void", None, 0.0, False),
    ]
    mixture_df = create_local_df(
        spark,
        rows,
        "source string, n_tokens bigint, probability double, sampled boolean",
    )
    expected = [
        ("web", 0.9, 0.75, 0.75),
        (None, 0.1, 0.25, 0.25),
        ("void", 0.0, 0.0, 0.0),
    ]
    assert_rows_equal(
        compute_mixture_shares(mixture_df, [Margin("source")]).drop("margin"), expected
    )
    assert_rows_equal(
        compute_mixture_shares(mixture_df.filter("n_tokens = 600"), [Margin("source")]),
        [("source", "web", 1.0, 1.0, None)],
    )
    assert compute_mixture_shares(mixture_df.limit(0), [Margin("source")]).isEmpty()


def test_conflicting_margins_log_convergence_warning(spark, caplog):
    rows = [(1, "web", "en", 0, 100), (2, "books", "de", 0, 100)]
    margins = [
        Margin("source", {"web": 9, "books": 1}),
        Margin("lang", {"en": 1, "de": 3}),
    ]
    assert_rows_equal(
        sample_mixture(make_metadata_df(spark, rows), margins, 0.5).select(
            "key", "probability"
        ),
        [(1, 0.25), (2, 0.75)],
    )
    assert "still missed" in caplog.text


def test_topics_separate_subjects_regardless_of_language_and_partitioning(spark):
    rng = Random(2)

    def generate_text(subject, lang):
        return " ".join(
            f"{rng.choice([f'subject{subject}', lang * 3])}x{rng.randrange(8)}"
            for _ in range(150)
        )

    rows = [
        (doc_id, generate_text(doc_id % 3, lang), lang, "web")
        for doc_id, lang in enumerate(["en", "de"] * 150)
    ]
    result = describe_documents(documents(spark, rows), topics=8).collect()
    topic_subject_counts = Counter((row.topic, row.key.doc_id % 3) for row in result)
    assert len(topic_subject_counts) == len(
        {topic for topic, _ in topic_subject_counts}
    )
    assert {row.n_tokens for row in result} == {150}
    assert_rows_equal(
        describe_documents(documents(spark, reversed(rows), 7), topics=8), result
    )


def test_edge_case_rows_pass_through_unchanged(spark):
    rows = [
        (*row, None, None) for row in make_edge_case_rows(0, "many words " * 100_000)
    ] + [(50, "plain words")]
    corpus_df = documents(spark, rows)
    assert to_multiset(
        mix_documents(corpus_df, [Margin("source"), Margin("lang")], token_share=1)
    ) == to_multiset(corpus_df)
