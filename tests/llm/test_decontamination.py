"""Test phrase and proximity search against a brute-force scan."""

from hashlib import sha256
from random import Random

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.decontamination import (
    find_benchmark_passages,
    contamination,
    decontaminate,
    index_documents,
)
from tallyhouse.llm.postings import find_passages
from tallyhouse.operators.frames import create_local_df
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_words,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal


def benchmark(spark, items):
    return with_conflicting_columns(
        create_local_df(spark, items, "item_id bigint, text string")
    )


def is_subsequence(phrase, words):
    remaining = iter(words)
    return all(word in remaining for word in phrase)


def find_passages_brute_force(words, item_text, window, slop):
    spans = {
        (end - start == len(phrase), start, end)
        for phrase in brute_force.get_item_ngrams(item_text, window)
        for start in range(len(words))
        for end in range(
            start + len(phrase), min(start + len(phrase) + slop, len(words)) + 1
        )
        if is_subsequence(phrase, words[start:end])
        and not is_subsequence(phrase, words[start + 1 : end])
        and not is_subsequence(phrase, words[start : end - 1])
    }
    merged = []
    for is_exact, start, end in sorted(spans):
        if merged and merged[-1][2] == is_exact and start < merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end, is_exact])
    return merged


def test_contamination_matches_brute_force(spark):
    rng = Random(1)
    items = [
        (item_id, " ".join(generate_words(rng, size, 40)))
        for item_id, size in enumerate([1, 2, 9, 10, 11, 30, 30], 7)
    ]
    long_item = items[-1][1].split()
    items += [
        (20, None),
        (21, "?!"),
        (22, "ÜNÏ 😀"),
        (None, "another TEXT"),
        (100, items[5][1]),
        (100, "b c"),
        items[3],
    ]
    texts = [" ".join(generate_words(rng, rng.randrange(80), 40)) for _ in range(60)]
    texts += [
        f"{rng.choice(texts)}_{text.upper().replace(' ', ', ')}-{text}"
        for _, text in items[:7]
    ]
    texts += [
        " ".join(long_item[start : start + size])
        for start, size in [(0, 5), (5, 5), (3, 9), (3, 10), (19, 11)]
    ]
    texts.append("filler " * 150_000 + items[4][1])
    rows = [*enumerate(texts), *make_edge_case_rows(500, items[5][1])]

    index_df = index_documents(documents(spark, rows), segment_bytes=2000)
    actual = contamination(
        index_df, find_benchmark_passages(index_df, benchmark(spark, items), slop=2)
    ).collect()
    assert_rows_equal(
        [(*row[:3], tuple(row["items"])) for row in actual],
        brute_force.contamination(rows, items, 10),
    )
    assert all(row.contaminated == (row.n_hit > 0) for row in actual)


@pytest.mark.parametrize(("window", "slop"), [(4, 0), (3, 1), (5, 3)])
def test_passages_do_not_depend_on_segments_or_blocks(spark, window, slop):
    rng = Random(slop)
    texts = [
        " ".join(rng.choices("abcde", [9, 5, 3, 2, 1], k=rng.randrange(40)))
        for _ in range(40)
    ]
    items = [(size, " ".join(rng.choices("abcde", k=size))) for size in range(9)]
    index_df = index_documents(documents(spark, enumerate(texts)), segment_bytes=300)
    passages_df = find_passages(
        index_df,
        create_local_df(spark, items, "key bigint, text string"),
        window,
        slop,
        block_bytes=40,
    )
    expected = [
        (doc_id, item_id, *passage)
        for doc_id, text in enumerate(texts)
        for item_id, item_text in items
        for passage in find_passages_brute_force(text.split(), item_text, window, slop)
    ]
    assert_rows_equal(
        passages_df.select("key.doc_id", "item", "start", "end", "exact"), expected
    )


def test_persisted_index_is_reusable_across_benchmarks(spark, tmp_path):
    index_documents(
        documents(spark, [(1, "the quick brown fox"), (2, "the fox")]),
        str(tmp_path / "index"),
    )
    index_df = spark.read.parquet(str(tmp_path / "index"))
    report_df = contamination(
        index_df,
        find_benchmark_passages(index_df, benchmark(spark, [(5, "The fox")]), slop=2),
    )
    assert sorted(report_df.select("doc_id", "items", "near_items").collect()) == [
        (1, [], ["5"]),
        (2, ["5"], []),
    ]
    assert find_benchmark_passages(index_df, benchmark(spark, [])).isEmpty()


def test_only_matching_rows_are_dropped(spark):
    rows = [
        (1, "so it goes"),
        (1, "so it went"),
        (None, "So, it goes."),
        (None, None),
        (2, "it goes"),
        (2, "it goes"),
    ]
    corpus_df = documents(spark, rows)
    decontaminated_df = decontaminate(corpus_df, benchmark(spark, [(1, "so it goes")]))
    assert decontaminated_df.columns == corpus_df.columns
    assert_rows_equal(decontaminated_df.select("doc_id", "text"), [rows[1], *rows[3:]])


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in brute_force.contamination(
            rows, read_table_rows(sample_dir, "benchmark", "item_id", "text"), 10
        )
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(
        queries.benchmark_contamination(spark, sample_dir).drop("n_near_items"),
        expected,
    )
