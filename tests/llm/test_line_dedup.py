"""Test line deduplication against brute-force pairwise edit distances."""

from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm.line_dedup import deduplicate_lines, within_edit_distance
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_words,
    split_words,
)
from tests.support.compare import assert_rows_equal


def distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    previous_row[j] + (left_word != right_word),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def deduplicate_lines_brute_force(rows, max_edits, min_words):
    seen, result = set(), []
    for doc_id, text in rows:
        lines = [] if text is None else text.split("\n")
        retained_lines = []
        n_exact = 0
        n_near = 0
        for line in lines:
            words = tuple(split_words(line))
            candidates = (
                other
                for other in seen
                if len(other) >= min_words and abs(len(other) - len(words)) <= max_edits
            )
            if words and words in seen:
                n_exact += 1
            elif len(words) >= min_words and any(
                distance(words, other) <= max_edits for other in candidates
            ):
                n_near += 1
            else:
                retained_lines.append(line)
            seen.add(words)
        result.append(
            (
                doc_id,
                None if text is None else "\n".join(retained_lines),
                len(lines),
                n_exact,
                n_near,
            )
        )
    return result


@given(st.text("ab", max_size=7), st.text("ab", max_size=7), st.integers(0, 3))
def test_within_edit_distance_matches_levenshtein(left, right, max_edits):
    assert within_edit_distance(left, right, max_edits) == (
        distance(left, right) <= max_edits
    )


@pytest.mark.parametrize(("max_edits", "min_words"), [(0, 1), (1, 5), (2, 3)])
def test_line_deduplication_matches_brute_force(spark, max_edits, min_words):
    rng = Random(max_edits)
    originals = [
        generate_words(rng, rng.randint(1, 14), rng.choice([2, 5000]))
        for _ in range(60)
    ]

    def generate_line():
        return rng.choice([" ", " \t"]).join(
            edited(rng, rng.choice(originals), rng.randrange(4), 3)
        )

    texts = [
        *(
            "\n".join(generate_line() for _ in range(rng.randint(1, 6)))
            for _ in range(100)
        ),
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts, -3), (None, f"{texts[0]}\nonly here")]
    expected = deduplicate_lines_brute_force(rows, max_edits, min_words)
    assert max_edits == 0 or sum(row[-1] for row in expected) > 30
    assert_rows_equal(
        deduplicate_lines(documents(spark, [*rows, rows[0]]), max_edits, min_words),
        [*expected, expected[0]],
    )


def test_handles_template_skew_and_very_long_lines(cluster_like):
    long_line = [f"w{i % 1000}" for i in range(60_000)]
    rows = [
        (doc_id, f"this page was seen {doc_id} times\nown {doc_id}")
        for doc_id in range(3000)
    ]
    rows += [
        (-3, " ".join(long_line)),
        (-2, " ".join(long_line[:-1])),
        (-1, " ".join(["a", *long_line[1:-2], "b"])),
    ]
    result = {
        row.doc_id: row
        for row in deduplicate_lines(documents(cluster_like, rows)).collect()
    }
    assert [result[doc_id].n_near for doc_id in (-3, -2, -1, 0)] == [0, 1, 0, 0]
    assert all(result[doc_id].text == f"own {doc_id}" for doc_id in range(1, 3000))


def test_deduplicates_lines_across_documents_with_same_id(spark):
    result = deduplicate_lines(
        documents(spark, [(1, "shared\nfirst"), (1, "shared\nsecond")])
    ).collect()
    assert sorted(line for row in result for line in row.text.split("\n")) == [
        "first",
        "second",
        "shared",
    ]
