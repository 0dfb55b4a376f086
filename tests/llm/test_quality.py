"""Test quality metrics against plain Python counts, and quality policies against labels."""

import re
from collections import Counter
from random import Random

from tallyhouse.llm import queries
from tallyhouse.llm.quality import (
    RULE_BITS,
    PROSE_POLICY,
    QualityPolicy,
    ablations,
    apply_policy,
    filter_by_policy,
    write_quality_metrics,
)
from tallyhouse.operators.frames import create_local_df
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_words,
    read_table_rows,
    split_words,
)
from tests.support.compare import assert_rows_equal, get_physical_plan

QUALITY_COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def compute_expected_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_counts(spark):
    rng = Random(1)
    fragments = [
        "a",
        "a",
        "b",
        "A",
        "é#",
        "😀",
        "<",
        "a\0",
        "\x01",
        " ",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "\xa0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(300)]
    texts += [
        "a a a",
        "a a a a",
        "a b c a b c",
        "x\n x\nx\n \n \nx\r",
        " ".join(generate_words(rng, 30_000, 60)),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(1000, texts[0])]
    assert_rows_equal(
        write_quality_metrics(documents(spark, rows)).select(*QUALITY_COUNT_COLUMNS),
        [compute_expected_counts(*row) for row in rows],
    )


def test_each_rule_flags_only_its_target_defect(spark, tmp_path):
    words = generate_words(Random(2), 120)
    lines = [" ".join(words[i : i + 10]) for i in range(0, 120, 10)]
    text_by_failed_rule = {
        "": " ".join(words[:50]),
        "too_short": " ".join(words[:49]),
        "repeated_phrases": " ".join(words[:40] * 2),
        "odd_word_length": " ".join(word * 3 for word in words),
        "many_symbols": " ".join(f"{word}#" for word in words),
        "repeated_lines": "".join(f"{line}\nmenu\nmenu\n" for line in lines),
        "few_letters": " ".join(f"{word}12345" for word in words),
        "shouting": " ".join(words).upper(),
        "bullet_list": "\n".join(f" - {line}" for line in lines),
        "cut_off_lines": "\n".join(f"{line}... \r" for line in lines),
        "broken_encoding": " ".join(f"{word}�" for word in words),
    }
    corpus_df = documents(spark, enumerate(text_by_failed_rule.values()))
    write_quality_metrics(corpus_df, str(tmp_path / "ledger"))
    metrics_df = spark.read.parquet(str(tmp_path / "ledger"))
    assert_rows_equal(
        apply_policy(metrics_df).select("doc_id", "reasons"),
        enumerate(text_by_failed_rule),
    )
    assert_rows_equal(
        apply_policy(metrics_df, QualityPolicy("calm-1", ("shouting",)))
        .filter("NOT kept")
        .select("doc_id"),
        [(7,)],
    )
    assert_rows_equal(filter_by_policy(corpus_df), corpus_df.filter("doc_id = 0"))


def test_ablations_report_per_rule_impact(spark):
    short_bit = RULE_BITS["too_short"]
    phrases_bit = RULE_BITS["repeated_phrases"]
    shouting_bit = RULE_BITS["shouting"]
    rows = [
        (0, 100),
        (short_bit, 1),
        (short_bit, 2),
        (short_bit | phrases_bit, 4),
        (shouting_bit, 80),
        (shouting_bit | short_bit, 8),
    ]
    metrics_df = create_local_df(spark, rows, "failure_bits bigint, n_words bigint")
    assert_rows_equal(
        ablations(metrics_df)
        .filter("policy = 'base-1' AND failing > 0")
        .drop("policy"),
        [
            ("too_short", True, 4, 3, 11, 0, phrases_bit | shouting_bit),
            ("repeated_phrases", True, 1, 0, 0, short_bit, short_bit),
            ("shouting", False, 2, 1, 80, 0, short_bit),
        ],
    )
    assert ablations(metrics_df.limit(0)).isEmpty()


def test_filter_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        filter_by_policy(
            spark.read.parquet(f"{sample_dir}/documents.parquet"), PROSE_POLICY
        )
    )
    assert not re.search("Python|Arrow|Exchange", plan)


def test_query_matches_reference_counts_and_quality_labels(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_verdicts(spark, sample_dir).collect()
    }
    expected = [
        compute_expected_counts(*row)
        for row in read_table_rows(sample_dir, "documents", "doc_id", "text")
    ]
    expected = [(*row, row[1] < 50 or 2 * row[5] > row[1]) for row in expected]
    assert_rows_equal([row[:7] for row in rows_by_id.values()], expected)
    for doc_id, quality_label in read_table_rows(
        sample_dir, "labels", "doc_id", "quality"
    ):
        assert rows_by_id[doc_id].kept == (
            quality_label == 1 and not rows_by_id[doc_id].base_failed
        )
