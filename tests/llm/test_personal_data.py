"""Test PII rules against reference regexes and the model on unseen text. All addresses, numbers and keys are fake."""

import re
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import col, lit, right, size

from tallyhouse.llm import queries
from tallyhouse.llm.pii.examples import generate_synthetic_examples
from tallyhouse.llm.pii.model import train_span_model
from tallyhouse.llm.pii.redaction import find_personal_data, redact
from tests.llm.support import documents, make_edge_case_rows, read_table_rows
from tests.support.compare import assert_rows_equal, get_physical_plan


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits(value)))
    )
    return 14 <= len(digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(digits(value)) <= 15,
    ),
}


def find_expected_pii_spans(text):
    spans = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_PII_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [span for _, _, span in sorted(spans)]


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return spark.read.parquet(f"{sample_dir}/documents.parquet")


@pytest.fixture(scope="module")
def model(sample):
    return train_span_model(generate_synthetic_examples(sample))


def test_rule_based_spans_match_reference_regexes(spark, model):
    rng = Random(1)
    fragments = [
        *"0159..--  @+()_aZ\n😀é",
        "255",
        "256",
        "0000255",
        "1.2.3",
        "a@b.c",
        "+1 555",
        "0" * 7,
    ]
    fragments.append("4111 1111 1111 1111")
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(2000)]
    texts += [
        "a@b.c_d@e.f",
        "999.1.1.1.1",
        "1.2.3.4@5.6.7.8",
        "+378282246310005",
        "1." * 7 + "1",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(5000, "😀 a@b.c")]
    actual = [
        (
            row.doc_id,
            *(
                f"{span.kind}:{span.start}:{span.end}"
                for span in row.spans
                if span.certain
            ),
        )
        for row in find_personal_data(documents(spark, rows), model).collect()
    ]
    assert_rows_equal(
        actual, [(doc_id, *find_expected_pii_spans(text)) for doc_id, text in rows]
    )


def test_long_repetitive_inputs_do_not_overflow_or_hang(spark, model):
    prefixes = [
        "a" * 300_000,
        "1 " * 150_000,
        "7" * 300_000,
        "x@y" + ".z" * 150_000,
        "+1" + "(" * 300_000,
    ]
    prefixes.append("a@b.c " * 20_000)
    pii_df = find_personal_data(
        documents(
            spark, enumerate(f"{prefix}, 1.2.3.4 e@f.g" for prefix in prefixes), 6
        ),
        model,
    )
    suffixes_df = pii_df.select(
        "doc_id", size("spans"), right(redact(col("text"), col("spans")), lit(12))
    )
    assert_rows_equal(
        suffixes_df,
        [
            (doc_id, n_spans, "[IP] [EMAIL]")
            for doc_id, n_spans in enumerate([2, 2, 2, 3, 2, 20_002])
        ],
    )


def test_ambiguous_spans_are_classified_by_context(spark, model):
    cases = {
        "😀 Call me on 020 7946095 or +44 20 7946 0958.": "😀 Call me on [PHONE] or [PHONE].",
        "We are at (415) 555-0132 all day": "We are at [PHONE] all day",
        "Your invoice 415-555-0132 is due on 2031-04-15.": None,
        "My SSN is 219099999, the order is 219099999": "My SSN is [NATIONAL_ID], the order is 219099999",
        f'secret = "{"3fa9" * 10}" since commit {"3fa9" * 10}': f'secret = "[SECRET]" since commit {"3fa9" * 10}',
        "Pay to DE89 3704 0044 0532 0130 00 today": "Pay to [IBAN] today",
        "Use 4111 1111 1111 1111 1229 now": "Use [CARD] 1229 now",
        "jo (at) example (dot) org": "[EMAIL]",
        "1.2.3.4@5.6.7.8 a@b.c1.2.3.4": "[EMAIL] [EMAIL]",
        "Licensed under version 2.0, for 1 250 000 people at 12:30:45.": None,
        "": None,
        None: None,
    }
    pii_df = find_personal_data(documents(spark, enumerate(cases)), model)
    redacted = dict(pii_df.select("text", redact(col("text"), col("spans"))).collect())
    assert redacted == {text: expected or text for text, expected in cases.items()}


def test_accuracy_on_unseen_examples(sample, model):
    holdout_df = generate_synthetic_examples(
        sample, passages=8, seed=99
    ).withColumnRenamed("spans", "doc_id")
    position_sets = [
        (
            {i for span in true_spans for i in range(span.start, span.end)},
            {
                i
                for span in predicted_spans
                if true_spans or not span.certain
                for i in range(span.start, span.end)
            },
        )
        for true_spans, _, predicted_spans in find_personal_data(
            holdout_df, model
        ).collect()
    ]
    true_positive_flags = [
        expected <= predicted for expected, predicted in position_sets if expected
    ]
    true_negative_flags = [
        not predicted for expected, predicted in position_sets if not expected
    ]
    assert sum(true_positive_flags) / len(true_positive_flags) > 0.97
    assert sum(true_negative_flags) / len(true_negative_flags) > 0.97


def test_detection_plan_has_no_python_udf_or_shuffle(sample, model):
    assert not re.search(
        "Python|Arrow|UDF|Exchange",
        get_physical_plan(find_personal_data(sample, model)),
    )


def test_training_requires_examples_of_both_classes(sample):
    with pytest.raises(ValueError, match="too few texts"):
        train_span_model(
            generate_synthetic_examples(sample).filter("size(spans) = 0"), max_texts=50
        )


def test_query_detects_secrets_without_false_positives(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, sample_dir).collect()
    }
    for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text"):
        rule_spans = find_expected_pii_spans(text)
        counts = [
            sum(span.startswith(kind) for span in rule_spans)
            for kind in REFERENCE_PII_RULES
        ]
        assert list(rows_by_id[doc_id][1:6]) == [
            *counts,
            sha256(",".join(rule_spans).encode()).hexdigest(),
        ]
        secret_spans = (
            f"secret:{match.start()}:{match.end()}"
            for match in re.finditer(r'(?<=[="])\w{16,}|AKIA\w+', text)
        )
        # The reference regex reads two adjacent card numbers as one digit sequence, so the model has to detect them.
        card_spans = (
            f"card:{match.start()}:{match.end()}"
            for match in re.finditer("[0-9]+", text)
            if is_card(match[0])
        )
        assert set(rows_by_id[doc_id].spans.split(",")) - {""} == {
            *rule_spans,
            *secret_spans,
            *card_spans,
        }
