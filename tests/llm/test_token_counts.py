"""Tests that token counts match the reference tokenizer libraries."""

import os
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from tallyhouse.llm import queries
from tallyhouse.llm.token_counts import (
    DEFAULT_VOCABULARY,
    count_merges,
    count_tokens,
    load_counter,
)
from tests.llm.support import documents, make_edge_case_rows, read_table_rows
from tests.support.compare import assert_rows_equal

VOCABULARIES = [DEFAULT_VOCABULARY, "byte_bpe_50k.json", "word_bpe_49k.json"]
FRAGMENTS = [
    " ",
    " " * 17,
    "▁",
    "\n",
    ";\r",
    "the",
    "ing",
    "aaa",
    "12",
    "...",
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
    "'ll",
]
FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "�", "﻿"]


@cache
def counters(vocabulary):
    path = Path(os.environ["TOKENIZER_DIR"], vocabulary)
    if path.suffix == ".model":
        processor = SentencePieceProcessor(model_file=str(path))
        return load_counter(path), lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(str(path))
    return load_counter(path), lambda text: len(
        tokenizer.encode(text or "", add_special_tokens=False)
    )


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    assert (
        count_merges(list("abcd"), {("b", "c"): 0, ("a", "b"): 1, ("c", "d"): 1}) == 1
    )
    assert count_merges(list("aaa"), {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert count_merges(list("aaa"), {("a", "a"): 0, ("a", "aa"): 1}) == 1
    assert count_merges([], {}) == 0


@pytest.mark.parametrize("vocabulary", VOCABULARIES)
@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=6), max_size=20).map(
            "".join
        ),
        max_size=4,
    )
)
def test_counts_match_reference_on_arbitrary_text(vocabulary, texts):
    counter, reference_counter = counters(vocabulary)
    assert list(counter.count_texts(pa.array(texts, pa.string()))) == list(
        map(reference_counter, texts)
    )


@pytest.mark.parametrize("vocabulary", VOCABULARIES)
def test_counts_match_reference_on_edge_case_rows(spark, vocabulary):
    rows = [
        *make_edge_case_rows(0, "Plain words."),
        (90, "ab" * 20_000 + " " * 5000 + "word " * 50_000),
    ]
    expected = [
        (doc_id, len((text or "").encode()), counters(vocabulary)[1](text))
        for doc_id, text in rows
    ]
    assert_rows_equal(count_tokens(documents(spark, rows), vocabulary), expected)


def test_rejects_non_bpe_vocabulary(tmp_path):
    tokenizer = Tokenizer(models.WordLevel({"?": 0}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "words.json"))
    with pytest.raises(ValueError, match="not a plain byte-pair vocabulary"):
        load_counter(tmp_path / "words.json")


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    reference = counters(DEFAULT_VOCABULARY)[1]
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()), reference(text), reference(text) > 4096)
        for doc_id, text in rows
    ]
    assert_rows_equal(queries.token_counts(spark, sample_dir), expected)
