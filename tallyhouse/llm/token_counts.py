"""Compute exact byte-pair encoding (BPE) token counts without producing token ids.

A word's symbols are stored in a linked list, with adjacent pairs in a heap ordered by merge rank. Each merge
replaces two symbols with one, so the token count is the initial symbol count minus the number of merges. Because
words repeat, each worker keeps a bounded cache of per-word counts. No shuffle is required.
"""

from __future__ import annotations

import json
import os
import re
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length, zeroifnull
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.llm.words import (
    TokenizedTexts,
    rebatch_by_size,
    text_bytes,
    prefix_sums,
)

DEFAULT_VOCABULARY = "piece_bpe_32k.model"
MAX_VOCABULARY_BYTES = 64 << 20

_WORD_CACHE_SIZE = 500_000
_MAX_CACHED_WORD_LENGTH = 64
# The character SentencePiece uses to represent a space.
_SPACE_MARK = "▁"
# Sample text that produces a count mismatch for unsupported model types and normalizers.
_VALIDATION_TEXT = "  Unbelievably,  the ﬁrst ①２３4567 naïve\tcafés\r\n东京 🜚🜚 <s> tokenization isn't   straightforward. "


def count_tokens(
    documents: DataFrame,
    vocabulary: str = DEFAULT_VOCABULARY,
    folder: str | None = None,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8 text size) and `n_tokens` (excluding BOS/EOS) for each input row.

    `vocabulary` is a SentencePiece BPE `.model` with byte fallback or a byte-level BPE `.json` from the tokenizers
    library. It is loaded on the driver from `folder`, which defaults to `$TOKENIZER_DIR`, and is rejected if its
    tokenization cannot be reproduced exactly. Null and empty texts have 0 tokens, and long texts are not
    truncated. Null and duplicate ids are preserved, and other columns are ignored.
    """
    counter = load_counter(
        Path(folder or os.environ.get("TOKENIZER_DIR", ""), vocabulary)
    )
    broadcast_counter = documents.sparkSession.sparkContext.broadcast(
        _BroadcastByValue(counter)
    )

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            token_counts = pa.array(
                broadcast_counter.value.count_texts(batch["text"]), pa.int64()
            )
            yield batch.drop_columns("text").append_column("n_tokens", token_counts)

    texts = documents.select(
        "doc_id", zeroifnull(octet_length("text")).cast("long").alias("n_bytes"), "text"
    )
    return texts.mapInArrow(
        count_partition_tokens,
        f"doc_id {texts.dtypes[0][1]}, n_bytes bigint, n_tokens bigint",
    )


def count_merges(symbols: list[str], ranks: Mapping[tuple[str, str], float]) -> int:
    """Count BPE merges, always merging the lowest-ranked adjacent pair (leftmost on ties)."""
    heap = [
        (ranks[pair], index, pair)
        for index, pair in enumerate(pairwise(symbols), 1)
        if pair in ranks
    ]
    heapify(heap)
    nodes = [None, *symbols, None]
    prev_index = list(range(-1, len(nodes)))
    next_index = list(range(1, len(nodes) + 1))
    merge_count = 0
    while heap:
        _, index, (left, right) = heappop(heap)
        right_index = next_index[index]
        # Symbols only grow, so a heap entry is stale if and only if either of its symbols has changed.
        if nodes[index] != left or nodes[right_index] != right:
            continue
        merge_count += 1
        merged = left + right
        before = prev_index[index]
        after = next_index[right_index]
        nodes[index], nodes[right_index], next_index[index], prev_index[after] = (
            merged,
            None,
            after,
            index,
        )
        if (pair := (nodes[before], merged)) in ranks:
            heappush(heap, (ranks[pair], before, pair))
        if (pair := (merged, nodes[after])) in ranks:
            heappush(heap, (ranks[pair], index, pair))
    return merge_count


class TokenCounter(ABC):
    """Counts tokens word by word, where a word is a span of text whose boundaries no token crosses."""

    def __init__(self, ranks: Mapping[tuple[str, str], float]):
        self.ranks = ranks
        self.remembered: dict[str | bytes, int] = {}

    @abstractmethod
    def count_texts(self, texts: pa.Array) -> np.ndarray: ...

    @abstractmethod
    def merge_word(self, word: str | bytes) -> int: ...

    def count_word(self, word: str | bytes) -> int:
        count = self.remembered.get(word)
        if count is None:
            count = self.merge_word(word)
            if len(self.remembered) >= _WORD_CACHE_SIZE:
                self.remembered.clear()
            if len(word) <= _MAX_CACHED_WORD_LENGTH:
                self.remembered[word] = count
        return count


def load_counter(path: Path) -> TokenCounter:
    """Load a token counter from a vocabulary file and validate it against the reference tokenizer."""
    if path.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large to hand to every executor")
    if path.suffix == ".model":
        processor = SentencePieceProcessor(model_file=str(path))
        counter = _PieceCounter(processor)
        expected = processor.encode(_VALIDATION_TEXT)
    elif path.suffix == ".json":
        tokenizer = Tokenizer.from_file(str(path))
        tokenizer.no_padding()
        tokenizer.no_truncation()
        counter = _ByteLevelCounter(tokenizer)
        expected = tokenizer.encode(_VALIDATION_TEXT, add_special_tokens=False)
    else:
        raise ValueError(f"{path} is neither a .model nor a .json vocabulary")
    if counter.count_texts(pa.array([_VALIDATION_TEXT]))[0] != len(expected):
        raise ValueError(f"{path} is not a plain byte-pair vocabulary")
    return counter


class _PieceCounter(TokenCounter):
    """SentencePiece counter. Merges apply to the whole text, so it is split only at byte pairs found in no piece."""

    def __init__(self, model: SentencePieceProcessor):
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        pieces = {
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): -model.get_score(
                piece_id
            )
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in reserved_checks)
        }
        splits = (
            (piece[:index], piece[index:])
            for piece in pieces
            for index in range(1, len(piece))
        )
        super().__init__(
            {
                (left, right): pieces[left + right]
                for left, right in splits
                if {left, right} <= pieces.keys()
            }
        )
        self.alphabet = frozenset(piece for piece in pieces if len(piece) == 1)
        self.separable = np.ones((256, 256), bool)
        # Never split before a UTF-8 continuation byte.
        self.separable[:, 0x80:0xC0] = False
        for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
            self.separable[pair] = False

    def count_texts(self, texts: pa.Array) -> np.ndarray:
        texts = pc.replace_substring(texts.cast(pa.string()), _SPACE_MARK, " ")
        data, offsets = text_bytes(
            pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
            )
        )
        byte_values = np.frombuffer(data, np.uint8)
        is_boundary = np.ones(len(byte_values) + 1, bool)
        is_boundary[1:-1] = self.separable.ravel()[
            byte_values[:-1].astype(np.uint16) << 8 | byte_values[1:]
        ]
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary[:-1])
        words = TokenizedTexts.cut(data, starts, np.searchsorted(starts, offsets))
        counts = np.fromiter(
            map(self.count_word, words.vocabulary.to_numpy(zero_copy_only=False)),
            np.int64,
        )
        return np.diff(prefix_sums(counts[words.ids])[words.bounds])

    def merge_word(self, word: bytes) -> int:
        symbols = list(word.decode(errors="replace"))
        initial_count = len(symbols)
        if not self.alphabet.issuperset(symbols):
            # Out-of-vocabulary characters fall back to one symbol per byte, and those symbols never merge.
            initial_count = sum(
                1 if symbol in self.alphabet else len(symbol.encode())
                for symbol in symbols
            )
        return initial_count - count_merges(symbols, self.ranks)


class _ByteLevelCounter(TokenCounter):
    """Byte-level BPE counter using the tokenizer's normalizer and pre-tokenizer. Each special token counts as one."""

    def __init__(self, tokenizer: Tokenizer):
        config = json.loads(tokenizer.to_str())
        model = config["model"]
        super().__init__(
            {tuple(pair): rank for rank, pair in enumerate(model.get("merges", ()))}
        )
        self.word_end = model.get("end_of_word_suffix") or ""
        self.normalizer = tokenizer.normalizer
        self.splitter = tokenizer.pre_tokenizer
        added = sorted(config["added_tokens"], key=lambda token: -len(token["content"]))
        self.special_before, self.special_after = (
            re.compile(
                "|".join(
                    re.escape(token["content"])
                    for token in added
                    if token["normalized"] == normalized
                )
                or "(?!)"
            )
            for normalized in (False, True)
        )

    def count_texts(self, texts: pa.Array) -> np.ndarray:
        return np.fromiter(
            (self._count_text(text or "") for text in texts.to_pylist()), np.int64
        )

    def merge_word(self, word: str) -> int:
        return len(word) - count_merges(
            [*word[:-1], word[-1] + self.word_end], self.ranks
        )

    def _count_text(self, text: str) -> int:
        segments = [
            segment
            for part in self.special_before.split(text)
            for segment in self.special_after.split(
                self.normalizer.normalize_str(part) if self.normalizer else part
            )
        ]
        words = (
            word
            for segment in segments
            if segment
            for word, _ in self.splitter.pre_tokenize_str(segment)
        )
        return len(segments) - 1 + sum(map(self.count_word, words))


class _BroadcastByValue:
    """Serializes an object with its class definition for broadcast. Workers reuse broadcast values across tasks."""

    def __init__(self, value: object):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (self.pickled,)
