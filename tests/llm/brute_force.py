"""Brute-force reference implementations of the operators, shared across tests."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

from tests.llm.support import lowercase_ascii, split_words


def get_shingles(text: str | None, width: int) -> frozenset:
    words = split_words(lowercase_ascii(text))
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    )


def find_similarity_components(
    rows: Sequence[tuple], width: int, threshold_percent: int
) -> list[tuple]:
    """Compare all pairs of (id, text) rows and return (id, shingle count, minimum id in its component) per row."""
    shingle_sets = [get_shingles(text, width) for _, text in rows]
    components = [{index} for index in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            merged = components[i] | components[j]
            for index in merged:
                components[index] = merged
    min_ids = [
        min(
            (rows[index][0] for index in component if rows[index][0] is not None),
            default=None,
        )
        for component in components
    ]
    return [
        (doc_id, len(shingles), min_id)
        for (doc_id, _), shingles, min_id in zip(
            rows, shingle_sets, min_ids, strict=True
        )
    ]


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def get_item_ngrams(text: str | None, window: int) -> set[tuple]:
    words = tokenize(text)
    return {
        tuple(words[i : i + window])
        for i in range(max(len(words) - window + 1, 1))
        if words
    }


def contamination(
    rows: Sequence[tuple], items: Sequence[tuple], window: int
) -> list[tuple]:
    """Return (id, word count, matched word count, sorted matching item ids) for each (id, text) row."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in get_item_ngrams(text, window):
            item_ids_by_ngram[ngram].add(item_id)
    widths = set(map(len, item_ids_by_ngram))
    result = []
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for width in widths:
            for start in range(len(words) - width + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + width])
                ):
                    matched_positions.update(range(start, start + width))
                    matched_item_ids |= item_ids
        result.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                tuple(sorted(map(str, matched_item_ids - {None}))),
            )
        )
    return result
