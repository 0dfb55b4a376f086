"""A document-partitioned positional inverted index with phrase search.

Texts are indexed in segments of a few megabytes. Each segment has one row per term holding its posting list, so
even the most frequent term is spread across segments and no posting list is too large for a task. Building the
index requires no shuffle, and a search shuffles only the posting lists of its query terms.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, octet_length

from tallyhouse.llm.storage import store
from tallyhouse.llm.words import (
    NOT_ALPHANUMERIC,
    binary_array,
    chunk_by_weight,
    rebatch_by_size,
    members,
    split_words,
    text_bytes,
    prefix_sums,
)

SEGMENT_BYTES = 8 << 20

# Words are never empty, so the empty term can mark a segment's metadata row.
_METADATA_TERM = ""
# A posting packs the term id into the high bits and the position into this many low bits.
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_SENTINEL_DISTANCE = 1 << (_POSITION_BITS - 1)
_ANCHOR_BATCH_SIZE = 1 << 19


def write_index(
    texts: DataFrame, folder: str | None = None, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Build an inverted index over (`key`, `text`) rows and write it to a new folder (default: a scratch folder).

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each index row holds
    `segment`, `term` and `gaps`: the term's positions in the segment, delta-encoded as 32-bit integers. Each
    segment also has a metadata row with the `keys` of its texts and their `lengths` in words.
    """
    key_type = texts.schema["key"].dataType.simpleString()

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_segment_id = TaskContext.get().partitionId() << 32
        for segment_id, batch in enumerate(
            rebatch_by_size(batches, segment_bytes), first_segment_id
        ):
            yield _build_inverted_index(segment_id, batch)

    schema = f"segment bigint, term string, gaps binary, keys array<{key_type}>, lengths array<bigint>"
    return store(
        texts.select("key", "text").mapInArrow(index_partition, schema), folder
    )


def get_indexed_texts(index: DataFrame) -> DataFrame:
    """Return the `key` and `n_words` of every indexed text."""
    metadata = index.filter(col("term") == _METADATA_TERM)
    return metadata.select(inline(arrays_zip("keys", "lengths"))).toDF("key", "n_words")


def find_passages(
    index: DataFrame,
    items: DataFrame,
    window: int,
    slop: int = 0,
    block_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Find passages in the indexed texts that match an n-gram from `items`, a DataFrame of (`key`, `text`).

    An n-gram is `window` consecutive words, or the whole item if it is shorter. A match is a minimal span that
    contains those words in order with at most `slop` other words between them in total. Overlapping matches of
    an item are merged into one row of `key`, `item`, `start`, `end` (zero-based word offsets, end exclusive) and
    `exact`. Exact and sloppy phrase matches are returned as separate rows.

    Items are indexed like the corpus, in blocks, and each block is paired with each segment by a join on `term`.
    """
    if window < 1 or slop < 0:
        raise ValueError("window must be positive and slop must not be negative")
    total_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 1
    item_index = write_index(
        items.repartition(ceil(total_bytes / block_bytes)), segment_bytes=block_bytes
    )
    joined = index.join(
        item_index.toDF("block", "term", "item_gaps", "item_keys", "item_lengths"),
        "term",
    )

    def search(shared_terms: pa.Table) -> pa.Table:
        return _search_segment(shared_terms, window, slop)

    key_type, item_type = (
        df.schema["keys"].dataType.elementType.simpleString()
        for df in (index, item_index)
    )
    schema = (
        f"key {key_type}, item {item_type}, start bigint, end bigint, exact boolean"
    )
    return joined.groupBy("segment", "block").applyInArrow(search, schema)


def _build_inverted_index(segment_id: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(batch["text"], NOT_ALPHANUMERIC, lower=True)
    n_terms = len(words.vocabulary)
    positions = (
        np.sort(
            words.ids.astype(np.int64) << _POSITION_BITS | np.arange(len(words.ids))
        )
        & _POSITION_MASK
    )
    term_offsets = prefix_sums(np.bincount(words.ids, minlength=n_terms))
    gaps = np.diff(positions, prepend=0)
    gaps[term_offsets[:-1]] = positions[term_offsets[:-1]]
    metadata_offsets = np.insert(np.full(n_terms + 1, len(batch)), 0, 0)
    return pa.record_batch(
        {
            "segment": np.full(n_terms + 1, segment_id),
            "term": pa.concat_arrays(
                [pa.array([_METADATA_TERM]), words.vocabulary.view(pa.string())]
            ),
            "gaps": binary_array(gaps.astype("<u4"), 4 * np.insert(term_offsets, 0, 0)),
            "keys": pa.ListArray.from_arrays(metadata_offsets, batch["key"]),
            "lengths": pa.ListArray.from_arrays(metadata_offsets, words.counts()),
        }
    )


class _PostingLists(NamedTuple):
    """Posting lists in one sorted array with a sentinel at each end. List i starts at `postings[starts[i]]`."""

    postings: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def decode(cls, gaps: pa.ChunkedArray) -> _PostingLists:
        data, offsets = text_bytes(gaps.combine_chunks())
        starts = offsets[:-1] // 4
        sizes = np.diff(offsets) // 4
        gap_sums = prefix_sums(np.frombuffer(data, "<u4").astype(np.int64))
        postings = gap_sums[1:] + np.repeat(
            (np.arange(len(sizes)) << _POSITION_BITS) - gap_sums[starts], sizes
        )
        return cls(
            np.concatenate([[-(1 << 62)], postings, [1 << 62]]), starts + 1, sizes
        )

    def first_from(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given position."""
        base = term_ids << _POSITION_BITS
        return np.minimum(
            self.postings[np.searchsorted(self.postings, base + positions)] - base,
            _SENTINEL_DISTANCE,
        )

    def last_before(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        base = term_ids << _POSITION_BITS
        return np.maximum(
            self.postings[np.searchsorted(self.postings, base + positions) - 1] - base,
            -_SENTINEL_DISTANCE,
        )


def _search_segment(shared_terms: pa.Table, window: int, slop: int) -> pa.Table:
    """Match a block of items against a segment, using both sides' posting lists for their shared terms."""
    metadata = shared_terms.filter(pc.field("term") == _METADATA_TERM)
    keys, lengths, item_keys, item_lengths = (
        metadata[name][0].values
        for name in ("keys", "lengths", "item_keys", "item_lengths")
    )
    index = _PostingLists.decode(shared_terms["gaps"])
    text_starts = prefix_sums(lengths.to_numpy())

    # A passage is a (start, end) pair, with the item index and exact-match flag packed into the high bits of each.
    passages = [np.empty((2, 0), np.int64)]
    for items, phrases in _iter_windows(
        _PostingLists.decode(shared_terms["item_gaps"]), item_lengths.to_numpy(), window
    ):
        for chunk in chunk_by_weight(
            index.sizes[phrases].min(axis=1), _ANCHOR_BATCH_SIZE
        ):
            phrase_idx, start, end = _intersect_postings(index, phrases[chunk], slop)
            within_text = (
                end <= text_starts[np.searchsorted(text_starts, start, "right")]
            )
            prefix = (
                2 * items[chunk][phrase_idx] + (end - start == phrases.shape[1])
            ) << _POSITION_BITS
            passages.append(
                _merge_overlaps(
                    np.stack([prefix + start, prefix + end])[:, within_text]
                )
            )

    merged = _merge_overlaps(np.concatenate(passages, axis=1))
    item_idx, is_exact = np.divmod(merged[0] >> _POSITION_BITS, 2)
    start, end = merged & _POSITION_MASK
    text_idx = np.searchsorted(text_starts, start, "right") - 1
    return pa.table(
        {
            "key": keys.take(text_idx),
            "item": item_keys.take(item_idx),
            "start": start - text_starts[text_idx],
            "end": end - text_starts[text_idx],
            "exact": is_exact.astype(bool),
        }
    )


def _iter_windows(
    item_postings: _PostingLists, lengths: np.ndarray, window: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per n-gram width, the item indices and term ids of distinct n-grams with all terms in the segment."""
    item_starts = prefix_sums(lengths)
    postings = item_postings.postings[1:-1]
    term_ids = np.full(item_starts[-1], -1)
    term_ids[postings & _POSITION_MASK] = postings >> _POSITION_BITS
    widths = np.minimum(lengths, window)
    for width in np.unique(widths[widths > 0]):
        item_idx, offset = members(np.where(widths == width, lengths - width + 1, 0))
        rows = np.column_stack(
            [
                item_idx,
                *(term_ids[item_starts[item_idx] + offset + i] for i in range(width)),
            ]
        )
        rows = np.unique(rows[(rows >= 0).all(axis=1)], axis=0)
        yield rows[:, 0], rows[:, 1:]


def _intersect_postings(
    index: _PostingLists, phrases: np.ndarray, slop: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Intersect posting lists, rarest term first, and return each match's phrase index, start and end."""
    width = phrases.shape[1]
    rarest_pos, *other_positions = np.argsort(index.sizes[phrases], axis=1).T
    anchor_terms = phrases[np.arange(len(phrases)), rarest_pos]
    phrase_idx, posting_idx = members(index.sizes[anchor_terms])
    anchor = (
        index.postings[index.starts[anchor_terms][phrase_idx] + posting_idx]
        & _POSITION_MASK
    )
    for term_pos in other_positions:
        offset = (term_pos - rarest_pos)[phrase_idx]
        earliest = anchor + offset - slop * (offset < 0)
        within_slop = (
            index.first_from(phrases[phrase_idx, term_pos[phrase_idx]], earliest)
            <= earliest + slop
        )
        phrase_idx = phrase_idx[within_slop]
        anchor = anchor[within_slop]

    # Each term is individually within the slop. Expand from the anchor to find the minimal span with all in order.
    first, last = anchor, anchor
    for right, left in zip(range(width), reversed(range(width)), strict=True):
        last = np.where(
            right > rarest_pos[phrase_idx],
            index.first_from(phrases[phrase_idx, right], last + 1),
            last,
        )
        first = np.where(
            left < rarest_pos[phrase_idx],
            index.last_before(phrases[phrase_idx, left], first),
            first,
        )
    phrase_idx, first, last = np.unique(
        np.stack([phrase_idx, first, last])[:, last - first < width + slop], axis=1
    )

    same_phrase = phrase_idx[1:] == phrase_idx[:-1]
    is_minimal = np.ones(len(phrase_idx), bool)
    is_minimal[1:] &= ~(same_phrase & (first[1:] == first[:-1]))
    is_minimal[:-1] &= ~(same_phrase & (last[1:] == last[:-1]))
    return phrase_idx[is_minimal], first[is_minimal], last[is_minimal] + 1


def _merge_overlaps(spans: np.ndarray) -> np.ndarray:
    starts, ends = np.sort(spans, axis=1)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] >= ends[:-1]
    return np.stack([starts[is_new_span], ends[np.roll(is_new_span, -1)]])
