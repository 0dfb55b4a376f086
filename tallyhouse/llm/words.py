"""Vectorized word splitting for Arrow batches within a task, without allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Bytes of text a task processes at a time. Memory usage is roughly 20 times this size.
BATCH_BYTES = 2 << 20


class TokenizedTexts(NamedTuple):
    """Flattened, dictionary-encoded words for a batch of texts. Text i spans `ids[bounds[i]:bounds[i + 1]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def cut(cls, data: bytes, starts: np.ndarray, bounds: np.ndarray) -> TokenizedTexts:
        """Split `data` into words at the offsets in `starts` and dictionary-encode them."""
        encoded = binary_array(data, np.append(starts, len(data))).dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        distinct_words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
        )[self.ids]


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
) -> TokenizedTexts:
    """Split texts into words on ASCII `separators`. Null texts have no words. `lower` lowercases A-Z only."""
    data, offsets = text_bytes(texts)
    in_word = np.frombuffer(
        data.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    is_start = in_word.copy()
    is_start[1:] &= ~in_word[:-1]
    text_starts = offsets[offsets < len(data)]
    is_start[text_starts] = in_word[text_starts]
    word_bytes = (data.lower() if lower else data).translate(None, separators)
    return TokenizedTexts.cut(
        word_bytes,
        np.flatnonzero(is_start[in_word]),
        np.searchsorted(np.flatnonzero(is_start), offsets),
    )


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and each text's start offset, plus the end offset. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return bytes(memoryview(data or b"")[bounds[0] : bounds[-1]]), bounds - bounds[0]


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of `data` between consecutive byte offsets."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch],
    target_bytes: int = BATCH_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with about `target_bytes` of data in `column`. Oversized values are not split."""
    pending, pending_bytes = [], 0
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + 16
        )
        for chunk in chunk_by_weight(sizes, max(target_bytes // 8, 1)):
            pending.append(batch[chunk])
            pending_bytes += sizes[chunk].sum()
            if pending_bytes >= target_bytes:
                yield pa.concat_batches(pending)
                pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)


def chunk_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices, each with a total weight below `limit` when its last element is excluded."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(weights) - weights) // limit, prepend=-1)
    )
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(weights)])
    ]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums of `values`, followed by the total."""
    return np.insert(np.cumsum(values), 0, 0)


def members(group_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group id and index within its group, for consecutive groups of the given sizes."""
    group_ids = np.repeat(np.arange(len(group_sizes)), group_sizes)
    return group_ids, np.arange(len(group_ids)) - prefix_sums(group_sizes)[group_ids]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to distribute 64-bit integers uniformly."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
