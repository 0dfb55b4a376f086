"""Corpus-wide deduplication of lines, covering exact duplicates and near-duplicates that differ by a few words.

Near-duplicates are found with a deletion-neighbourhood join. A variant of a line has `max_edits` gaps, each of
which replaces zero or one word, and its hash includes the gap positions. Two lines share a variant if and only
if they are within the maximum edit distance. Each line therefore only needs to be compared with the earliest
line in each variant's bucket, so comparisons grow linearly, not quadratically, for lines from the same template.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    arrow_udf,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from tallyhouse.llm.arrays import let
from tallyhouse.llm.documents import select_keyed_texts
from tallyhouse.llm.storage import keeps_only_result, store
from tallyhouse.llm.words import (
    TokenizedTexts,
    chunk_by_weight,
    rebatch_by_size,
    members,
    mix64,
    split_words,
    prefix_sums,
)
from tallyhouse.operators.joins import join_aggregate
from tallyhouse.operators.ordered import with_row_number

_VARIANT_BATCH_SIZE = 1 << 18


def deduplicate_lines(
    documents: DataFrame, max_edits: int = 1, min_words: int = 5
) -> DataFrame:
    """Remove the duplicate lines found by `repeated_lines` from each document.

    Returns `doc_id`, the deduplicated `text`, `n_lines`, `n_exact` and `n_near` for each input row. Retained
    lines are unchanged, and blank lines are always retained. A null text stays null and has no lines; a text
    with all its lines removed becomes empty. Other columns are ignored.
    """
    removals = repeated_lines(documents, max_edits, min_words).groupBy("key")
    removals = removals.agg(
        collect_list("line").alias("removed"), count_if("exact").alias("n_exact")
    )

    def join_retained_lines(lines: Column) -> Column:
        indices = array_except(sequence(lit(0), size(lines) - 1), "removed")
        return array_join(transform(indices, lambda index: lines[index]), "\n")

    lines = split("text", "\n")
    return join_aggregate(
        select_keyed_texts(documents), removals, ["key"], "left"
    ).select(
        "key.doc_id",
        when(isnull("removed"), col("text"))
        .otherwise(let(lines, join_retained_lines))
        .alias("text"),
        zeroifnull(array_size(lines)).cast("long").alias("n_lines"),
        zeroifnull("n_exact").alias("n_exact"),
        zeroifnull(array_size("removed") - col("n_exact")).alias("n_near"),
    )


@keeps_only_result
def repeated_lines(
    documents: DataFrame, max_edits: int = 1, min_words: int = 5
) -> DataFrame:
    """Return the document `key`, zero-based `line` number and `exact` flag of each duplicate of an earlier line.

    Lines are split on line feeds and compared as sequences of words delimited by ASCII whitespace. Two lines of
    at least `min_words` words are near-duplicates if at most `max_edits` word insertions, deletions or
    substitutions turn one into the other. Shorter lines must match exactly, since a single word can change their
    meaning. The earlier line counts even if it is itself a duplicate.

    Documents are ordered by id, nulls last, with a hash of the text as the tiebreaker. Rows with the same id and
    text are treated as one document. Lines are compared in full regardless of length. A line of n words has about
    (2n) ** max_edits / max_edits! variants, so `max_edits` above 1 is best suited to short lines.
    """
    if max_edits < 0 or min_words <= max_edits:
        raise ValueError("max_edits must not be negative, and min_words must exceed it")
    texts = select_keyed_texts(documents)
    flagged = _find_duplicates_and_candidates(texts, max_edits, min_words)
    candidates = with_row_number(
        _fetch_lines(texts, flagged.filter("NOT exact")), ["key", "line"], "number"
    )
    near_duplicates = candidates.join(
        _find_near_duplicates(candidates.select("number", "text"), max_edits),
        "number",
        "left_semi",
    )
    return flagged.filter("exact").unionByName(
        near_duplicates.selectExpr("key", "line", "false AS exact")
    )


def within_edit_distance(left: Sequence, right: Sequence, max_edits: int) -> bool:
    """Return whether the edit distance between two sequences is at most `max_edits`."""
    if abs(len(left) - len(right)) > max_edits:
        return False
    mismatch = next(
        (
            index
            for index, (a, b) in enumerate(zip(left, right, strict=False))
            if a != b
        ),
        None,
    )
    if mismatch is None:
        return True
    steps = ((1, 1), (1, 0), (0, 1))
    return max_edits > 0 and any(
        within_edit_distance(left[mismatch + i :], right[mismatch + j :], max_edits - 1)
        for i, j in steps
    )


@keeps_only_result
def _find_duplicates_and_candidates(
    texts: DataFrame, max_edits: int, min_words: int
) -> DataFrame:
    """Return the `exact` duplicates of earlier lines, plus candidates that may share a variant with another line."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _fingerprint_lines(batch, max_edits, min_words)
            for batch in rebatch_by_size(batches)
        )

    schema = f"key {texts.schema['key'].dataType.simpleString()}, line int, high long, low long, pieces array<long>"
    lines = store(texts.mapInArrow(fingerprint_batches, schema)).withColumn(
        "place", struct("key", "line")
    )
    occurrences = lines.groupBy("high", "low").agg(
        F.min("place").alias("first"), count("*").alias("copies")
    )

    segments = lines.select("high", explode("pieces").alias("piece"))
    shared = (
        segments.groupBy("piece")
        .agg((F.min("high") < F.max("high")).alias("shared"))
        .filter("shared")
    )
    candidates = store(
        join_aggregate(segments, shared, ["piece"]).select("high", "shared").distinct()
    )

    flagged = join_aggregate(
        lines, occurrences.filter("copies > 1"), ["high", "low"], "left"
    ).join(candidates, "high", "left")
    flagged = flagged.withColumn("exact", expr("coalesce(place > first, false)"))
    return flagged.filter("exact OR shared").select("key", "line", "exact").distinct()


def _fingerprint_lines(
    batch: pa.RecordBatch, max_edits: int, min_words: int
) -> pa.RecordBatch:
    """Return the document key, line number, 128-bit fingerprint and segment hashes of each non-blank line."""
    lines = pc.split_pattern(batch["text"].fill_null(""), "\n")
    row_indices, line_numbers = members(lines.value_lengths().to_numpy())
    words = split_words(lines.flatten())
    hashes, counts = words.hashes(), words.counts()
    positional_hashes = _hash_with_position(hashes, members(counts)[1])
    high, low = (
        np.diff(prefix_sums(terms)[words.bounds]).view(np.int64)
        for terms in (positional_hashes, mix64(positional_hashes))
    )
    has_min_words = counts >= min_words
    segment_hashes = _hash_segments(
        prefix_sums(hashes),
        words.bounds[:-1][has_min_words],
        counts[has_min_words],
        max_edits,
    )
    columns = {
        "key": batch["key"].take(row_indices),
        "line": line_numbers.astype(np.int32),
        "high": high,
        "low": low,
        "pieces": pa.ListArray.from_arrays(
            prefix_sums(has_min_words * segment_hashes.shape[1]), segment_hashes.ravel()
        ),
    }
    return pa.record_batch(columns).filter(counts > 0)


def _hash_segments(
    hash_sums: np.ndarray, starts: np.ndarray, counts: np.ndarray, max_edits: int
) -> np.ndarray:
    """Return a row of segment hashes per line, such that lines within `max_edits` share at least one hash.

    If the longer line is split into `max_edits + 1` segments, one of them occurs in the other line at a nearby
    offset (Li et al., "Pass-Join", 2011). Most lines share no segment, which avoids generating their variants.
    """
    hashes = []
    for length_diff in range(max_edits + 1):
        length = counts + length_diff
        for segment in range(max_edits + 1):
            remaining = max_edits - segment
            for shift in range(
                max(-segment, -length_diff - remaining),
                min(segment, remaining - length_diff) + 1,
            ):
                lower, upper = (
                    np.clip(length * boundary // (max_edits + 1) + shift, 0, counts)
                    for boundary in (segment, segment + 1)
                )
                hashes.append(
                    hash_sums[starts + upper]
                    - hash_sums[starts + lower]
                    + mix64(length * (max_edits + 1) + segment)
                )
    return np.column_stack(hashes).view(np.int64)


def _fetch_lines(texts: DataFrame, line_refs: DataFrame) -> DataFrame:
    requested = line_refs.groupBy("key").agg(collect_list("line").alias("wanted"))

    def select_lines(lines: Column) -> Column:
        return transform(
            "wanted", lambda line: struct(line.alias("line"), lines[line].alias("text"))
        )

    fetched = join_aggregate(texts, requested, ["key"]).select(
        "key", inline(let(split("text", "\n"), select_lines))
    )
    return store(fetched.distinct())


def _find_near_duplicates(lines: DataFrame, max_edits: int) -> DataFrame:
    """Given distinct lines numbered in order, return the `number` of each within `max_edits` of an earlier one."""

    def generate_variants(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            for line_ids, variant_hashes in _iter_variant_hashes(
                split_words(batch["text"]), max_edits
            ):
                yield pa.record_batch(
                    {
                        "number": batch["number"].take(line_ids),
                        "variant": variant_hashes,
                    }
                )

    @arrow_udf("boolean")
    def is_near_duplicate(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(
            left.cast(pa.binary()).to_pylist(),
            right.cast(pa.binary()).to_pylist(),
            strict=True,
        )
        return pa.array(
            [within_edit_distance(a.split(), b.split(), max_edits) for a, b in pairs],
            pa.bool_(),
        )

    variants = lines.mapInArrow(generate_variants, "number bigint, variant bigint")
    buckets = variants.groupBy("variant").agg(
        F.min("number").alias("earliest"), count("*").alias("holders")
    )
    pairs = join_aggregate(variants, buckets.filter("holders > 1"), ["variant"]).filter(
        "earliest < number"
    )
    pairs = store(pairs.select("number", "earliest").distinct())
    text_pairs = pairs.join(lines, "number").join(
        lines.toDF("earliest", "earlier_text"), "earliest"
    )
    return text_pairs.filter(is_near_duplicate("text", "earlier_text")).select("number")


def _iter_variant_hashes(
    words: TokenizedTexts, num_gaps: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the line index and hash of every variant, in batches.

    A variant's hash is the sum of the positional hashes of its words and gaps. An empty gap shifts subsequent
    words by one position, so prefix sums for each `shift` give the hash of any word range in constant time.
    """
    hashes = words.hashes()
    positions = members(words.counts())[1]
    sums = np.stack(
        [
            prefix_sums(_hash_with_position(hashes, positions + shift))
            for shift in range(num_gaps + 1)
        ]
    )
    starts, ends = words.bounds[:-1], words.bounds[1:]

    def expand_variants(
        line_ids: np.ndarray,
        cursor: np.ndarray,
        prefix_hash: np.ndarray,
        shift: int,
        gaps_left: int,
    ) -> Iterator:
        if gaps_left == 0:
            yield line_ids, (
                prefix_hash + sums[shift, ends[line_ids]] - sums[shift, cursor]
            ).view(np.int64)
            return
        num_positions = ends[line_ids] - cursor + 1
        for chunk in chunk_by_weight(num_positions, _VARIANT_BATCH_SIZE):
            parent, gap_offset = members(num_positions[chunk])
            child_line_ids = line_ids[chunk][parent]
            begin = cursor[chunk][parent]
            gap = begin + gap_offset
            child_hash = (
                prefix_hash[chunk][parent]
                + sums[shift, gap]
                - sums[shift, begin]
                + mix64(gap - starts[child_line_ids] + shift)
            )
            yield from expand_variants(
                child_line_ids, gap, child_hash, shift + 1, gaps_left - 1
            )
            on_word = gap < ends[child_line_ids]
            yield from expand_variants(
                child_line_ids[on_word],
                gap[on_word] + 1,
                child_hash[on_word],
                shift,
                gaps_left - 1,
            )

    return expand_variants(
        np.arange(len(starts)), starts, np.zeros(len(starts), np.uint64), 0, num_gaps
    )


def _hash_with_position(hashes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return mix64(hashes + positions.astype(np.uint64))
