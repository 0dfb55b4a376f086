"""Exact Jaccard self-join on word n-grams using vertical partitioning, and connected components of its matches.

N-grams are ordered by their 64-bit hash, and the hash range is split into equal fragments. The overlap of two
documents is counted per fragment, and the sum determines whether they match. Three lossless pruning steps keep
the number of candidate pairs close to the number of documents:

1. Prefiltering: a document with too many n-grams unique to it cannot match. The start of the hash range is
   enough to rule out most such documents.
2. Deduplication and prefix filtering: identical sets are collapsed, and two distinct sets can only match if they
   share one of their rarest n-grams.
3. Pivot selection: among the sets containing such an n-gram, each iteration compares a few pivots with the rest.
   Pairs already in the same component are skipped, so a large group of near-duplicates is never expanded into
   all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_xor,
    coalesce,
    collect_list,
    count,
    explode,
    expr,
    first,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tallyhouse.llm.documents import document_key, select_keyed_texts
from tallyhouse.llm.storage import keeps_only_result, store
from tallyhouse.llm.words import (
    rebatch_by_size,
    members,
    mix64,
    split_words,
    prefix_sums,
)
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import join_aggregate

# The prefilter reads this multiple of the largest fraction of n-grams that can be unique to a matching document.
_PREFILTER_MARGIN = 1.6
_PARITY_WORDS = 4
_PIVOT_GROWTH = 32
_MEMBERS_PER_BLOCK = 256


@keeps_only_result
def similarity_groups(
    documents: DataFrame, width: int = 5, percent: int = 80, fragments: int = 8
) -> DataFrame:
    """Group near-duplicates, returning `key`, `doc_id`, `n_shingles`, `component_id` and `keeper` per input row.

    A document's shingle set is its distinct n-grams of `width` words, after lowercasing A-Z and splitting on ASCII
    whitespace. A shorter text yields one n-gram. A null or blank text yields none and never matches. Two documents
    match if their Jaccard similarity is at least `percent` per cent. `component_id` is the smallest id in the
    connected component, and `keeper` flags the document with that id. Rows with a null or duplicate id are compared
    by their own text; `component_id` is null if all ids in the group are null. Other columns are ignored.
    """
    prefiltered, doc_sets, sets = _deduplicate_shingle_sets(documents, width, percent)
    singletons = prefiltered.filter("NOT may_link").selectExpr(
        "key", "n_shingles", "key AS first"
    )
    labelled = sets.join(
        _find_connected_components(sets, percent, fragments), "node", "left"
    )
    labelled = labelled.select(
        "digest", "first", coalesce("component", "node").alias("component")
    )
    canonical_keys = join_aggregate(
        labelled.drop("first"),
        labelled.groupBy("component").agg(F.min("first").alias("first")),
        ["component"],
    )
    grouped = doc_sets.join(canonical_keys, "digest").select(*singletons.columns)
    return grouped.unionByName(singletons).selectExpr(
        "key",
        "key.doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "key = first AS keeper",
    )


def similarity_join(
    documents: DataFrame, width: int = 5, percent: int = 80, fragments: int = 8
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and the documents whose sets are identical.

    The first DataFrame has `left_id`, `right_id`, `overlap` and `jaccard`, with each set identified by its smallest
    document id. The second maps every other `doc_id` with the same set to that id (`same_as`).

    Matching follows the same rules as `similarity_groups`. Prefer that function if only the groups are needed,
    since the number of pairs is quadratic in the size of a near-duplicate group.
    """
    _, doc_sets, sets = _deduplicate_shingle_sets(documents, width, percent)
    entries = _build_prefix_buckets(sets, percent)
    block_counts = entries.groupBy("gram").agg(
        expr(f"1 + count(*) DIV {_MEMBERS_PER_BLOCK}").alias("blocks")
    )
    all_pivots = join_aggregate(entries, block_counts, ["gram"]).selectExpr(
        "*", "node AS component", "true AS is_pivot"
    )
    edges = _links(
        store(_candidate_pairs(store(all_pivots), percent)),
        store(_partition_vertically(sets, fragments)),
        percent,
    )

    node_keys = sets.select("node", "first")
    keyed_edges = edges.join(node_keys, "node").join(
        node_keys.toDF("pivot", "other"), "pivot"
    )
    duplicates = doc_sets.join(sets.select("digest", "first"), "digest").filter(
        "key > first"
    )
    return (
        keyed_edges.selectExpr(
            "least(first, other).doc_id AS left_id",
            "greatest(first, other).doc_id AS right_id",
            "overlap",
            "overlap / (sizes - overlap) AS jaccard",
        ),
        duplicates.selectExpr("key.doc_id", "first.doc_id AS same_as"),
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one row per group from `similarity_groups`, preserving all columns. Duplicate rows are kept only once."""
    canonical_keys = (
        similarity_groups(documents, width, percent)
        .filter("keeper")
        .select("key")
        .distinct()
    )
    keyed_rows = documents.select(
        document_key(documents).alias("key"), struct("*").alias("row")
    )
    return (
        keyed_rows.dropDuplicates(["key"])
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
    )


def _deduplicate_shingle_sets(
    documents: DataFrame, width: int, percent: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all rows' prefilter results, the candidates with their set's `digest`, and one `node` per distinct set."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent must be from 1 to 100")
    texts = select_keyed_texts(documents)
    prefiltered = _prefilter_candidates(texts, width, percent)
    candidates = join_aggregate(
        texts,
        prefiltered.filter("may_link").select("key").distinct(),
        ["key"],
        "left_semi",
    )
    digest = struct(
        xxhash64("grams").alias("high"), xxhash64(lit(1), "grams").alias("low")
    )
    doc_sets = store(
        _build_shingle_sets(candidates, width).withColumn("digest", digest)
    )
    sets = doc_sets.groupBy("digest").agg(
        F.min("key").alias("first"), first("grams").alias("grams")
    )
    return (
        prefiltered,
        doc_sets,
        store(sets.withColumn("node", monotonically_increasing_id())),
    )


def _build_shingle_sets(
    texts: DataFrame, width: int, fraction: float = 1.0
) -> DataFrame:
    """Return each text's `key`, `n_shingles`, and the sorted `grams` in the first `fraction` of the hash range."""
    max_hash = int(min(fraction, 1.0) * 2**64) - 2**63 - 1

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            text_idx, grams = _hash_distinct_ngrams(batch["text"], width)
            in_range = grams <= max_hash
            offsets = prefix_sums(np.bincount(text_idx[in_range], minlength=len(batch)))
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_shingles": np.bincount(text_idx, minlength=len(batch)),
                    "grams": pa.ListArray.from_arrays(offsets, grams[in_range]),
                }
            )

    key_type = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(
        shingle_batches, f"key {key_type}, n_shingles bigint, grams array<bigint>"
    )


def _hash_distinct_ngrams(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each text's distinct n-grams, sorted by index and then hash."""
    words = split_words(texts, lower=True)
    hashes = words.hashes()
    text_idx, position = members(words.counts())
    remaining = words.counts()[text_idx] - position
    grams = np.zeros_like(hashes)
    for offset, factor in enumerate(mix64(np.arange(width)) | np.uint64(1)):
        grams += np.roll(hashes, -offset) * factor * (remaining > offset)
    is_ngram_start = (remaining >= width) | (position == 0)
    text_idx = text_idx[is_ngram_start]
    grams = grams[is_ngram_start].view(np.int64)
    for start, stop in pairwise(
        np.searchsorted(text_idx, np.arange(len(texts) + 1)).tolist()
    ):
        grams[start:stop].sort()
    is_first = np.ones(len(grams), bool)
    is_first[1:] = (grams[1:] != grams[:-1]) | (text_idx[1:] != text_idx[:-1])
    return text_idx[is_first], grams[is_first]


@keeps_only_result
def _prefilter_candidates(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Return each text's `key`, `n_shingles`, and whether it could share enough shingles to match (`may_link`)."""
    prefixes = _build_shingle_sets(
        texts, width, _PREFILTER_MARGIN * max(100 - percent, 1) / 100
    )
    prefixes = store(prefixes.withColumn("row", monotonically_increasing_id()))
    rows_by_gram = prefixes.select("row", explode("grams").alias("gram")).groupBy(
        "gram"
    )
    unshared_grams = rows_by_gram.agg(
        F.min("row").alias("row"), count("*").alias("holders")
    ).filter("holders = 1")
    return prefixes.join(
        unshared_grams.groupBy("row").count(), "row", "left"
    ).selectExpr(
        "key",
        "n_shingles",
        f"n_shingles > 0 AND 100 * (n_shingles - zeroifnull(count)) >= {percent} * n_shingles AS may_link",
    )


def _partition_vertically(sets: DataFrame, fragments: int) -> DataFrame:
    """Partition each set by hash range, returning one row of `grams` per set and non-empty `fragment`."""
    if fragments < 1:
        raise ValueError("there must be at least one fragment")
    boundaries = np.array(
        [2**64 * i // fragments - 2**63 for i in range(1, fragments)], np.int64
    )

    def split_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = batch["grams"].flatten()
            row_idx = np.repeat(np.arange(len(batch)), batch["grams"].value_lengths())
            segment_ids = row_idx * fragments + np.searchsorted(
                boundaries, grams, "right"
            )
            starts = np.flatnonzero(np.diff(segment_ids, prepend=-1))
            yield pa.record_batch(
                {
                    "node": batch["node"].take(row_idx[starts]),
                    "fragment": segment_ids[starts] % fragments,
                    "grams": pa.ListArray.from_arrays(
                        np.append(starts, len(grams)), grams
                    ),
                }
            )

    return sets.select("node", "grams").mapInArrow(
        split_sets, "node bigint, fragment bigint, grams array<bigint>"
    )


def _links(pairs: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """Sum each pair's overlap across fragments and keep the pairs that meet the Jaccard threshold."""
    joined = pairs.join(segments, "node").join(
        segments.toDF("pivot", "fragment", "pivot_grams"), ["pivot", "fragment"]
    )
    partial_overlaps = joined.withColumn(
        "overlap", size(array_intersect("grams", "pivot_grams"))
    )
    total_overlaps = partial_overlaps.groupBy("node", "pivot", "sizes").agg(
        F.sum("overlap").alias("overlap")
    )
    return total_overlaps.filter(f"100 * overlap >= {percent} * (sizes - overlap)")


def _find_connected_components(
    sets: DataFrame, percent: int, fragments: int
) -> DataFrame:
    """Return the `component` of every `node` that is connected to a node with a smaller id."""
    segments = store(_partition_vertically(sets, fragments))
    entries = _build_prefix_buckets(sets, percent)
    labels = sets.selectExpr("node", "node AS component").limit(0)
    outside_pivots = 0
    while not (entries := _choose_pivots(entries, labels, outside_pivots)).isEmpty():
        edges = store(
            _links(store(_candidate_pairs(entries, percent)), segments, percent)
        )
        if not edges.isEmpty():
            labels = connected_components(labels.union(edges.select("node", "pivot")))
        # Drop the pivots, which have now been checked against every member of their bucket.
        entries = entries.filter("NOT is_pivot").drop("is_pivot", "component", "blocks")
        outside_pivots = max(outside_pivots, 1) * _PIVOT_GROWTH
    return labels


@keeps_only_result
def _build_prefix_buckets(sets: DataFrame, percent: int) -> DataFrame:
    """Bucket each set by every shared `gram` in its rarest-first prefix, with columns that bound its overlaps.

    `rest` is the number of n-grams from that one onwards, in rarest-first order. `slack` is the set's share of the
    symmetric difference allowed for a match, minus its unshared n-grams, both scaled by 100 + `percent`. `parity`
    is a bitmap signature of its shared n-grams: a bit is set if an odd number of hashes have that bit's index as
    their low bits. The Hamming distance between two signatures is a lower bound on the remaining differences.
    """
    postings = sets.select("node", explode("grams").alias("gram"))
    shared_grams = (
        postings.groupBy("gram").agg(count("*").alias("holders")).filter("holders > 1")
    )
    parity = (
        bit_xor(
            expr(
                f"if(pmod(gram >> 6, {_PARITY_WORDS}) = {word}, shiftleft(1L, int(gram & 63)), 0L)"
            )
        )
        for word in range(_PARITY_WORDS)
    )
    rarest_first = sort_array(collect_list(struct("holders", "gram")))
    set_stats = (
        join_aggregate(postings, shared_grams, ["gram"])
        .repartition("node")
        .groupBy("node")
        .agg(rarest_first.alias("shared"), array(*parity).alias("parity"))
        .join(sets.selectExpr("node", "bigint(size(grams)) AS size"), "node")
        .withColumn("private", expr("size - size(shared)"))
    )
    prefix = expr(
        f"slice(shared, 1, greatest(size * {100 - percent} DIV 100 + 1 - private, 0))"
    )
    entries = store(
        set_stats.select(
            "node", "size", "private", "parity", posexplode(prefix)
        ).selectExpr(
            "col.*",
            "node",
            "size",
            "parity",
            "size - private - pos AS rest",
            f"{100 - percent} * size - {100 + percent} * private AS slack",
        )
    )

    # Deduplicate buckets with identical members. Keep the first in rarest-first order, as it has the loosest bounds.
    bucket_digests = entries.groupBy("gram", "holders").agg(
        count("*").alias("members"),
        bit_xor(xxhash64("node")).alias("high"),
        bit_xor(xxhash64(lit(1), "node")).alias("low"),
    )
    rarest_gram = min_by("gram", struct("holders", "gram")).alias("gram")
    distinct_buckets = (
        bucket_digests.filter("members > 1").groupBy("high", "low").agg(rarest_gram)
    )
    return entries.drop("holders").join(distinct_buckets, "gram", "left_semi")


@keeps_only_result
def _choose_pivots(
    entries: DataFrame, labels: DataFrame, outside_pivots: int
) -> DataFrame:
    """Return the entries of buckets that still span multiple components, adding `component`, `is_pivot` and `blocks`.

    The pivots are the member with the fewest rarer n-grams, around which near-duplicates cluster, plus a sample of
    about `outside_pivots` members outside the bucket's largest component. Members that fail the slack bound even
    against the bucket's maximum slack are pruned. This empties buckets caused by a passage that many dissimilar
    documents share.
    """
    entries = store(
        entries.join(labels, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
    )
    component_stats = entries.groupBy("gram", "component").agg(
        count("*").alias("members"),
        F.min(expr("struct(size - rest AS rarer, node)")).alias("centre"),
        F.max("slack").alias("most_slack"),
    )
    bucket_stats = component_stats.groupBy("gram").agg(
        F.sum("members").alias("members"),
        (F.sum("members") - F.max("members")).alias("outsiders"),
        max_by("component", struct("members", "component")).alias("largest"),
        F.min("centre").node.alias("centre"),
        F.max("most_slack").alias("most_slack"),
    )
    is_sampled = (
        f"component != largest AND pmod(xxhash64(node), outsiders) < {outside_pivots}"
    )
    active_entries = join_aggregate(
        entries, bucket_stats.filter("outsiders > 0"), ["gram"]
    ).filter("slack + most_slack >= 0")
    return active_entries.selectExpr(
        *entries.columns,
        f"node = centre OR {is_sampled} AS is_pivot",
        f"1 + members DIV {_MEMBERS_PER_BLOCK} AS blocks",
    )


def _candidate_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """Pair each pivot with the members of its bucket that are in another component and could meet the threshold.

    Large buckets are salted into blocks, and their pivots are replicated to every block.
    """
    salted_entries = entries.withColumn(
        "block", pmod(xxhash64("node"), "blocks")
    ).alias("a")
    pivots = (
        entries.filter("is_pivot")
        .withColumn("block", explode(expr("sequence(0, blocks - 1)")))
        .alias("b")
    )
    hamming_distance = " + ".join(
        f"bit_count(a.parity[{word}] ^ b.parity[{word}])"
        for word in range(_PARITY_WORDS)
    )
    return (
        salted_entries.join(pivots, ["gram", "block"])
        .filter("a.component != b.component")
        .filter(
            f"{100 + percent} * least(a.rest, b.rest) >= {percent} * (a.size + b.size)"
        )
        .filter(f"{100 + percent} * ({hamming_distance}) <= a.slack + b.slack")
        .selectExpr(
            "greatest(a.node, b.node) AS node",
            "least(a.node, b.node) AS pivot",
            "a.size + b.size AS sizes",
        )
        .distinct()
    )
