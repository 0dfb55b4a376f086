"""Detect benchmark contamination in training documents using a positional index of the corpus.

The index is built once and can be persisted, so checking a new benchmark does not require rescanning the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.llm.documents import select_keyed_texts, anti_join_by_key
from tallyhouse.llm.postings import (
    SEGMENT_BYTES,
    find_passages,
    get_indexed_texts,
    write_index,
)
from tallyhouse.llm.storage import keeps_only_result
from tallyhouse.operators.joins import join_aggregate

WINDOW_WORDS = 10


def index_documents(
    documents: DataFrame,
    index_dir: str | None = None,
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Write a positional index of the documents to a new `index_dir`, or to a scratch directory if omitted."""
    return write_index(select_keyed_texts(documents), index_dir, segment_bytes)


def find_benchmark_passages(
    index: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Find phrase and proximity matches for `benchmark` rows (`item_id`, `text`). See `find_passages` for output."""
    return find_passages(
        index,
        benchmark.select(col("item_id").cast("string").alias("key"), "text"),
        window,
        slop,
    )


def contamination(index: DataFrame, passages: DataFrame) -> DataFrame:
    """Compute contamination metrics for each indexed row.

    Returns `doc_id`, `n_words`, `n_hit` (words covered by phrase matches) and `contaminated` (`n_hit` > 0).
    `items` lists the ids of benchmark items with a phrase match, sorted as strings, and `near_items` lists those
    with only proximity matches.

    Null and empty texts have no words, in both the corpus and the benchmark. Rows with a null or duplicate id are
    each evaluated on their own text. Items that share an id count as one; an item with a null id counts towards
    `n_hit` but is not listed. An empty benchmark flags no documents.
    """
    is_exact = col("exact")
    empty_array = array().cast("array<string>")
    match_stats = passages.groupBy("key").agg(
        _span_union_length(
            sort_array(collect_set(when(is_exact, struct("start", "end"))))
        ).alias("n_hit"),
        sort_array(collect_set(when(is_exact, col("item")))).alias("items"),
        sort_array(collect_set("item")).alias("all_items"),
    )
    return join_aggregate(
        get_indexed_texts(index), match_stats, ["key"], "left"
    ).select(
        "key.doc_id",
        "n_words",
        zeroifnull("n_hit").alias("n_hit"),
        coalesce("items", empty_array).alias("items"),
        coalesce(array_except("all_items", "items"), empty_array).alias("near_items"),
        (zeroifnull("n_hit") > 0).alias("contaminated"),
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop documents with any benchmark match, preserving all columns. Documents with no words are kept."""
    return anti_join_by_key(
        documents, _find_contaminated_keys(documents, benchmark, window, slop)
    )


@keeps_only_result
def _find_contaminated_keys(
    documents: DataFrame, benchmark: DataFrame, window: int, slop: int
) -> DataFrame:
    return (
        find_benchmark_passages(index_documents(documents), benchmark, window, slop)
        .select("key")
        .distinct()
    )


def _span_union_length(spans: Column) -> Column:
    """Count the positions covered by the union of `spans`, which must be sorted by start."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc.reach, span.end)
        return struct(
            max_end.alias("reach"),
            (acc.size + max_end - greatest(acc.reach, span.start)).alias("size"),
        )

    return aggregate(spans, expr("struct(0L AS reach, 0L AS size)"), merge_span).size
