"""Predefined queries that run each corpus operator on a folder of `documents`, `pages` and `benchmark` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha1,
    sha2,
    size,
    transform,
)

from tallyhouse.llm.decontamination import (
    find_benchmark_passages,
    contamination,
    index_documents,
)
from tallyhouse.llm.jaccard import similarity_groups
from tallyhouse.llm.line_dedup import deduplicate_lines
from tallyhouse.llm.mixing import sample_mixture
from tallyhouse.llm.pii.examples import generate_synthetic_examples
from tallyhouse.llm.pii.model import train_span_model
from tallyhouse.llm.pii.redaction import find_personal_data
from tallyhouse.llm.quality import BASE_POLICY, apply_policy, write_quality_metrics
from tallyhouse.llm.sharding import interleave, write_shards
from tallyhouse.llm.storage import read_table
from tallyhouse.llm.token_counts import DEFAULT_VOCABULARY, count_tokens
from tallyhouse.llm.topics import describe_documents
from tallyhouse.llm.warc.reader import read_archives, resolve_revisits
from tallyhouse.llm.warc.writer import PAGE_ID_FIELD, write_archives
from tallyhouse.sources.scratch import create_scratch_folder

# Per-record overhead in a record file: the length field and checksums.
_RECORD_OVERHEAD_BYTES = 16


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip all pages through WARC archives and return each page's resolved payload size and digest."""
    archive_path = create_scratch_folder(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), archive_path)
    records = read_archives(spark, archive_path).records.withColumns(
        {
            "page_id": col("headers")[PAGE_ID_FIELD.lower()].cast("long"),
            "payload_bytes": length("payload").cast("long"),
            "payload_digest": sha1("payload"),
        }
    )
    return resolve_revisits(
        records, "page_id", "payload_bytes", "payload_digest"
    ).selectExpr(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        "if(record_type = 'revisit', original.page_id, NULL) AS refers_to",
    )


def shard_manifest(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Write all documents to shards with equal row counts, stratified by source, and return the manifest."""
    sharded_df = interleave(read_table(spark, folder, "documents"), shards)
    content = coalesce("text", lit("")).cast("binary")
    return write_shards(
        sharded_df, f"{create_scratch_folder(spark, 'shards')}/documents"
    ).select(
        "doc_id",
        (length(content).cast("long") + _RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def benchmark_contamination(
    spark: SparkSession, folder: str, slop: int = 2
) -> DataFrame:
    """Return each document's exact overlap with benchmark items and its count of additional near-matched items."""
    index = index_documents(read_table(spark, folder, "documents"))
    passages = find_benchmark_passages(
        index, read_table(spark, folder, "benchmark"), slop=slop
    )
    return contamination(index, passages).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
        "bigint(size(near_items)) AS n_near_items",
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return every document after removing lines that duplicate an earlier line or differ from it by one word."""
    return deduplicate_lines(read_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, base policy failure flag and prose policy result."""
    metrics_df = write_quality_metrics(read_table(spark, folder, "documents"))
    evaluated_df = apply_policy(metrics_df).withColumn(
        "base_failed", ~BASE_POLICY.keeps(col("failure_bits"))
    )
    first_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return evaluated_df.select(*first_cols, *evaluated_df.drop(*first_cols).columns)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts and a digest of PII spans flagged `certain`, plus all spans as `kind:start:end`."""
    documents = read_table(spark, folder, "documents")
    pii_df = find_personal_data(
        documents, train_span_model(generate_synthetic_examples(documents))
    )
    certain_spans = F.filter("spans", lambda span: span.certain)

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(certain_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return pii_df.select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def near_duplicate_groups(
    spark: SparkSession, folder: str, width: int = 4, percent: int = 85
) -> DataFrame:
    """Label each document with the minimum id in its connected component of near-duplicates."""
    components = similarity_groups(
        read_table(spark, folder, "documents"), width, percent
    )
    return components.select("doc_id", "n_shingles", "component_id")


def mixture_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability and outcome under temperature sampling by source, language and topic."""
    sampled_df = sample_mixture(
        describe_documents(read_table(spark, folder, "documents"))
    )
    return sampled_df.select(
        "key.doc_id", "source", "lang", "topic", "n_tokens", "probability", "sampled"
    )


def token_counts(
    spark: SparkSession,
    folder: str,
    vocabulary: str = DEFAULT_VOCABULARY,
    limit: int = 4096,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a context length of `limit` tokens."""
    counts_df = count_tokens(read_table(spark, folder, "documents"), vocabulary)
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)
