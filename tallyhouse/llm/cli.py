"""Command-line interface for running a single corpus job: `python -m tallyhouse.llm JOB INPUT... OUTPUT`.

Each job reads Parquet tables or archives and writes each result to a named subdirectory of the output directory.
Existing output is never overwritten.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence
from inspect import getdoc, signature

from pyspark.sql import SparkSession

from tallyhouse.llm.decontamination import (
    find_benchmark_passages,
    contamination,
    index_documents,
)
from tallyhouse.llm.jaccard import drop_near_duplicates
from tallyhouse.llm.line_dedup import deduplicate_lines
from tallyhouse.llm.mixing import (
    sample_mixture,
    compute_mixture_shares,
    filter_sampled_documents,
)
from tallyhouse.llm.pii.examples import generate_synthetic_examples
from tallyhouse.llm.pii.model import train_span_model
from tallyhouse.llm.pii.redaction import find_personal_data, redact
from tallyhouse.llm.quality import ablations, apply_policy, write_quality_metrics
from tallyhouse.llm.quotations import link_conversations
from tallyhouse.llm.sharding import interleave, write_shards
from tallyhouse.llm.storage import store
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.topics import describe_documents
from tallyhouse.llm.warc.reader import read_archives
from tallyhouse.session import build_session
from tallyhouse.sources.scratch import scratch_scope


def salvage(spark: SparkSession, archives: str, output: str) -> None:
    """Recover valid `records` from web archives and log the `gaps` between them."""
    records, gaps = read_archives(spark, archives)
    store(records, f"{output}/records")
    store(gaps, f"{output}/gaps")


def conversations(spark: SparkSession, messages: str, output: str) -> None:
    """Thread messages that quote each other into `conversations` in reply order."""
    store(link_conversations(spark.read.parquet(messages)), f"{output}/conversations")


def quality(spark: SparkSession, documents: str, output: str) -> None:
    """Write quality rule failures (`ledger`), prose policy decisions (`verdicts`) and per-rule `ablations`."""
    metrics = write_quality_metrics(spark.read.parquet(documents), f"{output}/ledger")
    store(
        apply_policy(metrics).select("doc_id", "policy", "kept", "reasons"),
        f"{output}/verdicts",
    )
    store(ablations(metrics), f"{output}/ablations")


def personal_data(spark: SparkSession, documents: str, output: str) -> None:
    """Redact PII and write the `redacted` texts, each with the spans replaced in the original."""
    corpus = spark.read.parquet(documents)
    detections = find_personal_data(
        corpus, train_span_model(generate_synthetic_examples(corpus))
    )
    store(
        detections.withColumn("text", redact(detections["text"], detections["spans"])),
        f"{output}/redacted",
    )


def repeated_lines(spark: SparkSession, documents: str, output: str) -> None:
    """Remove duplicates and near-duplicates of earlier lines and write the `trimmed` texts."""
    store(deduplicate_lines(spark.read.parquet(documents)), f"{output}/trimmed")


def near_duplicates(spark: SparkSession, documents: str, output: str) -> None:
    """Write the `distinct` documents, keeping one per group of near-duplicates."""
    store(drop_near_duplicates(spark.read.parquet(documents)), f"{output}/distinct")


def benchmark_overlap(
    spark: SparkSession, documents: str, benchmark: str, output: str
) -> None:
    """Write the positional `index`, the `passages` that match the benchmark, and each document's `contamination`."""
    index = index_documents(spark.read.parquet(documents), f"{output}/index")
    passages = store(
        find_benchmark_passages(index, spark.read.parquet(benchmark)),
        f"{output}/passages",
    )
    store(contamination(index, passages), f"{output}/contamination")


def mixture(spark: SparkSession, documents: str, output: str) -> None:
    """Draw a `sample` using temperature sampling over sources, languages and topics, and report their `shares`."""
    corpus = spark.read.parquet(documents)
    sampled = sample_mixture(describe_documents(corpus))
    store(filter_sampled_documents(corpus, sampled), f"{output}/sample")
    store(compute_mixture_shares(sampled), f"{output}/shares")


def shards(spark: SparkSession, documents: str, count: str, output: str) -> None:
    """Split the documents into `shards` that each have the same mixture of sources."""
    write_shards(
        interleave(spark.read.parquet(documents), int(count)), f"{output}/shards"
    )


def tokens(spark: SparkSession, documents: str, vocabulary: str, output: str) -> None:
    """Count each document's `tokens` under a byte-pair vocabulary file."""
    store(count_tokens(spark.read.parquet(documents), vocabulary), f"{output}/tokens")


_JOBS = (
    salvage,
    conversations,
    quality,
    personal_data,
    repeated_lines,
    near_duplicates,
    benchmark_overlap,
    mixture,
    shards,
    tokens,
)


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(_build_parser().parse_args(argv))
    job = args.pop("job")
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        job(spark, **args)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="python -m tallyhouse.llm", description="Prepare text for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in _JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=getdoc(job), description=getdoc(job)
        )
        subparser.set_defaults(job=job)
        for name in list(signature(job).parameters)[1:]:
            subparser.add_argument(name)
    return parser
