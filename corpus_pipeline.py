"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

    spark-submit corpus_pipeline.py TABLES_FOLDER NEW_SHARDS_FOLDER

Each stage takes a Spark session, the previous stage's output and the input table directory. Every stage except
the last returns a subset of its input rows unchanged, including any extra columns; empty input gives empty output.
The first stage drops null, empty and short texts, and the second drops duplicate rows. Documents are never dropped
for having a null id, source or language.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.decontamination import decontaminate
from tallyhouse.llm.jaccard import drop_near_duplicates
from tallyhouse.llm.mixing import mix_documents
from tallyhouse.llm.quality import filter_by_policy
from tallyhouse.llm.sharding import interleave, write_shards
from tallyhouse.llm.storage import read_table, store
from tallyhouse.session import build_session
from tallyhouse.sources.scratch import create_scratch_folder, scratch_scope

NUM_SHARDS = 40


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the prose quality policy."""
    return filter_by_policy(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (Jaccard similarity >= 80% on 5-word shingles), keeping the lowest id per group."""
    return drop_near_duplicates(docs, width=5, percent=80)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 60% of the tokens using temperature-scaled source, language and topic proportions."""
    return mix_documents(docs, token_share=0.6)


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a `shard` and `slot` so that every shard has the same source distribution."""
    return interleave(docs, NUM_SHARDS)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output to shared storage for the next stage to read."""
    staging_dir = create_scratch_folder(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = store(stage(spark, docs, sf_dir), f"{staging_dir}/{name}")
    return docs


def main() -> None:
    parser = ArgumentParser(description="Turn raw documents into training shards.")
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("shards", help="a new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.tables), args.shards)


if __name__ == "__main__":
    main()
