"""Tests that shards are balanced, contiguous, stratified by source and deterministic."""

from collections import Counter
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import count, lit, row_number

from tallyhouse.llm import queries
from tallyhouse.llm.documents import seeded_uniform
from tallyhouse.llm.sharding import interleave, write_shards
from tests.llm.support import documents, make_edge_case_rows, read_table_rows
from tests.support.compare import assert_rows_equal, to_multiset

SOURCE_ROW_COUNTS = {"hot": 1500, "warm": 611, None: 90, "rare": 7, "single": 1}
ROWS = [
    (doc_id, f"text {doc_id}", "en", source)
    for doc_id, source in enumerate(Counter(SOURCE_ROW_COUNTS).elements())
]


def assert_shards_balanced_and_contiguous(rows, num_shards):
    slots = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert sum(map(len, slots)) == len(rows)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1


def test_each_shard_preserves_source_proportions(spark):
    rows = interleave(documents(spark, ROWS), 13).collect()
    assert_shards_balanced_and_contiguous(rows, 13)
    counts = Counter((row.shard, row.source) for row in rows)
    assert all(
        abs(counts[shard, source] - total / 13) < 3
        for shard in range(13)
        for source, total in SOURCE_ROW_COUNTS.items()
    )


def test_order_matches_window_reference_regardless_of_partitioning(spark, cluster_like):
    source_window = Window.partitionBy("source")
    rank = row_number().over(
        source_window.orderBy(seeded_uniform(5, "shuffle", "doc_id", "text"))
    )
    fraction = (rank - 1 + seeded_uniform(5, "phase", "source")) / count("*").over(
        source_window
    )
    expected = (
        documents(spark, ROWS)
        .withColumn("fraction", fraction)
        .orderBy("fraction")
        .select("doc_id")
        .collect()
    )

    def collect_ordered_ids(df, seed):
        return (
            interleave(df, 4, seed=seed)
            .orderBy("shard", "slot")
            .select("doc_id")
            .collect()
        )

    cluster_like.conf.set("spark.sql.shuffle.partitions", "17")
    assert (
        collect_ordered_ids(documents(cluster_like, reversed(ROWS), 7), 5) == expected
    )
    assert collect_ordered_ids(documents(spark, ROWS), 6) != expected


@pytest.mark.parametrize("shards", [1, 40])
def test_sharding_preserves_edge_case_rows(spark, shards):
    corpus_df = documents(spark, make_edge_case_rows(0, "long " * 200_000))
    rows = interleave(corpus_df.withColumn("shard", lit("old")), shards).collect()
    assert_shards_balanced_and_contiguous(rows, shards)
    assert to_multiset(row[:-2] for row in rows) == to_multiset(corpus_df)


def test_shard_files_are_sorted_by_slot(cluster_like, tmp_path):
    write_shards(interleave(documents(cluster_like, ROWS), 3), str(tmp_path / "shards"))
    for shard, size in enumerate((737, 736, 736)):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ] == list(range(size))


def test_shard_manifest_lists_every_document(spark, sample_dir):
    manifest = queries.shard_manifest(spark, sample_dir).collect()
    assert_shards_balanced_and_contiguous(manifest, 40)
    doc_rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()) + 16, crc32(text.encode()), "rows")
        for doc_id, text in doc_rows
    ]
    assert_rows_equal([row[:4] for row in manifest], expected)
