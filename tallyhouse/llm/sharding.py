"""Shard a corpus by proportional stratified interleaving, preserving the source distribution in each shard.

Rows are ranked within each source by a seeded hash. Dividing the rank by the source's row count gives a fractional
rank from 0 to 1, so any contiguous range in that order contains the sources in proportion. Shards are equal-sized
ranges of that order.

Neither ranking requires a whole source, or the corpus, to fit in one task: both sort keys are range-bucketed, rows
are numbered within their bucket, and the row count of all preceding buckets is added as an offset.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, floor, row_number, struct

from tallyhouse.llm.documents import seeded_uniform
from tallyhouse.llm.storage import store
from tallyhouse.operators.frames import create_local_df
from tallyhouse.operators.joins import join_aggregate

_BANDS_PER_PARTITION = 8


def interleave(
    documents: DataFrame, n_shards: int, by: str = "source", seed: int = 0
) -> DataFrame:
    """Add a zero-based `shard` id and `slot`, the consecutive zero-based position within the shard, to every row.

    Shard sizes differ by at most one row; with fewer rows than shards, some are empty. The result depends on the
    data and the seed, not on input partitioning. A null source is its own stratum, and ids and texts may be
    null. Rows with the same source, id and text get adjacent ranks in arbitrary order. Existing `shard` or `slot`
    columns are replaced. The output is clustered by shard, ready for `write_shards`.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    spark = documents.sparkSession
    n_buckets = _BANDS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    ranked = _with_fractional_rank(documents.drop("shard", "slot"), by, seed, n_buckets)
    bucketed = ranked.withColumn("band", floor(col("fraction") * n_buckets))

    sizes = dict(sorted(bucketed.groupBy("band").count().collect()))
    *offsets, total_rows = accumulate(sizes.values(), initial=0)
    offsets_df = broadcast(
        create_local_df(
            spark, zip(sizes, offsets, strict=True), "band bigint, earlier bigint"
        )
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("band").orderBy("fraction", "stratum")
    )
    return (
        bucketed.repartitionByRange("band")
        .join(offsets_df, "band")
        .withColumn("place", col("earlier") + rank_in_bucket - 1)
        .withColumn("shard", expr(f"place * {n_shards} DIV {max(total_rows, 1)}"))
        .withColumn(
            "slot",
            expr(f"place - (shard * {total_rows} + {n_shards - 1}) DIV {n_shards}"),
        )
        .select("row.*", col("shard").cast("int"), "slot")
    )


def write_shards(sharded_df: DataFrame, folder: str) -> DataFrame:
    """Write `interleave` output to a new folder, partitioned by `shard` and sorted by `slot`, and read it back."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder, compression="zstd"
    )
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(folder)


def _with_fractional_rank(
    documents: DataFrame, by: str, seed: int, n_buckets: int
) -> DataFrame:
    bucketed = documents.select(
        struct("*").alias("row"),
        col(by).alias("stratum"),
        seeded_uniform(seed, "shuffle", "doc_id", "text").alias("draw"),
    ).withColumn("band", floor(col("draw") * n_buckets))
    rank_in_bucket = row_number().over(
        Window.partitionBy("stratum", "band").orderBy("draw")
    )
    ranked = store(
        bucketed.select("row", "stratum", "band", rank_in_bucket.alias("in_band"))
    )

    stratum_window = Window.partitionBy("stratum")
    offsets_df = ranked.groupBy("stratum", "band").count()
    offsets_df = offsets_df.select(
        "stratum",
        "band",
        (F.sum("count").over(stratum_window.orderBy("band")) - col("count")).alias(
            "earlier"
        ),
        F.sum("count").over(stratum_window).alias("size"),
    )
    # Add a seeded random offset per source. Otherwise all single-row sources would land in the middle shard.
    rank = (
        col("earlier") + col("in_band") - 1 + seeded_uniform(seed, "phase", "stratum")
    )
    return join_aggregate(ranked, store(offsets_df), ["stratum", "band"]).select(
        "row", "stratum", (rank / col("size")).alias("fraction")
    )
