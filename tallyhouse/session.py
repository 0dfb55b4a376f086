"""Spark session configuration and session-level helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Options that can be set on a running session.
SQL_DEFAULTS = {
    # A response with duplicate keys is still valid JSON; keep the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Parsed responses are always read in full, so variant shredding has no benefit.
    "spark.sql.variant.writeShredding.enabled": "false",
    "spark.sql.variant.pushVariantIntoScan": "false",
    # Split skewed join partitions at lower thresholds, even if that introduces an extra shuffle.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when every partition of one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Compressed JSON is expensive to flatten for its size, so even small shuffles must use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Let AQE adjust the partition count of cached plans, as for any other shuffle.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# Options applied when `build_session` creates a session.
_STARTUP_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Loads and micro-batches repeat a few hundred plans. With these two options, each is compiled only once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # A cached file listing would go stale when a published table is rebuilt.
    "spark.sql.filesourceTableRelationCacheSize": "0",
    # Recording the Python call site of every column operation takes longer than planning a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_NO_CODEGEN_CONF = {
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
}

_PARQUET_COMPRESSION_CONF = {
    # Snappy cannot compress hexadecimal keys, which make up most of the fact table.
    "spark.sql.parquet.compression.codec": "zstd",
    # Fit a large catalogue's keys and names in the dictionary to avoid falling back to plain encoding.
    "parquet.dictionary.page.size": str(8 << 20),
    # These files decompress to dozens of times their size, and each task sorts its input before writing it.
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.files.openCostInBytes": "512k",
}

MAX_CONCURRENT_JOBS = 12


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the warehouse jobs. If `master` is omitted, `spark-submit` sets it."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={**_STARTUP_DEFAULTS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Set the SQL options that the jobs rely on, without overriding explicitly configured values."""
    for option, value in SQL_DEFAULTS.items():
        if spark.conf.get(option, None) is None:
            spark.conf.set(option, value)


def disable_codegen(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily disable code generation, which speeds up running many plans over very few rows.

    Results are unaffected. Explicitly configured options are not overridden.
    """
    return _temporary_defaults(spark, _NO_CODEGEN_CONF)


def use_high_compression(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily use stronger Parquet compression, which benefits jobs that repeatedly write large tables.

    The data is unaffected. Explicitly configured options are not overridden.
    """
    return _temporary_defaults(spark, _PARQUET_COMPRESSION_CONF)


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that small tables do not queue behind large ones.

    Results are returned in input order. If an action fails, the others finish before the error is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def _temporary_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    unset_options = [
        option for option in defaults if spark.conf.get(option, None) is None
    ]
    for option in unset_options:
        spark.conf.set(option, defaults[option])
    try:
        yield
    finally:
        for option in unset_options:
            spark.conf.unset(option)
