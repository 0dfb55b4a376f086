"""Read corpus tables, materialise intermediate tables on shared storage, and clean them up after use."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps
from typing import Concatenate

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import apply_defaults
from tallyhouse.sources.scratch import create_scratch_folder, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table at `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def store(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialise `df` as a new Parquet table, in a scratch folder by default, and read it back.

    The table survives executor loss, so its shuffle files, which can be as large as the corpus, are cleaned up
    immediately instead of waiting for garbage collection. The library's skew join defaults are applied to the
    session unless it already has its own settings.
    """
    spark = df.sparkSession
    apply_defaults(spark)
    folder = folder or _new_scratch_table_path(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(folder, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(folder)


def keeps_only_result[**P](
    step: Callable[Concatenate[DataFrame, P], DataFrame],
) -> Callable[Concatenate[DataFrame, P], DataFrame]:
    """Decorate a pipeline step to materialise its result and then delete its intermediate scratch tables."""

    @wraps(step)
    def wrapper(df: DataFrame, /, *args: P.args, **kwargs: P.kwargs) -> DataFrame:
        folder = _new_scratch_table_path(df.sparkSession)
        with scratch_scope(df.sparkSession):
            return store(step(df, *args, **kwargs), folder)

    return wrapper


def _new_scratch_table_path(spark: SparkSession) -> str:
    return f"{create_scratch_folder(spark, 'corpus')}/rows"
