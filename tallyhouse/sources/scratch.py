"""Intermediate results on shared storage, where they survive executor loss.

Scratch directories are created under `spark.checkpoint.dir`. Each has a unique name and is deleted by the
application that created it: when its `scratch_scope` exits, or at application shutdown if it has no scope.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import get_fs_and_path

_scope: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory that all executors can access, and return its path."""
    folder = f"{_shared_root(spark)}/tallyhouse-{label}-{uuid4().hex}"
    fs, hadoop_path = get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    scoped_folders = _scope.get()
    if scoped_folders is None:
        fs.deleteOnExit(hadoop_path)
    else:
        scoped_folders.append(folder)
    return folder


def is_scratch(path: str) -> bool:
    """Return whether `path` is in a scratch directory created by this application or an earlier one."""
    return re.search(r"/tallyhouse-[\w-]+-[0-9a-f]{32}(/|$)", path) is not None


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete scratch directories created in the block. Do not use DataFrames backed by them afterwards."""
    scoped_folders: list[str] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            fs, hadoop_path = get_fs_and_path(spark, folder)
            fs.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch directory as Parquet and read it back, so that it is computed only once.

    This truncates the lineage, lets each consumer prune columns, and gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "rows")
    df.write.parquet(folder, mode="append")
    return spark.read.schema(df.schema).parquet(folder)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
