"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

from py4j.java_gateway import JavaClass, JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_smaller_than(
    spark: SparkSession, paths: Iterable[str], limit_bytes: int
) -> bool:
    """Return whether the files at or under `paths` total less than `limit_bytes`. Listing stops at the limit."""
    for path in paths:
        fs, hadoop_path = get_fs_and_path(spark, path)
        if limit_bytes > 0 and fs.exists(hadoop_path):
            files = fs.listFiles(hadoop_path, True)
            while limit_bytes > 0 and files.hasNext():
                limit_bytes -= files.next().getLen()
    return limit_bytes > 0


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves the same way in any session."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target path must not already exist."""
    fs, src_path = get_fs_and_path(spark, source)
    _, dst_path = get_fs_and_path(spark, target)
    if fs.exists(dst_path) or not (
        fs.mkdirs(dst_path.getParent()) and fs.rename(src_path, dst_path)
    ):
        raise OSError(f"could not move {source} to {target}")


def read_control_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a small control file, or an empty string if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_control_file(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small control file with `text`."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext) -> tuple[JavaClass, JavaObject]:
    return (
        getattr(context._jvm, "org.apache.hadoop.fs.Path"),
        context._jsc.hadoopConfiguration(),
    )
