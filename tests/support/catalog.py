"""Synchronized access to the test session's shared Spark catalog."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import SparkSession

from tallyhouse.marts.metastore import LAYERS

_catalog_lock = RLock()


@contextmanager
def own_catalog(spark: SparkSession) -> Iterator[None]:
    """Lock the catalog for exclusive use of the standard layer databases, and drop them on exit."""
    with _catalog_lock:
        try:
            yield
        finally:
            for database in LAYERS:
                spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
