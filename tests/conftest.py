from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.session import apply_defaults, build_session
from tallyhouse.sources.dataset import Dataset
from tests.support.awkward import build_edge_case_dataset
from tests.support.builder import DatasetBuilder
from tests.support.catalog import own_catalog


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A local session in a time zone with daylight saving time. Results must not depend on the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # The tests run thousands of tiny jobs, so startup time matters more than peak throughput.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(samples: Path) -> str:
    """Path to a sample with nulls and duplicate rows. Skips the test if the sample is missing."""
    if not (samples / "odd").is_dir():
        pytest.skip("TEST_DATA_DIR has no folder odd")
    return str(samples / "odd")


@pytest.fixture(scope="session")
def sample_dir(samples: Path) -> str:
    """Path to a wholesale dataset small enough to verify with plain Python and SQL."""
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(samples: Path) -> str:
    """Path to a wholesale dataset large enough to evaluate models and sketches."""
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return build_edge_case_dataset().write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a dataset with one run of each kind and otherwise empty tables."""
    builder = DatasetBuilder()
    for run_id, kind in enumerate(("backfill", "weekly", "manual"), start=1):
        builder.run(run_id, kind, "2026-01-04", "2026-01-11")
    return builder.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def cluster_like(spark: SparkSession) -> SparkSession:
    """A session that plans small tables as if they were large: no automatic broadcasts or partition coalescing."""
    session = spark.newSession()
    apply_defaults(session)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    return session


@pytest.fixture
def dataset(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Iterator[Callable[..., Dataset]]:
    """A factory for temporary datasets, either populated from a builder or empty."""

    def create_dataset(builder: DatasetBuilder | None = None) -> Dataset:
        folder = tmp_path_factory.mktemp("dataset")
        return Dataset(spark, builder.write(folder) if builder else str(folder))

    with own_catalog(spark):
        yield create_dataset
