from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables
from tests.helpers import NO_BROADCAST_CONF
from trainframe.operators import shards
from trainframe.workspace import configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-Xms2g -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "4000",
    }
    session = (
        SparkSession.builder.appName("trainframe tests")
        .master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=spark_conf)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return a dataset directory with enough rows to train the neural networks."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, small_dir) -> str:
    """Write the small tables plus handcrafted edge-case rows, each shuffled across several files."""
    return odd_tables.write_edge_case_tables(small_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, small_dir) -> str:
    """Write a dataset in which all tables are empty except the lexicon and the saved models."""
    return odd_tables.write_empty_tables(small_dir, tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["broadcast", "joined"])
def either_way(request, spark) -> Iterator[None]:
    """Run a test twice: with the default configuration and with broadcasting disabled."""
    with configured(spark, NO_BROADCAST_CONF if request.param == "joined" else {}):
        yield


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def tasks_per_pass(monkeypatch) -> list[int]:
    """Record how many tasks return a partial sum in each training pass over a few shards."""
    task_counts = []
    original_add = shards.add_in_order
    monkeypatch.setattr(
        shards,
        "add_in_order",
        lambda sums: task_counts.append(len(sums)) or original_add(sums),
    )
    return task_counts
