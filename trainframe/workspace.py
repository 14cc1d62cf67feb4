"""Utilities for the cluster's shared directory and file operations that Spark's readers lack.

Intermediate results are written to `spark.checkpoint.dir`, where they survive executor loss;
retention is left to the operator. Jobs only overwrite output that this library wrote.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from typing import Any
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
# Writer option that forces a _SUCCESS marker, even if the cluster disables them.
SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# For rows with large values, such as whole files or shards. A batch still holds at least one row.
SMALL_ARROW_BATCH_CONFIG = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}

_STAGING_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def ensure_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors and set it as Spark's checkpoint directory.

    Falls back to a temporary directory in local mode only.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or checkpoint_dir
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="trainframe-")
    shared_dir = shared_dir.rstrip("/")
    if checkpoint_dir is None or urlparse(shared_dir).path not in checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared directory."""
    return f"{ensure_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, truncating the lineage."""
    ensure_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute the given aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_cols)), observation.get


def stage_parquet(rows: DataFrame, prefix: str, *partition_by: str) -> DataFrame:
    """Write `rows` to a Parquet staging table in the shared directory and read it back.

    Unlike a checkpoint, the table is compressed and supports column pruning and predicate pushdown.
    Upstream shuffle files are cleaned up immediately, so a pipeline only needs disk space for one
    step at a time. The write uses small Arrow batches to limit Python worker memory on long texts.
    """
    spark = rows.sparkSession
    path = new_staging_path(rows.sparkSession, prefix)
    with configured(spark, _STAGING_CONFIG):
        rows.write.parquet(path, partitionBy=list(partition_by))
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def stage_parquet_with_metrics(
    rows: DataFrame, prefix: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage `rows` as Parquet and compute the given aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return (
        stage_parquet(rows.observe(observation, *metric_cols), prefix),
        observation.get,
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` on the executors and unpersist on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def write_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a job's output as Parquet, overwriting any previous output, and read it back."""
    claim_output_path(rows.sparkSession, path)
    writer = rows.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def claim_output_path(spark: SparkSession, path: str) -> None:
    """Create an ownership marker next to `path`, or raise if `path` already exists without one.

    Every writer calls this first, so a mistyped output path cannot overwrite unrelated data.
    """
    parent, _, name = path.rpartition("/")
    fs, marker_path = _get_fs_and_path(spark, f"{parent}/_trainframe_{name}")
    if fs.exists(marker_path):
        return
    if exists(spark, path):
        raise FileExistsError(
            f"{path} was not written by this library and will not be replaced"
        )
    fs.createNewFile(marker_path)


def get_file_size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small value as JSON, overwriting any existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(json.dumps(value).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a value written by `write_json`. Return None if the file is missing or incomplete."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    try:
        with closing(fs.open(hadoop_path)) as stream:
            return json.loads(stream.readAllBytes())
    except (Py4JJavaError, ValueError):
        return None


def list_committed_dirs(spark: SparkSession, parent: str) -> list[str]:
    """Return the names of the subdirectories of `parent` that contain a _SUCCESS marker."""
    fs, pattern = _get_fs_and_path(spark, f"{parent}/*/_SUCCESS")
    return [
        status.getPath().getParent().getName()
        for status in fs.globStatus(pattern) or ()
    ]
