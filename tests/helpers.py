"""Test helpers for creating, loading and comparing rows."""

from __future__ import annotations

import csv
import io
import math
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from trainframe.functions.numbers import standard_normal
from trainframe.operators.distribution import MAX_BROADCAST_BYTES_KEY
from trainframe.workspace import configured

NO_BROADCAST_CONF = {
    MAX_BROADCAST_BYTES_KEY: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def _sort_key(value):
    if isinstance(value, (tuple, list)):
        return 2, [_sort_key(item) for item in value]
    if value is None or value != value:
        return (0, 0) if value is None else (1, 0)
    return 2, float(f"{value:.6g}") if isinstance(value, float) else value


def _values_equal(left, right, tolerance: float) -> bool:
    if isinstance(left, (tuple, list)) and isinstance(right, (tuple, list)):
        return len(left) == len(right) and all(
            _values_equal(*pair, tolerance) for pair in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, (float, int)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows match in any order, including duplicates, with floats within `tolerance`."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert _values_equal(left, right, tolerance), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def create_csv_files_df(spark, contents):
    rows = [
        (file_id, f"{file_id}.csv", None, content)
        for file_id, content in enumerate(contents)
    ]
    schema = "file_id bigint, file_name string, modified_at timestamp, content binary"
    return spark.createDataFrame(rows, schema)


def to_csv_text(records, **dialect) -> str:
    buffer = io.StringIO(newline="")
    csv.writer(buffer, **dialect).writerows(records)
    return buffer.getvalue()


def with_max_partition_bytes(spark, n_bytes):
    return configured(spark, {"spark.sql.files.maxPartitionBytes": str(n_bytes)})


def create_regression_df(spark, n_rows):
    """Create a regression dataset where `y` is `a - b` plus a small amount of Gaussian noise."""
    a, b, noise = (standard_normal(seed, "id") for seed in range(3))
    return spark.range(n_rows).withColumns({"a": a, "b": b, "y": a - b + noise * 0.2})
