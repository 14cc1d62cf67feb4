"""Join and partitioning utilities: size-checked broadcasts, salted joins and parallelism."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from trainframe.workspace import get_file_size, materialize, materialize_with_metrics

MAX_BROADCAST_BYTES_KEY = "spark.trainframe.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

_BYTES_PER_SCAN_TASK = 128 * 2**20


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum uncompressed size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES)))


def get_task_count(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, with a minimum of one per core."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    partitions = int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, spark.sparkContext.defaultParallelism)


def get_salt_bucket_count(spark: SparkSession) -> int:
    """Return enough salt buckets that no bucket of a hot key exceeds a normal shuffle partition."""
    return max(64, get_task_count(spark))


def arrow_schema(columns: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(columns))


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few driver-side rows, such as a run's history."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(table, spark_schema).coalesce(1)


def size_aggregates(df: DataFrame) -> dict[str, Column]:
    """Return aggregates for the row count and estimated bytes. Array columns must be numeric."""
    sizes = [
        _estimate_value_bytes(F.col(f"`{field.name}`"), field.dataType)
        for field in df.schema
    ]
    row_bytes = sum(sizes, F.lit(16).cast("bigint"))
    return {"n_rows": F.count("*"), "n_bytes": F.coalesce(F.sum(row_bytes), F.lit(0))}


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, StructType):
        return sum(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        return 16 + 8 * F.coalesce(F.array_size(value), F.lit(0)).cast("bigint")
    if isinstance(data_type, (StringType, BinaryType)):
        return 8 + F.coalesce(F.octet_length(value), F.lit(0)).cast("bigint")
    return 8


@dataclass(frozen=True)
class SizedTable:
    """A DataFrame with its measured size, used to decide whether it is safe to broadcast."""

    frame: DataFrame
    n_rows: int
    n_bytes: int

    @classmethod
    def measure(cls, df: DataFrame) -> SizedTable:
        """Measure a DataFrame that is already stored, and therefore cheap to rescan."""
        return cls(df, *df.agg(*size_aggregates(df).values()).collect()[0])

    @classmethod
    def materialize(cls, df: DataFrame) -> SizedTable:
        """Write a computed DataFrame to shared storage, measuring it during the write."""
        frame, metrics = materialize_with_metrics(df, **size_aggregates(df))
        return cls(frame, **metrics)

    @property
    def is_small(self) -> bool:
        return self.n_bytes <= get_broadcast_limit(self.frame.sparkSession)

    def select(self, **columns: str) -> SizedTable:
        """Select and rename columns. The measured size remains valid as an upper bound."""
        return replace(self, frame=self.frame.select(*columns.values()).toDF(*columns))


def lookup_join(
    df: DataFrame,
    lookup: SizedTable,
    on: str,
    salt_cols: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join `df` to a `lookup` table that is unique on the join key `on`, tolerating any skew.

    Uses a broadcast join if the lookup table is small, and `salted_join` otherwise.
    """
    if lookup.is_small:
        return df.join(F.broadcast(lookup.frame), on, how)
    return salted_join(df, lookup.frame, on, salt_cols, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `df`, which may be arbitrarily skewed on the join key, to a `lookup_df` of any size.

    Rows are salted by a hash of `salt_cols`, and each lookup row is replicated only for the salts
    that occur with its key. A hot key is spread over many tasks, while a rare key is not replicated.
    """
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_cols), get_salt_bucket_count(df.sparkSession))
    )
    replicated = salted.select(on, "_salt").distinct().join(lookup_df.hint("merge"), on)
    return salted.join(replicated.hint("merge"), [on, "_salt"], how).drop("_salt")


def repartition_if_needed(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition before CPU-heavy work, but only if the input files are too few and too small.

    An input that already gives every core a task is never shuffled.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    # The public `inputFiles` would copy every path to Python just to count them.
    files = df._jdf.inputFiles()
    if not 0 < len(files) < cores:
        return df
    if (
        sum(get_file_size(spark, unquote(file)) for file in files)
        >= cores * _BYTES_PER_SCAN_TASK
    ):
        return df
    return df.repartition(cores, *key)


def map_array_elements(
    df: DataFrame,
    key: Sequence[str],
    column: str,
    transform_fn: Callable[[DataFrame], DataFrame],
    output: str,
) -> DataFrame:
    """Map array elements by exploding and regrouping, for lookups too large to broadcast.

    `transform_fn` receives one row per key, `position` and `element`, and returns those rows with a
    new `element`. Array lengths are preserved, and null arrays stay null.
    """
    df = materialize(df)
    elements = transform_fn(
        df.select(*key, F.posexplode(column).alias("position", "element"))
    )
    ordered_elements = F.sort_array(F.collect_list(F.struct("position", "element")))[
        "element"
    ]
    arrays = elements.groupBy(*key).agg(ordered_elements.alias("_list"))
    mapped_array = F.when(F.col(column).isNotNull(), F.coalesce("_list", F.array()))
    joined = df.join(arrays.hint("merge"), list(key), "left")
    return joined.withColumn(output, mapped_array).drop("_list")
