"""Row numbers and running sums that never shuffle a whole table or group into one partition."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trainframe.functions.numbers import integer_divide
from trainframe.operators.distribution import SizedTable, size_aggregates
from trainframe.workspace import materialize_with_metrics

# `monotonically_increasing_id` stores the row index in this many low bits, below the partition ID.
_ROW_BITS = 33
_FEISTEL_ROUNDS = 8


def add_row_numbers(
    df: DataFrame, order: Sequence[Column | str], output_col: str, start: int = 0
) -> SizedTable:
    """Add consecutive row numbers following `order`, which must have no ties.

    The rows are range-partitioned, sorted and materialized, which pins the sampled range bounds. A
    row's number is then its index within its partition plus the sizes of all preceding partitions.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_df = sorted_df.withColumn("_place", F.monotonically_increasing_id())
    partition_id = F.shiftright("_place", _ROW_BITS).cast("int")
    size_aggs = size_aggregates(indexed_df)
    indexed_df, metrics = materialize_with_metrics(
        indexed_df, last=F.max(partition_id), **size_aggs
    )
    counts = (
        dict(indexed_df.groupBy(partition_id).count().collect())
        if metrics["last"]
        else {}
    )
    preceding_counts = (counts.get(i, 0) for i in range(max(counts, default=0)))
    offsets = F.from_json(
        F.lit(json.dumps([*accumulate(preceding_counts, initial=start)])),
        "array<bigint>",
    )
    row_number = offsets[partition_id] + F.col("_place").bitwiseAND(2**_ROW_BITS - 1)
    numbered_df = indexed_df.withColumn(output_col, row_number).drop("_place")
    return SizedTable(numbered_df, metrics["n_rows"], metrics["n_bytes"])


def add_running_sums(
    df: DataFrame,
    by: Sequence[str],
    block: Column,
    order: Sequence[Column | str],
    **amounts: Column,
) -> DataFrame:
    """Add each amount's cumulative sum within its group, including the current row.

    `block` divides a group into contiguous ranges and must be non-decreasing in `order`. Rows are
    summed within their block, so the group-level window only processes one total per block.
    """
    blocked_df = df.withColumn("_block", block)
    block_keys = [*by, "_block"]
    group_window = (
        Window.partitionBy(*by)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_window = (
        Window.partitionBy(*block_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset_cols = {name: f"_{name}_before" for name in amounts}
    offsets_df = (
        blocked_df.groupBy(*block_keys)
        .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
        .select(
            *block_keys,
            *[
                F.sum(name).over(group_window).alias(offset_cols[name])
                for name in amounts
            ],
        )
    )
    running_sums = {
        name: F.zeroifnull(offset_cols[name]) + F.sum(amount).over(block_window)
        for name, amount in amounts.items()
    }
    output_cols = dict.fromkeys([*df.columns, *amounts])
    return (
        blocked_df.join(offsets_df, block_keys)
        .withColumns(running_sums)
        .select(*output_cols)
    )


def bucket_by_leading_bits(random_value: Column, min_buckets: int) -> Column:
    """Bucket 64-bit random values into at least `min_buckets` equal ranges, in ascending order."""
    return F.shiftright(random_value, 64 - max(1, (min_buckets - 1).bit_length()))


def permute_row_numbers(
    df: DataFrame, column: str, count: int, key: Column
) -> DataFrame:
    """Pseudorandomly permute the numbers 0 to `count` - 1 in `column`, seeded by `key`.

    Each iteration applies a Feistel round over the largest perfect square up to `count`, then a
    rotation that moves the few numbers above that square into it. Rows are mapped independently,
    so no shuffle is needed.
    """
    count = max(count, 1)
    row_number = F.col(column)
    round_key = F.col("_turn_key")
    radix = math.isqrt(count)
    high = integer_divide(row_number, radix)
    low = row_number % radix
    mixed = low * radix + (high + F.pmod(F.xxhash64(round_key, low), radix)) % radix
    rotated = (
        F.when(high < radix, mixed).otherwise(row_number) + F.pmod(round_key, count)
    ) % count
    round_cols = {column: rotated, "_turn_key": F.xxhash64(round_key)}
    df = df.withColumn("_turn_key", key)
    for _ in range(_FEISTEL_ROUNDS):
        df = df.withColumns(round_cols)
    # The explode stops the optimizer from inlining every round into a downstream filter.
    return df.drop("_turn_key").withColumn(column, F.explode(F.array(column)))
