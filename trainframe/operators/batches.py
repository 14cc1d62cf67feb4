"""Assign every row of a table to a mini-batch. The last batch may be partial."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trainframe.functions.numbers import seeded_hash, integer_divide
from trainframe.operators.ranking import add_row_numbers, permute_row_numbers


def assign_shuffled_batches(
    df: DataFrame, key: Sequence[str], size: int, epochs: int, seed: int = 0
) -> DataFrame:
    """Replicate the rows per 1-based `epoch`, reshuffling `batch_no` and `batch_pos` each time.

    The rows are numbered once, in a seeded order, and each epoch permutes those numbers. Any number
    of epochs therefore costs a single sort, and rows are replicated within their own partition.
    """
    numbered = add_row_numbers(
        df, [seeded_hash(seed, "batches", *key), *key], "_number"
    )
    epoch = F.explode(F.sequence(F.lit(1), F.lit(epochs), F.lit(1)))
    replicated = numbered.frame.withColumn("epoch", epoch)
    permuted = permute_row_numbers(
        replicated, "_number", numbered.n_rows, seeded_hash(seed, "order", "epoch")
    )
    return permuted.withColumns(_batch_columns(F.col("_number"), size)).drop("_number")


def assign_ordered_batches(df: DataFrame, key: Sequence[str], size: int) -> DataFrame:
    """Add `batch_no` and `batch_pos` in key order, and the batch's size as `batch_rows`."""
    numbered = add_row_numbers(df, key, "_number")
    batch_rows = F.least(F.lit(size), numbered.n_rows - F.col("batch_no") * size)
    return (
        numbered.frame.withColumns(_batch_columns(F.col("_number"), size))
        .withColumn("batch_rows", batch_rows.cast("int"))
        .drop("_number")
    )


def _batch_columns(row_number: Column, size: int) -> dict[str, Column]:
    if size < 1:
        raise ValueError(f"a batch needs at least one row, not {size}")
    return {
        "batch_no": integer_divide(row_number, size),
        "batch_pos": (row_number % size).cast("int"),
    }
