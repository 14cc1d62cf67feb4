"""Stratified k-fold assignment with exact fold sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trainframe.functions.numbers import seeded_hash
from trainframe.operators.distribution import SizedTable, lookup_join
from trainframe.operators.ranking import add_row_numbers


def assign_folds(
    df: DataFrame,
    key: Sequence[str],
    label: str,
    n_folds: int,
    seed: int = 42,
    eligible: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the assigned rows, each with a 0-based `fold`, and the excluded rows.

    A row is excluded if it is not `eligible`, its label is null, or its class has fewer eligible
    rows than `n_folds`. The rest are sorted by class, in a seeded order within each, and assigned
    round-robin. Fold sizes therefore differ by at most one, both overall and per class.
    """
    if n_folds < 2:
        raise ValueError(f"at least two folds are needed, not {n_folds}")
    is_valid = (F.lit(True) if eligible is None else eligible) & F.col(
        label
    ).isNotNull()
    class_counts = (
        df.filter(is_valid).groupBy(label).agg(F.count("*").alias("_class_rows"))
    )
    with_counts = lookup_join(df, SizedTable.materialize(class_counts), label, key)
    is_assignable = (is_valid & (F.col("_class_rows") >= n_folds)).eqNullSafe(True)
    sort_cols = [label, seeded_hash(seed, "fold", *key), *key]
    numbered = add_row_numbers(
        with_counts.filter(is_assignable).select(*df.columns), sort_cols, "fold"
    ).frame
    assigned = numbered.withColumn("fold", (F.col("fold") % n_folds).cast("int"))
    return assigned, with_counts.filter(~is_assignable).select(*df.columns)
