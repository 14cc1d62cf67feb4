"""Reproducible train, validation and test splits, with exact sizes unless stated otherwise.

Every row gets a sort key from a seeded hash of its key, and the lowest sort keys of a class fill
its first split. Membership therefore never depends on row order or on the cluster.

The full dataset is not shuffled. Row counts per class and hash bucket identify the bucket holding
each split boundary. Only those buckets are sorted to find each split's cutoff (its greatest sort
key), and rows are assigned by comparison with that cutoff. A bucket too large for one task is first
subdivided and recounted. With too many classes to broadcast, quotas are computed on the executors
and the cutoffs are attached to the rows with a salted join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType, StringType

from trainframe.functions.numbers import seeded_hash, uniform
from trainframe.operators.distribution import (
    SizedTable,
    get_salt_bucket_count,
    lookup_join,
    size_aggregates,
)
from trainframe.operators.quotas import (
    HoldoutRule,
    QuotaRule,
    SampleRule,
    StratifiedRule,
    to_exact_fraction,
)
from trainframe.operators.ranking import bucket_by_leading_bits
from trainframe.workspace import materialize, materialize_with_metrics, write_table

SPLITS = ("train", "test", "val")

# Approximate maximum number of rows sorted per task. Affects the query plan, never the result.
MAX_SORTED_TICKETS = 2**20

# Up to this many cutoffs are inlined as literals, which avoids a broadcast in every later action.
# They are serialized as JSON, so the key and class column types must round-trip losslessly.
_MAX_INLINE_LITERALS = 64
_JSON_LOSSLESS_TYPES = (IntegralType, StringType)


@dataclass(frozen=True)
class SplitResult:
    """All input `rows` with their `split`, and the counts computed during assignment.

    `sizes` holds the row count per split. `classes` has each non-null class and its `n_rows`.
    """

    rows: DataFrame
    sizes: dict[str, int]
    classes: DataFrame


def split_random(
    df: DataFrame, key: Sequence[str], test: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add `split`: exactly ceil(test * N) rows are 'test' and the others 'train'."""
    return assign_splits(df, key, HoldoutRule.two_way(test), seed).rows


def split_train_val_test(
    df: DataFrame,
    key: Sequence[str],
    test: float = 0.2,
    val: float = 0.2,
    seed: int = 42,
    within: str | None = None,
) -> DataFrame:
    """Add `split`: the test rows of `split_random`, then ceil(val * M) of the M others as 'val'.

    With `within`, the rows for each non-null value of that column are split independently.
    """
    return assign_splits(df, key, HoldoutRule.three_way(test, val, within), seed).rows


def split_stratified(
    df: DataFrame, key: Sequence[str], label: str, test: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add `split`, 'train' or 'test', preserving the label proportions.

    Rows whose label is null or occurs only once are excluded and get a null `split`.
    """
    return assign_splits(df, key, StratifiedRule.two_way(label, test), seed).rows


def split_stratified_three_way(
    df: DataFrame,
    key: Sequence[str],
    label: str,
    holdout: float = 0.2,
    val: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Like `split_stratified`, but split the holdout rows again; 'val' gets any leftover row."""
    return assign_splits(
        df, key, StratifiedRule.three_way(label, holdout, val), seed
    ).rows


def sample_exact(
    df: DataFrame, key: Sequence[str], size: int, seed: int = 0
) -> tuple[DataFrame, int]:
    """Return a sample of exactly `size` rows (all rows if fewer) and the input row count."""
    result = assign_splits(df, key, SampleRule(size), seed, output="_sample")
    sample_df = result.rows.filter(F.col("_sample") == "drawn").drop("_sample")
    return sample_df, sum(result.sizes.values())


def split_stable(
    df: DataFrame,
    key: Sequence[str],
    test: float = 0.1,
    val: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Add a `split` that depends on the row's key alone, so other rows can never change it.

    The trade-off is that split sizes are only approximate.
    """
    if to_exact_fraction(test) + to_exact_fraction(val) >= 1:
        raise ValueError("test and val must leave a share for training")
    random_value = uniform(seed, "stable split", *key)
    split = (
        F.when(random_value < test, "test")
        .when(random_value < test + val, "val")
        .otherwise("train")
    )
    return df.withColumn("split", split)


def count_rows_by_split(df: DataFrame) -> DataFrame:
    """Count the assigned rows per split, with the total under the split 'all'."""
    counts = df.filter(F.col("split").isNotNull()).rollup("split").count()
    return counts.toDF("split", "n_rows").fillna("all", "split")


def collect_split_sizes(df: DataFrame) -> dict[str, int]:
    """Return the number of rows in 'train', 'test' and 'val'."""
    counts = [F.count_if(F.col("split") == name).alias(name) for name in SPLITS]
    return df.agg(*counts).collect()[0].asDict()


def assign_splits(
    df: DataFrame,
    key: Sequence[str],
    rule: QuotaRule,
    seed: int,
    eligible: Column | None = None,
    output: str = "split",
) -> SplitResult:
    """Assign each row to a split according to a quota `rule`.

    The split is null for a row that is not `eligible`, has no class, or is in too small a class.
    """
    spark = df.sparkSession
    by = [rule.column] if rule.column else []
    row_hash = seeded_hash(seed, output, *key)
    sort_key = F.struct(row_hash.alias("_draw"), *key)
    bucket = bucket_by_leading_bits(row_hash, get_salt_bucket_count(spark))
    hashed_df = df.withColumns({"_ticket": sort_key, "_range": bucket})
    eligible = F.lit(True) if eligible is None else eligible
    if by:
        eligible &= F.col(rule.column).isNotNull()
    counts = hashed_df.filter(eligible).groupBy(*by, "_range").count()
    counts = counts.toDF(*by, "_range", "_rows")
    counts, metrics = materialize_with_metrics(
        counts, largest=F.max("_rows"), **size_aggregates(counts)
    )
    bucket_counts = SizedTable(counts, metrics["n_rows"], metrics["n_bytes"])

    if bucket_counts.is_small or not by:
        local_boundaries, sizes = _compute_boundaries_on_driver(
            bucket_counts.frame.toArrow(), by, rule
        )
        boundaries = F.broadcast(spark.createDataFrame(local_boundaries))
        n_boundaries = len(local_boundaries)
    else:
        (boundaries, sizes), n_boundaries = (
            _compute_boundaries_on_executors(bucket_counts.frame, rule),
            None,
        )
    eligible_df = hashed_df.filter(eligible)
    n_sub_buckets = math.ceil((metrics["largest"] or 0) / MAX_SORTED_TICKETS)
    if n_sub_buckets > 1:
        sub_bucket = bucket_by_leading_bits(
            row_hash, get_salt_bucket_count(spark) << (n_sub_buckets - 1).bit_length()
        )
        boundaries = materialize(
            _refine_boundaries(
                eligible_df.withColumn("_piece", sub_bucket), by, boundaries
            )
        )
        # Refining preserves the number of boundaries, so a small table can still be broadcast.
        boundaries = (
            boundaries.hint("merge")
            if n_boundaries is None
            else F.broadcast(boundaries)
        )
        eligible_df = eligible_df.withColumn("_range", sub_bucket)
    cutoffs = _compute_split_cutoffs(eligible_df, by, boundaries, len(rule.names) - 1)
    is_json_lossless = all(
        isinstance(df.schema[name].dataType, _JSON_LOSSLESS_TYPES)
        for name in (*key, *by)
    )
    if (
        is_json_lossless
        and n_boundaries is not None
        and n_boundaries <= _MAX_INLINE_LITERALS
    ):
        hashed_df = _attach_cutoff_literals(hashed_df, rule.column, cutoffs)
    elif not by:
        hashed_df = hashed_df.withColumn("_last", materialize(cutoffs).scalar())
    else:
        hashed_df = lookup_join(
            hashed_df, SizedTable.materialize(cutoffs), rule.column, key
        )

    *bounded_splits, default_split = rule.names
    split_cases = [
        F.when(F.col("_ticket") <= F.col(f"_last.stage_{stage}"), name)
        for stage, name in enumerate(bounded_splits)
    ]
    split = F.coalesce(*split_cases, F.lit(default_split))
    split = F.when(eligible & F.col("_last").isNotNull(), split).alias(output)
    class_counts = bucket_counts.frame.groupBy(*by).agg(F.sum("_rows").alias("n_rows"))
    return SplitResult(
        hashed_df.select(*df.drop(output).columns, split), sizes, class_counts
    )


def _compute_boundaries_on_driver(
    bucket_counts: pa.Table, by: list[str], rule: QuotaRule
) -> tuple[pa.Table, dict[str, int]]:
    """Return the bucket and row offset at which each split ends per class, and the split sizes."""
    bucket_counts = bucket_counts.sort_by(
        [(name, "ascending") for name in (*by, "_range")]
    )
    counts = bucket_counts["_rows"].to_numpy()
    offsets = np.concatenate([[0], np.cumsum(counts)])
    class_ids = (
        bucket_counts[by[0]].combine_chunks().dictionary_encode().indices
        if by
        else counts * 0
    )
    class_starts = np.flatnonzero(np.diff(class_ids, prepend=-1))
    remaining = np.diff(offsets[np.append(class_starts, len(counts))])
    class_starts = class_starts[remaining >= rule.min_rows]
    remaining = remaining[remaining >= rule.min_rows]
    end_offsets = offsets[class_starts]
    stage_tables = []
    sizes = []
    for stage in range(len(rule.names) - 1):
        quotas = np.array(rule.for_few(stage, remaining.tolist()), np.int64)
        end_offsets = end_offsets + quotas
        remaining = remaining - quotas
        bucket_indices = np.maximum(
            np.searchsorted(offsets, end_offsets) - 1, class_starts
        )
        boundary_columns = {
            "_stage": np.full(len(bucket_indices), stage),
            "_end": end_offsets - offsets[bucket_indices],
        }
        stage_tables.append(
            pa.table(
                {
                    name: bucket_counts[name].take(bucket_indices)
                    for name in (*by, "_range")
                }
                | boundary_columns
            )
        )
        sizes.append(int(quotas.sum()))
    return pa.concat_tables(stage_tables), dict(
        zip(rule.names, [*sizes, int(remaining.sum())])
    )


def _compute_boundaries_on_executors(
    bucket_counts: DataFrame, rule: HoldoutRule | StratifiedRule
) -> tuple[DataFrame, dict[str, int]]:
    """Compute the same result as `_compute_boundaries_on_driver`, but on the executors."""
    stages, sizes = range(len(rule.names) - 1), []
    class_counts = bucket_counts.groupBy(rule.column).agg(F.sum("_rows").alias("_size"))
    class_counts = materialize(class_counts.filter(F.col("_size") >= rule.min_rows))
    class_counts = class_counts.withColumn("_left", F.col("_size"))
    for stage in stages:
        class_counts, metrics = materialize_with_metrics(
            rule.for_many(stage, class_counts)
            .withColumn("_left", F.col("_left") - F.col("_quota"))
            .withColumn(f"_taken_{stage}", F.col("_size") - F.col("_left")),
            taken=F.sum("_quota"),
            left=F.sum("_left"),
        )
        sizes.append(metrics["taken"] or 0)
    cumulative_quotas = F.posexplode(F.array(*[f"_taken_{stage}" for stage in stages]))
    running_total = F.sum("_rows").over(
        Window.partitionBy(rule.column).orderBy("_range")
    )
    end_offset = F.col("_taken") - F.col("_before")
    boundaries = (
        bucket_counts.withColumn("_before", running_total - F.col("_rows"))
        .join(
            class_counts.select(
                rule.column, cumulative_quotas.alias("_stage", "_taken")
            ),
            rule.column,
        )
        .filter(
            (F.greatest("_taken", F.lit(1)) > F.col("_before"))
            & (end_offset <= F.col("_rows"))
        )
        .select(rule.column, "_range", "_stage", end_offset.alias("_end"))
    )
    return boundaries.hint("merge"), dict(
        zip(rule.names, [*sizes, metrics["left"] or 0])
    )


def _refine_boundaries(
    hashed_df: DataFrame, by: list[str], boundaries: DataFrame
) -> DataFrame:
    """Express each boundary relative to the sub-bucket (`_piece`) that contains it."""
    running_total = F.sum("_rows").over(
        Window.partitionBy(*by, "_stage").orderBy("_piece")
    )
    end_offset = F.col("_end") - F.col("_before")
    return (
        hashed_df.join(boundaries, [*by, "_range"])
        .groupBy(*by, "_stage", "_end", "_piece")
        .agg(F.count("*").alias("_rows"))
        .withColumn("_before", running_total - F.col("_rows"))
        .filter(
            (F.greatest("_end", F.lit(1)) > F.col("_before"))
            & (end_offset <= F.col("_rows"))
        )
        .select(
            *by, F.col("_piece").alias("_range"), "_stage", end_offset.alias("_end")
        )
    )


def _compute_split_cutoffs(
    hashed_df: DataFrame, by: list[str], boundaries: DataFrame, n_stages: int
) -> DataFrame:
    """Return one row per eligible class, with each split's cutoff sort key in `_last`."""
    row_number = F.row_number().over(
        Window.partitionBy(*by, "_stage").orderBy("_ticket")
    )
    cutoff = F.when(F.col("_end") > 0, F.col("_ticket"))
    stage_cutoffs = [
        F.max(F.when(F.col("_stage") == stage, cutoff)).alias(f"stage_{stage}")
        for stage in range(n_stages)
    ]
    return (
        hashed_df.join(boundaries, [*by, "_range"])
        .withColumn("_place", row_number)
        .filter(F.col("_place") == F.greatest("_end", F.lit(1)))
        .groupBy(*by)
        .agg(F.struct(*stage_cutoffs).alias("_last"))
    )


def _attach_cutoff_literals(
    hashed_df: DataFrame, class_column: str | None, cutoffs: DataFrame
) -> DataFrame:
    cutoffs_json = ",".join(
        text for (text,) in cutoffs.select(F.to_json(F.struct("*"))).collect()
    )
    entries = F.from_json(F.lit(f"[{cutoffs_json}]"), ArrayType(cutoffs.schema))
    index = (
        (F.array_position(entries[class_column], F.col(class_column)) - 1).cast("int")
        if class_column
        else 0
    )
    return hashed_df.withColumn("_last", F.get(entries["_last"], index))


def label_exclusion_reason(label: str) -> Column:
    """Return the reason a row is excluded from a stratified split."""
    return F.when(F.col(label).isNull(), "no_label").otherwise("only_one_of_its_class")


def write_excluded_rows(
    split_df: DataFrame, key: Sequence[str], reason: Column, output: str
) -> None:
    """Write the key and `reason` of every row without a split to `set_aside` under `output`."""
    excluded_df = split_df.filter(F.col("split").isNull())
    write_table(excluded_df.select(*key, reason.alias("reason")), f"{output}/set_aside")
