"""Tests for row numbering, running sums, batch assignment and lookup joins."""

from __future__ import annotations

import re
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    NO_BROADCAST_CONF,
    NO_COALESCE_CONF,
    assert_same_rows,
    collect_rows,
    read_table_rows,
)
from tests.odd_tables import HIGHEST, LOWEST
from trainframe.operators.batches import assign_ordered_batches, assign_shuffled_batches
from trainframe.operators.distribution import (
    MAX_BROADCAST_BYTES_KEY,
    SizedTable,
    lookup_join,
)
from trainframe.operators.metrics import per_class_metrics
from trainframe.operators.ranking import (
    add_row_numbers,
    permute_row_numbers,
    add_running_sums,
)
from trainframe.operators.vocabulary import pack_token_position, unpack_token_position
from trainframe.queries import texts
from trainframe.workspace import configured


def test_row_numbers_are_consecutive_across_partitions(spark):
    ids = [LOWEST, *range(0, 3000, 3), 2**40, HIGHEST]
    df = spark.createDataFrame([(n,) for n in reversed(ids)], "id bigint")
    with configured(spark, NO_COALESCE_CONF):
        numbered = add_row_numbers(df, ["id"], "number", start=2)
    assert numbered.frame.rdd.getNumPartitions() > 1
    assert numbered.n_rows == len(ids)
    assert_same_rows(
        numbered.frame, [(n, row_number) for row_number, n in enumerate(ids, 2)]
    )


def test_running_sums_accumulate_across_blocks(spark):
    df = spark.range(200).select("id", (F.col("id") % 2).alias("side"))
    sums_df = add_running_sums(
        df, ["side"], F.floor(F.col("id") / 7), ["id"], total=F.col("id")
    )
    id_groups = [range(parity, 200, 2) for parity in (0, 1)]
    assert_same_rows(
        sums_df,
        [(n, n % 2, s) for ids in id_groups for n, s in zip(ids, accumulate(ids))],
    )


def test_ordered_batches_keep_partial_last_batch(spark):
    batches_df = assign_ordered_batches(spark.range(0, 1200, 10), ["id"], 16)
    sizes_df = batches_df.groupBy("batch_no", "batch_rows").count()
    assert_same_rows(sizes_df, [*[(n, 16, 16) for n in range(7)], (7, 8, 8)])


def test_epochs_are_uncorrelated_permutations(spark, medium_dir):
    batches_pdf = texts.review_shuffled_batches(spark, medium_dir).toPandas()
    n = len(read_table_rows(medium_dir, "reviews"))
    assert batches_pdf.batch_pos.max() == 31
    batches_pdf["place"] = batches_pdf.batch_no * 32 + batches_pdf.batch_pos
    positions = batches_pdf.pivot(index="epoch", columns="review_id", values="place")
    assert list(positions.index) == list(range(1, 11))
    assert (np.sort(positions.to_numpy()) == np.arange(n)).all()
    correlations = np.corrcoef(
        np.vstack([np.arange(n), positions.to_numpy()])
    ) - np.eye(11)
    assert np.abs(correlations).max() < 0.15


def test_shuffled_batches_are_independent_of_partitioning(spark):
    expected = collect_rows(
        assign_shuffled_batches(spark.range(100), ["id"], 8, epochs=2)
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "130"}):
        assert_same_rows(
            assign_shuffled_batches(spark.range(99, -1, -1, 3), ["id"], 8, epochs=2),
            expected,
        )


@pytest.mark.parametrize("count", [1, 2, 3, 8, 9, 1023])
def test_permute_row_numbers_is_bijective_for_each_key(spark, count):
    keyed_df = spark.range(count).withColumn(
        "key", F.explode(F.lit([LOWEST, 0, 1, HIGHEST]))
    )
    assert_same_rows(permute_row_numbers(keyed_df, "id", count, F.col("key")), keyed_df)


def test_batch_cooccurrence_across_epochs_matches_chance(spark):
    batches_pdf = assign_shuffled_batches(
        spark.range(1023), ["id"], 32, epochs=20
    ).toPandas()
    batch_numbers = batches_pdf.pivot(
        index="epoch", columns="id", values="batch_no"
    ).to_numpy()
    same_batch = batch_numbers[:, :, None] == batch_numbers[:, None, :]
    repeated_pairs = [
        (previous & current).sum() - 1023 for previous, current in pairwise(same_batch)
    ]
    assert np.array(repeated_pairs) / (same_batch[0].sum() - 1023) == pytest.approx(
        31 / 1022, rel=0.25
    )


def test_multiple_epochs_add_no_exchange_or_sort(spark, capsys):
    batches_df = assign_shuffled_batches(spark.range(100), ["id"], 8, epochs=10)
    batches_df.where(F.col("batch_no") == 0).explain()
    assert not re.search("Exchange|Sort", capsys.readouterr().out)
    assert assign_shuffled_batches(spark.range(0), ["id"], 8, epochs=10).count() == 0


def test_auc_is_exact_across_partitions_and_ties(spark):
    rng = np.random.default_rng(0)
    labels = rng.integers(2, size=3000)
    margins = np.round(rng.normal(size=3000) + labels, 1) * 10
    rows = [
        (label, [-0.0, margin])
        for label, margin in zip(labels.tolist(), margins.tolist())
    ]
    scored_df = spark.createDataFrame(rows, "label int, logits array<float>")
    auc = (np.sign(margins[labels == 1, None] - margins[labels == 0]).mean() + 1) / 2
    with configured(spark, NO_COALESCE_CONF):
        assert_same_rows(
            per_class_metrics(scored_df).select("class_no", "auc"), [(0, auc), (1, auc)]
        )


def test_shuffle_lookup_join_spreads_skewed_key_across_tasks(spark):
    skewed_key = F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id"))
    df = spark.range(30_000).withColumn("k", skewed_key)
    lookup_df = spark.range(20_000).select(
        F.col("id").alias("k"), (F.col("id") + 1).alias("name")
    )
    with configured(spark, NO_BROADCAST_CONF | NO_COALESCE_CONF):
        joined_df = lookup_join(df, SizedTable.measure(lookup_df), "k", ["id"])
        result_pdf = joined_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert len(result_pdf) == 30_000
    assert result_pdf.task.value_counts().max() < 0.25 * len(result_pdf)
    assert ((result_pdf.name == result_pdf.k + 1) == (result_pdf.k < 20_000)).all()


def test_table_size_accounts_for_bytes_not_just_row_count(spark):
    large_row_df = spark.range(1).select(
        F.struct(F.lit("好" * 1000).alias("text")).alias("nested")
    )
    with configured(spark, {MAX_BROADCAST_BYTES_KEY: "2000"}):
        assert SizedTable.measure(spark.range(50)).is_small
        assert not SizedTable.materialize(large_row_df).is_small


def test_packed_token_positions_sort_and_round_trip_at_boundary_values(spark):
    token_positions = [
        (major, minor, position)
        for major in (LOWEST, -1, 0, HIGHEST)
        for minor in (-(2**31), -1, 0, 2**31 - 1)
        for position in (0, 2**31 - 1)
    ]
    df = spark.createDataFrame(
        token_positions[::-1], "major bigint, minor int, position int"
    )
    packed = pack_token_position(F.col("major"), F.col("minor")) + F.col("position")
    unpacked = unpack_token_position(packed, F.col("major"), ["major", "minor"]).alias(
        "place"
    )
    assert (
        collect_rows(df.orderBy(packed).select(unpacked).select("place.*"))
        == token_positions
    )
