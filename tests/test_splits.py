from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import plain
from tests.helpers import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    collect_rows,
    read_table_rows,
)
from trainframe.operators import splits
from trainframe.operators.quotas import StratifiedRule
from trainframe.queries import flowers, texts, wines
from trainframe.workspace import configured


def create_labelled_df(spark, sizes):
    labels = [label for label, size in sizes.items() for _ in range(size)]
    return spark.createDataFrame(list(enumerate(labels)), "id bigint, label string")


def count_split_sizes(split_df, *columns) -> Counter:
    rows = (
        split_df.filter(F.col("split").isNotNull()).select("split", *columns).collect()
    )
    return Counter(tuple(row) if columns else row.split for row in rows)


@pytest.mark.parametrize(
    "n, expected",
    [(0, (0, 0, 0)), (1, (0, 0, 1)), (2, (0, 1, 1)), (1599, (1023, 256, 320))],
)
def test_three_way_sizes_are_exact(spark, n, expected):
    sizes = splits.collect_split_sizes(
        splits.split_train_val_test(spark.range(n), ["id"])
    )
    assert (sizes["train"], sizes["val"], sizes["test"]) == expected


def test_split_fractions_are_exact_decimals_and_range_checked(spark):
    assert (
        count_split_sizes(splits.split_random(spark.range(100), ["id"], test=0.07))[
            "test"
        ]
        == 7
    )
    with pytest.raises(ValueError, match="between 0 and 1"):
        splits.split_random(spark.range(100), ["id"], test=20)


def test_both_wine_splits_hold_out_the_same_rows(spark, odd_dir):
    two_way = dict(collect_rows(wines.wine_holdout_split(spark, odd_dir)))
    three_way = dict(collect_rows(wines.wine_three_way_split(spark, odd_dir)))
    assert two_way.keys() == {
        wine["wine_id"] for wine in read_table_rows(odd_dir, "wines")
    }
    assert Counter(two_way.values())["test"] == math.ceil(len(two_way) / 5)
    assert two_way == {
        wine_id: split.replace("val", "train") for wine_id, split in three_way.items()
    }


@pytest.mark.parametrize(
    "sizes",
    [
        {"a": 50, "b": 50, "c": 50},
        {"0": 58, "1": 341},
        {None: 3, "once": 1},
        {"😀": 2, "\uffee": 2, "": 2, "B": 2, "a": 2, None: 4, "x": 1, "big": 41},
        {f"class {n}": 1 + n % 7 for n in range(150)},
    ],
    ids=["equal", "two", "nothing to divide", "ties", "many"],
)
def test_stratified_sizes_use_largest_remainder_method(spark, sizes, either_way):
    labels = list(Counter(sizes).elements())
    result = splits.assign_splits(
        create_labelled_df(spark, sizes),
        ["id"],
        StratifiedRule.three_way("label"),
        seed=0,
    )
    rows = result.rows.collect()
    assert +Counter(result.sizes) == Counter(row.split for row in rows if row.split)
    assert len(rows) == len(labels)
    actual = Counter((row.split, row.label) for row in rows if row.split)
    assert actual == plain.stratified_sizes(labels, three_way=True)


@pytest.mark.parametrize(
    "query, table, label",
    [
        (flowers.flower_stratified_split, "flowers", "species"),
        (texts.review_stratified_split, "reviews", "label"),
    ],
)
def test_every_row_is_assigned_a_split_or_reported_as_rejected(
    spark, odd_dir, output, query, table, label
):
    rows = read_table_rows(odd_dir, table)
    split_df = query(spark, odd_dir, output)
    expected = plain.stratified_sizes([row[label] for row in rows], table == "reviews")
    assert count_split_sizes(split_df, label) == expected
    key = split_df.columns[0]
    ids_df = split_df.select(key).union(
        spark.read.parquet(f"{output}/set_aside").select(key)
    )
    assert_same_rows(ids_df, [(row[key],) for row in rows])


def test_split_counts(spark, odd_dir):
    sizes = plain.stratified_sizes(
        [r["label"] for r in read_table_rows(odd_dir, "reviews")], True
    )
    expected = Counter(split for split, _ in sizes.elements()) | Counter(
        all=sizes.total()
    )
    assert_same_rows(texts.review_split_counts(spark, odd_dir), expected.items())


def test_split_assignment_depends_on_seed_not_partitioning(spark):
    df = create_labelled_df(spark, {"a": 700, "b": 200, "c": 3})
    baseline = collect_rows(splits.split_stratified_three_way(df, ["id"], "label"))
    with configured(spark, NO_BROADCAST_CONF | {"spark.sql.shuffle.partitions": "130"}):
        reordered_df = df.orderBy(F.desc("id")).repartition(3)
        assert_same_rows(
            splits.split_stratified_three_way(reordered_df, ["id"], "label"), baseline
        )
    reseeded_df = splits.split_stratified_three_way(df, ["id"], "label", seed=1)
    assert set(collect_rows(reseeded_df)) != set(baseline)


def test_subdividing_large_ranges_preserves_split_assignment(
    spark, monkeypatch, either_way
):
    df = create_labelled_df(spark, {"hot": 5000, "rare": 2, "some": 70, None: 3})

    def collect_both_splits():
        stratified_df = splits.split_stratified_three_way(df, ["id"], "label")
        return collect_rows(stratified_df), collect_rows(
            splits.split_train_val_test(df, ["id"])
        )

    baseline = collect_both_splits()
    monkeypatch.setattr(splits, "MAX_SORTED_TICKETS", 4)
    for actual, expected in zip(collect_both_splits(), baseline):
        assert_same_rows(actual, expected)


def test_holdout_fraction_is_uniform_across_id_ranges(spark):
    split_df = splits.split_random(spark.range(20_000), ["id"])
    is_test = (F.col("split") == "test").cast("int")
    fractions_df = split_df.groupBy(F.floor(F.col("id") / 1000)).agg(F.avg(is_test))
    assert all(abs(fraction - 0.2) < 0.07 for _, fraction in fractions_df.collect())


def test_train_split_can_be_resplit_with_same_seed(spark):
    train_df = splits.split_random(spark.range(1000), ["id"]).filter(
        F.col("split") == "train"
    )
    assert count_split_sizes(splits.split_random(train_df, ["id"])) == {
        "train": 640,
        "test": 160,
    }


def test_groups_are_split_independently(spark, either_way):
    df = create_labelled_df(spark, {"a": 101, "b": 7, "c": 1, None: 2})
    all_groups_df = splits.split_train_val_test(df, ["id"], within="label")
    single_group_df = splits.split_train_val_test(
        df.filter(F.col("label") == "a"), ["id"]
    )
    assert_same_rows(all_groups_df.filter(F.col("label") == "a"), single_group_df)
    expected = {("test", "b"): 2, ("val", "b"): 1, ("train", "b"): 4, ("test", "c"): 1}
    assert (
        count_split_sizes(
            all_groups_df.filter(~F.col("label").eqNullSafe("a")), "label"
        )
        == expected
    )


@pytest.mark.parametrize("kind", ["long", "timestamp", "double", "binary", "decimal"])
def test_split_supports_composite_keys_of_any_type(spark, kind, either_way):
    id_col = F.col("id")
    key_col = {
        "long": id_col,
        "timestamp": F.timestamp_micros(id_col * 1001),
        "double": id_col / 7,
        "binary": id_col.cast("string").cast("binary"),
        "decimal": id_col.cast("decimal"),
    }[kind]
    df = spark.range(100).select(
        (id_col % 5).cast("string").alias("file"), key_col.alias("key")
    )
    assert count_split_sizes(splits.split_random(df, ["file", "key"])) == {
        "train": 80,
        "test": 20,
    }


@pytest.mark.parametrize("size, expected", [(0, 0), (30, 30), (100, 100), (500, 100)])
def test_exact_sample(spark, size, expected):
    sample_df, population_size = splits.sample_exact(spark.range(100), ["id"], size)
    assert sample_df.columns == ["id"] and population_size == 100
    assert len(set(collect_rows(sample_df))) == expected


def test_stable_split_is_independent_of_other_rows(spark, medium_dir):
    full_df = texts.review_stable_split(spark, medium_dir)
    sizes = count_split_sizes(full_df)
    for split, fraction in {"train": 0.8, "test": 0.1, "val": 0.1}.items():
        n = sizes.total()
        assert abs(sizes[split] - n * fraction) <= 5 * math.sqrt(
            n * fraction * (1 - fraction)
        )
    subset_df = full_df.filter(F.col("label") == "1")
    assert_same_rows(
        splits.split_stable(subset_df.drop("split").repartition(3), ["review_id"]),
        subset_df,
    )
