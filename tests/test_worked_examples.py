"""Tests for scalers, feature preparation and metrics on examples small enough to check by hand."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, collect_rows
from trainframe.operators.features import (
    build_label_dictionary,
    label_encode,
    select_features_excluding_target,
)
from trainframe.operators.metrics import evaluate_logits
from trainframe.operators.scaling import Scaler, fit_scaler


def create_single_run_df(spark, values):
    rows = [(1, epoch, float(value)) for epoch, value in enumerate(values, 1)]
    return spark.createDataFrame(rows, "run_id bigint, epoch int, value double")


def test_scaler_uses_population_stddev_and_unit_scale_for_constant_column(spark):
    schema = "rising float, constant float, missing float"
    train_rows = [(1.0, 5.0, None), (2.0, 5.0, math.nan), (3.0, 5.0, math.inf)]
    stats_df = fit_scaler(
        spark.createDataFrame(train_rows, schema), ["rising", "constant", "missing"]
    )
    expected = [("rising", 3, 2, math.sqrt(2 / 3)), ("constant", 3, 5, 1)]
    assert_same_rows(stats_df, [*expected, ("missing", 0, None, None)])

    scaler = Scaler.of(stats_df)
    holdout_df = spark.createDataFrame([(7.0, 7.0, 7.0)], schema).select(
        scaler.undo("rising", scaler.apply("rising")),
        scaler.apply_all(["constant", "missing"]),
    )
    assert_same_rows(holdout_df, [(7, [2, None])])


@pytest.mark.parametrize(
    "kind, low",
    [("int", -(2**31)), ("decimal(9, 2)", -3), ("string", -3), ("boolean", 0)],
)
def test_scaler_accepts_any_type_castable_to_numeric(spark, kind, low):
    df = spark.createDataFrame(
        [(None, low), (None, 1), (None, None)], "group int, x int"
    )
    df = df.withColumn("x", F.col("x").cast(kind))
    expected_stats = ("x", 2, (low + 1) / 2, (1 - low) / 2)
    assert_same_rows(fit_scaler(df, ["x"]), [expected_stats])
    assert_same_rows(fit_scaler(df, ["x"], ["group"]), [(None, *expected_stats)])
    assert_same_rows(fit_scaler(df.limit(0), ["x"]), [("x", 0, None, None)])


def test_label_encode_orders_classes_by_name_not_frequency(spark):
    df = spark.createDataFrame(list(enumerate("bcca")), ["id", "name"])
    encoded_df = label_encode(df, ["id"], "name", build_label_dictionary(df, "name"))
    assert [row.label for row in encoded_df.orderBy("id").collect()] == [1, 2, 2, 0]


def test_all_remaining_columns_become_features(spark):
    df = spark.createDataFrame(
        [(1, 0.5, 6, "x", 2.5)], ["id", "a", "target", "note", "b"]
    )
    assert collect_rows(
        select_features_excluding_target(df, ["id"], "target", ["note"])
    ) == [(1, [0.5, 2.5], 2, 6.0)]


def test_argmax_ties_use_first_index_and_large_logits_have_finite_loss(spark):
    rows = [(0, [0.0, 0.0]), (1, [1000.0, 0.0]), (2, [-900.0, 3.0, 3.0])]
    evaluated_df = evaluate_logits(
        spark.createDataFrame(rows, "label int, logits array<float>")
    )
    expected = [
        (0, 0, True, math.log(2)),
        (1, 0, False, 1000),
        (2, 1, False, math.log(2)),
    ]
    assert_same_rows(evaluated_df, expected)
