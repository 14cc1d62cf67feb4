"""Tests for stratified fold assignment and k-fold cross-validation."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import plain
from tests.helpers import (
    NO_COALESCE_CONF,
    assert_same_rows,
    create_regression_df,
    read_table_rows,
)
from trainframe.cli import main
from trainframe.operators import training
from trainframe.operators.folds import assign_folds
from trainframe.operators.scaling import Scaler, fit_scaler
from trainframe.plans.cross_validation import cross_validate
from trainframe.queries import flowers
from trainframe.sources.tables import FLOWER_FEATURES
from trainframe.workspace import configured


def test_folds_are_stratified_and_independent_of_partitioning(spark, either_way):
    labels = [
        *"a" * 500,
        *"b" * 13,
        *"B" * 6,
        *"é" * 4,
        *"z" * 3,
        None,
        None,
        *[""] * 5,
    ]
    df = spark.createDataFrame(list(enumerate(labels)), "id bigint, kind string")
    assigned_df, excluded_df = assign_folds(df, ["id"], "kind", 4)
    assert Counter(row.kind for row in excluded_df.collect()) == {"z": 3, None: 2}
    sizes = assigned_df.toPandas().groupby(["kind", "fold"]).size().unstack().to_numpy()
    assert (
        sizes.shape == (5, 4)
        and np.ptp(sizes, axis=1).max() == 1
        and np.ptp(sizes.sum(0)) == 0
    )
    with configured(spark, NO_COALESCE_CONF):
        assert_same_rows(
            assign_folds(df.repartition(3), ["id"], "kind", 4)[0], assigned_df
        )


def test_fold_model_matches_standalone_training_on_other_folds(spark, output):
    df = create_regression_df(spark, 1500).withColumn(
        "kind", (F.col("y") > 0).cast("int")
    )
    df = df.withColumns({name: (F.col(name) * 9 + 50).cast("float") for name in "ab"})
    result_df = cross_validate(
        df, ["id"], ["a", "b"], "kind", output, folds=3, epochs=3
    )
    split = F.when(F.col("fold") == 1, "test").otherwise("train")
    split_df = spark.read.parquet(f"{output}/folds").withColumn("split", split)
    scaler = Scaler.of(
        fit_scaler(split_df.where(F.col("split") == "train"), ["a", "b"])
    )
    columns = {
        "features": scaler.in_single_precision().apply_all("ab"),
        "target": F.col("kind"),
    }
    config = training.classifier_recipe(2, 2, epochs=3)
    standalone = training.fit(split_df.withColumns(columns), ["id"], config)
    curve = sorted(
        spark.read.parquet(f"{output}/curves").where(F.col("fold") == 1).collect()
    )
    assert (
        standalone.n_shards == 2
        and [row.train_loss for row in curve] == standalone.train_losses
    )
    assert (
        result_df.where(F.col("fold") == 1).first().fold_accuracy
        == standalone.holdout_correct[-1] / 500
    )


def test_out_of_fold_species_predictions_and_metrics(spark, medium_dir, output):
    result = flowers.flower_cross_validation_job(spark, medium_dir, output).toPandas()
    all_rows = read_table_rows(medium_dir, "flowers")
    valid_rows = [row for row in all_rows if plain.all_finite(row, FLOWER_FEATURES)]
    class_counts = Counter(
        row["species"] for row in valid_rows if row["species"] is not None
    )
    expected = [
        (row["flower_id"], row["species"])
        for row in valid_rows
        if class_counts[row["species"]] >= 5
    ]
    assert_same_rows(zip(result.flower_id, result.species), expected)
    assert spark.read.parquet(f"{output}/set_aside").count() == len(all_rows) - len(
        expected
    )

    accuracies = (
        (result.species == result.predicted_species).groupby(result.fold).mean()
    )
    metrics = [
        (f, accuracy, accuracies.mean(), accuracies.std(ddof=0))
        for f, accuracy in accuracies.items()
    ]
    columns = ["fold", "fold_accuracy", "mean_accuracy", "accuracy_deviation"]
    assert_same_rows(result[columns].drop_duplicates().itertuples(index=False), metrics)
    assert accuracies.mean() >= 0.88 and np.ptp(result.fold.value_counts()) <= 1
    last_epoch_df = spark.read.parquet(f"{output}/curves").where(F.col("epoch") == 50)
    assert_same_rows(
        last_epoch_df.select("fold", "held_out_accuracy"), accuracies.items()
    )


def test_cli_handles_edge_case_empty_and_missing_tables(
    spark, odd_dir, empty_dir, output
):
    def run_command(folder, folds="2"):
        source = f"{folder}/flowers.parquet"
        main(
            [
                "flower-cross-validation",
                source,
                output,
                "--folds",
                folds,
                "--epochs",
                "2",
            ]
        )
        return spark.read.parquet(f"{output}/result")

    assert {row.fold for row in run_command(odd_dir).dropna().collect()} == {0, 1}
    assert run_command(empty_dir).count() == 0
    with pytest.raises(ValueError, match="two folds"):
        run_command(odd_dir, "1")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run_command(output)
