"""Training jobs for tabular data. Each writes its model and learning curves."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trainframe.functions.numbers import predict_class
from trainframe.kernels.runs import Run
from trainframe.operators.distribution import SizedTable, create_small_table
from trainframe.operators.features import feature_vector, label_decode
from trainframe.operators.metrics import regressor_metrics
from trainframe.operators.scoring import score_classifier, score_regressor
from trainframe.operators.training import (
    classifier_recipe,
    fit,
    checkpoint_from_run,
    regressor_recipe,
    init_runs,
    train_search_runs,
)
from trainframe.plans.tabular_data import TabularDataset
from trainframe.sources.checkpoints import ModelStore
from trainframe.workspace import write_table

_LOSS_CURVES_SCHEMA = "epoch int, train_loss double, val_loss double, is_best boolean"
_HYPERPARAMETERS_SCHEMA = "hidden int, dropout double, learning_rate double"


def train_classifier(
    dataset: TabularDataset, name: str, output: str, **settings
) -> DataFrame:
    """Train a dense classifier and write `model` (with its scaler and classes) and `curves`.

    Returns the curves: one row per epoch with the split sizes, training loss and test accuracy.
    `settings` are passed to `classifier_recipe`.
    """
    spark = dataset.rows.sparkSession
    recipe = classifier_recipe(
        len(dataset.features), dataset.classes.n_rows, **settings
    )
    run = fit(dataset.training_examples(), dataset.key, recipe, sizes=dataset.sizes)
    checkpoint = checkpoint_from_run(run, name, **dataset.scaler_tensors())
    ModelStore(spark, f"{output}/model").publish(checkpoint, dataset.classes.frame)
    curves = [
        (epoch, run.n_train, run.n_holdout, loss, n_correct / run.n_holdout)
        for epoch, (loss, n_correct) in enumerate(
            zip(run.train_losses, run.holdout_correct), 1
        )
    ]
    schema = "epoch int, n_train bigint, n_test bigint, train_loss double, test_accuracy double"
    return write_table(create_small_table(spark, curves, schema), f"{output}/curves")


def predict_classes(
    df: DataFrame,
    key: Sequence[str],
    features: Sequence[str],
    store: ModelStore,
    name: str,
) -> DataFrame:
    """Add `predicted_class` using a saved classifier; null unless all features are finite."""
    checkpoint = store.restore(name)
    classes = SizedTable.measure(store.dictionary(checkpoint, "class_name", "label"))
    scored_df = score_classifier(df, feature_vector(features), checkpoint)
    label = predict_class(F.col("logits"))
    return label_decode(scored_df, key, label, classes, "predicted_class").drop(
        "logits"
    )


def train_regressor(dataset: TabularDataset, name: str, output: str, **settings) -> Run:
    """Train a dense regressor with early stopping and write `model` (the best epoch) and `curves`.

    `settings` are passed to `regressor_recipe`. Raises an error if no epoch improves the loss.
    """
    spark = dataset.rows.sparkSession
    recipe = regressor_recipe(len(dataset.features), **settings)
    run = fit(dataset.training_examples(), dataset.key, recipe, sizes=dataset.sizes)
    write_table(
        create_small_table(spark, _build_loss_curve_rows(run), _LOSS_CURVES_SCHEMA),
        f"{output}/curves",
    )
    checkpoint = checkpoint_from_run(run, name, **dataset.scaler_tensors())
    ModelStore(spark, f"{output}/model").publish(checkpoint)
    return run


def compute_test_mse(dataset: TabularDataset, name: str, output: str) -> float:
    """Return the saved regressor's mean squared error on the test split, in original units."""
    checkpoint = ModelStore(dataset.rows.sparkSession, f"{output}/model").restore(name)
    test_df = dataset.rows.filter(F.col("split") == "test").withColumn(
        "target", F.col(dataset.target)
    )
    scored_df = score_regressor(test_df, feature_vector(dataset.features), checkpoint)
    return regressor_metrics(scored_df).collect()[0].mse


def grid_search_regressor(
    dataset: TabularDataset,
    name: str,
    output: str,
    hidden: Sequence[int] = (16, 32),
    dropout: Sequence[float] = (0.0, 0.3),
    learning_rate: Sequence[float] = (0.001, 0.01),
    **settings,
) -> DataFrame:
    """Run a grid search on shared shards and test only the model with the lowest validation loss.

    Ties are broken by the smallest hidden size, then dropout, then learning rate. Writes all
    `curves` and the best `model`, and returns one row per hyperparameter combination.
    """
    spark = dataset.rows.sparkSession
    examples = dataset.training_examples()
    grid = sorted(product(hidden, dropout, learning_rate))
    recipes = [
        regressor_recipe(
            len(dataset.features),
            hidden_size,
            dropout_rate,
            learning_rate=lr,
            **settings,
        )
        for hidden_size, dropout_rate, lr in grid
    ]
    runs = init_runs(dataset.sizes, recipes)
    train_search_runs(examples, dataset.key, runs)
    curves = [
        (*params, *row)
        for params, run in zip(grid, runs)
        for row in _build_loss_curve_rows(run)
    ]
    write_table(
        create_small_table(
            spark, curves, f"{_HYPERPARAMETERS_SCHEMA}, {_LOSS_CURVES_SCHEMA}"
        ),
        f"{output}/curves",
    )

    best_run = min(
        runs, key=lambda run: math.inf if run.best_loss is None else run.best_loss
    )
    checkpoint = checkpoint_from_run(best_run, name, **dataset.scaler_tensors())
    ModelStore(spark, f"{output}/model").publish(checkpoint)
    test_mse = compute_test_mse(dataset, name, output)
    results = [
        (*params, run.n_train, run.best_epoch, run.last_epoch, run.best_loss)
        + ((True, test_mse) if run is best_run else (False, None))
        for params, run in zip(grid, runs)
    ]
    schema = (
        f"{_HYPERPARAMETERS_SCHEMA}, n_train bigint, best_epoch int, last_epoch int, val_loss double, "
        "chosen boolean, test_mse double"
    )
    return create_small_table(spark, results, schema)


def _build_loss_curve_rows(run: Run) -> list[tuple]:
    epoch_losses = enumerate(zip(run.train_losses, run.holdout_losses), 1)
    return [(epoch, *losses, epoch == run.best_epoch) for epoch, losses in epoch_losses]
