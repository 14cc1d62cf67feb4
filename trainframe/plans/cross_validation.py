"""K-fold cross-validation of a dense classifier, with an out-of-fold prediction for every row.

The examples are sharded once, unscaled and tagged with their fold. The models of all folds then
share every pass, each applying its own scaler and train/test split to each shard.
"""

from __future__ import annotations

import statistics
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trainframe.functions.numbers import all_finite, predict_class
from trainframe.kernels.runs import Shard
from trainframe.operators.distribution import SizedTable, create_small_table
from trainframe.operators.features import (
    feature_vector,
    label_decode,
    build_label_dictionary,
    label_encode,
)
from trainframe.operators.folds import assign_folds
from trainframe.operators.scaling import fit_scaler
from trainframe.operators.scoring import score_classifier
from trainframe.operators.training import (
    classifier_recipe,
    checkpoint_from_run,
    init_runs,
    train,
)
from trainframe.sources.checkpoints import Checkpoint
from trainframe.workspace import write_table

_CURVES_SCHEMA = (
    "fold int, epoch int, n_train bigint, n_held_out bigint, "
    "train_loss double, held_out_accuracy double"
)


def cross_validate(
    df: DataFrame,
    key: Sequence[str],
    features: Sequence[str],
    label: str,
    output: str,
    folds: int = 5,
    split_seed: int = 42,
    **overrides,
) -> DataFrame:
    """Return each assigned row's label, `fold` and `predicted_class`, with accuracy metrics.

    The metrics are the row's `fold_accuracy`, and the unweighted `mean_accuracy` and population
    `accuracy_deviation` across folds. Each fold's scaler and model are fitted on the other folds
    only. Writes `folds`, `set_aside`, `scalers`, `curves` and `predictions`; if no row can be
    assigned a fold, all but `set_aside` are empty. `overrides` are passed to `classifier_recipe`.
    """
    df = df.select(*key, label, *features)
    has_finite_features = all_finite(features)
    folds_df, excluded_df = assign_folds(
        df, key, label, folds, split_seed, has_finite_features
    )
    reason = F.when(~has_finite_features, "missing_feature").when(
        F.col(label).isNull(), "no_label"
    )
    reason = reason.otherwise("too_few_of_its_class").alias("reason")
    write_table(excluded_df.select(*key, reason), f"{output}/set_aside")
    folds_df = write_table(folds_df, f"{output}/folds", "fold")

    label_dictionary = build_label_dictionary(folds_df, label)
    transforms = _fit_scalers(folds_df, features, folds, output)
    checkpoints = _train_folds(
        folds_df, key, features, label, label_dictionary, transforms, output, overrides
    )
    scored = [
        score_classifier(
            folds_df.filter(F.col("fold") == fold), feature_vector(features), checkpoint
        )
        for fold, checkpoint in enumerate(checkpoints)
    ]
    empty_df = folds_df.limit(0).withColumn("logits", F.array().cast("array<double>"))
    scored = reduce(DataFrame.union, scored, empty_df)
    predicted_index = predict_class(F.col("logits"))
    predictions = label_decode(
        scored, key, predicted_index, label_dictionary, "predicted_class"
    )
    predictions = predictions.select(*key, label, "fold", "predicted_class")
    return _add_accuracy_columns(
        write_table(predictions, f"{output}/predictions"), label
    )


@dataclass(frozen=True)
class _FoldTransform:
    """Scale and split a shard for one fold's model. The last input of each example is its fold."""

    fold: int
    n_train: int
    mean: np.ndarray
    scale: np.ndarray

    def __call__(self, shard: Shard) -> Shard:
        inputs, labels = shard.splits["train"]
        scaled = ((inputs[:, :-1].astype(float) - self.mean) / self.scale).astype(
            np.float32
        )
        masks = {
            "train": inputs[:, -1] != self.fold,
            "test": inputs[:, -1] == self.fold,
        }
        return Shard(
            shard.number,
            {split: (scaled[mask], labels[mask]) for split, mask in masks.items()},
        )


def _fit_scalers(
    folds_df: DataFrame, features: Sequence[str], folds: int, output: str
) -> list[_FoldTransform]:
    """Fit each fold's scaler on the other folds. Moments are pre-aggregated before the shuffle."""
    other_folds = F.explode(F.array_remove(F.lit(list(range(folds))), F.col("fold")))
    scalers = fit_scaler(folds_df.withColumn("fold", other_folds), features, ["fold"])
    scaler_stats = {
        row[:2]: row for row in write_table(scalers, f"{output}/scalers").collect()
    }
    transforms = []
    for fold in range(folds if scaler_stats else 0):
        fold_stats = [scaler_stats[fold, name] for name in features]
        mean, scale = np.float32([(row.mean, row.scale) for row in fold_stats]).T
        transforms.append(
            _FoldTransform(fold, fold_stats[0].n, mean, np.where(scale > 0, scale, 1))
        )
    return transforms


def _train_folds(
    folds_df: DataFrame,
    key: Sequence[str],
    features: Sequence[str],
    label: str,
    label_dictionary: SizedTable,
    transforms: Sequence[_FoldTransform],
    output: str,
    overrides: dict,
) -> list[Checkpoint]:
    config = classifier_recipe(len(features), label_dictionary.n_rows, **overrides)
    n_rows, runs = (
        sum(transform.n_train for transform in transforms) // (len(transforms) - 1),
        [],
    )
    for transform in transforms:
        runs += init_runs(
            {"train": transform.n_train, "test": n_rows - transform.n_train}, [config]
        )
    examples = label_encode(folds_df, key, label, label_dictionary).select(
        *key,
        F.lit("train").alias("split"),
        feature_vector([*features, "fold"]).alias("features"),
        F.col("label").alias("target"),
    )
    train(examples, key, runs, views=transforms)
    curves = [
        (fold, epoch, run.n_train, run.n_holdout, loss, n_correct / run.n_holdout)
        for fold, run in enumerate(runs)
        for epoch, (loss, n_correct) in enumerate(
            zip(run.train_losses, run.holdout_correct), 1
        )
    ]
    write_table(
        create_small_table(folds_df.sparkSession, curves, _CURVES_SCHEMA),
        f"{output}/curves",
    )
    return [
        checkpoint_from_run(
            run,
            f"fold {transform.fold}",
            input_mean=transform.mean,
            input_scale=transform.scale,
        )
        for run, transform in zip(runs, transforms)
    ]


def _add_accuracy_columns(predictions: DataFrame, label: str) -> DataFrame:
    is_correct = (F.col("predicted_class") == F.col(label)).cast("double")
    accuracies = [
        accuracy
        for _, accuracy in sorted(
            predictions.groupBy("fold").agg(F.avg(is_correct)).collect()
        )
    ]
    metrics = {
        "fold_accuracy": F.get(F.lit(accuracies), "fold"),
        "mean_accuracy": F.lit(statistics.fmean(accuracies) if accuracies else None),
        "accuracy_deviation": F.lit(
            statistics.pstdev(accuracies) if accuracies else None
        ),
    }
    return predictions.withColumns(
        {name: value.cast("double") for name, value in metrics.items()}
    )
