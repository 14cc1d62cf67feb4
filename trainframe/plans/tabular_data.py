"""Split and standardize tabular data for training."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trainframe.functions.numbers import all_finite
from trainframe.operators.distribution import SizedTable
from trainframe.operators.features import build_label_dictionary, label_encode
from trainframe.operators.quotas import HoldoutRule, StratifiedRule
from trainframe.operators.scaling import Scaler, fit_scaler
from trainframe.operators.splits import (
    assign_splits,
    label_exclusion_reason,
    write_excluded_rows,
)
from trainframe.workspace import write_table


@dataclass(frozen=True)
class TabularDataset:
    """All input `rows` with their `split` (null if excluded), and the fitted preprocessing state.

    `target` is the column to predict. It holds class names if the `classes` dictionary is set.
    """

    rows: DataFrame
    sizes: dict[str, int]
    key: Sequence[str]
    features: Sequence[str]
    target: str
    scaler: Scaler
    classes: SizedTable | None = None

    def examples(self) -> DataFrame:
        """Return the included rows with `features` and a class `label` or standardized `target`."""
        split_df = self.rows.filter(F.col("split").isNotNull())
        columns = [
            *self.key,
            "split",
            self.scaler.apply_all(self.features).alias("features"),
        ]
        if self.classes is None:
            return split_df.select(
                *columns, self.scaler.apply(self.target).alias("target")
            )
        return label_encode(split_df, self.key, self.target, self.classes).select(
            *columns, "label"
        )

    def write_examples(self, output: str) -> DataFrame:
        """Write the examples partitioned by split, and the class dictionary if there is one."""
        if self.classes is not None:
            write_table(self.classes.frame, f"{output}/classes")
        return write_table(self.examples(), f"{output}/examples", "split")

    def training_examples(self) -> DataFrame:
        """Return examples with a `target` column, using the float32 scaler a checkpoint stores."""
        if not self.sizes["train"]:
            raise ValueError("there are no complete rows to train on")
        examples = replace(self, scaler=self.scaler.in_single_precision()).examples()
        return examples.withColumnRenamed("label", "target")

    def scaler_tensors(self) -> dict[str, np.ndarray]:
        columns_by_prefix = {"input": self.features} | (
            {} if self.classes else {"target": [self.target]}
        )
        scaler = self.scaler.in_single_precision()
        return {
            f"{prefix}_{statistic}": np.array(
                [values[name] for name in columns], np.float32
            )
            for prefix, columns in columns_by_prefix.items()
            for statistic, values in (("mean", scaler.means), ("scale", scaler.scales))
        }


def prepare_classification(
    df: DataFrame,
    key: Sequence[str],
    features: Sequence[str],
    label: str,
    output: str,
    test_fraction: float = 0.2,
    seed: int = 42,
) -> TabularDataset:
    """Make a stratified split of the complete rows, build the label dictionary and fit the scaler.

    Writes `scaler` and the `set_aside` report of excluded rows under `output`.
    """
    split_result = assign_splits(
        df,
        key,
        StratifiedRule.two_way(label, test_fraction),
        seed,
        all_finite(features),
    )
    eligible_classes = split_result.classes.filter(
        F.col("n_rows") >= StratifiedRule.min_rows
    )
    split_df = split_result.rows
    classes = build_label_dictionary(eligible_classes, label)
    scaler = _fit_scaler_and_report_excluded(
        split_df, key, features, features, label_exclusion_reason(label), output
    )
    return TabularDataset(
        split_df, split_result.sizes, key, features, label, scaler, classes
    )


def prepare_regression(
    df: DataFrame,
    key: Sequence[str],
    features: Sequence[str],
    target: str,
    output: str,
    test_fraction: float = 0.2,
    val_fraction: float = 0.2,
    seed: int = 42,
) -> TabularDataset:
    """Split the complete rows into train, val and test, and fit the feature and target scalers.

    Writes `scaler` and the `set_aside` report of excluded rows under `output`.
    """
    columns = [*features, target]
    split_result = assign_splits(
        df,
        key,
        HoldoutRule.three_way(test_fraction, val_fraction),
        seed,
        all_finite(columns),
    )
    split_df = split_result.rows
    scaler = _fit_scaler_and_report_excluded(
        split_df, key, features, columns, F.lit("no_target"), output
    )
    return TabularDataset(split_df, split_result.sizes, key, features, target, scaler)


def _fit_scaler_and_report_excluded(
    split_df: DataFrame,
    key: Sequence[str],
    features: Sequence[str],
    columns_to_scale: Sequence[str],
    fallback_reason: Column,
    output: str,
) -> Scaler:
    reason = F.when(all_finite(features), fallback_reason).otherwise("missing_feature")
    write_excluded_rows(split_df, key, reason, output)
    stats_df = fit_scaler(split_df.filter(F.col("split") == "train"), columns_to_scale)
    return Scaler.of(write_table(stats_df, f"{output}/scaler"))
