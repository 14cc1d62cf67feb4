"""Train an independent regressor for each group in a table."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trainframe.functions.numbers import all_finite
from trainframe.kernels.networks import Network
from trainframe.operators.distribution import SizedTable, lookup_join
from trainframe.operators.features import feature_vector
from trainframe.operators.group_training import fit_groups
from trainframe.operators.quotas import HoldoutRule
from trainframe.operators.scaling import standardize_vector, fit_vector_scaler
from trainframe.operators.shards import MAX_SOLO_ROWS
from trainframe.operators.splits import SplitResult, assign_splits
from trainframe.operators.training import regressor_recipe
from trainframe.sources.checkpoints import checkpoint_from_rows
from trainframe.workspace import materialize, write_table

_ROWS_PER_SALT_BUCKET = 2**15


@dataclass(frozen=True)
class GroupModels:
    """Per-group training results: split assignments (`division`), model `tensors` and a `report`.

    The report has one row per group with `n_rows`. Trained groups also have `n_test`, `best_epoch`,
    `last_epoch`, `test_mse` and `baseline_mse`, the error of always predicting the training mean.
    """

    group: str
    division: SplitResult
    tensors: DataFrame
    report: DataFrame

    def predict(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Add a `prediction` column computed from `features`; null for groups without a model.

        Each group is salted into buckets of bounded size, and its model is replicated per bucket.
        """

        def score_bucket(bucket: pa.Table, tensors: pa.Table) -> pa.Table:
            predictions = pa.nulls(len(bucket), pa.float64())
            if len(bucket) and len(tensors):
                inputs = np.asarray(bucket["features"].combine_chunks().flatten())
                model = checkpoint_from_rows(
                    tensors, "group", tensors["epoch"][0].as_py()
                )
                predictions = pa.array(
                    model.predict(inputs.reshape(len(bucket), -1))[:, 0]
                )
            return bucket.drop_columns("_piece").append_column(
                "prediction", predictions
            )

        group = self.group
        n_buckets = F.ceil(F.col("n_rows") / _ROWS_PER_SALT_BUCKET).alias("_pieces")
        bucket_counts = SizedTable.materialize(
            self.division.classes.select(group, n_buckets)
        )
        salt = F.pmod(
            F.xxhash64(*key), F.coalesce("_pieces", F.lit(_ROWS_PER_SALT_BUCKET))
        )
        salted_df = lookup_join(df, bucket_counts, group, key).select(
            *df.columns, salt.alias("_piece")
        )
        all_salts = F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))
        replicated_df = lookup_join(
            self.tensors, bucket_counts, group, ["tensor"]
        ).withColumn("_piece", all_salts)
        cogrouped = salted_df.groupBy(group, "_piece").cogroup(
            replicated_df.groupBy(group, "_piece")
        )
        return cogrouped.applyInArrow(
            score_bucket, f"{df.schema.toDDL()}, prediction double"
        )


def train_group_regressors(
    df: DataFrame,
    key: Sequence[str],
    group: str,
    features: Sequence[str],
    target: str,
    output: str,
    min_rows: int = 100,
    **settings,
) -> DataFrame:
    """Run `fit_group_models` on rows with a group and finite values, and return its report."""
    valid_df = df.filter(F.col(group).isNotNull() & all_finite([*features, target]))
    examples = valid_df.select(
        *key, group, feature_vector(features), F.col(target).cast("float")
    )
    examples = examples.toDF(*key, group, "features", "target")
    return fit_group_models(examples, key, group, output, min_rows, **settings).report


def fit_group_models(
    df: DataFrame,
    key: Sequence[str],
    group: str,
    output: str,
    min_rows: int = 3,
    max_solo_rows: int = MAX_SOLO_ROWS,
    split_seed: int = 42,
    **settings,
) -> GroupModels:
    """Train and evaluate a regressor for each group with at least `min_rows` complete rows.

    Splitting, standardization and early stopping are all done per group. `df` must have a `target`
    column and a `features` array, whose length may differ between groups. Writes `models` (each
    group's best weights and scalers) and `curves` (its losses per epoch). `settings` are passed to
    `regressor_recipe`.
    """
    if min_rows < 3:
        raise ValueError("a group needs a row in each of the three splits")
    rule = HoldoutRule.three_way(within=group, min_rows=min_rows)
    split_result = assign_splits(df, key, rule, split_seed, is_complete())
    split_df = split_result.rows.filter(F.col("split").isNotNull())
    split_df = split_df.withColumn(
        "_values", F.array_append("features", F.col("target"))
    )
    scalers = _fit_group_scalers(split_df.filter(F.col("split") == "train"), group)

    scaled_values = standardize_vector(
        F.col("_values"), F.col("means"), F.col("scales")
    )
    width = F.array_size("means") - 1
    examples = (
        lookup_join(split_df, scalers, group, key)
        .withColumn("_values", scaled_values)
        .withColumns(
            {
                "features": F.slice("_values", 1, width),
                "target": F.get("_values", width),
            }
        )
    )
    recipe = regressor_recipe(1, **settings)
    runs = fit_groups(examples, key, group, recipe, max_solo_rows)
    fitted_df = materialize(runs.join(scalers.frame.hint("merge"), group))

    has_best_epoch = F.col("best_epoch").isNotNull()
    tensors = F.inline(_weights_to_tensors(recipe.network, width))
    models = fitted_df.filter(has_best_epoch).select(
        group, F.col("best_epoch").alias("epoch"), tensors
    )
    models = write_table(models, f"{output}/models")
    write_table(_extract_loss_curves(fitted_df, group), f"{output}/curves")
    variance = F.get("scales", width) ** 2
    report = fitted_df.select(
        group,
        "n_test",
        "best_epoch",
        "last_epoch",
        F.when(has_best_epoch, F.col("test_loss") * variance).alias("test_mse"),
        (F.col("zero_loss") * variance).alias("baseline_mse"),
    )
    return GroupModels(
        group, split_result, models, split_result.classes.join(report, group, "left")
    )


def is_complete() -> Column:
    return F.col("target").isNotNull() & F.forall("features", F.isnotnull)


def _fit_group_scalers(train_df: DataFrame, group: str) -> SizedTable:
    """Compute per-group `means` and `scales` arrays, rounded to float32 to match checkpoints."""
    mean, scale = (
        F.col(name).cast("float").cast("double") for name in ("mean", "scale")
    )
    scale = F.when(scale > 0, scale).otherwise(1.0)
    entry = F.struct("position", mean.alias("mean"), scale.alias("scale"))
    entries = F.sort_array(F.collect_list(entry))
    agg_exprs = entries["mean"].alias("means"), entries["scale"].alias("scales")
    stats_df = fit_vector_scaler(train_df, "_values", [group])
    return SizedTable.materialize(stats_df.groupBy(group).agg(*agg_exprs))


def _extract_loss_curves(fitted_df: DataFrame, group: str) -> DataFrame:
    losses = F.posexplode(F.arrays_zip("train_losses", "holdout_losses")).alias(
        "_index", "_losses"
    )
    epoch = F.col("_index") + 1
    return fitted_df.select(group, "best_epoch", losses).select(
        group,
        epoch.alias("epoch"),
        F.col("_losses.train_losses").alias("train_loss"),
        F.col("_losses.holdout_losses").alias("val_loss"),
        epoch.eqNullSafe(F.col("best_epoch")).alias("is_best"),
    )


def _weights_to_tensors(network: Network, width: Column) -> Column:
    """Convert flat weights and scalers to an array of (`tensor`, `shape`, `numbers`) structs."""
    shapes = {name: [*map(F.lit, shape)] for name, shape in network.shapes.items()}
    shapes["dense1_weight"][1] = width
    slices, start = [], F.lit(0)
    for name, shape in shapes.items():
        slices.append((name, shape, "best_weights", start))
        start += math.prod(shape)
    for statistic in ("mean", "scale"):
        slices.append((f"input_{statistic}", [width], f"{statistic}s", 0))
        slices.append((f"target_{statistic}", [F.lit(1)], f"{statistic}s", width))
    return F.array(
        *[
            F.struct(
                F.lit(name).alias("tensor"),
                F.array(*shape).alias("shape"),
                F.slice(source_col, offset + 1, math.prod(shape))
                .cast("array<float>")
                .alias("numbers"),
            )
            for name, shape, source_col, offset in slices
        ]
    )
