"""Batch inference that broadcasts model checkpoints to score rows without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trainframe.functions.numbers import standard_normal
from trainframe.operators.metrics import (
    classifier_metrics,
    evaluate_logits,
    regressor_metrics,
)
from trainframe.sources.checkpoints import Checkpoint, load_checkpoint_batches
from trainframe.workspace import materialize


def _predict_outputs(
    spark: SparkSession, checkpoints: Sequence[Checkpoint], features: Column
) -> Column:
    """Return a struct of one output array per checkpoint, all null unless every feature is finite."""
    checkpoints_bc = spark.sparkContext.broadcast(
        [vars(checkpoint) for checkpoint in checkpoints]
    )
    field_names = [f"epoch_{checkpoint.epoch}" for checkpoint in checkpoints]

    @F.arrow_udf(", ".join(f"`{name}` array<double>" for name in field_names))
    def predict(vectors: pa.Array) -> pa.Array:
        lengths = pc.unique(pc.list_value_length(vectors)).drop_null().to_pylist()
        if len(lengths) > 1:
            raise ValueError(f"feature vectors differ in length: {sorted(lengths)}")
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        inputs = (
            vectors.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(is_valid.sum(), sum(lengths))
        )
        is_finite = np.isfinite(inputs).all(axis=1)
        is_valid[is_valid.nonzero()] = is_finite
        row_offsets = np.concatenate([[0], np.cumsum(is_valid)]).astype(np.int32)
        arrays = []
        for fields in checkpoints_bc.value:
            outputs = (
                Checkpoint(**fields).predict(inputs[is_finite])
                if row_offsets[-1]
                else np.empty((0, 0))
            )
            offsets = row_offsets * np.int32(outputs.shape[1])
            arrays.append(
                pa.ListArray.from_arrays(
                    offsets, outputs.ravel(), mask=pa.array(~is_valid)
                )
            )
        return pa.StructArray.from_arrays(arrays, field_names)

    return predict(features)


def score_classifier(
    df: DataFrame, features: Column, checkpoint: Checkpoint
) -> DataFrame:
    """Add the raw `logits`, null unless every feature is finite. Supports streaming DataFrames."""
    outputs = _predict_outputs(df.sparkSession, [checkpoint], features)
    return df.withColumn("logits", outputs[f"epoch_{checkpoint.epoch}"])


def score_regressor(
    df: DataFrame, features: Column, checkpoint: Checkpoint
) -> DataFrame:
    """Add the `prediction` in the target's original units, null unless every feature is finite."""
    outputs = _predict_outputs(df.sparkSession, [checkpoint], features)
    return df.withColumn("prediction", outputs[f"epoch_{checkpoint.epoch}"][0])


def score_checkpoints(
    df: DataFrame, features: Column, checkpoints: Sequence[Checkpoint]
) -> DataFrame:
    """Score in one pass, returning a row with `epoch` and `outputs` per input row and checkpoint."""
    scored_df = df.withColumn(
        "_all", _predict_outputs(df.sparkSession, checkpoints, features)
    )
    epoch_outputs = [
        F.struct(
            F.lit(epoch).alias("epoch"),
            F.col("_all")[f"epoch_{epoch}"].alias("outputs"),
        )
        for epoch in (checkpoint.epoch for checkpoint in checkpoints)
    ]
    return scored_df.select(*df.columns, F.inline(F.array(*epoch_outputs)))


def map_checkpoint_groups(
    tensors_df: DataFrame, network: str, func: Callable[[list[Checkpoint]], DataFrame]
) -> DataFrame:
    """Apply `func` to each broadcast-sized batch of a network's checkpoints and union the results."""
    result_dfs = [
        materialize(func(batch).withColumn("network", F.lit(network)))
        for batch in load_checkpoint_batches(tensors_df, network)
    ]
    return reduce(DataFrame.unionByName, result_dfs)


def _add_epoch_placeholders(
    scored_df: DataFrame, checkpoints: Sequence[Checkpoint]
) -> DataFrame:
    """Add a null placeholder row per checkpoint so that each is reported even without examples."""
    epochs = F.explode(F.lit([checkpoint.epoch for checkpoint in checkpoints])).alias(
        "epoch"
    )
    placeholders_df = scored_df.sparkSession.range(0, 1, 1, 1).select(epochs)
    return scored_df.unionByName(placeholders_df, allowMissingColumns=True)


def evaluate_classifiers(
    examples_df: DataFrame, features: Column, tensors_df: DataFrame, network: str
) -> DataFrame:
    """Compute counts, accuracy and loss against `label` for each checkpoint `epoch` of a network."""

    def evaluate(checkpoints: list[Checkpoint]) -> DataFrame:
        scored_df = score_checkpoints(
            examples_df, features, checkpoints
        ).withColumnRenamed("outputs", "logits")
        evaluated_df = evaluate_logits(scored_df).select("epoch", "correct", "loss")
        return classifier_metrics(
            _add_epoch_placeholders(evaluated_df, checkpoints), ["epoch"]
        )

    return map_checkpoint_groups(tensors_df, network, evaluate).drop("n_skipped")


def evaluate_regressors(
    examples_df: DataFrame, features: Column, tensors_df: DataFrame, network: str
) -> DataFrame:
    """Compute each checkpoint's `mse` against `target`, and `scaled_mse` in standardized units."""

    def evaluate(checkpoints: list[Checkpoint]) -> DataFrame:
        scored_df = score_checkpoints(examples_df, features, checkpoints)
        predictions_df = scored_df.select(
            "epoch", "target", F.col("outputs")[0].alias("prediction")
        )
        metrics_df = regressor_metrics(
            _add_epoch_placeholders(predictions_df, checkpoints), ["epoch"]
        )
        epochs = F.lit([checkpoint.epoch for checkpoint in checkpoints])
        scales = F.lit(
            [checkpoint.tensors["target_scale"].item() for checkpoint in checkpoints]
        )
        scale = F.map_from_arrays(epochs, scales)[F.col("epoch")]
        return metrics_df.withColumn("scaled_mse", F.col("mse") / (scale * scale))

    return map_checkpoint_groups(tensors_df, network, evaluate).drop("n_skipped")


def generate_random_inputs(
    spark: SparkSession, count: int, width: int, seed: int = 0
) -> DataFrame:
    """Generate `count` rows numbered by `input_no`, each with `width` standard-normal `inputs`."""
    positions = F.sequence(F.lit(0), F.lit(width - 1))
    inputs = F.transform(
        positions, lambda i: standard_normal(seed, "id", i).cast("float")
    )
    return spark.range(count).select(
        F.col("id").alias("input_no"), inputs.alias("inputs")
    )
