"""Metrics and reports computed from the logs and stored outputs of past training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainframe.functions.numbers import finite_or_null, is_finite, unstandardize_value
from trainframe.operators import epoch_choice, logs
from trainframe.operators.distribution import SizedTable, lookup_join
from trainframe.operators.metrics import (
    per_class_metrics,
    classifier_metrics,
    evaluate_logits,
    regressor_metrics,
)
from trainframe.sources.tables import SCHEMAS
from trainframe.workspace import materialize

# Deduplication key: stored outputs that share it are exact duplicates and are counted once.
OUTPUT_KEY = ("run_id", "epoch", "example_id")
SPLIT_KEY = ("run_id", "epoch", "split")


def predicted_class(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the predicted class for each stored logits array and whether it matches the label."""
    outputs = spark.read.schema(SCHEMAS["class_outputs"]).parquet(
        f"{sf_dir}/class_outputs.parquet"
    )
    return _evaluate_class_outputs(outputs).select(*OUTPUT_KEY, "predicted", "correct")


def accuracy_by_epoch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each classifier run's accuracy per epoch and split."""
    outputs = spark.read.schema(SCHEMAS["class_outputs"]).parquet(
        f"{sf_dir}/class_outputs.parquet"
    )
    return classifier_metrics(_evaluate_class_outputs(outputs), SPLIT_KEY).drop("loss")


def cross_entropy_by_epoch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each classifier run's mean cross-entropy per epoch and split."""
    outputs = spark.read.schema(SCHEMAS["class_outputs"]).parquet(
        f"{sf_dir}/class_outputs.parquet"
    )
    return classifier_metrics(_evaluate_class_outputs(outputs), SPLIT_KEY).select(
        *SPLIT_KEY, "n_examples", "loss"
    )


def class_precision_recall_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and ROC AUC per classifier run, epoch, split and class."""
    outputs = spark.read.schema(SCHEMAS["class_outputs"]).parquet(
        f"{sf_dir}/class_outputs.parquet"
    )
    return per_class_metrics(outputs.distinct(), SPLIT_KEY)


def best_epoch_test_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each classifier run's test metrics at the epoch with the best validation accuracy."""
    outputs = spark.read.schema(SCHEMAS["class_outputs"]).parquet(
        f"{sf_dir}/class_outputs.parquet"
    )
    is_val = F.col("split") == "val"
    is_test = F.col("split") == "test"
    epoch_metrics = (
        classifier_metrics(_evaluate_class_outputs(outputs), SPLIT_KEY)
        .groupBy("run_id", "epoch")
        .agg(
            F.max(F.when(is_val, F.col("accuracy_percent"))).alias("val_accuracy"),
            F.max(F.when(is_test, F.col("accuracy_percent"))).alias("test_accuracy"),
            F.max(F.when(is_test, F.col("loss"))).alias("test_loss"),
        )
    )
    best = epoch_choice.best_accuracy("val_accuracy", "test_accuracy", "test_loss")
    metric_cols = [
        best[name].alias(name)
        for name in ("val_accuracy", "test_accuracy", "test_loss")
    ]
    return epoch_metrics.groupBy("run_id").agg(
        best["epoch"].alias("best_epoch"), *metric_cols
    )


def prediction_unscale(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert each regression run's stored targets and predictions back to original units."""
    outputs = spark.read.schema(SCHEMAS["value_outputs"]).parquet(
        f"{sf_dir}/value_outputs.parquet"
    )
    runs = spark.read.schema(SCHEMAS["training_runs"]).parquet(
        f"{sf_dir}/training_runs.parquet"
    )
    mean = F.col("target_mean")
    scale = F.col("target_scale")
    unscaled_cols = {
        name: unstandardize_value(F.col(name), mean, scale)
        for name in ("target", "prediction")
    }
    joined_df = _join_run_scaler(outputs.distinct(), OUTPUT_KEY, runs)
    return joined_df.withColumns(unscaled_cols).select(*outputs.columns)


def mse_by_epoch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each regression run's MSE per epoch and split, in standardized and original units."""
    outputs = spark.read.schema(SCHEMAS["value_outputs"]).parquet(
        f"{sf_dir}/value_outputs.parquet"
    )
    runs = spark.read.schema(SCHEMAS["training_runs"]).parquet(
        f"{sf_dir}/training_runs.parquet"
    )
    metrics_df = regressor_metrics(outputs.distinct(), SPLIT_KEY).withColumnRenamed(
        "mse", "scaled_mse"
    )
    return (
        _join_run_scaler(metrics_df, SPLIT_KEY, runs)
        .withColumn("mse", F.col("scaled_mse") * F.col("target_scale") ** 2)
        .drop("target_mean", "target_scale")
    )


def best_epoch_test_mse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each regression run's test MSE at the epoch selected by early stopping."""
    epoch_metrics = materialize(
        mse_by_epoch(spark, sf_dir)
        .groupBy("run_id", "epoch")
        .agg(
            F.max(F.when(F.col("split") == "val", F.col("scaled_mse"))).alias("val"),
            F.max(F.when(F.col("split") == "test", F.col("mse"))).alias("test_mse"),
        )
    )
    return (
        epoch_choice.early_stopping(epoch_metrics, "val")
        .join(
            epoch_metrics.withColumnRenamed("epoch", "best_epoch"),
            ["run_id", "best_epoch"],
            "left",
        )
        .withColumnRenamed("best_loss", "val_loss")
        .select("run_id", "best_epoch", "val_loss", "stop_epoch", "test_mse")
    )


def epoch_loss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Average the logged batch losses per epoch and phase, weighted by batch size."""
    batch_logs = spark.read.schema(SCHEMAS["batch_logs"]).parquet(
        f"{sf_dir}/batch_logs.parquet"
    )
    return logs.epoch_loss(batch_logs)


def running_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the cumulative accuracy after each logged evaluation batch."""
    batch_logs = spark.read.schema(SCHEMAS["batch_logs"]).parquet(
        f"{sf_dir}/batch_logs.parquet"
    )
    return logs.running_accuracy(batch_logs)


def best_checkpoints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag the epochs at which each run saves a checkpoint, and the best of them."""
    epoch_logs = spark.read.schema(SCHEMAS["epoch_logs"]).parquet(
        f"{sf_dir}/epoch_logs.parquet"
    )
    latest_logs = logs.latest_epoch_lines(epoch_logs).select(
        "run_id", "epoch", "eval_accuracy"
    )
    history = materialize(latest_logs.filter(is_finite("eval_accuracy")))
    return epoch_choice.best_checkpoints(history, "eval_accuracy")


def early_stopping(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the best epoch and stopping epoch of each run that logs a validation loss."""
    epoch_logs = spark.read.schema(SCHEMAS["epoch_logs"]).parquet(
        f"{sf_dir}/epoch_logs.parquet"
    )
    early_stopping_df = epoch_choice.early_stopping(
        logs.latest_epoch_lines(epoch_logs), "eval_loss"
    )
    return early_stopping_df.filter(F.col("n_losses") > 0).drop("n_losses")


def learning_curves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each run's loss and accuracy series for plotting, with the best epoch flagged."""
    epoch_logs = spark.read.schema(SCHEMAS["epoch_logs"]).parquet(
        f"{sf_dir}/epoch_logs.parquet"
    )
    return epoch_choice.learning_curves(logs.latest_epoch_lines(epoch_logs))


def run_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the epoch selected for the final model of each run in the batch logs."""
    batch_logs = spark.read.schema(SCHEMAS["batch_logs"]).parquet(
        f"{sf_dir}/batch_logs.parquet"
    )
    runs = spark.read.schema(SCHEMAS["training_runs"]).parquet(
        f"{sf_dir}/training_runs.parquet"
    )
    selected_epochs = epoch_choice.kept_epochs(logs.epoch_history(batch_logs), runs)
    return selected_epochs.withColumnRenamed("eval_accuracy", "accuracy")


def _evaluate_class_outputs(class_outputs: DataFrame) -> DataFrame:
    """Compute each output's prediction and loss, deduplicating last to avoid shuffling logits."""
    agg_exprs = [F.max(name).alias(name) for name in ("predicted", "correct", "loss")]
    return evaluate_logits(class_outputs).groupBy(*OUTPUT_KEY, "split").agg(*agg_exprs)


def _join_run_scaler(df: DataFrame, key: tuple[str, ...], runs: DataFrame) -> DataFrame:
    scaler_cols = [
        finite_or_null(F.col(name)).alias(name)
        for name in ("target_mean", "target_scale")
    ]
    run_scalers = runs.filter(F.col("target_scale").isNotNull()).select(
        "run_id", *scaler_cols
    )
    return lookup_join(df, SizedTable.measure(run_scalers), "run_id", key)
