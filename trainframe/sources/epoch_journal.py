"""Checkpoint a training run after every pass so that an interrupted run can resume."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainframe.kernels.runs import RUN_SCHEMA, TrainingConfig, Run
from trainframe.operators.distribution import create_small_table
from trainframe.workspace import (
    SUCCESS_MARKER_CONF,
    claim_output_path,
    exists,
    list_committed_dirs,
)

_HISTORY_SCHEMA = (
    "epoch int, attempt int, n_train bigint, n_val bigint, "
    "train_loss double, val_loss double, val_accuracy double, saved boolean"
)
_JOURNAL_SCHEMA = (
    f"{_HISTORY_SCHEMA}, n_trained int, recipe string, state struct<{RUN_SCHEMA}>"
)


class EpochJournal:
    """Checkpoint log with one directory per pass, each holding one row of metrics and full state.

    The metrics belong to the last evaluated epoch. The state is usually one epoch ahead, and a
    resumed run evaluates that epoch first. Directories without a success marker are ignored for
    both history and recovery.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark, self.path = spark, f"{output}/epochs"

    def is_empty(self) -> bool:
        return not self._folders()

    def start_over(self) -> None:
        """Start a new journal, overwriting any left by a previous run."""
        claim_output_path(self.spark, self.path)
        if exists(self.spark, self.path):
            create_small_table(self.spark, [], _JOURNAL_SCHEMA).write.parquet(
                self.path, mode="overwrite"
            )

    def record(self, run: Run, attempt: int) -> None:
        """Write a checkpoint of `run` after a pass."""
        epoch = run.last_epoch
        n_trained = len(run.train_losses)
        metrics = [None] * 3
        if epoch:
            accuracy = 100 * run.holdout_correct[-1] / run.n_holdout
            metrics = run.train_losses[epoch - 1], run.holdout_losses[-1], accuracy
        history_row = (
            epoch,
            attempt,
            run.n_train,
            run.n_holdout,
            *metrics,
            run.best_epoch == epoch,
        )
        entry = *history_row, n_trained, _config_fingerprint(run.recipe), run.to_row()
        writer = create_small_table(self.spark, [entry], _JOURNAL_SCHEMA).write.option(
            SUCCESS_MARKER_CONF, True
        )
        writer.parquet(
            f"{self.path}/epoch-{epoch:06}-trained-{n_trained:06}", mode="overwrite"
        )

    def restore(self, config: TrainingConfig) -> tuple[Run, int]:
        """Return the run from the latest committed checkpoint and the attempt that wrote it."""
        latest = self._read(self._folders()[-1:]).toArrow().to_pylist()[0]
        if latest["recipe"] != _config_fingerprint(config):
            raise ValueError(
                f"the run in {self.path} has other settings: {latest['recipe']}"
            )
        return Run.from_row(config, latest["state"]), latest["attempt"]

    def history(self) -> DataFrame:
        """Return one row per evaluated epoch, with the `attempt` that trained it.

        Accuracy is a percentage.
        """
        entries = self._read(self._folders()).drop("recipe", "state")
        by_trained_epoch = entries.groupBy(F.col("n_trained").alias("epoch"))
        metrics = entries.drop("attempt", "n_trained").distinct()
        history = metrics.join(
            by_trained_epoch.agg(F.min("attempt").alias("attempt")), "epoch"
        )
        return history.select(*entries.drop("n_trained").columns)

    def _folders(self) -> list[str]:
        return [
            f"{self.path}/{name}"
            for name in sorted(list_committed_dirs(self.spark, self.path))
        ]

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(_JOURNAL_SCHEMA).parquet(*paths)


def _config_fingerprint(config: TrainingConfig) -> str:
    """Serialize the settings that must match on resume, ignoring `epochs` so it can be raised."""
    return repr(replace(config, epochs=0))
