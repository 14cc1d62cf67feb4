"""End-to-end query tests on synthetic tables small enough to check by hand."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.helpers import assert_same_rows
from trainframe.operators.distribution import arrow_schema, create_small_table
from trainframe.queries import flowers, runs, texts, wines
from trainframe.sources.checkpoints import Checkpoint, checkpoint_to_df
from trainframe.sources.tables import SCHEMAS


@pytest.fixture
def folder_of(spark, tmp_path):
    """Return a function that writes tables as Parquet. Omitted trailing columns are set to null."""

    def write_tables(**tables) -> str:
        for name, rows in tables.items():
            n_columns = len(arrow_schema(SCHEMAS[name]))
            padded_rows = [(*row, *[None] * (n_columns - len(row))) for row in rows]
            create_small_table(spark, padded_rows, SCHEMAS[name]).write.parquet(
                f"{tmp_path}/{name}.parquet"
            )
        return str(tmp_path)

    return write_tables


def make_constant_network_rows(
    spark, name, epoch, n_inputs, outputs, **scalers
) -> list:
    """Return the checkpoint tensor rows of a network that always predicts `outputs`."""
    tensors = {"input_mean": np.zeros(n_inputs), "input_scale": np.ones(n_inputs)}
    for layer, shape in enumerate([(1, n_inputs), (1, 1), (len(outputs), 1)], 1):
        tensors[f"dense{layer}_weight"] = np.zeros(shape)
        tensors[f"dense{layer}_bias"] = np.array(outputs if layer == 3 else [0.0])
    tensors |= {scaler: np.array([value]) for scaler, value in scalers.items()}
    return checkpoint_to_df(spark, Checkpoint(name, epoch, tensors)).collect()


def test_running_accuracy_and_run_report_from_batch_logs(spark, folder_of):
    tables_dir = folder_of(
        batch_logs=[
            (1, 7, 1, "train", 0, 16, 1.0),
            (2, 7, 1, "eval", 0, 10, 9.0, 0),
            (3, 7, 1, "eval", 0, 10, 2.0, 5),
            (4, 7, 1, "eval", 1, 30, 1.0, 27),
            (5, 7, 2, "eval", 0, 10, 0.5, 8),
        ],
        training_runs=[(7, "review")],
    )
    expected = [(7, 1, 0, 10, 5, 50), (7, 1, 1, 40, 32, 80), (7, 2, 0, 10, 8, 80)]
    assert_same_rows(runs.running_accuracy(spark, tables_dir), expected)
    assert_same_rows(
        runs.run_report(spark, tables_dir), [(7, "review", 2, 1, 1, 1.25, 80)]
    )


def test_learning_curves(spark, folder_of):
    tables_dir = folder_of(
        epoch_logs=[(1, 7, 1, 3.0, 2.0), (2, 7, 2, None, 1.0), (3, 7, 3, None, 1.5)]
    )
    expected = [
        (7, 1, "train_loss", 3, False),
        (7, 1, "eval_loss", 2, False),
        (7, 2, "eval_loss", 1, True),
        (7, 3, "eval_loss", 1.5, False),
    ]
    assert_same_rows(runs.learning_curves(spark, tables_dir), expected)


def test_regression_outputs(spark, folder_of):
    tables_dir = folder_of(
        value_outputs=[
            (7, 1, 1, "val", 1.0, 0.0),
            (7, 1, 2, "test", 0.0, 2.0),
            (7, 1, 3, "test", 0.5, 0.5),
            (7, 1, 3, "test", 0.5, 0.5),
            (7, 2, 1, "val", 1.0, 4.0),
        ],
        training_runs=[(7, "wine", None, 5.0, 2.0)],
    )
    unscaled_df = runs.prediction_unscale(spark, tables_dir).select(
        "target", "prediction"
    )
    assert_same_rows(unscaled_df, [(7, 5), (5, 9), (6, 6), (7, 13)])
    mse_df = runs.mse_by_epoch(spark, tables_dir).select(
        "epoch", "split", "scaled_mse", "mse"
    )
    assert_same_rows(mse_df, [(1, "val", 1, 4), (1, "test", 2, 8), (2, "val", 9, 36)])
    assert_same_rows(runs.best_epoch_test_mse(spark, tables_dir), [(7, 1, 1, None, 8)])


def test_best_epoch_selection_ignores_test_split(spark, folder_of):
    correct_logits = [1.0, 0.0]
    incorrect_logits = [0.0, 1.0]
    tables_dir = folder_of(
        class_outputs=[
            (7, 1, 1, "val", 0, correct_logits),
            (7, 1, 2, "test", 0, incorrect_logits),
            (7, 2, 1, "val", 0, incorrect_logits),
            (7, 2, 2, "test", 0, correct_logits),
        ]
    )
    expected = [(7, 1, 100, 0, math.log(1 + math.e))]
    assert_same_rows(runs.best_epoch_test_accuracy(spark, tables_dir), expected)


def test_checkpoint_evaluations(spark, folder_of):
    target_scaler = {"target_mean": 5.0, "target_scale": 2.0}
    tables_dir = folder_of(
        saved_tensors=[
            *make_constant_network_rows(spark, "flower", 1, 4, [0.0, 0.0, 0.0]),
            *make_constant_network_rows(spark, "flower", 2, 4, [0.0, 0.0, 1.0]),
            *make_constant_network_rows(spark, "wine", 1, 11, [0.0], **target_scaler),
            *make_constant_network_rows(spark, "wine", 2, 11, [1.0], **target_scaler),
        ],
        flowers=[(n, *[1.0] * 4, "tessavel" if n else "brevanta") for n in range(4)],
        wines=[(1, *[1.0] * 11, 3.0), (2, *[1.0] * 11, 7.0)],
    )
    result_df = flowers.flower_checkpoint_evaluation(spark, tables_dir)
    expected = [(1, 1, math.log(3), False), (2, 3, math.log(2 + math.e) - 0.75, True)]
    assert_same_rows(
        result_df.select("epoch", "n_correct", "loss", "is_best"), expected
    )
    result_df = wines.wine_checkpoint_evaluation(spark, tables_dir)
    expected = [(1, 1, 4, True), (2, 2, 8, False)]
    assert_same_rows(
        result_df.select("epoch", "scaled_mse", "mse", "is_best"), expected
    )


def test_embeddings_are_standardized_per_dimension(spark, folder_of):
    tables_dir = folder_of(
        embeddings=[(1, [1.0, 4.0, 9.0], 0), (2, [3.0, 4.0], 1), (3,)]
    )
    expected = [(1, 0, [-1, 0, 0]), (2, 1, [1, 0]), (3, None, None)]
    assert_same_rows(wines.embedding_standardize(spark, tables_dir), expected)


def test_review_decoding_and_encoding_coverage(spark, folder_of):
    tables_dir = folder_of(
        reviews=[(1, "1", "很好, ok!", 5), (2, "positive", "很好" * 61, 5)],
        lexicon=[("很好", 10)],
        saved_vocab=[("<pad>", 0), ("<unk>", 1), ("很好", 2), (" ", 3)],
    )
    decoded_df = texts.review_indexes_to_tokens(spark, tables_dir).select(
        "review_id", "decoded"
    )
    assert_same_rows(decoded_df, [(1, "很好 <unk>"), (2, "很好" * 60)])
    assert_same_rows(
        texts.encoding_coverage_by_hotel(spark, tables_dir), [(5, 1, 2, 64, 1, 57, 1)]
    )
