"""Training and inference for the convolutional text classifier."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainframe.functions.numbers import predict_class
from trainframe.functions.text import SEQUENCE_LENGTH
from trainframe.kernels.runs import Run
from trainframe.operators.distribution import SizedTable
from trainframe.operators.epoch_choice import best_checkpoints
from trainframe.operators.scoring import evaluate_classifiers, score_classifier
from trainframe.operators.splits import collect_split_sizes
from trainframe.operators.tokenizers import Tokenizer
from trainframe.operators.training import (
    checkpoint_from_run,
    init_runs,
    text_recipe,
    train,
)
from trainframe.operators.vocabulary import encode_sequences
from trainframe.plans.text_data import TextDataset, write_text_dataset
from trainframe.sources.checkpoints import Checkpoint, ModelStore, load_checkpoint
from trainframe.sources.epoch_journal import EpochJournal
from trainframe.workspace import materialize_with_metrics


def train_text_classifier(
    spark: SparkSession,
    load_splits: Callable[[], DataFrame],
    key: Sequence[str],
    text: str,
    tokenizer: Tokenizer,
    name: str,
    output: str,
    resume: bool = False,
    length: int = SEQUENCE_LENGTH,
    **settings,
) -> TextDataset:
    """Write the dataset, train on it, and save the epoch with the best accuracy as `model`.

    Each epoch's state and history row are recorded in the `epochs` journal. With `resume`, a run
    that has completed an epoch under `output` continues with its stored dataset and produces the
    same results as an uninterrupted run; `load_splits` is not called in that case. `settings` are
    passed to `text_recipe`. Raises `RuntimeError` if validation accuracy is 0 in every epoch.
    """
    journal = EpochJournal(spark, output)
    store = ModelStore(spark, f"{output}/model")
    resuming = resume and not journal.is_empty()
    if resuming:
        vocabulary = SizedTable.measure(spark.read.parquet(f"{output}/vocabulary"))
        dataset = TextDataset(spark.read.parquet(f"{output}/examples"), key, vocabulary)
    else:
        split_df = load_splits()
        journal.start_over()
        dataset = write_text_dataset(split_df, key, text, tokenizer, output, length)
    examples = dataset.examples.withColumnsRenamed(
        {"indexes": "features", "label": "target"}
    )
    recipe = text_recipe(length, dataset.vocabulary.n_rows, **settings)

    def publish_checkpoint(run: Run) -> None:
        store.publish(
            checkpoint_from_run(run, name), dataset.vocabulary.frame.drop("freq")
        )

    if resuming:
        run, attempts = journal.restore(recipe)
        # The run may have been interrupted mid-publish, or between publishing and journaling.
        if run.best_epoch and store.epochs(name) != [run.best_epoch]:
            publish_checkpoint(run)
    else:
        (run,), attempts = init_runs(collect_split_sizes(examples), [recipe]), 0

    published_epochs = {None, run.best_epoch}

    def save_progress(run: Run) -> None:
        if run.best_epoch not in published_epochs:
            publish_checkpoint(run)
            published_epochs.add(run.best_epoch)
        journal.record(run, attempts + 1)

    train(examples, key, [run], save_progress)
    if run.best_epoch is None:
        raise RuntimeError(
            "validation accuracy stayed at 0, so no checkpoint was saved"
        )
    return dataset


def restore_text_classifier(
    store: ModelStore, name: str
) -> tuple[Checkpoint, SizedTable]:
    """Load a network's latest checkpoint and the vocabulary it was trained with."""
    checkpoint = store.restore(name)
    return checkpoint, SizedTable.measure(
        store.dictionary(checkpoint, "token", "token_index")
    )


def classify_texts(
    tokenized_df: DataFrame,
    key: Sequence[str],
    checkpoint: Checkpoint,
    vocabulary: SizedTable,
) -> DataFrame:
    """Replace `tokens` with the network's `logits` and the `predicted` class."""
    encoded_df = encode_sequences(tokenized_df, key, vocabulary, checkpoint.n_inputs)
    return classify_sequences(encoded_df, checkpoint)


def classify_sequences(encoded_df: DataFrame, checkpoint: Checkpoint) -> DataFrame:
    """Replace `indexes` and `n_tokens` with the network's `logits` and the `predicted` class."""
    scored_df = score_classifier(encoded_df, F.col("indexes"), checkpoint).drop(
        "indexes", "n_tokens"
    )
    return scored_df.withColumn(
        "predicted", predict_class(F.col("logits")).cast("long")
    )


def publish_best_checkpoint(
    examples: DataFrame,
    tensors: DataFrame,
    vocabulary: DataFrame,
    name: str,
    store: ModelStore,
) -> DataFrame:
    """Evaluate all checkpoints on encoded examples and publish the best with its vocabulary.

    Returns the evaluation results with `saved` and `is_best` flags. The store is left unchanged if
    no checkpoint qualifies as the best.
    """
    scores = evaluate_classifiers(examples, F.col("indexes"), tensors, name)
    flagged_df, metrics = materialize_with_metrics(
        best_checkpoints(scores, "accuracy", run="network"),
        best=F.max(F.when(F.col("is_best"), F.col("epoch"))),
    )
    if metrics["best"] is not None:
        store.publish(load_checkpoint(tensors, name, metrics["best"]), vocabulary)
    return flagged_df
