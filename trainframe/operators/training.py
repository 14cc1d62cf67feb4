"""Data-parallel training by parameter averaging (McDonald, Hall and Mann, 2010).

In every epoch, each shard runs mini-batch Adam from the same weights, and the results are averaged,
weighted by row count. With one shard this is plain sequential training. A Spark job per mini-batch
would spend nearly all its time on scheduling.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import chain, islice, zip_longest

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trainframe.kernels.descent import (
    CrossEntropy,
    adam_factors,
    init_adam_state,
    adam_update,
)
from trainframe.kernels.networks import ConvNetwork, DenseNetwork, infer_network
from trainframe.kernels.runs import (
    RUN_SCHEMA,
    TrainingConfig,
    Run,
    Shard,
    train_to_completion,
    visit,
)
from trainframe.operators.distribution import arrow_schema
from trainframe.operators.shards import (
    MAX_SOLO_ROWS,
    ShardedDataset,
    assign_shards,
    pack_shards,
    default_shard_count,
    sharded,
    shards_per_task,
    unpack,
)
from trainframe.operators.splits import SPLITS, collect_split_sizes
from trainframe.sources.checkpoints import Checkpoint

ShardTransform = Callable[[Shard], Shard]

# A transform may copy its shard, so a task processes only this many (run, shard) pairs at a time.
_VISIT_BATCH_SIZE = 32
_GRADIENT_BLOCK_ROWS = 2048
_MAX_CONCURRENT_NETWORKS = 4


def classifier_recipe(
    inputs: int, n_classes: int, hidden: int = 16, **overrides
) -> TrainingConfig:
    """Configure a two-hidden-layer classifier with fixed epochs, evaluated on the test split."""
    defaults = {
        "learning_rate": 0.01,
        "batch_size": 16,
        "epochs": 50,
        "holdout": "test",
    }
    network = DenseNetwork((inputs, hidden, hidden, n_classes))
    return TrainingConfig(network, "classify", keep="last", **defaults | overrides)


def regressor_recipe(
    inputs: int, hidden: int = 32, dropout: float = 0.3, **overrides
) -> TrainingConfig:
    """Configure a two-hidden-layer regressor with dropout and weight decay.

    Training uses early stopping on validation loss.
    """
    defaults = {
        "learning_rate": 0.001,
        "batch_size": 32,
        "epochs": 200,
        "weight_decay": 1e-4,
    }
    network = DenseNetwork((inputs, hidden, hidden, 1))
    return TrainingConfig(
        network, "regress", keep="loss", dropout=dropout, **defaults | overrides
    )


def text_recipe(
    length: int, vocab_size: int, n_classes: int = 2, **overrides
) -> TrainingConfig:
    """Configure a convolutional text classifier that keeps the epoch with best validation accuracy.

    It treats token indexes as magnitudes, most of them low since common tokens appear early. Its
    `input_size` is therefore an eighth of the vocabulary size; 1 gives the standard initialization.
    """
    defaults = {"learning_rate": 0.001, "batch_size": 32, "epochs": 10}
    defaults |= {"input_size": max(1.0, vocab_size / 8)}
    return TrainingConfig(
        ConvNetwork(length, n_classes),
        "classify",
        keep="accuracy",
        **defaults | overrides,
    )


def init_runs(
    sizes: Mapping[str, int],
    configs: Sequence[TrainingConfig],
    shards: int | None = None,
) -> list[Run]:
    """Create an untrained run per config. The split `sizes` determine the default shard count."""
    holdout = configs[0].holdout
    if not sizes["train"] or not sizes[holdout]:
        raise ValueError(
            f"training needs rows in 'train' and '{holdout}', found {sizes}"
        )
    shards = shards or configs[0].shards
    shards = shards or default_shard_count(
        sizes["train"] + sizes[holdout], configs[0].network.inputs
    )
    return [
        Run.start(config, sizes["train"], sizes[config.holdout], shards)
        for config in configs
    ]


def train(
    examples: DataFrame,
    key: Sequence[str],
    runs: Sequence[Run],
    on_progress: Callable[[Run], None] | None = None,
    views: Sequence[ShardTransform] = (),
) -> None:
    """Partition the examples into shards and `advance` the runs on them, for any table size."""
    if not all(run.is_over for run in runs):
        with sharded(
            _filter_required_splits(examples, runs), key, runs[0].n_shards
        ) as shards:
            advance(shards, runs, on_progress, views)


def advance(
    shards: ShardedDataset,
    runs: Sequence[Run],
    on_progress: Callable[[Run], None] | None = None,
    views: Sequence[ShardTransform] = (),
) -> None:
    """Pass over the shards until all runs finish. A pass evaluates an epoch and trains the next.

    `on_progress` is called for each run after each of its passes. `views` optionally gives one
    shard transform per run, applied before that run processes a shard.
    """
    run_transforms = list(zip_longest(runs, views))
    while active_runs := [
        (run, transform) for run, transform in run_transforms if not run.is_over
    ]:
        required_splits = (
            SPLITS
            if views
            else set().union(*[run.splits_due for run, _ in active_runs])
        )
        max_lanes = max(run.recipe.network.max_lanes for run, _ in active_runs)
        total = shards.total(_visit_all(active_runs), required_splits, max_lanes)
        end_offsets = np.cumsum([run.visit_size for run, _ in active_runs])
        for (run, _), run_total in zip(active_runs, np.split(total, end_offsets)):
            run.advance(run_total)
            if on_progress:
                on_progress(run)


def train_search_runs(
    examples: DataFrame, key: Sequence[str], runs: Sequence[Run]
) -> None:
    """Train the runs of a hyperparameter search, with the same shards and results as `train`.

    When a small table has fewer shards than the search has runs, each run gets its own task.
    """
    n_shards = runs[0].n_shards
    n_rows = runs[0].n_train + runs[0].n_holdout
    if n_rows > MAX_SOLO_ROWS or n_shards >= len(runs) or shards_per_task(n_shards) > 1:
        return _train_by_network(examples, key, runs)
    schema_ddl = f"place int, {RUN_SCHEMA}"
    schema = arrow_schema(schema_ddl)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            run_index = batches[0]["place"][0].as_py()
            train_to_completion(
                [(runs[run_index], sorted(chain.from_iterable(map(unpack, batches))))]
            )
            yield pa.RecordBatch.from_pylist(
                [{"place": run_index} | runs[run_index].to_row()], schema
            )

    replicated_df = _filter_required_splits(examples, runs).withColumn(
        "place", F.explode(F.lit(list(range(len(runs)))))
    )
    sharded_df = assign_shards(
        replicated_df, key, runs[0].n_shards, "place"
    ).repartitionById(len(runs), "place")
    for row in (
        pack_shards(sharded_df, key, "place")
        .mapInArrow(train_partition, schema_ddl)
        .toArrow()
        .to_pylist()
    ):
        run = runs[row.pop("place")]
        vars(run).update(vars(Run.from_row(run.recipe, row)))


def _train_by_network(
    examples: DataFrame, key: Sequence[str], runs: Sequence[Run]
) -> None:
    """Group the runs by network and train the groups as concurrent jobs on the same shards.

    Only runs of the same network benefit from sharing a task. With separate jobs, one network can
    use the cores another leaves idle while it waits for straggler shards and their aggregation.
    """
    runs_by_network = {}
    for run in runs:
        runs_by_network.setdefault(run.recipe.network, []).append(run)
    with (
        sharded(
            _filter_required_splits(examples, runs), key, runs[0].n_shards
        ) as shards,
        ThreadPoolExecutor(_MAX_CONCURRENT_NETWORKS) as pool,
    ):
        futures = [
            pool.submit(
                inheritable_thread_target(examples.sparkSession)(advance),
                shards,
                network_runs,
            )
            for network_runs in runs_by_network.values()
        ]
        for future in futures:
            future.result()


def _filter_required_splits(examples: DataFrame, runs: Sequence[Run]) -> DataFrame:
    return examples.filter(
        F.col("split").isin("train", *{run.recipe.holdout for run in runs})
    )


def _visit_all(
    runs: list[tuple[Run, ShardTransform | None]],
) -> Callable[[list[Shard]], list[np.ndarray]]:
    def process_shards(shards: list[Shard]) -> list[np.ndarray]:
        pairs = (
            (run, transform(shard) if transform else shard)
            for shard in shards
            for run, transform in runs
        )
        batches = iter(lambda: list(islice(pairs, _VISIT_BATCH_SIZE)), [])
        vectors = chain.from_iterable(map(visit, batches))
        return [np.concatenate([next(vectors) for _ in runs]) for _ in shards]

    return process_shards


def fit(
    examples: DataFrame,
    key: Sequence[str],
    config: TrainingConfig,
    shards: int | None = None,
    sizes: Mapping[str, int] | None = None,
) -> Run:
    """Train one network from random weights. The split `sizes` are counted unless given."""
    runs = init_runs(sizes or collect_split_sizes(examples), [config], shards)
    train(examples, key, runs)
    return runs[0]


def checkpoint_from_run(run: Run, name: str, **scaler: np.ndarray) -> Checkpoint:
    """Build a checkpoint from a run's selected weights and the scaler used to train them."""
    if run.best_epoch is None:
        raise RuntimeError(
            f"no epoch of the {name} network improved, so there is none to keep"
        )
    network = run.recipe.network
    tensors = dict(zip(network.shapes, network.tensors(run.best_weights)))
    if infer_network(tensors).inputs != network.inputs:
        tensors["input_length"] = np.array([network.inputs])
    return Checkpoint(name, run.best_epoch, tensors | scaler)


def fine_tune(
    examples: DataFrame,
    key: Sequence[str],
    start: Checkpoint,
    updates: int = 50,
    learning_rate: float = 0.01,
) -> tuple[Checkpoint, list[tuple[int, int, float, float]]]:
    """Fine-tune a classifier on unscaled examples using full-batch gradient updates.

    This is deterministic and independent of sharding, and all arithmetic is in double precision.
    Returns the new checkpoint and a history of (step, examples, loss, accuracy) from step 0.
    """
    n_examples = examples.count()
    network = infer_network(start.tensors)
    if not n_examples:
        return start, []
    state = init_adam_state(start.weights())
    history = []

    def compute_metrics_and_gradient(shard: Shard) -> np.ndarray:
        inputs, labels = shard.splits["train"]
        total, block_total = np.zeros((2, 2 + network.size))
        tensors = network.tensors(state[:1])
        gradients = network.tensors(block_total[None, 2:])
        for offset in range(0, len(inputs), _GRADIENT_BLOCK_ROWS):
            row_slice = slice(offset, offset + _GRADIENT_BLOCK_ROWS)
            logits, trace = network.forward(
                tensors, start.standardize(inputs[row_slice])[None]
            )
            block_total[0] = CrossEntropy.total(logits[0], labels[row_slice])
            block_total[1] = np.count_nonzero(logits[0].argmax(1) == labels[row_slice])
            network.backward(
                tensors, trace, CrossEntropy.slope(logits, labels[row_slice]), gradients
            )
            total += block_total
        return total

    train_df = examples.withColumn("split", F.lit("train"))
    n_shards = default_shard_count(n_examples, network.inputs)
    with sharded(train_df, key, n_shards) as shards:
        for step in range(updates + 1):
            means = (
                shards.total(
                    lambda shard_batch: map(compute_metrics_and_gradient, shard_batch)
                )
                / n_examples
            )
            history.append((step, n_examples, *means[:2].tolist()))
            if step < updates:
                adam_update(state, means[2:], *adam_factors(step + 1, learning_rate))
    tuned_tensors = dict(zip(network.shapes, network.tensors(state[0])))
    return (
        Checkpoint(start.network, start.epoch + updates, start.tensors | tuned_tensors),
        history,
    )
