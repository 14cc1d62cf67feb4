"""Training run configuration, state and per-shard updates.

`visit` runs in a task and returns an update vector for each (run, shard) pair. Spark sums the
vectors for each run, and `Run.advance` computes the next state from that sum. The shards' models
are therefore averaged after every epoch.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from typing import Any, Literal, NamedTuple

import numpy as np

from trainframe.kernels.descent import (
    CrossEntropy,
    ModelReplica,
    SquaredError,
    init_adam_state,
    train_epoch,
)
from trainframe.kernels.networks import DenseNetwork, Network

# Stop after more than EARLY_STOPPING_PATIENCE epochs without an improvement greater than MIN_DELTA.
EARLY_STOPPING_PATIENCE = 15
MIN_DELTA = 1e-4

# Every task receives and returns a full copy of the model, so larger networks are rejected.
MAX_WEIGHTS = 2**20

_EVALUATION_ROWS = 1536

# The binary columns hold little-endian 32-bit floats.
RUN_SCHEMA = (
    "n_train bigint, n_holdout bigint, n_shards int, state binary, step bigint, "
    "candidates binary, train_losses array<double>, holdout_losses array<double>, "
    "holdout_correct array<bigint>, best_epoch int, best_weights binary"
)
_VECTOR_FIELDS = ("state", "candidates", "best_weights")


class Shard(NamedTuple):
    """A size-bounded partition of the examples, with inputs and targets for each split."""

    number: int
    splits: dict[str, tuple[np.ndarray, np.ndarray]]

    def rows(self, split: str) -> int:
        return len(self.splits[split][1])


@dataclass(frozen=True)
class TrainingConfig:
    """Configuration for training a network with Adam on shuffled mini-batches.

    Attributes:
        task: 'classify' for cross-entropy on class indices, 'regress' for squared error.
        keep: which epoch's weights to keep: the 'last', the earliest with the highest holdout
            'accuracy', or the best by holdout 'loss', which also enables early stopping.
        holdout: the split evaluated after every epoch.
        dropout: the fraction of hidden dense units dropped for each training example.
        weight_decay: the L2 coefficient; this multiple of each weight and bias is added to its
            gradient.
        input_size: the typical input magnitude; the first layer's initial weights are divided by it.
        shards: the number of replicas trained in parallel; defaults to `default_shard_count` for
            the examples.
    """

    network: Network
    task: Literal["classify", "regress"]
    learning_rate: float
    batch_size: int
    epochs: int
    keep: Literal["last", "accuracy", "loss"]
    holdout: str = "val"
    dropout: float = 0.0
    weight_decay: float = 0.0
    patience: int = EARLY_STOPPING_PATIENCE
    min_delta: float = MIN_DELTA
    input_size: float = 1.0
    shards: int | None = None
    seed: int = 0

    def __post_init__(self):
        if self.network.size > MAX_WEIGHTS:
            raise ValueError(f"{self.network} has more than {MAX_WEIGHTS} weights")

    def with_inputs(self, width: int) -> TrainingConfig:
        """Return this config with its dense network resized to `width` inputs."""
        if width == self.network.inputs:
            return self
        return replace(self, network=DenseNetwork((width, *self.network.widths[1:])))

    @property
    def loss(self) -> type:
        return CrossEntropy if self.task == "classify" else SquaredError

    def evaluate(
        self, candidates: Sequence[np.ndarray], shard: Shard, split: str
    ) -> np.ndarray:
        """Return the total loss and correct prediction count for each candidate weight vector."""
        metrics = np.zeros((len(candidates), 2))
        for start in range(
            0, shard.rows(split) if len(candidates) else 0, _EVALUATION_ROWS
        ):
            inputs, targets = (
                array[start:][:_EVALUATION_ROWS] for array in shard.splits[split]
            )
            outputs = self.network.predict(
                np.asarray(candidates), inputs, pad=False
            ).astype(float)
            metrics[:, 0] += [self.loss.total(output, targets) for output in outputs]
            metrics[:, 1] += (outputs.argmax(2) == targets).sum(1)
        return metrics


@dataclass
class Run:
    """Training state of a single model.

    `state` is the Adam state, and `candidates` holds the weights of an epoch awaiting evaluation.
    """

    recipe: TrainingConfig
    n_train: int
    n_holdout: int
    n_shards: int
    state: np.ndarray
    step: int = 0
    candidates: Sequence[np.ndarray] = ()
    train_losses: list[float] = field(default_factory=list)
    holdout_losses: list[float] = field(default_factory=list)
    holdout_correct: list[int] = field(default_factory=list)
    best_epoch: int | None = None
    best_weights: np.ndarray | tuple = ()

    @classmethod
    def start(
        cls, config: TrainingConfig, n_train: int, n_holdout: int, n_shards: int
    ) -> Run:
        weights = config.network.random_weights(np.random.default_rng(config.seed))
        config.network.tensors(weights)[0] /= config.input_size
        return cls(config, n_train, n_holdout, n_shards, init_adam_state(weights))

    @classmethod
    def from_row(cls, config: TrainingConfig, row: dict[str, Any]) -> Run:
        shapes = (3, -1), (-1, config.network.size), -1
        arrays = {
            n: np.frombuffer(row[n], "<f4").reshape(s)
            for n, s in zip(_VECTOR_FIELDS, shapes)
        }
        return cls(config, **row | arrays)

    def to_row(self) -> dict[str, Any]:
        """Serialize all fields except `recipe` to a row matching `RUN_SCHEMA`."""
        row = {name: value for name, value in vars(self).items() if name != "recipe"}
        return row | {
            name: np.asarray(row[name], "<f4").tobytes() for name in _VECTOR_FIELDS
        }

    @property
    def last_epoch(self) -> int:
        return len(self.holdout_losses)

    @property
    def best_loss(self) -> float | None:
        return self.best_epoch and self.holdout_losses[self.best_epoch - 1]

    @property
    def final_epoch(self) -> int:
        """The epoch at which training stops if there is no further improvement."""
        if self.recipe.keep != "loss":
            return self.recipe.epochs
        return min(
            self.recipe.epochs, (self.best_epoch or 1) + self.recipe.patience + 1
        )

    @property
    def is_over(self) -> bool:
        return self.last_epoch >= self.final_epoch

    @property
    def steps_per_epoch(self) -> int:
        return math.ceil(self.n_train / (self.n_shards * self.recipe.batch_size))

    @property
    def trains_next(self) -> bool:
        """Whether the next pass trains an epoch."""
        return len(self.train_losses) < self.recipe.epochs

    @property
    def splits_due(self) -> set[str]:
        """The splits that the next pass reads."""
        required = {
            "train": self.trains_next,
            self.recipe.holdout: len(self.candidates),
        }
        return {split for split, is_required in required.items() if is_required}

    @property
    def visit_size(self) -> int:
        """The length of the next update vector returned by `visit`."""
        return 2 * len(self.candidates) + self.trains_next * (1 + self.state.size)

    def advance(self, total: np.ndarray) -> None:
        """Update the run from the sum of its update vectors across all shards."""
        trained = self.trains_next
        n_metrics = 2 * len(self.candidates)
        for weights, (loss, n_correct) in zip(
            self.candidates, total[:n_metrics].reshape(-1, 2)
        ):
            self._record(weights, float(loss) / self.n_holdout, int(n_correct))
        self.candidates = ()
        if trained and not self.is_over:
            self.state = total[n_metrics + 1 :].astype(np.float32).reshape(3, -1)
            self.candidates = self.state[:1]
            self.step += self.steps_per_epoch
            self.train_losses.append(float(total[n_metrics]) / self.n_train)

    def _record(self, weights: np.ndarray, loss: float, n_correct: int) -> None:
        best_loss = self.best_loss if self.best_epoch else math.inf
        improved = {
            "last": True,
            "accuracy": n_correct > max(self.holdout_correct, default=0),
            "loss": loss < best_loss - self.recipe.min_delta,
        }
        self.holdout_losses.append(loss)
        self.holdout_correct.append(n_correct)
        if improved[self.recipe.keep]:
            self.best_epoch, self.best_weights = self.last_epoch, weights

    def lane(self, shard: Shard) -> ModelReplica:
        """Build the model replica that trains on `shard` in the next epoch."""
        config = self.recipe
        rng = np.random.default_rng(
            [config.seed, len(self.train_losses) + 1, shard.number]
        )
        hyperparams = config.learning_rate, config.weight_decay, config.dropout
        return ModelReplica(*shard.splits["train"], rng, self.step, *hyperparams)


def visit(pairs: Sequence[tuple[Run, Shard]]) -> list[np.ndarray]:
    """Evaluate each run's candidate weights on its shard, then train one epoch if any remain.

    Returns an update vector per (run, shard) pair: the candidate's metrics, the epoch's total loss,
    and the updated weights and moments scaled by the shard's fraction of the training rows.
    """
    results, groups = [], {}
    for idx, (run, shard) in enumerate(pairs):
        config = run.recipe
        results.append([config.evaluate(run.candidates, shard, config.holdout).ravel()])
        if run.trains_next:
            groups.setdefault(
                (config.network, config.loss, config.batch_size), []
            ).append(idx)
    for (network, loss, batch_size), indices in groups.items():
        indices.sort(key=lambda idx: -pairs[idx][1].rows("train"))
        for start in range(0, len(indices), network.max_lanes):
            stack = {
                idx: pairs[idx] for idx in indices[start : start + network.max_lanes]
            }
            state = np.stack([run.state for run, _ in stack.values()], 1)
            replicas = [run.lane(shard) for run, shard in stack.values()]
            losses = train_epoch(network, loss, batch_size, state, replicas)
            for i, (idx, (run, shard)) in enumerate(stack.items()):
                shard_weight = shard.rows("train") / run.n_train
                results[idx] += [
                    losses[[i]],
                    state[:, i].astype(float).ravel() * shard_weight,
                ]
    return [np.concatenate(parts) for parts in results]


def train_to_completion(runs: Sequence[tuple[Run, Sequence[Shard]]]) -> None:
    """Train runs to completion within a single task that holds all of their shards, in order."""
    while active_runs := [(run, shards) for run, shards in runs if not run.is_over]:
        updates = iter(
            visit([(run, shard) for run, shards in active_runs for shard in shards])
        )
        for run, shards in active_runs:
            run.advance(sum(next(updates) for _ in shards))
