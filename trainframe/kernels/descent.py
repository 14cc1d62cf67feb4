"""Loss functions, the Adam optimizer (Kingma and Ba, 2015) and the per-task mini-batch loop."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from trainframe.kernels.networks import Network

# Adam's decay rates for the first and second moments, and the term that prevents division by zero.
BETA_1 = 0.9
BETA_2 = 0.999
EPSILON = 1e-8

# Batches and dropout masks are precomputed for this many steps at a time.
_STEPS_PER_CHUNK = 32


class CrossEntropy:
    """Softmax cross-entropy loss for class indices, with logits along the last axis."""

    @staticmethod
    def total(logits: np.ndarray, labels: np.ndarray) -> float:
        shifted = logits - logits.max(1, keepdims=True)
        label_logits = shifted[np.arange(len(labels)), labels.astype(int)]
        return (np.log(np.exp(shifted).sum(1)) - label_logits).sum(dtype=float)

    @staticmethod
    def slope(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
        grad = np.exp(logits - np.maximum.reduce(logits, -1, keepdims=True))
        grad /= np.add.reduce(grad, -1, keepdims=True)
        grad -= labels[..., None] == np.arange(logits.shape[-1], dtype=labels.dtype)
        return grad


class SquaredError:
    """Squared error loss for scalar regression targets."""

    @staticmethod
    def total(outputs: np.ndarray, targets: np.ndarray) -> float:
        return np.square(outputs[:, 0] - targets, dtype=float).sum()

    @staticmethod
    def slope(outputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        error = outputs - targets[..., None]
        return error + error


def init_adam_state(weights: np.ndarray) -> np.ndarray:
    """Stack the weights with zero-initialized first and second moments."""
    return np.stack([weights, weights * 0, weights * 0])


def adam_factors(step: np.ndarray | int, learning_rate: np.ndarray | float):
    """Return the step size and epsilon for a 1-based step, including both bias corrections."""
    correction = np.sqrt(1 - BETA_2**step)
    return learning_rate * correction / (1 - BETA_1**step), EPSILON * correction


def adam_update(state: np.ndarray, gradient: np.ndarray, step_size, epsilon) -> None:
    """Apply one Adam update in place. `gradient` is overwritten as a scratch buffer."""
    weights, first_moment, second_moment = state
    gradient *= 1 - BETA_1
    first_moment *= BETA_1
    first_moment += gradient
    gradient *= gradient
    gradient *= (1 - BETA_2) / (1 - BETA_1) ** 2
    second_moment *= BETA_2
    second_moment += gradient
    update = np.sqrt(second_moment, out=gradient)
    update += epsilon
    np.divide(first_moment, update, out=update)
    update *= step_size
    weights -= update


class ModelReplica(NamedTuple):
    """Training data, hyperparameters and step count of one model replica for one epoch."""

    inputs: np.ndarray
    targets: np.ndarray
    rng: np.random.Generator
    step: int
    learning_rate: float
    weight_decay: float
    dropout: float


def train_epoch(
    network: Network,
    loss: type,
    batch_size: int,
    state: np.ndarray,
    replicas: Sequence[ModelReplica],
) -> np.ndarray:
    """Train each replica for one epoch on its shuffled examples and return its total loss.

    `state` holds the replicas' Adam state, stacked along the second axis. Replicas must be sorted
    by row count, descending. For a small network a step is mostly call overhead, so 16 replicas
    take only three to five times as long as one. Replicas do not affect each other's results.
    """
    permutations = [
        replica.rng.permutation(len(replica.targets)) for replica in replicas
    ]
    losses = np.zeros(len(replicas))
    chunk_size = _STEPS_PER_CHUNK * batch_size
    for start in range(0, len(permutations[0]), chunk_size):
        indices = [
            perm[start : start + chunk_size]
            for perm in permutations
            if len(perm) > start
        ]
        chunks = [
            replica._replace(
                inputs=replica.inputs.take(rows, axis=0),
                targets=replica.targets[rows],
                step=replica.step + start // batch_size,
            )
            for replica, rows in zip(replicas, indices)
        ]
        losses[: len(indices)] += _run_training_steps(
            network, loss, batch_size, state, chunks
        )
    return losses


def _run_training_steps(
    network: Network,
    loss: type,
    batch_size: int,
    state: np.ndarray,
    replicas: Sequence[ModelReplica],
) -> list[float]:
    """Train each replica on its rows in order, dropping exhausted replicas from the stack's end."""
    n_steps = -(-len(replicas[0].targets) // batch_size)

    def to_batches(
        arrays: Sequence[np.ndarray], dtype: type = np.float32
    ) -> np.ndarray:
        """Zero-pad the per-replica arrays and reshape them to (step, replica, batch row)."""
        padded = np.zeros(
            (len(replicas), n_steps * batch_size, *arrays[0].shape[1:]), dtype
        )
        for dest, rows in zip(padded, arrays):
            dest[: len(rows)] = rows
        return padded.reshape(
            len(replicas), n_steps, batch_size, *padded.shape[2:]
        ).swapaxes(0, 1)

    stacked = ModelReplica(*zip(*replicas))
    inputs = to_batches(stacked.inputs)
    targets = to_batches(stacked.targets)
    row_mask = to_batches(
        [np.ones((len(rows), 1), np.float32) for rows in stacked.targets]
    )
    row_weights = row_mask / np.maximum(row_mask.sum(2, keepdims=True), 1)
    dropout_widths = network.widths[1:-1] if any(stacked.dropout) else ()
    dropout_scale = 1 / (1 - np.float32(stacked.dropout))[:, None, None]
    # Store masks as uint8 until needed. Float masks for all steps would not fit in the CPU cache.
    keep_masks = [
        to_batches([_dropout_mask(r, n) for r in replicas], np.uint8).copy()
        for n in dropout_widths
    ]
    scales = [np.tile(dropout_scale, (batch_size, n)) for n in dropout_widths]
    steps = np.arange(1, n_steps + 1)[:, None] + stacked.step
    factors = np.float32(adam_factors(steps, np.array(stacked.learning_rate)))[
        ..., None
    ]
    decay = np.float32(stacked.weight_decay)[:, None]
    decay = decay.repeat(state.shape[2], 1) if decay.any() else None
    outputs = np.empty(
        (len(replicas), n_steps, batch_size, network.widths[-1]), np.float32
    )

    n_active = 0
    for step, count in enumerate(
        np.count_nonzero(row_mask[:, :, 0, 0], axis=1).tolist()
    ):
        if count != n_active:
            n_active, grad, active_state = (
                count,
                np.empty_like(state[0, :count]),
                tuple(state[:, :count]),
            )
            tensors = network.tensors(active_state[0])
            gradients = network.tensors(grad)
        idx = step, slice(n_active)
        masks = [
            keep[idx] * scale[:n_active] for keep, scale in zip(keep_masks, scales)
        ]
        preds, cache = network.forward(tensors, inputs[idx], masks)
        outputs[:n_active, step] = preds
        network.backward(
            tensors,
            cache,
            loss.slope(preds, targets[idx]) * row_weights[idx],
            gradients,
        )
        if decay is not None:
            grad += decay[:n_active] * active_state[0]
        adam_update(active_state, grad, factors[0][idx], factors[1][idx])
    # Flush tiny moments to zero. Inactive units decay to subnormals, which are very slow on a CPU.
    state[1:] *= np.abs(state[1:]) > 1e-30
    outputs = outputs.reshape(len(replicas), n_steps * batch_size, -1)
    return [
        loss.total(output[: len(y)], y) for output, y in zip(outputs, stacked.targets)
    ]


def _dropout_mask(replica: ModelReplica, width: int) -> np.ndarray:
    if not replica.dropout:
        return np.ones((len(replica.targets), width), bool)
    size = len(replica.targets) * width
    samples = replica.rng.bit_generator.random_raw(-(-size // 4)).view(np.uint16)[:size]
    return (samples >= int(replica.dropout * 2**16)).reshape(-1, width)
