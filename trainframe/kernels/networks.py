"""Forward and backward passes of dense and convolutional networks for one batch of examples.

A network's weights are stored as one flat vector so they can be sent, averaged and updated as a
unit. `forward` and `backward` take a stack of these vectors, one per model replica, each with its
own examples. The leading axis of all their arrays is the replica axis.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import product

import numpy as np

KERNEL_SIZE = 3


class Network:
    """Base class for networks. Subclasses define `inputs`, `layers`, `forward` and `backward`.

    `block_rows` is the inference batch size and `max_lanes` is the maximum number of replicas
    trained together. Both are chosen to keep the arrays within the CPU cache.
    """

    @cached_property
    def shapes(self) -> dict[str, tuple[int, ...]]:
        """Tensor names and shapes, in the order they appear in the flat weight vector."""
        return {
            f"{layer}_{param}": param_shape
            for layer, shape in self.layers.items()
            for param, param_shape in (("weight", shape), ("bias", shape[:1]))
        }

    @property
    def size(self) -> int:
        return sum(map(math.prod, self.shapes.values()))

    def tensors(self, flat: np.ndarray) -> list[np.ndarray]:
        """Split a flat vector, or a stack of them, into views of each layer's weight and bias."""
        views, end = [], 0
        for shape in self.shapes.values():
            start, end = end, end + math.prod(shape)
            views.append(flat[..., start:end].reshape(flat.shape[:-1] + shape))
        return views

    def random_weights(self, rng: np.random.Generator) -> np.ndarray:
        """Initialize each layer's weight and bias uniformly within +/- 1 / sqrt(fan_in)."""
        layer_params = []
        for units, *input_dims in self.layers.values():
            fan_in = math.prod(input_dims)
            layer_params.append(
                rng.uniform(-1, 1, units * (fan_in + 1)) / math.sqrt(fan_in)
            )
        return np.concatenate(layer_params).astype(np.float32)

    def outputs(self, tensors, x):
        """Return the outputs of `forward`, computing each row independently of the others."""
        return self.forward(tensors, x)[0]

    def predict(
        self, weights: np.ndarray, inputs: np.ndarray, pad: bool = True
    ) -> np.ndarray:
        """Run inference without dropout for one weight vector or a stack, in the weights' dtype.

        `pad` zero-pads the last batch so a row's output is bit-identical at any position.
        """
        tensors = self.tensors(np.atleast_2d(weights))
        batch_outputs = []
        for start in range(0, max(len(inputs), 1), self.block_rows):
            rows = inputs[start : start + self.block_rows]
            batch_size = self.block_rows if pad else max(len(rows), 1)
            batch = np.zeros(
                (len(tensors[0]), batch_size, rows.shape[1]), weights.dtype
            )
            batch[:, : len(rows)] = rows
            batch_outputs.append(self.outputs(tensors, batch)[:, : len(rows)])
        outputs = np.concatenate(batch_outputs, axis=1)
        return outputs if weights.ndim > 1 else outputs[0]


@dataclass(frozen=True)
class DenseNetwork(Network):
    """Fully connected layers of the given widths, with ReLU between them."""

    widths: tuple[int, ...]
    block_rows = 384
    max_lanes = 16

    @property
    def inputs(self) -> int:
        return self.widths[0]

    @property
    def layers(self) -> dict[str, tuple[int, ...]]:
        weight_shapes = zip(self.widths[1:], self.widths)
        return {f"dense{i}": shape for i, shape in enumerate(weight_shapes, 1)}

    def forward(self, tensors, x, masks=()):
        """Return the outputs and a cache for `backward`. `masks` has one dropout mask per ReLU."""
        activations = [x]
        for layer, (weight, bias) in enumerate(zip(tensors[:-2:2], tensors[1::2])):
            x = x @ weight.mT
            x += bias[:, None].repeat(x.shape[1], 1)
            _relu_in_place(x)
            if masks:
                x *= masks[layer]
            activations.append(x)
        return x @ tensors[-2].mT + tensors[-1][:, None], (activations, masks)

    def backward(self, tensors, cache, grad, gradients):
        """Backpropagate the output gradient `grad`, writing parameter gradients to `gradients`.

        Returns the gradient at the first layer's pre-activations. Weights whose entry in
        `gradients` is None are skipped and left for the caller to compute.
        """
        activations, masks = cache
        ones = np.ones(grad.shape[1], grad.dtype)
        for layer in reversed(range(len(activations))):
            if gradients[2 * layer] is not None:
                np.matmul(grad.mT, activations[layer], out=gradients[2 * layer])
            np.matmul(ones, grad, out=gradients[2 * layer + 1])
            if layer:
                weight = tensors[2 * layer]
                grad = grad * weight if weight.shape[1] == 1 else grad @ weight
                grad *= activations[layer] > 0
                if masks:
                    grad *= masks[layer - 1]
        return grad


@dataclass(frozen=True)
class ConvNetwork(Network):
    """1D CNN with one input channel: conv, ReLU and max-pool blocks, then two dense layers."""

    inputs: int = 60
    classes: int = 2
    channels: tuple[int, ...] = (32, 64)
    hidden: int = 128
    block_rows = 48
    max_lanes = 1

    @property
    def widths(self) -> tuple[int, ...]:
        """Layer widths of the dense head."""
        return (
            self.channels[-1] * (self.inputs >> len(self.channels)),
            self.hidden,
            self.classes,
        )

    @property
    def layers(self) -> dict[str, tuple[int, ...]]:
        channel_pairs = enumerate(zip(self.channels, (1, *self.channels)), 1)
        conv_layers = {f"conv{i}": (*pair, KERNEL_SIZE) for i, pair in channel_pairs}
        return conv_layers | DenseNetwork(self.widths).layers

    def outputs(self, tensors, x):
        return self.forward(tensors, x, training=False)[0]

    def predict(
        self, weights: np.ndarray, inputs: np.ndarray, pad: bool = True
    ) -> np.ndarray:
        """Run inference like `Network.predict`, but skip convolving each row's trailing zeros.

        A pooled position whose receptive field contains only trailing zeros has the same value as
        in an all-zero row, so each row uses a network truncated to the positions its inputs affect.

        Stacked weights are not truncated: training compares them in single precision, where a
        different summation order could change which epoch is selected.
        """
        if weights.ndim > 1:
            return super().predict(weights, inputs, pad)
        zeros = np.zeros((1, 1, inputs.shape[1]), weights.dtype)
        _, (_, (activations, _)) = self.forward(
            self.tensors(weights[None]), zeros, training=False
        )
        pooled_lengths = self._positions_reached(inputs)
        outputs = np.empty((len(inputs), self.classes), weights.dtype)
        for n_positions in np.unique(pooled_lengths).tolist():
            subnet, subnet_weights = self._cut_to(
                n_positions, weights, blank=activations[0]
            )
            bucket = np.flatnonzero(pooled_lengths == n_positions)
            for start in range(0, len(bucket), self.block_rows):
                rows = bucket[start : start + self.block_rows]
                outputs[rows] = Network.predict(
                    subnet, subnet_weights, inputs[rows, : subnet.inputs], pad
                )
        return outputs

    def _positions_reached(self, inputs: np.ndarray) -> np.ndarray:
        """Count each row's pooled positions, up to the last one affected by a nonzero input."""
        stride = 2 ** len(self.channels)
        last_nonzero = (
            np.logical_or.accumulate(inputs[:, ::-1] != 0, axis=1).sum(axis=1) - 1
        )
        # The receptive field of position p starts at input p * stride - (stride - 1).
        return np.clip(
            (last_nonzero + stride - 1) // stride + 1, 1, self.inputs // stride
        )

    def _cut_to(self, n_positions: int, weights: np.ndarray, blank: np.ndarray):
        """Return the network and weights truncated to the first `n_positions` pooled positions.

        The input is shortened to their receptive field. The remaining positions are folded into
        the hidden layer's bias using `blank`, the pooled activations of an all-zero row.
        """
        *conv_tensors, weight, bias, output_weight, output_bias = self.tensors(weights)
        blank = blank.reshape(self.channels[-1], -1)
        weight = weight.reshape(self.hidden, *blank.shape)
        bias = bias + np.tensordot(weight[:, :, n_positions:], blank[:, n_positions:])
        tensors = (
            *conv_tensors,
            weight[:, :, :n_positions],
            bias,
            output_weight,
            output_bias,
        )
        subnet = replace(self, inputs=(n_positions + 1) * 2 ** len(self.channels) - 1)
        return subnet, np.concatenate(tensors, axis=None)

    def forward(self, tensors, x, masks=(), training=True):
        """Return the logits and a cache, which supports `backward` only if `training` is true.

        Activations have shape (replica, channel, position, row). With rows innermost, shifting and
        pooling operate on long contiguous memory ranges. A channel that ReLU zeroes in every row
        contributes nothing, so training excludes it from the matrix multiplications.
        """
        (n_replicas, n_rows, length), conv_caches = x.shape, []
        x, active = x.mT[:, None], np.arange(1)
        for weight, bias in zip(tensors[:-4:2], tensors[1::2]):
            active_in = active
            x = x.take(active, 1)
            n_filters = weight.shape[1]
            windows = np.zeros(
                (n_replicas, len(active_in), KERNEL_SIZE, 2, length // 2, n_rows),
                x.dtype,
            )
            for tap, pool_offset, out_slice, in_slice in _kernel_tap_slices(length):
                windows[:, :, tap, pool_offset, out_slice] = x[:, :, in_slice]
            length //= 2
            im2col = windows.reshape(n_replicas, -1, 2 * length * n_rows)
            kernel = weight.take(active_in, 2).reshape(n_replicas, n_filters, -1)
            conv_out = (kernel @ im2col).reshape(n_replicas, n_filters, 2, -1)
            pooled = np.maximum(conv_out[:, :, 0], conv_out[:, :, 1])
            pooled += bias[:, :, None]
            _relu_in_place(pooled)
            active = np.arange(n_filters)
            if training:
                relu_mask = pooled != 0
                active = _find_active_units(relu_mask)
                conv_caches.append(
                    (x.shape, active_in, active, kernel, im2col, conv_out, relu_mask)
                )
            x = pooled.reshape(n_replicas, n_filters, length, n_rows)
        head = DenseNetwork(self.widths)
        logits, cache = head.forward(
            tensors[-4:], x.reshape(n_replicas, -1, n_rows).mT, masks
        )
        return logits, (conv_caches, cache)

    def backward(self, tensors, cache, grad, gradients):
        """Backpropagate the logit gradient `grad` into `gradients`. Inactive units get zeros."""
        (conv_caches, cache), (n_replicas, n_rows, _) = cache, grad.shape
        head, (activations, _) = DenseNetwork(self.widths), cache
        grad = head.backward(tensors[-4:], cache, grad, [None, *gradients[-3:]])
        for param_grad in gradients[:-3]:
            param_grad.fill(0)
        active = _find_active_units(grad.mT != 0)
        grad = grad.take(active, 2).mT
        gradients[-4][:, active] = grad @ activations[0]
        grad = tensors[-4].take(active, 1).mT @ grad
        for layer in reversed(range(len(conv_caches))):
            shape, active_in, active, kernel, im2col, conv_out, relu_mask = conv_caches[
                layer
            ]
            if layer == len(conv_caches) - 1:
                grad = grad.reshape(relu_mask.shape).take(active, 1)
            conv_out = conv_out.take(active, 1)
            relu_mask = relu_mask.take(active, 1)
            grad = grad.reshape(relu_mask.shape)
            grad *= relu_mask
            gradients[2 * layer + 1][:, active] = grad @ np.ones(
                grad.shape[2], grad.dtype
            )
            # Route the gradient to the max of each pooled pair, reusing `conv_out` as the buffer.
            np.multiply(
                grad, conv_out[:, :, 1] > conv_out[:, :, 0], out=conv_out[:, :, 1]
            )
            np.subtract(grad, conv_out[:, :, 1], out=conv_out[:, :, 0])
            conv_grad = conv_out.reshape(n_replicas, len(active), im2col.shape[2])
            kernel_grad = (conv_grad @ im2col.mT).reshape(
                n_replicas, len(active), len(active_in), KERNEL_SIZE
            )
            gradients[2 * layer][:, active[:, None], active_in] = kernel_grad
            if layer:
                window_grad = kernel.take(active, 1).mT @ conv_grad
                window_grad = window_grad.reshape(
                    *shape[:2], KERNEL_SIZE, 2, shape[2] // 2, n_rows
                )
                grad = np.zeros(shape, conv_grad.dtype)
                for tap, pool_offset, out_slice, in_slice in _kernel_tap_slices(
                    shape[2]
                ):
                    grad[:, :, in_slice] += window_grad[
                        :, :, tap, pool_offset, out_slice
                    ]


def _relu_in_place(x: np.ndarray) -> np.ndarray:
    """Apply ReLU in place. NumPy compares against a zero array much faster than a scalar."""
    return np.maximum(x, np.zeros(x.shape, x.dtype), out=x)


def _find_active_units(mask: np.ndarray) -> np.ndarray:
    """Return the indices of units with any true value in a (replica, unit, position) mask."""
    return mask.any((0, 2)).nonzero()[0]


def _kernel_tap_slices(length: int):
    """Yield each kernel tap and pooling offset with its in-bounds output and input slices."""
    for tap, pool_offset in product(range(KERNEL_SIZE), range(2)):
        shift = tap + pool_offset - 1
        start = int(shift < 0)
        stop = min(length // 2, (length - shift + 1) // 2)
        yield tap, pool_offset, slice(start, stop), slice(
            2 * start + shift, 2 * stop + shift, 2
        )


def infer_network(tensors: dict[str, np.ndarray]) -> Network:
    """Infer the network architecture from tensor names and shapes."""

    def get_shapes(layer_type: str) -> list[tuple[int, ...]]:
        names = (f"{layer_type}{i}_weight" for i in range(1, len(tensors) + 1))
        return [tensors[name].shape for name in names if name in tensors]

    dense_shapes = get_shapes("dense")
    channels = tuple(shape[0] for shape in get_shapes("conv"))
    widths = (dense_shapes[0][1], *(shape[0] for shape in dense_shapes))
    if not channels:
        return DenseNetwork(widths)
    return ConvNetwork(
        widths[0] // channels[-1] << len(channels), widths[2], channels, widths[1]
    )
