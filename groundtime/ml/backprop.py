"""Forward and backward passes that a task runs on one block of rows to score or train a neural network."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, cached_property, partial
from itertools import batched, pairwise
from math import prod

import numpy as np

from groundtime.ml.objectives import (
    VALUES_PER_CHUNK,
    Adam,
    GradientDescent,
    HuberLoss,
    Loss,
    Optimiser,
    squared_loss,
)

# Standard batch normalisation defaults.
NORM_EPSILON, NORM_MOMENTUM = 1e-5, 0.1
# Minimum chunk size for scoring, to amortise repacking the layer's weights on every matmul.
MATMUL_CHUNK_ROWS = 1024


@dataclass(frozen=True)
class OptimiserConfig:
    """Settings for weight updates.

    Attributes:
        loss: ``huber`` (uses ``huber_delta``), ``mse`` or a custom ``Loss``.
        optimiser: ``adam``, plain ``sgd`` or a custom ``Optimiser``.
        batch_size: Rows per step. None takes one full-batch ``sgd`` step per epoch.
        dropout: Dropout rate per hidden layer, in order; any remaining layers have no dropout.
        freeze_norm: Freeze the batch normalisation parameters and running statistics.
    """

    loss: str | Loss = "huber"
    huber_delta: float = 1.0
    optimiser: str | Optimiser = "adam"
    learning_rate: float = 0.001
    batch_size: int | None = 64
    dropout: tuple[float, ...] = ()
    freeze_norm: bool = False

    def __post_init__(self) -> None:
        if self.loss not in ("huber", "mse") and not callable(self.loss):
            raise ValueError(
                f"Unknown loss {self.loss!r}; choose huber, mse or a function"
            )
        if self.optimiser not in ("adam", "sgd") and not {"step", "n_slots"} <= set(
            dir(self.optimiser)
        ):
            raise ValueError(
                f"Unknown optimiser {self.optimiser!r}; choose adam, sgd or one with step and n_slots"
            )
        if self.batch_size is None and not (
            self.optimiser == "sgd" and self.freeze_norm
        ):
            raise ValueError(
                "A step over all rows needs the sgd optimiser and frozen normalisation"
            )
        if self.batch_size is not None and self.batch_size < 1:
            raise ValueError("The batch size must be positive")
        if not all(0 <= rate < 1 for rate in self.dropout):
            raise ValueError("Dropout rates must be at least 0 and below 1")

    @property
    def dtype(self) -> type[np.floating]:
        """float64 for exact full-batch gradients, or float32, which is enough for noisy mini-batches."""
        return np.float64 if self.batch_size is None else np.float32

    @property
    def losses(self) -> Loss:
        """The resolved loss function."""
        by_name = {"huber": HuberLoss(self.huber_delta), "mse": squared_loss}
        return by_name[self.loss] if isinstance(self.loss, str) else self.loss

    @property
    def update_rule(self) -> Optimiser:
        """The resolved optimiser instance."""
        by_name = {"adam": Adam(), "sgd": GradientDescent()}
        return (
            by_name[self.optimiser]
            if isinstance(self.optimiser, str)
            else self.optimiser
        )


def _split_into_views(
    vector: np.ndarray, shapes: Sequence[tuple[int, ...]]
) -> list[np.ndarray]:
    end_offsets = np.cumsum([prod(shape) for shape in shapes], dtype=int)
    return [
        view.reshape(shape)
        for view, shape in zip(np.split(vector, end_offsets), shapes)
    ]


class NetworkState:
    """Named views into one flat vector, so that averaging model replicas is a single weighted mean.

    The vector holds ``weights`` (per layer: weight, bias, batch norm gain and shift; then the output weight
    and bias), ``norms`` (per layer: running mean and variance), the optimiser's ``slots`` and its step count.
    """

    def __init__(self, widths: Sequence[int], vector: np.ndarray):
        self.shapes = [
            s
            for n_in, n_out in pairwise(widths)
            for s in ((n_out, n_in), (n_out,), (n_out,), (n_out,))
        ]
        self.shapes += [(widths[-1],), (1,)]
        n_params = sum(map(prod, self.shapes))
        n_norms = 2 * sum(widths[1:])
        layout = [
            (n_params,),
            (n_norms,),
            ((len(vector) - n_norms - 1) // n_params - 1, n_params),
            (1,),
        ]
        self.vector = vector
        self.flat_weights, self.flat_norms, self.slots, self.steps = _split_into_views(
            vector, layout
        )
        self.weights = _split_into_views(self.flat_weights, self.shapes)
        self.layers = list(batched(self.weights[:-2], 4))
        self.norms = _split_into_views(
            self.flat_norms, [(2, width) for width in widths[1:]]
        )

    @cached_property
    def gradient_buffer(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """A gradient buffer reused by every step, as a flat array and as views shaped like ``weights``."""
        flat_grad = np.zeros_like(self.flat_weights)
        return flat_grad, _split_into_views(flat_grad, self.shapes)

    @staticmethod
    def pack(
        weights: Sequence[np.ndarray], norms: Sequence[np.ndarray], n_slots: int
    ) -> np.ndarray:
        """Flatten the arrays into a state vector with zero-initialised optimiser state."""
        optimiser_state = np.zeros(
            n_slots * sum(np.size(array) for array in weights) + 1
        )
        return np.concatenate([*map(np.ravel, [*weights, *norms]), optimiser_state])


def fold(
    state: NetworkState, slopes: Sequence[float]
) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """Fold each layer's batch normalisation into its weight and bias. The output layer gets slope 1 (identity)."""
    folded_layers = []
    for (weight, bias, gain, shift), (mean, variance), slope in zip(
        state.layers, state.norms, slopes
    ):
        scale = gain / np.sqrt(variance + NORM_EPSILON)
        folded_layers.append((weight.T * scale, (bias - mean) * scale + shift, slope))
    return [*folded_layers, (state.weights[-2].copy(), state.weights[-1].copy(), 1.0)]


def forward(
    folded_layers: Sequence[tuple[np.ndarray, np.ndarray, float]], x: np.ndarray
) -> np.ndarray:
    """Return the network output for each row, without dropout."""
    output = np.empty(len(x))
    chunk_rows = max(
        VALUES_PER_CHUNK // max(len(bias) for _, bias, _ in folded_layers),
        MATMUL_CHUNK_ROWS,
    )
    for start in range(0, len(x), chunk_rows):
        h = x[start : start + chunk_rows]
        for weight, bias, slope in folded_layers:
            h = h @ weight
            for chunk in np.array_split(h, h.size // VALUES_PER_CHUNK or 1):
                chunk += bias
                (np.maximum if slope <= 1 else np.minimum)(
                    chunk, chunk * slope, out=chunk
                )
        output[start : start + chunk_rows] = h
    return output


def _sample_dropout_mask(
    shape: tuple[int, ...], dropout: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample a dropout mask from 16 random bits per unit, which is several times faster than sampling floats."""
    size = prod(shape)
    return rng.bit_generator.random_raw(size // 4 + 1).view(np.uint16)[:size].reshape(
        shape
    ) >= int(dropout * 2**16)


class _HiddenLayer:
    """Forward and backward passes for one hidden layer, using three buffers that are reused across batches."""

    def __init__(
        self,
        state: NetworkState,
        index: int,
        slope: float,
        config: OptimiserConfig,
        n_rows: int,
        norm: np.ndarray,
    ):
        self.weight, self.bias, self.gain, self.shift = state.layers[index]
        self.d_weight, self.d_bias, self.d_gain, self.d_shift = state.gradient_buffer[
            1
        ][4 * index : 4 * index + 4]
        self.mean, self.variance = norm
        self.slope = slope
        self.learns_norm = not config.freeze_norm
        self.dropout = config.dropout[index] if index < len(config.dropout) else 0.0
        self.normalised, self.passed, self.output = np.empty(
            (3, n_rows, len(self.bias)), norm.dtype
        )
        # Store constants as arrays: NumPy converts Python scalars on every call, which is slower than a row's arithmetic.
        constants = (
            np.full_like(self.bias, value) for value in (n_rows, NORM_EPSILON, 1, slope)
        )
        self.n_rows, self.epsilon, self.one, self.leak = constants
        self.stretch = np.empty_like(self.bias)

    def forward(self, x: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Return the layer's output. Unless frozen, ``mean`` and ``variance`` are set to the batch statistics."""
        z = self.normalised
        activation_grad = self.passed
        output = self.output
        scale = self.stretch
        np.matmul(x, self.weight.T, out=z)
        z += self.bias
        if self.learns_norm:
            np.divide(np.add.reduce(z), self.n_rows, out=self.mean)
        z -= self.mean
        if self.learns_norm:
            np.divide(np.einsum("ij,ij->j", z, z), self.n_rows, out=self.variance)
        z *= np.divide(self.one, np.sqrt(self.variance + self.epsilon), out=scale)
        scale *= self.gain
        np.multiply(z, self.gain, out=output)
        output += self.shift
        activation_grad[...] = (
            output > 0
            if 0 <= self.slope <= 1
            else np.where(output > 0, self.one, self.leak)
        )
        if 0 < self.slope <= 1:
            np.maximum(activation_grad, self.leak, out=activation_grad)
        if self.dropout:
            activation_grad *= _sample_dropout_mask(output.shape, self.dropout, rng)
            activation_grad *= 1 / (1 - self.dropout)
        output *= activation_grad
        return output

    def backward(self, x: np.ndarray) -> np.ndarray:
        """Compute the layer's parameter gradients. ``output`` must first be overwritten with the upstream gradient.

        Returns the gradient of the loss with respect to the linear transform's output.
        """
        d_units, z = self.output, self.normalised
        d_units *= self.passed
        if self.learns_norm:
            z *= np.einsum("ij,ij->j", d_units, z, out=self.d_gain) / self.n_rows
            z += np.add.reduce(d_units, out=self.d_shift) / self.n_rows
            d_units -= z
        d_units *= self.stretch
        np.add.reduce(d_units, out=self.d_bias)
        np.matmul(d_units.T, x, out=self.d_weight)
        return d_units


class _Backprop:
    """Computes a network's gradients for batches of ``n_rows`` rows."""

    def __init__(
        self,
        state: NetworkState,
        slopes: Sequence[float],
        config: OptimiserConfig,
        n_rows: int,
    ):
        self.state = state
        self.losses = config.losses
        self.learns_norm = not config.freeze_norm
        # Batch statistics share the layout of the running statistics, so all layers update in one operation.
        self.seen = np.empty_like(state.flat_norms)
        self.unbiasing = np.ones_like(state.flat_norms)
        shapes = [norm.shape for norm in state.norms]
        for factors in _split_into_views(self.unbiasing, shapes):
            factors[1] = n_rows / max(n_rows - 1, 1)
        norms = (
            _split_into_views(self.seen, shapes) if self.learns_norm else state.norms
        )
        self.layers = [
            _HiddenLayer(state, i, slopes[i], config, n_rows, norm)
            for i, norm in enumerate(norms)
        ]

    def gradient(
        self, x: np.ndarray, y: np.ndarray, rng: np.random.Generator
    ) -> tuple[float, np.ndarray]:
        """See :func:`gradient`."""
        state, inputs = self.state, [x]
        for layer in self.layers:
            inputs.append(layer.forward(inputs[-1], rng))
        if self.learns_norm:
            state.flat_norms += NORM_MOMENTUM * (
                self.seen * self.unbiasing - state.flat_norms
            )
        hidden, (out_weight, out_bias) = inputs.pop(), state.weights[-2:]
        losses, d_output = self.losses(hidden @ out_weight + out_bias, y)
        d_output = d_output / len(y)

        flat_grad, grad_views = state.gradient_buffer
        grad_views[-2][:], grad_views[-1][:] = d_output @ hidden, d_output.sum()
        if self.layers:
            np.multiply(d_output[:, None], out_weight, out=hidden)
        for layer in reversed(self.layers):
            layer_input = inputs.pop()
            d_units = layer.backward(layer_input)
            if inputs:
                np.matmul(d_units, layer.weight, out=layer_input)
        return float(losses.mean()), flat_grad


def gradient(
    state: NetworkState,
    slopes: Sequence[float],
    x: np.ndarray,
    y: np.ndarray,
    config: OptimiserConfig,
    rng: np.random.Generator,
) -> tuple[float, np.ndarray]:
    """Return a batch's mean loss and its gradient. Also updates the running statistics unless they are frozen."""
    return _Backprop(state, slopes, config, len(y)).gradient(x, y, rng)


def train_block(
    state: NetworkState,
    slopes: Sequence[float],
    x: np.ndarray,
    y: np.ndarray,
    config: OptimiserConfig,
    rng: np.random.Generator,
) -> list[float]:
    """Train on every row once, in shuffled batches, and return the batch losses.

    A remainder of less than half a batch is merged into the last batch, as its own statistics would be unreliable.
    """
    size = config.batch_size
    optimiser = config.update_rule
    losses = []
    batches = (
        np.split(rng.permutation(len(y)), range(size, len(y) - (size - 1) // 2, size))
        if size
        else [slice(None)]
    )
    get_backprop = cache(partial(_Backprop, state, slopes, config))
    for inputs, targets in [(x[indices], y[indices]) for indices in batches]:
        loss, grad = get_backprop(len(targets)).gradient(inputs, targets, rng)
        state.steps += 1
        optimiser.step(
            state.flat_weights,
            grad,
            state.slots,
            config.learning_rate,
            float(state.steps[0]),
        )
        losses.append(loss)
    return losses
