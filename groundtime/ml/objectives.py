"""Losses and optimisers for the network. Custom ones use the same protocols and are serialised to the executors."""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar, Protocol

import numpy as np

# Process arrays in chunks small enough to stay in the CPU cache.
VALUES_PER_CHUNK = 2**15


class Loss(Protocol):
    """A loss function over a batch of outputs and scaled targets."""

    def __call__(
        self, output: np.ndarray, target: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-row loss and its gradient with respect to the output."""


class Optimiser(Protocol):
    """A weight update rule with ``n_slots`` state values per weight.

    The slots are initialised to zero and must hold all state carried between steps. They are averaged along with
    the weights when model replicas are merged, and checkpointed with them so that training can resume.
    """

    n_slots: int

    def step(
        self,
        weights: np.ndarray,
        gradient: np.ndarray,
        slots: np.ndarray,
        lr: float,
        step_number: float,
    ) -> None:
        """Update the flat ``weights`` and the rows of ``slots`` in place. ``gradient`` may be overwritten.

        ``lr`` is the learning rate, and ``step_number`` starts at 1.
        """


def squared_loss(
    output: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the squared error and its gradient. This loss is minimised by predicting the mean."""
    error = output - target
    return error * error, 2 * error


@dataclass(frozen=True)
class HuberLoss:
    """Huber loss: half the squared error for errors up to ``delta``, and linear beyond that."""

    delta: float = 1.0

    def __call__(
        self, output: np.ndarray, target: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        error = output - target
        clipped = np.clip(error, -self.delta, self.delta)
        return clipped * (error - clipped / 2), clipped


@dataclass(frozen=True)
class GradientDescent:
    """Plain gradient descent without momentum."""

    n_slots: ClassVar[int] = 0

    def step(
        self,
        weights: np.ndarray,
        gradient: np.ndarray,
        slots: np.ndarray,
        lr: float,
        step_number: float,
    ) -> None:
        """Apply one update; see :class:`Optimiser`."""
        weights -= lr * gradient


@dataclass(frozen=True)
class Adam:
    """The Adam optimiser (Kingma and Ba, 2015), with the standard default hyperparameters."""

    betas: tuple[float, float] = (0.9, 0.999)
    epsilon: float = 1e-8
    n_slots: ClassVar[int] = 2

    def step(
        self,
        weights: np.ndarray,
        gradient: np.ndarray,
        slots: np.ndarray,
        lr: float,
        step_number: float,
    ) -> None:
        """Apply one update; see :class:`Optimiser`."""
        # Moments are stored as exponentially decayed sums; dividing by the total decay weight corrects the bias.
        correction1, correction2 = (
            (1 - beta**step_number) / (1 - beta) for beta in self.betas
        )
        for start in range(0, len(gradient), VALUES_PER_CHUNK):
            chunk = slice(start, start + VALUES_PER_CHUNK)
            update = gradient[chunk]
            first_moment = slots[0, chunk]
            second_moment = slots[1, chunk]
            first_moment *= self.betas[0]
            first_moment += update
            second_moment *= self.betas[1]
            second_moment += np.square(update, out=update)
            np.sqrt(second_moment, out=update)
            update += self.epsilon * correction2**0.5
            np.divide(first_moment, update, out=update)
            update *= lr * correction2**0.5 / correction1
            weights[chunk] -= update
