"""A linear-chain conditional random field with two labels, bad (0) and good (1).

Sequences are processed in batches: their rows are concatenated, and ``lengths`` gives the row count of each.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class LinearChainCRF:
    """``weights`` score a row's features for the good label; ``transitions[a, b]`` scores label ``b`` after ``a``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        penalty: float = 1.0,
    ) -> LinearChainCRF:
        """Maximise the conditional log-likelihood of the labels, with an L2 penalty on all parameters."""
        has_prev = np.ones(len(labels), bool)
        has_prev[(np.cumsum(lengths) - lengths)[lengths > 0]] = False
        next_rows = np.flatnonzero(has_prev)
        observed = np.append(
            labels @ features,
            np.bincount(2 * labels[next_rows - 1] + labels[next_rows], minlength=4),
        )

        def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            model = cls(params[:-4], params[-4:].reshape(2, 2))
            scores, forward, backward = model._forward_backward(features, lengths)
            log_z = np.logaddexp(*(forward + backward))
            p_good = np.exp(forward[1] + backward[1] - log_z)
            log_suffix = (scores + backward - log_z)[None, :, next_rows]
            expected_transitions = np.exp(
                forward[:, None, next_rows - 1]
                + model.transitions[:, :, None]
                + log_suffix
            ).sum(axis=2)
            loss = (
                log_z[~has_prev].sum()
                - observed @ params
                + penalty * params @ params / 2
            )
            return (
                loss,
                np.append(p_good @ features, expected_transitions)
                - observed
                + penalty * params,
            )

        params = _minimise_lbfgs(loss_and_gradient, np.zeros(features.shape[1] + 4))
        return cls(params[:-4], params[-4:].reshape(2, 2))

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each row's marginal probability of the good label, given its whole sequence."""
        _, forward, backward = self._forward_backward(features, lengths)
        log_bad, log_good = forward + backward
        return np.exp(log_good - np.logaddexp(log_bad, log_good))

    def _forward_backward(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the emission scores and the forward and backward log weights, each indexed by label and row."""
        scores = np.stack([np.zeros(len(features)), features @ self.weights])
        longest_first = np.argsort(-lengths, kind="stable")
        ends = np.cumsum(lengths)[longest_first]
        lengths = lengths[longest_first]
        forward_messages = _compute_log_messages(
            scores, self.transitions, ends - lengths, lengths, 1
        )
        return (
            scores,
            forward_messages + scores,
            _compute_log_messages(scores, self.transitions.T, ends - 1, lengths, -1),
        )


def _compute_log_messages(
    scores: np.ndarray,
    transitions: np.ndarray,
    start_rows: np.ndarray,
    lengths: np.ndarray,
    step: int,
) -> np.ndarray:
    """Return each row's incoming log message, propagated from ``start_rows``. Sequences must be sorted longest first."""
    messages = np.zeros_like(scores)
    rows = start_rows[lengths > 0]
    log_weights = scores[:, start_rows[lengths > 0]]
    for n_active in np.searchsorted(-lengths, -np.arange(1, lengths.max(initial=0))):
        rows = rows[:n_active] + step
        log_weights = log_weights[:, :n_active]
        messages[:, rows] = incoming = np.logaddexp(
            *(log_weights[:, None] + transitions[:, :, None])
        )
        log_weights = incoming + scores[:, rows]
    return messages


def _minimise_lbfgs(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int = 100,
) -> np.ndarray:
    """Minimise a smooth convex function using L-BFGS with a backtracking line search."""
    loss, gradient = loss_and_gradient(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ direction / (param_delta @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            direction *= np.dot(*history[-1]) / np.square(history[-1][1]).sum()
        else:
            direction /= max(1.0, np.linalg.norm(gradient))
        for param_delta, grad_delta in history:
            direction += (
                alphas.pop() - grad_delta @ direction / (param_delta @ grad_delta)
            ) * param_delta

        while (trial := loss_and_gradient(params + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction /= 2
        history.append((direction, trial[1] - gradient))
        improvement, params, (loss, gradient) = (
            loss - trial[0],
            params + direction,
            trial,
        )
        if improvement <= 1e-4 * max(1.0, loss):
            break
    return params
