"""Check that training steps reuse their buffers without leaking data between batches."""

import tracemalloc

import numpy as np
import pytest

from groundtime.ml.backprop import OptimiserConfig, NetworkState, gradient, train_block
from groundtime.ml.network import Network
from groundtime.ml.objectives import squared_loss
from groundtime.ml.scaling import ScaleParams


def make_state(widths, slopes):
    network = Network.untrained(
        dict.fromkeys("abc", ScaleParams()), ScaleParams(), widths, slopes, seed=1
    )
    return NetworkState(network.widths, network.to_vector().astype(np.float32))


def make_examples(n_rows):
    x = np.random.default_rng(0).normal(size=(n_rows, 3)).astype(np.float32)
    return x, x.sum(axis=1)


def test_no_activation_sized_allocations_after_first_batch():
    state = make_state([512, 512], [0.01, 0.0])
    batch_size = 256
    transient_bytes = []

    def instrumented_loss(output, target):
        current, peak = tracemalloc.get_traced_memory()
        transient_bytes.append(peak - current)
        tracemalloc.reset_peak()
        return squared_loss(output, target)

    config = OptimiserConfig(instrumented_loss, batch_size=batch_size)
    tracemalloc.start()
    try:
        train_block(
            state,
            [0.01, 0.0],
            *make_examples(4 * batch_size),
            config,
            np.random.default_rng(1)
        )
    finally:
        tracemalloc.stop()
    assert (
        len(transient_bytes) == 4
        and max(transient_bytes[1:]) < batch_size * 512 * state.vector.itemsize
    )


@pytest.mark.parametrize("freeze_norm", [False, True])
def test_train_block_with_uneven_last_batch_matches_stepwise_training(freeze_norm):
    slopes, (x, y) = [0.01, -0.5, 0.0], make_examples(35)
    config = OptimiserConfig(batch_size=8, dropout=(0.4, 0.2), freeze_norm=freeze_norm)
    block_state, stepwise_state = (make_state([6, 5, 4], slopes) for _ in range(2))
    train_block(block_state, slopes, x, y, config, np.random.default_rng(1))

    rng = np.random.default_rng(1)
    for step, batch_indices in enumerate(
        np.split(rng.permutation(35), [8, 16, 24]), start=1
    ):
        _, grad = gradient(
            stepwise_state, slopes, x[batch_indices], y[batch_indices], config, rng
        )
        config.update_rule.step(
            stepwise_state.flat_weights,
            grad,
            stepwise_state.slots,
            config.learning_rate,
            float(step),
        )
    np.testing.assert_array_equal(block_state.vector[:-1], stepwise_state.vector[:-1])
