"""Tests for custom loss functions and optimisers, and for momentum on merged updates."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from groundtime.ml.backprop import OptimiserConfig, NetworkState, gradient, train_block
from groundtime.ml.network import Network
from groundtime.ml.scaling import ScaleParams
from groundtime.operators.metrics import regression_metrics
from groundtime.plans.cautious import MomentumSGD, QuantileLoss


@pytest.fixture
def network():
    return Network.untrained(
        dict.fromkeys("abc", ScaleParams()),
        ScaleParams(),
        [32, 16],
        [0.01, 0.0],
        seed=1,
    )


def make_noisy_df(spark, start_id, n_rows):
    uniform_exprs = [
        f"hash('{name}', id) / pow(2, 31) AS {name}"
        for name in ("a", "b", "c", "noise")
    ]
    df = spark.range(start_id, start_id + n_rows).selectExpr("id", *uniform_exprs)
    return df.selectExpr("*", "sin(3 * a) + b * c + noise / 5 AS y")


def test_custom_optimiser_keeps_state_between_steps(network):
    x = np.random.default_rng(0).normal(size=(8, 3))
    y = np.arange(-4.0, 4.0)
    config = OptimiserConfig(
        QuantileLoss(), optimiser=MomentumSGD(), learning_rate=0.01, freeze_norm=True
    )
    state, reference_state = (
        NetworkState(network.widths, network.to_vector(1)) for _ in range(2)
    )
    rng, velocity = np.random.default_rng(0), 0
    for _ in range(5):
        train_block(state, network.slopes, x, y, config, rng)
        velocity = (
            0.9 * velocity
            + gradient(reference_state, network.slopes, x, y, config, rng)[1]
        )
        reference_state.flat_weights -= 0.01 * velocity
    assert state.flat_weights == pytest.approx(
        reference_state.flat_weights
    ) and state.slots[0] == pytest.approx(velocity)


def test_quantile_loss_matches_hand_computed_values():
    losses, derivatives = QuantileLoss(0.9)(np.array([1.0, 5.0]), np.array([3.0, 3.0]))
    assert list(losses) == pytest.approx([1.8, 0.2]) and list(
        derivatives
    ) == pytest.approx([-0.9, 0.1])


@pytest.mark.parametrize(
    "wrong", [{"loss": "mape"}, {"optimiser": "lion"}, {"optimiser": print}]
)
def test_unknown_loss_or_optimiser_raises(wrong):
    with pytest.raises(ValueError, match="Unknown"):
        OptimiserConfig(**wrong)
