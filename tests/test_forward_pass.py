"""Test that the forward pass uses large row batches for matrix multiplication in wide layers."""

import numpy as np

from groundtime.ml.backprop import forward


def test_wide_layers_use_few_matmuls_and_match_reference():
    rng, batch_sizes = np.random.default_rng(0), []
    x, weight, bias, output_weight = (
        rng.normal(size=shape) for shape in ((2500, 3), (3, 512), 512, 512)
    )

    class MatmulSpy(np.ndarray):
        def __rmatmul__(self, batch):
            batch_sizes.append(len(batch))
            return batch @ weight

    actual = forward(
        [(weight.view(MatmulSpy), bias, 0.1), (output_weight, np.ones(1), 1.0)], x
    )
    hidden = x @ weight + bias
    np.testing.assert_allclose(
        actual,
        np.where(hidden > 0, hidden, 0.1 * hidden) @ output_weight + 1,
        rtol=0,
        atol=1e-11,
    )
    assert sum(batch_sizes) == len(x) and len(batch_sizes) <= 3
