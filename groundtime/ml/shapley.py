"""Exact Shapley values: per-feature contributions to a network's individual predictions."""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, posexplode

from groundtime.ml.backprop import NetworkState, fold, forward
from groundtime.ml.network import Network
from groundtime.operators.metrics import PREDICTED

_PREDICTIONS_PER_BATCH = 2**15


def compute_shapley_values(
    network: Network, df: DataFrame, max_features: int = 20
) -> DataFrame:
    """Return one row per input row and ``feature``, with ``contribution_s``, ``base_s`` and ``predicted_s``.

    Excluded features are set to their centre (0 after scaling), and ``base_s`` is the prediction with all
    features excluded. Every feature subset is scored for every row, within the task that reads it, so
    more than ``max_features`` features raise ``ValueError``.
    """
    features = list(dict.fromkeys(network.feature_names))
    if (n := len(features)) > max_features:
        raise ValueError(
            f"Exact Shapley values of {n} features need 2**{n} predictions per row"
        )
    feature_indices = np.array(
        [features.index(name) for name in network.feature_names], int
    )
    folded = fold(NetworkState(network.widths, network.to_vector()), network.slopes)

    def explain_batch(inputs: pa.Array) -> pa.Array:
        """Return each row's n contributions, followed by the predictions for the empty and full subsets."""
        x = inputs.flatten().to_numpy().reshape(len(inputs), len(feature_indices))
        # Shapley weight by subset size: the fraction of permutations in which a feature directly follows a given subset.
        weights = np.array([1 / (n * comb(n - 1, size)) for size in range(n)] + [0])
        sums = np.zeros((len(x), n + 2))
        for subset_start in range(0, 2**n, _PREDICTIONS_PER_BATCH):
            masks = (
                np.arange(
                    subset_start, min(subset_start + _PREDICTIONS_PER_BATCH, 2**n)
                )[:, None]
                >> np.arange(n)
                & 1
            )
            size = masks.sum(axis=1, keepdims=True)
            coefficients = np.hstack(
                [
                    np.where(masks, weights[size - 1], -weights[size]),
                    size == 0,
                    size == n,
                ]
            )
            for i in range(0, len(x), step := _PREDICTIONS_PER_BATCH // len(masks)):
                masked_x = np.where(masks[:, feature_indices], x[i : i + step, None], 0)
                sums[i : i + step] += (
                    forward(folded, np.concatenate(masked_x)).reshape(-1, len(masks))
                    @ coefficients
                )
        return pa.array(list(sums), pa.list_(pa.float64()))

    sums, scale = col("_sums"), network.label_scale
    explained_df = df.withColumn(
        "_sums", arrow_udf(explain_batch, "array<double>")(network.scaled_inputs(df))
    )
    return explained_df.select(
        "*", posexplode(lit(features).cast("array<string>")).alias("_index", "feature")
    ).select(
        *df.columns,
        "feature",
        (sums[col("_index")] * scale.divisor).alias("contribution_s"),
        scale.invert(sums[n]).alias("base_s"),
        scale.invert(sums[n + 1]).alias(PREDICTED),
    )
