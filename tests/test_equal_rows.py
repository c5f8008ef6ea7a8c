"""Test that network inference deduplicates the rows in each batch."""

import numpy as np
import pytest

from groundtime.ml import network
from groundtime.ml.backprop import NetworkState, fold, forward
from groundtime.ml.network import Network
from groundtime.ml.scaling import ScaleParams


def test_duplicate_rows_are_scored_once_and_all_receive_predictions(spark, monkeypatch):
    model = Network.untrained(
        {"a": ScaleParams(), "b": ScaleParams()}, ScaleParams(), [4], [0.01], seed=1
    )
    df = spark.range(90, numPartitions=1).selectExpr("id % 3 AS a", "id % 5 AS b")
    scored = model.transform(df).toPandas()
    expected = forward(
        fold(NetworkState(model.widths, model.to_vector()), model.slopes),
        scored[["a", "b"]].to_numpy(),
    )
    assert list(scored.predicted_s) == pytest.approx(list(expected), rel=1e-12)

    monkeypatch.setattr(network, "forward", lambda _, x: np.full(len(x), float(len(x))))
    assert list(model.transform(df).toPandas().predicted_s) == [15] * 90
