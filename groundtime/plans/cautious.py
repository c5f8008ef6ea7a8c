"""Quantile regression with a custom loss and optimiser, for a turnaround estimate that most aircraft meet.

Neither is built into the trainer, so they also serve as examples of how to implement your own.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from groundtime.ml.network import DEFAULT_ARCHITECTURE, Architecture
from groundtime.ml.preparation import DEFAULT_PREPROCESSING, PreprocessingConfig
from groundtime.ml.training import STANDARD_TRAINING, Training
from groundtime.operators.metrics import PREDICTED, TRUE
from groundtime.plans.networks import PreparedRows, save_and_validate
from groundtime.plans.samples import read_combined_splits
from groundtime.session import resolve_output_dir, register_pickle_by_value

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class QuantileLoss:
    """Quantile (pinball) loss, minimised by predicting the given ``quantile`` of the targets."""

    quantile: float = 0.9

    def __call__(
        self, output: np.ndarray, target: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        derivative = (output >= target).astype(output.dtype) - self.quantile
        return derivative * (output - target), derivative


@dataclass(frozen=True)
class MomentumSGD:
    """SGD with momentum. Each step decays the velocity by ``momentum`` and adds the gradient."""

    momentum: float = 0.9
    n_slots: ClassVar[int] = 1

    def step(
        self,
        weights: np.ndarray,
        gradient: np.ndarray,
        slots: np.ndarray,
        learning_rate: float,
        step_number: float,
    ) -> None:
        """Update the velocity (the only optimiser slot) and then the weights, both in place."""
        [velocity] = slots
        velocity *= self.momentum
        velocity += gradient
        weights -= learning_rate * velocity


_OBJECTIVE = {"loss": QuantileLoss(), "optimiser": MomentumSGD(), "learning_rate": 0.01}
QUANTILE_TRAINING = replace(
    STANDARD_TRAINING,
    optimisation=replace(STANDARD_TRAINING.optimisation, **_OBJECTIVE),
)


def train_custom_objective(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    architecture: Architecture = DEFAULT_ARCHITECTURE,
    training: Training = QUANTILE_TRAINING,
    preparation: PreprocessingConfig = DEFAULT_PREPROCESSING,
) -> DataFrame:
    """Train and save a network with a custom loss and optimiser, by default for the 90th-percentile turnaround time.

    Returns the predictions for both splits, with the per-row loss, computed in seconds, as ``loss_s``.
    """
    prepared = PreparedRows.of_splits(
        read_combined_splits(spark, data_dir), preparation
    )
    loss_fn = training.optimisation.losses
    predictions_df = save_and_validate(
        prepared,
        resolve_output_dir(spark, output_dir),
        prepared.train(architecture, training),
    )

    def compute_loss(y_pred: pa.Array, y_true: pa.Array) -> pa.Array:
        return pa.array(loss_fn(y_pred.to_numpy(), y_true.to_numpy())[0], pa.float64())

    return predictions_df.withColumn(
        "loss_s", arrow_udf(compute_loss, "double")(PREDICTED, TRUE)
    )
