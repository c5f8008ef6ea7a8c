"""A fitted regression network: weights, batch scoring, and persistence as a single table row."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc
from pyspark.sql.types import DoubleType

from groundtime.functions.values import quoted
from groundtime.ml import FEATURES_COL
from groundtime.ml.backprop import NORM_EPSILON, NetworkState, fold, forward
from groundtime.ml.objectives import Adam
from groundtime.ml.scaling import ScaleParams
from groundtime.operators.columns import require_columns
from groundtime.operators.metrics import PREDICTED
from groundtime.session import create_small_dataframe
from groundtime.sources.catalog import SAVED_NETWORKS
from groundtime.sources.stages import load_stage, save_stage

# Negative slope of each activation function.
RELU, LEAKY_RELU = 0.0, 0.01


class Layer(NamedTuple):
    """A hidden layer: linear transform, normalisation, and an activation with negative slope ``slope``."""

    weight: np.ndarray
    bias: np.ndarray
    norm_mean: np.ndarray
    norm_var: np.ndarray
    norm_gain: np.ndarray
    norm_shift: np.ndarray
    slope: float


@dataclass(frozen=True, eq=False)
class Network:
    """A feed-forward network with one linear output, plus scaling parameters for its ``inputs`` and label."""

    inputs: Sequence[tuple[str, ScaleParams]]
    layers: Sequence[Layer]
    out_weight: np.ndarray
    out_bias: float
    label_scale: ScaleParams

    def __post_init__(self) -> None:
        for layer_number, ((fan_in, fan_out), layer) in enumerate(
            zip(pairwise(self.widths), self.layers), start=1
        ):
            if [array.shape for array in layer[:6]] != [
                (fan_out, fan_in),
                *[(fan_out,)] * 5,
            ]:
                raise ValueError(
                    f"The sizes in layer {layer_number} don't fit {fan_in} inputs and {fan_out} units"
                )
        if self.out_weight.shape != (self.widths[-1],):
            raise ValueError(
                f"The output needs {self.widths[-1]} weights, not {len(self.out_weight)}"
            )

    @classmethod
    def untrained(
        cls,
        scaler: Mapping[str, ScaleParams],
        label_scale: ScaleParams,
        widths: Sequence[int],
        slopes: Sequence[float],
        seed: int,
    ) -> Network:
        """Initialise with Xavier-uniform weights. Normalisation starts as the identity, so freezing it disables it."""
        rng = np.random.default_rng(seed)
        sizes = [len(scaler), *widths]
        layers = []
        for (fan_in, fan_out), slope in zip(pairwise(sizes), slopes, strict=True):
            weight = rng.uniform(-1, 1, (fan_out, fan_in)) * np.sqrt(
                6 / (fan_out + fan_in)
            )
            bias = rng.uniform(-1, 1, fan_out) / np.sqrt(fan_in)
            zeros = np.zeros(fan_out)
            ones = np.ones(fan_out)
            layers.append(
                Layer(weight, bias, zeros, ones - NORM_EPSILON, ones, zeros, slope)
            )
        output_params = rng.uniform(-1, 1, sizes[-1] + 1) / np.sqrt(sizes[-1])
        return cls(
            list(scaler.items()),
            layers,
            output_params[:-1],
            float(output_params[-1]),
            label_scale,
        )

    @property
    def feature_names(self) -> list[str]:
        """The input column names, in order."""
        return [name for name, _ in self.inputs]

    @property
    def widths(self) -> list[int]:
        """The number of inputs, followed by the number of units in each hidden layer."""
        return [len(self.inputs), *(len(layer.bias) for layer in self.layers)]

    @property
    def slopes(self) -> list[float]:
        """The negative slope of each hidden layer's activation."""
        return [layer.slope for layer in self.layers]

    def to_vector(self, n_slots: int = Adam.n_slots) -> np.ndarray:
        """Pack the weights into a :class:`NetworkState` vector with ``n_slots`` optimiser slots per weight."""
        weights = [
            a
            for layer in self.layers
            for a in (layer.weight, layer.bias, layer.norm_gain, layer.norm_shift)
        ]
        norm_stats = [
            a for layer in self.layers for a in (layer.norm_mean, layer.norm_var)
        ]
        return NetworkState.pack(
            [*weights, self.out_weight, self.out_bias], norm_stats, n_slots
        )

    def with_vector(self, vector: np.ndarray) -> Network:
        """Return a copy of this network with the weights from a training state vector."""
        state = NetworkState(self.widths, vector.astype(np.float64))
        layers = [
            Layer(weight, bias, mean, variance, gain, shift, slope)
            for (weight, bias, gain, shift), (mean, variance), slope in zip(
                state.layers, state.norms, self.slopes
            )
        ]
        return replace(
            self,
            layers=layers,
            out_weight=state.weights[-2],
            out_bias=float(state.weights[-1][0]),
        )

    def scaled_inputs(self, df: DataFrame) -> Column:
        """Return an array column of scaled inputs, filling nulls and NaNs with 0. Raises if a column is missing."""
        require_columns(df, self.feature_names, "The network's input")
        filled_exprs = (
            f"coalesce(nanvl(double({quoted(name)}), 0D), 0D)"
            for name in self.feature_names
        )
        return F.expr(
            f"array({', '.join(scale.sql(expr) for expr, (_, scale) in zip(filled_exprs, self.inputs))})"
        )

    def prediction(self, features: Column) -> Column:
        """Return the prediction in seconds for an array column of scaled inputs, using an Arrow UDF.

        Each batch is deduplicated before scoring, as permuting a low-cardinality feature produces many duplicates.
        """
        n_features = len(self.inputs)
        folded_layers = fold(NetworkState(self.widths, self.to_vector()), self.slopes)

        def score_batch(batch: pa.Array) -> pa.Array:
            unique_rows, inverse = _deduplicate_rows(
                batch.flatten().to_numpy().reshape(len(batch), n_features)
            )
            return pa.array(forward(folded_layers, unique_rows)[inverse])

        return self.label_scale.invert(arrow_udf(score_batch, DoubleType())(features))

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace the ``features`` column of scaled inputs with ``predicted_s``."""
        return df.withColumn(PREDICTED, self.prediction(col(FEATURES_COL))).drop(
            FEATURES_COL
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_s`` to a DataFrame of unscaled inputs. Supports streaming DataFrames."""
        return df.withColumn(PREDICTED, self.prediction(self.scaled_inputs(df)))

    @classmethod
    def from_row(cls, row: Row) -> Network:
        """Deserialise one row of a saved networks table. Raises if the array shapes are inconsistent."""
        array_fields = Layer._fields[:-1]
        return cls(
            [
                (entry.feature, ScaleParams(entry.centre, entry.divisor))
                for entry in row.inputs
            ],
            [
                Layer(
                    *(np.array(layer[name], dtype=float) for name in array_fields),
                    layer.slope,
                )
                for layer in row.layers
            ],
            np.array(row.out_weight, dtype=float),
            row.out_bias,
            ScaleParams(row.label_centre, row.label_divisor),
        )

    @classmethod
    def newest(cls, saved_networks: DataFrame) -> Network:
        """Load the network with the highest ``network_id``."""
        row = saved_networks.orderBy(desc("network_id")).first()
        if row is None:
            raise ValueError("There is no saved network")
        return cls.from_row(row)

    @classmethod
    def each(cls, saved_networks: DataFrame) -> Iterator[tuple[int, Network]]:
        """Iterate over ``(network_id, network)`` pairs, fetching one partition at a time."""
        return (
            (row.network_id, cls.from_row(row))
            for row in saved_networks.toLocalIterator()
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Network:
        """Load a network written by :meth:`save`."""
        return cls.newest(load_stage(spark, path, SAVED_NETWORKS.schema))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save as a single-row table. The id is a timestamp in microseconds, so newer networks have higher ids."""
        now = datetime.now(UTC)
        inputs = [(name, *scale) for name, scale in self.inputs]
        layers = [(list(layer.weight), *layer[1:]) for layer in self.layers]
        row = (
            int(now.timestamp() * 1e6),
            now,
            inputs,
            layers,
            self.out_weight,
            self.out_bias,
            *self.label_scale,
        )
        save_stage(create_small_dataframe(spark, [row], SAVED_NETWORKS.schema), path)


def _deduplicate_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bitwise-unique rows and the inverse indices that reconstruct ``matrix`` from them."""
    if matrix.size == 0:
        return matrix, np.arange(len(matrix))
    binary_rows = pa.Array.from_buffers(
        pa.binary(matrix[0].nbytes), len(matrix), [None, pa.py_buffer(matrix)]
    )
    encoded = binary_rows.dictionary_encode()
    inverse = encoded.indices.to_numpy()
    unique_indices = np.empty(len(encoded.dictionary), np.intp)
    unique_indices[inverse] = np.arange(len(matrix))
    return matrix[unique_indices], inverse


@dataclass(frozen=True)
class Architecture:
    """The width of each hidden layer and the negative slope of its activation."""

    widths: tuple[int, ...]
    slopes: tuple[float, ...]

    def build(
        self, scaler: Mapping[str, ScaleParams], label_scale: ScaleParams, seed: int
    ) -> Network:
        """Return an untrained network whose inputs are the scaler's features."""
        rounded_scaler = {name: scale.rounded() for name, scale in scaler.items()}
        return Network.untrained(
            rounded_scaler, label_scale.rounded(), self.widths, self.slopes, seed
        )


DEFAULT_ARCHITECTURE = Architecture(
    (512, 256, 128, 64), (LEAKY_RELU, LEAKY_RELU, LEAKY_RELU, RELU)
)
