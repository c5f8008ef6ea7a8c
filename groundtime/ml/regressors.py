"""Random forest, neural network and mean baseline regressors as ``pyspark.ml`` estimators.

Features come from ``inputCols``, falling back to the columns tagged by a ``FeatureEncoder``, then to the vector or
array in ``featuresCol``. Labels and predictions are in the label's original unit; fitting ignores unlabelled rows.
Randomness is derived from ``idCols``, which must form a unique key, so models do not depend on partitioning.
"""

from __future__ import annotations

import json
from abc import abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import Any

from pyspark.ml import Estimator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasInputCols,
    HasLabelCol,
    HasPredictionCol,
    HasSeed,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, lit, size, struct

from groundtime.functions.values import named
from groundtime.ml import FEATURES_COL
from groundtime.ml.feature_stages import get_feature_columns, declare_param
from groundtime.ml.forest import Forest, ForestSettings
from groundtime.ml.network import DEFAULT_ARCHITECTURE, Architecture, Network
from groundtime.ml.persistence import PersistableModel
from groundtime.ml.preparation import TARGET
from groundtime.ml.scaling import fit_scaler
from groundtime.ml.training import STANDARD_TRAINING, Epoch, fit_network
from groundtime.operators.columns import fill_missing, require_columns
from groundtime.operators.metrics import PREDICTED
from groundtime.operators.rows import drop_null_rows
from groundtime.session import checkpoint, resolve_output_dir
from groundtime.sources.catalog import ROW_ID
from groundtime.sources.files import read_file, write_new_file

_ID, _LABEL, _ROW = "_id", "_label", "_row"


class _ColumnParams(HasInputCols, HasFeaturesCol, HasLabelCol, HasPredictionCol):
    idCols = declare_param(
        "idCols",
        "columns that together tell the training rows apart",
        TypeConverters.toListString,
    )

    def __init__(self, **params: Any):
        super().__init__()
        self._setDefault(
            inputCols=[], labelCol=TARGET, predictionCol=PREDICTED, idCols=[ROW_ID]
        )._set(**params)

    def _inputs(self, dataset: DataFrame, n_features: int | None = None) -> list:
        """Return one double column per feature. For vectors, ``n_features`` defaults to the size in the first row."""
        if input_cols := self.getInputCols():
            require_columns(dataset, input_cols, "The model's input")
            return [named(name).cast("double").alias(name) for name in input_cols]
        name = self.getFeaturesCol()
        is_vector = isinstance(
            require_columns(dataset, [name]).schema[name].dataType, VectorUDT
        )
        values = (
            vector_to_array(named(name))
            if is_vector
            else named(name).cast("array<double>")
        )
        return [
            values[i].alias(f"{name}_{i}")
            for i in range(n_features or dataset.select(size(values)).first()[0])
        ]


class _Regressor(
    _ColumnParams, Estimator, DefaultParamsReadable, DefaultParamsWritable
):
    def _fit(self, dataset: DataFrame) -> _RegressionModel:
        labelled_df = drop_null_rows(dataset, [self.getLabelCol()])
        if labelled_df.isEmpty():
            raise ValueError("There are no labelled rows to learn from")
        estimator = self.copy(
            {self.inputCols: self.getInputCols() or get_feature_columns(dataset)}
        )
        row_key = struct(*self.getOrDefault(self.idCols))
        label = named(self.getLabelCol()).cast("double")
        train_df = labelled_df.select(
            row_key.alias(_ID), label.alias(_LABEL), *estimator._inputs(labelled_df)
        )
        return estimator._fit_rows(train_df)

    @abstractmethod
    def _fit_rows(self, train_df: DataFrame) -> _RegressionModel:
        """Fit a model to a DataFrame whose columns are the row key, the label and the features, in that order."""

    def _defaults_from(self, settings: Any, param_to_field: Mapping[str, str]) -> None:
        self._setDefault(
            **{name: getattr(settings, field) for name, field in param_to_field.items()}
        )

    def _applied_to[T](self, settings: T, param_to_field: Mapping[str, str]) -> T:
        return replace(
            settings,
            **{
                field: self.getOrDefault(name) for name, field in param_to_field.items()
            },
        )


class _RegressionModel(_ColumnParams, PersistableModel):
    def _with_inputs(self, dataset: DataFrame, n_features: int) -> DataFrame:
        return dataset.select(
            struct(dataset["*"]).alias(_ROW), *self._inputs(dataset, n_features)
        )

    def _with_prediction(self, scored_df: DataFrame) -> DataFrame:
        input_fields = (
            field
            for field in scored_df.schema[_ROW].dataType
            if field.name != self.getPredictionCol()
        )
        columns = (
            col(_ROW)[field.name].alias(field.name, metadata=field.metadata)
            for field in input_fields
        )
        return scored_df.select(*columns, col(PREDICTED).alias(self.getPredictionCol()))


class MeanRegressor(_Regressor):
    """A baseline regressor that predicts the mean label for every row."""

    def _inputs(self, dataset: DataFrame, n_features: int | None = None) -> list:
        return []

    def _fit_rows(self, train_df: DataFrame) -> MeanRegressionModel:
        return MeanRegressionModel.of(self, train_df.agg(avg(_LABEL)).first()[0])


class MeanRegressionModel(_RegressionModel):
    """A fitted :class:`MeanRegressor`."""

    fitted: float

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getPredictionCol(), lit(self.fitted))

    def _save_fitted(self, spark: SparkSession, path: str) -> None:
        write_new_file(spark, f"{path}/mean.json", json.dumps(self.fitted).encode())

    @classmethod
    def _load_fitted(cls, spark: SparkSession, path: str) -> float:
        return json.loads(read_file(spark, f"{path}/mean.json"))


class ForestRegressor(_Regressor, HasSeed):
    """A random forest supporting unlimited depth and exact split thresholds. See ``ForestSettings`` for the params."""

    numTrees = declare_param("numTrees", "the number of trees", TypeConverters.toInt)
    maxDepth = declare_param(
        "maxDepth", "the greatest depth, or None for no limit", TypeConverters.toInt
    )
    minInstancesPerNode = declare_param(
        "minInstancesPerNode", "the fewest sampled rows in a leaf", TypeConverters.toInt
    )
    maxBins = declare_param(
        "maxBins",
        "the number of bins to cut between, or None for exact cuts",
        TypeConverters.toInt,
    )
    taskRows = declare_param(
        "taskRows", "the most rows that a task holds", TypeConverters.toInt
    )

    _SETTINGS = {
        "numTrees": "n_trees",
        "maxDepth": "max_depth",
        "minInstancesPerNode": "min_leaf_rows",
        "maxBins": "max_bins",
        "taskRows": "task_rows",
        "seed": "seed",
    }

    def __init__(self, **params: Any):
        super().__init__(**params)
        self._defaults_from(ForestSettings(), self._SETTINGS)

    def _fit_rows(self, train_df: DataFrame) -> ForestRegressionModel:
        output_dir = resolve_output_dir(train_df.sparkSession)
        settings = self._applied_to(ForestSettings(), self._SETTINGS)
        forest = Forest.fit(
            checkpoint(_assemble_features(train_df, 2)),
            _LABEL,
            [_ID],
            train_df.columns[2:],
            output_dir,
            settings,
        )
        return ForestRegressionModel.of(self, forest)


class ForestRegressionModel(_RegressionModel):
    """A fitted :class:`ForestRegressor`. Its trees are stored in the shared directory until the model is saved."""

    fitted: Forest

    @property
    def featureImportances(self) -> Mapping[str, float]:
        """Each feature's fraction of the total reduction in squared error across all splits."""
        return self.fitted.importances

    def _transform(self, dataset: DataFrame) -> DataFrame:
        input_df = self._with_inputs(dataset, self.fitted.inputs.width)
        return self._with_prediction(
            self.fitted.predict(_assemble_features(input_df, 1))
        )

    def _save_fitted(self, spark: SparkSession, path: str) -> None:
        self.fitted.copy_to(spark, path)

    @classmethod
    def _load_fitted(cls, spark: SparkSession, path: str) -> Forest:
        return Forest.load(spark, path)


class NetworkRegressor(_Regressor, HasSeed):
    """A neural network that standardises its inputs and label internally. See ``Training`` for the params.

    The estimator can be saved only if ``loss`` and ``solver`` are strings. The fitted model can always be saved.
    """

    layers = declare_param(
        "layers", "the units of each hidden block", TypeConverters.toListInt
    )
    slopes = declare_param(
        "slopes",
        "each block's slope below zero; the last serves all further",
        TypeConverters.toListFloat,
    )
    dropout = declare_param(
        "dropout", "each hidden block's dropout rate", TypeConverters.toListFloat
    )
    loss = declare_param("loss", "huber, mse, or a Loss of your own")
    huberDelta = declare_param(
        "huberDelta", "where the Huber loss turns linear", TypeConverters.toFloat
    )
    solver = declare_param("solver", "adam, sgd, or an Optimiser of your own")
    stepSize = declare_param("stepSize", "the learning rate", TypeConverters.toFloat)
    batchSize = declare_param("batchSize", "the rows per step", TypeConverters.toInt)
    maxIter = declare_param("maxIter", "the most epochs", TypeConverters.toInt)
    patience = declare_param(
        "patience",
        "the epochs without a lower loss that end training, or None",
        TypeConverters.toInt,
    )
    blockSteps = declare_param(
        "blockSteps",
        "the steps that each copy takes between merges",
        TypeConverters.toInt,
    )
    blockMomentum = declare_param(
        "blockMomentum", "the momentum of the merged updates", TypeConverters.toFloat
    )

    _OPTIMISATION = {
        "dropout": "dropout",
        "loss": "loss",
        "huberDelta": "huber_delta",
        "solver": "optimiser",
        "stepSize": "learning_rate",
        "batchSize": "batch_size",
    }
    _TRAINING = {
        "maxIter": "max_epochs",
        "patience": "patience",
        "blockSteps": "block_steps",
        "blockMomentum": "block_momentum",
        "seed": "seed",
    }

    def __init__(self, **params: Any):
        super().__init__(**params)
        self._defaults_from(
            DEFAULT_ARCHITECTURE, {"layers": "widths", "slopes": "slopes"}
        )
        self._defaults_from(STANDARD_TRAINING.optimisation, self._OPTIMISATION)
        self._defaults_from(STANDARD_TRAINING, self._TRAINING)

    def _fit_rows(self, train_df: DataFrame) -> NetworkRegressionModel:
        optimisation = self._applied_to(
            STANDARD_TRAINING.optimisation, self._OPTIMISATION
        )
        config = replace(
            self._applied_to(STANDARD_TRAINING, self._TRAINING),
            optimisation=optimisation,
        )
        widths = self.getOrDefault(self.layers)
        slopes = self.getOrDefault(self.slopes)
        architecture = Architecture(
            widths, (slopes + slopes[-1:] * len(widths))[: len(widths)]
        )

        train_df = checkpoint(fill_missing(train_df, train_df.columns[2:]))
        scaler = fit_scaler(train_df, train_df.columns[1:], "standard")
        label_scale = scaler.pop(_LABEL)
        result = fit_network(
            architecture.build(scaler, label_scale, config.seed),
            train_df,
            _LABEL,
            [_ID],
            config,
        )
        model = NetworkRegressionModel.of(self, result.network)
        model.history = result.history
        return model


class NetworkRegressionModel(_RegressionModel):
    """A fitted :class:`NetworkRegressor`. Like MLlib's training summaries, its ``history`` is not saved."""

    fitted: Network
    history: Sequence[Epoch] = ()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self._with_prediction(
            self.fitted.transform(self._with_inputs(dataset, len(self.fitted.inputs)))
        )

    def _save_fitted(self, spark: SparkSession, path: str) -> None:
        self.fitted.save(spark, path)

    @classmethod
    def _load_fitted(cls, spark: SparkSession, path: str) -> Network:
        return Network.load(spark, path)


def _assemble_features(df: DataFrame, n_leading_cols: int) -> DataFrame:
    return df.select(
        *df.columns[:n_leading_cols],
        array(*map(named, df.columns[n_leading_cols:])).alias(FEATURES_COL),
    )
