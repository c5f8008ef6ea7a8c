"""Persistence for ``pyspark.ml`` models that have fitted state in addition to their params."""

from __future__ import annotations

from abc import abstractmethod
from typing import Any, Self

from pyspark.ml import Estimator, Model
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import SparkSession


class PersistableModel(Model, MLReadable, MLWritable):
    """A model whose ``fitted`` state is saved in a ``data`` directory alongside Spark's ``metadata``."""

    fitted: Any = None

    @classmethod
    def of(cls, estimator: Estimator, fitted: Any) -> Self:
        """Create a model from fitted state, copying the estimator's params."""
        model = estimator._copyValues(cls())
        model.fitted = fitted
        return model

    @abstractmethod
    def _save_fitted(self, spark: SparkSession, path: str) -> None:
        """Write ``fitted`` to a new directory at ``path``."""

    @classmethod
    @abstractmethod
    def _load_fitted(cls, spark: SparkSession, path: str) -> Any:
        """Load the state written by :meth:`_save_fitted`."""

    def write(self) -> MLWriter:
        """Return the ``MLWriter`` used by ``save``."""
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        """Return the ``MLReader`` used by ``load``."""
        return _ModelReader(cls)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        # Write the metadata last so that a partially written model can't be loaded.
        self.instance._save_fitted(self.sparkSession, f"{path}/data")
        super().saveImpl(path)


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> PersistableModel:
        model = super().load(path)
        model.fitted = model._load_fitted(self.sparkSession, f"{path}/data")
        return model
