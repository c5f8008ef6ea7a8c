"""Feature preparation as ``pyspark.ml`` stages, for use in a ``Pipeline`` and with Spark's tuning tools.

The feature set depends on the training data, so the encoder tags its feature columns in the column
metadata. Downstream stages default to the tagged columns when ``inputCols`` is not set.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection
from typing import Any

from pyspark.ml import Estimator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession

from groundtime.functions.values import named
from groundtime.ml.persistence import PersistableModel
from groundtime.ml.preparation import (
    DEFAULT_PREPROCESSING,
    LABEL,
    FeatureModel,
    PreprocessingConfig,
    FeatureSpec,
)
from groundtime.ml.scaling import ScaleParams, Scaler, fit_scaler, scale_columns
from groundtime.operators.columns import require_columns
from groundtime.sources.files import read_file, write_new_file

_FEATURE_METADATA_KEY = "is_feature"
# Spark's CrossValidator leaves its random fold-assignment column in the dataset.
_CV_RANDOM_COL_PATTERN = re.compile(r"CrossValidator_\w+_rand")


def declare_param(name: str, doc: str, converter: Any = None) -> Param:
    """Declare a ``Param`` for a pipeline stage."""
    return Param(Params._dummy(), name, doc, converter)


def get_feature_columns(df: DataFrame) -> list[str]:
    """Return the columns tagged as features by a :class:`FeatureEncoderModel`, in schema order."""
    return [
        field.name for field in df.schema if field.metadata.get(_FEATURE_METADATA_KEY)
    ]


def _with_feature_metadata(df: DataFrame, names: Collection[str]) -> DataFrame:
    tagged_cols = {
        name: named(name).alias(name, metadata={_FEATURE_METADATA_KEY: True})
        for name in names
    }
    return df.select([tagged_cols.get(name, named(name)) for name in df.columns])


class _EncoderParams(Params):
    passThrough = declare_param(
        "passThrough",
        "columns that are kept and give no feature",
        TypeConverters.toListString,
    )
    leaveOut = declare_param(
        "leaveOut",
        "columns that are dropped and give no feature",
        TypeConverters.toListString,
    )
    minFilled = declare_param(
        "minFilled",
        "the share of training rows in which a feature needs values",
        TypeConverters.toFloat,
    )

    def __init__(self, **params: Any):
        super().__init__()
        self._setDefault(
            passThrough=[], leaveOut=[], minFilled=DEFAULT_PREPROCESSING.min_filled
        )._set(**params)


class FeatureEncoder(
    _EncoderParams, Estimator, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits label encodings and identifies sparse columns in raw turnaround data."""

    def _fit(self, dataset: DataFrame) -> FeatureEncoderModel:
        train_df = dataset.drop(
            *self.getOrDefault(self.passThrough),
            *filter(_CV_RANDOM_COL_PATTERN.fullmatch, dataset.columns),
        )
        min_filled = self.getOrDefault(self.minFilled)
        excluded_cols = tuple(self.getOrDefault(self.leaveOut))
        spec = FeatureSpec.standard(
            train_df,
            PreprocessingConfig(min_filled=min_filled, leave_out=excluded_cols),
        )
        return FeatureEncoderModel.of(self, FeatureModel.fit(train_df, spec))


class FeatureEncoderModel(_EncoderParams, PersistableModel):
    """Transforms raw turnarounds into unscaled, imputed features. Keeps the split, id and target columns if present."""

    fitted: FeatureModel

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return _with_feature_metadata(
            self.fitted.transform(dataset, self.getOrDefault(self.passThrough)),
            self.fitted.names,
        )

    def _save_fitted(self, spark: SparkSession, path: str) -> None:
        write_new_file(
            spark, f"{path}/features.json", json.dumps(self.fitted.save(path)).encode()
        )

    @classmethod
    def _load_fitted(cls, spark: SparkSession, path: str) -> FeatureModel:
        return FeatureModel.load(
            spark, path, json.loads(read_file(spark, f"{path}/features.json"))
        )


class _ScalerParams(HasInputCols):
    method = declare_param(
        "method", "minmax, maxabs, robust or standard", TypeConverters.toString
    )
    labelCol = declare_param(
        "labelCol",
        "a further column that is scaled wherever rows have it",
        TypeConverters.toString,
    )

    def __init__(self, **params: Any):
        super().__init__()
        self._setDefault(inputCols=[], method="minmax", labelCol=LABEL)._set(**params)


class ColumnScaler(
    _ScalerParams, Estimator, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits centring and scaling parameters for each feature and the label."""

    def _fit(self, dataset: DataFrame) -> ColumnScalerModel:
        label_cols = [
            name for name in dataset.columns if name == self.getOrDefault(self.labelCol)
        ]
        columns = [*(self.getInputCols() or get_feature_columns(dataset)), *label_cols]
        return ColumnScalerModel.of(
            self, fit_scaler(dataset, columns, self.getOrDefault(self.method))
        )


class ColumnScalerModel(_ScalerParams, PersistableModel):
    """Scales the fitted columns in place, without clipping."""

    fitted: Scaler

    def invert(self, name: str, scaled: Column | None = None) -> Column:
        """Inverse-transform column ``name``, or other values on its scale such as predictions, to the original units."""
        return self.fitted[name].invert(named(name) if scaled is None else scaled)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        label_col = self.getOrDefault(self.labelCol)
        scaler = {
            name: scale
            for name, scale in self.fitted.items()
            if name != label_col or label_col in dataset.columns
        }
        return _with_feature_metadata(
            scale_columns(require_columns(dataset, scaler), scaler),
            get_feature_columns(dataset),
        )

    def _save_fitted(self, spark: SparkSession, path: str) -> None:
        write_new_file(spark, f"{path}/scales.json", json.dumps(self.fitted).encode())

    @classmethod
    def _load_fitted(cls, spark: SparkSession, path: str) -> Scaler:
        return {
            name: ScaleParams(*scale)
            for name, scale in json.loads(
                read_file(spark, f"{path}/scales.json")
            ).items()
        }
