"""Jobs for model selection and for scoring with the best model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from groundtime.ml.feature_stages import ColumnScaler, FeatureEncoder
from groundtime.ml.preparation import SPLIT, TARGET, PreprocessingConfig
from groundtime.ml.regressors import ForestRegressor, MeanRegressor, NetworkRegressor
from groundtime.ml.selection import FOLD, MODEL, predict_out_of_fold, assign_folds
from groundtime.operators.columns import union_with_source_label
from groundtime.operators.metrics import PREDICTED, TRUE, regression_metrics
from groundtime.operators.shuffling import DEFAULT_SEED
from groundtime.plans.features import trim_and_filter_splits
from groundtime.plans.forests import LARGE_FOREST, WITHOUT_END_TIME
from groundtime.plans.samples import IS_TEST, IS_TRAIN, read_combined_splits
from groundtime.session import (
    checkpoint,
    resolve_output_dir,
    create_small_dataframe,
    make_timestamped_name,
)
from groundtime.sources.catalog import MODEL_TEST, ROW_ID
from groundtime.sources.files import find_latest_version
from groundtime.sources.stages import save_stage
from groundtime.sources.versions import COMPLETE_MARKER, replacing

_PREDICTION_COLUMN_TYPES = {
    MODEL: "string",
    SPLIT: "string",
    ROW_ID: "bigint",
    FOLD: "int",
    TRUE: "double",
    PREDICTED: "double",
}


def build_candidate(name: str, **params: Any) -> Estimator:
    """Build the named built-in estimator, including any feature scaling. It expects encoded features."""
    if name == "forest":
        return Pipeline(
            stages=[
                ColumnScaler(),
                ForestRegressor(**{"maxDepth": LARGE_FOREST.max_depth} | params),
            ]
        )
    if name in (
        regressor_classes := {"mean": MeanRegressor, "network": NetworkRegressor}
    ):
        return regressor_classes[name](**params)
    raise ValueError(f"Unknown model {name!r}; choose forest, mean or network")


def cross_validate_models(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    models: Sequence[str] | Mapping[str, Estimator] = ("forest", "mean", "network"),
    params: Mapping[str, Mapping[str, Any]] | None = None,
    n_folds: int = 3,
    seed: int = DEFAULT_SEED,
    preparation: PreprocessingConfig = WITHOUT_END_TIME,
) -> DataFrame:
    """Select the best model by cross-validation on the train split, then refit, save and evaluate it.

    ``models`` is either a list of built-in model names, with ``params`` such as ``{"forest": {"numTrees": 50}}``,
    or a mapping of names to custom estimators. All models use the same folds. Encoding, feature selection and
    scaling are fitted without the held-out fold. The model with the lowest MSE is selected, with ties broken by name.

    Returns every model's out-of-fold predictions and the best model's test predictions, or an empty DataFrame if
    there are fewer training rows than folds. The best model is saved as a single ``PipelineModel`` that accepts
    raw rows, and the metrics are written under ``reports/selection``.
    """
    if not isinstance(models, Mapping):
        models = {
            name: build_candidate(name, **(params or {}).get(name, {}))
            for name in models
        }
    run_dir = resolve_output_dir(spark, output_dir)
    splits_df = trim_and_filter_splits(
        read_combined_splits(spark, data_dir), preparation
    )
    train_df = checkpoint(
        assign_folds(splits_df.filter(IS_TRAIN), [ROW_ID], n_folds, seed)
    )
    if train_df.count() < n_folds:
        return create_small_dataframe(
            spark, [], ", ".join(map(" ".join, _PREDICTION_COLUMN_TYPES.items()))
        )

    encoder = FeatureEncoder(
        leaveOut=preparation.leave_out, minFilled=preparation.min_filled
    )
    out_of_fold_df = predict_out_of_fold(
        train_df, n_folds, encoder, models, [ROW_ID, TARGET, PREDICTED]
    )
    best_model_name = (
        regression_metrics(out_of_fold_df, [MODEL], true=TARGET)
        .orderBy("mse", MODEL)
        .first()[MODEL]
    )
    with replacing(spark, f"{run_dir}/{make_timestamped_name('pipeline')}") as path:
        Pipeline(stages=[encoder, models[best_model_name]]).fit(
            train_df.drop(FOLD)
        ).save(path)
    scored_test_df = (
        PipelineModel.load(path)
        .transform(splits_df.filter(IS_TEST))
        .withColumn(MODEL, lit(best_model_name))
    )

    combined_df = union_with_source_label(
        {
            "train": out_of_fold_df,
            "test": scored_test_df.select(MODEL, ROW_ID, TARGET, PREDICTED),
        },
        SPLIT,
    )
    predictions_df = combined_df.withColumn(TRUE, col(TARGET).cast("double")).select(
        *_PREDICTION_COLUMN_TYPES
    )
    saved_df = save_stage(predictions_df, f"{run_dir}/reports/selection/predictions")
    save_stage(
        regression_metrics(saved_df, [MODEL, SPLIT, FOLD]),
        f"{run_dir}/reports/selection/metrics",
    )
    return saved_df


def score_with_pipeline(
    spark: SparkSession, data_dir: str, model_dir: str
) -> DataFrame:
    """Score every raw test row, labelled or not, with the latest pipeline saved by cross-validation."""
    model = PipelineModel.load(
        find_latest_version(spark, model_dir, "pipeline", COMPLETE_MARKER)
    )
    return model.transform(MODEL_TEST.read(spark, data_dir)).select(ROW_ID, PREDICTED)
