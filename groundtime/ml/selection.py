"""Model comparison using k-fold cross-validation and out-of-fold predictions.

Spark's ``CrossValidator`` tunes one estimator, creates uneven folds that depend on partitioning, and keeps only
the metrics. Here, multiple estimators share the same balanced folds and per-fold features, and all predictions are kept.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from threading import Lock

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from groundtime.operators.columns import union_all, union_with_source_label
from groundtime.operators.ordering import with_random_row_number
from groundtime.session import checkpoint, run_concurrently

FOLD, MODEL = "fold", "model"


def assign_folds(
    df: DataFrame, id_cols: Sequence[str], n_folds: int, seed: int
) -> DataFrame:
    """Randomly assign each row to a fold from 1 to ``n_folds``. Fold sizes differ by at most one."""
    if n_folds < 2:
        raise ValueError("Cross-validation needs at least two folds")
    numbered_df = with_random_row_number(df, id_cols, f"folds {seed}", FOLD)
    return numbered_df.withColumn(FOLD, (col(FOLD) % n_folds + 1).cast("int"))


def predict_out_of_fold(
    df: DataFrame,
    n_folds: int,
    encoder: Estimator,
    candidates: Mapping[str, Estimator],
    output_cols: Sequence[str],
) -> DataFrame:
    """For each fold, fit ``encoder`` and then every candidate on the other folds, and score the held-out fold.

    Returns the candidate's name as ``model``, the ``fold``, and the ``output_cols`` of its predictions.
    """
    spark, scoring_lock = df.sparkSession, Lock()

    def predict_fold(fold: int) -> DataFrame:
        train_df, validation_df = (
            df.filter(condition).drop(FOLD)
            for condition in (col(FOLD) != fold, col(FOLD) == fold)
        )
        encoder_model = encoder.fit(train_df)
        train_df, validation_df = (
            checkpoint(encoder_model.transform(split_df))
            for split_df in (train_df, validation_df)
        )

        def fit_and_predict(candidate: Estimator) -> DataFrame:
            model = candidate.fit(train_df)
            # transform() may load the model onto the driver to broadcast it, so run it for one model at a time.
            with scoring_lock:
                scored_df = model.transform(validation_df)
            return checkpoint(scored_df.select(lit(fold).alias(FOLD), *output_cols))

        predictions = run_concurrently(
            spark,
            *(partial(fit_and_predict, candidate) for candidate in candidates.values()),
        )
        return union_with_source_label(
            dict(zip(candidates, predictions, strict=True)), MODEL
        )

    return union_all(
        run_concurrently(
            spark, *(partial(predict_fold, fold) for fold in range(1, n_folds + 1))
        )
    )
