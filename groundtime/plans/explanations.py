"""Model explainability jobs: permutation importance, subgroup clustering and Shapley values."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from groundtime.ml import FEATURES_COL, importance
from groundtime.ml.clustering import DEFAULT_CLUSTERS, cluster_rows
from groundtime.ml.network import (
    DEFAULT_ARCHITECTURE,
    LEAKY_RELU,
    RELU,
    Architecture,
    Network,
)
from groundtime.ml.preparation import DEFAULT_PREPROCESSING, TARGET, PreprocessingConfig
from groundtime.ml.scaling import ScaleParams, scale_columns
from groundtime.ml.shapley import compute_shapley_values
from groundtime.ml.training import STANDARD_TRAINING, Training
from groundtime.operators.metrics import PREDICTED, normalise_metric_names
from groundtime.operators.shuffling import DEFAULT_SEED, assign_batches
from groundtime.plans.evaluation import filter_labelled, load_latest_network
from groundtime.plans.networks import PreparedRows, save_and_validate
from groundtime.plans.samples import IS_TEST, read_combined_splits
from groundtime.session import (
    run_concurrently,
    resolve_output_dir,
    make_timestamped_name,
)
from groundtime.sources.catalog import MODEL_TEST, ROW_ID
from groundtime.sources.stages import save_stage

STUDY_ARCHITECTURE = replace(
    DEFAULT_ARCHITECTURE, slopes=(LEAKY_RELU, RELU, LEAKY_RELU, LEAKY_RELU)
)
STUDY_TRAINING = Training(
    replace(STANDARD_TRAINING.optimisation, huber_delta=1.0), max_epochs=50, patience=6
)


def _with_inputs(df: DataFrame, network: Network) -> DataFrame:
    return filter_labelled(df).withColumn(FEATURES_COL, network.scaled_inputs(df))


def compute_network_importances(
    df: DataFrame, network: Network, **options
) -> DataFrame:
    """Compute the permutation importance of a network's features. ``df`` must hold unscaled feature values."""
    features_df = _with_inputs(df, network)
    return importance.permutation_importance(
        features_df, [ROW_ID], network.feature_names, network.predict, **options
    )


def cluster_subgroups(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    n_clusters: int = DEFAULT_CLUSTERS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster the labelled test rows on the latest network's scaled features and save the centroids."""
    features_df = _with_inputs(
        MODEL_TEST.read(spark, data_dir), load_latest_network(spark, data_dir)
    )
    clusters = cluster_rows(features_df.select(ROW_ID, FEATURES_COL), n_clusters, seed)
    centroids_df = save_stage(
        clusters.centres, f"{resolve_output_dir(spark, output_dir)}/cluster_centres"
    )
    return clusters._replace(centres=centroids_df).with_distance().drop(FEATURES_COL)


def permutation_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    metrics: Sequence[str] = ("mse", "mae", "r2"),
    repeats: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Measure how much the latest network's test metrics degrade when each feature is permuted across all rows."""
    test_df = MODEL_TEST.read(spark, data_dir)
    network = load_latest_network(spark, data_dir)
    return compute_network_importances(
        test_df, network, metrics=metrics, repeats=repeats, seed=seed
    )


def permutation_importance_literal(
    spark: SparkSession,
    data_dir: str,
    *,
    full_batches_of: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute permutation importance with the legacy behaviour: in scaled units and ranked by signed delta.

    Under R2, this ranks important features last. Setting ``full_batches_of`` also drops the test rows in an
    incomplete final batch.
    """
    test_df = filter_labelled(MODEL_TEST.read(spark, data_dir))
    network = load_latest_network(spark, data_dir)
    if full_batches_of:
        test_df = assign_batches(
            test_df, [ROW_ID], full_batches_of, shuffle=False, drop_last=True
        )
    scaled_df = scale_columns(test_df, {TARGET: network.label_scale})
    return compute_network_importances(
        scaled_df,
        replace(network, label_scale=ScaleParams()),
        seed=seed,
        rank_by="delta",
    )


def conditional_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    metrics: Sequence[str] = ("mse", "mae", "r2"),
    method: str = "subgroup",
    repeats: int = 10,
    n_clusters: int = DEFAULT_CLUSTERS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute conditional permutation importance by permuting features within clusters of similar rows."""
    test_df = MODEL_TEST.read(spark, data_dir)
    network = load_latest_network(spark, data_dir)
    options = {
        "metrics": metrics,
        "method": method,
        "repeats": repeats,
        "n_clusters": n_clusters,
        "seed": seed,
    }
    return compute_network_importances(test_df, network, **options)


def network_importance_study(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    architecture: Architecture = STUDY_ARCHITECTURE,
    training: Training = STUDY_TRAINING,
    preparation: PreprocessingConfig = DEFAULT_PREPROCESSING,
    metric: str = "mse",
    method: str = "subgroup",
    repeats: int = 10,
    n_clusters: int = DEFAULT_CLUSTERS,
) -> DataFrame:
    """Preprocess the data, train and validate a network, and rank all features by permutation importance."""
    [metric], method = normalise_metric_names(metric), importance.method_name(method)
    options = {
        "metrics": [metric],
        "method": method,
        "repeats": repeats,
        "n_clusters": n_clusters,
    }
    output_path = resolve_output_dir(spark, output_dir)
    dataset = PreparedRows.of_splits(read_combined_splits(spark, data_dir), preparation)
    training_result = dataset.train(architecture, training)
    importances_df, _ = run_concurrently(
        spark,
        lambda: compute_network_importances(
            dataset.rows.filter(IS_TEST), training_result.network, **options
        ),
        lambda: save_and_validate(dataset, output_path, training_result),
    )
    importances_df = importances_df.drop("metric").withColumnRenamed(
        "baseline", f"baseline_{metric}"
    )
    return save_stage(
        importances_df, f"{output_path}/{make_timestamped_name('importances')}"
    )


def shapley_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's Shapley value, in seconds, for the latest network's prediction on every test row."""
    shapley_df = compute_shapley_values(
        load_latest_network(spark, data_dir), MODEL_TEST.read(spark, data_dir)
    )
    return shapley_df.select(ROW_ID, "feature", "contribution_s", "base_s", PREDICTED)
