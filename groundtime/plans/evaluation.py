"""Jobs that score rows with a saved network and report evaluation metrics."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    inline,
    lit,
    row_number,
    struct,
)

from groundtime.ml.network import Network
from groundtime.ml.preparation import SPLIT, TARGET
from groundtime.operators import metrics
from groundtime.operators.columns import fill_missing, union_all
from groundtime.operators.metrics import METRICS, PREDICTED, TRUE
from groundtime.operators.ordering import head_rows, with_row_number
from groundtime.operators.rows import drop_null_rows
from groundtime.plans.samples import read_combined_splits
from groundtime.session import resolve_output_dir, create_small_dataframe
from groundtime.sources.catalog import MODEL_TEST, ROW_ID, SAVED_NETWORKS
from groundtime.sources.stages import save_stage

_NETWORKS_PER_PASS = 16


def load_latest_network(spark: SparkSession, data_dir: str) -> Network:
    """Load the saved network with the highest id."""
    return Network.newest(SAVED_NETWORKS.read(spark, data_dir))


def filter_labelled(df: DataFrame) -> DataFrame:
    """Drop rows with a missing target and add the target as the double column ``true_s``."""
    return drop_null_rows(df, [TARGET]).withColumn(TRUE, col(TARGET).cast("double"))


def save_report(predictions_df: DataFrame, by: str, folder: str) -> DataFrame:
    """Write the predictions and their metrics, grouped on ``by``, to ``folder`` and return the saved predictions."""
    saved_df = save_stage(predictions_df, f"{folder}/predictions")
    save_stage(metrics.regression_metrics(saved_df, [by]), f"{folder}/metrics")
    return saved_df


def _score_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_latest_network(spark, data_dir).transform(
        filter_labelled(read_combined_splits(spark, data_dir))
    )


def _score_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_latest_network(spark, data_dir).transform(
        filter_labelled(MODEL_TEST.read(spark, data_dir))
    )


def score_saved_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the turnaround time of every test row with the latest saved network."""
    return (
        load_latest_network(spark, data_dir)
        .transform(MODEL_TEST.read(spark, data_dir))
        .select(ROW_ID, PREDICTED)
    )


def validation_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return the target, prediction and errors for each labelled row, and save them with per-split metrics."""
    errors_df = metrics.with_errors(
        _score_splits(spark, data_dir).select(SPLIT, ROW_ID, TRUE, PREDICTED)
    )
    return save_report(
        errors_df, SPLIT, f"{resolve_output_dir(spark, output_dir)}/reports/validation"
    )


def regression_metrics(
    spark: SparkSession, data_dir: str, *, names: Sequence[str] = METRICS
) -> DataFrame:
    """Compute the latest network's regression metrics per split, optionally limited to ``names``."""
    return metrics.regression_metrics(_score_splits(spark, data_dir), [SPLIT], names)


def r2_within_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute R2 per split over the rows whose target is below the split's maximum prediction."""
    r2_df = metrics.r2_within_range(_score_splits(spark, data_dir), [SPLIT])
    return r2_df.withColumnRenamed("max_predicted", "max_predicted_s")


def mean_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest network's MSE and Huber losses per split, in the scaled units used for training."""
    network = load_latest_network(spark, data_dir)
    scaled_error = (col(PREDICTED) - col(TRUE)) / network.label_scale.divisor
    deltas = {"mse_loss": None, "huber_half": 0.5, "huber_one": 1.0}
    scored_df = network.transform(
        filter_labelled(read_combined_splits(spark, data_dir))
    )
    return scored_df.groupBy(SPLIT).agg(
        *(
            metrics.mean_loss(scaled_error, delta).alias(name)
            for name, delta in deltas.items()
        )
    )


def prediction_curve(
    spark: SparkSession, data_dir: str, *, n_samples: int | None = None
) -> DataFrame:
    """Build the data for actual vs. predicted plots, with test rows numbered by target value and by id.

    ``n_samples`` limits the result to that many rows with the lowest ids.
    """
    scored_df = _score_test(spark, data_dir).select(ROW_ID, TRUE, PREDICTED)
    numbered_df = with_row_number(
        scored_df if n_samples is None else head_rows(scored_df, [ROW_ID], n_samples),
        [ROW_ID],
        "row_pos",
    )
    return with_row_number(numbered_df, [TRUE, ROW_ID], "sorted_pos").select(
        ROW_ID, "sorted_pos", "row_pos", TRUE, PREDICTED
    )


def error_table_head(
    spark: SparkSession, data_dir: str, *, n_rows: int = 5
) -> DataFrame:
    """Preview the first rows of the test error table. Only those rows are scored."""
    head_df = head_rows(
        filter_labelled(MODEL_TEST.read(spark, data_dir)), [ROW_ID], n_rows
    )
    scored_df = load_latest_network(spark, data_dir).transform(head_df)
    return metrics.with_errors(scored_df).select(ROW_ID, TRUE, PREDICTED, "abs_error")


def compare_saved_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all saved networks on the test set and rank them by MAE. Their architectures may differ."""
    test_df = filter_labelled(MODEL_TEST.read(spark, data_dir))
    scored_dfs = [
        create_small_dataframe(
            spark, [], f"network_id bigint, {PREDICTED} double, {TRUE} double"
        )
    ]
    for network_batch in batched(
        Network.each(SAVED_NETWORKS.read(spark, data_dir)), _NETWORKS_PER_PASS
    ):
        prediction_structs = (
            struct(
                lit(network_id).alias("network_id"),
                net.prediction(net.scaled_inputs(test_df)).alias(PREDICTED),
            )
            for network_id, net in network_batch
        )
        scored_dfs.append(test_df.select(inline(array(*prediction_structs)), TRUE))
    metrics_df = metrics.regression_metrics(
        union_all(scored_dfs), ["network_id"], ("mae", "rmse", "r2")
    )
    return metrics_df.withColumn(
        "mae_rank", row_number().over(Window.orderBy("mae", desc("network_id")))
    )


def errors_by_flight_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest network's test bias, MAE and RMSE by flight type, haul type and flight class."""
    group_cols = ["flight_type", "haul_type", "flight_class"]
    return (
        fill_missing(_score_test(spark, data_dir), group_cols)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n_rows"),
            avg(TRUE).alias("mean_true_s"),
            avg(col(PREDICTED) - col(TRUE)).alias("bias_s"),
            *metrics.metric_columns(("mae", "rmse")),
        )
    )
