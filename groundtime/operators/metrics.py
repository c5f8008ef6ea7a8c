"""Regression metrics, computed as aggregates over true and predicted values."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from groundtime.operators.lookup import LookupTable
from groundtime.session import checkpoint

TRUE, PREDICTED = "true_s", "predicted_s"
METRICS = ("mae", "mse", "rmse", "r2")


def normalise_metric_names(names: str | Iterable[str]) -> list[str]:
    """Return the metric names as a lowercase list, or raise ``ValueError`` for an unknown metric."""
    names = [name.lower() for name in ([names] if isinstance(names, str) else names)]
    if unknown := [name for name in names if name not in METRICS]:
        raise ValueError(
            f"Unknown metric {unknown[0]!r}; choose from {', '.join(METRICS)}"
        )
    return names


def metric(name: str, true: Column, predicted: Column) -> Column:
    """Return the aggregate expression for one metric, ignoring rows with a null true value.

    R2 is null for fewer than two rows. If the true value is constant, R2 is 1 for a perfect fit and
    0 otherwise.
    """
    [name] = normalise_metric_names(name)
    error = predicted - true
    if name == "mae":
        return avg(F.abs(error))
    mse = avg(error * error)
    if name != "r2":
        return mse if name == "mse" else sqrt(mse)
    return (
        when(count(true) < 2, None)
        .when(F.min(true) == F.max(true), (mse == 0).cast("double"))
        .otherwise(1 - try_divide(mse, var_pop(true)))
    )


def metric_columns(
    names: str | Iterable[str] = METRICS, true: str = TRUE, predicted: str = PREDICTED
) -> list[Column]:
    """Return one aggregate expression per metric, aliased to the metric's name."""
    return [
        metric(name, col(true), col(predicted)).alias(name)
        for name in normalise_metric_names(names)
    ]


def regression_metrics(
    df: DataFrame,
    group_by: Sequence[str] = (),
    names: str | Iterable[str] = METRICS,
    *,
    true: str = TRUE,
    predicted: str = PREDICTED,
) -> DataFrame:
    """Return ``n_rows`` and the requested metrics per group, in a single pass."""
    return df.groupBy(*group_by).agg(
        count(true).alias("n_rows"), *metric_columns(names, true, predicted)
    )


def with_errors(
    df: DataFrame, true: str = TRUE, predicted: str = PREDICTED
) -> DataFrame:
    """Add each row's ``abs_error`` and ``squared_error``."""
    error = col(predicted) - col(true)
    return df.withColumns({"abs_error": F.abs(error), "squared_error": error * error})


def mean_loss(error: Column, huber_delta: float | None = None) -> Column:
    """Return the mean squared error, or the mean Huber loss if ``huber_delta`` is given."""
    if huber_delta is None:
        return avg(error * error)
    abs_error = F.abs(error)
    return avg(
        when(abs_error <= huber_delta, abs_error * abs_error / 2).otherwise(
            (abs_error - huber_delta / 2) * huber_delta
        )
    )


def r2_within_range(
    df: DataFrame,
    group_by: Sequence[str] = (),
    true: str = TRUE,
    predicted: str = PREDICTED,
) -> DataFrame:
    """Compute R2 per group over only the rows whose true value is below the group's maximum prediction.

    Returns ``max_predicted, n_rows, n_within, r2_within``. The input is checkpointed because it is
    read twice and predictions are expensive to recompute.
    """
    scored_df = checkpoint(df.select(*group_by, true, predicted))
    group = struct(lit(0).alias("_all"), *group_by)
    max_lookup = LookupTable.of(
        scored_df.groupBy(group.alias("group")).agg(F.max(predicted).alias("highest")),
        "group",
    )
    true_in_range = when(col(true) < col("max_predicted"), col(true))
    return (
        max_lookup.attach(
            scored_df, group, {"max_predicted": "highest"}, spread_by=[true, predicted]
        )
        .groupBy(*group_by, "max_predicted")
        .agg(
            count("*").alias("n_rows"),
            count(true_in_range).alias("n_within"),
            metric("r2", true_in_range, col(predicted)).alias("r2_within"),
        )
    )
