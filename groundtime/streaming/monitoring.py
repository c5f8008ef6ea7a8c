"""An append-only prediction log with incrementally updated monthly error metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from groundtime.operators.metrics import PREDICTED, TRUE, with_errors
from groundtime.sources.changelog import AppendLog
from groundtime.sources.stages import save_stage

_METRIC_AGGREGATES = {
    "n_scored": ("bigint", "count(*)"),
    "n_labelled": ("bigint", f"count({TRUE})"),
    "sum_predicted": ("double", f"sum({PREDICTED})"),
    "sum_abs_error": ("double", "sum(abs_error)"),
    "sum_squared_error": ("double", "sum(squared_error)"),
}


def _sum_by_month(totals: DataFrame) -> DataFrame:
    return totals.groupBy("start_month").agg(
        *(F.sum(name).alias(name) for name in _METRIC_AGGREGATES)
    )


class PredictionLog:
    """A ``foreachBatch`` sink for a single stream with columns ``start_month, true_s, predicted_s``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        schema = ", ".join(
            [
                "start_month string",
                *(
                    f"{name} {data_type}"
                    for name, (data_type, _) in _METRIC_AGGREGATES.items()
                ),
            ]
        )
        self._totals = AppendLog(spark, f"{path}/monthly_totals", schema, _sum_by_month)

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch, then commit its totals. Replays of a committed batch are skipped."""
        if batch_id < self._totals.version():
            return
        errors_df = with_errors(
            save_stage(batch_df, f"{self.path}/rows/batch={batch_id}")
        )
        aggregates = (
            expr(sql_expr).alias(name)
            for name, (_, sql_expr) in _METRIC_AGGREGATES.items()
        )
        self._totals.append(errors_df.groupBy("start_month").agg(*aggregates))

    def predictions(self) -> DataFrame:
        """Return the rows of all committed batches."""
        return (
            self.spark.read.parquet(f"{self.path}/rows")
            .filter(col("batch") < self._totals.version())
            .drop("batch")
        )

    def errors(self) -> DataFrame:
        """Return monthly counts, mean prediction, MAE and RMSE without scanning the predictions."""
        return _sum_by_month(self._totals.read()).selectExpr(
            "start_month",
            "n_scored",
            "sum_predicted / n_scored AS mean_predicted_s",
            "n_labelled",
            "try_divide(sum_abs_error, n_labelled) AS mae",
            "sqrt(try_divide(sum_squared_error, n_labelled)) AS rmse",
        )
