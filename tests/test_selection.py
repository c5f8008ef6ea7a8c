"""Tests for driver resource usage during cross-validation."""

import time
from types import SimpleNamespace

from groundtime.ml.selection import predict_out_of_fold


def test_only_one_model_at_a_time_is_loaded_for_scoring(spark):
    in_flight, concurrency_counts = [], []

    def load_and_score(fold_df):
        in_flight.append(fold_df)
        time.sleep(0.3)
        concurrency_counts.append(len(in_flight))
        return in_flight.pop()

    def make_stub_estimator(transform):
        return SimpleNamespace(fit=lambda _: SimpleNamespace(transform=transform))

    df = spark.range(10, numPartitions=1).selectExpr("id", "int(id % 2 + 1) AS fold")
    candidates = dict.fromkeys("ab", make_stub_estimator(load_and_score))
    assert (
        predict_out_of_fold(
            df, 2, make_stub_estimator(lambda x: x), candidates, ["id"]
        ).count()
        == 20
    )
    assert concurrency_counts == [1] * 4
