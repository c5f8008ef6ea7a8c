"""Test clustering and permutation importance against NumPy reference implementations."""

from dataclasses import replace
from itertools import permutations

import numpy as np
import pandas as pd
import pytest

from groundtime.ml.backprop import NetworkState, fold, forward
from groundtime.ml.clustering import cluster_rows
from groundtime.ml.network import Network
from groundtime.ml.scaling import ScaleParams
from groundtime.ml.shapley import compute_shapley_values
from groundtime.plans import evaluation, evaluation_sql, explanations
from groundtime.session import create_small_dataframe
from tests.helpers import assert_matches_sql, assert_rows, run_sql


@pytest.fixture(scope="module")
def scored(spark, odd_tables):
    """Return the labelled test rows with their clusters, the scaled inputs, a scoring function and feature names."""
    network = evaluation.load_latest_network(spark, odd_tables)
    pdf = pd.read_parquet(f"{odd_tables}/model_test.parquet").dropna(
        subset="turnaroundtime_s"
    )
    clusters = explanations.cluster_subgroups(spark, odd_tables).toPandas()
    pdf = pdf.merge(clusters, "outer", on="row_id", validate="1:1")
    x = np.column_stack(
        [
            (pdf[name].fillna(0) - centre) / divisor
            for name, (centre, divisor) in network.inputs
        ]
    )
    layers = fold(NetworkState(network.widths, network.to_vector()), network.slopes)

    def score(inputs):
        error = (
            network.label_scale.invert(forward(layers, inputs))
            - pdf.turnaroundtime_s.to_numpy()
        )
        mse = np.mean(error**2)
        return {
            "mse": mse,
            "mae": np.mean(abs(error)),
            "r2": 1 - mse / np.var(pdf.turnaroundtime_s),
        }

    return pdf, x, score, network.feature_names


def test_cluster_inertia_is_close_to_best_of_ten_kmeans_runs(scored):
    pdf, x, _, _ = scored
    centroids = pd.DataFrame(x).groupby(pdf.cluster).mean().to_numpy()
    distances = ((x[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        set(pdf.cluster) == set(range(7))
        and (distances.argmin(axis=1) == pdf.cluster).mean() > 0.9
    )
    assert list(pdf.sq_distance) == pytest.approx(
        list(distances[pdf.index, pdf.cluster])
    )

    def compute_lloyd_inertia(seed):
        means = np.random.default_rng(seed).permutation(x)[:7]
        for _ in range(40):
            sq_distances = ((x[:, None] - means) ** 2).sum(axis=2)
            means = (
                pd.DataFrame(x).groupby(sq_distances.argmin(axis=1)).mean().to_numpy()
            )
        return sq_distances.min(axis=1).sum()

    assert pdf.sq_distance.sum() < 1.25 * min(map(compute_lloyd_inertia, range(10)))


@pytest.mark.parametrize("n_points", [0, 1, 3])
def test_fewer_points_than_clusters(spark, n_points):
    df = spark.range(4 * n_points).selectExpr("array(double(id DIV 4), 1D) AS features")
    clusters = cluster_rows(df)
    assert_rows(clusters.centres.drop("cluster", "centre"), [(4,)] * n_points)
    assert_rows(clusters.with_distance().select("sq_distance"), [(0.0,)] * 4 * n_points)


@pytest.mark.parametrize(
    "job", [explanations.permutation_importance, explanations.conditional_importance]
)
def test_importances_match_repeated_numpy_permutations(spark, odd_tables, scored, job):
    pdf, x, score, feature_names = scored
    groups = pdf.cluster.to_numpy() * (job is explanations.conditional_importance)
    rng, baseline = np.random.default_rng(0), score(x)

    def score_permuted(column):
        permuted = x.copy()
        for group in set(groups):
            permuted[groups == group, column] = rng.permutation(
                x[groups == group, column]
            )
        return score(permuted)

    samples = {
        name: pd.DataFrame([score_permuted(column) for _ in range(150)])
        for column, name in enumerate(feature_names)
    }
    actual = job(spark, odd_tables).toPandas()
    assert len(actual) == 3 * len(feature_names)
    for row in actual.itertuples():
        deltas = samples[row.feature][row.metric] - baseline[row.metric]
        assert row.baseline == pytest.approx(baseline[row.metric])
        # The network ignores some inputs; their deltas are 0 apart from rounding error due to summation order.
        tolerance = 1e-12 * abs(row.baseline)
        assert abs(row.mean_delta - deltas.mean()) < 1.5 * deltas.std() + tolerance
        assert (
            0.2 * deltas.std() - tolerance
            < row.std_delta
            < 2.5 * deltas.std() + tolerance
        )
    assert set(actual[actual.importance_rank == 1].feature) == {"seats"}


def test_importance_study_ranks_seats_above_timestamp_seconds(
    spark, odd_tables, tmp_path
):
    ranked = explanations.network_importance_study(
        spark, odd_tables, output_dir=str(tmp_path)
    )
    deltas = (
        ranked.toPandas().set_index("feature").sort_values("importance_rank").mean_delta
    )
    assert len(deltas) == 29 and deltas.is_monotonic_decreasing
    assert deltas["seats"] > max(0, deltas.filter(like="second").max())
    test_metrics = (
        pd.read_parquet(tmp_path / "reports/network/metrics")
        .set_index("split")
        .loc["test"]
    )
    assert (
        ranked.first().baseline_mse == pytest.approx(test_metrics.mse)
        and test_metrics.r2 > 0.5
    )


def test_legacy_importances_use_scaled_units_and_invert_r2_ranking(spark, odd_tables):
    actual = explanations.permutation_importance_literal(
        spark, odd_tables, full_batches_of=64
    ).toPandas()
    seats = actual[actual.feature == "seats"].set_index("metric")
    assert seats.importance_rank.to_dict() == {
        "mae": 1,
        "mse": 1,
        "r2": actual.feature.nunique(),
    }
    errors = (
        run_sql(evaluation_sql.SCORED_ROWS, odd_tables)
        .to_pandas()
        .dropna(subset="true_s")
    )
    errors = errors[errors.split == "test"].sort_values("row_id")
    errors = errors[: len(errors) // 64 * 64]
    assert seats.baseline["mae"] == pytest.approx(
        (errors.abs_error / errors.label_divisor).mean()
    )


def test_conditional_importance_of_seats_is_below_marginal_importance(
    spark, medium_tables
):
    marginal, conditional = (
        job(spark, medium_tables, metrics=["mae"])
        .where("feature = 'seats'")
        .first()
        .mean_delta
        for job in (
            explanations.permutation_importance,
            explanations.conditional_importance,
        )
    )
    assert 0 < conditional < marginal


def test_shapley_values_equal_mean_marginal_contribution_over_all_permutations(spark):
    scales = {
        "a": ScaleParams(1.0, 2.0),
        "b": ScaleParams(),
        "c": ScaleParams(5.0, 1.0),
        "again": ScaleParams(),
    }
    network = Network.untrained(
        scales, ScaleParams(100.0, 10.0), [6, 4], [0.01, 0.0], seed=3
    )
    network = replace(
        network, inputs=[*network.inputs[:3], ("a", ScaleParams(-1.0, 3.0))]
    )
    layers = fold(NetworkState(network.widths, network.to_vector()), network.slopes)

    def predict(row, coalition):
        x = [
            (row[name] - centre) / divisor if name in coalition else 0
            for name, (centre, divisor) in network.inputs
        ]
        return float(
            network.label_scale.invert(forward(layers, np.array([x], float))[0])
        )

    expected = []
    for row_id, row in enumerate([{"a": 3, "b": -2, "c": 5}, {"a": 0, "b": 0, "c": 7}]):
        for name in "abc":
            coalitions = [order[: order.index(name)] for order in permutations("abc")]
            contribution = float(
                np.mean(
                    [
                        predict(row, (*coalition, name)) - predict(row, coalition)
                        for coalition in coalitions
                    ]
                )
            )
            expected.append(
                (row_id, name, contribution, predict(row, ""), predict(row, "abc"))
            )
    df = create_small_dataframe(
        spark,
        [(0, 3, -2, 5), (1, None, float("nan"), 7)],
        "id int, a double, b double, c double",
    )
    assert_rows(compute_shapley_values(network, df).drop("a", "b", "c"), expected)
    with pytest.raises(ValueError, match="3 features"):
        compute_shapley_values(network, df, max_features=2)


def test_base_value_and_shapley_contributions_sum_to_prediction(spark, odd_tables):
    totals = (
        explanations.shapley_contributions(spark, odd_tables)
        .groupBy("row_id", "base_s")
        .sum("contribution_s")
    )
    reconstructed = totals.selectExpr(
        "row_id", "base_s + `sum(contribution_s)` AS predicted_s"
    )
    assert_matches_sql(reconstructed, evaluation_sql.TEST_PREDICTIONS, odd_tables)
