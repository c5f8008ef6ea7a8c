"""Tests for the ``pyspark.ml`` feature stages, regressors and model selection."""

from typing import ClassVar

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder

from groundtime.ml.feature_stages import (
    ColumnScaler,
    FeatureEncoder,
    get_feature_columns,
)
from groundtime.ml.regressors import ForestRegressor, MeanRegressor, NetworkRegressor
from groundtime.ml.selection import assign_folds
from groundtime.plans import features, samples_sql, tuning
from groundtime.plans.samples import (
    IS_TRAIN,
    read_combined_splits,
    trim_target_outliers,
)
from groundtime.sources.catalog import MODEL_TEST, MODEL_TRAIN
from tests.helpers import assert_rows, link_tables, r2, run_sql

EVALUATOR_PARAMS = {"labelCol": "y", "predictionCol": "predicted_s"}


@pytest.fixture
def waves(spark):
    df = spark.range(900).selectExpr(
        "id AS row_id", "sin(id) AS a", "cos(7 * id) AS `b.c`", "'x' AS note"
    )
    return df.selectExpr(
        "*", "if(row_id = 5, NULL, 1000 + 400 * a + 200 * abs(`b.c`)) AS y"
    )


def test_reloaded_pipeline_matches_saved_transforms(spark, odd_tables, tmp_path):
    Pipeline(stages=[FeatureEncoder(), ColumnScaler(method="standard")]).save(
        str(tmp_path / "unfitted")
    )
    train = trim_target_outliers(read_combined_splits(spark, odd_tables)).where(
        IS_TRAIN
    )
    Pipeline.load(str(tmp_path / "unfitted")).fit(train).save(str(tmp_path / "fitted"))

    model = PipelineModel.load(str(tmp_path / "fitted"))
    test = MODEL_TEST.read(spark, odd_tables)
    transformed = model.transform(test).withColumn(
        "restored_s", model.stages[1].invert("tt_s")
    )
    expected = features.apply_saved_transforms(spark, odd_tables).drop(
        "gust_kts", "snow_depth_cm"
    )
    assert_rows(transformed.drop("turnaroundtime_s"), expected)
    assert (
        get_feature_columns(model.transform(test.drop("turnaroundtime_s")))
        == expected.columns[2:-1]
    )


def test_passthrough_columns_are_excluded_from_features(spark, tiny_tables):
    train = MODEL_TRAIN.read(spark, tiny_tables).selectExpr(
        "*", "1 AS weight", f"0.5D AS {CrossValidator().uid}_rand"
    )
    encoded = (
        FeatureEncoder(passThrough=["weight"], leaveOut=["seats"], minFilled=0)
        .fit(train)
        .transform(train)
    )
    assert len(get_feature_columns(encoded)) == 30 and "seats" not in encoded.columns
    assert set(encoded.columns) - set(get_feature_columns(encoded)) == {
        "row_id",
        "turnaroundtime_s",
        "tt_s",
        "weight",
    }


@pytest.mark.parametrize(
    "regressor, params, tuned, values",
    [
        (ForestRegressor, {"numTrees": 4}, "maxDepth", [1, 30]),
        (
            NetworkRegressor,
            {"layers": [16, 8], "dropout": [], "maxIter": 4},
            "stepSize",
            [1e-6, 0.03],
        ),
    ],
    ids=["forest", "network"],
)
def test_regressor_supports_cross_validator_and_reloads_with_same_predictions(
    waves, tmp_path, regressor, params, tuned, values
):
    estimator = regressor(inputCols=["a", "b.c"], labelCol="y", **params)
    grid = ParamGridBuilder().addGrid(estimator.getParam(tuned), values).build()
    validator = CrossValidator(
        estimator=estimator,
        estimatorParamMaps=grid,
        evaluator=RegressionEvaluator(**EVALUATOR_PARAMS),
        numFolds=2,
        parallelism=2,
    )
    cv_model = validator.fit(waves.where("y IS NOT NULL"))
    assert cv_model.avgMetrics[1] < cv_model.avgMetrics[0] / 2

    cv_model.save(str(tmp_path / "best"))
    loaded = CrossValidatorModel.load(str(tmp_path / "best"))
    assert_rows(loaded.transform(waves), cv_model.transform(waves))
    assert loaded.transform(loaded.transform(waves.drop("y"))).columns == [
        "row_id",
        "a",
        "b.c",
        "note",
        "predicted_s",
    ]
    with pytest.raises(ValueError, match="b.c"):
        loaded.transform(waves.drop("b.c"))


def test_forest_predictions_match_for_vector_and_column_inputs(waves):
    df = waves.withColumnRenamed("b.c", "b")
    forest = ForestRegressor(labelCol="y", predictionCol="guess", numTrees=3)
    vector_model = Pipeline(
        stages=[VectorAssembler(inputCols=["a", "b"], outputCol="features"), forest]
    ).fit(df)
    column_model = forest.fit(df.repartition(3), {forest.inputCols: ["a", "b"]})
    assert_rows(vector_model.transform(df).drop("features"), column_model.transform(df))
    assert column_model.featureImportances["a"] > 0.9
    with pytest.raises(ValueError, match="no labelled rows"):
        forest.fit(df.where("row_id = 5"))


def test_folds_are_balanced_and_deterministic_for_a_seed(spark):
    df = spark.range(1000)
    folds = assign_folds(df, ["id"], 3, seed=1)
    assert_rows(folds.groupBy("fold").count(), [(1, 334), (2, 333), (3, 333)])
    assert_rows(assign_folds(df.repartition(5), ["id"], 3, seed=1), folds)
    assert 250 < assign_folds(df, ["id"], 3, seed=2).intersect(folds).count() < 420


def test_selects_refits_and_saves_best_model(spark, odd_tables, tmp_path):
    predictions = tuning.cross_validate_models(
        spark, odd_tables, output_dir=str(tmp_path)
    ).toPandas()
    (_, test), (_, train) = predictions.groupby("split")
    (_, test_targets), (_, train_targets) = (
        run_sql(samples_sql.TRIMMED_TARGETS, odd_tables).to_pandas().groupby("split")
    )
    assert train.groupby("row_id").fold.nunique().max() == 1 and test.fold.isna().all()
    scores = {}
    for name, group in train.groupby("model"):
        assert sorted(zip(group.row_id, group.true_s)) == sorted(
            zip(train_targets.row_id, train_targets.tt_s)
        )
        scores[name] = r2(group)
    assert (
        0.5 < scores["forest"] < 0.92
        and 0.5 < scores["network"] < 0.92
        and 0.5 < r2(test) < 0.92
    )
    assert set(test.model) == {max(scores, key=scores.get)} and sorted(
        test.row_id
    ) == sorted(test_targets.row_id)
    for fold, group in train[train.model == "mean"].groupby("fold"):
        assert group.predicted_s.to_numpy() == pytest.approx(
            train.true_s[train.fold != fold].mean()
        )

    metrics = pd.read_parquet(tmp_path / "reports/selection/metrics")
    assert len(metrics) == 10 and metrics.r2[
        metrics.split == "test"
    ].item() == pytest.approx(r2(test))
    test_only_dir = link_tables(odd_tables, tmp_path / "in", without=("model_train",))
    merged = test.merge(
        tuning.score_with_pipeline(spark, test_only_dir, str(tmp_path)).toPandas(),
        on="row_id",
    )
    assert list(merged.predicted_s_x) == pytest.approx(list(merged.predicted_s_y))


def test_label_encoding_excludes_validation_fold_and_ties_break_by_model_name(
    spark, tiny_tables
):
    class SpyRegressor(MeanRegressor):
        codes: ClassVar[list] = []

        def _fit(self, dataset):
            self.codes.append(sorted({row.callsign for row in dataset.collect()}))
            return super()._fit(dataset)

    predictions = tuning.cross_validate_models(
        spark,
        tiny_tables,
        models={"b": SpyRegressor(), "a": MeanRegressor()},
        n_folds=2,
    )
    assert_rows(
        predictions.where("split = 'test'").select("model").distinct(), [("a",)]
    )
    assert len(SpyRegressor.codes) == 2 and all(
        codes == list(range(len(codes))) for codes in SpyRegressor.codes
    )


def test_fewer_train_rows_than_folds_returns_empty_result(spark, tiny_tables, tmp_path):
    input_dir = link_tables(tiny_tables, tmp_path / "in", without=("model_train",))
    pq.write_table(
        pq.read_table(f"{tiny_tables}/model_train.parquet")[:2],
        f"{input_dir}/model_train.parquet",
    )
    assert_rows(tuning.cross_validate_models(spark, input_dir), [])
    with pytest.raises(ValueError, match="Unknown model"):
        tuning.cross_validate_models(spark, input_dir, models=["boosting"])
