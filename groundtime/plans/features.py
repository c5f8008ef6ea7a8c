"""Feature engineering jobs that encode and scale the labelled turnarounds."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit, when

from groundtime.functions.values import nan_to_null, quoted
from groundtime.ml import FEATURES_COL, scaling
from groundtime.ml.encoding import UNSEEN_CODE, Vocabulary, unpivot_labels
from groundtime.ml.preparation import (
    DEFAULT_PREPROCESSING,
    LABEL,
    LABEL_FEATURES,
    SPLIT,
    TARGET,
    FeatureModel,
    PreprocessingConfig,
    FeatureSpec,
    FittedTransforms,
    measures,
)
from groundtime.operators.columns import (
    fill_missing,
    union_all,
    union_with_source_label,
)
from groundtime.operators.ordering import with_row_number
from groundtime.operators.rows import filter_target, drop_null_rows
from groundtime.plans.samples import (
    IS_TEST,
    IS_TRAIN,
    read_combined_splits,
    trim_target_outliers,
)
from groundtime.session import (
    checkpoint,
    run_concurrently,
    resolve_output_dir,
    create_small_dataframe,
    make_timestamped_name,
)
from groundtime.sources.catalog import MODEL_TEST, MODEL_TRAIN, ROW_ID
from groundtime.sources.csv_tables import read_exported_csv, write_csv
from groundtime.sources.files import write_new_file
from groundtime.sources.stages import save_stage


def trim_and_filter_splits(
    splits_df: DataFrame, preparation: PreprocessingConfig
) -> DataFrame:
    """Trim target outliers from both splits, then apply the configured target bounds."""
    df = trim_target_outliers(splits_df, preparation.trim_pct)
    for operator, bound in ((">", preparation.above_s), ("<", preparation.below_s)):
        df = df if bound is None else filter_target(df, TARGET, operator, bound)
    return df


def prepare_splits(
    splits_df: DataFrame, preparation: PreprocessingConfig = DEFAULT_PREPROCESSING
) -> tuple[FeatureModel, DataFrame]:
    """Trim both splits, fit the standard feature model on the training set, and return it with the unscaled rows."""
    trimmed_df = trim_and_filter_splits(splits_df, preparation)
    feature_model = FeatureModel.fit(
        trimmed_df.filter(IS_TRAIN), FeatureSpec.standard(splits_df, preparation)
    )
    return feature_model, feature_model.transform(trimmed_df)


def fit_transforms(
    splits_df: DataFrame, preparation: PreprocessingConfig, scaler: str
) -> tuple[FittedTransforms, DataFrame]:
    """Trim both splits, fit all transforms on the training set, and return them with the trimmed raw rows."""
    trimmed_df = trim_and_filter_splits(splits_df, preparation)
    return (
        FittedTransforms.fit_raw(
            trimmed_df.filter(IS_TRAIN),
            FeatureSpec.standard(splits_df, preparation),
            scaler,
        ),
        trimmed_df,
    )


def prepare_for_training(
    splits_df: DataFrame, preparation: PreprocessingConfig, scaler: str
) -> tuple[FittedTransforms, DataFrame]:
    """Fit all transforms on the training set and return them with the checkpointed, unscaled rows of both splits."""
    feature_model, prepared_df = prepare_splits(splits_df, preparation)
    checkpointed_df = checkpoint(prepared_df)
    if checkpointed_df.filter(IS_TRAIN).isEmpty() and not checkpointed_df.isEmpty():
        raise ValueError(
            "There are test rows to predict but no training rows to learn from"
        )
    return (
        FittedTransforms.fit(feature_model, checkpointed_df.filter(IS_TRAIN), scaler),
        checkpointed_df,
    )


def prepare_calendar(train: DataFrame) -> tuple[FeatureModel, DataFrame]:
    """Fit the calendar feature model on all labelled rows and return it with the unscaled rows."""
    labelled_df = drop_null_rows(train, [TARGET])
    feature_model = FeatureModel.fit(labelled_df, FeatureSpec.calendar(train))
    return feature_model, feature_model.transform(labelled_df)


def _pad_missing_columns(
    df: DataFrame, leading_cols: Sequence[str], feature_types: Mapping[str, str]
) -> DataFrame:
    """Add dropped features back as null columns so that the output schema doesn't depend on the data."""
    existing_cols = set(df.columns)
    feature_exprs = (
        quoted(name) if name in existing_cols else f"{dtype}(NULL) AS {quoted(name)}"
        for name, dtype in feature_types.items()
    )
    return df.selectExpr(*leading_cols, *feature_exprs)


def _scaled_types(recipe: FeatureSpec) -> dict[str, str]:
    return dict.fromkeys(recipe.types, "double")


def prepare_features(
    spark: SparkSession,
    data_dir: str,
    *,
    preparation: PreprocessingConfig = DEFAULT_PREPROCESSING,
) -> DataFrame:
    """Build unscaled features: trim outliers, encode categoricals, expand timestamps, drop sparse columns, fill nulls."""
    feature_model, prepared_df = prepare_splits(
        read_combined_splits(spark, data_dir), preparation
    )
    return _pad_missing_columns(
        prepared_df, [SPLIT, ROW_ID, LABEL], feature_model.recipe.types
    )


def prepare_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    scaler: str = "minmax",
    preparation: PreprocessingConfig = DEFAULT_PREPROCESSING,
) -> DataFrame:
    """Build model-ready train and test sets, and save the scalers and vocabularies fitted on the training set."""
    scaler = scaling.parse_scaler_name(scaler)
    transforms, trimmed_df = fit_transforms(
        read_combined_splits(spark, data_dir), preparation, scaler
    )
    transforms.save(resolve_output_dir(spark, output_dir))
    return _pad_missing_columns(
        transforms.transform(trimmed_df),
        [SPLIT, ROW_ID, LABEL],
        _scaled_types(transforms.features.recipe),
    )


def prepare_dataset_literal(
    spark: SparkSession, data_dir: str, *, scaler: str = "minmax"
) -> DataFrame:
    """Build the train and test sets with the legacy behaviour, which drops sparse columns and scales per split.

    The splits end up on different scales, so use this only to reproduce earlier results.
    """
    trimmed_df = trim_target_outliers(read_combined_splits(spark, data_dir))
    feature_spec = replace(FeatureSpec.standard(trimmed_df), time_style="legacy")
    vocabulary = Vocabulary.fit(
        trimmed_df.filter(IS_TRAIN), list(feature_spec.codes.values())
    )

    def fit_transform_split(split_filter: str) -> DataFrame:
        split_df = trimmed_df.filter(split_filter)
        feature_model = FeatureModel(
            feature_spec,
            vocabulary,
            feature_spec.dense_features(feature_spec.expand(split_df)),
        )
        prepared_df = feature_model.transform(split_df)
        return FittedTransforms.fit(feature_model, prepared_df, scaler).scale(
            prepared_df
        )

    scaled_dfs = run_concurrently(
        spark,
        lambda: fit_transform_split(IS_TRAIN),
        lambda: fit_transform_split(IS_TEST),
    )
    return _pad_missing_columns(
        union_all(scaled_dfs), [SPLIT, ROW_ID, LABEL], _scaled_types(feature_spec)
    )


def prepare_calendar_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a standard-scaled training set with calendar features, binary flags and non-sparse numeric features."""
    feature_model, prepared_df = prepare_calendar(MODEL_TRAIN.read(spark, data_dir))
    scaled_df = FittedTransforms.fit(feature_model, prepared_df, "standard").scale(
        prepared_df
    )
    return _pad_missing_columns(
        scaled_df, [ROW_ID, LABEL], _scaled_types(feature_model.recipe)
    )


def assemble_features(
    spark: SparkSession, data_dir: str, *, scaler: str = "minmax"
) -> DataFrame:
    """Assemble each row into a label and a feature vector, with the feature ``names`` in the column metadata."""
    transforms, trimmed_df = fit_transforms(
        read_combined_splits(spark, data_dir), DEFAULT_PREPROCESSING, scaler
    )
    feature_model = transforms.features
    return transforms.assemble(transforms.transform(trimmed_df)).select(
        SPLIT,
        ROW_ID,
        col(LABEL).alias("label"),
        col(FEATURES_COL).alias(
            FEATURES_COL, metadata={"names": list(feature_model.names)}
        ),
        lit(len(feature_model.names)).alias("width"),
    )


def export_train_csv(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export the preprocessed, unscaled training rows as CSV for external tools, then read them back."""
    feature_model, prepared_df = prepare_splits(read_combined_splits(spark, data_dir))
    path = f"{resolve_output_dir(spark, output_dir)}/train.csv"
    write_csv(prepared_df.filter(IS_TRAIN).drop(SPLIT, TARGET), path, index=ROW_ID)
    return _pad_missing_columns(
        read_exported_csv(spark, path), [ROW_ID, LABEL], feature_model.recipe.types
    )


def apply_saved_transforms(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    saved_dir: str | None = None,
) -> DataFrame:
    """Preprocess every test row for inference, using only saved encoders and scalers.

    Loads the latest version in ``saved_dir``. If ``saved_dir`` is None, the transforms are first fitted on the training
    set with standard scaling and saved to ``output_dir``. ``restored_s`` is the target inverse-transformed to seconds.
    """
    if saved_dir is None:
        saved_dir = resolve_output_dir(spark, output_dir)
        fitted_transforms, _ = fit_transforms(
            read_combined_splits(spark, data_dir), DEFAULT_PREPROCESSING, "standard"
        )
        fitted_transforms.save(saved_dir)
    transforms = FittedTransforms.load_newest(spark, saved_dir)
    scaled_df = transforms.transform(MODEL_TEST.read(spark, data_dir))
    padded_df = _pad_missing_columns(
        scaled_df, [ROW_ID, LABEL], _scaled_types(transforms.features.recipe)
    )
    return padded_df.withColumn("restored_s", transforms.label_scale.invert(col(LABEL)))


def label_vocabularies(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Save the vocabularies of the six categorical features, with train and test row counts for each label."""
    labels_df = unpivot_labels(
        read_combined_splits(spark, data_dir),
        list(LABEL_FEATURES.values()),
        carried=[SPLIT],
    )
    counts_df = labels_df.groupBy("feature", "label").agg(
        count_if(expr(IS_TRAIN)).alias("train_rows"),
        count_if(expr(IS_TEST)).alias("test_rows"),
    )
    is_unseen = col("train_rows") == 0
    numbered_df = with_row_number(
        counts_df, [is_unseen, "label"], "code", partition_by=["feature"]
    )
    code = when(is_unseen, UNSEEN_CODE).otherwise(col("code")).cast("int").alias("code")
    vocabularies_df = numbered_df.select(
        "feature", "label", code, "train_rows", "test_rows"
    )
    return save_stage(
        vocabularies_df, f"{resolve_output_dir(spark, output_dir)}/label_vocabularies"
    )


def label_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the test rows' Mode S address and callsign with the training vocabularies, then decode them."""
    source_cols = {"address": "mode_s_hex", "callsign": "callsign"}
    vocabulary = Vocabulary.fit(
        MODEL_TRAIN.read(spark, data_dir), list(source_cols.values())
    )
    df = MODEL_TEST.read(spark, data_dir).select(ROW_ID, *source_cols.values())
    for name, source_col in source_cols.items():
        df = vocabulary.encode(df, {f"{name}_code": source_col}, [ROW_ID]).drop(
            source_col
        )
        df = vocabulary.decode(
            df, source_col, f"{name}_code", f"{name}_label", [ROW_ID]
        )
    return df


def _load_training_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    train_df = MODEL_TRAIN.read(spark, data_dir)
    return fill_missing(
        drop_null_rows(train_df, [TARGET]).select(*measures(train_df), TARGET)
    )


def fit_scalers(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Fit all four scalers on the training set's numeric features and target, and save them."""
    train_df = _load_training_measures(spark, data_dir)
    scalers = scaling.fit_scalers(train_df, train_df.columns)
    path = f"{resolve_output_dir(spark, output_dir)}/{make_timestamped_name('scalers')}.json"
    write_new_file(spark, path, json.dumps(scalers, indent=1).encode())
    param_rows = [
        (method, column, *params)
        for method, scaler in scalers.items()
        for column, params in scaler.items()
    ]
    return create_small_dataframe(
        spark,
        param_rows,
        "scaler string, column_name string, centre double, divisor double",
    )


def approx_robust_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the robust scaler from approximate quartiles, in a single pass over the training set."""
    train_df = _load_training_measures(spark, data_dir)
    return scaling.approx_robust_scale_params(train_df, train_df.columns)


def scale_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit all four scalers on the training set, apply each to the test rows, and inverse-transform the target."""
    train_df = _load_training_measures(spark, data_dir)
    test_df = MODEL_TEST.read(spark, data_dir)
    measure_cols = measures(train_df)
    imputed_df = fill_missing(
        test_df.select(ROW_ID, *measure_cols, nan_to_null(col(TARGET)).alias(TARGET)),
        measure_cols,
    )
    scaled_dfs = {}
    for method, scaler in scaling.fit_scalers(train_df, train_df.columns).items():
        unscaled_target = scaler.get(TARGET, scaling.ScaleParams()).invert(col(TARGET))
        scaled_dfs[method] = scaling.scale_columns(imputed_df, scaler).withColumn(
            "restored_s", unscaled_target
        )
    combined_df = union_with_source_label(scaled_dfs, "scaler")
    return combined_df.select(
        ROW_ID, "scaler", *measure_cols, col(TARGET).alias("tt_scaled"), "restored_s"
    )
