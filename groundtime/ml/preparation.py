"""Feature engineering for labelled turnarounds: feature specs, and fitting, applying and saving the transforms."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col
from pyspark.sql.types import NumericType

from groundtime.functions.times import (
    CALENDAR_FIELDS,
    CLOCK_PERIODS,
    calendar_parts,
    encode_cyclical_time,
    parse_timestamp,
    to_utc_ntz,
)
from groundtime.functions.values import equals_flag, named, nan_to_null
from groundtime.ml import FEATURES_COL
from groundtime.ml.encoding import VOCABULARY_SCHEMA, Vocabulary
from groundtime.ml.scaling import (
    ScaleParams,
    Scaler,
    fit_dense_scaler,
    fit_scaler,
    scale_columns,
)
from groundtime.operators.columns import (
    fill_missing,
    require_columns,
    find_sparse_columns,
)
from groundtime.session import run_concurrently, make_timestamped_name
from groundtime.sources.catalog import ROW_ID, find_export_index_columns
from groundtime.sources.files import find_latest_version, read_file, write_new_file
from groundtime.sources.stages import load_stage, save_stage

TARGET = "turnaroundtime_s"
LABEL = "tt_s"
SPLIT = "split"

# Maps each label-encoded feature to its source string column.
LABEL_FEATURES = {
    "hex": "mode_s_hex",
    "callsign": "callsign",
    "international": "flight_type",
    "long_haul": "haul_type",
    "type": "flight_class",
    "cloud_det_lay_0": "cloud_quant_layer_0",
}
# Maps each time feature prefix to its source timestamp column.
TIME_FEATURES = {"start": "start_datetime", "end": "end_datetime"}

_DATE_FIELDS = ("month", "day")


@dataclass(frozen=True)
class PreprocessingConfig:
    """Preprocessing options for the standard feature set.

    Attributes:
        trim_pct: Percentage of target values to trim from each tail. None drops only unlabelled rows.
        min_filled: Minimum fraction of training rows in which a feature must have a value to be kept.
        leave_out: Input columns to exclude from the features. Start and end time together leak the
            target, so a model for in-progress turnarounds must exclude ``end_datetime``.
        above_s, below_s: Exclusive bounds on the target in both splits, applied after trimming.
    """

    trim_pct: float | None = 1
    min_filled: float = 0.35
    leave_out: tuple[str, ...] = ()
    above_s: float | None = None
    below_s: float | None = None

    def __post_init__(self) -> None:
        if not 0 <= self.min_filled <= 1 or not 0 <= (self.trim_pct or 0) < 50:
            raise ValueError(
                "min_filled must lie between 0 and 1, and trim_pct from 0 to below 50"
            )
        if None not in (self.above_s, self.below_s) and self.above_s >= self.below_s:
            raise ValueError("No target lies between above_s and below_s")


DEFAULT_PREPROCESSING = PreprocessingConfig()


def measures(df: DataFrame) -> list[str]:
    """Return the numeric column names, excluding the row id, the target and exported index columns."""
    excluded = {ROW_ID, TARGET, *find_export_index_columns(df)}
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in excluded
    ]


@dataclass(frozen=True)
class FeatureSpec:
    """The features to derive, as mappings from feature name to source column.

    The ``legacy`` time style matches ``cyclical``, except that ``second_sin`` holds the cosine. A
    feature is dropped if it has values in less than a ``min_filled`` fraction of the rows.
    """

    codes: Mapping[str, str]
    measures: Mapping[str, str]
    times: Mapping[str, str]
    min_filled: float
    flags: Mapping[str, Sequence[str]] = field(default_factory=dict)
    time_style: Literal["cyclical", "legacy", "calendar"] = "cyclical"

    @classmethod
    def standard(
        cls, df: DataFrame, config: PreprocessingConfig = DEFAULT_PREPROCESSING
    ) -> FeatureSpec:
        """Build a spec with six label-encoded features, all measures, date parts and cyclical times, minus exclusions."""
        numeric_features = {
            "cloud_h_lay_0" if name == "cloud_height_layer_0" else name: name
            for name in measures(df)
        }
        mappings = (LABEL_FEATURES, numeric_features, TIME_FEATURES)
        excluded = set(config.leave_out)
        if unknown := excluded.difference(*(mapping.values() for mapping in mappings)):
            raise ValueError(
                f"Unknown columns to leave out: {', '.join(sorted(unknown))}"
            )
        included = (
            {name: column for name, column in mapping.items() if column not in excluded}
            for mapping in mappings
        )
        return cls(*included, min_filled=config.min_filled)

    @classmethod
    def calendar(cls, df: DataFrame) -> FeatureSpec:
        """Build a spec with two label-encoded features, two binary flags, dense measures and raw calendar fields."""
        return cls(
            codes={"hex": "mode_s_hex", "callsign": "callsign"},
            measures={name: name for name in measures(df)},
            times=TIME_FEATURES,
            flags={
                "international": ("flight_type", "International"),
                "long_haul": ("haul_type", "Long Haul"),
            },
            time_style="calendar",
            min_filled=0.8,
        )

    @property
    def types(self) -> dict[str, str]:
        """The data type of each feature before scaling, in feature vector order."""
        if self.time_style == "calendar":
            field_types = dict.fromkeys(CALENDAR_FIELDS, "int")
        else:
            cyclical_fields = (
                f"{name}_{suffix}"
                for name in CLOCK_PERIODS
                for suffix in ("sin", "cos")
            )
            field_types = dict.fromkeys(_DATE_FIELDS, "int") | dict.fromkeys(
                cyclical_fields, "double"
            )
        time_types = {
            f"{prefix}_{name}": dtype
            for prefix in self.times
            for name, dtype in field_types.items()
        }
        return (
            dict.fromkeys([*self.codes, *self.flags], "int")
            | dict.fromkeys(self.measures, "double")
            | time_types
        )

    def expand(self, df: DataFrame) -> DataFrame:
        """Add the features that need no fitting, i.e. all but the label-encoded ones. Missing values are preserved."""
        flag_cols = (column for column, _ in self.flags.values())
        require_columns(
            df,
            [
                ROW_ID,
                *self.codes.values(),
                *flag_cols,
                *self.measures.values(),
                *self.times.values(),
            ],
        )
        dtypes = dict(df.dtypes)
        timestamps = {
            f"_{prefix}": to_utc_ntz(
                named(column)
                if dtypes[column] == "timestamp"
                else parse_timestamp(named(column))
            )
            for prefix, column in self.times.items()
        }
        features = {
            name: equals_flag(named(column), true_value).cast("int")
            for name, (column, true_value) in self.flags.items()
        }
        features |= {
            name: named(column).cast("double") for name, column in self.measures.items()
        }
        for prefix in self.times:
            features |= {
                f"{prefix}_{name}": value
                for name, value in self._time_fields(named(f"_{prefix}")).items()
            }
        return df.withColumns(timestamps).withColumns(features).drop(*timestamps)

    def dense_features(self, expanded_df: DataFrame) -> list[str]:
        """Return the features that meet ``min_filled`` in the output of :meth:`expand`, in feature vector order."""
        nullable_cols = [name for name in self.types if name not in self.codes]
        sparse_cols = (
            find_sparse_columns(
                expanded_df.select(*map(named, nullable_cols)), self.min_filled
            )
            if nullable_cols
            else []
        )
        return [name for name in self.types if name not in sparse_cols]

    def _time_fields(self, timestamp: Column) -> dict[str, Column]:
        if self.time_style == "calendar":
            return calendar_parts(timestamp)
        fields = calendar_parts(timestamp, _DATE_FIELDS) | encode_cyclical_time(
            timestamp
        )
        return (
            fields | {"second_sin": fields["second_cos"]}
            if self.time_style == "legacy"
            else fields
        )


@dataclass(frozen=True)
class FeatureModel:
    """A feature spec fitted to training data: the label-encoding vocabulary and the selected feature ``names``."""

    recipe: FeatureSpec
    vocabulary: Vocabulary
    names: Sequence[str]

    @classmethod
    def fit(cls, train_df: DataFrame, spec: FeatureSpec) -> FeatureModel:
        """Fit the vocabulary and drop sparse features."""
        expanded_df = spec.expand(train_df)
        vocabulary, names = run_concurrently(
            train_df.sparkSession,
            lambda: Vocabulary.fit(train_df, list(spec.codes.values())),
            lambda: spec.dense_features(expanded_df),
        )
        return cls(spec, vocabulary, names)

    def transform(self, df: DataFrame, pass_through: Sequence[str] = ()) -> DataFrame:
        """Return ``split``, ``row_id``, the target (both unchanged and as ``tt_s``) and the imputed features.

        The split, target and ``pass_through`` columns are optional, so this also works on data to be scored.
        """
        encoded_df = self.vocabulary.encode(
            self.recipe.expand(df), self.recipe.codes, [ROW_ID]
        )
        non_feature_cols = [
            named(name)
            for name in dict.fromkeys((SPLIT, ROW_ID, TARGET, *pass_through))
            if name in df.columns
        ]
        if TARGET in df.columns:
            non_feature_cols.append(
                nan_to_null(col(TARGET).cast("double")).alias(LABEL)
            )
        return fill_missing(
            encoded_df.select(*non_feature_cols, *map(named, self.names)), self.names
        )

    def save(self, path: str) -> dict[str, Any]:
        """Write the vocabulary under ``path`` and return the remaining state as JSON-serialisable metadata."""
        save_stage(self.vocabulary.table, f"{path}/vocabulary")
        return {"recipe": asdict(self.recipe), "features": list(self.names)}

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, metadata: Mapping[str, Any]
    ) -> FeatureModel:
        """Restore a model from its saved vocabulary and the metadata returned by :meth:`save`."""
        vocabulary = Vocabulary.of(
            load_stage(spark, f"{path}/vocabulary", VOCABULARY_SCHEMA)
        )
        return cls(FeatureSpec(**metadata["recipe"]), vocabulary, metadata["features"])


@dataclass(frozen=True)
class FittedTransforms:
    """The fitted preprocessing pipeline: the feature model plus the feature and label scalers."""

    features: FeatureModel
    feature_scaler: Scaler
    label_scale: ScaleParams

    @classmethod
    def fit(
        cls, feature_model: FeatureModel, prepared_train_df: DataFrame, scaler_name: str
    ) -> FittedTransforms:
        """Fit the named scaler to training data already transformed by ``feature_model``."""
        scales = fit_scaler(
            prepared_train_df, [LABEL, *feature_model.names], scaler_name
        )
        return cls(
            feature_model,
            {name: scales[name] for name in feature_model.names},
            scales[LABEL],
        )

    @classmethod
    def fit_raw(
        cls, train_df: DataFrame, spec: FeatureSpec, scaler_name: str
    ) -> FittedTransforms:
        """Fit all transforms to raw labelled data, detecting sparse features and fitting the scaler in the same pass."""
        expanded_df = spec.expand(train_df)
        vocabulary = Vocabulary.fit(train_df, list(spec.codes.values()))
        encoded_df = vocabulary.encode(expanded_df, spec.codes, [ROW_ID])
        scales = fit_dense_scaler(
            encoded_df, [TARGET, *spec.types], scaler_name, spec.min_filled
        )
        label_scale = scales.pop(TARGET)
        return cls(FeatureModel(spec, vocabulary, list(scales)), scales, label_scale)

    def scale(self, prepared_df: DataFrame) -> DataFrame:
        """Scale the features and, if present, ``tt_s``."""
        label_scaler = {LABEL: self.label_scale} if LABEL in prepared_df.columns else {}
        return scale_columns(prepared_df, self.feature_scaler | label_scaler)

    def transform(self, df: DataFrame) -> DataFrame:
        """Derive and scale the features of raw rows."""
        return self.scale(self.features.transform(df))

    def assemble(self, scaled_df: DataFrame) -> DataFrame:
        """Replace the feature columns with a single ``features`` array, in the order of ``features.names``."""
        names = self.features.names
        return scaled_df.withColumn(FEATURES_COL, array(*map(named, names))).drop(
            *names
        )

    def save(self, folder: str) -> str:
        """Save a new timestamped version in ``folder``, keeping earlier versions, and return its path."""
        spark = self.features.vocabulary.table.sparkSession
        path = f"{folder}/{make_timestamped_name('transforms')}"
        metadata = self.features.save(path) | {
            "feature_scaler": self.feature_scaler,
            "label_scale": self.label_scale,
        }
        write_new_file(
            spark, f"{path}/transforms.json", json.dumps(metadata, indent=1).encode()
        )
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FittedTransforms:
        """Load the version saved at ``path``."""
        metadata = json.loads(read_file(spark, f"{path}/transforms.json"))
        return cls(
            FeatureModel.load(spark, path, metadata),
            {
                name: ScaleParams(*scale)
                for name, scale in metadata["feature_scaler"].items()
            },
            ScaleParams(*metadata["label_scale"]),
        )

    @classmethod
    def load_newest(cls, spark: SparkSession, folder: str) -> FittedTransforms:
        """Load the latest fully written version in ``folder``."""
        return cls.load(
            spark, find_latest_version(spark, folder, "transforms", "transforms.json")
        )
