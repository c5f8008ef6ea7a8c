"""Test jobs on small synthetic datasets against hand-calculated results."""

import pytest

from groundtime.ml.preparation import PreprocessingConfig
from groundtime.operators.joins import semi_join_keys
from groundtime.plans import evaluation, features, flights
from groundtime.session import create_small_dataframe
from groundtime.sources.catalog import (
    AIRPORTS,
    FLIGHT_PLANS,
    MODEL_TRAIN,
    SAVED_NETWORKS,
)
from tests.helpers import assert_rows, write_rows

COLUMNS = (
    "row_id",
    "turnaroundtime_s",
    "mode_s_hex",
    "flight_type",
    "start_datetime",
    "seats",
    "gust_kts",
)
# Outlier trimming removes the longest and shortest turnarounds overall, which are train rows 4 and 5.
TRAIN = [
    (1, 1000, "b", "International", "2021-03-05 06:15:30", 100, None),
    (2, 2000, "A", "international", "2021-12-31 00:00:00", 200, None),
    (3, 3000, None, None, "junk", None, None),
    (4, 5000, "A", "Domestic", "2021-01-01 04:00:00", 100, 9),
    (5, -1000, "A", "Domestic", "2021-01-01 10:00:00", 100, 9),
]
TEST = [
    (10, 2500, "z", None, "2021-06-01 12:00:30", 260, 5),
    (30, 1500, "b", None, "2021-06-01 18:00:15", 50, 7),
    (20, 2500, "A", None, "2021-06-01 18:00:00", 50, 9),
    (7, None, "A", None, None, 1, 1),
]
# A linear model (no hidden layers) that predicts ten seconds per seat.
NETWORK = {
    "network_id": 1,
    "inputs": [{"feature": "seats", "centre": 100, "divisor": 100}],
    "layers": [],
    "out_weight": [1],
    "out_bias": 0,
    "label_centre": 1000,
    "label_divisor": 1000,
}
# A constant model that always predicts 2500 seconds.
OLDER_NETWORK = NETWORK | {"network_id": 0, "out_weight": [0], "out_bias": 1.5}
PLANS = [
    (1, "BAW12", "M", "EGZQ", "LFPG"),
    (2, "BAWX", "C", "EGZQ", "EGLL"),
    (3, "bawX", "C", "egzq", None),
]
PLANS += [(4, None, "C", "", "EGZQ"), (5, "VIPER", "M", "KJFK", "EGZQ")]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    for name, rows in (("model_train", TRAIN), ("model_test", TEST)):
        schema = MODEL_TRAIN.with_numbers(COLUMNS[-2:]).schema
        write_rows(
            data_dir / f"{name}.parquet",
            [dict(zip(COLUMNS, row, strict=True)) for row in rows],
            schema,
        )
    plans = [
        dict(
            zip(("row_id", "callsign", "milcivil", "origin", "dest"), row, strict=True)
        )
        for row in PLANS
    ]
    for table, rows in (
        (SAVED_NETWORKS, [NETWORK, OLDER_NETWORK]),
        (FLIGHT_PLANS, plans),
        (AIRPORTS, []),
    ):
        write_rows(data_dir / f"{table.name}.parquet", rows, table.schema)
    return str(data_dir)


def test_mean_loss_for_known_scaled_errors(spark, tables):
    expected = (
        "test",
        (0.01 + 1 + 4) / 3,
        (0.005 + 0.375 + 0.875) / 3,
        (0.005 + 0.5 + 1.5) / 3,
    )
    assert_rows(
        evaluation.mean_loss(spark, tables).filter("split = 'test'"), [expected]
    )


def test_prediction_curve_and_error_table_skip_unlabelled_rows_and_break_ties_by_id(
    spark, tables
):
    expected_curve = [
        (10, 1, 0, 2500.0, 2600.0),
        (20, 2, 1, 2500.0, 500.0),
        (30, 0, 2, 1500.0, 500.0),
    ]
    assert_rows(evaluation.prediction_curve(spark, tables), expected_curve)
    expected_head = [(10, 2500.0, 2600.0, 100.0), (20, 2500.0, 500.0, 2000.0)]
    assert_rows(evaluation.error_table_head(spark, tables, n_rows=2), expected_head)


def test_networks_are_ranked_by_mae_and_null_categories_default_to_unknown(
    spark, tables
):
    mae = (100 + 1000 + 2000) / 3
    rmse = 1_670_000**0.5
    expected = [(0, 3, 1000 / 3, 1000 / 3**0.5, -0.5, 1), (1, 3, mae, rmse, -6.515, 2)]
    assert_rows(evaluation.compare_saved_networks(spark, tables), expected)
    errors_df = evaluation.errors_by_flight_kind(spark, tables)
    assert_rows(
        errors_df,
        [("Unknown", "Unknown", "Unknown", 3, 6500 / 3, -2900 / 3, mae, rmse)],
    )


def test_callsigns_are_case_sensitive(spark, tables):
    others = [
        (callsign, False, callsign[:3], 1) for callsign in ("BAWX", "bawX", "VIPER")
    ]
    assert_rows(
        flights.partition_callsigns(spark, tables), [("BAW12", True, "BAW", 1), *others]
    )


def test_category_encoding_and_sparse_column_pruning_are_fit_on_train(spark, tables):
    selected_cols = (
        "row_id",
        "hex",
        "seats",
        "gust_kts",
        "start_month",
        "start_hour_sin",
        "start_minute_sin",
        "start_second_cos",
    )
    assert_rows(
        features.prepare_features(spark, tables).select(*selected_cols),
        [
            (1, 2, 100.0, None, 3, 2.0, 2.0, 0.0),
            (2, 0, 200.0, None, 12, 1.0, 1.0, 2.0),
            (3, 1, 0.0, None, 0, 0.0, 0.0, 0.0),
            (10, -1, 260.0, None, 6, 1.0, 1.0, 0.0),
            (20, 0, 50.0, None, 6, 0.0, 1.0, 2.0),
            (30, 2, 50.0, None, 6, 0.0, 1.0, 1.0),
        ],
    )


def test_legacy_preprocessing_scales_and_prunes_each_split_independently(spark, tables):
    prepared_df = features.prepare_dataset_literal(spark, tables)
    assert_rows(
        prepared_df.select("row_id", "tt_s", "seats", "gust_kts", "start_second_sin"),
        [
            (1, 0.0, 0.5, None, 0.0),
            (2, 0.5, 1.0, None, 1.0),
            (3, 1.0, 0.0, None, 0.0),
            (10, 1.0, 1.0, 0.0, 0.0),
            (20, 1.0, 0.0, 1.0, 1.0),
            (30, 0.0, 0.0, 0.5, 0.5),
        ],
    )


def test_calendar_features_are_standardised_over_all_labelled_rows(spark, tables):
    hour_scale = 14.4**-0.5
    prepared_df = features.prepare_calendar_dataset(spark, tables)
    assert_rows(
        prepared_df.select("row_id", "tt_s", "international", "gust_kts", "start_hour"),
        [
            (1, -0.5, 2.0, None, 2 * hour_scale),
            (2, 0.0, -0.5, None, -4 * hour_scale),
            (3, 0.5, -0.5, None, -4 * hour_scale),
            (4, 1.5, -0.5, None, 0.0),
            (5, -1.5, -0.5, None, 6 * hour_scale),
        ],
    )


def test_config_excludes_columns_and_applies_exclusive_target_bounds(spark, tables):
    config = PreprocessingConfig(
        leave_out=("seats", "mode_s_hex", "end_datetime"), above_s=1000, below_s=2500
    )
    prepared_df = features.prepare_features(spark, tables, preparation=config)
    assert not {"seats", "hex", "end_month"} & set(prepared_df.columns)
    assert_rows(prepared_df.select("row_id", "start_day"), [(2, 31), (30, 1)])
    with pytest.raises(ValueError, match="landing"):
        features.prepare_features(
            spark, tables, preparation=PreprocessingConfig(leave_out=("landing",))
        )


def test_civil_flight_with_airline_prefix_is_classified_as_commercial(spark, tables):
    assert_rows(
        flights.plan_features(spark, tables).select(
            "row_id", "flight_type", "flight_class"
        ),
        [
            (1, "International", "Commercial"),
            (2, "Domestic", "Commercial"),
            (3, "International", "Non-Commercial"),
            (4, "International", "Non-Commercial"),
        ],
    )


def test_distinct_endpoints_are_case_sensitive_and_sorted_by_code_point(spark, tables):
    codes = ["", "EGLL", "EGZQ", "KJFK", "LFPG", "egzq"]
    assert_rows(
        flights.distinct_endpoints(spark, tables),
        [
            (code, position in (2, 3), position)
            for position, code in enumerate(codes, 1)
        ],
    )


def test_semi_join_preserves_left_duplicates_without_fan_out(spark):
    left_df, right_df = (
        create_small_dataframe(spark, zip(keys), "key string")
        for keys in (["a", "a", "b", None], ["a", "a", None])
    )
    assert_rows(semi_join_keys(left_df, right_df, ["key"]), [("a",), ("a",)])
