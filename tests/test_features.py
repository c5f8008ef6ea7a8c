"""Test scalers and label encoding against hand-computed values."""

import pytest

from groundtime.ml.encoding import Vocabulary
from groundtime.ml.preparation import PreprocessingConfig
from groundtime.ml.scaling import fit_scalers, scale_columns
from groundtime.session import create_small_dataframe
from tests.helpers import assert_rows


def test_scalers_handle_skewed_and_constant_columns(spark):
    schema = "x double, constant double"
    scalers = fit_scalers(
        create_small_dataframe(spark, [(x, 0.1) for x in (1, 2, 3, 4, 10)], schema),
        ["x", "constant"],
    )
    test_df = create_small_dataframe(spark, [(7, 0.1)], schema)
    expected = {
        "minmax": (2 / 3, 0.0),
        "maxabs": (0.7, 1.0),
        "robust": (2.0, 0.0),
        "standard": (3 / 10**0.5, 0.0),
    }
    for method, row in expected.items():
        assert_rows(scale_columns(test_df, scalers[method]), [row])


def test_label_encoding_follows_sorted_training_labels(spark):
    schema = "id int, text string"
    vocabulary = Vocabulary.fit(
        create_small_dataframe(spark, enumerate(["b", "A", None]), schema), ["text"]
    )
    encoded = vocabulary.encode(
        create_small_dataframe(spark, enumerate(["b", "z", None]), schema),
        {"code": "text"},
        ["id"],
    )
    decoded = vocabulary.decode(encoded, "text", "code", "again", ["id"])
    assert_rows(
        decoded, [(0, "b", 2, "b"), (1, "z", -1, None), (2, None, 1, "Unknown")]
    )


@pytest.mark.parametrize(
    "wrong", [{"above_s": 9, "below_s": 9}, {"min_filled": 35}, {"trim_pct": 50}]
)
def test_rejects_invalid_preprocessing_config(wrong):
    with pytest.raises(ValueError):
        PreprocessingConfig(**wrong)
