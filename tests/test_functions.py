"""Tests for column expressions against hand-computed values. The malformed inputs are synthetic."""

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import array

from groundtime.functions import aviation, times, values
from groundtime.session import create_small_dataframe


def evaluate(spark, function, inputs, dtype="string"):
    df = create_small_dataframe(spark, [(value,) for value in inputs], f"value {dtype}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def assert_cases(spark, function, cases, dtype="string"):
    assert dict(zip(cases, evaluate(spark, function, cases, dtype))) == cases


def test_parse_timestamp_requires_complete_valid_timestamp(spark):
    invalid = [
        "2021-02-29 00:00:00",
        "2021-03-05 24:00:00",
        "2021-03-05 23:59:60",
        "2021-03-05T14:07:09",
    ]
    invalid += [
        "2021-03-05 14:07:09.1234567",
        " 2021-03-05 14:07:09",
        "2021-03-05",
        "0000-01-01 00:00:00",
        "",
        None,
    ]
    valid = {
        "2021-03-05 14:07:09": 1614953229.0,
        "2021-03-05 14:07:09.25": 1614953229.25,
    }
    valid |= {"2021-03-14 02:30:00": 1615689000.0, "1969-12-31 23:59:59.5": -0.5}
    assert_cases(
        spark,
        lambda col: times.epoch_seconds(times.parse_timestamp(col)),
        valid | dict.fromkeys(invalid),
    )


def test_parse_positional_timestamp_ignores_date_separators_and_trailing_text(spark):
    valid = [
        "05-Mar-2021 14:07:09.750",
        "05 Mar 2021 14:07:09",
        "05/Mar/2021:14:07:09Z",
        "05\nMar92021114:07:09",
    ]
    invalid = [
        "05-MAR-2021 14:07:09",
        "5-Mar-2021 14:07:09",
        "32-Mar-2021 10:00:00",
        "05-Mar-2021 14.07.09",
        None,
    ]
    assert_cases(
        spark,
        times.parse_positional_timestamp,
        dict.fromkeys(valid, 1614953229) | dict.fromkeys(invalid),
    )


@pytest.mark.parametrize(
    "strictly",
    [
        lambda col: times.parse_timestamp(col, strict=True),
        lambda col: values.replace_and_cast(col, "> 10k", 9999, strict=True),
    ],
)
def test_strict_parsing_raises_on_malformed_input_but_allows_null(spark, strictly):
    assert evaluate(spark, strictly, [None]) == [None]
    with pytest.raises(PySparkException, match="fog"):
        evaluate(spark, strictly, ["fog"])


def test_calendar_fields_are_utc(spark):
    def extract_calendar_parts(col):
        return array(
            *times.calendar_parts(times.to_utc_ntz(times.parse_timestamp(col))).values()
        )

    new_year = "2021-01-01 00:10:59.9"
    dst_end = "2021-11-07 04:45:00"
    assert_cases(
        spark,
        extract_calendar_parts,
        {new_year: [2021, 1, 1, 0, 10, 59], dst_end: [2021, 11, 7, 4, 45, 0]},
    )
    assert_cases(
        spark,
        lambda col: times.utc_month(times.parse_timestamp(col)),
        {"2021-02-01 00:00:00": "2021-02"},
    )


def test_cyclical_time_encoding_at_quarter_period(spark):
    def encode(col):
        return array(
            *times.encode_cyclical_time(
                times.to_utc_ntz(times.parse_timestamp(col))
            ).values()
        )

    assert evaluate(spark, encode, ["2021-05-01 06:15:15"])[0] == pytest.approx(
        [2, 1, 2, 1, 2, 1]
    )


def test_value_cleaning_functions(spark):
    cast_cases = {"> 10k": 9999.0, "800": 800.0, "-1.5e2": -150.0} | dict.fromkeys(
        [">10k", "8 ", "inf", "1d", "", None]
    )
    assert_cases(
        spark, lambda col: values.replace_and_cast(col, "> 10k", 9999), cast_cases
    )
    assert_cases(
        spark,
        lambda col: values.ensure_suffix(col, "]"),
        {"[A B": "[A B]", "[A]": "[A]", "": "]", None: None},
    )
    assert_cases(
        spark,
        lambda col: values.null_if_contains(col, "255"),
        {"1255": None, "255.0": None, "25.5": "25.5"},
    )
    assert_cases(
        spark,
        lambda col: values.equals_flag(col, "OVC"),
        {"OVC": True, "ovc": False, None: False},
    )


def test_airline_callsigns(spark):
    airlines = ["BAW123", "baw1", "ЖУК٣"]
    others = ["GABCD", "N123AB", "ABC", " BAW1", "", None]
    assert_cases(
        spark,
        aviation.is_airline_callsign,
        dict.fromkeys(airlines, True) | dict.fromkeys(others, False),
    )


def test_short_haul_threshold_is_inclusive(spark):
    assert_cases(
        spark,
        aviation.haul_type,
        {1000.0: "Short Haul", 1000.001: "Long Haul", None: "Unknown"},
        "double",
    )


def test_great_circle_distances(spark):
    def compute_distances(*routes):
        return evaluate(
            spark,
            lambda coords: aviation.great_circle_km(*(coords[i] for i in range(4))),
            routes,
            "array<double>",
        )

    distances = compute_distances(
        [53.35, -2.28, 51.47, -0.46],
        [53.35, -2.28, 40.64, -73.78],
        [0, 0, 0, 9],
        [10, 20, -10, -160],
    )
    assert distances == pytest.approx(
        [242.758, 5361.892, 1000.756, math.pi * aviation.EARTH_RADIUS_KM], abs=1e-3
    )
    assert compute_distances(
        [40.64, -73.78, 53.35, -2.28], [53.35, -2.28, 53.35, -2.28]
    ) == [distances[1], 0.0]
    assert (
        compute_distances(
            [91, 0, 0, 0], [0, math.inf, 0, 0], [0, 0, math.nan, 0], [0, None, 0, 0]
        )
        == [None] * 4
    )
