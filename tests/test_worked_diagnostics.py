"""Test the diagnostic jobs on one morning of synthetic data against hand-calculated results.

Aircraft A is on the ground from second 0 to 1800 and from 9000 to 10000. Radar detects these turnarounds from 1000
to 4800 and from 8940 to 10000. B appears only in the ADS-B feed, and C only in the radar feed.
"""

from datetime import datetime, timedelta

import pytest

from groundtime.plans import cleaning, datasets, diagnostics
from groundtime.sources.catalog import (
    ADSB_MESSAGES,
    AIRPORTS,
    FLIGHT_PLANS,
    RADAR_PLOTS,
    WEATHER_REPORTS,
)
from tests.helpers import assert_rows, write_rows

PINGS = [
    *(("A", second) for second in (0, 600, 600, 1800, 9000, 10_000)),
    ("B", 100),
    ("B", 3700),
    (None, 5),
]
PLOTS = [
    ("A", 1000, -5),
    ("A", 4800, 5),
    ("A", 8940, -5),
    ("A", 10_000, 5),
    ("C", 0, -5),
    ("C", 1000, 5),
]
PLOTS += [("C", 500, 0), ("C", 600, None)]


def format_timestamp(offset_s, fmt="%Y-%m-%d %H:%M:%S"):
    return format(datetime(2021, 3, 1) + timedelta(seconds=offset_s), fmt)


@pytest.fixture(scope="module")
def morning(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("morning")
    messages = [
        {
            "frn80_address": key,
            "frn73_time": format_timestamp(second, "%d-Mar-%Y %H:%M:%S"),
        }
        for key, second in PINGS
    ]
    plots = [
        {
            "mode_s_hex": key,
            "datetime_utc": format_timestamp(second),
            "climb_rate_calc": rate,
        }
        for key, second, rate in PLOTS
    ]
    rows_by_table = {
        ADSB_MESSAGES: [*messages, {"frn140_height": 0}],
        RADAR_PLOTS: plots,
        FLIGHT_PLANS: [
            {
                "mode_s_hex": "A",
                "off_block_utc": format_timestamp(1700),
                "milcivil": "C",
                "origin": "EGZQ",
                "dest": "LF",
            }
        ],
        WEATHER_REPORTS: [
            {"windspeed_kts": 50, "base_viz_m": "fog"},
            {"base_viz_m": "fog"},
        ],
        AIRPORTS: [],
    }
    for table, rows in rows_by_table.items():
        write_rows(
            data_dir / f"{table.name}.parquet",
            [row | {"row_id": n} for n, row in enumerate(rows)],
            table.schema,
        )
    return str(data_dir)


def test_rows_are_counted_under_first_matching_reject_reason(spark, morning):
    expected = [
        ("adsb", "usable", 8, 0.8),
        ("adsb", "airborne", 1, 0.1),
        ("adsb", "no_address", 1, 0.1),
    ]
    expected += [
        ("radar", "usable", 6, 0.75),
        ("radar", "level", 1, 0.125),
        ("radar", "no_rate", 1, 0.125),
    ]
    expected += [
        ("weather", "wind_outlier", 1, 0.5),
        ("weather", "bad_visibility", 1, 0.5),
    ]
    assert_rows(cleaning.feed_rejects(spark, morning), expected)


def test_reports_sensor_coverage_per_aircraft(spark, morning):
    expected = [("A", 2, 2, 2, True), ("B", 1, 0, 0, False), ("C", 0, 1, 0, False)]
    assert_rows(diagnostics.aircraft_coverage(spark, morning), expected)


def test_ping_gaps_are_binned_by_upper_edge(spark, morning):
    expected = [
        (0, 1, 1 / 6),
        (600, 1, 2 / 6),
        (1200, 2, 4 / 6),
        (3600, 1, 5 / 6),
        (7200, 1, 1.0),
    ]
    assert_rows(diagnostics.ping_gap_histogram(spark, morning), expected)


def test_match_differences_are_binned_by_lower_edge(spark, morning):
    start_bins = [(60, 1, 0.5), (960, 1, 1.0)]
    duration_bins = [(60, 1, 0.5), (1980, 1, 1.0)]
    expected = [
        *(("start_diff", *row) for row in start_bins),
        *(("tt_diff", *row) for row in duration_bins),
    ]
    assert_rows(diagnostics.match_difference_histogram(spark, morning), expected)


def test_gap_equal_to_threshold_does_not_split_session(spark, morning):
    expected = [
        (900, 6, 6, 0, 0, None),
        (1800, 4, 2, 0, 2, 1400.0),
        (3600, 3, 0, 0, 3, 6400 / 3),
    ]
    assert_rows(
        diagnostics.session_threshold_sweep(spark, morning),
        [*expected, (7200, 2, 0, 0, 2, 6800.0)],
    )


def test_first_turnaround_requires_wider_start_and_duration_tolerances(spark, morning):
    stats_by_duration_tol = {
        1500: (2, 1, 60.0),
        3000: (2, 2, 1030.0),
        6000: (2, 2, 1030.0),
    }
    expected = [
        (900, duration_tol, 1, 1, 60.0) for duration_tol in stats_by_duration_tol
    ]
    expected += [
        (start_tol, duration_tol, *stats)
        for start_tol in (1800, 3600, 7200)
        for duration_tol, stats in stats_by_duration_tol.items()
    ]
    assert_rows(diagnostics.match_threshold_sweep(spark, morning), expected)


def test_only_turnaround_preceding_flight_plan_gets_its_flight_type(spark, morning):
    planned = ("2021-03", "International", "Unknown", 1, 1, 1800.0, 1800.0, 1800)
    unplanned = ("2021-03", "No plan", "No plan", 1, 1, 1000.0, 1000.0, 1000)
    assert_rows(datasets.turnaround_summary(spark, morning), [planned, unplanned])
