"""Tests for physical plan properties that determine how jobs behave on very large or empty tables."""

import re

import pytest

from groundtime.operators import lookup
from groundtime.plans import (
    cleaning,
    cleaning_sql,
    datasets,
    diagnostics,
    features,
    features_sql,
    flights,
    flights_sql,
    turnarounds,
    turnarounds_sql,
)
from groundtime.session import checkpoint
from tests.helpers import assert_matches_sql, link_tables, measured


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        (diagnostics.greedy_match, 2),
        (diagnostics.unconfirmed_turnarounds, 2),
        (diagnostics.match_threshold_sweep, 0),
        (diagnostics.session_threshold_sweep, 1),
        (diagnostics.ping_gaps, 0),
        (diagnostics.ping_gap_histogram, 0),
        (cleaning.approx_distinct_keys, 1),
        (datasets.turnaround_summary, 3),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_each_feed_is_scanned_once_with_column_pruning_and_no_python_udfs(
    spark, tiny_tables, job, scans
):
    """Jobs that checkpoint their feed scan it beforehand, so that scan does not appear in the final plan."""
    plan = get_final_plan(job(spark, tiny_tables))
    assert plan.count("FileScan") == scans, plan
    assert not re.search(
        r"Python|InArrow|Cartesian|NestedLoop|frn131|ground_speed|route_grex", plan
    )


def test_csv_batch_is_scanned_once_for_headers_and_once_for_parsing(spark, tmp_path):
    """Blank lines raise the raw row count, which distinguishes source file scans from scans of derived data."""
    (tmp_path / "feature_files.csv").write_text("pax,stand\n" + "1,a\n\nmany,b\n" * 500)
    with measured(spark) as metrics:
        assert (
            len(cleaning.load_monthly_features(spark, str(tmp_path)).collect()) == 500
        )
    assert sum(n_rows > 1001 for n_rows in metrics.read) == 2


def test_radar_source_is_not_reread_after_checkpoint(
    spark, tiny_tables, tmp_path, monkeypatch
):
    def checkpoint_and_delete_source(plots_df):
        checkpointed_df = checkpoint(plots_df)
        (tmp_path / "in/radar_plots.parquet").unlink()
        return checkpointed_df

    monkeypatch.setattr(cleaning, "checkpoint", checkpoint_and_delete_source)
    tracks_df = cleaning.clean_radar(spark, link_tables(tiny_tables, tmp_path / "in"))
    assert_matches_sql(tracks_df, cleaning_sql.CLEAN_RADAR, tiny_tables)


def test_sensor_rows_are_partially_aggregated_before_first_shuffle(spark, tiny_tables):
    stages = get_final_plan(diagnostics.greedy_match(spark, tiny_tables)).split(
        "Exchange"
    )
    scan_stages = [stage for stage in stages if "FileScan" in stage]
    assert len(scan_stages) == 2 and all(
        "partial_min" in stage for stage in scan_stages
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (cleaning.clean_radar, cleaning_sql.CLEAN_RADAR),
        (cleaning.load_monthly_features, cleaning_sql.MONTHLY_FEATURES),
        (flights.plan_features, flights_sql.PLAN_FEATURES),
        (features.label_decode, features_sql.DECODED_LABELS),
        (turnarounds.adsb_turnarounds_literal, turnarounds_sql.LEGACY_ADSB_TURNAROUNDS),
    ],
    ids=["tracks", "headers", "airports", "vocabularies", "first pings"],
)
def test_results_are_unchanged_without_broadcast_joins(
    spark, odd_tables, monkeypatch, job, sql
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    assert_matches_sql(job(spark, odd_tables), sql, odd_tables)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (turnarounds.process_feeds, turnarounds_sql.STAGE_SIZES),
        (cleaning.clean_radar, cleaning_sql.CLEAN_RADAR),
        (features.prepare_dataset, features_sql.PREPARED_DATASET),
        (features.fit_scalers, features_sql.FITTED_SCALERS),
    ],
    ids=["processing", "tracks", "preparation", "scalers"],
)
def test_empty_tables_produce_expected_schema(spark, empty_tables, job, sql):
    assert_matches_sql(job(spark, empty_tables), sql, empty_tables)
