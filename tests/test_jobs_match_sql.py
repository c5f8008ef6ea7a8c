"""Check every job with an exact result against its reference SQL, on tables that include edge-case rows."""

import pytest

from groundtime.plans import (
    cleaning,
    cleaning_sql,
    datasets,
    datasets_sql,
    diagnostics,
    diagnostics_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    flights,
    flights_sql,
    history,
    history_sql,
    samples,
    samples_sql,
    stores,
    stores_sql,
    turnarounds,
    turnarounds_sql,
)
from tests.helpers import assert_matches_sql

JOBS_AND_SQL = [
    (cleaning.ingest_radar_csv, cleaning_sql.PARSED_RADAR_FILES),
    (cleaning.load_monthly_features, cleaning_sql.MONTHLY_FEATURES),
    (cleaning.clean_radar, cleaning_sql.CLEAN_RADAR),
    (cleaning.clean_adsb, cleaning_sql.CLEAN_ADSB),
    (cleaning.clean_weather, cleaning_sql.CLEAN_WEATHER),
    (cleaning.clean_plans, cleaning_sql.CLEAN_PLANS),
    (cleaning.clean_sources, cleaning_sql.FEED_ROW_COUNTS),
    (cleaning.feed_rejects, cleaning_sql.FEED_REJECTS),
    (flights.plan_features, flights_sql.PLAN_FEATURES),
    (flights.plan_features_literal, flights_sql.LEGACY_PLAN_FEATURES),
    (flights.resume_plan_features, flights_sql.RELOADED_PLAN_FEATURES),
    (flights.route_distances, flights_sql.ROUTE_DISTANCES),
    (flights.distinct_endpoints, flights_sql.DISTINCT_ENDPOINTS),
    (flights.partition_callsigns, flights_sql.CALLSIGN_STYLES),
    (turnarounds.radar_turnarounds, turnarounds_sql.RADAR_TURNAROUNDS),
    (turnarounds.adsb_turnarounds, turnarounds_sql.ADSB_TURNAROUNDS),
    (turnarounds.turnarounds, turnarounds_sql.TURNAROUNDS),
    (turnarounds.radar_turnarounds_literal, turnarounds_sql.LEGACY_RADAR_TURNAROUNDS),
    (turnarounds.adsb_turnarounds_literal, turnarounds_sql.LEGACY_ADSB_TURNAROUNDS),
    (turnarounds.turnarounds_literal, turnarounds_sql.LEGACY_TURNAROUNDS),
    (turnarounds.resume_turnarounds, turnarounds_sql.TURNAROUNDS),
    (turnarounds.process_feeds, turnarounds_sql.STAGE_SIZES),
    (stores.adsb_store_insert_new, stores_sql.STORED_ADSB_TURNAROUNDS),
    (stores.turnarounds_upsert, turnarounds_sql.TURNAROUNDS),
    (diagnostics.ping_gaps, diagnostics_sql.PING_GAPS),
    (diagnostics.ping_gap_histogram, diagnostics_sql.PING_GAP_HISTOGRAM),
    (diagnostics.session_threshold_sweep, diagnostics_sql.SESSION_THRESHOLD_SWEEP),
    (diagnostics.rank_radar_turnarounds, diagnostics_sql.RANKED_RADAR_TURNAROUNDS),
    (diagnostics.matchable_turnarounds, diagnostics_sql.MATCHABLE_TURNAROUNDS),
    (diagnostics.match_candidates, diagnostics_sql.MATCH_CANDIDATES),
    (diagnostics.greedy_match, diagnostics_sql.GREEDY_MATCH),
    (diagnostics.unconfirmed_turnarounds, diagnostics_sql.UNCONFIRMED_TURNAROUNDS),
    (diagnostics.aircraft_coverage, diagnostics_sql.AIRCRAFT_COVERAGE),
    (
        diagnostics.match_difference_histogram,
        diagnostics_sql.MATCH_DIFFERENCE_HISTOGRAM,
    ),
    (diagnostics.match_threshold_sweep, diagnostics_sql.MATCH_THRESHOLD_SWEEP),
    (datasets.merge_datasets, datasets_sql.MERGED_TURNAROUNDS),
    (datasets.turnaround_summary, datasets_sql.TURNAROUND_SUMMARY),
    (samples.profile_columns, samples_sql.COLUMN_PROFILE),
    (samples.target_percentiles, samples_sql.TARGET_PERCENTILES),
    (samples.trim_target, samples_sql.TRIMMED_TARGETS),
    (samples.filter_target, samples_sql.TARGETS_WITHIN_LIMITS),
    (samples.slice_train, samples_sql.TRAIN_SLICES),
    (samples.mask_values, samples_sql.MASKED_VALUES),
    (features.prepare_features, features_sql.PREPARED_FEATURES),
    (features.prepare_dataset, features_sql.PREPARED_DATASET),
    (features.prepare_dataset_literal, features_sql.LEGACY_PREPARED_DATASET),
    (features.prepare_calendar_dataset, features_sql.CALENDAR_DATASET),
    (features.assemble_features, features_sql.FEATURE_VECTORS),
    (features.export_train_csv, features_sql.PREPARED_TRAIN_FEATURES),
    (features.apply_saved_transforms, features_sql.STANDARDISED_TEST_ROWS),
    (features.label_vocabularies, features_sql.LABEL_VOCABULARIES),
    (features.label_decode, features_sql.DECODED_LABELS),
    (features.fit_scalers, features_sql.FITTED_SCALERS),
    (features.scale_measures, features_sql.SCALED_MEASURES),
    (history.aircraft_history, history_sql.AIRCRAFT_HISTORY),
    (evaluation.score_saved_network, evaluation_sql.TEST_PREDICTIONS),
    (evaluation.validation_report, evaluation_sql.VALIDATION_REPORT),
    (evaluation.regression_metrics, evaluation_sql.REGRESSION_METRICS),
    (evaluation.r2_within_range, evaluation_sql.R2_WITHIN_RANGE),
    (evaluation.mean_loss, evaluation_sql.MEAN_LOSS),
    (evaluation.prediction_curve, evaluation_sql.PREDICTION_CURVE),
    (evaluation.error_table_head, evaluation_sql.ERROR_TABLE_HEAD),
    (evaluation.compare_saved_networks, evaluation_sql.NETWORK_COMPARISON),
    (evaluation.errors_by_flight_kind, evaluation_sql.ERRORS_BY_FLIGHT_KIND),
]


@pytest.mark.parametrize(
    ("job", "sql"), JOBS_AND_SQL, ids=[job.__name__ for job, _ in JOBS_AND_SQL]
)
def test_job_matches_reference_sql(spark, odd_tables, job, sql):
    assert_matches_sql(job(spark, odd_tables), sql, odd_tables)
