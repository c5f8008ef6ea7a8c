"""Tests for jobs that are rerun, interrupted, or resumed from saved stages."""

from types import SimpleNamespace

import pytest

from groundtime.feeds import adsb, flight_plans, radar, weather
from groundtime.feeds.rules import TurnaroundRules
from groundtime.ml.preparation import FittedTransforms
from groundtime.plans import (
    cleaning,
    cleaning_sql,
    features,
    features_sql,
    stores,
    stores_sql,
    turnarounds,
)
from groundtime.plans.turnarounds_sql import STAGE_SIZES, TURNAROUNDS
from groundtime.session import CHECKPOINT_DIR_KEY, resolve_output_dir, get_shared_dir
from groundtime.sources.catalog import MODEL_TEST
from groundtime.sources.deliveries import ParsedBatch
from groundtime.sources.stages import save_stage
from groundtime.streaming.monitoring import PredictionLog
from tests.helpers import assert_matches_sql, link_tables


def test_only_first_run_requires_adsb_feed(spark, tiny_tables, tmp_path):
    output_dir = tmp_path / "out"
    resume_input_dir = link_tables(
        tiny_tables, tmp_path / "in", without=("adsb_messages",)
    )
    turnarounds.build_stage(spark, tiny_tables, str(output_dir), "clean_adsb")
    save_stage(spark.range(3), str(output_dir / "adsb_turnarounds"))
    with pytest.raises(ValueError, match="columns"):
        turnarounds.build_stage(spark, resume_input_dir, str(output_dir), "turnarounds")

    (output_dir / "adsb_turnarounds/_SUCCESS").unlink()
    assert [
        stage
        for stage, done in turnarounds.get_stage_status(spark, str(output_dir)).items()
        if done
    ] == ["clean_adsb"]
    result_df = turnarounds.build_stage(
        spark, resume_input_dir, str(output_dir), "turnarounds"
    )
    assert_matches_sql(result_df, TURNAROUNDS, tiny_tables)
    resumed_df = turnarounds.resume_turnarounds(
        spark, "nowhere", output_dir=str(output_dir)
    )
    assert_matches_sql(resumed_df, TURNAROUNDS, tiny_tables)
    with pytest.raises(ValueError, match="other settings"):
        turnarounds.resume_turnarounds(
            spark, tiny_tables, output_dir=str(output_dir), rules=TurnaroundRules(600)
        )


def test_process_feeds_validates_inputs_first_and_overwrites_output(
    spark, tiny_tables, tmp_path
):
    output_dir = tmp_path / "out"
    incomplete_input_dir = link_tables(
        tiny_tables, tmp_path / "in", without=("feature_file_lines",)
    )
    with pytest.raises(FileNotFoundError):
        turnarounds.process_feeds(
            spark, incomplete_input_dir, output_dir=str(output_dir)
        )
    assert not output_dir.exists()
    turnarounds.process_feeds(
        spark,
        tiny_tables,
        output_dir=str(output_dir),
        rules=TurnaroundRules(min_duration_s=0),
    )
    assert_matches_sql(
        turnarounds.process_feeds(spark, tiny_tables, output_dir=str(output_dir)),
        STAGE_SIZES,
        tiny_tables,
    )


def test_saved_pings_are_not_cleaned_again(spark, tiny_tables, tmp_path):
    save_stage(spark.sql("SELECT 'A' AS hex_code, 1L AS unix_time"), str(tmp_path))
    counts_df = cleaning.clean_sources(spark, tiny_tables, pings_path=str(tmp_path))
    assert counts_df.filter("feed = 'adsb'").first().rows_out == 1
    assert_matches_sql(
        cleaning.Feeds.load(spark, tiny_tables).radar,
        cleaning_sql.CLEAN_RADAR,
        tiny_tables,
    )


def test_store_insert_is_idempotent(spark, odd_tables, tmp_path):
    stores.adsb_store_insert_new(spark, odd_tables, output_dir=str(tmp_path))
    stored_df = stores.adsb_store_insert_new(
        spark, odd_tables, output_dir=str(tmp_path)
    )
    assert_matches_sql(stored_df, stores_sql.STORED_ADSB_TURNAROUNDS, odd_tables)
    assert stored_df.filter("hex_code = 'DAY'").select(
        "turnaround", "run_no"
    ).collect() == [(3600, 1)]


def test_persistent_tables_keep_rows_when_success_markers_are_disabled(
    spark, tiny_tables, tmp_path
):
    scored_df = spark.sql(
        "SELECT '2021-01' AS start_month, 1D AS true_s, 3D AS predicted_s"
    )
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        scored_df.write.parquet(str(tmp_path / "unmarked"))
        assert not (tmp_path / "unmarked/_SUCCESS").exists()
        assert_matches_sql(
            stores.adsb_store_insert_new(spark, tiny_tables),
            stores_sql.STORED_ADSB_TURNAROUNDS,
            tiny_tables,
        )
        assert_matches_sql(
            stores.turnarounds_upsert(spark, tiny_tables), TURNAROUNDS, tiny_tables
        )
        log = PredictionLog(spark, str(tmp_path / "predictions"))
        for batch_id in (0, 1, 1):
            log.add(scored_df, batch_id)
        assert log.errors().select("n_scored", "mae").collect() == [(2, 2.0)]
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")


def test_feed_row_counts_reflect_rows_dropped_by_faulty_cleaner(
    spark, tiny_tables, monkeypatch
):
    for module, name in (
        (radar, "tracks"),
        (adsb, "ground_pings"),
        (weather, "cleaned"),
        (flight_plans, "cleaned"),
    ):
        monkeypatch.setattr(
            module, name, lambda df, clean=getattr(module, name): clean(df).limit(3)
        )
    monkeypatch.setattr(
        ParsedBatch, "accepted", property(lambda batch: batch.parsed.limit(3))
    )
    counts = cleaning.clean_sources(spark, tiny_tables).collect()
    assert len(counts) == 5 and all(
        feed.rows_in > feed.rows_out == 3 for feed in counts
    )


def test_latest_complete_transforms_load_without_training_data(
    spark, tiny_tables, tmp_path
):
    saved_dir = tmp_path / "saved"
    test_only_dir = link_tables(tiny_tables, tmp_path / "in", without=("model_train",))
    for scaler in ("ROBUST", "StandardScaler"):
        features.prepare_dataset(
            spark, tiny_tables, output_dir=str(saved_dir), scaler=scaler
        )
    assert len(list(saved_dir.iterdir())) == 2
    (saved_dir / "transforms_99990101").mkdir()
    prepared_df = features.apply_saved_transforms(
        spark, test_only_dir, saved_dir=str(saved_dir)
    )
    assert_matches_sql(prepared_df, features_sql.STANDARDISED_TEST_ROWS, tiny_tables)
    unlabelled_df = MODEL_TEST.read(spark, test_only_dir).drop("turnaroundtime_s")
    assert (
        FittedTransforms.load_newest(spark, str(saved_dir))
        .transform(unlabelled_df)
        .count()
        == prepared_df.count()
    )
    with pytest.raises(ValueError, match="scaler"):
        features.prepare_dataset(spark, tiny_tables, scaler="unit")


def test_default_output_dir_is_unique_and_under_checkpoint_dir(spark):
    assert spark.conf.get(CHECKPOINT_DIR_KEY) in resolve_output_dir(spark)
    assert resolve_output_dir(spark) != resolve_output_dir(spark)


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
