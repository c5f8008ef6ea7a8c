"""Jobs that derive turnarounds from the raw sensor feeds."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from groundtime.feeds import adsb, flight_plans, radar, reconciliation
from groundtime.feeds.flight_plans import HOME_COUNTRY_PREFIX
from groundtime.feeds.rules import DEFAULT_RULES, TurnaroundRules
from groundtime.operators.columns import union_with_source_label
from groundtime.plans.cleaning import Feeds
from groundtime.session import checkpoint, run_concurrently, resolve_output_dir
from groundtime.sources.catalog import ADSB_MESSAGES, AIRPORTS, RADAR_PLOTS, read_all
from groundtime.sources.stages import load_or_compute_stage, save_stage
from groundtime.sources.versions import resolve_complete_path

STAGES = ("clean_adsb", "plan_features", "adsb_turnarounds", "turnarounds")


def ground_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ground pings from the ADS-B feed, without saving them."""
    return adsb.ground_pings(ADSB_MESSAGES.read(spark, data_dir))


def load_sensor_episodes(
    spark: SparkSession, data_dir: str, rules: TurnaroundRules
) -> tuple[DataFrame, DataFrame]:
    """Return the ADS-B turnarounds and the radar episodes, the inputs to ``reconciliation``."""
    messages_df, plots_df = read_all(spark, data_dir, ADSB_MESSAGES, RADAR_PLOTS)
    return adsb.turnarounds(
        adsb.ground_pings(messages_df), rules
    ), radar.detect_episodes(plots_df, rules)


def _save_stage_with_rules(
    found: DataFrame, folder: str, stage: str, rules: TurnaroundRules
) -> DataFrame:
    return save_stage(found, f"{folder}/{stage}", settings=asdict(rules))


def radar_turnarounds(
    spark: SparkSession, data_dir: str, *, rules: TurnaroundRules = DEFAULT_RULES
) -> DataFrame:
    """Detect turnarounds in radar tracks, from an aircraft's last descending plot to its next climbing plot."""
    return radar.episodes_to_turnarounds(
        radar.detect_episodes(RADAR_PLOTS.read(spark, data_dir), rules)
    )


def adsb_turnarounds(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: TurnaroundRules = DEFAULT_RULES,
) -> DataFrame:
    """Detect and save ADS-B turnarounds by sessionizing ground pings on inactivity gaps."""
    turnarounds_df = adsb.turnarounds(ground_pings(spark, data_dir), rules)
    return _save_stage_with_rules(
        turnarounds_df, resolve_output_dir(spark, output_dir), "adsb_turnarounds", rules
    )


def turnarounds(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: TurnaroundRules = DEFAULT_RULES,
) -> DataFrame:
    """Run the main job: detect and save the turnarounds confirmed by both sensors, matched one-to-one."""
    adsb_df, radar_df = load_sensor_episodes(spark, data_dir, rules)
    run_dir = resolve_output_dir(spark, output_dir)
    sensor_dfs = run_concurrently(
        spark,
        lambda: _save_stage_with_rules(adsb_df, run_dir, "adsb_turnarounds", rules),
        lambda: checkpoint(radar_df),
    )
    return _save_stage_with_rules(
        reconciliation.get_confirmed_turnarounds(*sensor_dfs, rules),
        run_dir,
        "turnarounds",
        rules,
    )


def radar_turnarounds_literal(
    spark: SparkSession, data_dir: str, *, rules: TurnaroundRules = DEFAULT_RULES
) -> DataFrame:
    """Detect radar turnarounds with the legacy rule, which drops episodes with a level plot between descent and climb."""
    return radar.episodes_to_turnarounds(
        radar.detect_episodes(
            RADAR_PLOTS.read(spark, data_dir), rules, bridge_level=False
        )
    )


def adsb_turnarounds_literal(
    spark: SparkSession, data_dir: str, *, rules: TurnaroundRules = DEFAULT_RULES
) -> DataFrame:
    """Detect ADS-B turnarounds with the legacy running-total rule, to reproduce earlier results."""
    return adsb.detect_legacy_turnarounds(ground_pings(spark, data_dir), rules)


def turnarounds_literal(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: TurnaroundRules = DEFAULT_RULES,
) -> DataFrame:
    """Run the main job with the legacy rules on both sensors, to reproduce earlier results."""
    radar_df = radar.detect_episodes(
        RADAR_PLOTS.read(spark, data_dir), rules, bridge_level=False
    )
    confirmed_df = reconciliation.get_confirmed_turnarounds(
        adsb_turnarounds_literal(spark, data_dir, rules=rules), radar_df, rules
    )
    return _save_stage_with_rules(
        confirmed_df,
        resolve_output_dir(spark, output_dir),
        "turnarounds_literal",
        rules,
    )


def build_stage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    stage: str,
    rules: TurnaroundRules = DEFAULT_RULES,
) -> DataFrame:
    """Return one stage of the main job, computing only the stages missing from ``output_dir``.

    A partially written stage is recomputed, and a stage saved with different rules raises an error.
    A raw feed is read only if a stage has to be computed from it.
    """

    def build_upstream(name: str) -> DataFrame:
        return build_stage(spark, data_dir, output_dir, name, rules)

    def reconcile_sensors() -> DataFrame:
        radar_df = radar.detect_episodes(RADAR_PLOTS.read(spark, data_dir), rules)
        return reconciliation.get_confirmed_turnarounds(
            build_upstream("adsb_turnarounds"), radar_df, rules
        )

    stage_specs: dict[str, tuple[str, Callable[[], DataFrame]]] = {
        "clean_adsb": (adsb.PING_SCHEMA, lambda: ground_pings(spark, data_dir)),
        "adsb_turnarounds": (
            adsb.TURNAROUND_SCHEMA,
            lambda: adsb.turnarounds(build_upstream("clean_adsb"), rules),
        ),
        "turnarounds": (reconciliation.MATCH_SCHEMA, reconcile_sensors),
    }
    if stage not in stage_specs:
        raise ValueError(
            f"Unknown stage {stage!r}; choose from {', '.join(stage_specs)}"
        )
    settings = None if stage == "clean_adsb" else asdict(rules)
    return load_or_compute_stage(
        spark, f"{output_dir}/{stage}", *stage_specs[stage], settings=settings
    )


def resume_turnarounds(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    stops: Sequence[str] = ("clean_adsb", "adsb_turnarounds", "turnarounds"),
    rules: TurnaroundRules = DEFAULT_RULES,
) -> DataFrame:
    """Execute the main job as separate runs, one per stage in ``stops``, and return the last stage.

    The output directory is the only state shared between runs, so any run can resume after a crash.
    """
    run_dir = resolve_output_dir(spark, output_dir)
    return [build_stage(spark, data_dir, run_dir, stage, rules) for stage in stops][-1]


def get_stage_status(spark: SparkSession, output_dir: str) -> dict[str, bool]:
    """Return whether each pipeline stage has complete output in ``output_dir``."""
    return {
        stage: resolve_complete_path(spark, f"{output_dir}/{stage}") is not None
        for stage in STAGES
    }


def process_feeds(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: TurnaroundRules = DEFAULT_RULES,
    country_prefix: str = HOME_COUNTRY_PREFIX,
) -> DataFrame:
    """Run the full data pipeline and return the row and aircraft counts of each saved stage.

    All inputs are validated before anything is written. Row counts from cleaning each of the five
    feeds are saved to ``reports/feed_rows``.
    """
    airports_df, feeds = AIRPORTS.read(spark, data_dir), Feeds.load(spark, data_dir)
    run_dir = resolve_output_dir(spark, output_dir)
    feeds = feeds.with_pings_saved(f"{run_dir}/clean_adsb")

    def derive_turnarounds() -> tuple[DataFrame, DataFrame]:
        adsb_df = _save_stage_with_rules(
            adsb.turnarounds(feeds.adsb, rules), run_dir, "adsb_turnarounds", rules
        )
        confirmed_df = reconciliation.get_confirmed_turnarounds(
            adsb_df, radar.detect_episodes(feeds.radar_plots, rules), rules
        )
        return adsb_df, _save_stage_with_rules(
            confirmed_df, run_dir, "turnarounds", rules
        )

    def enrich_plans() -> DataFrame:
        plans_df = flight_plans.enrich_flight_plans(
            feeds.flight_plans, airports_df, country_prefix
        )
        return save_stage(plans_df, f"{run_dir}/plan_features")

    (adsb_df, confirmed_df), plans_df, _ = run_concurrently(
        spark,
        derive_turnarounds,
        enrich_plans,
        lambda: save_stage(feeds.row_counts(), f"{run_dir}/reports/feed_rows"),
    )
    stage_dfs = dict(
        zip(STAGES, (feeds.adsb, plans_df, adsb_df, confirmed_df), strict=True)
    )
    completed_stages = [
        stage
        for stage, is_complete in get_stage_status(spark, run_dir).items()
        if is_complete
    ]
    return union_with_source_label(
        {stage: _stage_size(stage_dfs[stage]) for stage in completed_stages}, "stage"
    )


def _stage_size(stage: DataFrame) -> DataFrame:
    aircraft_id = next(
        (col(name) for name in ("hex_code", "mode_s_hex") if name in stage.columns),
        lit(None),
    )
    return stage.agg(
        count("*").alias("n_rows"), count_distinct(aircraft_id).alias("n_aircraft")
    )
