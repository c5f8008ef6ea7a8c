"""Diagnostic jobs for inspecting turnaround detection and tuning its thresholds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    least,
    lit,
    when,
)

from groundtime.feeds import reconciliation
from groundtime.feeds.rules import DEFAULT_RULES, TurnaroundRules
from groundtime.functions.times import SECONDS_PER_DAY, floor_to
from groundtime.operators.columns import rename_columns, union_all
from groundtime.operators.episodes import sessionize_slices, summarise_slices
from groundtime.operators.gaps import distinct_time_gaps, lag_gaps
from groundtime.operators.joins import semi_join_keys
from groundtime.operators.ordering import with_row_number
from groundtime.operators.summaries import cumulative_histogram
from groundtime.plans.turnarounds import (
    load_sensor_episodes,
    ground_pings,
    radar_turnarounds,
)
from groundtime.session import checkpoint, run_concurrently, create_small_dataframe


def ping_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ground ping with the previous ping's time, the gap to it, and the time since the aircraft's first ping."""
    gaps_df = lag_gaps(ground_pings(spark, data_dir), "hex_code", "unix_time")
    return rename_columns(gaps_df, {"gap": "gap_s", "elapsed": "elapsed_s"})


def ping_gap_histogram(
    spark: SparkSession, data_dir: str, *, bin_s: int = 300
) -> DataFrame:
    """Return a histogram of the gaps between ground pings. Gaps longer than a day go in the last bin."""
    distinct_times_df = distinct_time_gaps(
        ground_pings(spark, data_dir), "hex_code", "unix_time"
    )
    gaps_df = distinct_times_df.selectExpr(
        "stack(2, unix_time - prev_time, 1L, 0L, copies - 1) AS (gap, weight)"
    )
    upper_edge = floor_to(least("gap", lit(SECONDS_PER_DAY + 1)) + (bin_s - 1), bin_s)
    binned_df = gaps_df.filter("gap IS NOT NULL").withColumn("upper_s", upper_edge)
    return cumulative_histogram(binned_df, "upper_s", col("weight"), "n_gaps")


def session_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    silences_s: Sequence[int] = (900, 1800, 3600, 7200),
    rules: TurnaroundRules = DEFAULT_RULES,
) -> DataFrame:
    """Compare the count and mean duration of ADS-B turnarounds across session gap thresholds.

    The pings are read and pre-aggregated once, into time slices narrow enough for the smallest threshold.
    """
    slices_df = summarise_slices(
        ground_pings(spark, data_dir), ["hex_code"], "unix_time", min(silences_s)
    )
    exploded_df = slices_df.repartition("hex_code").withColumn(
        "thresh_s", explode(lit(list(silences_s)))
    )
    sessions_df = sessionize_slices(
        exploded_df, ["hex_code", "thresh_s"], col("thresh_s")
    )
    thresholds_df = create_small_dataframe(spark, zip(silences_s), "thresh_s int")
    duration = col("duration")
    is_valid_duration = duration.between(rules.min_duration_s, rules.max_duration_s)
    return (
        union_all([sessions_df, thresholds_df])
        .groupBy("thresh_s")
        .agg(
            count(duration).alias("n_sessions"),
            count_if(duration < rules.min_duration_s).alias("too_short"),
            count_if(duration > rules.max_duration_s).alias("too_long"),
            count_if(is_valid_duration).alias("n_turnarounds"),
            avg(when(is_valid_duration, duration)).alias("mean_turnaround_s"),
        )
    )


def rank_radar_turnarounds(
    spark: SparkSession, data_dir: str, *, rules: TurnaroundRules = DEFAULT_RULES
) -> DataFrame:
    """Rank all radar turnarounds by ascending duration."""
    turnarounds_df = radar_turnarounds(spark, data_dir, rules=rules)
    return with_row_number(
        turnarounds_df, ["time_diff", "mode_s_hex", "st_time"], "duration_rank", start=1
    )


def matchable_turnarounds(
    spark: SparkSession, data_dir: str, *, rules: TurnaroundRules = DEFAULT_RULES
) -> DataFrame:
    """Return the ADS-B turnarounds of aircraft that also have a radar turnaround."""
    return semi_join_keys(*load_sensor_episodes(spark, data_dir, rules), ["hex_code"])


def match_candidates(
    spark: SparkSession, data_dir: str, *, rules: TurnaroundRules = DEFAULT_RULES
) -> DataFrame:
    """Return candidate pairs of ADS-B and radar turnarounds that could be the same visit."""
    return reconciliation.find_candidate_pairs(
        *load_sensor_episodes(spark, data_dir, rules), rules
    )


def greedy_match(
    spark: SparkSession, data_dir: str, *, rules: TurnaroundRules = DEFAULT_RULES
) -> DataFrame:
    """Match ADS-B and radar turnarounds one-to-one, including pairs that fail the duration check."""
    return reconciliation.match_turnarounds(
        *load_sensor_episodes(spark, data_dir, rules), rules
    )


def unconfirmed_turnarounds(
    spark: SparkSession, data_dir: str, *, rules: TurnaroundRules = DEFAULT_RULES
) -> DataFrame:
    """Return each sensor's turnarounds that the other sensor doesn't confirm, with the reason."""
    audit_df = reconciliation.audit_turnarounds(
        *load_sensor_episodes(spark, data_dir, rules), rules
    )
    return audit_df.filter("outcome != 'confirmed'").withColumnRenamed(
        "outcome", "reason"
    )


def aircraft_coverage(
    spark: SparkSession, data_dir: str, *, rules: TurnaroundRules = DEFAULT_RULES
) -> DataFrame:
    """Count each aircraft's turnarounds per sensor, and how many are confirmed by both sensors."""
    is_adsb = col("sensor") == "adsb"
    return (
        reconciliation.audit_turnarounds(
            *load_sensor_episodes(spark, data_dir, rules), rules
        )
        .groupBy("hex_code")
        .agg(
            count_if(is_adsb).alias("adsb_episodes"),
            count_if(~is_adsb).alias("radar_episodes"),
            count_if(is_adsb & (col("outcome") == "confirmed")).alias("confirmed"),
        )
        .withColumn("in_both", expr("adsb_episodes > 0 AND radar_episodes > 0"))
    )


def match_difference_histogram(
    spark: SparkSession,
    data_dir: str,
    *,
    bin_s: int = 60,
    rules: TurnaroundRules = DEFAULT_RULES,
) -> DataFrame:
    """Return histograms of the start time and duration differences between matched ADS-B and radar turnarounds."""
    differences_df = greedy_match(spark, data_dir, rules=rules).unpivot(
        [], ["start_diff", "tt_diff"], "measure", "diff"
    )
    binned_df = differences_df.withColumn("lower_s", floor_to(floor("diff"), bin_s))
    return cumulative_histogram(binned_df, "lower_s", lit(1), "n_pairs", by=["measure"])


def match_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    start_limits_s: Sequence[int] = (900, 1800, 3600, 7200),
    duration_limits_s: Sequence[int] = (1500, 3000, 6000),
    rules: TurnaroundRules = DEFAULT_RULES,
) -> DataFrame:
    """Compare the number of confirmed turnarounds across start time and duration tolerances.

    Matching is rerun for each start tolerance, because extra candidates change the greedy assignment.
    The episodes are computed once and checkpointed.
    """
    episode_dfs = run_concurrently(
        spark,
        *(
            partial(checkpoint, df)
            for df in load_sensor_episodes(spark, data_dir, rules)
        ),
    )
    match_dfs = [
        reconciliation.match_turnarounds(
            *episode_dfs, replace(rules, start_tolerance_s=limit)
        ).select(lit(limit).alias("start_limit_s"), "tt_diff")
        for limit in start_limits_s
    ]
    thresholds_df = create_small_dataframe(
        spark, zip(start_limits_s), "start_limit_s int"
    )
    confirmed_diff = when(col("tt_diff") <= col("duration_limit_s"), col("tt_diff"))
    return (
        union_all([*match_dfs, thresholds_df])
        .withColumn("duration_limit_s", explode(lit(list(duration_limits_s))))
        .groupBy("start_limit_s", "duration_limit_s")
        .agg(
            count("tt_diff").alias("n_matched"),
            count(confirmed_diff).alias("n_confirmed"),
            avg(confirmed_diff).alias("mean_tt_diff"),
        )
    )
