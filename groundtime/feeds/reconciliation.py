"""Reconciliation of ADS-B and radar turnarounds.

ADS-B is the more accurate sensor, so its turnarounds drive the matching. Times are kept as integer
microseconds until the final projection so that threshold comparisons are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from groundtime.feeds.rules import DEFAULT_RULES, TurnaroundRules
from groundtime.functions.times import MICROS_PER_SECOND
from groundtime.operators.joins import band_join
from groundtime.operators.matching import (
    classify_match_outcomes,
    reconcile_episodes,
    with_differences,
)

MATCH_SCHEMA = (
    "hex_code string, radar_time_diff double, radar_start_time double, "
    "adsb_time_diff bigint, adsb_start_time bigint, start_diff double, tt_diff double"
)


def _to_adsb_episodes(adsb_turnarounds: DataFrame) -> DataFrame:
    return adsb_turnarounds.selectExpr(
        "hex_code",
        f"start_time * {MICROS_PER_SECOND} AS start",
        f"turnaround * {MICROS_PER_SECOND} AS duration",
    )


def _get_tolerances_micros(rules: TurnaroundRules) -> tuple[int, int]:
    return (
        rules.start_tolerance_s * MICROS_PER_SECOND,
        rules.duration_tolerance_s * MICROS_PER_SECOND,
    )


def _convert_to_seconds(pairs: DataFrame, *extra_columns: str) -> DataFrame:
    return pairs.selectExpr(
        "hex_code",
        f"right_duration / {MICROS_PER_SECOND} AS radar_time_diff",
        f"right_start / {MICROS_PER_SECOND} AS radar_start_time",
        f"left_duration DIV {MICROS_PER_SECOND} AS adsb_time_diff",
        f"left_start DIV {MICROS_PER_SECOND} AS adsb_start_time",
        f"start_diff / {MICROS_PER_SECOND} AS start_diff",
        f"duration_diff / {MICROS_PER_SECOND} AS tt_diff",
        *extra_columns,
    )


def find_candidate_pairs(
    adsb_turnarounds: DataFrame,
    radar_episodes: DataFrame,
    rules: TurnaroundRules = DEFAULT_RULES,
) -> DataFrame:
    """Return all pairs of ADS-B and radar turnarounds for the same aircraft that are within the start tolerance."""
    left = _to_adsb_episodes(adsb_turnarounds).toDF(
        "hex_code", "left_start", "left_duration"
    )
    right = radar_episodes.selectExpr(
        "hex_code", "start AS right_start", "duration AS right_duration"
    )
    pairs = band_join(
        left,
        right,
        ["hex_code"],
        "left_start",
        "right_start",
        rules.start_tolerance_s * MICROS_PER_SECOND,
    )
    return _convert_to_seconds(with_differences(pairs))


def match_turnarounds(
    adsb_turnarounds: DataFrame,
    radar_episodes: DataFrame,
    rules: TurnaroundRules = DEFAULT_RULES,
) -> DataFrame:
    """Match turnarounds one-to-one. ``accepted`` is true if a pair's durations agree within the tolerance."""
    pairs = reconcile_episodes(
        _to_adsb_episodes(adsb_turnarounds),
        radar_episodes,
        "hex_code",
        *_get_tolerances_micros(rules),
    )
    return _convert_to_seconds(pairs, "accepted")


def get_confirmed_turnarounds(
    adsb_turnarounds: DataFrame,
    radar_episodes: DataFrame,
    rules: TurnaroundRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the accepted matches, i.e. the turnarounds confirmed by both sensors."""
    return (
        match_turnarounds(adsb_turnarounds, radar_episodes, rules)
        .filter("accepted")
        .drop("accepted")
    )


def audit_turnarounds(
    adsb_turnarounds: DataFrame,
    radar_episodes: DataFrame,
    rules: TurnaroundRules = DEFAULT_RULES,
) -> DataFrame:
    """Return all turnarounds from both sensors with an ``outcome`` of ``confirmed`` or the rejection reason."""
    outcomes = classify_match_outcomes(
        _to_adsb_episodes(adsb_turnarounds),
        radar_episodes,
        "hex_code",
        *_get_tolerances_micros(rules),
    )
    return outcomes.replace("key_unseen", "aircraft_unseen", "outcome").select(
        when(col("is_left"), "adsb").otherwise("radar").alias("sensor"),
        "hex_code",
        (col("start") / MICROS_PER_SECOND).alias("start_s"),
        (col("duration") / MICROS_PER_SECOND).alias("duration_s"),
        "outcome",
    )
