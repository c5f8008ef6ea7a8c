"""Transformations for the radar feed. Tracking stops on landing, so a visit appears as a descent followed by a climb."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, unix_micros, when

from groundtime.feeds.rules import DEFAULT_RULES, TurnaroundRules
from groundtime.functions.times import MICROS_PER_SECOND, epoch_seconds, parse_timestamp
from groundtime.operators.columns import with_pushdown_barrier
from groundtime.operators.episodes import sign_change_episodes
from groundtime.operators.ordering import with_row_number
from groundtime.operators.rows import (
    all_missing,
    drop_zero_signal,
    filter_duration,
    drop_null_rows,
)

TURNAROUND_SCHEMA = "mode_s_hex string, time_diff double, st_time double"

_CLIMB_RATE_COLUMN = "climb_rate_calc"
MIN_SLICE_WIDTH_S = 60


def outcomes(plots: DataFrame) -> DataFrame:
    """Add an ``outcome`` column with each plot's first rejection reason, or ``usable`` if there is none."""
    outcome = (
        when(col("mode_s_hex").isNull(), "no_address")
        .when(all_missing([_CLIMB_RATE_COLUMN]), "no_rate")
        .when(parse_timestamp(col("datetime_utc")).isNull(), "bad_time")
        .when(col(_CLIMB_RATE_COLUMN) == 0, "level")
    )
    return plots.withColumn("outcome", outcome.otherwise("usable"))


def with_parsed_time(plots: DataFrame) -> DataFrame:
    """Add a ``time`` column parsed from ``datetime_utc``. Missing or unparseable values become null."""
    return with_pushdown_barrier(plots, time=parse_timestamp(col("datetime_utc")))


def get_invalid_time_plots(parsed: DataFrame) -> DataFrame:
    """Return the raw plots for which :func:`with_parsed_time` produced a null ``time``, with a ``reason`` column."""
    return (
        parsed.filter("time IS NULL").drop("time").withColumn("reason", lit("bad_time"))
    )


def tracks(parsed: DataFrame) -> DataFrame:
    """Return valid climbing or descending plots from :func:`with_parsed_time`, numbered per aircraft as ``track_pos``.

    Row numbers are assigned before level-flight plots are dropped, so each of those leaves a gap in ``track_pos``.
    """
    valid_plots = drop_null_rows(
        parsed.select("row_id", "mode_s_hex", "time", _CLIMB_RATE_COLUMN),
        ["mode_s_hex", "time", _CLIMB_RATE_COLUMN],
    )
    numbered = with_row_number(
        valid_plots,
        ["time", "row_id"],
        "track_pos",
        partition_by=["mode_s_hex"],
        start=1,
    )
    time = col("time")
    return drop_zero_signal(numbered, _CLIMB_RATE_COLUMN).select(
        "row_id",
        "mode_s_hex",
        time.alias("datetime_utc"),
        _CLIMB_RATE_COLUMN,
        epoch_seconds(time).alias("unix_time"),
        "track_pos",
    )


def extract_climb_samples(plots: DataFrame, *, keep_level: bool = False) -> DataFrame:
    """Return climb rate samples as ``hex_code, micros, row_id, rate``. ``micros`` is null if the time is unparseable."""
    valid_plots = drop_null_rows(plots, ["mode_s_hex", _CLIMB_RATE_COLUMN])
    return (
        valid_plots if keep_level else drop_zero_signal(valid_plots, _CLIMB_RATE_COLUMN)
    ).select(
        col("mode_s_hex").alias("hex_code"),
        unix_micros(parse_timestamp(col("datetime_utc"))).alias("micros"),
        "row_id",
        col(_CLIMB_RATE_COLUMN).alias("rate"),
    )


def filter_plausible_episodes(episodes: DataFrame, rules: TurnaroundRules) -> DataFrame:
    """Keep episodes whose ``duration``, in microseconds, is within the turnaround duration limits."""
    return filter_duration(
        episodes,
        "duration",
        rules.min_duration_s * MICROS_PER_SECOND,
        rules.max_duration_s * MICROS_PER_SECOND,
    )


def detect_episodes(
    plots: DataFrame,
    rules: TurnaroundRules = DEFAULT_RULES,
    *,
    bridge_level: bool = True,
) -> DataFrame:
    """Detect intervals from the last plot of a descent to the next climbing plot, in microseconds.

    Level-flight plots between the two are ignored. The legacy rule, ``bridge_level=False``, misses
    episodes that contain them.
    """
    episodes = sign_change_episodes(
        extract_climb_samples(plots, keep_level=not bridge_level),
        key="hex_code",
        time="micros",
        tiebreak="row_id",
        signal="rate",
        slice_width=max(rules.min_duration_s, MIN_SLICE_WIDTH_S) * MICROS_PER_SECOND,
        min_duration=rules.min_duration_s * MICROS_PER_SECOND,
    )
    return filter_plausible_episodes(episodes, rules)


def episodes_to_turnarounds(episodes: DataFrame) -> DataFrame:
    """Project episodes to :data:`TURNAROUND_SCHEMA`, converting microseconds to seconds."""
    return episodes.select(
        col("hex_code").alias("mode_s_hex"),
        (col("duration") / MICROS_PER_SECOND).alias("time_diff"),
        (col("start") / MICROS_PER_SECOND).alias("st_time"),
    )
