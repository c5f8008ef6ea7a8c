"""Transformations for the transponder (ADS-B) feed. An aircraft that reports no altitude is treated as on the ground."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from groundtime.feeds.rules import DEFAULT_RULES, TurnaroundRules
from groundtime.functions.times import parse_positional_timestamp
from groundtime.operators.episodes import sessionize
from groundtime.operators.gaps import elapsed_episodes
from groundtime.operators.rows import (
    all_missing,
    deduplicate_by_key,
    filter_duration,
    keep_all_null,
)

PING_SCHEMA = "hex_code string, unix_time bigint"
TURNAROUND_SCHEMA = (
    "hex_code string, turnaround bigint, start_time bigint, end_time bigint"
)

_HEIGHT_COLUMNS = ("frn140_height", "frn145_flight_level")


def ground_pings(messages: DataFrame) -> DataFrame:
    """Return the aircraft address and time in epoch seconds for each message sent on the ground.

    Pings with a missing address or an unparseable time are kept, with nulls in those columns.
    """
    return keep_all_null(messages, _HEIGHT_COLUMNS).select(
        col("frn80_address").alias("hex_code"),
        parse_positional_timestamp(col("frn73_time")).alias("unix_time"),
    )


def add_validation_outcome(messages: DataFrame) -> DataFrame:
    """Add an ``outcome`` column with each message's first rejection reason, or ``usable`` if there is none."""
    outcome = (
        when(~all_missing(_HEIGHT_COLUMNS), "airborne")
        .when(col("frn80_address").isNull(), "no_address")
        .when(parse_positional_timestamp(col("frn73_time")).isNull(), "bad_time")
    )
    return messages.withColumn("outcome", outcome.otherwise("usable"))


def sessions_to_turnarounds(sessions: DataFrame, rules: TurnaroundRules) -> DataFrame:
    """Convert sessions within the duration limits to turnarounds. Overlong sessions are dropped, not truncated."""
    valid_sessions = filter_duration(
        sessions, "duration", rules.min_duration_s, rules.max_duration_s
    )
    return valid_sessions.selectExpr(
        "hex_code",
        "duration AS turnaround",
        "start AS start_time",
        "start + duration AS end_time",
    )


def turnarounds(pings: DataFrame, rules: TurnaroundRules = DEFAULT_RULES) -> DataFrame:
    """Detect turnarounds by sessionizing each aircraft's ground pings, with ``max_silence_s`` as the session gap."""
    return sessions_to_turnarounds(
        sessionize(pings, "hex_code", "unix_time", rules.max_silence_s), rules
    )


def detect_legacy_turnarounds(
    pings: DataFrame, rules: TurnaroundRules = DEFAULT_RULES
) -> DataFrame:
    """Detect turnarounds with the legacy rule, which is kept only to reproduce earlier results.

    Elapsed time is measured from an aircraft's first ping and never resets, so only pings within the first
    ``max_silence_s`` count, each producing its own row. Rows are deduplicated on start time alone, keeping
    the lowest address and then the earliest end time.
    """
    max_elapsed_s = min(rules.max_silence_s, rules.max_duration_s)
    episodes = elapsed_episodes(
        pings, "hex_code", "unix_time", rules.min_duration_s, max_elapsed_s
    )
    return deduplicate_by_key(episodes, ["start"], ["hex_code", "end"]).selectExpr(
        "hex_code", "duration AS turnaround", "start AS start_time", "`end` AS end_time"
    )
