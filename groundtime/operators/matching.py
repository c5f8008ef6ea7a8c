"""One-to-one matching of episodes from two sensors.

Both sides have the columns ``key, start, duration``, as integers in the same unit. A key's episodes
don't overlap and have a minimum duration, so their number is bounded by the time range (96 a day at
a 15-minute minimum), regardless of the number of underlying observations. A single shuffle by key
is therefore sufficient.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    count,
    expr,
    inline,
    lag,
    lit,
    sort_array,
    struct,
    when,
)

# Folds over a chain in time order, matching each episode to its first unmatched candidate.
# Only nearby preceding episodes can have taken a candidate, so only the last `rivals` pairs are checked.
_GREEDY_MATCH_EXPR = """
    aggregate(
        sort_array(collect_list(struct(start, duration, candidates, rivals))),
        CAST(array() AS array<struct<start: bigint, duration: bigint,
                                     partner: struct<duration: bigint, start: bigint>>>),
        (newest_first, episode) -> concat(
            transform(
                slice(array_except(episode.candidates, slice(newest_first, 1, episode.rivals).partner), 1, 1),
                free -> struct(episode.start AS start, episode.duration AS duration, free AS partner)),
            newest_first))
"""


def _union_episodes(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    columns = (key, col("start").cast("long"), col("duration").cast("long"))
    return left.select(*columns, lit(True).alias("is_left")).union(
        right.select(*columns, lit(False))
    )


def _within(key: str, tolerance: int) -> WindowSpec:
    return (
        Window.partitionBy(key)
        .orderBy("start")
        .rangeBetween(1 - tolerance, tolerance - 1)
    )


def greedy_match(
    left: DataFrame, right: DataFrame, key: str, tolerance: int
) -> DataFrame:
    """Return matched pairs as ``key, left_start, left_duration, right_start, right_duration``.

    A key's left episodes are processed in start order. Each is matched to the shortest unmatched right
    episode whose start differs by strictly less than ``tolerance``; ties go to the earlier one.

    Matching is sequential only within a chain of left episodes that share candidates. Chains are
    identified first and resolved independently; nearly all contain a single episode.
    """
    right_episode = when(~col("is_left"), struct("duration", "start"))
    candidates_df = (
        _union_episodes(left, right, key)
        .withColumn(
            "candidates",
            sort_array(collect_list(right_episode).over(_within(key, tolerance))),
        )
        .filter("is_left AND size(candidates) > 0")
    )
    key_window = Window.partitionBy(key).orderBy("start")
    overlaps_previous = array_min("candidates.start") <= lag(
        array_max("candidates.start")
    ).over(key_window)
    lookback_count = (
        count("*")
        .over(key_window.rangeBetween(-2 * tolerance, Window.currentRow))
        .cast("int")
    )
    flagged_df = candidates_df.withColumns(
        {"opens": when(overlaps_previous, 0).otherwise(1), "rivals": lookback_count}
    )
    chains_df = flagged_df.withColumn("chain", F.sum("opens").over(key_window))
    matched_df = chains_df.groupBy(key, "chain").agg(
        expr(_GREEDY_MATCH_EXPR).alias("pairs")
    )
    return matched_df.select(key, inline("pairs")).select(
        key,
        col("start").alias("left_start"),
        col("duration").alias("left_duration"),
        col("partner.start").alias("right_start"),
        col("partner.duration").alias("right_duration"),
    )


def with_differences(pairs_df: DataFrame) -> DataFrame:
    """Add ``start_diff`` and ``duration_diff``, the absolute differences between the two sides of each pair."""
    return pairs_df.withColumns(
        {
            "start_diff": expr("abs(left_start - right_start)"),
            "duration_diff": expr("abs(left_duration - right_duration)"),
        }
    )


def reconcile_episodes(
    left: DataFrame,
    right: DataFrame,
    key: str,
    start_tolerance: int,
    duration_tolerance: int,
) -> DataFrame:
    """Match greedily, then flag pairs as ``accepted`` if their durations agree within ``duration_tolerance``.

    Durations are checked after matching, so the episodes of a rejected pair are not rematched.
    """
    pairs_df = with_differences(greedy_match(left, right, key, start_tolerance))
    return pairs_df.withColumn("accepted", col("duration_diff") <= duration_tolerance)


def classify_match_outcomes(
    left: DataFrame,
    right: DataFrame,
    key: str,
    start_tolerance: int,
    duration_tolerance: int,
) -> DataFrame:
    """Return every episode from both sides with ``is_left`` and its :func:`reconcile_episodes` outcome.

    ``outcome`` is the first that applies of ``key_unseen`` (the key is missing from the other side),
    ``no_candidate``, ``not_chosen``, ``duration_mismatch`` and ``confirmed``. Both inputs are read twice.
    """
    pairs_df = reconcile_episodes(left, right, key, start_tolerance, duration_tolerance)
    match_status_df = pairs_df.selectExpr(
        key,
        "accepted",
        "stack(2, true, left_start, false, right_start) AS (is_left, start)",
    )

    def is_one_sided(window: WindowSpec) -> Column:
        return F.min("is_left").over(window) == F.max("is_left").over(window)

    episodes_df = _union_episodes(left, right, key).withColumns(
        {
            "alone": is_one_sided(Window.partitionBy(key)),
            "out_of_reach": is_one_sided(_within(key, start_tolerance)),
        }
    )
    outcome = (
        when(col("alone"), "key_unseen")
        .when(col("out_of_reach"), "no_candidate")
        .when(col("accepted").isNull(), "not_chosen")
        .when(col("accepted"), "confirmed")
        .otherwise("duration_mismatch")
    )
    joined_df = episodes_df.join(match_status_df, [key, "is_left", "start"], "left")
    return joined_df.select(
        key, "is_left", "start", "duration", outcome.alias("outcome")
    )
