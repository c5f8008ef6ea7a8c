"""Episode detection in keyed observations: sessionization and negative-to-positive sign changes.

Times are integers in any consistent unit. An episode is a row of ``key, start, duration``.

Raw observations are never sorted per key. They are pre-aggregated before the shuffle to the first
and last observation of each time slice, and only these summaries are sorted per key. Their number
is bounded by the time range (35,040 15-minute slices a year), regardless of key skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, signum, struct, when

from groundtime.functions.times import floor_to
from groundtime.operators.rows import drop_null_rows


def summarise_slices(
    df: DataFrame,
    key: Sequence[str],
    time: str,
    width: int | Column,
    sort_key: Column | None = None,
) -> DataFrame:
    """Aggregate observations to ``key, slice, first, last``: the minimum and maximum ``sort_key`` per slice.

    ``sort_key`` defaults to the time column. Observations with a null key or time are dropped.
    """
    sort_key = col(time) if sort_key is None else when(col(time).isNotNull(), sort_key)
    grouped = drop_null_rows(df, key).groupBy(
        *key, floor_to(col(time), width).alias("slice")
    )
    # Filter on the aggregate so that Spark doesn't parse each timestamp again in a pushed-down filter.
    return grouped.agg(
        F.min(sort_key).alias("first"), F.max(sort_key).alias("last")
    ).filter(col("first").isNotNull())


def merge_slices(summaries_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge slice summaries from separate batches. Duplicate summaries don't affect the result."""
    return summaries_df.groupBy(*key, "slice").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )


def sessionize_slices(
    summaries_df: DataFrame, key: Sequence[str], max_gap: int | Column
) -> DataFrame:
    """Group slices into sessions. Slices must be no wider than ``max_gap``, or they could hide a session boundary."""
    key_window = Window.partitionBy(*key).orderBy("slice")
    is_same_session = col("first") - lag("last").over(key_window) <= max_gap
    flagged_df = summaries_df.withColumn(
        "opened", when(is_same_session, None).otherwise(col("first"))
    )
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sessions = flagged_df.withColumn(
        "start", F.max("opened").over(running_window)
    ).groupBy(*key, "start")
    return sessions.agg((F.max("last") - col("start")).alias("duration"))


def sessionize(df: DataFrame, key: str, time: str, max_gap: int) -> DataFrame:
    """Group each key's observations into sessions, starting a new one after any gap longer than ``max_gap``."""
    return sessionize_slices(summarise_slices(df, [key], time, max_gap), [key], max_gap)


def signed_sort_key(time: str, tiebreak: str, signal: str) -> Column:
    """Return a struct that sorts samples by time and tiebreak and carries the sign of the signal."""
    sign = signum(signal).cast("tinyint")
    return struct(
        col(time).alias("time"), col(tiebreak).alias("tiebreak"), sign.alias("sign")
    )


def _find_sign_changes(
    df: DataFrame, key: str, before: Column, after: Column
) -> DataFrame:
    transitions_df = df.select(key, before.alias("before"), after.alias("after"))
    sign_changes_df = transitions_df.filter("before.sign < 0 AND after.sign > 0")
    return sign_changes_df.select(
        key, expr("before.time AS start"), expr("after.time - before.time AS duration")
    )


def sign_changes_between_slices(summaries_df: DataFrame, key: str) -> DataFrame:
    """Return the sign changes that cross a slice boundary, given summaries of :func:`signed_sort_key`.

    This includes every negative-to-positive change that lasts at least one slice width.
    """
    before = lag("last").over(Window.partitionBy(key).orderBy("slice"))
    return _find_sign_changes(summaries_df, key, before, col("first"))


def sign_changes_between_narrow_slices(
    summaries_df: DataFrame, key: str, coarse_width: int
) -> DataFrame:
    """Like :func:`sign_changes_between_slices`, for slices so narrow that a key may have too many for one task.

    Narrow slices are sorted within coarse slices of ``coarse_width``, and only those are sorted per key.
    """
    coarse_slice = floor_to(col("slice"), coarse_width)
    within_df = _find_sign_changes(
        summaries_df,
        key,
        lag("last").over(Window.partitionBy(key, coarse_slice).orderBy("slice")),
        col("first"),
    )
    return sign_changes_between_slices(
        merge_slices(summaries_df.withColumn("slice", coarse_slice), [key]), key
    ).unionByName(within_df)


def sign_change_episodes(
    df: DataFrame,
    key: str,
    time: str,
    tiebreak: str,
    signal: str,
    *,
    slice_width: int,
    min_duration: int = 0,
) -> DataFrame:
    """Return an episode wherever a negative sample is directly followed by a positive one.

    Samples are ordered by time and ``tiebreak``. A zero signal interrupts a sign change, and two
    samples with the same time don't form an episode. If ``min_duration`` is at least ``slice_width``,
    only the first and last sample of each slice need to be checked.
    """
    sort_key = signed_sort_key(time, tiebreak, signal)
    if min_duration >= slice_width:
        episodes_df = sign_changes_between_slices(
            summarise_slices(df, [key], time, slice_width, sort_key), key
        )
    else:
        # Among samples with the same time, only the first and last can bound an episode of non-zero duration.
        episodes_df = sign_changes_between_narrow_slices(
            summarise_slices(df, [key], time, 1, sort_key), key, slice_width
        )
    return episodes_df.filter(col("duration") >= min_duration)
