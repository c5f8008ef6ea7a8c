"""Time gaps between a key's consecutive observations, and elapsed time since its first observation.

Times are whole seconds. Duplicates are counted before the shuffle, and lag windows are partitioned
by key and day, so no task sorts more than 86,400 rows per window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    first,
    lag,
    when,
)

from groundtime.functions.times import SECONDS_PER_DAY, floor_to
from groundtime.operators.episodes import summarise_slices
from groundtime.operators.lookup import LookupTable
from groundtime.operators.rows import repeat_rows, drop_null_rows
from groundtime.session import checkpoint


def _count_by_timestamp(df: DataFrame, key: str, time: str) -> DataFrame:
    """Count rows per key and time as ``copies``, and checkpoint the result so that the input is read once."""
    counts_df = (
        drop_null_rows(df, [key]).groupBy(key, time).agg(count(time).alias("copies"))
    )
    # Null times have a count of 0. Filter on the count, not the time, so Spark doesn't parse each timestamp twice.
    return checkpoint(counts_df.filter("copies > 0"))


def distinct_time_gaps(df: DataFrame, key: str, time: str) -> DataFrame:
    """Return one row per key and distinct time.

    ``copies`` is the observation count, ``prev_time`` is the key's previous distinct time, and
    ``first_time`` is its earliest. Observations with a null key or time are dropped.
    """
    counts_df = _count_by_timestamp(df, key, time)
    key_window = Window.partitionBy(key).orderBy("slice")
    daily_df = summarise_slices(counts_df, [key], time, SECONDS_PER_DAY).select(
        key,
        "slice",
        lag("last").over(key_window).alias("day_before"),
        first("first").over(key_window).alias("first_time"),
    )
    prev_time = lag(time).over(Window.partitionBy(key, "slice").orderBy(time))
    return (
        counts_df.withColumn("slice", floor_to(col(time), SECONDS_PER_DAY))
        .join(daily_df, [key, "slice"])
        .select(
            key,
            time,
            "copies",
            coalesce(prev_time, "day_before").alias("prev_time"),
            "first_time",
        )
    )


def lag_gaps(df: DataFrame, key: str, time: str) -> DataFrame:
    """Return ``key, time, prev_time, gap, elapsed`` for every observation, including duplicates.

    ``elapsed`` is the running sum of the gaps. The three derived columns are null for a key's first observation.
    """
    distinct_df = distinct_time_gaps(df, key, time)
    duplicates_df = repeat_rows(
        distinct_df.withColumn("prev_time", col(time)), col("copies") - 1
    )
    curr_time = col(time)
    prev_time = col("prev_time")
    elapsed = when(prev_time.isNotNull(), curr_time - col("first_time"))
    return distinct_df.unionByName(duplicates_df).select(
        key,
        time,
        prev_time,
        (curr_time - prev_time).alias("gap"),
        elapsed.alias("elapsed"),
    )


def elapsed_episodes(
    df: DataFrame, key: str, time: str, min_duration: int, max_duration: int
) -> DataFrame:
    """Return the distinct intervals ``key, start, end, duration`` between a key's consecutive observations.

    ``duration`` is the time from the key's first observation to ``end``, not the interval's own length,
    and must lie between ``min_duration`` and ``max_duration``. Later observations are filtered out
    before sorting, which leaves at most ``max_duration + 1`` rows per key.
    """
    counts_df = _count_by_timestamp(df, key, time)
    first_time_lookup = LookupTable.of(
        counts_df.groupBy(key).agg(F.min(time).alias("first_time")), key
    )
    prev_time = lag(time).over(Window.partitionBy(key).orderBy(time))
    starts = array_compact(array(prev_time, when(col("copies") > 1, col(time))))
    return (
        first_time_lookup.attach(
            counts_df, col(key), {"first_time": "first_time"}, spread_by=[time]
        )
        .withColumn("duration", col(time) - col("first_time"))
        .filter(col("duration") <= max_duration)
        .withColumn("starts", starts)
        .filter(col("duration") >= min_duration)
        .select(
            key, explode("starts").alias("start"), col(time).alias("end"), "duration"
        )
    )
