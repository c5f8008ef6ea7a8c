"""Point-in-time features from an aircraft's previous turnarounds, to help models identify consistently slow aircraft."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from groundtime.functions.times import MICROS_PER_SECOND, parse_timestamp
from groundtime.ml.preparation import SPLIT, TARGET
from groundtime.operators.history import with_history
from groundtime.plans.samples import IS_TRAIN, read_combined_splits
from groundtime.sources.catalog import ROW_ID


def with_aircraft_history(df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Add features computed from the turnarounds in ``history_df`` that ended strictly before each row's start.

    Only turnarounds with a finite target and parseable timestamps with start <= end are used. ``n_earlier`` and
    ``mean_earlier_s`` are the count and mean target of those with the same ``mode_s_hex`` (exact match, no
    normalisation). ``last_s`` is the target of the latest to end, with ties broken by highest ``row_id``, and
    ``since_last_s`` is the time since it ended. ``fleet_mean_s`` is the mean target across all aircraft.
    """
    start, end = (
        unix_micros(parse_timestamp(col(f"{prefix}_datetime")))
        for prefix in ("start", "end")
    )
    target = col(TARGET).cast("double")
    valid_df = history_df.filter((F.abs(target) < float("inf")) & (start <= end))
    events_df = valid_df.select(
        "mode_s_hex",
        end.alias("time"),
        col(ROW_ID).alias("tiebreak"),
        target.alias("value"),
    )
    aircraft_stats_df = with_history(
        df.withColumn("_start", start), "_start", events_df, "_own", key=["mode_s_hex"]
    )
    features = {
        "n_earlier": col("_own.count"),
        "mean_earlier_s": col("_own.mean"),
        "last_s": col("_own.last.value"),
        "since_last_s": (col("_start") - col("_own.last.time")) / MICROS_PER_SECOND,
        "fleet_mean_s": col("_fleet.mean"),
    }
    return (
        with_history(aircraft_stats_df, "_start", events_df, "_fleet")
        .withColumns(features)
        .drop("_start", "_own", "_fleet")
    )


def aircraft_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute history features for every train and test row from training turnarounds that ended before its start."""
    splits_df = read_combined_splits(spark, data_dir)
    keys_df = splits_df.select(SPLIT, ROW_ID, "mode_s_hex", "start_datetime")
    return with_aircraft_history(keys_df, splits_df.filter(IS_TRAIN)).drop(
        "mode_s_hex", "start_datetime"
    )
