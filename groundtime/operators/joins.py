"""Band and as-of joins, implemented as equi-joins on time buckets so that hot keys spread across tasks."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bitwise_not,
    col,
    explode,
    greatest,
    lag,
    struct,
    unix_micros,
)

from groundtime.functions.times import floor_to, micros_to_seconds
from groundtime.operators.rows import deduplicate_by_key


def band_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    left_time: str,
    right_time: str,
    tolerance: int,
) -> DataFrame:
    """Join rows with equal keys whose integer times differ by strictly less than ``tolerance``.

    Buckets are ``2 * tolerance`` wide, so all matches for a right row fall within two adjacent buckets.
    """
    width = 2 * tolerance
    lower_bucket = floor_to(col(right_time) - tolerance, width)
    left = left.withColumn("_bucket", floor_to(col(left_time), width))
    right = right.withColumn(
        "_bucket", explode(array(lower_bucket, lower_bucket + width))
    )
    joined_df = left.join(right, [*key, "_bucket"]).drop("_bucket")
    return joined_df.filter(F.abs(col(left_time) - col(right_time)) < tolerance)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    *,
    key: Sequence[str] = (),
    left_seconds: Column,
    right_timestamp: str,
    tiebreak: str,
    columns: Sequence[str],
    direction: Literal["forward", "backward"],
    tolerance_s: int,
) -> DataFrame:
    """Add to each left row the ``columns`` of the nearest right row within ``tolerance_s`` in the given direction.

    ``left_seconds`` holds whole epoch seconds. Both bounds are inclusive, and among right rows with the
    same timestamp the highest integer ``tiebreak`` wins. Unmatched left rows are kept.

    The right side is deduplicated to one row per key and second, and each row is assigned a validity
    interval. A plain left join then yields at most one match per left row.
    """
    if direction not in ("forward", "backward"):
        raise ValueError(
            f"The direction must be 'forward' or 'backward', not {direction!r}"
        )
    # A backward join is a forward join on negated times.
    sign = 1 if direction == "forward" else -1
    left_time = left_seconds * sign
    right_micros = unix_micros(right_timestamp) * sign
    intervals_df = _bucket_validity_intervals(
        right.withColumn("_values", struct(*columns)),
        key,
        right_micros,
        tiebreak,
        tolerance_s,
    )
    key_conditions = [col(name) == col(f"_{name}") for name in key]
    time_conditions = [
        floor_to(left_time, tolerance_s + 1) == col("_bucket"),
        left_time.between(col("_since"), col("_second")),
    ]
    return left.join(intervals_df, key_conditions + time_conditions, "left").select(
        *left.columns, "_values.*"
    )


def _bucket_validity_intervals(
    right: DataFrame,
    key: Sequence[str],
    micros: Column,
    tiebreak: str,
    tolerance_s: int,
) -> DataFrame:
    """Return the interval ``_since`` to ``_second`` in which each row is the next match, per bucket it overlaps."""
    candidates_df = right.select(
        *key,
        "_values",
        struct(micros, bitwise_not(tiebreak)).alias("_preference"),
        micros_to_seconds(micros).alias("_second"),
        (-micros_to_seconds(-micros) - tolerance_s).alias("_reach"),
    )
    second, width = col("_second"), tolerance_s + 1
    buckets = array_distinct(
        array(floor_to(second - tolerance_s, width), floor_to(second, width))
    )
    prev_second = lag(second).over(Window.partitionBy(*key, "_bucket").orderBy(second))
    bucketed_df = deduplicate_by_key(
        candidates_df, [*key, "_second"], ["_preference"]
    ).withColumn("_bucket", explode(buckets))
    valid_from = greatest(prev_second + 1, "_reach").alias("_since")
    return bucketed_df.select(
        *(col(name).alias(f"_{name}") for name in key),
        "_bucket",
        valid_from,
        second,
        "_values",
    )


def semi_join_keys(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the left rows whose key also exists in ``right``."""
    return left.join(right.select(*key).distinct(), list(key), "left_semi")
