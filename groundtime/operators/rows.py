"""Row filtering, deduplication and replication.

NaN is treated as missing throughout, and each filter defines how it handles missing values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnan,
    least,
    lit,
    min_by,
    sequence,
    struct,
)

from groundtime.functions.values import named, nan_to_null, quoted
from groundtime.operators.columns import FLOAT_TYPES, require_columns
from groundtime.session import get_shuffle_partitions

MAX_COPIES_PER_CHUNK = 100_000


def select_subset(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    where: Column | str | None = None,
) -> DataFrame:
    """Filter rows by ``where`` and select ``columns``. Both arguments are optional."""
    filtered_df = df if where is None else df.filter(where)
    return (
        filtered_df
        if columns is None
        else require_columns(filtered_df, columns).select(*map(named, columns))
    )


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``columns`` is null or NaN. Unlike ``dropna``, this supports predicate pushdown."""
    float_columns = {name for name, dtype in df.dtypes if dtype in FLOAT_TYPES}
    predicates = [f"{quoted(name)} IS NOT NULL" for name in columns]
    return df.filter(
        " AND ".join(
            predicates
            + [
                f"NOT isnan({quoted(name)})"
                for name in columns
                if name in float_columns
            ]
        )
    )


def all_missing(numeric_columns: Sequence[str]) -> Column:
    """Return a condition that is true when all ``numeric_columns`` are null or NaN. Zero is not missing."""
    return coalesce(*(nan_to_null(named(name)) for name in numeric_columns)).isNull()


def keep_all_null(df: DataFrame, numeric_columns: Sequence[str]) -> DataFrame:
    """Keep rows where all ``numeric_columns`` are null or NaN."""
    return df.filter(all_missing(numeric_columns))


def drop_zero_signal(df: DataFrame, signal: str) -> DataFrame:
    """Drop rows where ``signal`` is exactly 0. Rows with a missing signal are kept."""
    return df.filter(~named(signal).eqNullSafe(0))


def is_at_or_above(column: str, limit: float) -> Column:
    """Return the condition ``column >= limit``, which is false for missing values."""
    return coalesce(nan_to_null(named(column)) >= limit, lit(False))


def drop_at_or_above(df: DataFrame, column: str, limit: float) -> DataFrame:
    """Drop rows where ``column >= limit``. Rows with a missing value are kept."""
    return df.filter(~is_at_or_above(column, limit))


def filter_duration(
    df: DataFrame, duration_column: str, min_duration: float, max_duration: float
) -> DataFrame:
    """Keep rows whose duration is between ``min_duration`` and ``max_duration``, inclusive."""
    return df.filter(named(duration_column).between(min_duration, max_duration))


def filter_target(df: DataFrame, target: str, operator: str, limit: float) -> DataFrame:
    """Keep rows where ``target`` is strictly below (``<``) or above (``>``) ``limit``."""
    if operator not in ("<", ">"):
        raise ValueError(f"The operator must be '<' or '>', not {operator!r}")
    value = named(target)
    return df.filter(
        value < limit if operator == "<" else (value > limit) & ~isnan(value)
    )


def slice_target(df: DataFrame, target: str, operator: str, limit: float) -> DataFrame:
    """Like :func:`filter_target`, but ``<`` is inclusive, so the two slices cover all non-missing values."""
    return (
        df.filter(named(target) <= limit)
        if operator == "<"
        else filter_target(df, target, operator, limit)
    )


def distinct_keys(df: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """Return the distinct non-null values across ``columns`` as a single column ``name``."""
    return (
        df.select(explode(array(*map(named, columns))).alias(name)).dropna().distinct()
    )


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key in ascending ``order_by`` order, dropping rows with a missing key column.

    Uses an aggregate rather than a window, so skewed keys are partially aggregated before the shuffle.
    """
    non_key_struct = struct(*(named(name) for name in df.columns if name not in key))
    deduped_df = (
        drop_null_rows(df, key)
        .groupBy(*key)
        .agg(min_by(non_key_struct, struct(*order_by)).alias("_first"))
    )
    return deduped_df.select(*key, "_first.*").select(*map(named, df.columns))


def repeat_rows(df: DataFrame, times: Column) -> DataFrame:
    """Repeat each row ``times`` times. Large repeat counts are chunked and spread across tasks to avoid skew."""
    chunk_size = lit(MAX_COPIES_PER_CHUNK)
    chunks_df = df.filter(times > 0).withColumn(
        "_made", explode(sequence(lit(0), times - 1, chunk_size))
    )
    copy_indices = sequence(lit(1), least(times - col("_made"), chunk_size))
    repartitioned_df = chunks_df.repartition(
        get_shuffle_partitions(df.sparkSession), *map(named, chunks_df.columns)
    )
    return repartitioned_df.withColumn("_copy", explode(copy_indices)).drop(
        "_made", "_copy"
    )
