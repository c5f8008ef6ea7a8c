"""Distributed row numbering, global or within groups of any size, without a single-partition sort.

Rows are assigned to ordered buckets of roughly equal size. A row's number is its position within its
bucket plus the row count of all preceding buckets; only the bucket sizes are summed centrally.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from groundtime.operators.lookup import LookupTable
from groundtime.session import checkpoint, get_shuffle_partitions


def _bucket_key(bucket_id: Column, partition_by: Sequence[str]) -> Column:
    """Build the bucket's join key. Struct fields compare null-safely, so null is treated as a regular group."""
    group = struct(lit(0).alias("_all"), *partition_by)
    return struct(bucket_id.alias("number"), group.alias("group"))


def _bucket_offset() -> Column:
    return F.sum("_rows").over(
        Window.partitionBy("_cell.group").orderBy("_cell.number")
    ) - col("_rows")


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    *,
    partition_by: Sequence[str] = (),
    start: int = 0,
) -> DataFrame:
    """Number each group's rows consecutively in the given order, beginning at ``start``.

    Buckets are Spark's range partitions over the group and sort columns, so a large group spans many.
    Range boundaries are sampled, so the sorted rows are checkpointed before they are counted. End
    ``order_by`` with a unique column: tied rows are numbered arbitrarily and stay in one bucket.
    """
    sort_key = [*partition_by, *order_by]
    sorted_df = checkpoint(
        df.repartitionByRange(*sort_key)
        .sortWithinPartitions(*sort_key)
        .withColumns(
            {
                "_partition": spark_partition_id(),
                "_serial": monotonically_increasing_id(),
            }
        )
    )
    bucket_aggs = (count("*").alias("_rows"), F.min("_serial").alias("_lowest"))
    if partition_by:
        bucket_key = _bucket_key(col("_partition"), partition_by)
        buckets_df = sorted_df.groupBy(bucket_key.alias("_cell")).agg(*bucket_aggs)
        offset_lookup = LookupTable.of(
            buckets_df.select(
                "_cell", (_bucket_offset() - col("_lowest")).alias("_shift")
            ),
            "_cell",
        )
        offset_df = offset_lookup.attach(
            sorted_df, bucket_key, {"_shift": "_shift"}, spread_by=["_serial"]
        )
    else:
        offset_df = sorted_df.withColumn(
            "_shift",
            _partition_offset(
                sorted_df.groupBy("_partition").agg(*bucket_aggs).collect()
            ),
        )
    return offset_df.withColumn(name, expr("_serial + _shift") + start).drop(
        "_partition", "_serial", "_shift"
    )


def _partition_offset(partition_stats: Sequence[Row]) -> Column:
    """Return each row's partition offset. Without groups, there are few enough to inline as an array literal."""
    partition_ids, row_counts, min_row_ids = (
        np.array(sorted(partition_stats), dtype=np.int64).reshape(-1, 3).T
    )
    offsets = np.zeros(partition_ids.max(initial=0) + 1, np.int64)
    offsets[partition_ids] = row_counts.cumsum() - row_counts - min_row_ids
    return expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_partition]")


def seeded_hash(id_cols: Sequence[str], seed: int | str) -> Column:
    """Return a pseudo-random 64-bit integer that depends only on the seed and the values of ``id_cols``.

    Unlike ``rand``, it is deterministic regardless of row order, partitioning and task
    retries.
    """
    return xxhash64(lit(str(seed)), *id_cols)


def with_random_row_number(
    df: DataFrame,
    id_cols: Sequence[str],
    seed: int | str,
    name: str,
    *,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Number each group's rows from 0 in a random order determined by the seed.

    Buckets are the leading bits of :func:`seeded_hash`, so they are balanced without sampling.
    ``id_cols`` must uniquely identify a row within its group. ``df`` is read twice.
    """
    bucket_bits = (4 * get_shuffle_partitions(df.sparkSession)).bit_length()
    row_hash = seeded_hash(id_cols, seed)
    bucketed_df = df.withColumns(
        {
            "_draw": row_hash,
            "_cell": _bucket_key(shiftright(row_hash, 64 - bucket_bits), partition_by),
        }
    )
    offsets_df = (
        bucketed_df.groupBy("_cell")
        .agg(count("*").alias("_rows"))
        .select("_cell", _bucket_offset().alias("_before"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("_cell").orderBy("_draw", *id_cols)
    )
    numbered_df = bucketed_df.join(offsets_df, "_cell", "left").withColumn(
        name, col("_before") + rank_in_bucket - 1
    )
    return numbered_df.drop("_draw", "_cell", "_before")


def sort_rows(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort ascending, with nulls last."""
    return df.orderBy(*map(asc_nulls_last, order_by))


def head_rows(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows in the given order. Each task keeps only its local top ``n``."""
    return sort_rows(df, order_by).limit(n)
