"""Summary aggregations for large tables: cumulative histograms and approximate distinct counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

# 2**14 registers give HyperLogLog a standard error below 1%.
SKETCH_BITS = 14


def cumulative_histogram(
    df: DataFrame, bin_column: str, weight: Column, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Sum ``weight`` per bin as ``name``, and add the ``cumulative_share`` up to and including each bin.

    ``bin_column`` holds each row's bin edge. The caller must bound the number of bins, because each
    histogram's cumulative sum runs in a single task.
    """
    bins_df = (
        df.groupBy(*by, bin_column).agg(F.sum(weight).alias(name)).filter(col(name) > 0)
    )
    running_window = Window.partitionBy(*by).orderBy(bin_column)
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return bins_df.withColumn(
        "cumulative_share",
        F.sum(name).over(running_window) / F.sum(name).over(total_window),
    )


def approx_distinct_counts(
    df: DataFrame, by: str, columns: Mapping[str, str], total: str
) -> DataFrame:
    """Return ``n_rows`` and approximate distinct non-null counts per group, plus an overall row labelled ``total``.

    ``columns`` maps each output name to its source column. The overall row merges the per-group
    HyperLogLog sketches, so the input is only sketched once.
    """
    sketches = [
        hll_sketch_agg(
            when(col(source).isNotNull(), xxhash64(source)), SKETCH_BITS
        ).alias(name)
        for name, source in columns.items()
    ]
    grouped_df = df.groupBy(by).agg(count("*").alias("n_rows"), *sketches)
    merged_sketches = (hll_union_agg(name, True).alias(name) for name in columns)
    total_df = grouped_df.agg(
        lit(total).alias(by),
        zeroifnull(F.sum("n_rows")).alias("n_rows"),
        *merged_sketches,
    )
    estimates = (hll_sketch_estimate(name).alias(name) for name in columns)
    return grouped_df.unionByName(total_df).select(by, "n_rows", *estimates)
