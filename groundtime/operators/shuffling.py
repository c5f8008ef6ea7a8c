"""Seeded splits, batches and permutations that are independent of row order and partitioning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    sequence,
    shiftright,
    struct,
    when,
)

from groundtime.operators.columns import fraction_to_row_count
from groundtime.operators.ordering import (
    seeded_hash,
    with_row_number,
    with_random_row_number,
)
from groundtime.session import get_shuffle_partitions

DEFAULT_SEED = 314
MAX_BITS_PER_PASS = 16


def _lowest_hashes_condition(df: DataFrame, row_hash: Column, share: float) -> Column:
    """Return a condition matching exactly the ``floor(share * rows)`` rows with the lowest hashes.

    Uses radix selection: each pass counts rows by a longer hash prefix, within the bucket containing the cutoff.
    """
    rows_needed, shift, bucket_size = None, 64, 0
    while shift:
        shift -= min(max(bucket_size.bit_length() + 2, 10), MAX_BITS_PER_PASS, shift)
        prefix = shiftright(row_hash, shift)
        histogram = (
            df.groupBy(prefix.alias("prefix")).count().toArrow().sort_by("prefix")
        )
        offsets = np.concatenate([[0], np.cumsum(histogram["count"].to_numpy())])
        if rows_needed is None:
            rows_needed = fraction_to_row_count(int(offsets[-1]), share)
            if rows_needed == offsets[-1]:
                return lit(True)
        index = int(np.searchsorted(offsets, rows_needed, side="right")) - 1
        cutoff_prefix, bucket_size = (
            column[index].as_py() for column in histogram.columns
        )
        rows_needed -= int(offsets[index])
        if rows_needed == 0:
            return prefix < cutoff_prefix
        df = df.filter(prefix == cutoff_prefix)
    raise ValueError(
        "Rows at the cut share their identity, so the split can't be exact"
    )


def split_exact(
    df: DataFrame,
    id_columns: Sequence[str],
    name: str,
    labels: tuple[str, str],
    *,
    share: float = 0.8,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign the first label to exactly ``floor(share * rows)`` random rows and the second to the rest.

    ``id_columns`` must be a unique key. A few counting passes over its hash find the cutoff, so the
    rows are never shuffled.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"The share must lie between 0 and 1, not {share}")
    in_first_split = _lowest_hashes_condition(
        df, seeded_hash(id_columns, f"split {seed}"), share
    )
    return df.withColumn(name, when(in_first_split, labels[0]).otherwise(labels[1]))


def assign_batches(
    df: DataFrame,
    id_columns: Sequence[str],
    batch_size: int,
    *,
    shuffle: bool,
    drop_last: bool = False,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``batch_no`` and ``slot`` (the index within the batch), ordering rows randomly or by ``id_columns``."""
    if batch_size < 1:
        raise ValueError(f"The batch size must be positive, not {batch_size}")
    if shuffle:
        numbered_df = with_random_row_number(
            df, id_columns, f"batches {seed}", "_position"
        )
    else:
        numbered_df = with_row_number(df, id_columns, "_position")
    if drop_last:
        numbered_df = numbered_df.filter(
            col("_position") < df.count() // batch_size * batch_size
        )
    batch_columns = {
        "batch_no": expr(f"_position DIV {batch_size}"),
        "slot": expr(f"int(_position % {batch_size})"),
    }
    return numbered_df.withColumns(batch_columns).drop("_position")


def with_permuted_columns(
    df: DataFrame,
    id_columns: Sequence[str],
    columns: Mapping[str, str],
    *,
    within: Sequence[str] = (),
    repeats: int = 1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add copies of columns permuted uniformly at random within each group, ``repeats`` times.

    Returns one row per input row and ``repeat``. ``columns`` maps each new column to its source
    column in the donor row. Rows are numbered in two independent random orders and joined on group
    and position, so the join key is unique on both sides within a repeat, regardless of group size.
    """
    repeat_index = explode(sequence(lit(0), lit(repeats - 1)))
    join_key = struct("_position", *within)
    donor_values = struct(
        *(col(source).alias(name) for name, source in columns.items())
    )
    donors_df = df.withColumns({"_gift": donor_values, "repeat": repeat_index})
    donors_df = with_random_row_number(
        donors_df,
        ["repeat", *id_columns],
        f"donors {seed}",
        "_position",
        partition_by=["repeat", *within],
    )
    receivers_df = with_random_row_number(
        df, id_columns, f"receivers {seed}", "_position", partition_by=within
    )
    permuted_df = donors_df.select(
        join_key.alias("_seat"), "repeat", "_gift"
    ).repartition(get_shuffle_partitions(df.sparkSession), "_seat")
    return permuted_df.join(
        receivers_df.withColumn("_seat", join_key), "_seat", "left"
    ).select(*df.columns, "repeat", "_gift.*")


def permute_column(
    df: DataFrame,
    column: str,
    id_column: str,
    *,
    within: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``donor_<id_column>`` and ``shuffled_<column>``, permuting across all rows or ``within`` groups."""
    column_mapping = {f"donor_{id_column}": id_column, f"shuffled_{column}": column}
    return with_permuted_columns(
        df, [id_column], column_mapping, within=within, seed=seed
    ).drop("repeat")
