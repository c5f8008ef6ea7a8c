"""Lookup joins that choose between a broadcast and a salted shuffle based on table size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from groundtime.functions.values import named
from groundtime.operators.rows import deduplicate_by_key
from groundtime.session import checkpoint, get_shuffle_partitions

MAX_BROADCAST_BYTES = 64 * 2**20
MAX_HOT_KEYS = 512
NUM_SALTS = 16


def can_broadcast(n_bytes: int) -> bool:
    """Return whether a table of ``n_bytes`` is small enough to broadcast."""
    return n_bytes <= MAX_BROADCAST_BYTES


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return a conservative (high) estimate of each row's broadcast size in bytes."""
    size = lit(16 * (len(df.columns) + 1)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size += zeroifnull(octet_length(named(field.name)))
        elif not isinstance(field.dataType, AtomicType):
            size += zeroifnull(octet_length(to_json(named(field.name)))) * 4
    return size


@dataclass(frozen=True)
class LookupTable:
    """A table with one row per ``key``, and its estimated size.

    Tables up to :data:`MAX_BROADCAST_BYTES` are broadcast. Larger ones use a shuffle join
    in which hot keys are salted to avoid skew.
    """

    table: DataFrame
    key: str
    n_bytes: int

    @classmethod
    def of(cls, df: DataFrame, key: str) -> LookupTable:
        """Checkpoint ``df`` and estimate its size."""
        df = checkpoint(df)
        return cls(df, key, df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0)

    def attach(
        self,
        df: DataFrame,
        on: Column,
        columns: Mapping[str, str],
        spread_by: Sequence[str],
    ) -> DataFrame:
        """Left-join the lookup table to ``df`` on the join key ``on``. Unmatched or null keys yield nulls.

        ``columns`` maps each output column to its source column in the lookup table. The ``spread_by``
        columns are hashed to choose a row's salt, so they should vary among rows that share a key.
        """
        value_cols = (named(source).alias(name) for name, source in columns.items())
        lookup_df = self.table.select(named(self.key).alias("_key"), *value_cols)
        keyed_df = df.withColumn("_key", on)
        if can_broadcast(self.n_bytes):
            return keyed_df.join(broadcast(lookup_df), "_key", "left").drop("_key")
        n_salts = lit(NUM_SALTS) if df.isStreaming else _salts_per_key(keyed_df)
        keyed_df = keyed_df.withColumn("_salt", pmod(F.hash(*spread_by), n_salts))
        lookup_df = lookup_df.withColumn(
            "_salt", explode(sequence(lit(0), n_salts - 1))
        )
        return keyed_df.join(lookup_df.hint("merge"), ["_key", "_salt"], "left").drop(
            "_key", "_salt"
        )


def _salts_per_key(keyed_df: DataFrame) -> Column:
    """Return the number of salts per key: the shuffle partition count for hot keys, otherwise 1.

    Each unsalted key accounts for less than ``1 / MAX_HOT_KEYS`` of the rows.
    """
    key_hash = xxhash64("_key")
    counts_df = keyed_df.groupBy(key_hash.alias("digest")).count()
    hot_key_hashes = [
        row.digest
        for row in counts_df.orderBy(desc("count")).limit(MAX_HOT_KEYS).collect()
    ]
    return when(
        key_hash.isin(hot_key_hashes), get_shuffle_partitions(keyed_df.sparkSession)
    ).otherwise(1)


def build_deduplicated_lookup(
    df: DataFrame, key: str, order_by: Sequence[str]
) -> LookupTable:
    """Build a lookup table from ``df``, keeping the first row per key in ``order_by`` order."""
    return LookupTable.of(deduplicate_by_key(df, [key], order_by), key)
