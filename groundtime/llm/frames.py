"""Shared DataFrame helpers for the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, struct, xxhash64

from groundtime.functions.values import named
from groundtime.session import get_shared_dir, switched_on, make_timestamped_name

# Unicode ranges for Thai and Lao, Burmese, Khmer, kana and Chinese, which are written without spaces.
UNSPACED_SCRIPT_RANGES = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003134f"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared directory, where it survives executor loss, and read it back.

    Spark cleans up the upstream shuffle files and gets size statistics for the table. In a join with it,
    Spark can also split skewed keys on the other side, which it can't do directly after an aggregate.
    """
    spark = df.sparkSession
    path = f"{get_shared_dir(spark)}/{make_timestamped_name('table')}"
    with switched_on(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return coalesce(named(col_name).cast("string"), lit(""))


def sanitise_utf8(col_name: str) -> Column:
    """Like :func:`text_or_empty`, but also replace invalid UTF-8 bytes, which Python would fail to decode."""
    return make_valid_utf8(text_or_empty(col_name))


def document_key(id_col: str, text_col: str) -> Column:
    """Return a non-null join key that distinguishes different texts with the same id or a null id."""
    return struct(
        named(id_col).alias("id"), xxhash64(text_or_empty(text_col)).alias("version")
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into tables of about ``target_rows`` rows, never splitting a key."""
    buffer = None
    for batch in batches:
        batch_table = pa.Table.from_batches([batch])
        buffer = (
            batch_table if buffer is None else pa.concat_tables([buffer, batch_table])
        )
        keys, start = buffer[key].to_numpy(), 0
        while start + target_rows < len(keys):
            stop = int(
                np.searchsorted(keys, keys[start + target_rows - 1], side="right")
            )
            if stop == len(keys):
                break
            yield buffer.slice(start, stop - start)
            start = stop
        buffer = buffer.slice(start)
    if buffer:
        yield buffer


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run: lengths 2 and 3 give 0, 1, 0, 1, 2."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
