"""Persistent Parquet tables that are updated incrementally through a change log.

Each commit is written to a new numbered directory and becomes visible only once that directory is marked
complete, so an interrupted write leaves the table unchanged. Committed files are never rewritten or
deleted. A table supports concurrent readers but only one writer at a time.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, expr, lit, struct

from groundtime.operators.rows import deduplicate_by_key
from groundtime.session import checkpoint, create_small_dataframe
from groundtime.sources.files import list_names
from groundtime.sources.stages import write_stage
from groundtime.sources.versions import is_complete

COMMITS_PER_DIGEST = 16


@dataclass(frozen=True)
class AppendLog:
    """An append-only commit log. ``fold`` must compact any range of commits without changing its meaning.

    Every 16th commit also writes a compacted digest of the last 16, every 256th of the last 256, and so
    on. A reader therefore opens a few dozen directories at most, regardless of the log's length. If
    ``period`` is set, each directory is partitioned by that integer expression.
    """

    spark: SparkSession
    path: str
    schema: str
    fold: Callable[[DataFrame], DataFrame]
    period: Column | None = None

    def version(self) -> int:
        """Return the number of complete commits. Versions are contiguous, so a binary search avoids a full listing."""

        def is_missing(version: int) -> bool:
            return not is_complete(self.spark, self._folder("commit", version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def read(self, periods: Collection[int] | None = None) -> DataFrame:
        """Return the committed rows, partially compacted. If ``periods`` is given, other partitions are pruned."""
        return self._read(0, self.version(), periods)

    def append(self, df: DataFrame) -> DataFrame:
        """Commit ``df`` and return its rows as read back from storage."""
        version = self.version() + 1
        self._write(df, self._folder("commit", version))
        if self.version() != version:
            raise RuntimeError(
                f"Commit {version} to {self.path} did not take effect; is there a second writer?"
            )
        if (span := _compaction_span(version)) > 1:
            self._write(
                self.fold(self._read(version - span, version)),
                self._folder("digest", version),
            )
        return self._scan([self._folder("commit", version)])

    def _write(self, df: DataFrame, folder: str) -> None:
        if self.period is None:
            write_stage(df, folder)
        else:
            write_stage(
                df.withColumn("period", self.period), folder, partition_by=["period"]
            )

    def _folder(self, kind: str, version: int) -> str:
        return f"{self.path}/{kind}-{version:010d}"

    def _read(
        self,
        after_version: int,
        end_version: int,
        periods: Collection[int] | None = None,
    ) -> DataFrame:
        paths = []
        while end_version > after_version:
            span = _compaction_span(end_version)
            has_digest = span > 1 and is_complete(
                self.spark, self._folder("digest", end_version)
            )
            paths.append(
                self._folder("digest" if has_digest else "commit", end_version)
            )
            end_version -= span if has_digest else 1
        if periods is not None:
            # Top-level data files predate the table's partitioning and may contain rows from any period.
            partitions = {f"period={period}" for period in periods}
            entries = (
                (folder, name)
                for folder in paths
                for name in list_names(self.spark, folder)
            )
            paths = [
                f"{folder}/{name}"
                for folder, name in entries
                if name in partitions or name.startswith("part-")
            ]
        return self._scan(paths)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_small_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )


def _compaction_span(version: int) -> int:
    span = 1
    while version % (span * COMMITS_PER_DIGEST) == 0:
        span *= COMMITS_PER_DIGEST
    return span


class KeyedTable:
    """A merge-on-read table that is unique on ``key`` and stored as a log of inserts, updates and deletes.

    The table starts empty and is created by the first write. Write cost is proportional to the rows changed.
    The optional ``period`` partition expression must be derived from the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        period: Column | None = None,
    ):
        self.key = list(key)
        self.changes = AppendLog(
            spark,
            path,
            f"{schema}, change string, version bigint",
            self._latest,
            period,
        )

    def read(
        self,
        periods: Collection[int] | None = None,
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the current rows, optionally limited to ``periods``. ``key_filter`` runs before changes are merged."""
        return (
            self._latest(key_filter(self.changes.read(periods)))
            .filter("change != 'delete'")
            .drop("change", "version")
        )

    def insert_new(self, df: DataFrame) -> DataFrame:
        """Insert and return the rows whose key does not exist yet, leaving existing rows unchanged.

        For duplicate keys the row that sorts first is kept, and rows with a null in their key are skipped. Only
        the partitions of the incoming keys are read, and the key range is pushed down to the file scan.
        The cost of an insert is therefore independent of the size of the table's history.
        """
        incoming_df = checkpoint(deduplicate_by_key(df, self.key, df.columns))
        period = self.changes.period
        range_exprs = (array(F.min(name), F.max(name)) for name in self.key)
        periods, *key_ranges = incoming_df.agg(
            collect_set(lit(0) if period is None else period), *range_exprs
        ).first()
        in_range = reduce(
            and_,
            (
                col(name).between(*bounds)
                for name, bounds in zip(self.key, key_ranges, strict=True)
            ),
        )
        existing_df = self.read(periods, lambda changes_df: changes_df.filter(in_range))
        inserts_df = incoming_df.join(existing_df, self.key, "left_anti").withColumn(
            "change", lit("insert")
        )
        return self.commit(inserts_df).drop("change", "version")

    def replace(self, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace ``old_df``, a subset of the rows from :meth:`read`, with ``new_df``."""
        self.commit(self.differences(old_df, new_df))

    def differences(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Return the rows to insert, update and delete, with the operation in the ``change`` column."""
        values = struct(*(name for name in new_df.columns if name not in self.key))
        joined_df = old_df.select(*self.key, values.alias("old")).join(
            new_df.select(*self.key, values.alias("new")), self.key, "full"
        )
        change_type = expr(
            "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
        )
        return joined_df.filter("old IS DISTINCT FROM new").select(
            *self.key, "new.*", change_type.alias("change")
        )

    def commit(self, changes_df: DataFrame) -> DataFrame:
        """Atomically apply changes in the format of :meth:`differences` and return them as stored."""
        return self.changes.append(
            changes_df.withColumn(
                "version", lit(self.changes.version() + 1).cast("long")
            )
        )

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        return deduplicate_by_key(changes_df, self.key, [-col("version")])
