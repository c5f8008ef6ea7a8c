"""Incrementally maintained turnaround tables that stay exact with late and out-of-order observations.

A late ping can merge two sessions and a late plot can invalidate a match, so results must be updatable.
Each table stores the slice summaries of ``operators.episodes`` as its state (``evidence``); raw rows are read
only once. Time is divided into buckets (``spans``) slightly longer than the longest turnaround. Each batch appends
its summaries, and its aircraft are recomputed only in the buckets around their new observations.
The state and result logs are partitioned by time, so cost depends on the data a batch affects, not on its lateness
or the size of the history. Applying a batch is idempotent, so retries are safe.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import asdict
from functools import partial
from itertools import count
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    collect_set,
    explode,
    expr,
    floor,
    lit,
    sequence,
    when,
)

from groundtime.feeds import adsb, radar, reconciliation
from groundtime.feeds.rules import DEFAULT_RULES, TurnaroundRules
from groundtime.functions.times import MICROS_PER_SECOND, micros_to_seconds
from groundtime.operators.episodes import (
    merge_slices,
    sessionize_slices,
    signed_sort_key,
    summarise_slices,
    sign_changes_between_narrow_slices,
    sign_changes_between_slices,
)
from groundtime.operators.lookup import can_broadcast, estimate_row_bytes
from groundtime.session import checkpoint
from groundtime.sources.changelog import AppendLog, KeyedTable
from groundtime.sources.files import exists, write_new_file
from groundtime.sources.stages import pin_settings

OBSERVATION_SCHEMA = (
    "hex_code string, micros bigint, row_id bigint, rate double, sensor string"
)

BUCKETS_PER_PARTITION = 24

_TRACK_KEYS = ("hex_code", "sensor")
_SAMPLE_TYPE = "struct<time: bigint, tiebreak: bigint, sign: tinyint>"
_SLICE_SUMMARY_SCHEMA = f"hex_code string, sensor string, slice bigint, first {_SAMPLE_TYPE}, last {_SAMPLE_TYPE}"


def to_transponder_observations(messages: DataFrame) -> DataFrame:
    """Convert raw transponder messages to ``OBSERVATION_SCHEMA``."""
    return adsb.ground_pings(messages).selectExpr(
        "hex_code",
        f"unix_time * {MICROS_PER_SECOND} AS micros",
        "0L AS row_id",
        "0D AS rate",
        "'adsb' AS sensor",
    )


def to_radar_observations(plots: DataFrame) -> DataFrame:
    """Convert raw radar plots to ``OBSERVATION_SCHEMA``."""
    return radar.extract_climb_samples(plots).withColumn("sensor", lit("radar"))


def union_observations(messages: DataFrame, plots: DataFrame) -> DataFrame:
    """Union both sensors' raw rows into one batch or stream of observations."""
    return to_transponder_observations(messages).unionByName(
        to_radar_observations(plots)
    )


class LiveTable(ABC):
    """A persistent table at ``path``, keyed by aircraft address and start time in epoch seconds."""

    schema: str
    address: str
    start: str

    def __init__(
        self, spark: SparkSession, path: str, rules: TurnaroundRules = DEFAULT_RULES
    ):
        self.spark = spark
        self.path = str(path)
        self.rules = rules
        # Except for cascading matches, an observation's effects and an episode's inputs lie within one bucket width.
        self._span_s = rules.max_duration_s + 4 * max(
            rules.max_silence_s, rules.start_tolerance_s
        )
        start_partition = _partition_for_bucket(self._span(col(self.start)))
        slice_partition = _partition_for_bucket(self._span(_slice_start()))
        self.rows = KeyedTable(
            spark,
            f"{path}/rows",
            self.schema,
            [self.address, self.start],
            start_partition,
        )
        self.evidence = AppendLog(
            spark,
            f"{path}/evidence",
            _SLICE_SUMMARY_SCHEMA,
            lambda log_df: merge_slices(log_df, _TRACK_KEYS),
            slice_partition,
        )

    def read(self) -> DataFrame:
        """Return the current rows, which equal the batch job's result for all observations applied so far."""
        return self.rows.read()

    def apply(self, batch_df: DataFrame) -> None:
        """Ingest a batch of observations, and upsert or delete the affected rows."""
        pin_settings(
            self.spark,
            self.path,
            asdict(self.rules) | {"spans_per_period": BUCKETS_PER_PARTITION},
        )
        sort_key = signed_sort_key("micros", "row_id", "rate")
        new_summaries = self.evidence.append(
            summarise_slices(
                batch_df, _TRACK_KEYS, "micros", self._slice_width(), sort_key
            )
        )

        affected_buckets = new_summaries.select(
            "hex_code", self._span(_slice_start()).alias("span")
        )
        for lookahead in (4**attempt for attempt in count()):
            spans, partitions = _get_buckets_to_read(affected_buckets, lookahead)
            if not partitions:
                return
            summaries = self._within(
                self.evidence.read(partitions), spans, _slice_start()
            )
            existing_df = self.rows.read(partitions, partial(self._within, spans=spans))
            if (
                changes := self._changes(self._merged(summaries), existing_df, spans)
            ) is not None:
                self.rows.commit(changes)
                return

    def deliver(self, name: str, batch_df: DataFrame) -> bool:
        """Apply a named batch and return True, or return False if it has already been fully applied."""
        marker_path = f"{self.path}/deliveries/{quote(name, safe='')}.applied"
        if exists(self.spark, marker_path):
            return False
        self.apply(batch_df)
        write_new_file(self.spark, marker_path, b"")
        return True

    @abstractmethod
    def _changes(
        self, summaries: DataFrame, existing_df: DataFrame, spans: DataFrame
    ) -> DataFrame | None:
        """Return the changes to the ``in_scope`` rows, or None if they may cascade to later rows."""

    def _span(self, seconds: Column) -> Column:
        return floor(seconds / self._span_s)

    def _within(
        self, df: DataFrame, spans: DataFrame, seconds: Column | None = None
    ) -> DataFrame:
        """Inner-join to ``spans`` on aircraft and time bucket (of the start time by default), adding the scope flags."""
        address = col(self.address if self.address in df.columns else "hex_code")
        bucket = self._span(col(self.start) if seconds is None else seconds)
        return df.join(
            spans, (address == col("aircraft")) & (bucket == col("span"))
        ).drop("aircraft", "span")

    def _differences(
        self, existing_df: DataFrame, recomputed_df: DataFrame
    ) -> DataFrame:
        return self.rows.differences(
            existing_df.filter("in_scope"),
            recomputed_df.drop("in_scope", "next_in_scope"),
        )

    def _merged(self, summaries: DataFrame) -> DataFrame:
        """Merge slice summaries, repartitioning by aircraft so later steps share one shuffle, unless narrow slices risk skew."""
        is_bounded = self.rules.min_duration_s >= radar.MIN_SLICE_WIDTH_S
        return merge_slices(
            summaries.repartition("hex_code") if is_bounded else summaries, _TRACK_KEYS
        )

    def _slice_width(self) -> Column:
        radar_width = max(self.rules.min_duration_s * MICROS_PER_SECOND, 1)
        return when(
            col("sensor") == "adsb", self.rules.max_silence_s * MICROS_PER_SECOND
        ).otherwise(radar_width)

    def _transponder_turnarounds(self, summaries: DataFrame) -> DataFrame:
        bounds_in_seconds = {
            bound: micros_to_seconds(col(f"{bound}.time"))
            for bound in ("first", "last")
        }
        slices = summaries.filter("sensor = 'adsb'").withColumns(bounds_in_seconds)
        sessions = sessionize_slices(slices, ["hex_code"], self.rules.max_silence_s)
        return adsb.sessions_to_turnarounds(sessions, self.rules)

    def _radar_episodes(self, summaries: DataFrame) -> DataFrame:
        slices = summaries.filter("sensor = 'radar'")
        if self.rules.min_duration_s >= radar.MIN_SLICE_WIDTH_S:
            sign_changes = sign_changes_between_slices(slices, "hex_code")
        else:
            sign_changes = sign_changes_between_narrow_slices(
                slices, "hex_code", radar.MIN_SLICE_WIDTH_S * MICROS_PER_SECOND
            )
        return radar.filter_plausible_episodes(sign_changes, self.rules)


class LiveTransponderTurnarounds(LiveTable):
    """Turnarounds detected in the transponder feed."""

    schema, address, start = adsb.TURNAROUND_SCHEMA, "hex_code", "start_time"

    def _changes(
        self, summaries: DataFrame, existing_df: DataFrame, spans: DataFrame
    ) -> DataFrame:
        recomputed_df = self._transponder_turnarounds(summaries)
        return self._differences(
            existing_df, self._within(recomputed_df, spans).filter("in_scope")
        )


class LiveRadarTurnarounds(LiveTable):
    """Turnarounds detected in the radar feed."""

    schema, address, start = radar.TURNAROUND_SCHEMA, "mode_s_hex", "st_time"

    def _changes(
        self, summaries: DataFrame, existing_df: DataFrame, spans: DataFrame
    ) -> DataFrame:
        recomputed_df = radar.episodes_to_turnarounds(self._radar_episodes(summaries))
        return self._differences(
            existing_df, self._within(recomputed_df, spans).filter("in_scope")
        )


class LiveConfirmedTurnarounds(LiveTable):
    """Turnarounds confirmed by both sensors. Rejected matches are also stored because they consume episodes."""

    schema, address, start = (
        f"{reconciliation.MATCH_SCHEMA}, accepted boolean",
        "hex_code",
        "adsb_start_time",
    )

    def read(self) -> DataFrame:
        """Return the accepted matches."""
        return super().read().filter("accepted").drop("accepted")

    def _changes(
        self, summaries: DataFrame, existing_df: DataFrame, spans: DataFrame
    ) -> DataFrame | None:
        # Matching is chronological, and only a match near the end of its bucket can affect the next bucket. Matches just
        # before the scope are fixed and keep their radar episodes; a change at the end of the scope may cascade past it.
        start = col(self.start)
        is_near_bucket_end = self._span(
            start + 2 * self.rules.start_tolerance_s
        ) > self._span(start)
        fixed_matches = existing_df.filter(
            is_near_bucket_end & expr("next_in_scope AND NOT in_scope")
        )
        adsb_turnarounds = self._within(
            self._transponder_turnarounds(summaries), spans, col("start_time")
        ).filter("in_scope")
        radar_episodes = self._radar_episodes(summaries).withColumn(
            "radar_start_time", col("start") / MICROS_PER_SECOND
        )
        available_episodes = radar_episodes.join(
            fixed_matches, ["hex_code", "radar_start_time"], "left_anti"
        )
        changes = checkpoint(
            self._differences(
                existing_df,
                reconciliation.match_turnarounds(
                    adsb_turnarounds, available_episodes, self.rules
                ),
            )
        )
        cascading_changes = self._within(
            changes.filter(is_near_bucket_end), spans
        ).filter("NOT next_in_scope")
        return changes if cascading_changes.isEmpty() else None


def _slice_start() -> Column:
    return micros_to_seconds(col("slice"))


def _partition_for_bucket(bucket: Column) -> Column:
    return floor(bucket / BUCKETS_PER_PARTITION)


def _get_buckets_to_read(
    affected_buckets: DataFrame, lookahead: int
) -> tuple[DataFrame, list[int]]:
    """Return the ``aircraft, span`` pairs needed to recompute the affected buckets, and their partitions.

    Buckets from one before an affected bucket to ``lookahead`` after it are recomputed and flagged ``in_scope``.
    One extra bucket on each side is read for context.
    """
    exploded_df = affected_buckets.withColumn(
        "shift", explode(sequence(lit(-2), lit(lookahead + 1)))
    )
    shift = col("shift")
    spans = checkpoint(
        exploded_df.groupBy(
            col("hex_code").alias("aircraft"), (col("span") + shift).alias("span")
        ).agg(
            bool_or(shift.between(-1, lookahead)).alias("in_scope"),
            bool_or(shift < lookahead).alias("next_in_scope"),
        )
    )
    n_bytes, partitions = spans.agg(
        F.sum(estimate_row_bytes(spans)),
        collect_set(_partition_for_bucket(col("span"))),
    ).first()
    return broadcast(spans) if can_broadcast(n_bytes or 0) else spans, partitions
