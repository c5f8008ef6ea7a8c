"""Jobs that incrementally load persistent turnaround tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    timestamp_micros,
    unix_seconds,
)

from groundtime.feeds import adsb
from groundtime.feeds.rules import DEFAULT_RULES, TurnaroundRules
from groundtime.functions.times import parse_timestamp, to_utc_ntz
from groundtime.plans.turnarounds import ground_pings
from groundtime.session import resolve_output_dir
from groundtime.sources.catalog import ADSB_MESSAGES, RADAR_PLOTS
from groundtime.sources.changelog import KeyedTable
from groundtime.sources.stages import load_or_compute_stage
from groundtime.streaming.live_tables import (
    OBSERVATION_SCHEMA,
    LiveConfirmedTurnarounds,
    union_observations,
)

STORE_PERIOD_S = 28 * 86_400


def open_transponder_store(spark: SparkSession, path: str) -> KeyedTable:
    """Open the persistent table of ADS-B turnarounds, where ``run_no`` records the run that inserted each row."""
    partition_expr = floor(col("start_time") / STORE_PERIOD_S)
    return KeyedTable(
        spark,
        path,
        f"{adsb.TURNAROUND_SCHEMA}, run_no int",
        ["hex_code", "start_time"],
        partition_expr,
    )


def add_to_adsb_store(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    *,
    rules: TurnaroundRules = DEFAULT_RULES,
) -> DataFrame:
    """Insert the turnarounds from one batch of ADS-B messages into a persistent table and return the new rows.

    Only stored rows within the batch's time range are read. Runs are numbered from 1.
    """
    store = open_transponder_store(spark, store_dir)
    turnarounds_df = adsb.turnarounds(ground_pings(spark, data_dir), rules)
    return store.insert_new(
        turnarounds_df.withColumn("run_no", lit(store.changes.version() + 1))
    )


def adsb_store_insert_new(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cutoffs: Sequence[str] = ("2021-07-01 00:00:00",),
    rules: TurnaroundRules = DEFAULT_RULES,
) -> DataFrame:
    """Load ADS-B turnarounds into a persistent table, with one run per UTC cutoff and a final run over all pings.

    Each run inserts only new keys. Existing rows are never updated, so a turnaround still in
    progress at a cutoff keeps its end time as of that cutoff.
    """
    pings_df = ground_pings(spark, data_dir)
    store = open_transponder_store(
        spark, f"{resolve_output_dir(spark, output_dir)}/adsb_store"
    )
    cutoff_filters = [
        col("unix_time") < unix_seconds(parse_timestamp(lit(cutoff), strict=True))
        for cutoff in cutoffs
    ]
    for run_no, run_filter in enumerate([*cutoff_filters, lit(True)], start=1):
        store.insert_new(
            adsb.turnarounds(pings_df.filter(run_filter), rules).withColumn(
                "run_no", lit(run_no)
            )
        )
    return store.read()


def turnarounds_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    quarters: Sequence[int] = (1, 3, 4, 2),
    rules: TurnaroundRules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert both feeds into the live table of confirmed turnarounds, one calendar quarter per batch.

    Quarters may arrive out of order; after each batch, the table is correct for all rows ingested so far.
    Rows without a valid timestamp go into the first batch. On restart, quarters already applied are skipped.
    """
    run_dir = resolve_output_dir(spark, output_dir)

    def read_observations_with_quarter() -> DataFrame:
        quarter = F.quarter(to_utc_ntz(timestamp_micros("micros")))
        combined_df = union_observations(
            ADSB_MESSAGES.read(spark, data_dir), RADAR_PLOTS.read(spark, data_dir)
        )
        return combined_df.withColumn("quarter", coalesce(quarter, lit(quarters[0])))

    schema = f"{OBSERVATION_SCHEMA}, quarter int"
    observations_df = load_or_compute_stage(
        spark,
        f"{run_dir}/observations",
        schema,
        read_observations_with_quarter,
        partition_by=["quarter"],
    )
    table = LiveConfirmedTurnarounds(spark, f"{run_dir}/live_turnarounds", rules)
    for quarter in quarters:
        table.deliver(
            f"quarter-{quarter}", observations_df.filter(col("quarter") == quarter)
        )
    return table.read()
