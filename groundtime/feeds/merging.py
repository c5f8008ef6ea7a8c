"""As-of joins that enrich confirmed turnarounds with the next flight plan and the weather at arrival."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_seconds

from groundtime.functions.times import parse_timestamp
from groundtime.operators.columns import with_pushdown_barrier, require_columns
from groundtime.operators.joins import asof_join

PLAN_COLUMNS = ("callsign", "flight_type", "haul_type", "flight_class")
WEATHER_COLUMNS = (
    "datetime",
    "windspeed_kts",
    "base_viz_m",
    "temp_c",
    "cloud_height_layer_0",
    "cloud_quant_layer_0",
)


def turnarounds_to_visits(confirmed_turnarounds: DataFrame) -> DataFrame:
    """Project confirmed turnarounds to the schema the models expect, using the ADS-B times."""
    return confirmed_turnarounds.selectExpr(
        "hex_code AS mode_s_hex",
        "timestamp_seconds(adsb_start_time) AS start_datetime",
        "timestamp_seconds(adsb_start_time + adsb_time_diff) AS end_datetime",
        "adsb_time_diff AS turnaroundtime_s",
    )


def with_next_plan(
    visits: DataFrame, enriched_plans: DataFrame, horizon_s: int = 86_400
) -> DataFrame:
    """Join the aircraft's first plan departing within ``horizon_s`` of arrival. Ties go to the last plan filed."""
    plans = require_columns(
        enriched_plans, ["mode_s_hex", "off_block_utc"], "flight_plans"
    )
    return asof_join(
        visits,
        with_pushdown_barrier(plans, off_block=parse_timestamp(col("off_block_utc"))),
        key=["mode_s_hex"],
        left_seconds=unix_seconds("start_datetime"),
        right_timestamp="off_block",
        tiebreak="row_id",
        columns=PLAN_COLUMNS,
        direction="forward",
        tolerance_s=horizon_s,
    )


def with_latest_weather(
    visits: DataFrame,
    reports: DataFrame,
    max_age_s: int = 3600,
    columns: Sequence[str] = WEATHER_COLUMNS,
) -> DataFrame:
    """Join the latest cleaned weather report at or before arrival, unless it is older than ``max_age_s``."""
    return asof_join(
        visits,
        require_columns(reports, columns, "weather_reports"),
        left_seconds=unix_seconds("start_datetime"),
        right_timestamp="datetime",
        tiebreak="row_id",
        columns=columns,
        direction="backward",
        tolerance_s=max_age_s,
    )
