"""DuckDB reference queries for the merged modelling table and its summary, using plain range joins."""

from groundtime.plans.cleaning_sql import CLEAN_WEATHER, parse_timestamp_sql
from groundtime.plans.flights_sql import PLAN_FEATURES
from groundtime.plans.turnarounds_sql import TURNAROUNDS

_VISITS_WITH_PLANS = f"""
    WITH visits AS (
        SELECT hex_code AS mode_s_hex, make_timestamp(adsb_start_time * 1000000) AS start_datetime,
               make_timestamp((adsb_start_time + adsb_time_diff) * 1000000) AS end_datetime,
               adsb_time_diff AS turnaroundtime_s
        FROM ({TURNAROUNDS})
    ), departures AS (SELECT *, {parse_timestamp_sql("off_block_utc")} AS off_block FROM ({PLAN_FEATURES}))
    SELECT v.*, callsign, flight_type, haul_type, flight_class
    FROM visits v LEFT JOIN departures d
      ON d.mode_s_hex = v.mode_s_hex AND off_block BETWEEN start_datetime AND start_datetime + INTERVAL 24 HOUR
    QUALIFY row_number() OVER (PARTITION BY v.mode_s_hex, start_datetime ORDER BY off_block, row_id DESC) = 1
"""

MERGED_TURNAROUNDS = f"""
    SELECT v.*, datetime, windspeed_kts, base_viz_m, temp_c, cloud_height_layer_0, cloud_quant_layer_0
    FROM ({_VISITS_WITH_PLANS}) v LEFT JOIN ({CLEAN_WEATHER})
      ON datetime BETWEEN start_datetime - INTERVAL 1 HOUR AND start_datetime
    QUALIFY row_number() OVER (PARTITION BY mode_s_hex, start_datetime ORDER BY datetime DESC, row_id DESC) = 1
"""

TURNAROUND_SUMMARY = f"""
    SELECT strftime(start_datetime, '%Y-%m') AS start_month, coalesce(flight_type, 'No plan') AS flight_type,
           coalesce(haul_type, 'No plan') AS haul_type, count(*) AS n_turnarounds,
           count(DISTINCT mode_s_hex) AS n_aircraft, avg(turnaroundtime_s) AS mean_s,
           median(turnaroundtime_s::DOUBLE) AS median_s, max(turnaroundtime_s) AS max_s
    FROM ({_VISITS_WITH_PLANS}) GROUP BY 1, 2, 3
"""
