"""DuckDB reference queries for the turnaround jobs, using simple windows partitioned by aircraft."""

from groundtime.plans.cleaning_sql import CLEAN_ADSB, CLEAN_RADAR
from groundtime.plans.flights_sql import PLAN_FEATURES

VALID_PINGS = (
    f"SELECT * FROM ({CLEAN_ADSB}) WHERE hex_code IS NOT NULL AND unix_time IS NOT NULL"
)


def ground_sessions_sql(max_gap_s: int = 3600, pings: str = VALID_PINGS) -> str:
    """Return SQL that sessionizes ground pings, without filtering on session duration."""
    return f"""
        WITH marked AS (
            SELECT *, unix_time - lag(unix_time) OVER (PARTITION BY hex_code ORDER BY unix_time) AS silence
            FROM (SELECT DISTINCT * FROM ({pings}))
        ), numbered AS (
            SELECT *, count(*) FILTER (silence > {max_gap_s}) OVER (PARTITION BY hex_code ORDER BY unix_time) AS n
            FROM marked
        )
        SELECT hex_code, max(unix_time) - min(unix_time) AS turnaround,
               min(unix_time) AS start_time, max(unix_time) AS end_time
        FROM numbered GROUP BY hex_code, n
    """


def _radar_turnarounds_sql(condition: str) -> str:
    return f"""
        SELECT mode_s_hex, (epoch_us(datetime_utc) - lag(epoch_us(datetime_utc)) OVER track) / 1e6 AS time_diff,
               lag(unix_time) OVER track AS st_time
        FROM ({CLEAN_RADAR}) WINDOW track AS (PARTITION BY mode_s_hex ORDER BY track_pos)
        QUALIFY lag(climb_rate_calc) OVER track < 0 AND climb_rate_calc > 0
            AND time_diff BETWEEN 900 AND 86400 AND {condition}
    """


RADAR_TURNAROUNDS = _radar_turnarounds_sql("true")
LEGACY_RADAR_TURNAROUNDS = _radar_turnarounds_sql(
    "lag(track_pos) OVER track = track_pos - 1"
)

ADSB_TURNAROUNDS = (
    f"SELECT * FROM ({ground_sessions_sql()}) WHERE turnaround BETWEEN 900 AND 86400"
)

LEGACY_ADSB_TURNAROUNDS = f"""
    WITH steps AS (
        SELECT hex_code, unix_time - min(unix_time) OVER (PARTITION BY hex_code) AS turnaround,
               lag(unix_time) OVER (PARTITION BY hex_code ORDER BY unix_time) AS start_time, unix_time AS end_time
        FROM ({VALID_PINGS})
    )
    SELECT * FROM steps WHERE turnaround BETWEEN 900 AND 3600
    QUALIFY row_number() OVER (PARTITION BY start_time ORDER BY hex_code, end_time) = 1
"""


def candidate_pairs_sql(
    adsb_sql: str = ADSB_TURNAROUNDS,
    radar_sql: str = RADAR_TURNAROUNDS,
    tolerance_s: int = 3600,
) -> str:
    """Return SQL that joins an aircraft's ADS-B and radar turnarounds starting less than ``tolerance_s`` apart."""
    return f"""
        SELECT hex_code, time_diff AS radar_time_diff, st_time AS radar_start_time,
               turnaround AS adsb_time_diff, start_time AS adsb_start_time,
               abs((st_time * 1e6)::BIGINT - start_time * 1000000) / 1e6 AS start_diff,
               abs((time_diff * 1e6)::BIGINT - turnaround * 1000000) / 1e6 AS tt_diff
        FROM ({adsb_sql}) JOIN ({radar_sql}) ON hex_code = mode_s_hex AND abs(st_time - start_time) < {tolerance_s}
    """


def greedy_pairs_sql(candidates_sql: str) -> str:
    """Return SQL that greedily matches each aircraft's ADS-B turnarounds, in time order, to unmatched radar ones."""
    return f"""
        WITH RECURSIVE candidates AS MATERIALIZED ({candidates_sql}),
        choosers AS MATERIALIZED (
            SELECT hex_code, adsb_start_time,
                   row_number() OVER (PARTITION BY hex_code ORDER BY adsb_start_time) AS turn,
                   list(radar_start_time ORDER BY radar_time_diff, radar_start_time) AS wishes
            FROM candidates GROUP BY hex_code, adsb_start_time
        ), picks AS (
            SELECT hex_code, turn, adsb_start_time, wishes[1] AS radar_start_time, wishes[1:1] AS taken
            FROM choosers WHERE turn = 1
            UNION ALL
            SELECT hex_code, turn, adsb_start_time, free[1], taken || free[1:1]
            FROM (SELECT c.*, taken, list_filter(wishes, lambda wish: NOT list_contains(taken, wish)) AS free
                  FROM picks p JOIN choosers c ON c.hex_code = p.hex_code AND c.turn = p.turn + 1)
        )
        SELECT candidates.* FROM candidates JOIN picks USING (hex_code, adsb_start_time, radar_start_time)
    """


TURNAROUNDS = (
    f"SELECT * FROM ({greedy_pairs_sql(candidate_pairs_sql())}) WHERE tt_diff <= 6000"
)

LEGACY_TURNAROUNDS = f"""
    SELECT * FROM ({greedy_pairs_sql(candidate_pairs_sql(LEGACY_ADSB_TURNAROUNDS, LEGACY_RADAR_TURNAROUNDS))})
    WHERE tt_diff <= 6000
"""

STAGE_SIZES = " UNION ALL ".join(
    f"SELECT '{stage}' AS stage, count(*) AS n_rows, count(DISTINCT {aircraft_id_col}) AS n_aircraft FROM ({query})"
    for stage, aircraft_id_col, query in (
        ("clean_adsb", "hex_code", CLEAN_ADSB),
        ("plan_features", "mode_s_hex", PLAN_FEATURES),
        ("adsb_turnarounds", "hex_code", ADSB_TURNAROUNDS),
        ("turnarounds", "hex_code", TURNAROUNDS),
    )
)
