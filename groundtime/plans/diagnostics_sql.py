"""DuckDB reference queries for the diagnostic jobs."""

from groundtime.plans.turnarounds_sql import (
    ADSB_TURNAROUNDS,
    RADAR_TURNAROUNDS,
    TURNAROUNDS,
    VALID_PINGS,
    candidate_pairs_sql,
    greedy_pairs_sql,
    ground_sessions_sql,
)

PING_GAPS = f"""
    WITH ordered AS (
        SELECT *, lag(unix_time) OVER pings AS prev_time, row_number() OVER pings AS n
        FROM ({VALID_PINGS}) WINDOW pings AS (PARTITION BY hex_code ORDER BY unix_time)
    )
    SELECT hex_code, unix_time, prev_time, unix_time - prev_time AS gap_s,
           (sum(unix_time - prev_time) OVER (PARTITION BY hex_code ORDER BY n))::BIGINT AS elapsed_s
    FROM ordered
"""

PING_GAP_HISTOGRAM = f"""
    SELECT upper_s, count(*) AS n_gaps,
           sum(count(*)) OVER (ORDER BY upper_s) / sum(count(*)) OVER () AS cumulative_share
    FROM (SELECT least(ceil(gap_s / 300)::BIGINT * 300, 86700) AS upper_s FROM ({PING_GAPS}) WHERE gap_s IS NOT NULL)
    GROUP BY upper_s
"""

SESSION_THRESHOLD_SWEEP = " UNION ALL ".join(
    f"""SELECT {limit} AS thresh_s, count(*) AS n_sessions, count(*) FILTER (turnaround < 900) AS too_short,
               count(*) FILTER (turnaround > 86400) AS too_long,
               count(*) FILTER (turnaround BETWEEN 900 AND 86400) AS n_turnarounds,
               avg(turnaround) FILTER (turnaround BETWEEN 900 AND 86400) AS mean_turnaround_s
        FROM ({ground_sessions_sql(limit)})"""
    for limit in (900, 1800, 3600, 7200)
)

RANKED_RADAR_TURNAROUNDS = f"""
    SELECT *, row_number() OVER (ORDER BY time_diff, mode_s_hex, st_time) AS duration_rank FROM ({RADAR_TURNAROUNDS})
"""

MATCHABLE_TURNAROUNDS = f"""
    SELECT * FROM ({ADSB_TURNAROUNDS}) WHERE hex_code IN (SELECT mode_s_hex FROM ({RADAR_TURNAROUNDS}))
"""

MATCH_CANDIDATES = candidate_pairs_sql()

GREEDY_MATCH = (
    f"SELECT *, tt_diff <= 6000 AS accepted FROM ({greedy_pairs_sql(MATCH_CANDIDATES)})"
)

_EPISODES = f"""
    SELECT 'adsb' AS sensor, hex_code, start_time::DOUBLE AS start_s, turnaround::DOUBLE AS duration_s
    FROM ({ADSB_TURNAROUNDS})
    UNION ALL
    SELECT 'radar', mode_s_hex, st_time, time_diff FROM ({RADAR_TURNAROUNDS})
"""
_IN_PAIR = "p.hex_code = e.hex_code AND e.start_s = if(e.sensor = 'adsb', adsb_start_time, radar_start_time)"

UNCONFIRMED_TURNAROUNDS = f"""
    WITH episodes AS ({_EPISODES}), near AS ({MATCH_CANDIDATES}), made AS ({GREEDY_MATCH})
    SELECT *, CASE
        WHEN NOT EXISTS (FROM episodes o WHERE o.hex_code = e.hex_code AND o.sensor <> e.sensor) THEN 'aircraft_unseen'
        WHEN NOT EXISTS (FROM near p WHERE {_IN_PAIR}) THEN 'no_candidate'
        WHEN NOT EXISTS (FROM made p WHERE {_IN_PAIR}) THEN 'not_chosen'
        ELSE 'duration_mismatch' END AS reason
    FROM episodes e WHERE NOT EXISTS (FROM made p WHERE accepted AND {_IN_PAIR})
"""

AIRCRAFT_COVERAGE = f"""
    SELECT hex_code, count(*) FILTER (sensor = 'adsb') AS adsb_episodes,
           count(*) FILTER (sensor = 'radar') AS radar_episodes, count(*) FILTER (sensor = 'both') AS confirmed,
           adsb_episodes > 0 AND radar_episodes > 0 AS in_both
    FROM (SELECT sensor, hex_code FROM ({_EPISODES}) UNION ALL SELECT 'both', hex_code FROM ({TURNAROUNDS}))
    GROUP BY hex_code
"""

MATCH_DIFFERENCE_HISTOGRAM = f"""
    WITH binned AS (
        SELECT unnest(['start_diff', 'tt_diff']) AS measure,
               floor(unnest([start_diff, tt_diff]) / 60)::BIGINT * 60 AS lower_s
        FROM ({GREEDY_MATCH})
    )
    SELECT measure, lower_s, count(*) AS n_pairs,
           sum(count(*)) OVER (PARTITION BY measure ORDER BY lower_s)
           / sum(count(*)) OVER (PARTITION BY measure) AS cumulative_share
    FROM binned GROUP BY measure, lower_s
"""

MATCH_THRESHOLD_SWEEP = " UNION ALL ".join(
    f"""SELECT {limit} AS start_limit_s, duration_limit_s, count(tt_diff) AS n_matched,
               count(*) FILTER (tt_diff <= duration_limit_s) AS n_confirmed,
               avg(tt_diff) FILTER (tt_diff <= duration_limit_s) AS mean_tt_diff
        FROM (VALUES (1500), (3000), (6000)) limits(duration_limit_s)
        LEFT JOIN ({greedy_pairs_sql(candidate_pairs_sql(tolerance_s=limit))}) ON true
        GROUP BY duration_limit_s""" for limit in (900, 1800, 3600, 7200)
)
