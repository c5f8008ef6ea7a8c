"""DuckDB reference query for the persistent ADS-B turnaround table after both incremental runs."""

from groundtime.plans.turnarounds_sql import (
    ADSB_TURNAROUNDS,
    VALID_PINGS,
    ground_sessions_sql,
)

_FIRST_HALF_PINGS = f"{VALID_PINGS} AND unix_time < epoch(TIMESTAMP '2021-07-01')"

STORED_ADSB_TURNAROUNDS = f"""
    SELECT * FROM (
        SELECT *, 1 AS run_no FROM ({ground_sessions_sql(pings=_FIRST_HALF_PINGS)}) WHERE turnaround BETWEEN 900 AND 86400
        UNION ALL
        SELECT *, 2 FROM ({ADSB_TURNAROUNDS})
    ) QUALIFY row_number() OVER (PARTITION BY hex_code, start_time ORDER BY run_no) = 1
"""
