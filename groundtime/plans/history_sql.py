"""DuckDB reference query for the point-in-time aircraft history features."""

from groundtime.plans.cleaning_sql import parse_timestamp_sql

_START, _END = (
    f"epoch_us({parse_timestamp_sql(f'{prefix}_datetime')})"
    for prefix in ("start", "end")
)

AIRCRAFT_HISTORY = f"""
    WITH asked AS (
        SELECT 'train' AS split, row_id, mode_s_hex, {_START} AS started FROM model_train
        UNION ALL
        SELECT 'test', row_id, mode_s_hex, {_START} FROM model_test
    ), finished AS (
        SELECT row_id, mode_s_hex, {_END} AS ended, turnaroundtime_s AS target
        FROM model_train WHERE isfinite(turnaroundtime_s) AND {_START} <= {_END}
    ), own AS (
        SELECT mode_s_hex, ended, target, count(*) OVER past AS n, avg(target) OVER past AS mean
        FROM finished WINDOW past AS (PARTITION BY mode_s_hex ORDER BY ended)
        QUALIFY row_id = max(row_id) OVER (PARTITION BY mode_s_hex, ended)
    ), fleet AS (
        SELECT DISTINCT ON (ended) ended, avg(target) OVER (ORDER BY ended) AS mean FROM finished
    )
    SELECT split, row_id, coalesce(own.n, 0) AS n_earlier, own.mean AS mean_earlier_s, own.target AS last_s,
           (started - own.ended) / 1e6 AS since_last_s, fleet.mean AS fleet_mean_s
    FROM asked
    ASOF LEFT JOIN own ON own.mode_s_hex = asked.mode_s_hex AND asked.started > own.ended
    ASOF LEFT JOIN fleet ON asked.started > fleet.ended
"""
