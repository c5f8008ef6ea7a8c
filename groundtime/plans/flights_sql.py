"""DuckDB reference queries for the flight plan jobs."""

from groundtime.plans.cleaning_sql import CLEAN_PLANS, filled, null_if_missing_sql

_IS_AIRLINE_CALLSIGN = r"coalesce(regexp_matches(callsign, '^\p{L}{3}\p{Nd}'), false)"

ROUTE_DISTANCES = f"""
    WITH positions AS (
        SELECT icao_code, {filled("latitude_deg")} AS lat, {filled("longitude_deg")} AS lon,
               CASE WHEN isfinite(lat) AND isfinite(lon) THEN [cos(radians(lat)) * cos(radians(lon)),
                    cos(radians(lat)) * sin(radians(lon)), sin(radians(lat))] END AS point
        FROM airports
        QUALIFY row_number() OVER (PARTITION BY icao_code ORDER BY row_id) = 1
    )
    SELECT row_id, origin, dest, o.lat AS origin_lat, o.lon AS origin_lon, d.lat AS dest_lat, d.lon AS dest_lon,
           CASE WHEN abs(o.lat) <= 90 AND abs(d.lat) <= 90 AND isfinite(o.lon) AND isfinite(d.lon)
                THEN 6371.009 * 2 * atan2(list_distance(o.point, d.point),
                                          list_distance(o.point, list_transform(d.point, lambda c: -c)))
           END AS distance_km
    FROM flight_plans LEFT JOIN positions o ON o.icao_code = origin LEFT JOIN positions d ON d.icao_code = dest
"""

CLASSIFIED_ROUTES = f"""
    SELECT p.*,
           CASE WHEN p.origin LIKE 'EG%' AND p.dest LIKE 'EG%' THEN 'Domestic' ELSE 'International' END AS flight_type,
           CASE WHEN distance_km IS NULL THEN 'Unknown' WHEN distance_km <= 1000 THEN 'Short Haul'
                ELSE 'Long Haul' END AS haul_type
    FROM ({CLEAN_PLANS}) p JOIN ({ROUTE_DISTANCES}) USING (row_id)
    WHERE milcivil = 'C' OR {_IS_AIRLINE_CALLSIGN}
"""

PLAN_FEATURES = f"""
    SELECT *, CASE WHEN callsign[1:3] IN (SELECT callsign[1:3] FROM flight_plans WHERE {_IS_AIRLINE_CALLSIGN})
                   THEN 'Commercial' ELSE 'Non-Commercial' END AS flight_class
    FROM ({CLASSIFIED_ROUTES})
"""

LEGACY_PLAN_FEATURES = f"""
    SELECT *, CASE WHEN callsign[1:3] IN (SELECT callsign FROM flight_plans WHERE {_IS_AIRLINE_CALLSIGN})
                   THEN 'Commercial' ELSE 'Non-Commercial' END AS flight_class
    FROM ({CLASSIFIED_ROUTES})
"""

_FREE_TEXT_COLUMNS = (
    "callsign",
    "mode_s_hex",
    "off_block_utc",
    "origin",
    "dest",
    "milcivil",
    "route_grex",
    "scs",
)

RELOADED_PLAN_FEATURES = f"""
    SELECT * REPLACE ({", ".join(f"{null_if_missing_sql(name)} AS {name}" for name in _FREE_TEXT_COLUMNS)}) FROM ({PLAN_FEATURES})
"""

DISTINCT_ENDPOINTS = """
    SELECT icao_code, icao_code LIKE 'EG%' AS domestic, row_number() OVER (ORDER BY icao_code) AS sort_pos
    FROM (SELECT origin AS icao_code FROM flight_plans UNION SELECT dest FROM flight_plans)
    WHERE icao_code IS NOT NULL
"""

CALLSIGN_STYLES = f"""
    SELECT callsign, {_IS_AIRLINE_CALLSIGN} AS airline_style, callsign[1:3] AS prefix, count(*) AS n_plans
    FROM flight_plans WHERE callsign IS NOT NULL GROUP BY callsign
"""
