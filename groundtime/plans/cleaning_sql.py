"""DuckDB reference queries for the cleaning jobs."""


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that parses a ``yyyy-MM-dd HH:mm:ss`` string as a timestamp, or null if invalid."""
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    is_valid = f"regexp_full_match({expr}, '{pattern}') AND {expr} NOT LIKE '0000%'"
    return f"CASE WHEN {is_valid} THEN try_cast({expr} AS TIMESTAMP) END"


def parse_number_sql(expr: str) -> str:
    """Return SQL that parses a decimal string as a double, or null if invalid."""
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS DOUBLE) END"


def filled(expr: str) -> str:
    """Return SQL that converts NaN to null."""
    return f"(CASE WHEN NOT isnan({expr}) THEN {expr} END)"


def null_if_missing_sql(expr: str) -> str:
    """Return SQL that converts missing-value tokens to null."""
    return f"CASE WHEN {expr} NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None') THEN {expr} END"


def _accepted_lines_sql(table: str, columns: list[str], numeric: list[str]) -> str:
    string_exprs = (
        null_if_missing_sql(f"fields[list_position(header, '{name}')]") + f" AS {name}"
        for name in columns
    )
    typed_exprs = (
        f"{parse_number_sql(name)} AS {name}" if name in numeric else name
        for name in columns
    )
    return f"""
        WITH split AS (
            SELECT file_name, row_id, line_text, list_transform(
                regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"[^,]*|[^,]*),', 1),
                lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
            FROM {table} WHERE line_text <> ''
        ), body AS (
            SELECT *, first_value(fields) OVER file AS header FROM split
            WINDOW file AS (PARTITION BY file_name ORDER BY row_id) QUALIFY row_number() OVER file > 1
        ), texts AS (
            SELECT file_name, {", ".join(string_exprs)} FROM body
            WHERE len(fields) <= len(header) AND len(string_split(line_text, '"')) % 2 = 1
        )
        SELECT file_name, {", ".join(typed_exprs)} FROM texts
        WHERE {" AND ".join(f"(texts.{name} IS NULL OR {parse_number_sql(f'texts.{name}')} IS NOT NULL)" for name in numeric)}
    """


PARSED_RADAR_FILES = _accepted_lines_sql(
    "radar_file_lines",
    [
        "mode_s_hex",
        "datetime_utc",
        "climb_rate_calc",
        "flight_level",
        "callsign",
        "site",
    ],
    numeric=["climb_rate_calc", "flight_level"],
)

MONTHLY_FEATURES = _accepted_lines_sql(
    "feature_file_lines",
    ["mode_s_hex", "movement_utc", "stand", "taxi_s", "pax", "deice_s", "remark"],
    numeric=["taxi_s", "pax", "deice_s"],
)

CLEAN_RADAR = f"""
    WITH timed AS (SELECT *, {parse_timestamp_sql("datetime_utc")} AS seen FROM radar_plots)
    SELECT row_id, mode_s_hex, seen AS datetime_utc, climb_rate_calc, epoch_us(seen) / 1e6 AS unix_time,
           row_number() OVER (PARTITION BY mode_s_hex ORDER BY seen, row_id) AS track_pos
    FROM timed WHERE mode_s_hex IS NOT NULL AND seen IS NOT NULL AND NOT isnan(climb_rate_calc)
    QUALIFY climb_rate_calc <> 0
"""

_ON_GROUND = (
    f"{filled('frn140_height')} IS NULL AND {filled('frn145_flight_level')} IS NULL"
)
_MONTH = (
    "list_position(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'], "
    "frn73_time[4:6])::VARCHAR"
)
_RECEIVED = parse_timestamp_sql(
    f"(frn73_time[8:11] || '-' || lpad({_MONTH}, 2, '0') || '-' || frn73_time[1:2] || ' ' || frn73_time[13:20])"
)

CLEAN_ADSB = f"""
    SELECT frn80_address AS hex_code, epoch({_RECEIVED})::BIGINT AS unix_time FROM adsb_messages WHERE {_ON_GROUND}
"""

_WEATHER_OUTCOME = f"""
    CASE WHEN {filled("windspeed_kts")} >= 50 THEN 'wind_outlier'
         WHEN datetime IS NOT NULL AND {parse_timestamp_sql("datetime")} IS NULL THEN 'bad_time'
         WHEN base_viz_m <> '> 10k' AND {parse_number_sql("base_viz_m")} IS NULL THEN 'bad_visibility'
         ELSE 'usable' END
"""

CLEAN_WEATHER = f"""
    SELECT row_id, {parse_timestamp_sql("datetime")} AS datetime, {filled("wind_dir_deg")} AS wind_dir_deg,
           {filled("windspeed_kts")} AS windspeed_kts, {filled("gust_kts")} AS gust_kts,
           CASE WHEN base_viz_m = '> 10k' THEN 9999 ELSE {parse_number_sql("base_viz_m")} END AS base_viz_m,
           {filled("temp_c")} AS temp_c, {filled("cloud_height_layer_0")} AS cloud_height_layer_0,
           cloud_quant_layer_0, {filled("snow_depth_cm")} AS snow_depth_cm
    FROM (SELECT * FROM weather_reports WHERE {_WEATHER_OUTCOME} = 'usable')
"""

CLEAN_PLANS = """
    SELECT * REPLACE (
        CASE WHEN ends_with(route_grex, ']') THEN route_grex ELSE route_grex || ']' END AS route_grex,
        CASE WHEN NOT contains(scs, '255') THEN scs END AS scs)
    FROM flight_plans
"""

_FEATURE_LINES = """
    (SELECT * FROM feature_file_lines WHERE line_text <> ''
     QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY row_id) > 1)
"""

FEED_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, (SELECT count(*) FROM {raw_table}) AS rows_in, (SELECT count(*) FROM ({clean_query})) AS rows_out"
    for feed, raw_table, clean_query in (
        ("radar", "radar_plots", CLEAN_RADAR),
        ("adsb", "adsb_messages", CLEAN_ADSB),
        ("weather", "weather_reports", CLEAN_WEATHER),
        ("plans", "flight_plans", CLEAN_PLANS),
        ("features", _FEATURE_LINES, MONTHLY_FEATURES),
    )
)

FEED_REJECTS = f"""
    WITH outcomes AS (
        SELECT 'radar' AS feed,
               CASE WHEN mode_s_hex IS NULL THEN 'no_address'
                    WHEN {filled("climb_rate_calc")} IS NULL THEN 'no_rate'
                    WHEN {parse_timestamp_sql("datetime_utc")} IS NULL THEN 'bad_time'
                    WHEN climb_rate_calc = 0 THEN 'level' ELSE 'usable' END AS outcome
        FROM radar_plots
        UNION ALL
        SELECT 'adsb', CASE WHEN NOT ({_ON_GROUND}) THEN 'airborne' WHEN frn80_address IS NULL THEN 'no_address'
                            WHEN {_RECEIVED} IS NULL THEN 'bad_time' ELSE 'usable' END
        FROM adsb_messages
        UNION ALL
        SELECT 'weather', {_WEATHER_OUTCOME} FROM weather_reports
    )
    SELECT feed, outcome, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY feed) AS share
    FROM outcomes GROUP BY feed, outcome
"""

DISTINCT_KEYS = f"""
    SELECT coalesce(month, 'all') AS period, count(*) AS n_messages, count(DISTINCT frn80_address) AS n_aircraft,
           count(DISTINCT frn170_target_id) AS n_callsigns
    FROM (SELECT *, coalesce(strftime({_RECEIVED}, '%Y-%m'), 'unknown') AS month FROM adsb_messages)
    GROUP BY ROLLUP (month)
"""
