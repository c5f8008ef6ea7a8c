"""DuckDB reference queries for the profiling and filtering jobs."""

MEASURES = (
    "seats",
    "load_pct",
    "fuel_kg",
    "windspeed_kts",
    "base_viz_m",
    "temp_c",
    "cloud_height_layer_0",
    "gust_kts",
    "snow_depth_cm",
)
LABEL_COLUMNS = (
    "mode_s_hex",
    "callsign",
    "flight_type",
    "haul_type",
    "flight_class",
    "cloud_quant_layer_0",
)

COMBINED_SPLITS = "SELECT 'train' AS split, * FROM model_train UNION ALL BY NAME SELECT 'test' AS split, * FROM model_test"
LABELLED_ROWS = f"SELECT * FROM ({COMBINED_SPLITS}) WHERE NOT isnan(turnaroundtime_s)"

_COLUMNS_BY_TYPE = {
    "bigint": ("row_id", "unnamed_0_1", "unnamed_0"),
    "string": (
        *LABEL_COLUMNS,
        "start_time",
        "start_datetime",
        "end_datetime",
        "datetime",
    ),
    "double": ("turnaroundtime_s", *MEASURES),
}
_NON_NULL_COUNTS = " UNION ALL ".join(
    f"""SELECT '{split}' AS split, '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS n_rows,
               count({name}) FILTER ({f"NOT isnan({name})" if data_type == "double" else "true"}) AS n_filled
        FROM model_{split}"""
    for split in ("train", "test")
    for data_type, names in _COLUMNS_BY_TYPE.items()
    for name in names
)

COLUMN_PROFILE = f"""
    SELECT *, n_filled = 0 AS is_empty, n_filled >= floor(0.35 * n_rows) AS kept_at_35,
           n_filled >= floor(0.8 * n_rows) AS kept_at_80
    FROM ({_NON_NULL_COUNTS})
"""

TARGET_PERCENTILES = " UNION ALL ".join(
    f"SELECT {pct} AS pct, quantile_cont(turnaroundtime_s, {pct / 100}) AS value_s FROM ({LABELLED_ROWS})"
    for pct in (0, 1, 25, 50, 75, 99, 100)
)


def _percentile_sql(table: str, pct: int) -> str:
    """Return SQL for an interpolated percentile that is exact between tied values, as the strict bounds require."""
    return f"""
        SELECT sorted[i + 1] + (sorted[least(i + 2, len(sorted))] - sorted[i + 1]) * fraction
        FROM (SELECT list(turnaroundtime_s ORDER BY turnaroundtime_s) AS sorted,
                     (count(*) - 1) * {pct} // 100 AS i, (count(*) - 1) * {pct} % 100 / 100 AS fraction FROM {table})
    """


TRIMMED_ROWS = f"""
    WITH pool AS ({LABELLED_ROWS}), below AS (SELECT * FROM pool WHERE turnaroundtime_s < ({_percentile_sql("pool", 99)}))
    SELECT * FROM below WHERE turnaroundtime_s > ({_percentile_sql("below", 1)})
"""

TRIMMED_TARGETS = (
    f"SELECT split, row_id, turnaroundtime_s AS tt_s FROM ({TRIMMED_ROWS})"
)

TARGETS_WITHIN_LIMITS = f"""
    SELECT split, row_id, mode_s_hex, callsign, turnaroundtime_s FROM ({LABELLED_ROWS})
    WHERE turnaroundtime_s > 900 AND turnaroundtime_s < 8000
"""

TRAIN_SLICES = """
    SELECT row_id, if(turnaroundtime_s <= 8000, 'short', 'long') AS side, mode_s_hex, callsign, turnaroundtime_s
    FROM model_train WHERE NOT isnan(turnaroundtime_s)
"""

MASKED_VALUES = """
    SELECT row_id, CASE WHEN flight_type IN ('Domestic', 'International') THEN flight_type END AS flight_type,
           CASE WHEN haul_type IN ('Short Haul', 'Long Haul') THEN haul_type END AS haul_type,
           CASE WHEN cloud_quant_layer_0 IN ('FEW', 'SCT', 'BKN', 'OVC') THEN cloud_quant_layer_0 END
               AS cloud_quant_layer_0,
           CASE WHEN base_viz_m = 9999 THEN base_viz_m END AS base_viz_m, NULL::VARCHAR AS callsign
    FROM model_train
"""
