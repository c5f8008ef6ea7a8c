"""DuckDB reference queries for the feature encoding and scaling jobs."""

from groundtime.plans.cleaning_sql import filled, parse_timestamp_sql
from groundtime.plans.samples_sql import (
    COMBINED_SPLITS,
    LABEL_COLUMNS,
    LABELLED_ROWS,
    MEASURES,
    TRIMMED_ROWS,
)

_ENCODED_COLUMNS = dict(
    zip(
        ("hex", "callsign", "international", "long_haul", "type", "cloud_det_lay_0"),
        LABEL_COLUMNS,
    )
)
_TRIMMED_TRAIN = f"SELECT * FROM ({TRIMMED_ROWS}) WHERE split = 'train'"
_TRIMMED_TEST = f"SELECT * FROM ({TRIMMED_ROWS}) WHERE split = 'test'"
_LABELLED_TRAIN = f"{LABELLED_ROWS} AND split = 'train'"

# SQL aggregate templates for each scaler's (centre, divisor), where {0} is the column name.
_SCALERS = {
    "minmax": ("min({0})", "max({0}) - min({0})"),
    "maxabs": ("0::DOUBLE", "max(abs({0}))"),
    "robust": ("median({0})", "quantile_cont({0}, 0.75) - quantile_cont({0}, 0.25)"),
    "standard": ("avg({0})", "stddev_pop({0})"),
}


def _cyclical_features(second_sine: str = "sin") -> dict[str, str]:
    features = {
        name.replace("cloud_height_layer", "cloud_h_lay"): filled(name)
        for name in MEASURES
    }
    for prefix in ("start", "end"):
        features |= {
            f"{prefix}_{part}": f"{part}({prefix}_at)::INT" for part in ("month", "day")
        }
        for part, period in (("hour", 24), ("minute", 60), ("second", 60)):
            angle = f"2 * pi() * {part}({prefix}_at) / {period}"
            features[f"{prefix}_{part}_sin"] = (
                f"{second_sine if part == 'second' else 'sin'}({angle}) + 1"
            )
            features[f"{prefix}_{part}_cos"] = f"cos({angle}) + 1"
    return features


_CALENDAR_FEATURES = {
    "international": "(flight_type IS NOT DISTINCT FROM 'International')::INT",
    "long_haul": "(haul_type IS NOT DISTINCT FROM 'Long Haul')::INT",
    **{name: filled(name) for name in MEASURES},
    **{
        f"{prefix}_{part}": f"{part}({prefix}_at)::INT"
        for prefix in ("start", "end")
        for part in ("year", "month", "day", "hour", "minute", "second")
    },
}


def _unscaled_features_sql(
    input_sql: str,
    vocab_sql: str,
    fit_sql: str,
    encoded_cols: dict,
    features: dict,
    min_fill_rate: float,
) -> str:
    """Return SQL for the unscaled features of ``input_sql`` and ``fit_sql``, flagging the latter as ``fitting``."""
    vocab_joins = " ".join(
        f"""LEFT JOIN (SELECT label, row_number() OVER (ORDER BY label) - 1 AS code
                       FROM (SELECT DISTINCT coalesce({column}, 'Unknown') AS label FROM coded_on)) AS v_{name}
            ON v_{name}.label = coalesce(r.{column}, 'Unknown')"""
        for name, column in encoded_cols.items()
    )
    is_dense = f"count({{}}) FILTER (fitting) OVER () >= floor({min_fill_rate} * count(*) FILTER (fitting) OVER ())"
    columns = [f"coalesce(v_{name}.code, -1)::INT AS {name}" for name in encoded_cols]
    columns += [
        f"CASE WHEN {is_dense.format(expr)} THEN coalesce({expr}, 0) END AS {name}"
        for name, expr in features.items()
    ]
    return f"""
        WITH coded_on AS MATERIALIZED ({vocab_sql}), timed AS (
            SELECT *, {parse_timestamp_sql("start_datetime")} AS start_at, {parse_timestamp_sql("end_datetime")} AS end_at
            FROM (SELECT *, false AS fitting FROM ({input_sql}) UNION ALL SELECT *, true FROM ({fit_sql}))
        )
        SELECT fitting, split, row_id, {filled("turnaroundtime_s")} AS tt_s, {", ".join(columns)}
        FROM timed r {vocab_joins}
    """


def _scaled_features_sql(
    scaler: str,
    input_sql: str,
    vocab_sql: str,
    fit_sql: str,
    encoded_cols: dict,
    features: dict,
    min_fill_rate: float = 0.35,
) -> str:
    names, (centre, divisor) = ["tt_s", *encoded_cols, *features], _SCALERS[scaler]
    params_template = f"coalesce({centre}, 0) AS c_{{0}}, coalesce(nullif({divisor}, 0), 1) AS d_{{0}}"
    param_exprs = (params_template.format(name) for name in names)
    return f"""
        WITH prepared AS MATERIALIZED ({_unscaled_features_sql(input_sql, vocab_sql, fit_sql, encoded_cols, features, min_fill_rate)})
        SELECT split, row_id, {", ".join(f"({n} - c_{n}) / d_{n} AS {n}" for n in names)}
        FROM prepared JOIN (SELECT false AS fitting, {", ".join(param_exprs)} FROM prepared p WHERE p.fitting)
        USING (fitting)
    """


PREPARED_FEATURES = f"""
    SELECT * EXCLUDE (fitting)
    FROM ({_unscaled_features_sql(TRIMMED_ROWS, _TRIMMED_TRAIN, _TRIMMED_TRAIN, _ENCODED_COLUMNS, _cyclical_features(), 0.35)})
    WHERE NOT fitting
"""

PREPARED_TRAIN_FEATURES = (
    f"SELECT * EXCLUDE (split) FROM ({PREPARED_FEATURES}) WHERE split = 'train'"
)

PREPARED_DATASET = _scaled_features_sql(
    "minmax",
    TRIMMED_ROWS,
    _TRIMMED_TRAIN,
    _TRIMMED_TRAIN,
    _ENCODED_COLUMNS,
    _cyclical_features(),
)

LEGACY_PREPARED_DATASET = " UNION ALL ".join(
    f"({_scaled_features_sql('minmax', split, _TRIMMED_TRAIN, split, _ENCODED_COLUMNS, _cyclical_features(second_sine='cos'))})"
    for split in (_TRIMMED_TRAIN, _TRIMMED_TEST)
)

_CALENDAR_ENCODED_COLUMNS = {"hex": "mode_s_hex", "callsign": "callsign"}

CALENDAR_DATASET = f"""
    SELECT * EXCLUDE (split)
    FROM ({_scaled_features_sql("standard", _LABELLED_TRAIN, _LABELLED_TRAIN, _LABELLED_TRAIN, _CALENDAR_ENCODED_COLUMNS, _CALENDAR_FEATURES, 0.8)})
"""

FEATURE_VECTORS = f"""
    SELECT split, row_id, tt_s AS label,
           list_filter([{", ".join([*_ENCODED_COLUMNS, *_cyclical_features()])}], lambda x: x IS NOT NULL) AS features,
           len(features)::INT AS width
    FROM ({PREPARED_DATASET})
"""

_ALL_TEST = f"SELECT * FROM ({COMBINED_SPLITS}) WHERE split = 'test'"

STANDARDISED_TEST_ROWS = f"""
    SELECT scaled.* EXCLUDE (split), {filled("turnaroundtime_s")} AS restored_s
    FROM ({_scaled_features_sql("standard", _ALL_TEST, _TRIMMED_TRAIN, _TRIMMED_TRAIN, _ENCODED_COLUMNS, _cyclical_features())}) scaled
    JOIN model_test USING (row_id)
"""

LABEL_VOCABULARIES = f"""
    WITH counted AS (
        SELECT feature, coalesce(written, 'Unknown') AS label, count(*) FILTER (split = 'train') AS train_rows,
               count(*) FILTER (split = 'test') AS test_rows
        FROM (SELECT split, unnest({list(LABEL_COLUMNS)}) AS feature, unnest([{", ".join(LABEL_COLUMNS)}]) AS written
              FROM ({COMBINED_SPLITS}))
        GROUP BY 1, 2
    )
    SELECT feature, label,
           if(train_rows > 0, row_number() OVER (PARTITION BY feature, train_rows > 0 ORDER BY label) - 1, -1)::INT
               AS code,
           train_rows, test_rows
    FROM counted
"""

DECODED_LABELS = f"""
    WITH known AS (SELECT * FROM ({LABEL_VOCABULARIES}) WHERE code >= 0)
    SELECT row_id, coalesce(a.code, -1) AS address_code, a.label AS address_label,
           coalesce(c.code, -1) AS callsign_code, c.label AS callsign_label
    FROM model_test
    LEFT JOIN known a ON a.feature = 'mode_s_hex' AND a.label = coalesce(mode_s_hex, 'Unknown')
    LEFT JOIN known c ON c.feature = 'callsign' AND c.label = coalesce(callsign, 'Unknown')
"""

_SCALED_COLUMNS = [*MEASURES, "turnaroundtime_s"]
_TRAIN_VALUES = f"""
    SELECT unnest({_SCALED_COLUMNS}) AS column_name,
           unnest([{", ".join(f"coalesce({filled(name)}, 0)" for name in _SCALED_COLUMNS)}]) AS x
    FROM ({_LABELLED_TRAIN})
"""

FITTED_SCALERS = " UNION ALL ".join(
    f"""SELECT '{scaler}' AS scaler, column_name, {centre.format("x")} AS centre,
               coalesce(nullif({divisor.format("x")}, 0), 1) AS divisor
        FROM ({_TRAIN_VALUES}) GROUP BY column_name"""
    for scaler, (centre, divisor) in _SCALERS.items()
)


def _scale_value_sql(expr: str, col_name: str) -> str:
    return f"({expr} - coalesce(c['{col_name}'], 0)) / coalesce(d['{col_name}'], 1)"


SCALED_MEASURES = f"""
    WITH scalers AS (
        SELECT scaler, map(list(column_name), list(centre)) AS c, map(list(column_name), list(divisor)) AS d
        FROM ({FITTED_SCALERS}) GROUP BY scaler
    )
    SELECT row_id, scaler, {", ".join(_scale_value_sql(f"coalesce({filled(n)}, 0)", n) + f" AS {n}" for n in MEASURES)},
           {_scale_value_sql(filled("turnaroundtime_s"), "turnaroundtime_s")} AS tt_scaled,
           {filled("turnaroundtime_s")} AS restored_s
    FROM (SELECT *, unnest({list(_SCALERS)}) AS scaler FROM model_test) LEFT JOIN scalers USING (scaler)
"""
