"""DuckDB reference queries for the network scoring and evaluation jobs."""

from groundtime.plans.cleaning_sql import filled
from groundtime.plans.samples_sql import COMBINED_SPLITS, MEASURES

_FEATURE_VALUE = (
    "CASE entry.feature "
    + " ".join(f"WHEN '{name}' THEN {filled(name)}" for name in MEASURES)
    + " END"
)
_LATEST_NETWORK = "SELECT * FROM saved_networks ORDER BY network_id DESC LIMIT 1"


def _scoring_sql(networks_sql: str) -> str:
    """Return SQL that scores every row with each given network, applying one layer per recursive CTE step."""
    return f"""
        WITH RECURSIVE networks AS MATERIALIZED ({networks_sql}), activations AS (
            SELECT network_id, split, row_id, 0 AS depth,
                   list_transform(inputs, lambda entry: (coalesce({_FEATURE_VALUE}, 0) - entry.centre) / entry.divisor) AS h
            FROM (SELECT *, unnest((SELECT list(network_id) FROM networks)) AS network_id FROM ({COMBINED_SPLITS}))
            JOIN networks USING (network_id)
            UNION ALL
            SELECT network_id, split, row_id, depth + 1, list_transform(
                list_transform(l.weight, lambda w, j: (list_dot_product(w, h) + l.bias[j] - l.norm_mean[j])
                    / sqrt(l.norm_var[j] + 0.00001) * l.norm_gain[j] + l.norm_shift[j]),
                lambda u: if(u > 0, u, l.slope * u))
            FROM (SELECT activations.*, layers[depth + 1] AS l FROM activations JOIN networks USING (network_id)
                  WHERE depth < len(layers))
        )
        SELECT r.*, network_id, label_divisor, {filled("turnaroundtime_s")} AS true_s,
               (list_dot_product(out_weight, h) + out_bias) * label_divisor + label_centre AS predicted_s,
               abs(predicted_s - true_s) AS abs_error, abs_error * abs_error AS squared_error
        FROM activations JOIN networks USING (network_id) JOIN ({COMBINED_SPLITS}) r USING (split, row_id)
        WHERE depth = len(layers)
    """


SCORED_ROWS = _scoring_sql(_LATEST_NETWORK)
_LABELLED = f"SELECT * FROM ({SCORED_ROWS}) WHERE true_s IS NOT NULL"
_LABELLED_TEST = f"{_LABELLED} AND split = 'test'"
_R2 = """
    CASE WHEN count(*) < 2 THEN NULL WHEN min(true_s) = max(true_s) THEN (avg(squared_error) = 0)::DOUBLE
         ELSE 1 - avg(squared_error) / var_pop(true_s) END
"""

TEST_PREDICTIONS = (
    f"SELECT row_id, predicted_s FROM ({SCORED_ROWS}) WHERE split = 'test'"
)

VALIDATION_REPORT = f"SELECT split, row_id, true_s, predicted_s, abs_error, squared_error FROM ({_LABELLED})"

REGRESSION_METRICS = f"""
    SELECT split, count(*) AS n_rows, avg(abs_error) AS mae, avg(squared_error) AS mse, sqrt(mse) AS rmse, {_R2} AS r2
    FROM ({_LABELLED}) GROUP BY split
"""

R2_WITHIN_RANGE = f"""
    WITH errors AS MATERIALIZED ({_LABELLED}),
    ceilings AS (SELECT split, max(predicted_s) AS max_predicted_s, count(*) AS n_rows FROM errors GROUP BY split),
    inside AS (
        SELECT split, count(*) AS n_within, {_R2} AS r2_within FROM errors JOIN ceilings USING (split)
        WHERE true_s < max_predicted_s GROUP BY split
    )
    SELECT ceilings.*, coalesce(n_within, 0) AS n_within, r2_within FROM ceilings LEFT JOIN inside USING (split)
"""

MEAN_LOSS = f"""
    SELECT split, avg(e * e) AS mse_loss, avg(if(e <= 0.5, e * e / 2, 0.5 * (e - 0.25))) AS huber_half,
           avg(if(e <= 1, e * e / 2, e - 0.5)) AS huber_one
    FROM (SELECT split, abs_error / label_divisor AS e FROM ({_LABELLED})) GROUP BY split
"""

PREDICTION_CURVE = f"""
    SELECT row_id, row_number() OVER (ORDER BY true_s, row_id) - 1 AS sorted_pos,
           row_number() OVER (ORDER BY row_id) - 1 AS row_pos, true_s, predicted_s
    FROM ({_LABELLED_TEST})
"""

ERROR_TABLE_HEAD = f"SELECT row_id, true_s, predicted_s, abs_error FROM ({_LABELLED_TEST}) ORDER BY row_id LIMIT 5"

NETWORK_COMPARISON = f"""
    SELECT network_id, count(*) AS n_rows, avg(abs_error) AS mae, sqrt(avg(squared_error)) AS rmse, {_R2} AS r2,
           (row_number() OVER (ORDER BY avg(abs_error), network_id DESC))::INT AS mae_rank
    FROM ({_scoring_sql("SELECT * FROM saved_networks")}) WHERE split = 'test' AND true_s IS NOT NULL GROUP BY network_id
"""

ERRORS_BY_FLIGHT_KIND = f"""
    SELECT coalesce(flight_type, 'Unknown') AS flight_type, coalesce(haul_type, 'Unknown') AS haul_type,
           coalesce(flight_class, 'Unknown') AS flight_class, count(*) AS n_rows, avg(true_s) AS mean_true_s,
           avg(predicted_s - true_s) AS bias_s, avg(abs_error) AS mae, sqrt(avg(squared_error)) AS rmse
    FROM ({_LABELLED_TEST}) GROUP BY 1, 2, 3
"""
