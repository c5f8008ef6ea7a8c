"""DuckDB reference query for the latest network's monthly error metrics over the full test set."""

from groundtime.plans.cleaning_sql import parse_timestamp_sql
from groundtime.plans.evaluation_sql import SCORED_ROWS

MONTHLY_ERRORS = f"""
    SELECT coalesce(strftime({parse_timestamp_sql("start_datetime")}, '%Y-%m'), 'unknown') AS start_month, count(*) AS n_scored,
           avg(predicted_s) AS mean_predicted_s, count(true_s) AS n_labelled, avg(abs_error) AS mae,
           sqrt(avg(squared_error)) AS rmse
    FROM ({SCORED_ROWS}) WHERE split = 'test' GROUP BY 1
"""
