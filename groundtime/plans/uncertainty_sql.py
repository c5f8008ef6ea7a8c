"""DuckDB reference query for the prediction intervals in ``uncertainty``, over tables ``predictions`` and ``unseen``."""

NINETY_PERCENT_INTERVALS = """
WITH limits AS (
    SELECT *,
           predicted_s + (SELECT quantile_cont(true_s - predicted_s, 0.05) FROM unseen) AS low,
           predicted_s + (SELECT quantile_cont(true_s - predicted_s, 0.95) FROM unseen) AS high
    FROM predictions
)
SELECT * EXCLUDE (low, high), if(low < 0, 0, low) AS lower_s, if(high < 0, 0, high) AS upper_s
FROM limits
"""
