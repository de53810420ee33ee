"""DuckDB reference query used to test the `scoring_run` job."""

from worthcast.plans.book_sql import PREDICTED_VALUES

RUN_SUMMARY = f"""
SELECT count(*) AS total_predictions, min(account_value) AS min_value, max(account_value) AS max_value,
    favg(account_value) AS mean_value, median(account_value) AS median_value,
    count(*) FILTER (WHERE account_uuid IS NULL OR account_value IS NULL) AS null_rows,
    count(*) FILTER (WHERE account_value < 0) AS negative_rows,
    CASE WHEN null_rows > 0 THEN 'null_values' WHEN negative_rows > 0 THEN 'negative_values'
        ELSE 'success' END AS status
FROM ({PREDICTED_VALUES})
"""
