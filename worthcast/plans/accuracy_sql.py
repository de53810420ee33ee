"""DuckDB SQL reference queries used to test the `accuracy` reports."""

from worthcast.plans.book_sql import (
    ACCOUNT_LABELS,
    PREDICTED_VALUES,
    unpivot_sql,
    cleaned_accounts_sql,
    raw_predictions_sql,
)
from worthcast.plans.features_sql import LABEL_DECILES

_SEGMENT_CTES = f"""cleaned AS ({cleaned_accounts_sql(research=False)}),
segments AS (
    SELECT dataset, account_uuid, column_name, value AS segment
    FROM ({unpivot_sql("cleaned", ("industry", "region", "business_structure"), "dataset, account_uuid,")})
    WHERE value IS NOT NULL)"""

PREDICTION_RESIDUALS = f"""
SELECT account_uuid, account_value, prediction, abs(prediction - account_value) AS abs_error,
    100 * abs_error / nullif(account_value, 0) AS error_percent,
    CASE WHEN account_value = 0 THEN abs_error > 0 ELSE error_percent > 25 END AS high_error
FROM ({ACCOUNT_LABELS}) JOIN ({raw_predictions_sql("train")}) USING (account_uuid)
"""

STORED_MODEL_METRICS = f"""
SELECT count(*) AS accounts, sqrt(avg(abs_error ** 2)) AS rmse, avg(abs_error) AS mae,
    1 - avg(abs_error ** 2) / nullif(var_pop(account_value), 0) AS r2, avg(high_error::INT) AS high_error_share
FROM ({PREDICTION_RESIDUALS})
"""

WORST_PREDICTIONS = f"""
SELECT row_number() OVER (ORDER BY abs_error DESC, account_uuid)::INT AS rank, * EXCLUDE (high_error)
FROM ({PREDICTION_RESIDUALS}) QUALIFY rank <= 10
"""

HIGH_ERROR_BY_SEGMENT = f"""
WITH {_SEGMENT_CTES},
shares AS (
    SELECT column_name, segment, count(*) AS accounts, count(*) FILTER (WHERE high_error) AS high_errors,
        100 * high_errors / accounts AS high_error_percent
    FROM ({PREDICTION_RESIDUALS}) JOIN segments USING (account_uuid) WHERE dataset = 'train' GROUP BY 1, 2)
SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY high_error_percent DESC, segment)::INT AS rank
FROM shares
"""

ERROR_BY_VALUE_DECILE = f"""
SELECT bin, count(*) AS accounts, avg(residuals.account_value) AS mean_value, avg(prediction) AS mean_prediction,
    sqrt(avg(abs_error ** 2)) AS rmse, avg(abs_error) AS mae, avg(high_error::INT) AS high_error_share
FROM ({PREDICTION_RESIDUALS}) residuals JOIN ({LABEL_DECILES}) USING (account_uuid) GROUP BY bin
"""

PREVIEW_PREDICTIONS = f"""
SELECT row_number() OVER (ORDER BY account_uuid)::INT AS rank, *, count(*) OVER () AS total_rows
FROM ({PREDICTED_VALUES}) QUALIFY rank <= 5
"""

PREDICTED_VALUE_BY_SEGMENT = f"""
WITH {_SEGMENT_CTES}
SELECT column_name, segment, count(*) AS accounts, fsum(account_value) AS total_value, min(account_value) AS min_value,
    max(account_value) AS max_value, favg(account_value) AS mean_value, median(account_value) AS median_value
FROM ({PREDICTED_VALUES}) JOIN segments USING (account_uuid) WHERE dataset = 'test' GROUP BY column_name, segment
"""
