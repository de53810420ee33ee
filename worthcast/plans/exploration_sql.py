"""DuckDB reference queries used to test the `exploration` reports."""

from worthcast.plans.book_sql import (
    ACCOUNT_LABELS,
    NUMERIC_COLUMNS,
    TRAINING_ACCOUNTS,
    TRAINING_QUOTES,
    unpivot_sql,
    round_to_cents_sql,
    format_each,
)

_CATEGORIES = ("state", "industry", "subindustry", "business_structure")
_OUTCOMES = ("account_value", "total_quoted_products")
_BASE_CTES = f"""accounts AS ({TRAINING_ACCOUNTS}), quotes AS ({TRAINING_QUOTES}),
outcomes AS (
    SELECT account_uuid, coalesce(fsum(premium) FILTER (WHERE "convert" = 1), 0) AS account_value,
        count(product) AS total_quoted_products
    FROM quotes WHERE account_uuid IS NOT NULL GROUP BY account_uuid),
explored AS (SELECT * FROM accounts LEFT JOIN outcomes USING (account_uuid))"""
_LOG_VALUES_CTE = f"""logs AS (
    SELECT column_name, ln(1 + value) AS y FROM ({unpivot_sql("explored", NUMERIC_COLUMNS[1:] + _OUTCOMES)}) WHERE value > 0)"""

EXPLORED_ACCOUNTS = f"WITH {_BASE_CTES} SELECT * FROM explored"

KEY_CARDINALITY = format_each(
    """SELECT '{0}' AS table_name, count(*) AS row_count,
        (SELECT count(*) FROM (SELECT DISTINCT account_uuid FROM {0})) AS distinct_keys FROM {0}""",
    ("accounts_train", "accounts_test", "quotes_train", "quotes_test"),
    " UNION ALL ",
)

TOP_QUOTED_ACCOUNTS = """
SELECT row_number() OVER (ORDER BY count(*) DESC, account_uuid)::INT AS rank, account_uuid, count(*) AS quotes
FROM quotes_train WHERE account_uuid IS NOT NULL GROUP BY account_uuid HAVING count(*) > 1 QUALIFY rank <= 10
"""

_SUMMARY_AGGREGATES = """count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
    quantile_cont(value, 0.25) AS p25, median(value) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max"""

DESCRIBE_NUMERIC_COLUMNS = f"""
WITH {_BASE_CTES}
SELECT column_name, {_SUMMARY_AGGREGATES}
FROM ({unpivot_sql("accounts", NUMERIC_COLUMNS)} UNION ALL {unpivot_sql("outcomes", _OUTCOMES)}) GROUP BY column_name
"""

DESCRIBE_ACCOUNT_VALUE = f"SELECT {_SUMMARY_AGGREGATES} FROM (SELECT {round_to_cents_sql('account_value')} AS value FROM ({ACCOUNT_LABELS}))"

DESCRIBE_TEXT_COLUMNS = f"""
SELECT column_name, sum(times)::BIGINT AS n, count(value) AS distinct_count,
    first(value ORDER BY times DESC, value) AS top_value, nullif(max(times), 0) AS top_count
FROM (
    SELECT column_name, value, count(value) AS times
    FROM ({unpivot_sql("accounts_train", ("account_uuid", *_CATEGORIES))}) GROUP BY ALL)
GROUP BY column_name
"""

_COLUMN_COUNTS = format_each(
    """SELECT '{0}' AS column_name, replace(lower(typeof(any_value({0}))), 'varchar', 'string') AS data_type,
        count(*) - count({0}) AS null_count, 100 * null_count / count(*) AS null_percent,
        count(DISTINCT {0}) AS distinct_count FROM in_cents""",
    ("account_uuid", *_CATEGORIES, *NUMERIC_COLUMNS, *_OUTCOMES),
    " UNION ALL ",
)
COLUMN_PROFILE = f"""
WITH {_BASE_CTES}, in_cents AS (SELECT * REPLACE ({round_to_cents_sql("account_value")} AS account_value) FROM explored)
SELECT *, row_number() OVER (ORDER BY null_count DESC, column_name)::INT AS rank FROM ({_COLUMN_COUNTS})
"""

DISTINCT_CATEGORIES = (
    f"SELECT DISTINCT * FROM ({unpivot_sql('accounts_train', _CATEGORIES)})"
)

CATEGORY_COUNTS = f"""
SELECT column_name, value, count(*) AS accounts,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value)::INT AS rank
FROM ({unpivot_sql("accounts_train", ("state", "industry", "business_structure"))})
WHERE value IS NOT NULL GROUP BY column_name, value
"""

FUTURE_YEAR_ACCOUNTS = (
    f"SELECT * FROM ({TRAINING_ACCOUNTS}) WHERE year_established > 2025"
)

NEGATIVE_VALUE_ACCOUNTS = f"""
SELECT * FROM ({TRAINING_ACCOUNTS}) WHERE annual_revenue < 0 OR total_payroll < 0 OR num_employees < 0
"""

ENRICHED_QUOTES = (
    f"WITH {_BASE_CTES} SELECT * FROM quotes LEFT JOIN accounts USING (account_uuid)"
)

MEDIAN_PREMIUM_BY_INDUSTRY = f"""
WITH {_BASE_CTES}
SELECT industry, count(premium) AS premiums, median(premium) AS median_premium,
    row_number() OVER (ORDER BY median(premium) DESC NULLS LAST, industry)::INT AS rank
FROM quotes JOIN accounts USING (account_uuid) WHERE industry IS NOT NULL GROUP BY industry
"""

MEAN_PREMIUM_BY_STRUCTURE = f"""
WITH {_BASE_CTES}
SELECT business_structure, count(premium) AS premiums, favg(premium) AS mean_premium,
    row_number() OVER (ORDER BY favg(premium) DESC NULLS LAST, business_structure)::INT AS rank
FROM quotes JOIN accounts USING (account_uuid) WHERE business_structure IS NOT NULL GROUP BY business_structure
"""

MEDIAN_HEADCOUNT_BY_STRUCTURE = f"""
SELECT coalesce(business_structure, 'Not sure yet') AS business_structure, count(*) AS accounts,
    count(num_employees) AS headcounts, median(num_employees) AS median_employees
FROM ({TRAINING_ACCOUNTS}) GROUP BY 1
"""

LOG_HISTOGRAMS = f"""
WITH {_BASE_CTES}, {_LOG_VALUES_CTE},
steps AS (
    SELECT column_name, min(y) - if(min(y) = max(y), 0.5, 0) AS low, max(y) + if(min(y) = max(y), 0.5, 0) AS high,
        unnest(range(30))::INT AS bin
    FROM logs GROUP BY column_name),
bins AS (
    SELECT column_name, bin, low + bin * ((high - low) / 30) AS lower_edge,
        if(bin = 29, high, low + (bin + 1) * ((high - low) / 30)) AS upper_edge
    FROM steps)
SELECT bins.*, count(y) AS accounts
FROM bins LEFT JOIN logs ON logs.column_name = bins.column_name AND y >= lower_edge AND (y < upper_edge OR bin = 29)
GROUP BY ALL
"""

LOG_DENSITY_CURVES = f"""
WITH {_BASE_CTES}, {_LOG_VALUES_CTE},
steps AS (
    SELECT column_name, min(y) AS low, max(y) AS high, stddev_samp(y) * pow(count(*), -0.2) AS h,
        unnest(range(200))::INT AS point
    FROM logs GROUP BY column_name HAVING min(y) < max(y)),
points AS (SELECT *, low + point * (high - low) / 199 AS log_value FROM steps)
SELECT column_name, point, log_value, avg(exp(-pow((log_value - y) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
FROM points JOIN logs USING (column_name) GROUP BY ALL
"""
