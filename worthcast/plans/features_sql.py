"""DuckDB reference queries used to test the tables in `features`."""

from worthcast.plans.book_sql import (
    ACCOUNT_LABELS,
    DERIVED_COLUMNS,
    ENCODING_SPECS,
    FEATURES,
    RAW_QUOTES,
    TRAINING_ACCOUNTS,
    TRAINING_QUOTES,
    quantile_bins_sql,
    round_to_cents_sql,
    format_each,
    feature_tables_sql,
    accounts_with_rollups_sql,
)

DERIVED_FEATURES = f"SELECT dataset, account_uuid, {DERIVED_COLUMNS} FROM ({accounts_with_rollups_sql(research=False)})"

# The production model's features, in the order it expects.
_MODEL_FEATURES = """
    log_total_payroll year_established total_payroll product_concentration state_premium_sum_encoded
    subindustry_sum_premium_encoded carrier_concentration business_structure_revenue_encoded premium_per_employee
    industry_revenue_encoded num_quotes revenue_x_payroll log_annual_revenue premium_to_revenue_ratio total_quotes
    premium_ratio_max_avg annual_revenue max_x_nquotes state_revenue_encoded num_employees
    business_structure_premium_sum_encoded industry_sum_premium_encoded num_products_requested iqr_premium
    premium_per_revenue avg_x_nproducts subindustry_revenue_encoded premium_per_quote max_premium
    quotes_per_million_revenue avg_premium sum_premium carrier_diversity quotes_per_employee min_premium
    num_carriers revenue_per_employee
""".split()

MODEL_INPUTS = f"""
SELECT dataset, account_uuid,
    {format_each("coalesce({0}::DOUBLE, median({0}::DOUBLE) OVER (PARTITION BY dataset)) AS {0}", _MODEL_FEATURES)}
FROM ({FEATURES})
"""

HEADCOUNT_CASCADE = f"""
WITH typical AS (
    SELECT *, median(num_employees) OVER (PARTITION BY business_structure) AS usual FROM ({TRAINING_ACCOUNTS})),
ruled AS (
    SELECT account_uuid, unnest(CASE
        WHEN num_employees IS NOT NULL THEN {{staff: num_employees, source: 'given'}}
        WHEN business_structure IS NULL THEN {{staff: 0, source: 'no_structure'}}
        WHEN usual IS NOT NULL THEN {{staff: usual, source: 'structure_median'}}
        WHEN business_structure = 'Individual' THEN {{staff: 0, source: 'individual'}}
        ELSE {{staff: NULL, source: 'global_median'}} END)
    FROM typical)
SELECT account_uuid, coalesce(staff, median(staff) OVER ()) AS num_employees, source FROM ruled
"""

PREMIUM_DISPERSION = f"""
SELECT account_uuid, count(premium) AS premiums, stddev_samp(premium) AS std_premium,
    CASE WHEN premiums < 3 THEN NULL WHEN min(premium) = max(premium) THEN 0
        ELSE sqrt(premiums * (premiums - 1)) / (premiums - 2) * avg(deviation ** 3) / avg(deviation ** 2) ** 1.5
    END AS premium_skewness,
    count(*) FILTER (WHERE "convert" = 1) AS converted_quotes
FROM (SELECT *, premium - avg(premium) OVER (PARTITION BY account_uuid) AS deviation FROM ({TRAINING_QUOTES}))
WHERE account_uuid IS NOT NULL GROUP BY account_uuid
"""

CONVERSION_RATE_FEATURES = f"""
SELECT dataset, account_uuid,
    avg(products.rate) AS avg_product_conversion_rate, avg(carriers.rate) AS avg_carrier_conversion_rate
FROM ({RAW_QUOTES})
LEFT JOIN (SELECT product, avg("convert") AS rate FROM quotes_train GROUP BY product) products USING (product)
LEFT JOIN (SELECT carrier_id, avg("convert") AS rate FROM quotes_train GROUP BY carrier_id) carriers USING (carrier_id)
WHERE account_uuid IS NOT NULL GROUP BY dataset, account_uuid
"""

PREMIUM_RANGE_BINS = f"""
WITH ranges AS (
    SELECT account_uuid, {round_to_cents_sql("max(premium) - min(premium)")} AS premium_range, ln(1 + premium_range) AS premium_log
    FROM accounts_train LEFT JOIN ({TRAINING_QUOTES}) USING (account_uuid) GROUP BY account_uuid)
SELECT account_uuid, plain.premium_range, plain.premium_log, plain.bin AS premium_range_bin, logs.bin AS premium_log_bin
FROM ({quantile_bins_sql("ranges", "premium_range", 10)}) plain
JOIN ({quantile_bins_sql("ranges", "premium_log", 6)}) logs USING (account_uuid)
"""

ENCODING_FALLBACK_STRATEGIES = " UNION ALL ".join(
    f"SELECT '{strategy}' AS strategy, dataset, account_uuid, {format_each('{0}', ENCODING_SPECS)} FROM ({feature_tables_sql(fallback)})"
    for strategy, fallback in {
        "median": "median",
        "mean": "avg",
        "zero": "zero",
    }.items()
)

LABEL_DECILES = f"""
WITH labelled AS (SELECT account_uuid, {round_to_cents_sql("account_value")} AS account_value FROM ({ACCOUNT_LABELS}))
SELECT account_uuid, account_value, bin, edges[bin + 1] AS lower_edge, coalesce(edges[bin + 2], edges[1]) AS upper_edge
FROM ({quantile_bins_sql("labelled", "account_value", 10)})
"""
