"""DuckDB reference queries used to test the reports in `quality`."""

from worthcast.plans.book_sql import (
    FEATURES,
    UNPIVOTED_INPUTS,
    NUMERIC_COLUMNS,
    RAW_ACCOUNTS,
    RAW_QUOTES,
    categorized_accounts_sql,
    unpivot_sql,
    cleaned_accounts_sql,
    format_each,
)

QUOTE_INTEGRITY_AUDIT = f"WITH all_quotes AS ({RAW_QUOTES}) " + format_each(
    """(WITH offers AS (SELECT * FROM all_quotes WHERE dataset = '{0}'),
    orphans AS (SELECT * FROM offers ANTI JOIN accounts_{0} USING (account_uuid))
    SELECT '{0}' AS dataset,
        (SELECT count(*) FROM accounts_{0}) AS accounts,
        count(*) AS quotes,
        count(*) - count(account_uuid) AS null_key_quotes,
        (SELECT count(account_uuid) FROM orphans) AS orphan_quotes,
        (SELECT count(DISTINCT account_uuid) FROM orphans) AS orphan_keys,
        (SELECT count(*) FROM accounts_{0} ANTI JOIN offers USING (account_uuid)) AS unquoted_accounts,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM offers)) AS repeated_quotes,
        count(*) FILTER (WHERE coalesce(premium, 0) <= 0) AS unpriced_quotes
    FROM offers)""",
    ("train", "test"),
    " UNION ALL ",
)

_IMPUTATION_SOURCE_TEMPLATE = """SELECT dataset, '{{0}}' AS column_name, CASE {rules} END AS source
    FROM raw JOIN filled USING (dataset, account_uuid)"""
_MODE_RULES = """WHEN raw.{0} <> filled.{0} THEN 'alias' WHEN raw.{0} IS NOT NULL THEN 'given'
    WHEN filled.{0} IS NOT NULL THEN 'mode' ELSE 'unfilled'"""
_CONSTANT_RULES = "WHEN raw.{0} IS NOT NULL THEN 'given' ELSE 'constant'"
_MEDIAN_RULES = """WHEN raw.{0} IS NOT NULL THEN 'given'
    WHEN count(raw.{0}) OVER (PARTITION BY dataset, filled.state, filled.business_structure, filled.industry) > 0
        THEN 'group_median'
    WHEN count(raw.{0}) OVER (PARTITION BY dataset) > 0 THEN 'global_median' ELSE 'unfilled'"""

IMPUTATION_AUDIT = f"""
WITH raw AS ({RAW_ACCOUNTS}), filled AS ({categorized_accounts_sql(research=False)})
SELECT *, count(*) AS cells FROM (
    {format_each(_IMPUTATION_SOURCE_TEMPLATE.format(rules=_MODE_RULES), ("state", "business_structure"), " UNION ALL ")} UNION ALL
    {format_each(_IMPUTATION_SOURCE_TEMPLATE.format(rules=_CONSTANT_RULES), ("industry", "subindustry"), " UNION ALL ")} UNION ALL
    {format_each(_IMPUTATION_SOURCE_TEMPLATE.format(rules=_MEDIAN_RULES), NUMERIC_COLUMNS, " UNION ALL ")})
GROUP BY ALL
"""

_TEXT_DIFFERENCES = format_each(
    """SELECT account_uuid, '{0}' AS column_name, p.{0} AS production_text, r.{0} AS research_text
    FROM p JOIN r USING (dataset, account_uuid) WHERE p.{0} IS DISTINCT FROM r.{0}""",
    ("state", "industry", "subindustry", "business_structure", "region"),
    " UNION ALL ",
)
_NUMBER_DIFFERENCES = format_each(
    """SELECT account_uuid, '{0}' AS column_name, p.{0} AS production_number, r.{0} AS research_number
    FROM p JOIN r USING (dataset, account_uuid)
    WHERE abs(p.{0} - r.{0}) > 1e-6 OR (p.{0} IS NULL) <> (r.{0} IS NULL)""",
    NUMERIC_COLUMNS,
    " UNION ALL ",
)
CLEANING_VARIANT_SKEW = f"""
WITH p AS (SELECT * FROM ({cleaned_accounts_sql(research=False)}) WHERE dataset = 'train'),
r AS ({cleaned_accounts_sql(research=True)})
({_TEXT_DIFFERENCES}) UNION ALL BY NAME ({_NUMBER_DIFFERENCES})
"""

UNSEEN_CATEGORIES = f"""
WITH cleaned AS ({cleaned_accounts_sql(research=False)}),
members AS ({unpivot_sql("cleaned", ("region", "business_structure", "industry", "subindustry"), "dataset,")})
SELECT column_name, value AS category, count(*) AS accounts, count(*) / (SELECT count(*) FROM accounts_test) AS share
FROM members ANTI JOIN (SELECT * FROM members WHERE dataset = 'train') USING (column_name, value)
WHERE value IS NOT NULL GROUP BY column_name, value
"""

FEATURE_TABLE_PROFILE = f"""
WITH features AS MATERIALIZED (SELECT * EXCLUDE (dataset) FROM ({FEATURES}) WHERE dataset = 'train'),
counts AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM features) ON COLUMNS(*) INTO NAME column_name VALUE non_null),
kinds AS (UNPIVOT (SELECT typeof(any_value(COLUMNS(*))) FROM features) ON COLUMNS(*) INTO NAME column_name VALUE kind)
SELECT column_name, replace(lower(kind), 'varchar', 'string') AS data_type,
    CASE WHEN column_name = 'account_uuid' THEN 'key' WHEN column_name = 'account_value' THEN 'label'
        WHEN column_name = 'premium_range' OR kind = 'VARCHAR' THEN 'excluded' ELSE 'input' END AS role,
    (SELECT count(*) FROM features) AS row_count, non_null
FROM counts JOIN kinds USING (column_name)
"""

TRAIN_TEST_FEATURE_SHIFT = f"""
WITH statistics AS MATERIALIZED (
    SELECT dataset, feature, avg((value IS NULL)::INT) AS null_share, favg(value) AS mean, median(value) AS middle,
        CASE WHEN min(value) < max(value) THEN stddev_samp(value) END AS deviation
    FROM ({UNPIVOTED_INPUTS}) GROUP BY dataset, feature)
SELECT feature, a.null_share AS train_null_share, b.null_share AS test_null_share, a.mean AS train_mean,
    b.mean AS test_mean, a.middle AS train_median, b.middle AS test_median,
    (b.mean - a.mean) / a.deviation AS mean_shift
FROM statistics a JOIN statistics b USING (feature) WHERE a.dataset = 'train' AND b.dataset = 'test'
"""
