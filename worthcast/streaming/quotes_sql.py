"""DuckDB reference queries used to test the final output of the `quotes` streams."""

from worthcast.plans.book_sql import QUOTE_ROLLUP, TRAINING_QUOTES

QUOTE_TOTALS = f"""
SELECT account_uuid, num_quotes, total_quotes, num_products_requested, num_carriers,
    sum_premium, avg_premium, min_premium, max_premium, account_value
FROM ({QUOTE_ROLLUP}) WHERE dataset = 'train'
"""

SEGMENT_PREMIUMS = f"""
SELECT coalesce(industry, 'Unknown') AS industry, count(*) AS quotes, favg(premium) AS mean_premium,
    avg("convert") AS conversion_rate, coalesce(fsum(premium) FILTER (WHERE "convert" = 1), 0) AS converted_premium
FROM ({TRAINING_QUOTES}) JOIN accounts_train USING (account_uuid) GROUP BY 1
"""
