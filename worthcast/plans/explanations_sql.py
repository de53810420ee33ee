"""DuckDB reference queries used to test the `explanations` reports that can be expressed in SQL."""

FEATURE_IMPORTANCES = """
WITH gains AS (
    SELECT feature, slot, count(node) AS splits, coalesce(avg(gain), 0) AS mean_gain
    FROM model_features LEFT JOIN (SELECT unnest(nodes, recursive := true) FROM model_trees) USING (feature)
    GROUP BY feature, slot)
SELECT feature, splits, mean_gain, coalesce(mean_gain / nullif(sum(mean_gain) OVER (), 0), 0) AS importance,
    row_number() OVER (ORDER BY mean_gain DESC, slot)::INT AS rank
FROM gains
"""
