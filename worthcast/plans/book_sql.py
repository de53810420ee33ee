"""DuckDB reference queries for the intermediate tables in `book`.

The `*_sql` modules define the expected output of jobs and reports and are not designed to scale. Spark never
runs them; the tests compare Spark's results against theirs. The input tables must be registered as views.
"""

NUMERIC_COLUMNS = (
    "year_established",
    "annual_revenue",
    "total_payroll",
    "num_employees",
)

# Maps each encoded column to (category column, stored encoding name).
ENCODING_SPECS = {
    "state_premium_sum_encoded": ("region", "state_premium_sum"),
    "state_revenue_encoded": ("region", "state_revenue"),
    "business_structure_premium_sum_encoded": (
        "business_structure",
        "business_structure_premium_sum",
    ),
    "business_structure_revenue_encoded": (
        "business_structure",
        "business_structure_revenue",
    ),
    "industry_sum_premium_encoded": ("industry", "industry_premium_sum"),
    "industry_revenue_encoded": ("industry", "industry_revenue"),
    "subindustry_sum_premium_encoded": ("subindustry", "subindustry_premium_sum"),
    "subindustry_revenue_encoded": ("subindustry", "subindustry_revenue"),
}


def format_each(template: str, names, separator: str = ", ") -> str:
    """Substitute each name for `{0}` in the template and join the results with `separator`."""
    return separator.join(template.format(name) for name in names)


def unpivot_sql(table: str, columns, select_prefix: str = "") -> str:
    """Return SQL that unpivots `columns` into (`column_name`, `value`) rows, including nulls."""
    return format_each(
        f"SELECT {select_prefix} '{{0}}' AS column_name, {{0}} AS value FROM {table}",
        columns,
        " UNION ALL ",
    )


def round_to_cents_sql(amount: str) -> str:
    """Return a SQL expression that rounds an amount to cents using half-even rounding."""
    return f"(round_even(({amount}) * 100, 0) / 100)"


RAW_ACCOUNTS = f"""
SELECT * REPLACE ({format_each("CASE WHEN isfinite({0}) THEN {0} END AS {0}", NUMERIC_COLUMNS)})
FROM (SELECT 'train' AS dataset, * FROM accounts_train UNION ALL SELECT 'test', * FROM accounts_test)
"""

RAW_QUOTES = """
SELECT * REPLACE (CASE WHEN isfinite(premium) THEN premium END AS premium)
FROM (SELECT 'train' AS dataset, * FROM quotes_train UNION ALL BY NAME SELECT 'test' AS dataset, * FROM quotes_test)
"""

TRAINING_ACCOUNTS = (
    f"SELECT * EXCLUDE (dataset) FROM ({RAW_ACCOUNTS}) WHERE dataset = 'train'"
)
TRAINING_QUOTES = (
    f"SELECT * EXCLUDE (dataset) FROM ({RAW_QUOTES}) WHERE dataset = 'train'"
)

STATE_CODE = """CASE state
    WHEN 'California' THEN 'CA' WHEN 'Florida' THEN 'FL' WHEN 'New York' THEN 'NY' WHEN 'Oregon' THEN 'OR'
    WHEN 'PA - Pennsylvania' THEN 'PA' WHEN 'Washington DC' THEN 'DC' ELSE state END"""


def categorized_accounts_sql(research: bool) -> str:
    """Return SQL that imputes categorical account columns and adds the region, leaving numeric columns raw."""

    def mode_sql(column: str) -> str:
        return f"""(SELECT dataset, {column} AS commonest FROM coded WHERE {column} IS NOT NULL GROUP BY 1, 2
            QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY count(*) DESC, {column}) = 1)"""

    return f"""
    WITH coded AS (SELECT * REPLACE ({STATE_CODE} AS state) FROM ({RAW_ACCOUNTS}))
    SELECT a.* REPLACE (
            coalesce(a.state, s.commonest) AS state,
            coalesce(industry, 'Unknown') AS industry,
            coalesce(subindustry, 'Unknown') AS subindustry,
            coalesce(business_structure, {"'Not sure yet'" if research else "b.commonest"}) AS business_structure),
        r.region
    FROM coded a
    LEFT JOIN {mode_sql("state")} s ON s.dataset = a.dataset
    LEFT JOIN {mode_sql("business_structure")} b ON b.dataset = a.dataset
    LEFT JOIN state_regions r ON r.state = {"coalesce(a.state, s.commonest)" if research else "a.state"}
    """


def cleaned_accounts_sql(research: bool) -> str:
    """Return SQL for the cleaned accounts of both datasets."""
    impute_template = """coalesce({0}, median({0}) OVER (PARTITION BY dataset, state, business_structure, industry),
        median({0}) OVER (PARTITION BY dataset)) AS {0}"""
    return f"SELECT * REPLACE ({format_each(impute_template, NUMERIC_COLUMNS)}) FROM ({categorized_accounts_sql(research)})"


QUOTE_ROLLUP = f"""
SELECT dataset, account_uuid,
    count(product) AS num_quotes,
    count(DISTINCT product) AS num_products_requested,
    coalesce(fsum(premium), 0) AS sum_premium,
    favg(premium) AS avg_premium,
    min(premium) AS min_premium,
    max(premium) AS max_premium,
    max(premium) - min(premium) AS premium_range,
    quantile_cont(premium, 0.75) - quantile_cont(premium, 0.25) AS iqr_premium,
    count(DISTINCT carrier_id) / count(*) AS carrier_diversity,
    max(premium) / nullif(favg(premium) + 1e-6, 0) AS premium_ratio_max_avg,
    CASE WHEN dataset = 'train' THEN coalesce(fsum(premium) FILTER (WHERE "convert" = 1), 0) END AS account_value,
    count(DISTINCT carrier_id) AS num_carriers,
    count(carrier_id) AS total_quotes,
    list_max(map_values(histogram(carrier_id))) / count(*) AS carrier_concentration,
    list_max(map_values(histogram(product))) / count(*) AS product_concentration
FROM ({RAW_QUOTES}) WHERE account_uuid IS NOT NULL GROUP BY dataset, account_uuid
"""

DERIVED_COLUMNS = """
    avg_premium / nullif(annual_revenue + 1, 0) AS premium_to_revenue_ratio,
    CASE WHEN annual_revenue > -1 THEN ln(annual_revenue + 1) END AS log_annual_revenue,
    CASE WHEN total_payroll > -1 THEN ln(total_payroll + 1) END AS log_total_payroll,
    annual_revenue / nullif(num_employees + 1, 0) AS revenue_per_employee,
    num_quotes / nullif(num_employees + 1, 0) AS quotes_per_employee,
    num_quotes / nullif(annual_revenue / 1000000 + 1, 0) AS quotes_per_million_revenue,
    sum_premium / nullif(num_employees + 1, 0) AS premium_per_employee,
    sum_premium / nullif(annual_revenue + 1, 0) AS premium_per_revenue,
    sum_premium / (num_quotes + 1) AS premium_per_quote,
    CASE WHEN max_premium * num_quotes > -1 THEN ln(max_premium * num_quotes + 1) END AS max_x_nquotes,
    CASE WHEN avg_premium * num_products_requested > -1 THEN ln(avg_premium * num_products_requested + 1) END
        AS avg_x_nproducts,
    CASE WHEN annual_revenue * total_payroll > -1 THEN ln(annual_revenue * total_payroll + 1) END AS revenue_x_payroll
"""


def accounts_with_rollups_sql(research: bool) -> str:
    """Return SQL that left-joins the cleaned accounts to their quote rollups."""
    return f"SELECT * FROM ({cleaned_accounts_sql(research)}) LEFT JOIN ({QUOTE_ROLLUP}) USING (dataset, account_uuid)"


def encodings_sql(accounts_table: str) -> str:
    """Return SQL that fits the encodings on the training rows of `accounts_table`, which must include rollups."""
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS encoding, {category} AS category,
            median({"annual_revenue" if name.endswith("revenue") else "sum_premium"}) AS value
        FROM {accounts_table} WHERE dataset = 'train' AND {category} IS NOT NULL GROUP BY {category}"""
        for category, name in ENCODING_SPECS.values()
    )


def feature_tables_sql(fallback: str | None, research: bool = False) -> str:
    """Return SQL for the feature tables of both datasets. `fallback` is `median`, `avg`, `zero` or None."""

    def fallback_sql(column: str, name: str) -> str:
        if fallback in (None, "zero"):
            return f"coalesce({column}, {'0' if fallback else 'NULL'}) AS {column}"
        return f"""coalesce({column}, CASE WHEN dataset = 'train' THEN {fallback}({column}) OVER (PARTITION BY dataset)
            ELSE (SELECT {fallback}(value) FROM encodings WHERE encoding = '{name}') END) AS {column}"""

    encoding_lookups = ", ".join(
        f"(SELECT value FROM encodings WHERE encoding = '{name}' AND category = {category}) AS {column}"
        for column, (category, name) in ENCODING_SPECS.items()
    )
    return f"""
    WITH quoted AS MATERIALIZED ({accounts_with_rollups_sql(research)}), encodings AS MATERIALIZED ({encodings_sql("quoted")})
    SELECT * REPLACE ({", ".join(fallback_sql(column, name) for column, (_, name) in ENCODING_SPECS.items())})
    FROM (SELECT *, {DERIVED_COLUMNS}, {encoding_lookups} FROM quoted)
    """


FEATURES = feature_tables_sql("median")

_NON_FEATURE_COLUMNS = "state, industry, subindustry, business_structure, region, premium_range, account_value"

# One row per dataset, account and model feature, with its value before (`value`) and after (`filled`) imputation.
UNPIVOTED_INPUTS = f"""
WITH inputs AS (
    SELECT dataset, account_uuid, COLUMNS(* EXCLUDE (dataset, account_uuid, {_NON_FEATURE_COLUMNS}))::DOUBLE FROM ({FEATURES}))
SELECT *, coalesce(value, median(value) OVER (PARTITION BY dataset, feature)) AS filled
FROM inputs UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (dataset, account_uuid))))
"""


def raw_predictions_sql(dataset: str) -> str:
    """Return SQL for the deployed model's unrounded prediction for each account in a dataset."""
    return f"""
    WITH RECURSIVE
    input_cells AS MATERIALIZED (SELECT * FROM ({UNPIVOTED_INPUTS}) WHERE dataset = '{dataset}'),
    tree_nodes AS MATERIALIZED (SELECT tree_id, unnest(nodes, recursive := true) FROM model_trees),
    visits AS (
        SELECT account_uuid, unnest((SELECT list(tree_id) FROM model_trees)) AS tree_id, 0 AS node
        FROM accounts_{dataset}
        UNION ALL
        SELECT account_uuid, tree_id, CASE WHEN filled < threshold THEN yes_node ELSE no_node END
        FROM visits JOIN tree_nodes USING (tree_id, node) JOIN input_cells USING (account_uuid, feature))
    SELECT account_uuid, fsum(leaf_value) AS prediction
    FROM visits JOIN tree_nodes USING (tree_id, node) GROUP BY account_uuid
    """


PREDICTED_VALUES = f"SELECT account_uuid, {round_to_cents_sql('prediction')} AS account_value FROM ({raw_predictions_sql('test')})"

ACCOUNT_LABELS = f"""
SELECT account_uuid, account_value
FROM ({QUOTE_ROLLUP}) JOIN accounts_train USING (account_uuid) WHERE dataset = 'train'
"""


def quantile_bins_sql(table: str, column: str, bins: int) -> str:
    """Return SQL that adds the equal-frequency `bin` of `column` and the list of all `edges` to each row of `table`."""
    lower_index = f"step * (len(sorted) - 1) // {bins} + 1"
    edge = f"""sorted[{lower_index}] + (coalesce(sorted[{lower_index} + 1], sorted[{lower_index}]) - sorted[{lower_index}])
        * (step * (len(sorted) - 1) % {bins} / {bins})"""
    edges = f"""SELECT list_sort(list_distinct([{edge} FOR step IN range({bins + 1})]))
        FROM (SELECT list({column} ORDER BY {column}) AS sorted FROM {table} WHERE {column} IS NOT NULL)"""
    return f"""SELECT *, CASE WHEN {column} IS NOT NULL THEN len([e FOR e IN edges[2:] IF e < {column}]) END::INT AS bin
        FROM (SELECT *, ({edges}) AS edges FROM {table})"""
