"""Exploratory analysis of the raw training data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from worthcast.domain import (
    ACCOUNT_CATEGORICAL_COLUMNS,
    ACCOUNT_NUMERIC_COLUMNS,
    INPUT_TABLES,
    KEY,
    LABEL,
    TRAIN,
    UNKNOWN_STRUCTURE,
)
from worthcast.functions.numbers import round_money
from worthcast.functions.sql import named
from worthcast.operators import audits, distributions, profiling
from worthcast.operators.cleaning import impute_constant
from worthcast.operators.columns import (
    derive_columns,
    melt,
    nullify_non_finite,
    union_all,
)
from worthcast.operators.joins import join_accounts, join_rollups
from worthcast.operators.quantiles import medians
from worthcast.operators.ranking import rank_large_table
from worthcast.operators.rollups import ACCOUNT_VALUE, QUOTE_AGGREGATES
from worthcast.plans.book import (
    build_account_labels,
    load_raw_accounts,
    load_raw_quotes,
)
from worthcast.runtime import run_in_parallel, materialize
from worthcast.sources.workspace import DataSource, Workspace

SKEWED_COLUMNS = (
    "annual_revenue",
    "total_payroll",
    "num_employees",
    LABEL,
    "total_quoted_products",
)


def aggregate_quote_stats(workspace: Workspace) -> DataFrame:
    """Aggregate the training quotes by account key, including null, into the statistics the reports need."""
    aggregates = {
        LABEL: ACCOUNT_VALUE,
        "total_quoted_products": QUOTE_AGGREGATES["num_quotes"],
        "count": "count(*)",
        "sum_premium": QUOTE_AGGREGATES["sum_premium"],
        "premiums": "count(premium)",
    }
    return (
        nullify_non_finite(load_raw_quotes(workspace, TRAIN))
        .groupBy(KEY)
        .agg(*named(aggregates))
    )


def compute_quote_outcomes(quote_stats: DataFrame) -> DataFrame:
    """Return the account value and quoted product count for each non-null key in the training quotes."""
    return quote_stats.filter(f"{KEY} IS NOT NULL").select(
        KEY, LABEL, "total_quoted_products"
    )


def explored_accounts(
    workspace: Workspace, quote_stats: DataFrame | None = None
) -> DataFrame:
    """Join the raw training accounts to their quote outcomes."""
    quote_stats = (
        aggregate_quote_stats(workspace) if quote_stats is None else quote_stats
    )
    return join_rollups(
        load_raw_accounts(workspace, TRAIN), compute_quote_outcomes(quote_stats)
    )


def compute_key_cardinality(workspace: Workspace, quote_stats: DataFrame) -> DataFrame:
    """Count the rows and distinct keys of each input table, reusing `quote_stats` for the training quotes."""
    counts = {name: workspace.read(name).groupBy(KEY).count() for name in INPUT_TABLES}
    return profiling.count_keys(counts | {"quotes_train": quote_stats})


def get_most_quoted_accounts(quote_stats: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` account keys by training quote count."""
    return profiling.get_top_duplicate_keys(quote_stats, KEY, k).withColumnRenamed(
        "count", "quotes"
    )


def summarize_numeric_columns(
    workspace: Workspace,
    quote_stats: DataFrame,
    accounts: int | None = None,
    keys: int | None = None,
) -> DataFrame:
    """Summarize the raw numeric account columns and the quote outcomes.

    `quote_stats` should be materialized. `accounts` and `keys` are the respective row counts, if known.
    """
    outcomes = compute_quote_outcomes(quote_stats).drop(KEY)
    summaries = run_in_parallel(
        workspace.spark,
        lambda: profiling.describe_numeric(
            load_raw_accounts(workspace, TRAIN), ACCOUNT_NUMERIC_COLUMNS, accounts
        ),
        lambda: profiling.describe_numeric(outcomes, outcomes.columns, keys),
    )
    return union_all(summaries)


def rank_categories(workspace: Workspace, accounts: int | None = None) -> DataFrame:
    """Rank the raw state, industry and business structure values by account count within each column."""
    counts = profiling.value_counts(
        load_raw_accounts(workspace, TRAIN), ("state", "industry", "business_structure")
    )
    ranked = rank_large_table(
        counts, [desc("count"), "value"], ["column_name"], most_rows=accounts
    )
    return ranked.withColumnRenamed("count", "accounts")


def rank_industries_by_premium(
    workspace: Workspace, quotes: int | None = None
) -> DataFrame:
    """Rank industries by median premium."""
    industries = (
        load_raw_accounts(workspace, TRAIN)
        .select(KEY, "industry")
        .filter("industry IS NOT NULL")
    )
    premiums = join_accounts(
        load_raw_quotes(workspace, TRAIN).select(KEY, "premium"), industries, "inner"
    )
    ranked = profiling.rank_by_median(
        materialize(premiums.drop(KEY)), "industry", "premium", quotes
    )
    return ranked.withColumnsRenamed({"count": "premiums", "median": "median_premium"})


def rank_structures_by_premium(
    workspace: Workspace, quote_stats: DataFrame, accounts: int | None = None
) -> DataFrame:
    """Rank business structures by mean premium. Pre-aggregated `quote_stats` limits the join to one row per key."""
    totals = quote_stats.selectExpr(KEY, "sum_premium AS sum", "premiums AS count")
    ranked = profiling.rank_by_mean(
        totals.join(load_raw_accounts(workspace, TRAIN), KEY),
        "business_structure",
        accounts,
    )
    return ranked.withColumnsRenamed({"count": "premiums", "mean": "mean_premium"})


def profile_explored_accounts(accounts_with_outcomes: DataFrame) -> DataFrame:
    """Profile the account and quote outcome columns, with account value rounded to cents."""
    return profiling.profile_columns(
        derive_columns(accounts_with_outcomes, {LABEL: round_money(LABEL)})
    )


def compute_log_histograms(
    accounts_with_outcomes: DataFrame, bins: int = 30
) -> DataFrame:
    """Compute histograms of the log-transformed skewed columns. The input should be stored or materialized."""
    log_values = distributions.log1p_positive_values(
        accounts_with_outcomes, SKEWED_COLUMNS
    )
    return distributions.compute_histograms(log_values, bins).withColumnRenamed(
        "count", "accounts"
    )


def compute_log_densities(
    accounts_with_outcomes: DataFrame, points: int = 200, *, exact: bool = True
) -> DataFrame:
    """Compute density curves of the log-transformed skewed columns. The input should be stored or materialized."""
    log_values = distributions.log1p_positive_values(
        accounts_with_outcomes, SKEWED_COLUMNS
    )
    return distributions.compute_density_curves(
        log_values, points, exact=exact
    ).withColumnRenamed("value", "log_value")


def materialize_skewed_columns(workspace: Workspace) -> DataFrame:
    """Materialize the skewed monetary and count columns of `explored_accounts`."""
    return materialize(explored_accounts(workspace).select(*SKEWED_COLUMNS))


def key_cardinality(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count the rows and the distinct account keys of the four input tables."""
    workspace = Workspace.of(spark, data)
    return compute_key_cardinality(workspace, aggregate_quote_stats(workspace))


def top_quoted_accounts(
    spark: SparkSession, data: DataSource, k: int = 10
) -> DataFrame:
    """Rank the account keys that occur most often in the training quotes."""
    return get_most_quoted_accounts(aggregate_quote_stats(Workspace.of(spark, data)), k)


def describe_numeric_columns(spark: SparkSession, data: DataSource) -> DataFrame:
    """Summarize the numeric columns of the raw training accounts, plus the value and quote count per quoted key."""
    workspace = Workspace.of(spark, data)
    return summarize_numeric_columns(
        workspace, materialize(aggregate_quote_stats(workspace))
    )


def describe_account_value(spark: SparkSession, data: DataSource) -> DataFrame:
    """Summarize the training label: the value of each account in `accounts_train` that has quotes."""
    return profiling.describe_numeric(
        build_account_labels(Workspace.of(spark, data)), [LABEL]
    ).drop("column_name")


def describe_text_columns(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the count, distinct count and mode of each string column of the training accounts."""
    return profiling.describe_strings(
        load_raw_accounts(Workspace.of(spark, data), TRAIN),
        (KEY, *ACCOUNT_CATEGORICAL_COLUMNS),
    )


def column_profile(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the type, null count and distinct count of each `explored_accounts` column, most nulls first."""
    return profile_explored_accounts(explored_accounts(Workspace.of(spark, data)))


def distinct_categories(spark: SparkSession, data: DataSource) -> DataFrame:
    """List the distinct raw values of the categorical columns, to find spellings that need cleaning."""
    return profiling.get_distinct_values(
        load_raw_accounts(Workspace.of(spark, data), TRAIN), ACCOUNT_CATEGORICAL_COLUMNS
    )


def category_counts(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count the training accounts per raw state, industry and business structure, most frequent first."""
    return rank_categories(Workspace.of(spark, data))


def future_year_accounts(
    spark: SparkSession, data: DataSource, current_year: int = 2025
) -> DataFrame:
    """List the training accounts whose `year_established` is after `current_year`."""
    return audits.filter_established_after(
        Workspace.of(spark, data).read("accounts_train"), current_year
    )


def negative_value_accounts(spark: SparkSession, data: DataSource) -> DataFrame:
    """List the training accounts with a negative revenue, payroll or headcount."""
    accounts = Workspace.of(spark, data).read("accounts_train")
    return audits.filter_negative_rows(
        accounts, ("annual_revenue", "total_payroll", "num_employees")
    )


def enrich_quotes(spark: SparkSession, data: DataSource) -> DataFrame:
    """Left-join the training quotes to their raw account attributes; unmatched quotes get nulls."""
    workspace = Workspace.of(spark, data)
    return join_accounts(
        load_raw_quotes(workspace, TRAIN), workspace.read("accounts_train")
    )


def median_premium_by_industry(spark: SparkSession, data: DataSource) -> DataFrame:
    """Rank industries by median quoted premium."""
    return rank_industries_by_premium(Workspace.of(spark, data))


def mean_premium_by_structure(spark: SparkSession, data: DataSource) -> DataFrame:
    """Rank business structures by mean quoted premium."""
    workspace = Workspace.of(spark, data)
    return rank_structures_by_premium(workspace, aggregate_quote_stats(workspace))


def median_headcount_by_structure(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the median headcount per business structure, used to choose a headcount imputation rule."""
    accounts = load_raw_accounts(Workspace.of(spark, data), TRAIN)
    accounts = impute_constant(accounts, {"business_structure": UNKNOWN_STRUCTURE})
    counts = {"accounts": "count(*)", "headcounts": "count(num_employees)"}
    median_headcounts = medians(
        accounts, ["business_structure"], ["num_employees"], counts
    )
    return median_headcounts.withColumnRenamed("num_employees", "median_employees")


def log_histograms(spark: SparkSession, data: DataSource, bins: int = 30) -> DataFrame:
    """Return log-scale histograms of the skewed monetary and count columns."""
    return compute_log_histograms(
        materialize_skewed_columns(Workspace.of(spark, data)), bins
    )


def log_density_curves(
    spark: SparkSession, data: DataSource, points: int = 200
) -> DataFrame:
    """Return log-scale kernel density curves of the skewed monetary and count columns."""
    return compute_log_densities(
        materialize_skewed_columns(Workspace.of(spark, data)), points
    )


def linear_histograms(
    spark: SparkSession, data: DataSource, bins: int = 30
) -> DataFrame:
    """Return linear-scale histograms of the monetary and count columns, including zeros and negatives."""
    values = melt(
        materialize_skewed_columns(Workspace.of(spark, data)), SKEWED_COLUMNS
    ).filter("value IS NOT NULL")
    return distributions.compute_histograms(values, bins).withColumnRenamed(
        "count", "accounts"
    )


def linear_density_curves(
    spark: SparkSession, data: DataSource, points: int = 200
) -> DataFrame:
    """Return linear-scale kernel density curves of the monetary and count columns, including zeros and negatives."""
    values = melt(
        materialize_skewed_columns(Workspace.of(spark, data)), SKEWED_COLUMNS
    ).filter("value IS NOT NULL")
    return distributions.compute_density_curves(values, points, exact=True)
