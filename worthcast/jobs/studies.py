"""Reporting jobs for exploratory data analysis and production model analysis."""

from pyspark.sql import DataFrame, SparkSession

from worthcast.domain import KEY, SEGMENTS, TEST, TRAIN
from worthcast.operators import evaluation, explanations
from worthcast.plans import book, exploration
from worthcast.plans.accuracy import compute_residuals
from worthcast.plans.explanations import FOCUS_FEATURE, feature_importances
from worthcast.runtime import run_in_parallel, materialize_as_parquet
from worthcast.sources.model_store import load_model
from worthcast.sources.workspace import DataSource, Workspace


def explore_accounts(
    spark: SparkSession, data: DataSource, current_year: int = 2025
) -> DataFrame:
    """Write the raw training accounts with their value and quote count, along with data profiling reports."""
    workspace = Workspace.of(spark, data)
    quote_stats = materialize_as_parquet(exploration.aggregate_quote_stats(workspace))
    accounts, cardinality = run_in_parallel(
        spark,
        lambda: workspace.write(
            "explored_accounts", exploration.explored_accounts(workspace, quote_stats)
        ),
        lambda: workspace.write(
            "reports/key_cardinality",
            exploration.compute_key_cardinality(workspace, quote_stats),
        ).collect(),
    )
    counts_by_table = {row.table_name: row for row in cardinality}
    num_accounts, (_, num_quotes, num_keys) = (
        counts_by_table["accounts_train"].row_count,
        counts_by_table["quotes_train"],
    )
    workspace.report(
        {
            "top_quoted_accounts": lambda: exploration.get_most_quoted_accounts(
                quote_stats
            ),
            "describe_numeric_columns": lambda: exploration.summarize_numeric_columns(
                workspace, quote_stats, num_accounts, num_keys
            ),
            "describe_text_columns": lambda: exploration.describe_text_columns(
                spark, workspace
            ),
            "column_profile": lambda: exploration.profile_explored_accounts(accounts),
            "future_year_accounts": lambda: exploration.future_year_accounts(
                spark, workspace, current_year
            ),
            "negative_value_accounts": lambda: exploration.negative_value_accounts(
                spark, workspace
            ),
            "median_premium_by_industry": lambda: exploration.rank_industries_by_premium(
                workspace, num_quotes
            ),
            "mean_premium_by_structure": lambda: exploration.rank_structures_by_premium(
                workspace, quote_stats, num_accounts
            ),
            "category_counts": lambda: exploration.rank_categories(
                workspace, num_accounts
            ),
            "log_histograms": lambda: exploration.compute_log_histograms(accounts),
            "log_density_curves": lambda: exploration.compute_log_densities(accounts),
        }
    )
    return accounts


def analyze_model(
    spark: SparkSession, data: DataSource, feature: str = FOCUS_FEATURE
) -> DataFrame:
    """Explain the production model's test predictions and write error and feature importance reports.

    Error reports require labels, so they use the training accounts. Returns each test account's
    prediction decomposed into the base value, the largest contribution and the sum of the others.
    """
    workspace = Workspace.of(spark, data)
    model = load_model(workspace)
    batches = book.build_batches(workspace, model.features)
    residuals, explanations_df = run_in_parallel(
        spark,
        lambda: workspace.write(
            "residuals", compute_residuals(model, batches[TRAIN], SEGMENTS)
        ),
        lambda: workspace.write(
            "explanations", explanations.explain(batches[TEST], model)
        ),
    )
    workspace.report(
        {
            "raw_predictions": lambda: explanations_df.select(KEY, "prediction"),
            "worst_predictions": lambda: evaluation.get_largest_errors(residuals),
            "stored_model_metrics": lambda: evaluation.compute_regression_metrics(
                residuals, (), evaluation.HIGH_ERROR_SHARE
            ),
            "high_error_by_segment": lambda: evaluation.compute_high_error_rates(
                residuals
            ),
            "feature_importances": lambda: feature_importances(spark, workspace),
            "shapley_summary": lambda: explanations.summarize_contributions(
                explanations_df, model.features
            ),
            "shapley_dependence": lambda: explanations.dependence(
                explanations_df, model.features, feature
            ),
        }
    )
    return explanations.leading_contribution(explanations_df, model.features)
