"""Data quality reports on the inputs and the effects of cleaning."""

from pyspark.sql import DataFrame, SparkSession

from worthcast.domain import (
    ACCOUNT_CATEGORICAL_COLUMNS,
    ACCOUNT_COLUMNS,
    KEY,
    LABEL,
    TEST,
    TRAIN,
)
from worthcast.functions.sql import join_expressions, text
from worthcast.operators import audits, profiling, uploads
from worthcast.operators.cleaning import (
    PRODUCTION_POLICY,
    RESEARCH_POLICY,
    CleaningPolicy,
    clean_accounts,
    fit_fill_values,
)
from worthcast.operators.encoding import CATEGORIES
from worthcast.operators.features import align_features, get_candidate_features
from worthcast.operators.requests import parse_requests
from worthcast.plans import book
from worthcast.runtime import run_in_parallel
from worthcast.sources.model_store import load_feature_order
from worthcast.sources.workspace import DataSource, Workspace


def quote_integrity_audit(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count the rows that joining each dataset's quotes to its accounts would drop, leave null or double-count."""
    workspace = Workspace.of(spark, data)

    def audit_dataset(dataset: str) -> DataFrame:
        return audits.audit_join_integrity(
            book.load_raw_accounts(workspace, dataset),
            book.load_raw_quotes(workspace, dataset),
        )

    return book.union_datasets(workspace, audit_dataset)


def imputation_audit(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count the values in each cleaned column by source: the raw input or a specific cleaning rule."""
    workspace = Workspace.of(spark, data)
    return book.union_datasets(
        workspace,
        lambda dataset: audits.count_imputation_sources(
            book.load_raw_accounts(workspace, dataset)
        ),
    )


def cleaning_variant_skew(spark: SparkSession, data: DataSource) -> DataFrame:
    """List the training account values that differ between the production and research cleaning policies.

    The policies differ only in imputation, so accounts without nulls contribute to the statistics but are not compared.
    """
    workspace = Workspace.of(spark, data)
    accounts = book.load_raw_accounts(workspace, TRAIN)
    regions = workspace.regions()
    incomplete_df = accounts.filter(
        " OR ".join(f"{name} IS NULL" for name in ACCOUNT_COLUMNS)
    )

    def apply_policy(policy: CleaningPolicy) -> DataFrame:
        return clean_accounts(
            incomplete_df, regions, policy, fit_fill_values(accounts, policy)
        )

    production_df, research_df = run_in_parallel(
        spark,
        lambda: apply_policy(PRODUCTION_POLICY),
        lambda: apply_policy(RESEARCH_POLICY),
    )
    return audits.diff_table_versions(
        {"production": production_df, "research": research_df}
    )


def unseen_categories(spark: SparkSession, data: DataSource) -> DataFrame:
    """List the cleaned test-set categories that are absent from the training set and so get a fallback encoding."""
    workspace = Workspace.of(spark, data)
    train_df, test_df, test_count = run_in_parallel(
        spark,
        lambda: book.cleaned_accounts(
            workspace, TRAIN, columns=ACCOUNT_CATEGORICAL_COLUMNS
        ),
        lambda: book.cleaned_accounts(
            workspace, TEST, columns=ACCOUNT_CATEGORICAL_COLUMNS
        ),
        lambda: workspace.read("accounts_test").count(),
    )
    return audits.find_unseen_categories(train_df, test_df, CATEGORIES, test_count)


def feature_table_profile(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the data type, role, row count and non-null count of each column in the training feature table."""
    features = book.build_feature_tables(Workspace.of(spark, data), [TRAIN])[TRAIN]
    role_expr = f"""CASE
        WHEN column_name = {text(KEY)} THEN 'key'
        WHEN column_name = {text(LABEL)} THEN 'label'
        WHEN column_name IN ({join_expressions(map(text, get_candidate_features(features)))}) THEN 'input'
        ELSE 'excluded' END"""
    counts = profiling.aggregate_per_column(
        features, features.columns, {"row_count": "count(*)", "non_null": "count({0})"}
    )
    type_expr = profiling.column_type_expr(features)
    return counts.selectExpr(
        "column_name",
        f"{type_expr} AS data_type",
        f"{role_expr} AS role",
        "row_count",
        "non_null",
    )


def train_test_feature_shift(spark: SparkSession, data: DataSource) -> DataFrame:
    """Measure the distribution shift of each model feature between the training and test sets."""
    workspace = Workspace.of(spark, data)
    features, tables = run_in_parallel(
        spark,
        lambda: load_feature_order(workspace),
        lambda: book.build_feature_tables(workspace),
    )
    return profiling.compute_feature_shift(
        align_features(tables[TRAIN], features),
        align_features(tables[TEST], features),
        features,
    )


def validate_input_files(spark: SparkSession, data: DataSource) -> DataFrame:
    """Check each uploaded file for required columns and count records with the wrong number of fields."""
    return uploads.validate_files(Workspace.of(spark, data).read_texts("upload_files"))


def infer_file_schemas(spark: SparkSession, data: DataSource) -> DataFrame:
    """Infer the schema of each uploaded file, exposing numeric columns that contain non-numeric values."""
    return uploads.infer_types(Workspace.of(spark, data).read_texts("upload_files"))


def validate_requests(spark: SparkSession, data: DataSource) -> DataFrame:
    """Validate each logged request against the model's features and list any that are missing."""
    workspace = Workspace.of(spark, data)
    parsed_df = parse_requests(
        workspace.read_texts("scoring_requests"), load_feature_order(workspace)
    )
    return parsed_df.select("request_id", "verdict", "missing").distinct()
