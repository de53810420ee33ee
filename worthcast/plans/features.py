"""The individual stages from raw tables to model inputs, plus optional features."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from worthcast.domain import ACCOUNT_CATEGORICAL_COLUMNS, DATASETS, KEY, LABEL, TRAIN
from worthcast.functions.numbers import round_money
from worthcast.functions.sql import double, join_expressions, text
from worthcast.operators import rollups, sampling
from worthcast.operators.cleaning import impute_headcount
from worthcast.operators.columns import derive_columns, union_with_tag
from worthcast.operators.encoding import (
    ENCODED_COLUMNS,
    FALLBACK_STRATEGIES,
    apply_encodings,
    compute_fallback_values,
)
from worthcast.operators.features import DERIVED_FEATURES
from worthcast.operators.joins import join_rollups
from worthcast.plans import book
from worthcast.runtime import run_in_parallel, materialize
from worthcast.sources.model_store import load_feature_order
from worthcast.sources.workspace import DataSource, Workspace


def quote_rollup(spark: SparkSession, data: DataSource) -> DataFrame:
    """Aggregate each dataset's quotes into 14 statistics per account, plus the label where conversions are known."""
    workspace = Workspace.of(spark, data)
    return book.union_datasets(
        workspace,
        lambda dataset: rollups.roll_up_quotes(
            book.load_raw_quotes(workspace, dataset)
        ),
    )


def derived_features(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute the 12 ratio, log and interaction features for the accounts in both datasets."""
    workspace = Workspace.of(spark, data)
    accounts = book.union_datasets(workspace, partial(book.quoted_accounts, workspace))
    return accounts.selectExpr("dataset", KEY, *DERIVED_FEATURES)


def model_inputs(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the model inputs for both datasets in feature order, imputing nulls with per-dataset medians."""
    workspace = Workspace.of(spark, data)
    batches = book.build_batches(workspace, load_feature_order(workspace))
    return union_with_tag(
        {dataset: batch.inputs() for dataset, batch in batches.items()}, "dataset"
    )


def impute_headcount_cascade(spark: SparkSession, data: DataSource) -> DataFrame:
    """Impute missing headcounts in the training accounts by business structure, recording the rule applied."""
    accounts = book.load_raw_accounts(Workspace.of(spark, data), TRAIN)
    return impute_headcount(accounts).select(KEY, "num_employees", "source")


def premium_dispersion(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the premium standard deviation, premium skewness and converted quote count per training account."""
    return rollups.compute_premium_dispersion(
        book.load_raw_quotes(Workspace.of(spark, data), TRAIN)
    )


def conversion_rate_features(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the mean training-set conversion rates of each account's quoted products and carriers."""
    workspace = Workspace.of(spark, data)
    quotes = {dataset: book.load_raw_quotes(workspace, dataset) for dataset in DATASETS}
    rates = rollups.fit_conversion_rates(quotes[TRAIN])
    return book.union_datasets(
        workspace,
        lambda dataset: rollups.compute_mean_conversion_rates(quotes[dataset], rates),
    )


def premium_range_bins(
    spark: SparkSession, data: DataSource, range_bins: int = 10, log_bins: int = 6
) -> DataFrame:
    """Assign each training account's premium range and log premium range to quantile bins."""
    workspace = Workspace.of(spark, data)
    range_expr = round_money(rollups.QUOTE_AGGREGATES["premium_range"])
    ranges = rollups.aggregate_by_account(
        book.load_raw_quotes(workspace, TRAIN),
        {"premium_range": range_expr, "premium_log": f"log1p({range_expr})"},
    )
    accounts = materialize(
        join_rollups(workspace.read("accounts_train").select(KEY), ranges)
    )

    num_bins = {"premium_range": range_bins, "premium_log": log_bins}
    all_edges = run_in_parallel(
        spark,
        *(
            partial(sampling.bin_edges, accounts, *bin_spec)
            for bin_spec in num_bins.items()
        ),
    )
    return derive_columns(
        accounts,
        {
            f"{name}_bin": sampling.bin_number(name, edges)
            for name, edges in zip(num_bins, all_edges)
        },
    )


def encoding_fallback_strategies(spark: SparkSession, data: DataSource) -> DataFrame:
    """Encode both datasets with each fallback strategy (median, mean, zero) for categories that have no encoding."""
    workspace = Workspace.of(spark, data)
    encodings = materialize(book.fit_training_encodings(workspace))

    def build_strategy_expr(strategy: str, dataset: str) -> str:
        fallbacks = compute_fallback_values(
            encodings, strategy, per_account=dataset == TRAIN
        )
        value_exprs = (
            name if value is None else f"coalesce({name}, {double(value)})"
            for name, value in fallbacks.items()
        )
        return join_expressions([text(strategy), *value_exprs])

    def encode_dataset(dataset: str) -> DataFrame:
        load_categories = partial(
            book.cleaned_accounts,
            workspace,
            dataset,
            columns=(KEY, *ACCOUNT_CATEGORICAL_COLUMNS),
        )
        encoded_df, *strategy_exprs = run_in_parallel(
            spark,
            lambda: apply_encodings(load_categories(), encodings),
            *(
                partial(build_strategy_expr, strategy, dataset)
                for strategy in FALLBACK_STRATEGIES
            ),
        )
        columns = join_expressions(["strategy", *ENCODED_COLUMNS])
        return encoded_df.selectExpr(
            KEY,
            f"stack({len(strategy_exprs)}, {join_expressions(strategy_exprs)}) AS ({columns})",
        )

    return book.union_datasets(workspace, encode_dataset).selectExpr(
        "strategy", "dataset", KEY, *ENCODED_COLUMNS
    )


def label_deciles(spark: SparkSession, data: DataSource) -> DataFrame:
    """Assign each training account that has quotes to a label decile."""
    return sampling.quantile_bins(
        book.build_account_labels(Workspace.of(spark, data)), LABEL
    )


def stratified_split(
    spark: SparkSession, data: DataSource, validation_share: float = 0.2, seed: int = 42
) -> DataFrame:
    """Split the labelled accounts into training and validation sets, stratified by label decile."""
    split_df = sampling.stratified_split(
        label_deciles(spark, data), "bin", validation_share, seed
    )
    return split_df.select(KEY, "bin", "split")
