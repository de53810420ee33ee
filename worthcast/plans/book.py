"""Intermediate tables built from the raw inputs and shared by many reports and jobs.

Tables that are read more than once are materialized, and independent branches run in parallel.
Nothing is cached between calls.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from worthcast.domain import (
    ACCOUNT_CATEGORICAL_COLUMNS,
    ACCOUNT_COLUMNS,
    DATASETS,
    KEY,
    LABEL,
    QUOTE_COLUMNS,
    TRAIN,
)
from worthcast.functions.numbers import round_money
from worthcast.models.trees import Ensemble
from worthcast.operators.cleaning import (
    PRODUCTION_POLICY,
    CleaningPolicy,
    clean_accounts,
    fit_fill_values,
)
from worthcast.operators.columns import (
    derive_columns,
    nullify_non_finite,
    get_existing_columns,
    require_columns,
    union_with_tag,
)
from worthcast.operators.encoding import CATEGORIES, MEASURES, fit_encodings
from worthcast.operators.features import (
    Batch,
    add_derived_features,
    add_encoded_features,
)
from worthcast.operators.joins import join_rollups
from worthcast.operators.rollups import (
    ACCOUNT_VALUE,
    QUOTE_AGGREGATES,
    aggregate_by_account,
    roll_up_quotes,
)
from worthcast.runtime import run_in_parallel, materialize, materialize_as_parquet
from worthcast.sources.model_store import load_feature_order, load_model
from worthcast.sources.workspace import Workspace


def union_datasets(
    workspace: Workspace,
    build_table: Callable[[str], DataFrame],
    datasets: Sequence[str] = DATASETS,
) -> DataFrame:
    """Build a table for each dataset and union them, adding a leading `dataset` column."""
    tables = run_in_parallel(
        workspace.spark, *(partial(build_table, dataset) for dataset in datasets)
    )
    return union_with_tag(dict(zip(datasets, tables)), "dataset")


def load_raw_accounts(workspace: Workspace, dataset: str) -> DataFrame:
    """Load a dataset's accounts, check the required columns and replace non-finite values with null."""
    accounts = workspace.read(f"accounts_{dataset}")
    require_columns(accounts, ACCOUNT_COLUMNS, f"table accounts_{dataset}")
    return nullify_non_finite(accounts)


def load_raw_quotes(workspace: Workspace, dataset: str) -> DataFrame:
    """Load a dataset's quotes and check the required columns."""
    quotes = workspace.read(f"quotes_{dataset}")
    require_columns(quotes, QUOTE_COLUMNS, f"table quotes_{dataset}")
    return quotes


def cleaned_accounts(
    workspace: Workspace,
    dataset: str,
    policy: CleaningPolicy = PRODUCTION_POLICY,
    accuracy: int | None = None,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Clean a dataset's accounts using its own statistics. Selecting fewer `columns` computes fewer statistics."""
    accounts = workspace.read(f"accounts_{dataset}").select(*columns)
    regions, fill_values = run_in_parallel(
        workspace.spark,
        workspace.regions,
        lambda: fit_fill_values(accounts, policy, accuracy),
    )
    return clean_accounts(accounts, regions, policy, fill_values)


def quoted_accounts(
    workspace: Workspace, dataset: str, policy: CleaningPolicy = PRODUCTION_POLICY
) -> DataFrame:
    """Return a dataset's cleaned accounts with quote rollups and derived features, but no encoded columns."""
    accounts, rollup = run_in_parallel(
        workspace.spark,
        lambda: cleaned_accounts(workspace, dataset, policy),
        lambda: roll_up_quotes(load_raw_quotes(workspace, dataset)),
    )
    return add_derived_features(join_rollups(accounts, rollup))


def build_encoding_inputs(workspace: Workspace) -> DataFrame:
    """Build only the category and measure columns of the training accounts, avoiding a full rollup."""
    accounts, premiums = run_in_parallel(
        workspace.spark,
        lambda: cleaned_accounts(
            workspace,
            TRAIN,
            columns=(KEY, *ACCOUNT_CATEGORICAL_COLUMNS, "annual_revenue"),
        ),
        lambda: aggregate_by_account(
            load_raw_quotes(workspace, TRAIN),
            {"sum_premium": QUOTE_AGGREGATES["sum_premium"]},
        ),
    )
    return join_rollups(accounts, premiums).select(*CATEGORIES, *MEASURES)


def fit_training_encodings(workspace: Workspace) -> DataFrame:
    """Fit the category encodings on the training tables."""
    return fit_encodings(materialize(build_encoding_inputs(workspace)))


def build_feature_tables(
    workspace: Workspace,
    datasets: Sequence[str] = DATASETS,
    policy: CleaningPolicy = PRODUCTION_POLICY,
    fallback: str | None = "median",
) -> dict[str, DataFrame]:
    """Build the feature table for each dataset, fitting the encodings only once."""
    batches = build_batches(workspace, (), datasets, policy, fallback)
    return {dataset: batch.features for dataset, batch in batches.items()}


def build_batches(
    workspace: Workspace,
    names: Sequence[str],
    datasets: Sequence[str] = DATASETS,
    policy: CleaningPolicy = PRODUCTION_POLICY,
    fallback: str | None = "median",
) -> dict[str, Batch]:
    """Build one feature batch per dataset for a model whose input features are `names`."""
    spark = workspace.spark

    def materialize_accounts(dataset: str) -> DataFrame:
        return materialize_as_parquet(quoted_accounts(workspace, dataset, policy))

    tasks = [partial(materialize_accounts, dataset) for dataset in datasets]
    if TRAIN in datasets:
        tables = run_in_parallel(spark, *tasks)
        training_accounts = tables[datasets.index(TRAIN)]
    else:
        *tables, training_accounts = run_in_parallel(
            spark, *tasks, lambda: materialize(build_encoding_inputs(workspace))
        )

    def encode_tables() -> list[DataFrame]:
        encode = partial(
            add_encoded_features,
            encodings=materialize(fit_encodings(training_accounts)),
            fallback=fallback,
        )
        return [
            encode(table, training=dataset == TRAIN)
            for dataset, table in zip(datasets, tables)
        ]

    encoded_tables, *batch_medians = run_in_parallel(
        spark,
        encode_tables,
        *(partial(_compute_unencoded_medians, table, names) for table in tables),
    )
    return {
        dataset: Batch(table, names, medians)
        for dataset, table, medians in zip(datasets, encoded_tables, batch_medians)
    }


def _compute_unencoded_medians(
    accounts: DataFrame, names: Sequence[str]
) -> Mapping[str, float | None]:
    """Compute a batch's medians before encoding. With a fallback, encoded columns have no nulls to impute."""
    return Batch.of(accounts, get_existing_columns(accounts, names)).medians


def load_model_and_batch(workspace: Workspace, dataset: str) -> tuple[Ensemble, Batch]:
    """Load the deployed model and build its input batch for a dataset."""
    model, batches = run_in_parallel(
        workspace.spark,
        lambda: load_model(workspace),
        lambda: build_batches(workspace, load_feature_order(workspace), [dataset]),
    )
    return model, batches[dataset]


def build_account_labels(workspace: Workspace) -> DataFrame:
    """Compute and materialize the value of every training account that has quotes, rounded to cents."""
    account_values = aggregate_by_account(
        load_raw_quotes(workspace, TRAIN), {LABEL: ACCOUNT_VALUE}
    )
    matched_values = account_values.join(
        workspace.read("accounts_train"), KEY, "left_semi"
    )
    return materialize(derive_columns(matched_values, {LABEL: round_money(LABEL)}))
