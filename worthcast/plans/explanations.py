"""Reports that describe the deployed model and explain its predictions."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from worthcast.domain import DATASETS, KEY, TEST, TRAIN
from worthcast.operators import explanations
from worthcast.operators.evaluation import get_largest_errors
from worthcast.operators.features import Batch
from worthcast.plans import book
from worthcast.plans.accuracy import compute_residuals
from worthcast.runtime import materialize
from worthcast.sources.model_store import get_model_paths
from worthcast.sources.workspace import DataSource, Workspace

logger = logging.getLogger(__name__)

# Default feature for the dependence and interaction reports.
FOCUS_FEATURE = "avg_x_nproducts"


def _filter_batch_by_keys(batch: Batch, keys: Sequence[str | None] | str) -> Batch:
    """Filter a batch to the given account keys, keeping the full batch's imputation values. Log unmatched keys."""
    keys = [keys] if isinstance(keys, str) else list(dict.fromkeys(keys))
    matched_accounts = materialize(batch.features.filter(col(KEY).isin(keys)))
    matched_keys = {row[KEY] for row in matched_accounts.select(KEY).collect()}
    if unmatched_keys := [key for key in keys if key not in matched_keys]:
        logger.warning("These keys match no account: %s", unmatched_keys)
    return batch._replace(features=matched_accounts)


def _explain_batch(
    spark: SparkSession, data: DataSource, keys: Sequence[str] | None = None
) -> tuple[DataFrame, Sequence[str]]:
    model, batch = book.load_model_and_batch(Workspace.of(spark, data), TEST)
    return (
        explanations.explain(
            batch if keys is None else _filter_batch_by_keys(batch, keys), model
        ),
        model.features,
    )


def describe_model(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the deployed model's ordered input features, size and structure."""
    workspace = Workspace.of(spark, data)
    return explanations.model_outline(
        *map(workspace.read_path, get_model_paths(workspace))
    )


def feature_importances(spark: SparkSession, data: DataSource) -> DataFrame:
    """Rank the deployed model's features by mean split gain."""
    workspace = Workspace.of(spark, data)
    return explanations.gain_importances(
        *map(workspace.read_path, get_model_paths(workspace))
    )


def shapley_values(spark: SparkSession, data: DataSource) -> DataFrame:
    """Explain every test prediction as a base value plus one exact Shapley contribution per feature."""
    return explanations.contribution_rows(*_explain_batch(spark, data))


def explain_named_accounts(
    spark: SparkSession,
    data: DataSource,
    dataset: str = TRAIN,
    keys: Sequence[str | None] | None = None,
) -> DataFrame:
    """Return feature contributions for `keys`, defaulting to the ten training accounts with the largest errors.

    An account's results do not depend on which other accounts are selected. Unmatched keys are logged.
    """
    if dataset not in DATASETS or (keys is None and dataset != TRAIN):
        raise ValueError(
            f"Choose the dataset {TRAIN!r}, or {TEST!r} together with keys"
        )
    model, batch = book.load_model_and_batch(Workspace.of(spark, data), dataset)
    if keys is None:
        keys = [
            row[KEY]
            for row in get_largest_errors(compute_residuals(model, batch)).collect()
        ]
    return explanations.ranked_contributions(
        explanations.explain(_filter_batch_by_keys(batch, keys), model), model.features
    )


def shapley_waterfall(
    spark: SparkSession,
    data: DataSource,
    steps: int = 10,
    keys: Sequence[str] | None = None,
) -> DataFrame:
    """List each test account's largest contributions, with a running total from base value to prediction.

    If `keys` is given, only those accounts are explained.
    """
    return explanations.waterfall(*_explain_batch(spark, data, keys), steps)


def shapley_effect_by_decile(spark: SparkSession, data: DataSource) -> DataFrame:
    """Summarize the direction of each feature's effect on the test predictions, by decile of feature value."""
    model, batch = book.load_model_and_batch(Workspace.of(spark, data), TEST)
    return explanations.effects_by_decile(
        explanations.explain(batch, model), model.features, batch.features.count()
    )


def shapley_summary(spark: SparkSession, data: DataSource) -> DataFrame:
    """Rank the features by their mean absolute contribution over the test batch, with the spread of each."""
    explained, features = _explain_batch(spark, data)
    return explanations.summarize_contributions(
        materialize(explained.select("contributions")), features
    )


def shapley_dependence(
    spark: SparkSession, data: DataSource, feature: str = FOCUS_FEATURE
) -> DataFrame:
    """Return the value and Shapley contribution of `feature` for every test account."""
    return explanations.dependence(*_explain_batch(spark, data), feature)


def shapley_interaction_partner(
    spark: SparkSession, data: DataSource, feature: str = FOCUS_FEATURE
) -> DataFrame:
    """Rank the features that interact with `feature`. Use the top-ranked one to colour its dependence plot."""
    return explanations.interaction_partners(*_explain_batch(spark, data), feature)
