"""Streaming inference on raw account applications."""

import json
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from worthcast.domain import ACCOUNT_COLUMNS, KEY, LABEL, TEST, TRAIN
from worthcast.operators.cleaning import FillValues, clean_accounts, fit_fill_values
from worthcast.operators.columns import get_existing_columns
from worthcast.operators.encoding import (
    apply_encodings,
    measure_encoding_sizes,
    compute_fallback_values,
    fit_encodings,
)
from worthcast.operators.features import Batch, add_derived_features
from worthcast.operators.joins import join_rollups
from worthcast.operators.quantiles import compute_column_medians
from worthcast.operators.rollups import roll_up_quotes
from worthcast.operators.scoring import score_batch
from worthcast.operators.skew import lookup_join, total_bytes_expr
from worthcast.plans import book
from worthcast.runtime import run_in_parallel, materialize_as_parquet
from worthcast.sources.model_store import load_feature_order, load_model
from worthcast.sources.workspace import DataSource, Workspace
from worthcast.streaming.sinks import run_stream

_OUTPUT = "streamed_predictions"
_CONSTANTS = "frozen_constants.json"


class FrozenValues(NamedTuple):
    """Imputation values and encodings fitted on the training data and reused for scoring.

    `inputs` holds fallback values for model inputs that are still null after preprocessing.
    """

    fills: FillValues
    encodings: DataFrame
    inputs: Mapping[str, float | None]


def load_or_fit_frozen_values(
    workspace: Workspace, features: Sequence[str]
) -> FrozenValues:
    """Load the frozen values, fitting and saving them first if they do not exist yet."""
    path = workspace.output_path(_CONSTANTS)
    if not workspace.files.exists(path) or not workspace.files.read_text(path):
        workspace.files.write_text(
            path, json.dumps(_store_training_tables(workspace, features), indent=2)
        )
    constants = json.loads(workspace.files.read_text(path))
    peer_medians = workspace.read_output(
        "frozen_peer_medians", made_by="score_accounts_stream"
    )
    encodings = workspace.read_output(
        "frozen_encodings", made_by="score_accounts_stream"
    )
    peer_medians_bytes = (
        peer_medians.selectExpr(total_bytes_expr(peer_medians)).first()[0] or 0
    )
    fill_values = FillValues(
        constants["modes"],
        peer_medians,
        constants["overall_medians"],
        peer_medians_bytes,
    )
    return FrozenValues(fill_values, encodings, constants["inputs"])


def _store_training_tables(workspace: Workspace, features: Sequence[str]) -> dict:
    """Fit and write the peer median and encoding tables, and return the constants to save as JSON."""
    spark = workspace.spark
    raw_accounts = book.load_raw_accounts(workspace, TRAIN)
    fill_values, regions, rollup = run_in_parallel(
        spark,
        lambda: fit_fill_values(raw_accounts),
        workspace.regions,
        lambda: roll_up_quotes(book.load_raw_quotes(workspace, TRAIN)),
    )
    enriched_accounts = join_rollups(
        clean_accounts(raw_accounts, regions, fills=fill_values), rollup
    )
    accounts = materialize_as_parquet(add_derived_features(enriched_accounts))

    def write_encodings_and_get_fallbacks() -> Mapping[str, float | None]:
        encodings = workspace.write("frozen_encodings", fit_encodings(accounts))
        return compute_fallback_values(encodings, "median", per_account=False)

    medians, fallbacks, _ = run_in_parallel(
        spark,
        lambda: compute_column_medians(
            accounts, get_existing_columns(accounts, features)
        ),
        write_encodings_and_get_fallbacks,
        lambda: workspace.write("frozen_peer_medians", fill_values.peer_medians),
    )
    return {
        "modes": fill_values.modes,
        "overall_medians": fill_values.overall_medians,
        "inputs": {**medians, **fallbacks},
    }


def score_accounts_stream(
    spark: SparkSession,
    data: DataSource,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score test accounts as they arrive, imputing from training data so predictions do not depend on batching.

    Each micro-batch looks up only its own keys in the quote rollup to avoid repeatedly shuffling that table.
    Each batch overwrites its own output partition, so replays are idempotent.
    """
    workspace = Workspace.of(spark, data)
    accounts = workspace.read_stream("accounts_test", ACCOUNT_COLUMNS, files_per_batch)
    model, frozen_values, regions, rollup = run_in_parallel(
        spark,
        lambda: load_model(workspace),
        lambda: load_or_fit_frozen_values(workspace, load_feature_order(workspace)),
        workspace.regions,
        lambda: workspace.write(
            "quote_rollup_test", roll_up_quotes(book.load_raw_quotes(workspace, TEST))
        ),
    )
    path, (encoding_sizes, _) = workspace.output_path(_OUTPUT), measure_encoding_sizes(
        frozen_values.encodings
    )

    def score_and_write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_rollup = lookup_join(
            rollup, batch_df.select(KEY).distinct(), [KEY], "inner"
        )
        enriched_accounts = join_rollups(
            clean_accounts(batch_df, regions, fills=frozen_values.fills), batch_rollup
        )
        features = apply_encodings(
            add_derived_features(enriched_accounts),
            frozen_values.encodings,
            encoding_sizes,
        )
        predictions = score_batch(
            Batch(features, model.features, frozen_values.inputs), model
        )
        predictions.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    run_stream(
        workspace,
        accounts.writeStream.foreachBatch(score_and_write_batch),
        _OUTPUT,
        interval,
    )
    schema = f"{KEY} string, {LABEL} double"
    if not workspace.files.exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(KEY, LABEL)
