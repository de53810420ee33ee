"""Resumable end-to-end scoring pipeline, from the raw test batch to validated predictions."""

import logging
from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from worthcast.domain import LABEL, TEST
from worthcast.errors import ValidationError
from worthcast.functions.numbers import parse_decimal
from worthcast.jobs.features import (
    ensure_encodings,
    must_fit_encodings,
    store_feature_table,
)
from worthcast.jobs.prediction import describe_summary, store_predictions
from worthcast.jobs.preparation import store_cleaned_accounts
from worthcast.operators.columns import derive_columns, get_existing_columns
from worthcast.operators.scoring import check_predictions
from worthcast.runtime import run_in_parallel
from worthcast.sources.csv import read_written_csv
from worthcast.sources.lease import exclusive_run
from worthcast.sources.model_store import load_model, get_model_paths
from worthcast.sources.workspace import DataSource, Workspace

logger = logging.getLogger(__name__)

Result = TypeVar("Result")

_STAGE_MARKER = "_STAGE_INPUTS"


def batch_scoring_run(
    spark: SparkSession, data: DataSource, strict: bool = False
) -> DataFrame:
    """Clean, featurize, score and validate the test batch, and return a one-row summary of the predictions.

    Stored encodings are reused; they are fitted on the training tables only for a new output directory.
    A rerun on the same outputs skips completed stages whose inputs are unchanged.
    Predictions that fail validation are not rolled back; with `strict`, the run raises `ValidationError`.
    """
    workspace = Workspace.of(spark, data)
    accounts_path, quotes_path, regions_path = map(
        workspace.input_path, ("accounts_test", "quotes_test", "state_regions")
    )
    training_paths = map(workspace.input_path, ("accounts_train", "quotes_train"))
    encoding_inputs = (
        training_paths
        if must_fit_encodings(workspace)
        else [workspace.output_path("encodings")]
    )
    workspace.require(
        accounts_path,
        quotes_path,
        regions_path,
        *get_model_paths(workspace),
        *encoding_inputs,
    )

    with exclusive_run(workspace.files, workspace.output_path("_lease")):
        cleaning_inputs = [accounts_path, regions_path]
        model, *_ = run_in_parallel(
            spark,
            lambda: _retry_once("model", lambda: load_model(workspace)),
            lambda: _retry_once("encodings", lambda: ensure_encodings(workspace)),
            lambda: _run_stage(
                workspace,
                "cleaned_accounts_test",
                cleaning_inputs,
                lambda: store_cleaned_accounts(workspace, TEST),
            ),
        )
        feature_inputs = [
            workspace.output_path("cleaned_accounts_test"),
            quotes_path,
            workspace.output_path("encodings"),
        ]
        _run_stage(
            workspace,
            "features_test",
            feature_inputs,
            lambda: store_feature_table(workspace, TEST),
        )
        scoring_inputs = [
            workspace.output_path("features_test"),
            *get_model_paths(workspace),
        ]
        _run_stage(
            workspace,
            "predictions",
            scoring_inputs,
            lambda: store_predictions(workspace, model),
        )
        summary = _retry_once("validation", lambda: _validate(workspace))

    summary_row = summary.first()
    if summary_row.status == "success":
        logger.info("The scoring run is complete: %s", describe_summary(summary_row))
        return summary
    message = f"The predictions in {workspace.output_path('predictions')} failed validation: {summary_row.status}"
    if strict:
        raise ValidationError(message)
    logger.error(message)
    return summary


def _run_stage(
    workspace: Workspace,
    output: str,
    inputs: Sequence[str],
    write: Callable[[], DataFrame],
) -> None:
    """Write a stage's output, unless the stage has already completed with the same inputs.

    The completion marker is stored in the output directory, so overwriting the output also removes it.
    """
    files = workspace.files
    path = workspace.output_path(output)
    marker_path = f"{path}/{_STAGE_MARKER}"
    fingerprint = "\n".join(map(files.fingerprint, inputs))
    if files.exists(marker_path) and files.read_text(marker_path) == fingerprint:
        logger.info("Stage %s is already finished", output)
        return

    def write_and_mark_complete() -> None:
        write()
        workspace.require(path, advice=f"Stage {output} left no output.")
        files.write_text(marker_path, fingerprint)

    _retry_once(output, write_and_mark_complete)


def _retry_once(stage: str, operation: Callable[[], Result]) -> Result:
    try:
        return operation()
    except Exception:
        logger.warning("Stage %s failed and is tried once more", stage, exc_info=True)
        return operation()


def _validate(workspace: Workspace) -> DataFrame:
    """Read the predictions back from CSV to validate what downstream consumers will see."""
    raw_df = read_written_csv(workspace.spark, workspace.output_path("predictions"))
    typed_df = derive_columns(
        raw_df,
        {name: parse_decimal(name) for name in get_existing_columns(raw_df, [LABEL])},
    )
    return workspace.write("run_summary", check_predictions(typed_df))
