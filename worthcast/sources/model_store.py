"""Save and load model directories: `model_trees.parquet`, `model_features.parquet` and `model_parameters.json`."""

import json

import pyarrow as pa

from worthcast.models.trees import (
    Ensemble,
    get_feature_order,
    ensemble_from_table,
    ensemble_to_table,
)
from worthcast.runtime import run_in_parallel
from worthcast.sources.workspace import Workspace

_TABLES = ("model_trees", "model_features")
_PARAMETERS = "model_parameters.json"


def get_model_paths(workspace: Workspace, model_dir: str | None = None) -> list[str]:
    """Return the paths of a model's tree and feature tables.

    If `model_dir` is omitted, use the production model: from the `model` location if configured,
    otherwise from the input tables.
    """
    model_dir = model_dir or workspace.locations.get("model")
    return [
        f"{model_dir}/{name}.parquet" if model_dir else workspace.input_path(name)
        for name in _TABLES
    ]


def load_feature_order(workspace: Workspace, model_dir: str | None = None) -> list[str]:
    """Load a model's feature names in the order it expects."""
    return get_feature_order(
        workspace.read_path(get_model_paths(workspace, model_dir)[1])
    )


def load_model(workspace: Workspace, model_dir: str | None = None) -> Ensemble:
    """Load and validate a saved model, defaulting to the production model."""
    trees_path, features_path = get_model_paths(workspace, model_dir)
    workspace.require(trees_path, features_path)
    parameters_path = f"{trees_path.rpartition('/')[0]}/{_PARAMETERS}"
    parameters = (
        json.loads(workspace.files.read_text(parameters_path))
        if workspace.files.exists(parameters_path)
        else {}
    )
    return ensemble_from_table(
        workspace.read_path(trees_path),
        load_feature_order(workspace, model_dir),
        parameters,
    )


def save_model(workspace: Workspace, model: Ensemble, model_dir: str) -> None:
    """Save a model with its feature order and parameters, overwriting any existing model in `model_dir`."""
    spark = workspace.spark
    trees_path, features_path = get_model_paths(workspace, model_dir)
    feature_order = pa.table(
        {
            "feature": list(model.features),
            "slot": pa.array(range(len(model.features)), pa.int32()),
        }
    )
    run_in_parallel(
        spark,
        lambda: ensemble_to_table(spark, model)
        .coalesce(1)
        .write.mode("overwrite")
        .parquet(trees_path),
        lambda: spark.createDataFrame(feature_order)
        .coalesce(1)
        .write.mode("overwrite")
        .parquet(features_path),
    )
    workspace.files.write_text(
        f"{model_dir}/{_PARAMETERS}", json.dumps(model.parameters, indent=2)
    )
