"""Tests for the training jobs. Accuracy tests use production settings; the others use small ensembles.

Fits that take minutes are marked `slow`; run them with `-m slow`.
"""

import math
from dataclasses import replace
from functools import partial

import pandas as pd
import pytest

from tests import by_hand
from tests.support import assert_same_rows, read_rows, to_records, run_sql
from worthcast.models.prediction import predict
from worthcast.plans import accuracy, book_sql, features, features_sql
from worthcast.runtime import run_in_parallel
from worthcast.sources.workspace import Workspace

FAST_TRAINING_PARAMS = {
    "trees": 15,
    "max_depth": 3,
    "learning_rate": 0.15,
    "trees_per_pass": 3,
}
SMALL_GRID = {"trees": (10, 25), "max_depth": (1, 2), "learning_rate": (0.02,)}


def relative_mae(scored: pd.DataFrame) -> float:
    """Return the validation MAE relative to a baseline that always predicts the mean training label."""
    train, validation = (
        scored[scored.split == split] for split in ("train", "validation")
    )
    baseline_mae = (validation.account_value - train.account_value.mean()).abs().mean()
    return (
        validation.account_value - validation.prediction
    ).abs().mean() / baseline_mae


def r_squared(scored: pd.DataFrame) -> float:
    return 1 - (
        (scored.account_value - scored.prediction) ** 2
    ).mean() / scored.account_value.var(ddof=0)


def labelled_inputs(input_dir: str) -> list[dict]:
    sql = f"FROM ({features_sql.MODEL_INPUTS}) JOIN ({book_sql.ACCOUNT_LABELS}) USING (account_uuid)"
    return to_records(run_sql(input_dir, f"{sql} WHERE dataset = 'train'"))


def run_jobs(spark, input_dir: str, tmp_path_factory, *jobs) -> dict:
    """Run the jobs in parallel with production settings and return (result, workspace) by job name."""
    workspaces = [
        Workspace(spark, input_dir, tmp_path_factory.mktemp(job.__name__))
        for job in jobs
    ]
    results = run_in_parallel(
        spark,
        *(partial(job, spark, workspace) for job, workspace in zip(jobs, workspaces)),
    )
    return {
        job.__name__: outcome for job, outcome in zip(jobs, zip(results, workspaces))
    }


def test_error_curve_matches_reference_after_each_tree(spark, awkward_dir):
    accounts = labelled_inputs(awkward_dir)
    residuals = pd.Series([account["account_value"] for account in accounts])
    expected = []
    for num_trees, tree in enumerate(
        by_hand.build_trees(read_rows(awkward_dir, "model_trees")).values(), 1
    ):
        residuals -= [
            by_hand.find_leaf(tree, account)["leaf_value"] for account in accounts
        ]
        expected.append(
            {
                "trees": num_trees,
                "rmse": math.sqrt((residuals**2).mean()),
                "mae": residuals.abs().mean(),
            }
        )
    assert_same_rows(accuracy.boosting_error_curve(spark, awkward_dir), expected)
