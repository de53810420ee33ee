"""Tests for tree ensemble loading, saving, prediction and explanation."""

import random
from itertools import count

import numpy as np
import pytest

from tests import by_hand
from tests.support import assert_same_rows, to_records
from worthcast.errors import InvalidModelError, MissingInputError
from worthcast.models import shapley
from worthcast.models.prediction import predict
from worthcast.models.trees import ensemble_from_table, ensemble_to_table
from worthcast.plans.explanations import describe_model
from worthcast.sources.model_store import load_model, save_model
from worthcast.sources.workspace import Workspace

FEATURES = ["a", "b", "c", "d", "unused"]
FIELDS = dict.fromkeys(
    (
        "node",
        "feature",
        "threshold",
        "yes_node",
        "no_node",
        "leaf_value",
        "cover",
        "gain",
    )
)
SCHEMA = """tree_id bigint, nodes array<struct<node: int, feature: string, threshold: double, yes_node: int,
    no_node: int, leaf_value: double, cover: double, gain: double>>"""


def random_tree(rng: random.Random, depth: int, branch_prob: float) -> list[dict]:
    """Generate a tree with shuffled nodes and non-contiguous node IDs. The all-`no` path reaches the full depth."""
    nodes, node_ids = [], count(0, 3)

    def build_subtree(levels: int) -> dict:
        node = {**FIELDS, "node": next(node_ids)}
        nodes.append(node)
        if levels == 0:
            node.update(leaf_value=rng.uniform(-9, 9), cover=float(rng.randint(1, 50)))
            return node
        no_child = build_subtree(levels - 1)
        yes_child = build_subtree(levels - 1 if rng.random() < branch_prob else 0)
        node.update(
            feature=rng.choice(FEATURES[:4]),
            threshold=float(rng.randint(1, 5)),
            gain=rng.random(),
        )
        node.update(
            yes_node=yes_child["node"],
            no_node=no_child["node"],
            cover=yes_child["cover"] + no_child["cover"],
        )
        return node

    build_subtree(depth)
    return rng.sample(nodes, len(nodes))


@pytest.fixture(scope="module")
def model_trees() -> list[dict]:
    rng = random.Random(11)
    shapes = [(0, 1), (1, 1), (2, 1), *[(4, 0.7)] * 6, (9, 1), (13, 0.1)]
    return [
        {"tree_id": 50 - 2 * index, "nodes": random_tree(rng, *shape)}
        for index, shape in enumerate(shapes)
    ]


@pytest.fixture(scope="module")
def model(spark, model_trees):
    return ensemble_from_table(
        spark.createDataFrame(model_trees, SCHEMA), FEATURES, {"seed": 1}
    )


@pytest.fixture(scope="module")
def inputs(spark):
    """Feature values that often equal a split threshold and are sometimes null."""
    rng = random.Random(12)
    rows = [
        rng.choices([None, 0.0, 1.0, 2.0, 2.5, 3.0, 4.0, 5.0], k=len(FEATURES))
        for _ in range(40)
    ]
    return spark.createDataFrame(rows, ", ".join(f"{name} double" for name in FEATURES))


def test_predictions_match_reference_tree_traversal(model, model_trees, inputs):
    trees = by_hand.build_trees(model_trees)
    for row in to_records(inputs.withColumn("prediction", predict(model))):
        assert row["prediction"] == pytest.approx(by_hand.prediction(trees, row))


def test_contributions_match_brute_force_shapley_values(model, model_trees, inputs):
    trees = by_hand.build_trees(model_trees)
    assert shapley.base_value(model) == pytest.approx(
        sum(by_hand.expected_tree_value(tree, {}, set()) for tree in trees.values())
    )
    for row in to_records(
        inputs.withColumn("contributions", shapley.compute_contributions(model))
    ):
        actual = dict(zip(FEATURES, row.pop("contributions")))
        assert actual == pytest.approx(by_hand.shapley_values(trees, row), abs=1e-9)
        assert actual["unused"] == 0


def test_computes_contributions_for_single_feature_model(spark):
    nodes = [
        {
            **FIELDS,
            "node": 0,
            "feature": "a",
            "threshold": 1.0,
            "yes_node": 1,
            "no_node": 2,
            "cover": 4.0,
        },
        {**FIELDS, "node": 1, "leaf_value": 8.0, "cover": 1.0},
        {**FIELDS, "node": 2, "leaf_value": 0.0, "cover": 3.0},
    ]
    stump = ensemble_from_table(spark.createDataFrame([(0, nodes)], SCHEMA), ["a"])
    assert spark.sql("SELECT 0 AS a").select(
        shapley.compute_contributions(stump)
    ).first()[0] == [6.0]


def test_model_save_and_load_round_trip(spark, model, model_trees, tmp_path):
    workspace = Workspace(spark, tmp_path)
    save_model(workspace, model, str(tmp_path))
    loaded = load_model(workspace)

    assert (list(loaded.features), loaded.tree_ids, loaded.parameters) == (
        FEATURES,
        model.tree_ids,
        {"seed": 1},
    )
    assert all(map(np.array_equal, loaded.trees, model.trees))
    split_counts = [len(tree) // 2 for tree in model.trees]
    summary = (
        FEATURES,
        5,
        ["unused"],
        11,
        sum(split_counts),
        sum(split_counts) + 11,
        13,
        max(split_counts) + 1,
    )
    assert describe_model(spark, workspace).first() == (
        *summary,
        None if split_counts[0] else model.trees[0]["value"][0],
    )
    nodes = [
        {"tree_id": tree["tree_id"], **node}
        for tree in model_trees
        for node in tree["nodes"]
    ]
    assert_same_rows(
        ensemble_to_table(spark, loaded).selectExpr("tree_id", "inline(nodes)"), nodes
    )


def test_load_model_reports_both_missing_tables(spark, tmp_path):
    with pytest.raises(MissingInputError, match="model_trees.*model_features"):
        load_model(Workspace(spark, tmp_path))


@pytest.mark.parametrize(
    "damage",
    [{"yes_node": 0}, {"no_node": 7}, {"feature": "other"}, {"threshold": None}],
)
def test_rejects_malformed_tree(spark, damage):
    root = {
        **FIELDS,
        "node": 0,
        "feature": "a",
        "threshold": 1.0,
        "yes_node": 1,
        "no_node": 2,
        **damage,
    }
    nodes = [
        root,
        {**FIELDS, "node": 1, "leaf_value": 1.0},
        {**FIELDS, "node": 2, "leaf_value": 2.0},
    ]
    with pytest.raises(InvalidModelError):
        ensemble_from_table(spark.createDataFrame([(0, nodes)], SCHEMA), FEATURES)
