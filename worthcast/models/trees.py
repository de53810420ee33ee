"""Tree ensemble representation and conversion to and from a node table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from worthcast.errors import InvalidModelError
from worthcast.runtime import collect_bounded

# The model is sent to every task, so its size is capped: this many nodes take 44 MB.
MAX_NODES = 1_000_000
MAX_FEATURES = 10_000

LEAF = -1
_MAX_RESULT_BYTES = 64 << 20

# A tree is an array of these records, with the root first and every child after its parent.
# `yes` and `no` are indices into the array, and `feature` is an index into the model's inputs.
NODE_DTYPE = np.dtype(
    [
        ("node", "i4"),
        ("feature", "i2"),
        ("depth", "i2"),
        ("threshold", "f8"),
        ("yes", "i4"),
        ("no", "i4"),
        ("value", "f8"),
        ("cover", "f8"),
        ("gain", "f8"),
    ]
)


@dataclass(frozen=True)
class Ensemble:
    """A model whose prediction is the sum of the leaf values that a row reaches in all trees."""

    features: Sequence[str]
    trees: Sequence[np.ndarray]
    tree_ids: Sequence[int]
    parameters: Mapping[str, object] = field(default_factory=dict)


def create_leaves(count: int) -> np.ndarray:
    """Create leaf nodes with value 0. A single leaf is the smallest valid tree."""
    leaves = np.zeros(count, NODE_DTYPE)
    leaves["feature"] = LEAF
    return leaves


class Rows:
    """A batch of model inputs, of shape (features, rows), that trees are evaluated on.

    The trees in an ensemble reuse the same few splits, so split results are cached.
    """

    def __init__(self, columns: np.ndarray):
        self.columns = columns
        self.count = columns.shape[1]
        self._answers = {}

    @classmethod
    def from_arrow(cls, columns: Sequence[pa.Array]) -> "Rows":
        """Build a batch from one Arrow array of doubles per feature. Nulls become NaN."""
        return cls(
            np.stack([column.to_numpy(zero_copy_only=False) for column in columns])
        )

    def below(self, feature: int, threshold: float) -> np.ndarray:
        """Return a mask that is 1 for rows that follow the split's `yes` branch and 0 otherwise, including for NaN."""
        mask = self._answers.get((feature, threshold))
        if mask is None:
            mask = (self.columns[feature] < self.columns.dtype.type(threshold)).view(
                np.uint8
            )
            if len(self._answers) * self.count < _MAX_RESULT_BYTES:
                self._answers[feature, threshold] = mask
        return mask

    def route(self, tree: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each row reaches.

        The tree is evaluated bottom-up with vectorized byte arithmetic, which is several
        times faster than traversing it row by row.
        """
        if len(tree) == 1:
            return np.zeros(self.count, np.intp)
        index_dtype = np.min_scalar_type(len(tree) - 1)
        features, thresholds, yes_children, no_children = (
            tree[name].tolist() for name in ("feature", "threshold", "yes", "no")
        )
        leaf_indices = {}
        for i in reversed(range(len(tree))):
            if features[i] != LEAF:
                yes = leaf_indices.pop(yes_children[i], yes_children[i])
                no = leaf_indices.pop(no_children[i], no_children[i])
                leaf_indices[i] = np.multiply(
                    self.below(features[i], thresholds[i]), yes ^ no, dtype=index_dtype
                )
                leaf_indices[i] ^= no
        return leaf_indices[0].astype(np.intp)

    def leaf_values(self, tree: np.ndarray) -> np.ndarray:
        """Return a single tree's output for each row."""
        return get_node_values(tree, self.route(tree))

    def predict(self, trees: Sequence[np.ndarray]) -> np.ndarray:
        """Return the sum of all tree outputs for each row."""
        total = np.zeros(self.count)
        for tree in trees:
            total += self.leaf_values(tree)
        return total

    def subtract(self, values: np.ndarray, trees: Sequence[np.ndarray]) -> np.ndarray:
        """Subtract each tree's output in turn, so rounding does not depend on how trees are batched across calls."""
        values = values.astype(float)
        for tree in trees:
            values -= self.leaf_values(tree)
        return values


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the values at indices known to be valid. This is faster than bounds-checked indexing."""
    return values.take(indices, mode="wrap")


def get_node_values(tree: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the values of a tree's nodes at the given indices."""
    return take_unchecked(np.ascontiguousarray(tree["value"]), indices)


def get_feature_order(model_features: DataFrame) -> list[str]:
    """Return the table's `feature` names, ordered by `slot`."""
    table = collect_bounded(
        model_features.select("feature", "slot"), MAX_FEATURES, "list of model features"
    )
    return table.sort_by("slot")["feature"].to_pylist()


def ensemble_from_table(
    model_trees: DataFrame, features: Sequence[str], parameters: Mapping | None = None
) -> Ensemble:
    """Load an ensemble from a table with one (`tree_id`, `nodes`) row per tree. Trees and nodes may be in any order."""
    nodes = collect_bounded(
        model_trees.select("tree_id", inline("nodes")), MAX_NODES, "model's node table"
    )
    slots = {name: slot for slot, name in enumerate(features)}
    trees = {
        tree_id: _order_nodes_breadth_first(
            tree_id, {node["node"]: node for node in tree_nodes}, slots
        )
        for tree_id, tree_nodes in groupby(
            nodes.sort_by("tree_id").to_pylist(), itemgetter("tree_id")
        )
    }
    if not trees or not features:
        raise InvalidModelError("The model has no trees or no features")
    return Ensemble(
        tuple(features), list(trees.values()), list(trees), parameters or {}
    )


def ensemble_to_table(spark: SparkSession, model: Ensemble) -> DataFrame:
    """Convert an ensemble to a table with one row per tree. The inverse of `ensemble_from_table`."""
    nodes = np.concatenate(model.trees)
    is_leaf = nodes["feature"] == LEAF

    def get_child_ids(branch: str) -> pa.Array:
        return pa.array(
            np.concatenate([tree["node"][tree[branch]] for tree in model.trees]),
            mask=is_leaf,
        )

    fields = {
        "node": pa.array(nodes["node"]),
        "feature": pa.array(list(model.features)).take(
            pa.array(nodes["feature"], mask=is_leaf)
        ),
        "threshold": pa.array(nodes["threshold"], mask=is_leaf),
        "yes_node": get_child_ids("yes"),
        "no_node": get_child_ids("no"),
        "leaf_value": pa.array(nodes["value"], mask=~is_leaf),
        "cover": pa.array(nodes["cover"], from_pandas=True),
        "gain": pa.array(nodes["gain"], mask=is_leaf | np.isnan(nodes["gain"])),
    }
    offsets = np.cumsum([0, *map(len, model.trees)], dtype=np.int32)
    node_lists = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields.values(), list(fields))
    )
    return spark.createDataFrame(
        pa.table({"tree_id": pa.array(model.tree_ids, pa.int64()), "nodes": node_lists})
    )


def _order_nodes_breadth_first(
    tree_id: int, nodes: dict[int, dict], slots: Mapping[str, int]
) -> np.ndarray:
    """Return a tree's nodes in breadth-first order, visiting each at most once to guard against cycles."""
    queue = [(0, 0)]
    records = []
    for node_id, depth in queue:
        node = nodes.pop(node_id, None)
        if node is None:
            raise InvalidModelError(
                f"Tree {tree_id} lacks node {node_id} or reaches it twice"
            )
        if node["feature"] is None and node["leaf_value"] is not None:
            records.append(
                (node_id, LEAF, depth, 0, 0, 0, node["leaf_value"], node["cover"], 0)
            )
        elif node["feature"] in slots and node["threshold"] is not None:
            slot, yes = slots[node["feature"]], len(queue)
            records.append(
                (
                    node_id,
                    slot,
                    depth,
                    node["threshold"],
                    yes,
                    yes + 1,
                    0,
                    node["cover"],
                    node["gain"],
                )
            )
            queue += [(node["yes_node"], depth + 1), (node["no_node"], depth + 1)]
        else:
            raise InvalidModelError(
                f"Node {node_id} of tree {tree_id} is neither a leaf nor a split on a model feature"
            )
    return np.array(records, NODE_DTYPE)
