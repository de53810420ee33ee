"""Exact Shapley values for a tree ensemble, computed per Arrow batch.

Uses the path-dependent TreeSHAP definition of Lundberg, Erion and Lee (arXiv:1802.03888): a split on an unknown
feature takes the cover-weighted average of its children. A leaf's contribution depends on a row only through the
outcomes of the splits on the leaf's path. Contributions are therefore precomputed for all outcomes of a path and
looked up per row (compare Yang, arXiv:2109.09847).
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from worthcast.models.prediction import cast_input_columns
from worthcast.models.trees import LEAF, Ensemble, Rows

# Deeper paths have more possible outcomes than a batch has rows, so they are evaluated per row instead.
_MAX_TABULATED_DEPTH = 10
_OUTCOMES_PER_CHUNK = 1 << 16


class _Leaf(NamedTuple):
    """A leaf and its decision path: the splits, the branch taken at each, and that branch's fraction of the cover."""

    splits: tuple[tuple[int, float], ...]
    sides: tuple[bool, ...]
    shares: tuple[float, ...]
    value: float


def base_value(model: Ensemble) -> float:
    """Return the expected prediction when no feature is known."""
    return float(
        sum(leaf.value * np.prod(leaf.shares) for leaf in _iter_leaves(model.trees))
    )


def compute_contributions(model: Ensemble) -> Column:
    """Return an array of contributions in model feature order. With `base_value` they sum to the prediction."""
    trees = model.trees
    n_features = len(model.features)

    @arrow_udf("array<double>")
    def shapley_contributions(
        batches: Iterator[tuple[pa.Array, ...]],
    ) -> Iterator[pa.Array]:
        leaves_by_depth = defaultdict(list)
        for leaf in sorted(_iter_leaves(trees)):
            leaves_by_depth[len(leaf.splits)].append(leaf)
        leaves_by_depth.pop(0, None)

        for columns in batches:
            rows = Rows.from_arrow(columns if n_features > 1 else [columns])
            totals = np.zeros_like(rows.columns)
            for depth, leaves in leaves_by_depth.items():
                add_contributions = (
                    _add_tabulated_contributions
                    if depth <= _MAX_TABULATED_DEPTH
                    else _add_rowwise_contributions
                )
                add_contributions(leaves, rows, totals)
            yield pa.ListArray.from_arrays(
                np.arange(rows.count + 1, dtype=np.int32) * n_features, totals.T.ravel()
            )

    return shapley_contributions(*cast_input_columns(model.features))


def _iter_leaves(trees: Sequence[np.ndarray]) -> Iterator[_Leaf]:
    for tree in trees:
        covers = tree["cover"].tolist()
        paths = {0: ((), (), ())}
        nodes = tree[["feature", "threshold", "yes", "no", "value"]].tolist()
        for node_idx, (feature, threshold, yes, no, value) in enumerate(nodes):
            splits, branches, cover_ratios = paths.pop(node_idx)
            if feature == LEAF:
                yield _Leaf(splits, branches, cover_ratios, value)
                continue
            for child in (yes, no):
                cover_ratio = covers[child] / (covers[yes] + covers[no])
                paths[child] = (
                    (*splits, (feature, threshold)),
                    (*branches, child == yes),
                    (*cover_ratios, cover_ratio),
                )


def _add_tabulated_contributions(
    leaves: Sequence[_Leaf], rows: Rows, totals: np.ndarray
) -> None:
    """Add the contributions of equal-depth leaves to `totals`. Leaves with the same splits share a lookup table."""
    depth = len(leaves[0].splits)
    outcomes = (np.arange(1 << depth)[:, None] >> np.arange(depth)[::-1] & 1).astype(
        bool
    )
    chunk_size = _OUTCOMES_PER_CHUNK >> depth
    for start in range(0, len(leaves), chunk_size):
        chunk = leaves[start : start + chunk_size]
        group_starts = [
            i
            for i, leaf in enumerate(chunk)
            if i == 0 or leaf.splits != chunk[i - 1].splits
        ]
        for group_start, table in zip(
            group_starts,
            np.add.reduceat(_tabulate_contributions(chunk, outcomes), group_starts),
        ):
            outcome_idx = np.zeros(rows.count, np.min_scalar_type(len(outcomes) - 1))
            for feature, threshold in chunk[group_start].splits:
                outcome_idx += outcome_idx
                outcome_idx += rows.below(feature, threshold)
            outcome_idx = outcome_idx.astype(np.intp)
            for (feature, _), values in zip(chunk[group_start].splits, table):
                totals[feature] += values[outcome_idx]


def _add_rowwise_contributions(
    leaves: Sequence[_Leaf], rows: Rows, totals: np.ndarray
) -> None:
    for leaf in leaves:
        outcomes = np.stack([rows.below(*split) for split in leaf.splits], axis=1)
        for (feature, _), values in zip(
            leaf.splits, _tabulate_contributions([leaf], outcomes)[0]
        ):
            totals[feature] += values


def _tabulate_contributions(
    leaves: Sequence[_Leaf], outcomes: np.ndarray
) -> np.ndarray:
    """Return contributions as an array of shape (leaves, path steps, outcomes).

    A feature that repeats on a path is attributed to its first step; its later steps become null players. A
    leaf's value function is a product of one factor per player, so the Shapley sum over coalitions is the
    integral of a polynomial, which Gauss-Legendre quadrature evaluates exactly.
    """
    features = np.array([[feature for feature, _ in leaf.splits] for leaf in leaves])
    branches, cover_ratios, values = (
        np.array(field) for field in list(zip(*leaves))[1:]
    )
    n_leaves, depth = features.shape
    first_steps = (features[:, :, None] == features[:, None, :]).argmax(axis=2)

    known_factors = np.ones((n_leaves, depth, len(outcomes)))
    unknown_factors = np.ones((n_leaves, depth, 1))
    for step in range(depth):
        player_idx = np.arange(n_leaves), first_steps[:, step]
        known_factors[player_idx] *= outcomes[:, step] == branches[:, step, None]
        unknown_factors[player_idx] *= cover_ratios[:, step, None]

    deltas = known_factors - unknown_factors
    integrals = np.zeros_like(deltas)
    for point, weight in zip(*np.polynomial.legendre.leggauss((depth + 1) // 2)):
        factors = unknown_factors + (point + 1) / 2 * deltas
        integrals += weight / 2 * factors.prod(axis=1, keepdims=True) / factors
    return values[:, None, None] * deltas * integrals
