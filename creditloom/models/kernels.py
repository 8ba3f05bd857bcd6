"""NumPy kernels that Spark tasks apply to each Arrow batch of model inputs.

Expressed in SQL, an ensemble of a hundred trees exceeds the JVM's size limit for a generated
method, and Spark has no built-in for Shapley values. This module imports nothing else from the
package and is pickled by value, so executors do not need the package installed.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.polynomial.legendre import leggauss
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of (leaf, row) pairs explained per block. Each pair is keyed by a 64-bit integer that also
# holds one bit per feature, which limits the number of features.
_BLOCK_SIZE = 2**17
MAX_EXPLAINED_INPUTS = 45
_QUADRATURES = [leggauss(n + 1) for n in range((MAX_EXPLAINED_INPUTS + 1) // 2)]
_MAX_INPUT_MAGNITUDE = 1e300
# Up to this node count, evaluating every split beats per-row traversal, and node IDs fit in uint8.
_SMALL_TREE_THRESHOLD = 128


class Tree(NamedTuple):
    """Per-node arrays, root first. Rows go left if input <= threshold; leaves have child ID -1."""

    split_feature: np.ndarray
    threshold: np.ndarray
    left_child: np.ndarray
    right_child: np.ndarray
    leaf_value: np.ndarray
    cover: np.ndarray

    def levels(self) -> Iterator[np.ndarray]:
        """Yield the split nodes at each depth, starting from the root."""
        nodes = np.array([0])
        while len(splits := nodes[self.left_child[nodes] >= 0]):
            yield splits
            nodes = np.concatenate([self.left_child[splits], self.right_child[splits]])


def apply_kernel(
    kernel: Callable[[np.ndarray], np.ndarray], inputs: Column, return_type: str
) -> Column:
    """Apply a feature-matrix function to an array column; rows with missing values return null."""

    @F.arrow_udf(return_type)
    def model_kernel(batch: pa.Array) -> pa.Array:
        matrix = batch.flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
        has_missing = np.isnan(matrix).any(axis=1)
        result = kernel(clip_inputs(matrix))
        if result.ndim == 1:
            return pa.array(result, mask=has_missing)
        offsets = np.arange(0, result.size + 1, result.shape[1], dtype=np.int32)
        return pa.ListArray.from_arrays(
            offsets, result.ravel(), mask=pa.array(has_missing)
        )

    return model_kernel(inputs)


def clip_inputs(inputs: np.ndarray) -> np.ndarray:
    """Replace NaN with 0 and clip the inputs so that their weighted sum stays finite."""
    return np.nan_to_num(inputs).clip(-_MAX_INPUT_MAGNITUDE, _MAX_INPUT_MAGNITUDE)


def sum_of_trees(trees: Sequence[Tree], inputs: np.ndarray) -> np.ndarray:
    """Sum the leaf values for each row, adding the trees in the same order for every row."""
    columns = np.ascontiguousarray(inputs.T)
    total = np.zeros(len(inputs))
    for tree in trees:
        find_leaves = (
            _find_leaves_by_split
            if len(tree.cover) <= _SMALL_TREE_THRESHOLD
            else _find_leaves_by_level
        )
        total += tree.leaf_value.take(find_leaves(tree, columns))
    return total


def expected_tree_value(tree: Tree) -> float:
    """Return the cover-weighted mean leaf value."""
    is_leaf = tree.left_child < 0
    return float(tree.leaf_value[is_leaf] @ tree.cover[is_leaf] / tree.cover[0])


def tree_shapley_values(
    trees: Sequence[Tree], weight: float, inputs: np.ndarray
) -> np.ndarray:
    """Compute exact Shapley values for ``weight`` times the sum of the trees.

    Absent features are marginalized using node cover, as defined in Lundberg, Erion and Lee,
    "Consistent Individualized Feature Attribution for Tree Ensembles" (2018).
    """
    columns = np.ascontiguousarray(inputs.T)
    shap_values = np.zeros(inputs.shape)
    for tree in trees:
        if len(tree.cover) > 1:
            _accumulate_tree_shap(tree, columns, shap_values)
    return weight * shap_values


def logistic_shapley_values(
    coefficients: np.ndarray,
    intercept: float,
    background: np.ndarray,
    orders: np.ndarray,
    inputs: np.ndarray,
) -> np.ndarray:
    """Estimate Shapley values of a logistic probability by permutation sampling.

    ``orders`` holds the feature permutations for each background row. A permutation replaces the
    background values with those of the explained row one feature at a time and attributes each
    change in probability to that feature, so additivity holds exactly for any permutations.
    """
    total = np.zeros(inputs.T.shape)
    for baseline, permutations in zip(background, orders):
        margin_deltas = np.ascontiguousarray(((inputs - baseline) * coefficients).T)
        baseline_margin = intercept + baseline @ coefficients
        for permutation in permutations:
            margin = baseline_margin
            prev_prob = sigmoid(baseline_margin)
            for feature_idx in permutation:
                margin = margin + margin_deltas[feature_idx]
                prob = sigmoid(margin)
                total[feature_idx] += prob - prev_prob
                prev_prob = prob
    return total.T / (orders.shape[0] * orders.shape[1])


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Compute the logistic function using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def _find_leaves_by_split(tree: Tree, columns: np.ndarray, node: int = 0) -> np.ndarray:
    """Return each row's leaf ID in a small tree, using uint8 arithmetic instead of lookups."""
    if tree.left_child[node] < 0:
        return np.array([node], dtype=np.uint8)
    left = _find_leaves_by_split(tree, columns, tree.left_child[node])
    right = _find_leaves_by_split(tree, columns, tree.right_child[node])
    goes_right = columns[tree.split_feature[node]] > tree.threshold[node]
    return left + goes_right.view(np.uint8) * (right - left)


def _find_leaves_by_level(tree: Tree, columns: np.ndarray) -> np.ndarray:
    """Return each row's leaf ID in a large tree; rows that reach a leaf early stay on it."""
    children = np.column_stack([tree.left_child, tree.right_child])
    next_node = np.where(
        children < 0, np.arange(len(children))[:, None], children
    ).ravel()
    row_idx = np.arange(columns.shape[1])
    column_offsets = tree.split_feature * len(row_idx)
    nodes = np.zeros_like(row_idx)
    for _ in tree.levels():
        goes_right = (
            columns.take(column_offsets[nodes] + row_idx) > tree.threshold[nodes]
        )
        nodes = next_node[2 * nodes + goes_right]
    return nodes


def _leaf_conditions(tree: Tree, n_features: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the split features on each leaf's path and the cover fraction that each retains.

    The arrays are indexed [condition, leaf]. Short paths are padded with unused features that have
    a cover fraction of 1, which does not affect the Shapley values.
    """
    fractions = np.ones((len(tree.cover), n_features))
    on_path = np.zeros((len(tree.cover), n_features), bool)
    for splits in tree.levels():
        features = tree.split_feature[splits]
        for children in (tree.left_child[splits], tree.right_child[splits]):
            fractions[children], on_path[children] = fractions[splits], on_path[splits]
            fractions[children, features] *= tree.cover[children] / tree.cover[splits]
            on_path[children, features] = True
    leaves = np.flatnonzero(tree.left_child < 0)
    features = np.argsort(~on_path[leaves], axis=1, kind="stable")[
        :, : on_path.sum(axis=1).max()
    ].T
    return features, fractions[leaves, features]


def _accumulate_tree_shap(
    tree: Tree, columns: np.ndarray, shap_values: np.ndarray
) -> None:
    """Add one tree's Shapley values to ``shap_values`` in place, leaf by leaf.

    A leaf's contribution depends only on which of its conditions a row violates, so a path with d
    conditions has at most 2^d patterns regardless of row count. Each observed pattern is computed
    once.
    """
    n_features, n_rows = columns.shape
    path_features, path_fractions = _leaf_conditions(tree, n_features)
    leaf_idx = np.cumsum(tree.left_child < 0) - 1
    for block in batched(
        _iter_violation_masks(tree, columns), max(_BLOCK_SIZE // n_rows, 1)
    ):
        nodes, masks = map(np.array, zip(*block))
        keys = masks * len(nodes) + np.arange(len(nodes))[:, None]
        codes, patterns = pd.factorize(keys.ravel())
        violations, leaves = patterns // len(nodes), nodes[patterns % len(nodes)]
        features, fractions = (
            arr[:, leaf_idx[leaves]] for arr in (path_features, path_fractions)
        )
        pattern_shap = np.zeros((len(patterns), n_features))
        leaf_shap = _compute_leaf_shap(1 - (violations >> features & 1), fractions)
        pattern_shap[np.arange(len(patterns)), features] = (
            leaf_shap * tree.leaf_value[leaves]
        )
        for leaf_codes in codes.reshape(len(nodes), n_rows):
            shap_values += pattern_shap.take(leaf_codes, axis=0)


def _iter_violation_masks(
    tree: Tree, columns: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leaf with a per-row bitmask of the features that violate its path conditions."""
    stack = [(0, np.zeros(columns.shape[1], np.int64))]
    while stack:
        node, violations = stack.pop()
        if tree.left_child[node] < 0:
            yield node, violations
            continue
        bit = np.int64(1) << tree.split_feature[node]
        goes_right = bit * (columns[tree.split_feature[node]] > tree.threshold[node])
        stack.append((tree.right_child[node], violations | (goes_right ^ bit)))
        stack.append((tree.left_child[node], violations | goes_right))


def _compute_leaf_shap(satisfied: np.ndarray, cover_fraction: np.ndarray) -> np.ndarray:
    """Compute the Shapley values of a leaf's weight, indexed [condition, pattern].

    The weight is a product with one factor per feature: the cover fraction z if the feature is
    absent, or the indicator o (1 if its condition is satisfied, else 0) if it is present. The
    Shapley value of feature i is then (o_i - z_i) times the integral over t in [0, 1] of the
    product of the other factors z + t * (o - z). The integrand is a polynomial, so Gauss-Legendre
    quadrature is exact with only a few nodes.
    """
    delta = satisfied - cover_fraction
    integral = np.zeros(cover_fraction.shape)
    nodes, weights = _QUADRATURES[(len(cover_fraction) - 1) // 2]
    for t, weight in zip((nodes + 1) / 2, weights / 2):
        factors = cover_fraction + t * delta
        integral += weight * factors.prod(axis=0) / factors
    return delta * integral
