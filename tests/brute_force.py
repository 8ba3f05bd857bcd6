"""Brute-force reference implementations of model fitting, metrics and SHAP, for small inputs."""

import math

import numpy as np

from creditloom.models.kernels import Tree


def roc_auc(labels, scores) -> float:
    """Return the fraction of (positive, negative) pairs ranked correctly, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return float((np.sign(score_diffs).mean() + 1) / 2)


def sigmoid(margin):
    """Apply the logistic function."""
    return np.exp(-np.logaddexp(0, -margin))


def logistic_objective(features, labels, weights, intercept, coefficients) -> float:
    """Return the weighted log loss plus an L2 penalty of half the sum of squared coefficients."""
    margin = intercept + features @ coefficients
    return (
        weights @ (np.logaddexp(0, margin) - labels * margin)
        + coefficients @ coefficients / 2
    )


def fit_logistic(features, labels, weights):
    """Minimize ``logistic_objective`` by Newton's method; return the intercept and coefficients."""
    design = np.column_stack([np.ones(len(features)), features])
    penalty = np.diag([0.0] + [1.0] * features.shape[1])
    solution = np.zeros(design.shape[1])
    for _ in range(50):
        p = sigmoid(design @ solution)
        gradient = design.T @ (weights * (p - labels)) + penalty @ solution
        solution -= np.linalg.solve(
            (design.T * weights * p * (1 - p)) @ design + penalty, gradient
        )
    return solution[0], solution[1:]


def squared_distances(points, centroids):
    """Return the squared Euclidean distance from every point to every centroid."""
    return np.square(points[:, None] - np.asarray(centroids)).sum(axis=2)


def lloyd(points, centroids, tolerance=1e-4):
    """Run Lloyd's k-means algorithm and return the final centroids and the iteration count."""
    centroids = np.array(centroids, float)
    for iteration in range(1, 301):
        assignments = squared_distances(points, centroids).argmin(axis=1)
        previous = centroids.copy()
        for cluster in set(assignments):
            centroids[cluster] = points[assignments == cluster].mean(axis=0)
        if np.square(centroids - previous).sum() <= tolerance:
            break
    return centroids, iteration


def best_kmeans_sse(points, k, n_init=10) -> float:
    """Return the lowest sum of squared errors over ``n_init`` randomly initialized k-means runs."""
    rng = np.random.default_rng(1)
    fits = (
        lloyd(points, rng.choice(points, k, replace=False), 0)[0] for _ in range(n_init)
    )
    return min(
        squared_distances(points, centroids).min(axis=1).sum() for centroids in fits
    )


def all_subsets(n_features):
    """Return a boolean mask for every feature subset; row i holds the bits of i."""
    return (np.arange(2**n_features)[:, None] >> np.arange(n_features)) & 1 == 1


def tree_coalition_values(tree: Tree, row, subsets, node=0):
    """Return the tree's expected output for each subset when only its features are known."""
    left = tree.left_child[node]
    right = tree.right_child[node]
    if left < 0:
        return np.full(len(subsets), tree.leaf_value[node])
    low, high = (
        tree_coalition_values(tree, row, subsets, child) for child in (left, right)
    )
    branch_values = (
        low if row[tree.split_feature[node]] <= tree.threshold[node] else high
    )
    weighted_mean = (tree.cover[left] * low + tree.cover[right] * high) / tree.cover[
        node
    ]
    return np.where(subsets[:, tree.split_feature[node]], branch_values, weighted_mean)


def shapley_values(coalition_values, subsets):
    """Compute exact Shapley values from the value of every coalition."""
    n_features = subsets.shape[1]
    weights = np.array(
        [
            1 / (n_features * math.comb(n_features - 1, size))
            for size in range(n_features)
        ]
    )
    values = []
    for feature in range(n_features):
        without_feature = np.flatnonzero(~subsets[:, feature])
        marginals = (
            coalition_values[without_feature + 2**feature]
            - coalition_values[without_feature]
        )
        values.append(weights[subsets[without_feature].sum(axis=1)] @ marginals)
    return np.array(values)


def random_tree(rng, n_features, max_depth) -> Tree:
    """Build a random unbalanced tree whose paths can split on the same feature more than once."""
    nodes = []

    def build_subtree(cover, remaining_depth):
        index = len(nodes)
        nodes.append([-1, 0.0, -1, -1, rng.random(), cover])
        if remaining_depth and (remaining_depth == max_depth or rng.random() < 0.9):
            left_frac = rng.uniform(0.05, 0.95)
            children = [
                build_subtree(cover * frac, remaining_depth - 1)
                for frac in (left_frac, 1 - left_frac)
            ]
            nodes[index][:5] = [
                rng.integers(n_features),
                rng.integers(-2, 3) / 2,
                *children,
                0.0,
            ]
        return index

    build_subtree(100.0, max_depth)
    return Tree(*map(np.array, zip(*nodes)))
