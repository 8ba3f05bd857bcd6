"""K-means that runs multiple initializations (starts), for one or more k, in shared data passes.

MLlib's ``KMeans`` accepts neither initial centres nor a number of starts, and ten separate fits
would scan the data ten times per iteration. Here each iteration is a single aggregation grouped by
start and cluster, which returns only a few rows.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from creditloom.execution import checkpoint_to_storage
from creditloom.functions.expressions import constant
from creditloom.functions.numbers import rounded_sort_key
from creditloom.operators.sampling import DEFAULT_SEED

TOLERANCE = 1e-4
MAX_ITERATIONS = 300


@dataclass(frozen=True)
class Clustering:
    """Final iteration of one start: each cluster's centre, mean, size and sum of squared errors."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    squared_errors: np.ndarray
    iterations: int

    def renumbered(self) -> "Clustering":
        """Return the clusters sorted by centre, so numbering is independent of initialization."""
        order = np.lexsort(self.centres.round(9).T[::-1])
        per_cluster = (self.centres, self.means, self.sizes, self.squared_errors)
        return Clustering(*(values[order] for values in per_cluster), self.iterations)


def assign_clusters(
    points: DataFrame, feature_cols: Sequence[str], centres: Sequence
) -> DataFrame:
    """Add the nearest centre's ``cluster_no`` (lowest on ties) and its ``squared_distance``."""
    centres_lit = constant(np.asarray(centres, float).tolist(), "array<array<double>>")
    distances = _squared_distances(feature_cols, centres_lit, max(len(centres), 1))
    return points.withColumns(_nearest_cluster_columns(distances))


def run_lloyd(
    points: DataFrame,
    feature_cols: Sequence[str],
    starts: Sequence[Sequence],
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> list[Clustering]:
    """Run Lloyd's algorithm from each set of initial centres in ``starts``.

    A start converges when the sum of its squared centre shifts is at most ``tolerance``. Empty
    clusters keep their previous centre. ``points`` should be materialized.
    """
    active_starts = {
        start_no: np.asarray(centres, float) for start_no, centres in enumerate(starts)
    }
    compute_stats = _make_cluster_stats_fn(points, feature_cols, max(map(len, starts)))
    results = {}
    for iteration in range(1, max_iterations + 1):
        if not active_starts:
            break
        for start_no, centres in active_starts.items():
            sizes = np.zeros(len(centres), int)
            errors = np.zeros(len(centres))
            results[start_no] = Clustering(
                centres, centres.copy(), sizes, errors, iteration
            )
        for start_no, idx, size, error, *mean in compute_stats(active_starts):
            result = results[start_no]
            result.means[idx], result.sizes[idx], result.squared_errors[idx] = (
                mean,
                size,
                error,
            )
        active_starts = {
            start_no: results[start_no].means
            for start_no, centres in active_starts.items()
            if np.square(results[start_no].means - centres).sum() > tolerance
        }
    return list(results.values())


def fit_kmeans(
    points: DataFrame,
    feature_cols: Sequence[str],
    k_values: Iterable[int],
    starts: int = 10,
    seed: int = DEFAULT_SEED,
) -> dict[int, Clustering]:
    """Fit k-means for each k and return the lowest-error result of ``starts`` initializations.

    Each start is initialized from the data and fitted on the full dataset, in passes shared by all
    starts. A result has fewer than k clusters if there are too few distinct points, and does not
    depend on the other values of k. Empty input returns an empty dict.
    """
    k_values = list(k_values)
    if min(k_values) < 1:
        raise ValueError("The number of clusters must be at least 1.")
    initial_centres = _init_kmeans_plus_plus(
        points, feature_cols, max(k_values), starts, seed
    )
    if not initial_centres[0]:
        return {}
    trials = [(k, centres[:k]) for k, centres in product(k_values, initial_centres)]
    best: dict[int, Clustering] = {}
    for (k, _), trial in zip(
        trials, run_lloyd(points, feature_cols, [centres for _, centres in trials])
    ):
        # A later start must improve by more than the floating-point error of a distributed sum.
        if k not in best or trial.squared_errors.sum() < best[
            k
        ].squared_errors.sum() * (1 - 1e-9):
            best[k] = trial
    return {k: result.renumbered() for k, result in best.items()}


def _squared_distances(
    feature_cols: Sequence[str], centres: Column, max_k: int
) -> Column:
    """Return an array of a point's squared distances to up to ``max_k`` centres."""

    def squared_distance_to(cluster_no: int) -> Column:
        centre = F.get(centres, cluster_no)
        diffs = [F.col(name) - centre[i] for i, name in enumerate(feature_cols)]
        return reduce(add, (diff * diff for diff in diffs))

    return F.array(*map(squared_distance_to, range(max_k)))


def _nearest_cluster_columns(distances: Column) -> dict[str, Column]:
    min_distance = F.array_min(distances)
    position = F.array_position(distances, min_distance)
    return {"cluster_no": (position - 1).cast("int"), "squared_distance": min_distance}


def _make_cluster_stats_fn(
    points: DataFrame, feature_cols: Sequence[str], max_k: int
) -> Callable[[dict[int, np.ndarray]], list[Row]]:
    """Build a function that collects the size, squared error and mean per start and cluster."""
    distances = _squared_distances(feature_cols, F.col("centres"), max_k)
    nearest_cols = _nearest_cluster_columns(F.col("distances"))
    agg_exprs = [F.count("*"), F.sum("squared_distance"), *map(F.avg, feature_cols)]

    def compute_stats(starts: dict[int, np.ndarray]) -> list[Row]:
        exploded_df = points.select(*feature_cols, _explode_starts(starts))
        assigned_df = exploded_df.withColumn("distances", distances).withColumns(
            nearest_cols
        )
        return assigned_df.groupBy("start_no", "cluster_no").agg(*agg_exprs).collect()

    return compute_stats


def _explode_starts(starts: Mapping[int, Sequence]) -> Column:
    """Return a generator column that emits one ``start_no`` and ``centres`` row per start."""
    records = [
        {"start_no": i, "centres": np.asarray(centres).tolist()}
        for i, centres in starts.items()
    ]
    data_type = "array<struct<start_no: int, centres: array<array<double>>>>"
    return F.inline(constant(records, data_type))


def _init_kmeans_plus_plus(
    points: DataFrame, feature_cols: Sequence[str], k: int, starts: int, seed: int
) -> list[list[list[float]]]:
    """Sample up to ``k`` distinct initial centres per start with k-means++, one per pass.

    Each pass does weighted sampling by picking the point with the smallest ratio of an exponential
    variate to its weight: its row count times its squared distance to the nearest chosen centre.
    The variates are derived from coordinate hashes, so the result is independent of row order.
    """
    point_counts = checkpoint_to_storage(points.groupBy(*feature_cols).count())
    hash_keys = [rounded_sort_key(F.col(name), 6) for name in feature_cols]
    centres_by_start = {start_no: [] for start_no in range(starts)}
    for centre_no in range(k):
        hashed = F.xxhash64(
            constant([seed, centre_no], "array<bigint>"), "start_no", *hash_keys
        )
        variate = -F.log((F.shiftrightunsigned(hashed, 12) + 0.5) / 2.0**52)
        min_distance = F.array_min(
            _squared_distances(feature_cols, F.col("centres"), k)
        )
        weight = F.col("count") * F.coalesce(min_distance, F.lit(1.0))
        grouped = point_counts.select("*", _explode_starts(centres_by_start)).groupBy(
            "start_no"
        )
        sampled_df = grouped.agg(
            *(F.min_by(name, F.try_divide(variate, weight)) for name in feature_cols)
        )
        for start_no, *point in sampled_df.collect():
            if None not in point:
                centres_by_start[start_no].append(point)
    return list(centres_by_start.values())
