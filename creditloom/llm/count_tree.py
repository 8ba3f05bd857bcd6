"""An R-tree index over count vectors, used for the Jaccard similarity join within one tile.

Shingles are hashed into groups, and each set is represented by its vector of counts per group. The
sum of the element-wise minima of two vectors is an upper bound on the sets' overlap. The same sum
against the upper corner of a node's bounding box bounds every set under that node, so a search can
prune the whole subtree.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from creditloom.llm import arrays

FANOUT = 16


class TreeLevel(NamedTuple):
    """One level of the tree; node ``i`` has up to ``FANOUT`` children, starting at ``i * FANOUT``."""

    upper_counts: np.ndarray
    least_sizes: np.ndarray
    most_shared: np.ndarray


class SimilarityLinks(NamedTuple):
    """Verified pairs of set indices with their similarity, and each set's component root."""

    lefts: list[int]
    rights: list[int]
    similarities: list[float]
    roots: np.ndarray


class CountTree:
    """A packed R-tree. ``max_overlaps`` bounds each set's overlap with any other set, if known."""

    def __init__(self, counts: np.ndarray, max_overlaps: np.ndarray) -> None:
        sizes = counts.sum(axis=1)
        self.order = _compute_packing_order(
            np.column_stack([sizes, counts]), np.arange(len(sizes))
        )
        self.levels = [
            TreeLevel(counts[self.order], sizes[self.order], max_overlaps[self.order])
        ]
        while len((children := self.levels[-1]).least_sizes) > FANOUT:
            starts = np.arange(0, len(children.least_sizes), FANOUT)
            reducers = (np.maximum, np.minimum, np.maximum)
            self.levels.append(
                TreeLevel(*(f.reduceat(x, starts) for f, x in zip(reducers, children)))
            )

    def candidates(
        self, counts: np.ndarray, max_overlap: int, threshold: Fraction
    ) -> np.ndarray:
        """Return the indices of sets whose similarity to the query could reach ``threshold``."""
        size, nodes = counts.sum(), np.zeros(1, np.int64)
        for level in reversed(self.levels):
            nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            nodes = nodes[nodes < len(level.least_sizes)]
            overlaps = np.minimum(level.upper_counts[nodes], counts).sum(axis=1)
            overlaps = np.minimum(
                overlaps, np.minimum(level.most_shared[nodes], max_overlap)
            )
            unions = size + np.maximum(level.least_sizes[nodes] - overlaps, 0)
            nodes = nodes[_meets_threshold(overlaps, unions, threshold)]
        return self.order[nodes]


def build_count_vectors(
    hashes: np.ndarray, offsets: np.ndarray, groups: int
) -> np.ndarray:
    """Count the hashes per group for each set in a ragged array."""
    flat_indices = arrays.offsets_to_segment_ids(offsets) * groups + (
        (hashes >> 32) % groups
    ).view(np.int64)
    counts = np.bincount(flat_indices, minlength=(len(offsets) - 1) * groups)
    return counts.reshape(-1, groups).astype(np.int32)


def link_similar_sets(
    hashes: np.ndarray,
    offsets: np.ndarray,
    max_overlaps: np.ndarray,
    probes: np.ndarray,
    threshold: Fraction,
    groups: int,
) -> SimilarityLinks:
    """Return enough links to put each probe in the same component as every set similar to it.

    A component's root is its lowest set index. Pairs that are already connected are not verified,
    so n duplicates take n comparisons.
    """
    sizes = np.diff(offsets)
    counts = build_count_vectors(hashes, offsets, groups)
    tree = CountTree(counts, max_overlaps)
    unique_hashes, token_ids = np.unique(hashes, return_inverse=True)
    in_probe = np.zeros(len(unique_hashes), np.int64)
    links = lefts, rights, similarities, roots = SimilarityLinks(
        [], [], [], np.arange(len(sizes))
    )
    for probe in probes.tolist():
        candidates = tree.candidates(counts[probe], max_overlaps[probe], threshold)
        candidates = candidates[roots[candidates] != roots[probe]]
        if not len(candidates):
            continue
        probe_tokens = token_ids[offsets[probe] : offsets[probe + 1]]
        in_probe[probe_tokens] = 1
        is_common = in_probe[
            token_ids[arrays.concat_ranges(offsets[candidates], sizes[candidates])]
        ]
        in_probe[probe_tokens] = 0
        overlaps = arrays.segment_sums(
            is_common, arrays.sizes_to_offsets(sizes[candidates])
        )
        unions = sizes[probe] + sizes[candidates] - overlaps
        matches = np.flatnonzero(_meets_threshold(overlaps, unions, threshold))
        merged_roots, first_indices = np.unique(
            roots[candidates[matches]], return_index=True
        )
        lefts.extend([probe] * len(merged_roots))
        rights.extend(candidates[matches[first_indices]].tolist())
        similarities.extend((overlaps / unions)[matches[first_indices]].tolist())
        merged_roots = np.append(merged_roots, roots[probe])
        roots[np.isin(roots, merged_roots)] = merged_roots.min()
    return links


def _meets_threshold(
    overlaps: np.ndarray, unions: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return overlaps * threshold.denominator >= unions * threshold.numerator


def _compute_packing_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points by recursively splitting along the widest axis, always at a node boundary."""
    if len(indices) <= FANOUT:
        return indices
    subset = points[indices]
    sorted_indices = indices[
        np.argsort(subset[:, np.ptp(subset, axis=0).argmax()], kind="stable")
    ]
    halves = np.split(sorted_indices, [1 << (len(indices) - 1).bit_length() - 1])
    return np.concatenate([_compute_packing_order(points, half) for half in halves])
