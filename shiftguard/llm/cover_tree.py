"""A cover tree over integer points that assigns whole subtrees to the nearest of a small set of centroids.

A node consists of a *center* point and the points it covers. Its children use a radius smaller by a factor of
sqrt(2), are separated by more than that radius, and include the center itself. A node's points are stored
contiguously, so their sum is the difference of two prefix sums (Lang and Schubert, "Accelerating k-Means Clustering
with Cover Trees", 2023). Construction and search are both vectorized across all nodes of a level.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from shiftguard.llm.arrays import (
    find_equal_runs,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)

_MAX_CHILDREN = 32
_MAX_LEAF_POINTS = 4
# Square roots are inexact, so a centroid is only pruned if it exceeds the bound by more than the rounding error.
_ROUNDING_MARGIN = 1 + 1e-12


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the exact row-wise squared Euclidean distances between integer ``points`` and ``others``."""
    diffs = points - others
    return np.einsum("ij,ij->i", diffs, diffs)


def _assign_child_centers(
    points: np.ndarray, sizes: np.ndarray, squared_child_radii: np.ndarray
) -> np.ndarray:
    """Assign each point of consecutive nodes to a child center within its node's ``squared_child_radii`` limit.

    In high dimensions nearly every point would need its own child, so points still uncovered after ``_MAX_CHILDREN``
    children are assigned to the nearest one. Radii are measured afterwards, which keeps searches exact.
    """
    node_ids = lengths_to_segment_ids(sizes)
    uncovered = np.arange(len(points))
    centers = np.zeros(len(points), np.int64)
    min_distances = np.full(len(points), np.iinfo(np.int64).max)
    for _ in range(_MAX_CHILDREN):
        if not len(uncovered):
            break
        run_starts, counts = find_equal_runs(node_ids[uncovered])
        new_centers = np.repeat(uncovered[run_starts], counts)
        distances = squared_distances(points[uncovered], points[new_centers])
        is_closer = distances < min_distances[uncovered]
        centers[uncovered[is_closer]], min_distances[uncovered[is_closer]] = (
            new_centers[is_closer],
            distances[is_closer],
        )
        uncovered = uncovered[distances > squared_child_radii[node_ids[uncovered]]]
    return centers


@dataclass(frozen=True)
class CoverTree:
    """A cover tree holding ``points`` in tree order, their original indices in ``rows``, and nodes in level order.

    A node covers ``sizes`` points, beginning with its center at ``starts``. Leaves have radius 0 and hold only
    duplicates of one point.
    """

    points: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    squared_radii: np.ndarray
    n_children: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> CoverTree:
        """Build a tree from a non-empty array of points."""
        rows, levels = np.arange(len(points)), []
        starts = np.array([0])
        sizes = np.array([len(points)])
        while len(starts):
            distances = squared_distances(
                points[rows[concat_ranges(starts, sizes)]],
                points[np.repeat(rows[starts], sizes)],
            )
            squared_radii = np.maximum.reduceat(
                distances, lengths_to_offsets(sizes)[:-1]
            )
            split_sizes = np.where(squared_radii > 0, sizes, 0)
            positions = concat_ranges(starts, split_sizes)
            centers = _assign_child_centers(
                points[rows[positions]],
                split_sizes,
                np.where(sizes > _MAX_LEAF_POINTS, squared_radii // 2, 0),
            )
            child_order = np.lexsort((centers != np.arange(len(centers)), centers))
            rows[positions] = rows[positions[child_order]]
            child_starts, child_sizes = find_equal_runs(centers[child_order])
            levels.append(
                (
                    starts,
                    sizes,
                    squared_radii,
                    np.bincount(
                        lengths_to_segment_ids(split_sizes)[child_starts],
                        minlength=len(starts),
                    ),
                )
            )
            starts = positions[child_starts]
            sizes = child_sizes
        return cls(points[rows], rows, *map(np.concatenate, zip(*levels)))

    @cached_property
    def _cumulative_sums(self) -> np.ndarray:
        return np.cumulative_sum(self.points, axis=0, include_initial=True)

    def assign_subtrees(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return nodes that partition the points, and the centroid nearest to all points of each (the first on ties).

        By the triangle inequality, a centroid more than two radii further from a node's center than the nearest
        centroid cannot be nearest to any of its points, so it is pruned. The search only descends into nodes that
        have several candidates left.
        """
        first_children = 1 + lengths_to_offsets(self.n_children)
        resolved_nodes = []
        labels = []
        nodes = np.array([0])
        counts = np.array([len(centroids)])
        candidates = np.arange(len(centroids))
        while len(nodes):
            node_idx = lengths_to_segment_ids(counts)
            radii = np.sqrt(self.squared_radii[nodes])
            distances = squared_distances(
                self.points[self.starts[nodes[node_idx]]], centroids[candidates]
            )
            min_distances = np.minimum.reduceat(
                distances, lengths_to_offsets(counts)[:-1]
            )
            within_bound = (
                np.sqrt(distances)
                <= ((np.sqrt(min_distances) + 2 * radii) * _ROUNDING_MARGIN)[node_idx]
            )
            keep_mask = np.where(
                radii[node_idx] > 0, within_bound, distances == min_distances[node_idx]
            )
            candidates = candidates[keep_mask]
            counts = np.bincount(node_idx[keep_mask])
            offsets = lengths_to_offsets(counts)[:-1]
            is_resolved = (counts == 1) | (radii == 0)
            resolved_nodes.append(nodes[is_resolved])
            labels.append(candidates[offsets[is_resolved]])

            n_children = np.where(is_resolved, 0, self.n_children[nodes])
            nodes = concat_ranges(first_children[nodes], n_children)
            counts = np.repeat(counts, n_children)
            candidates = candidates[
                concat_ranges(np.repeat(offsets, n_children), counts)
            ]
        return np.concatenate(resolved_nodes), np.concatenate(labels)

    def entry_totals(self, centroids: np.ndarray) -> np.ndarray:
        """Return the count and then the sum of the points nearest to each centroid, without visiting each point."""
        nodes, labels = self.assign_subtrees(centroids)
        starts = self.starts[nodes]
        sizes = self.sizes[nodes]
        sums = self._cumulative_sums[starts + sizes] - self._cumulative_sums[starts]
        totals = np.zeros((len(centroids), 1 + centroids.shape[1]), np.int64)
        np.add.at(totals, labels, np.column_stack((sizes, sums)))
        return totals

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each point's nearest centroid and the squared distance to it, in the original order."""
        nodes, labels = self.assign_subtrees(centroids)
        positions = concat_ranges(self.starts[nodes], self.sizes[nodes])
        labels = np.repeat(labels, self.sizes[nodes])
        original_order = np.argsort(self.rows[positions])
        return (
            labels[original_order],
            squared_distances(self.points[positions], centroids[labels])[
                original_order
            ],
        )
