"""Feature binning, candidate splits and tree traversal for boosted trees.

Each input feature is discretized into a few bins (*cells*): quantile ranges for a numeric feature, or a bin for
unknown values followed by one per category. Bins are indexed consecutively across all features, and a bin's index
also identifies a split. A numeric split sends that bin and all higher bins right; a categorical split, only that bin.

Trees are complete binary trees, with the children of node i at 2i + 1 and 2i + 2. A node with no useful split holds
:data:`NO_SPLIT`, which sends every row right.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shiftguard.models.preprocessing import Preprocessor
from shiftguard.operators.quantiles import compute_column_quantiles

CELL_DTYPE = np.uint16
NO_SPLIT = 0
NUMERIC_CELLS = 32

# For small trees and many rows, evaluating every node on all rows is faster than looking up each row's current node.
_MAX_SCANNED_NODES = 127
_MIN_ROWS_PER_SCANNED_NODE = 100


class FeatureBundle(NamedTuple):
    """A group of features, with their bin ranges in ``cells`` and each row's combined bin index in ``codes``.

    Aggregating rows by combined index builds the histograms of all bundled features in one pass.
    """

    cells: Sequence[range]
    codes: np.ndarray

    @property
    def size(self) -> int:
        """The number of bin combinations."""
        return math.prod(map(len, self.cells))

    def spread(self, sums: np.ndarray, histogram: np.ndarray) -> None:
        """Marginalize (nodes, combinations) ``sums`` into each feature's slice of a (nodes, bins) ``histogram``."""
        *leading, last = self.cells
        for bin_range in leading:
            sums = sums.reshape(len(histogram), len(bin_range), -1)
            histogram[:, bin_range.start : bin_range.stop], sums = sums.sum(
                axis=2
            ), sums.sum(axis=1)
        histogram[:, last.start : last.stop] = sums


@dataclass(frozen=True)
class SplitGrid:
    """The ascending bin edges (``cuts``) of each numeric term, and the number of terms per categorical feature."""

    cuts: Sequence[Sequence[float]]
    category_sizes: Sequence[int]

    @cached_property
    def _first_cells(self) -> np.ndarray:
        return np.cumsum(
            [
                0,
                *(len(edges) + 1 for edges in self.cuts),
                *(size + 1 for size in self.category_sizes),
            ]
        )

    @property
    def n_cells(self) -> int:
        """The total number of bins across all features."""
        return int(self._first_cells[-1])

    @property
    def n_terms(self) -> int:
        """The number of terms (encoded features) per row."""
        return len(self.cuts) + sum(self.category_sizes)

    @cached_property
    def inputs(self) -> np.ndarray:
        """The index of the input feature tested by each split."""
        return np.repeat(
            np.arange(len(self._first_cells) - 1), np.diff(self._first_cells)
        )

    @cached_property
    def last_to_the_right(self) -> np.ndarray:
        """The highest bin that each split sends right. A split on a feature's first bin sends all its bins right."""
        bins = np.arange(self.n_cells)
        is_category = (self.inputs >= len(self.cuts)) & (
            bins > self._first_cells[self.inputs]
        )
        return np.where(
            is_category, bins, self._first_cells[self.inputs + 1] - 1
        ).astype(CELL_DTYPE)

    @cached_property
    def terms(self) -> np.ndarray:
        """The index of the term that each split compares with a threshold, or -1 for a no-op split."""
        is_split = np.arange(self.n_cells) > self._first_cells[self.inputs]
        is_category = is_split & (self.inputs >= len(self.cuts))
        return np.select(
            [is_category, is_split],
            [len(self.cuts) + is_category.cumsum() - 1, self.inputs],
            -1,
        )

    def threshold(self, split: int) -> float:
        """Return the largest term value that ``split`` sends left."""
        feature = self.inputs[split]
        return (
            self.cuts[feature][split - self._first_cells[feature] - 1]
            if feature < len(self.cuts)
            else 0.5
        )

    def cells(self, term_values: np.ndarray) -> np.ndarray:
        """Convert a (rows, terms) matrix to (features, rows) bin indices."""
        local_bins = [
            np.searchsorted(edges, term_values[:, term])
            for term, edges in enumerate(self.cuts)
        ]
        for end, size in zip(
            len(self.cuts) + np.cumsum(self.category_sizes, dtype=int),
            self.category_sizes,
        ):
            local_bins.append(
                (term_values[:, end - size : end] * np.arange(1, size + 1)).sum(axis=1)
            )
        return (np.array(local_bins) + self._first_cells[:-1, None]).astype(CELL_DTYPE)

    def bundles(self, bins: np.ndarray, limit: int) -> list[FeatureBundle]:
        """Greedily bundle the features in (features, rows) ``bins`` while their combinations stay within ``limit``."""
        ranges = [range(*bounds) for bounds in pairwise(self._first_cells.tolist())]
        groups = []
        for feature in sorted(range(len(ranges)), key=lambda i: -len(ranges[i])):
            eligible = (
                group
                for group in groups
                if math.prod(len(ranges[i]) for i in (*group, feature)) <= limit
            )
            if (group := next(eligible, None)) is None:
                groups.append(group := [])
            group.append(feature)
        bundles = []
        # Put the feature with the most bins on the last axis, where the bundle's sums are contiguous.
        for first, *others in map(reversed, groups):
            codes = bins[first] - ranges[first].start
            for feature in others:
                codes = codes * len(ranges[feature]) + (
                    bins[feature] - ranges[feature].start
                )
            bundles.append(
                FeatureBundle([ranges[feature] for feature in (first, *others)], codes)
            )
        return bundles

    def _sweep(
        self, splits: list[int], bins: np.ndarray, node: int, leaves_per_child: int
    ) -> np.ndarray:
        """Return each row's leaf index within the subtree rooted at ``node``, as ``uint8``."""
        split = splits[node]
        row_bins = bins[self.inputs[split]]
        goes_right = (
            row_bins == split
            if self.last_to_the_right[split] == split
            else row_bins >= split
        ).view(np.uint8)
        if leaves_per_child == 1:
            return goes_right
        left, right = (
            self._sweep(splits, bins, 2 * node + side, leaves_per_child // 2)
            for side in (1, 2)
        )
        return left + goes_right * (right + leaves_per_child - left)

    def route(self, splits: np.ndarray, bins: np.ndarray) -> np.ndarray:
        """Route rows through (trees, nodes) ``splits`` and return (trees, rows) leaf indices, counted from the left."""
        (n_trees, n_nodes), n_rows = splits.shape, bins.shape[1]
        if not n_nodes:
            return np.zeros((n_trees, n_rows), np.uint8)
        if n_nodes <= min(_MAX_SCANNED_NODES, n_rows // _MIN_ROWS_PER_SCANNED_NODE):
            return np.array(
                [
                    self._sweep(tree, bins, 0, (n_nodes + 1) // 2)
                    for tree in splits.tolist()
                ],
                np.uint8,
            )
        roots = np.arange(n_trees)[:, None] * n_nodes
        rows = np.arange(n_rows)
        lower_bounds = splits.ravel()
        offsets = self.inputs[lower_bounds] * n_rows
        spans = self.last_to_the_right[lower_bounds] - lower_bounds
        nodes = np.zeros((n_trees, n_rows), np.intp)
        for _ in range(n_nodes.bit_length()):
            flat_index = roots + nodes
            # The subtraction is unsigned, so a bin below the lower bound wraps around and also goes left.
            goes_right = (
                bins.take(offsets[flat_index] + rows) - lower_bounds[flat_index]
                <= spans[flat_index]
            )
            nodes += nodes + 1 + goes_right
        return nodes - n_nodes


def fit_split_grid(
    preprocessor: Preprocessor, matrix: DataFrame, n_bins: int = NUMERIC_CELLS
) -> SplitGrid:
    """Bin each numeric term at exact quantiles over all rows of ``matrix``, with a separate bin for its minimum."""
    levels = [Fraction(step, n_bins) for step in range(n_bins + 1)]
    terms = [col("terms")[term] for term in range(len(preprocessor.numeric))]
    edges = (
        [
            sorted({*qs[:-1]} - {*qs[-1:]})
            for qs in compute_column_quantiles(matrix, terms, levels)
        ]
        if terms
        else []
    )
    return SplitGrid(
        edges, list(Counter(term.feature for term in preprocessor.categories).values())
    )
