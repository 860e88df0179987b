"""Fitted gradient-boosted trees, which are plain arrays and score on the executors a batch at a time."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass, replace
from functools import reduce
from typing import Any, ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, posexplode_outer

from shiftguard.functions.features import with_model_inputs
from shiftguard.models.preprocessing import Preprocessor
from shiftguard.models.split_grid import CELL_DTYPE, NO_SPLIT, SplitGrid
from shiftguard.models.trees import NODE_SCHEMA
from shiftguard.runtime import create_local_df
from shiftguard.schema import SCORE
from shiftguard.sources.location import Location

# Number of (row, tree) pairs routed per batch; small enough to fit in the CPU cache.
_PATHS_PER_BATCH = 1 << 15
# Maximum combined depth of the trees that share a single leaf lookup.
_LEVELS_PER_STEP = 12


@dataclass(frozen=True, eq=False)
class Trees:
    """An ensemble with one row per tree: internal node ``splits`` and ``gains``, and leaf ``values`` and ``weights``."""

    splits: np.ndarray
    gains: np.ndarray
    values: np.ndarray
    weights: np.ndarray

    @classmethod
    def blank(cls, n_trees: int, depth: int) -> Trees:
        """Create trees with no splits and all-zero leaf values."""
        internal_shape = (n_trees, 2**depth - 1)
        leaf_shape = (n_trees, 2**depth)
        return cls(
            np.full(internal_shape, NO_SPLIT, CELL_DTYPE),
            np.zeros(internal_shape),
            np.zeros(leaf_shape),
            np.zeros(leaf_shape),
        )

    def __len__(self) -> int:
        return len(self.splits)

    def __getitem__(self, key: slice) -> Trees:
        return Trees(*(array[key] for array in vars(self).values()))

    def __add__(self, other: Trees) -> Trees:
        return Trees(
            *map(np.concatenate, zip(vars(self).values(), vars(other).values()))
        )

    @property
    def depth(self) -> int:
        """The number of split levels in each tree."""
        return self.splits.shape[1].bit_length()

    def log_odds(self, grid: SplitGrid, bins: np.ndarray) -> np.ndarray:
        """Return each row's log-odds: the sum of its leaf values across all trees."""
        total = np.zeros(bins.shape[1])
        n_rows = bins.shape[1]
        trees_per_lookup = max(
            min(_LEVELS_PER_STEP, n_rows.bit_length() - 2) // self.depth, 1
        )
        step = trees_per_lookup * (
            _PATHS_PER_BATCH // max(n_rows * trees_per_lookup, 1) + 1
        )
        for start in range(0, len(self), step):
            values, leaves = self.values[start : start + step], grid.route(
                self.splits[start : start + step], bins
            )
            for span in (
                slice(offset, offset + trees_per_lookup)
                for offset in range(0, len(leaves), trees_per_lookup)
            ):
                flat_indices = reduce(
                    lambda acc, leaf: acc * 2**self.depth + leaf,
                    leaves[span].astype(CELL_DTYPE),
                )
                total += reduce(np.add.outer, values[span]).take(flat_indices)
        return total

    def scores(self, grid: SplitGrid, features: np.ndarray) -> np.ndarray:
        """Return predicted probabilities for a (rows, terms) feature matrix."""
        return sigmoid(self.log_odds(grid, grid.cells(features)))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities with the logistic function."""
    return 1 / (1 + np.exp(-log_odds.clip(-700, 700)))


def term_matrix(features: pa.Array, grid: SplitGrid) -> np.ndarray:
    """Convert an Arrow column of feature arrays to a (rows, terms) matrix."""
    return features.flatten().to_numpy().reshape(-1, grid.n_terms)


@dataclass(frozen=True)
class BoostedModel:
    """A tree ensemble whose leaf values sum to log-odds, with the preprocessor and grid that its splits refer to."""

    kind: ClassVar[str] = "boosted"
    scale: ClassVar[str] = "log_odds"

    preprocessor: Preprocessor
    grid: SplitGrid
    trees: Trees

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``review_score`` column."""
        grid, trees = self.grid, self.trees

        @arrow_udf("double")
        def boosted_score(features: pa.Array) -> pa.Array:
            return pa.array(trees.scores(grid, term_matrix(features, grid)))

        return with_model_inputs(df).select(
            *df.columns, boosted_score(self.preprocessor.values).alias(SCORE)
        )

    def first_trees(self, n_trees: int) -> BoostedModel:
        """Return the model truncated to its first ``n_trees`` trees, as if training had stopped there."""
        return replace(self, trees=self.trees[:n_trees])

    def _node_rows(self, tree: int, node: int, leaves: range) -> Iterator[tuple]:
        """Yield the node rows of a subtree. A node with no split takes the values of its first descendant that has one."""
        current = node
        while len(leaves) > 1 and self.trees.splits[tree, current] == NO_SPLIT:
            current = 2 * current + 2
            leaves = leaves[len(leaves) // 2 :]
        weight = self.trees.weights[tree, leaves].sum()
        mid = len(leaves) // 2
        if not mid:
            yield tree, node, None, None, None, None, None, weight, self.trees.values[
                tree, leaves[0]
            ]
            return
        split = self.trees.splits[tree, current]
        gain = self.trees.gains[tree, current]
        left = 2 * current + 1
        right = 2 * current + 2
        yield tree, node, left, right, self.grid.terms[split], self.grid.threshold(
            split
        ), gain, weight, None
        yield from self._node_rows(tree, left, leaves[:mid])
        yield from self._node_rows(tree, right, leaves[mid:])

    def nodes(self, location: Location) -> DataFrame:
        """Return one row per node, where weight is the Hessian of the loss and gain is the loss reduction."""
        leaves = range(2**self.trees.depth)
        rows = (
            row
            for tree in range(len(self.trees))
            for row in self._node_rows(tree, 0, leaves)
        )
        return create_local_df(location.spark, rows, NODE_SCHEMA)

    def document(self) -> dict[str, Any]:
        """Serialize the model to a dict that :meth:`restore` can load."""
        trees = {name: array.tolist() for name, array in vars(self.trees).items()}
        return {
            "preprocessor": asdict(self.preprocessor),
            "grid": asdict(self.grid),
            "trees": trees,
        }

    @classmethod
    def restore(cls, document: Mapping[str, Any], folder: Location) -> BoostedModel:
        """Deserialize a model from the output of :meth:`document`."""
        arrays = {
            name: np.array(values, CELL_DTYPE if name == "splits" else float)
            for name, values in document["trees"].items()
        }
        return cls(
            Preprocessor.from_document(document["preprocessor"]),
            SplitGrid(**document["grid"]),
            Trees(**arrays),
        )


def score_models(
    models: Mapping[str, BoostedModel], df: DataFrame, name_col: str
) -> DataFrame:
    """Score ``df`` with each named model. The models must share a preprocessor and grid, so rows are binned only once."""
    first_model = next(iter(models.values()))
    ensembles = [model.trees for model in models.values()]
    grid = first_model.grid

    @arrow_udf("array<double>")
    def boosted_scores(features: pa.Array) -> pa.Array:
        bins = grid.cells(term_matrix(features, grid))
        scores = np.column_stack(
            [sigmoid(trees.log_odds(grid, bins)) for trees in ensembles]
        )
        return pa.ListArray.from_arrays(
            np.arange(0, scores.size + 1, len(ensembles), np.int32), scores.ravel()
        )

    scored_df = with_model_inputs(df).select(
        *df.columns, boosted_scores(first_model.preprocessor.values).alias(SCORE)
    )
    exploded_df = scored_df.select(
        *df.columns, posexplode_outer(SCORE).alias(name_col, SCORE)
    )
    return exploded_df.withColumn(name_col, lit(list(models))[col(name_col)])
