"""A fitted random forest stored as one flat array per tree, cheap to broadcast and score even with millions of nodes.

Nodes are stored in breadth-first order, so the children of the n-th split (zero-based) are at indices 2n + 1 and 2n + 2.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any, ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from shiftguard.functions.features import with_model_inputs
from shiftguard.models.boosted import term_matrix
from shiftguard.models.preprocessing import Preprocessor
from shiftguard.models.split_grid import NUMERIC_CELLS, SplitGrid
from shiftguard.models.trees import ENSEMBLE_FOLDER, NODE_SCHEMA
from shiftguard.runtime import create_local_df
from shiftguard.schema import SCORE
from shiftguard.sources.location import Location

# A row goes left if its bin for ``term`` is at most ``cut``. ``counts`` holds the sampled negative and positive counts.
NODE_DTYPE = np.dtype([("term", "<i4"), ("cut", "u1"), ("counts", "<i8", 2)])
LEAF = -1
TREE_SCHEMA = "tree int, nodes binary"

_LEVELS_PER_PASS = 4


def bin_term_values(term_values: pa.Array, grid: SplitGrid) -> np.ndarray:
    """Return the (rows, terms) bin matrix: the number of cuts below a numeric value, or a category's 0/1 indicator."""
    values = term_matrix(term_values, grid)
    bins = (values > 0.5).view(np.uint8)
    for term, cuts in enumerate(grid.cuts):
        bins[:, term] = np.searchsorted(cuts, values[:, term])
    return bins


def get_left_child_indices(nodes: np.ndarray) -> np.ndarray:
    """Return each node's left child index, or its own index for a leaf. The right child directly follows the left."""
    is_split = nodes["term"] != LEAF
    return np.where(is_split, 2 * is_split.cumsum() - 1, np.arange(len(nodes)))


def find_leaf_indices(nodes: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Traverse the tree and return the index in ``nodes`` of the leaf reached by each row of ``bins``."""
    is_split = nodes["term"] != LEAF
    left = get_left_child_indices(nodes)
    terms = nodes["term"].astype(np.intp) * is_split
    cuts = np.where(is_split, nodes["cut"], NUMERIC_CELLS)
    node_indices = np.zeros(len(bins), np.intp)
    active_rows = np.arange(len(bins))
    while len(active_rows):
        current = node_indices.take(active_rows)
        row_offsets = active_rows * bins.shape[1]
        for _ in range(min(_LEVELS_PER_PASS, len(nodes) // 2)):
            current = left.take(current) + (
                bins.take(row_offsets + terms.take(current)) > cuts.take(current)
            )
        node_indices[active_rows] = current
        active_rows = active_rows.compress(is_split.take(current))
    return node_indices


def get_split_thresholds(nodes: np.ndarray, grid: SplitGrid) -> np.ndarray:
    """Return each node's split threshold (the largest value that goes left), or infinity for a leaf."""
    thresholds = np.full((grid.n_terms, NUMERIC_CELLS), 0.5)
    for term, cuts in enumerate(grid.cuts):
        thresholds[term, : len(cuts)] = cuts
    return np.where(
        nodes["term"] == LEAF, np.inf, thresholds[nodes["term"], nodes["cut"]]
    )


def compute_positive_fractions(
    nodes: np.ndarray, class_weights: Sequence[float]
) -> np.ndarray:
    """Return the weighted fraction of positives in each node, or 0 if the tree sampled no rows."""
    negatives, positives = (
        nodes["counts"][:, label] * weight for label, weight in enumerate(class_weights)
    )
    return np.divide(
        positives, negatives + positives, out=np.zeros(len(nodes)), where=positives > 0
    )


@dataclass(frozen=True, eq=False)
class PackedForest:
    """A random forest that averages its trees' positive fractions, using the (negative, positive) class ``weights``."""

    kind: ClassVar[str] = "packed_trees"
    scale: ClassVar[str] = "score"

    preprocessor: Preprocessor
    grid: SplitGrid
    weights: Sequence[float]
    trees: Sequence[np.ndarray]

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``review_score`` column."""
        grid = self.grid
        weights = self.weights
        trees = df.sparkSession.sparkContext.broadcast(self.trees)

        @arrow_udf("double")
        def forest_score(term_values: pa.Array) -> pa.Array:
            bins = bin_term_values(term_values, grid)
            tree_scores = (
                compute_positive_fractions(nodes, weights).take(
                    find_leaf_indices(nodes, bins)
                )
                for nodes in trees.value
            )
            return pa.array(sum(tree_scores) / len(trees.value))

        return with_model_inputs(df).select(
            *df.columns, forest_score(self.preprocessor.values).alias(SCORE)
        )

    def first_trees(self, n_trees: int) -> PackedForest:
        """Return a forest of the first ``n_trees`` trees, equivalent to training with that many."""
        return replace(self, trees=self.trees[:n_trees])

    def nodes(self, model_location: Location) -> DataFrame:
        """Return one row per node of the forest at ``model_location``. Gain is the decrease in weighted Gini impurity."""
        grid = self.grid
        weights = self.weights
        n_trees = len(self.trees)

        def unpack_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                nodes = np.frombuffer(row["nodes"], NODE_DTYPE)
                is_leaf, left = nodes["term"] == LEAF, get_left_child_indices(
                    nodes
                ).astype(np.int32)
                right = left + ~is_leaf
                weight = nodes["counts"] @ weights
                positive_fractions = compute_positive_fractions(nodes, weights)
                impurity = 2 * weight * positive_fractions * (1 - positive_fractions)
                split_columns = {
                    "left": left,
                    "right": right,
                    "term": nodes["term"].copy(),
                    "threshold": get_split_thresholds(nodes, grid),
                    "gain": (impurity - impurity[left] - impurity[right]).clip(0),
                }
                yield pa.record_batch(
                    {
                        "tree": np.full(len(nodes), row["tree"], np.int32),
                        "node": np.arange(len(nodes), dtype=np.int32),
                        **{
                            name: pa.array(values, mask=is_leaf)
                            for name, values in split_columns.items()
                        },
                        "weight": weight,
                        "value": pa.array(positive_fractions / n_trees, mask=~is_leaf),
                    }
                )

        return (
            (model_location.current() / ENSEMBLE_FOLDER)
            .read_table(TREE_SCHEMA)
            .mapInArrow(unpack_nodes, NODE_SCHEMA)
        )

    def document(self) -> dict[str, Any]:
        """Return the metadata :meth:`restore` needs besides the saved trees, plus a hash that identifies this fit."""
        digest = hashlib.sha256()
        for nodes in self.trees:
            digest.update(nodes.tobytes())
        fit_metadata = {
            "fit_id": digest.hexdigest(),
            "trees": len(self.trees),
            "weights": list(self.weights),
        }
        return {
            "preprocessor": asdict(self.preprocessor),
            "grid": asdict(self.grid),
            **fit_metadata,
        }

    def save_trees(self, folder: Location) -> None:
        """Write the forest as a table with one row per tree."""
        rows = enumerate(nodes.tobytes() for nodes in self.trees)
        (folder / ENSEMBLE_FOLDER).write_table(
            create_local_df(folder.spark, rows, TREE_SCHEMA)
        )

    @classmethod
    def restore(cls, document: Mapping[str, Any], folder: Location) -> PackedForest:
        """Load a forest from the output of :meth:`document` and :meth:`save_trees`."""
        trees = collect_trees(
            (folder / ENSEMBLE_FOLDER).require("saved trees").read_table(TREE_SCHEMA)
        )
        preprocessor = Preprocessor.from_document(document["preprocessor"])
        grid = SplitGrid(**document["grid"])
        return cls(
            preprocessor,
            grid,
            document["weights"],
            [trees[tree] for tree in range(document["trees"])],
        )


def collect_trees(
    trees_df: DataFrame, node_dtype: np.dtype = NODE_DTYPE
) -> dict[int, np.ndarray]:
    """Collect the trees to the driver as node arrays keyed by tree index."""
    return {
        row["tree"]: np.frombuffer(row["nodes"], node_dtype)
        for row in trees_df.toArrow().to_pylist()
    }
