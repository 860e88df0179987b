"""Distributed random forest training in a few passes and one shuffle of the rows, regardless of node count.

Nodes with too many rows for one task are split on class counts aggregated across partitions, one level of every tree
per pass. The sampled rows are then shuffled by the node they have reached, and one task builds that node's subtree.

Each tree uses a Poisson bootstrap sample. Each node evaluates a random feature subset and takes the split that reduces
the weighted Gini impurity most. As in MLlib, a subtree whose leaves all predict the same class is pruned to a leaf.
Sampling is hash-based and counts are integers, so the trees depend neither on the partitioning nor on whether a node
was split in a distributed pass or within a single task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shiftguard.functions.arrow_tables import iter_table_chunks
from shiftguard.models.packed_forest import (
    LEAF,
    NODE_DTYPE,
    TREE_SCHEMA,
    collect_trees,
    find_leaf_indices,
    bin_term_values,
)
from shiftguard.models.split_grid import NUMERIC_CELLS, SplitGrid
from shiftguard.runtime import materialize, compute_num_partitions

MAX_DEPTH = 30
MAX_SUBTREE_ROWS = 80_000

_BLOCK_ROWS = 50_000
_MAX_ROWS_PER_TASK = 1_000_000
_BINS = NUMERIC_CELLS + 1
_MIN_RELATIVE_GAIN = 1e-12
# The root's path is 1 and each child appends one bit to its parent's path, so sorting by path gives level order.
_TRAINING_NODE_DTYPE = np.dtype([*NODE_DTYPE.descr, ("path", "<u8")])
_POISSON_CDF_THRESHOLDS = (
    np.cumsum([2.0**64 / math.e / math.factorial(count) for count in range(16)])
).astype(np.uint64)


def terms_per_split(strategy: str, n_features: int) -> int:
    """Return the number of candidate features per node for an MLlib-style subset strategy: name, count or fraction."""
    sqrt_n = math.sqrt(n_features)
    sizes = {
        "auto": sqrt_n,
        "sqrt": sqrt_n,
        "log2": math.log2(n_features),
        "onethird": n_features / 3,
        "all": n_features,
    }
    if strategy.lower() in sizes:
        return max(math.ceil(sizes[strategy.lower()]), 1)
    return min(
        (
            int(strategy)
            if strategy.isdigit()
            else math.ceil(float(strategy) * n_features)
        ),
        n_features,
    )


def _splitmix64(bits: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with SplitMix64."""
    bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9
    bits = (bits ^ bits >> 27) * 0x94D049BB133111EB
    return bits ^ bits >> 31


def _make_leaves(paths: np.ndarray, counts: np.ndarray | int) -> np.ndarray:
    nodes = np.zeros(len(paths), _TRAINING_NODE_DTYPE)
    nodes["term"], nodes["path"], nodes["counts"] = LEAF, paths, counts
    return nodes


def _merged(*parts: np.ndarray) -> np.ndarray:
    """Merge partial trees, deduplicating nodes by path and keeping the first occurrence."""
    nodes = np.concatenate(parts)
    return nodes.take(np.unique(nodes["path"], return_index=True)[1])


def _serialize_tree(tree: int, nodes: np.ndarray) -> pa.Table:
    return pa.table({"tree": pa.array([tree], pa.int32()), "nodes": [nodes.tobytes()]})


class _BootstrapSample(NamedTuple):
    """A tree's sample of a block: row indices, labels, sample counts (``times``) and node indices (``places``)."""

    rows: np.ndarray
    labels: np.ndarray
    times: np.ndarray
    places: np.ndarray

    def within(self, mask: np.ndarray) -> _BootstrapSample:
        """Filter to the rows in the nodes selected by ``mask``, reindexing those nodes from zero."""
        idx = np.flatnonzero(mask.take(self.places))
        return _BootstrapSample(
            *(arr.take(idx) for arr in self[:3]),
            (mask.cumsum() - 1).take(self.places.take(idx)),
        )

    def histograms(
        self, bins: np.ndarray, features: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield a (bins, classes, nodes) histogram for each row of the (candidates, nodes) ``features`` array."""
        n_nodes = np.intp(features.shape[1])
        row_starts = self.rows * bins.shape[1]
        weights = self.times.astype(float)
        offsets = self.labels * n_nodes + self.places
        for feature_by_node in features:
            flat_indices = (
                bins.take(row_starts + feature_by_node.take(self.places))
                * (2 * n_nodes)
                + offsets
            )
            yield np.bincount(flat_indices, weights, _BINS * 2 * n_nodes).astype(
                float, copy=False
            ).reshape(_BINS, 2, n_nodes)


@dataclass(frozen=True)
class ForestTrainer:
    """Random forest hyperparameters and tree-building logic. ``weights`` are the (negative, positive) class weights."""

    grid: SplitGrid
    weights: tuple[float, float]
    depth: int
    leaf_rows: int
    n_tried: int
    seed: int
    max_subtree_rows: int = MAX_SUBTREE_ROWS

    def __post_init__(self) -> None:
        if not 1 <= self.depth <= MAX_DEPTH or self.leaf_rows < 1 or self.n_tried < 1:
            raise ValueError(
                f"A forest needs a depth from 1 to {MAX_DEPTH}, a row per leaf and a term per split"
            )

    def _salt(self, tree: int) -> np.uint64:
        return np.random.SeedSequence([self.seed % 2**64, tree]).generate_state(
            1, np.uint64
        )[0]

    def times_drawn(self, tree: int, row_hashes: np.ndarray) -> np.ndarray:
        """Return each row's Poisson bootstrap count for a tree, derived from the row's 64-bit hash."""
        return np.searchsorted(
            _POISSON_CDF_THRESHOLDS, _splitmix64(row_hashes ^ self._salt(tree))
        ).astype(np.uint8)

    def terms(self, tree: int, nodes: np.ndarray) -> np.ndarray:
        """Sample the candidate split features for ``nodes``, as a (candidates, nodes) array."""
        sort_keys = _splitmix64(
            _splitmix64(nodes["path"] + self._salt(tree))[:, None]
            + np.arange(self.grid.n_terms, dtype=np.uint64)
        )
        return sort_keys.argsort(axis=1)[:, : self.n_tried].T.copy()

    def may_split(self, nodes: np.ndarray) -> np.ndarray:
        """Return a mask of the leaves that contain both classes and have enough rows and remaining depth to split."""
        negatives, positives = nodes["counts"].T
        within_limits = (nodes["path"] < 2**self.depth) & (
            negatives + positives >= 2 * self.leaf_rows
        )
        return (
            (nodes["term"] == LEAF) & within_limits & (negatives > 0) & (positives > 0)
        )

    def is_large(self, nodes: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes with too many rows for one task."""
        return nodes["counts"].sum(axis=1) > self.max_subtree_rows

    def _impurity(self, negatives: np.ndarray, positives: np.ndarray) -> np.ndarray:
        """Return weight times Gini impurity, up to a constant factor, or infinity below the minimum leaf size."""
        weight = negatives * self.weights[0] + positives * self.weights[1]
        with np.errstate(invalid="ignore"):
            return np.where(
                negatives + positives >= self.leaf_rows,
                negatives * positives / weight,
                np.inf,
            )

    def split(
        self, nodes: np.ndarray, features: np.ndarray, histograms: Iterator[np.ndarray]
    ) -> np.ndarray:
        """Apply the best split to each leaf in ``nodes`` in place, if it reduces impurity, and return the children."""
        node_idx = np.arange(len(nodes))
        best_impurity = np.full(len(nodes), np.inf)
        best_left = np.zeros((len(nodes), 2))
        for feature_by_node, histogram in zip(features, histograms):
            cumulative = histogram.cumsum(axis=0)
            left, total = cumulative[:-1], cumulative[-1]
            impurities = self._impurity(*left.swapaxes(0, 1)) + self._impurity(
                *(total - left).swapaxes(0, 1)
            )
            impurity = impurities[cuts := impurities.argmin(axis=0), node_idx]
            improved = np.flatnonzero(
                impurity
                < np.minimum(
                    best_impurity, self._impurity(*total) * (1 - _MIN_RELATIVE_GAIN)
                )
            )
            nodes["term"][improved], nodes["cut"][improved] = (
                feature_by_node[improved],
                cuts[improved],
            )
            best_impurity[improved], best_left[improved] = (
                impurity[improved],
                left[cuts[improved], :, improved],
            )
        nodes["counts"], is_split = total.T, nodes["term"] != LEAF
        paths = 2 * nodes["path"][is_split, None] + np.arange(2, dtype=np.uint64)
        return _make_leaves(
            paths.ravel(),
            np.stack((best_left, total.T - best_left), axis=1)[is_split].reshape(-1, 2),
        )

    def subtree(
        self, tree: int, root: np.ndarray, bins: np.ndarray, sample: _BootstrapSample
    ) -> np.ndarray:
        """Build the subtree at ``root`` from all of its sampled rows and return its nodes."""
        level, finished = root, []
        while len(level):
            features = self.terms(tree, level)
            children = self.split(level, features, sample.histograms(bins, features))
            is_split = level["term"] != LEAF
            can_split = self.may_split(children)
            split_features = (level["term"] * is_split).take(sample.places)
            goes_right = bins.take(
                sample.rows * bins.shape[1] + split_features
            ) > level["cut"].take(sample.places)
            # Rows in unsplit nodes go to two sentinel indices after the children and are filtered out below.
            child_idx = (
                np.where(is_split, 2 * is_split.cumsum() - 2, len(children)).take(
                    sample.places
                )
                + goes_right
            )
            finished += [level, children.compress(~can_split)]
            level = children.compress(can_split)
            sample = sample._replace(places=child_idx).within(np.pad(can_split, (0, 2)))
        return np.concatenate(finished)

    def pruned(self, nodes: np.ndarray) -> np.ndarray:
        """Return the packed tree, with each subtree whose leaves all predict the same class pruned to a leaf."""
        splits = np.flatnonzero(nodes["term"] != LEAF)
        class_bits = 1 << (nodes["counts"] * self.weights).argmax(axis=1)
        for _ in range(self.depth):
            class_bits[splits] = class_bits[1::2] | class_bits[2::2]
        is_mixed = class_bits == 0b11
        packed = nodes[list(NODE_DTYPE.names)].astype(NODE_DTYPE)
        packed["term"][~is_mixed] = LEAF
        return packed.compress(np.append(True, is_mixed[splits].repeat(2)))

    def visits(
        self, batches: Iterator[pa.RecordBatch], trees: Mapping[int, np.ndarray]
    ) -> Iterator[tuple[int, np.ndarray, _BootstrapSample]]:
        """Yield ``(tree, bins, sample)`` per block and tree, with the sampled rows assigned to the current leaves."""
        for block in (row for batch in batches for row in zip(*batch.columns)):
            bins, labels, row_hashes = map(
                np.frombuffer, (blob.as_buffer() for blob in block), ("u1", "u1", "u8")
            )
            bins = bins.reshape(len(labels), -1)
            for tree, nodes in trees.items():
                rows = np.flatnonzero(counts := self.times_drawn(tree, row_hashes))
                yield tree, bins, _BootstrapSample(
                    rows,
                    labels[rows],
                    counts[rows],
                    find_leaf_indices(nodes, bins.take(rows, 0)),
                )


def _blocks(trainer: ForestTrainer, train_df: DataFrame) -> DataFrame:
    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_table_chunks(batches, _BLOCK_ROWS):
            bins = bin_term_values(chunk["terms"].combine_chunks(), trainer.grid)
            arrays = bins, chunk["label"].to_numpy() == 1, chunk["draw"].to_numpy()
            yield pa.record_batch(
                [[arr.tobytes()] for arr in arrays], ["bins", "labels", "draws"]
            )

    return materialize(
        train_df.mapInArrow(pack_blocks, "bins binary, labels binary, draws binary")
    )


def _grow_level(
    trainer: ForestTrainer,
    blocks_df: DataFrame,
    trees: Mapping[int, np.ndarray],
    level: int,
) -> dict[int, np.ndarray]:
    """Split the roots or large nodes at ``level`` in one distributed pass and return the affected trees."""
    to_split = {
        tree: (nodes["path"] >> level == 1)
        & ((level == 0) | trainer.may_split(nodes) & trainer.is_large(nodes))
        for tree, nodes in trees.items()
    }
    if not (
        active := {tree: nodes for tree, nodes in trees.items() if to_split[tree].any()}
    ):
        return {}

    def compute_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for tree, bins, sample in trainer.visits(batches, active):
            hists = sample.within(to_split[tree]).histograms(
                bins, trainer.terms(tree, active[tree][to_split[tree]])
            )
            totals[tree] = totals.get(tree, 0) + np.array(list(hists))
        for tree, counts in totals.items():
            yield pa.record_batch(
                {"tree": pa.array([tree], pa.int32()), "counts": [counts.tobytes()]}
            )

    def split_nodes(group: pa.Table) -> pa.Table:
        tree = group["tree"][0].as_py()
        nodes = active[tree][to_split[tree]]
        counts = sum(np.frombuffer(blob.as_buffer()) for blob in group["counts"])
        children = trainer.split(
            nodes,
            trainer.terms(tree, nodes),
            iter(counts.reshape(-1, _BINS, 2, len(nodes))),
        )
        return _serialize_tree(tree, _merged(nodes, children, active[tree]))

    histograms_df = blocks_df.mapInArrow(compute_histograms, "tree int, counts binary")
    return collect_trees(
        histograms_df.groupBy("tree").applyInArrow(split_nodes, TREE_SCHEMA),
        _TRAINING_NODE_DTYPE,
    )


def _grow_subtrees(
    trainer: ForestTrainer, blocks_df: DataFrame, trees: Mapping[int, np.ndarray]
) -> dict[int, np.ndarray]:
    """Shuffle rows to the small splittable nodes, build their subtrees, and return the affected trees, pruned."""
    to_split = {
        tree: trainer.may_split(nodes) & ~trainer.is_large(nodes)
        for tree, nodes in trees.items()
    }
    n_numeric = len(trainer.grid.cuts)
    n_one_hot = sum(trainer.grid.category_sizes)
    record_bytes = 2 + n_numeric + math.ceil(n_one_hot / 8)

    def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = None
        for tree, bins, sample in trainer.visits(batches, trees):
            if bins is not block:
                block = bins
                packed_bins = np.hstack(
                    (bins[:, :n_numeric], np.packbits(bins[:, n_numeric:], axis=1))
                )
            records = np.column_stack(
                (sample.labels, sample.times, packed_bins.take(sample.rows, 0))
            )
            order = sample.places.astype(np.min_scalar_type(len(trees[tree]))).argsort(
                kind="stable"
            )
            for node, record_idx in enumerate(
                np.split(order, np.bincount(sample.places).cumsum()[:-1])
            ):
                if len(record_idx) and to_split[tree][node]:
                    rows = records.take(record_idx, 0).tobytes()
                    yield pa.record_batch(
                        {"tree": [tree], "node": [node], "rows": [rows]}
                    )

    def build_subtree(group: pa.Table) -> pa.Table:
        tree = group["tree"][0].as_py()
        node = group["node"][0].as_py()
        records = np.concatenate(
            [np.frombuffer(blob.as_buffer(), np.uint8) for blob in group["rows"]]
        )
        headers, numeric, one_hot_bits = np.hsplit(
            records.reshape(-1, record_bytes), [2, 2 + n_numeric]
        )
        bins = np.hstack(
            (numeric, np.unpackbits(one_hot_bits, axis=1, count=n_one_hot))
        )
        sample = _BootstrapSample(
            np.arange(len(bins)), *headers.T, np.zeros(len(bins), np.intp)
        )
        return _serialize_tree(
            tree, trainer.subtree(tree, trees[tree][[node]], bins, sample)
        )

    def assemble_tree(group: pa.Table) -> pa.Table:
        tree = group["tree"][0].as_py()
        subtrees = (
            np.frombuffer(blob.as_buffer(), _TRAINING_NODE_DTYPE)
            for blob in group["nodes"]
        )
        return _serialize_tree(tree, trainer.pruned(_merged(*subtrees, trees[tree])))

    n_rows = sum(
        int(nodes["counts"][to_split[tree]].sum()) for tree, nodes in trees.items()
    )
    n_partitions = compute_num_partitions(
        blocks_df.sparkSession, n_rows, _MAX_ROWS_PER_TASK
    )
    routed_df = blocks_df.mapInArrow(
        route_rows, "tree long, node long, rows binary"
    ).repartition(n_partitions, "tree", "node")
    subtrees_df = routed_df.groupBy("tree", "node").applyInArrow(
        build_subtree, TREE_SCHEMA
    )
    return collect_trees(
        subtrees_df.groupBy("tree").applyInArrow(assemble_tree, TREE_SCHEMA)
    )


def train_forest(
    trainer: ForestTrainer, train_df: DataFrame, n_trees: int
) -> list[np.ndarray]:
    """Train on all rows of ``train_df`` (columns ``terms``, ``label`` and ``draw``) and return each tree's nodes."""
    blocks_df, trees = _blocks(trainer, train_df), dict.fromkeys(
        range(n_trees), _make_leaves(np.ones(1), 0)
    )
    for level in range(trainer.depth):
        if not (updated := _grow_level(trainer, blocks_df, trees, level)):
            break
        trees |= updated
    finished = _grow_subtrees(trainer, blocks_df, trees)
    return [
        finished[tree] if tree in finished else trainer.pruned(nodes)
        for tree, nodes in trees.items()
    ]
