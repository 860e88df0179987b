"""Tests that training large forests by subtree matches an exhaustive split search over all rows."""

from dataclasses import replace

import numpy as np
import pytest

from shiftguard.models import recipes
from shiftguard.models.forest_growth import ForestTrainer, train_forest, terms_per_split
from shiftguard.models.packed_forest import (
    LEAF,
    PackedForest,
    get_left_child_indices,
    bin_term_values,
)
from shiftguard.models.recipes import ForestRecipe, TrainingSet
from shiftguard.schema import SCORE


@pytest.fixture(scope="module")
def training(train):
    return TrainingSet.of(train).arranged()


@pytest.fixture(scope="module")
def growth(training):
    return ForestTrainer(
        training.split_grid(), training.balanced_weights, 7, 4, training.width, 42
    )


@pytest.fixture(scope="module")
def forest(training, growth):
    return PackedForest(
        training.preprocessor,
        growth.grid,
        growth.weights,
        train_forest(growth, training.matrix, 3),
    )


def test_node_counts_and_splits_match_brute_force_on_bootstrap_sample(
    training, growth, forest
):
    table = training.matrix.toArrow()
    bins = bin_term_values(table["terms"].combine_chunks(), growth.grid)
    labels = table["label"].to_numpy()

    def compute_impurity(rows):
        weights = np.bincount(labels[rows], minlength=2) * growth.weights
        return (
            weights.prod() / weights.sum() if len(rows) >= growth.leaf_rows else np.inf
        )

    def split_rows(rows, term, cut):
        return rows[bins[rows, term] <= cut], rows[bins[rows, term] > cut]

    def check_subtree(nodes, node_idx, rows, depth):
        assert (
            nodes["counts"][node_idx].tolist()
            == np.bincount(labels[rows], minlength=2).tolist()
        )
        assert depth <= growth.depth and len(rows) >= growth.leaf_rows
        if nodes["term"][node_idx] == LEAF:
            return {(nodes["counts"][node_idx] * growth.weights).argmax()}
        candidates = (
            split_rows(rows, term, cut)
            for term in range(training.width)
            for cut in np.unique(bins[rows, term])
        )
        child_rows = split_rows(rows, nodes["term"][node_idx], nodes["cut"][node_idx])
        left_idx = get_left_child_indices(nodes)[node_idx]
        assert sum(map(compute_impurity, child_rows)) == pytest.approx(
            min(sum(map(compute_impurity, split)) for split in candidates)
        )
        assert check_subtree(nodes, left_idx, child_rows[0], depth + 1) | check_subtree(
            nodes, left_idx + 1, child_rows[1], depth + 1
        ) == {0, 1}
        return {0, 1}

    for tree_idx, nodes in enumerate(forest.trees):
        bootstrap_counts = growth.times_drawn(
            tree_idx, table["draw"].to_numpy().view(np.uint64)
        )
        assert len(nodes) > 20 and [
            bootstrap_counts.mean(),
            bootstrap_counts.var(),
        ] == pytest.approx([1, 1], abs=0.2)
        check_subtree(nodes, 0, np.arange(len(labels)).repeat(bootstrap_counts), 0)


def test_trees_are_independent_of_partitioning_and_max_subtree_rows(training, growth):
    growth = replace(growth, n_tried=6)
    expected = [nodes.tobytes() for nodes in train_forest(growth, training.matrix, 4)]
    assert len(set(expected)) == 4
    for max_rows in (0, 400):
        actual = train_forest(
            replace(growth, max_subtree_rows=max_rows),
            training.matrix.repartition(3),
            3,
        )
        assert [nodes.tobytes() for nodes in actual] == expected[:3]


def test_large_forest_trains_on_all_rows_without_mllib(training, monkeypatch):
    monkeypatch.setattr(recipes, "_MAX_MLLIB_VISITS", training.size * 100)
    monkeypatch.setattr(
        recipes, "RandomForestClassifier", lambda **_: pytest.fail("MLlib was asked")
    )
    trees = ForestRecipe(trees=5, depth=30, leaf_rows=1).fit(training, 42).trees
    assert [nodes["counts"][0].sum() for nodes in trees] == pytest.approx(
        [training.size] * 5, rel=0.1
    )


def test_terms_per_split_are_rounded_up():
    assert [
        terms_per_split(strategy, 37)
        for strategy in ("sqrt", "log2", "0.5", "3", "1.0")
    ] == [7, 6, 19, 3, 37]
