"""Tests for joint histogram aggregation across in-progress trees and compact block serialization."""

from functools import partial

import numpy as np
import pytest

from shiftguard.models import histograms
from shiftguard.models.boosted import Trees
from shiftguard.models.split_grid import CELL_DTYPE
from tests.test_large_blocks import GRID, make_random_terms


def make_block(cells):
    rng = np.random.default_rng(2)
    n_rows = cells.shape[1]
    draws = rng.integers(2**64, size=n_rows, dtype=np.uint64)
    return histograms._RowBlock(
        0, False, cells, rng.random(n_rows) < 0.2, draws, rng.normal(size=(1, n_rows))
    )


@pytest.mark.parametrize(
    ("n_rows", "depth", "n_sweeps"), [(9, 3, 3), (50_000, 4, 1), (50_000, 5, 2)]
)
def test_joint_histograms_match_per_tree_histograms(n_rows, depth, n_sweeps):
    rng = np.random.default_rng(depth)
    block = make_block(GRID.cells(make_random_terms(n_rows)))
    bundle_calls = []
    splits = (
        rng.integers(GRID.n_cells, size=2**level - 1, dtype=CELL_DTYPE)
        for level in range(depth)
    )
    active_trees = [
        (tree_splits, rng.integers(2**64, dtype=np.uint64) | np.uint64(1))
        for tree_splits in splits
    ]
    grad_hess = rng.integers(-99, 99, n_rows) + 1j
    get_bundles = partial(GRID.bundles, block.cells)
    reader = histograms._ModelBlockReader(0, 0, GRID, (1.0, 1.0))
    request = histograms.HistogramRequest(Trees.blank(0, depth), active_trees, 0.8)
    actual = reader.histograms(
        block,
        lambda limit: bundle_calls.append(limit) or get_bundles(limit),
        request,
        grad_hess,
    )
    assert len(bundle_calls) == n_sweeps
    for (tree_splits, multiplier), histogram in zip(active_trees, actual, strict=True):
        expected = np.zeros_like(histogram)
        sample_mask = block.draws * multiplier <= 0.8 * 2.0**64
        for cells in block.cells:
            np.add.at(
                expected,
                (GRID.route(tree_splits[None], block.cells)[0], cells),
                grad_hess * sample_mask,
            )
        np.testing.assert_array_equal(histogram, expected)


@pytest.mark.parametrize("depth", [1, 4, 7])
def test_batched_leaf_lookup_matches_per_tree_sum(depth):
    rng = np.random.default_rng(depth)
    trees = Trees.blank(14, depth)
    cells = GRID.cells(make_random_terms(20_000))
    trees.splits[:] = rng.integers(GRID.n_cells, size=trees.splits.shape)
    trees.values[:] = rng.integers(-99, 99, trees.values.shape) / 1024
    expected = np.take_along_axis(
        trees.values, GRID.route(trees.splits, cells), axis=1
    ).sum(axis=0)
    np.testing.assert_array_equal(trees.log_odds(GRID, cells), expected)


@pytest.mark.parametrize(("n_cells", "width"), [(256, 1), (257, 2)])
def test_cells_serialize_to_one_byte_unless_feature_exceeds_256_bins(n_cells, width):
    block = make_block(np.arange(3 * n_cells, dtype=CELL_DTYPE).reshape(3, -1))
    (restored,) = histograms._read_blocks([batch := block.as_batch()])
    assert len(batch["cells"][0].as_py()) == width * block.cells.size
    np.testing.assert_equal(tuple(restored), tuple(block))
