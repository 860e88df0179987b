"""Tests that boosting optimizations for large row blocks do not change results."""

import numpy as np
import pytest

from shiftguard.models.split_grid import CELL_DTYPE, SplitGrid

GRID = SplitGrid([[-1.0, 0.0, 1.0], [], [0.5], list(np.linspace(-2, 2, 30))], [2, 3])


def make_random_terms(n_rows, seed=1):
    rng = np.random.default_rng(seed)
    one_hot = (
        np.eye(size + 1)[rng.integers(size + 1, size=n_rows), 1:]
        for size in GRID.category_sizes
    )
    return np.hstack([rng.normal(size=(n_rows, len(GRID.cuts))).round(1), *one_hot])


@pytest.mark.parametrize("depth", [1, 4, 7])
def test_large_block_routing_matches_chunked_routing(depth):
    cells = GRID.cells(make_random_terms(13_000))
    splits = np.random.default_rng(depth).integers(
        GRID.n_cells, size=(3, 2**depth - 1), dtype=CELL_DTYPE
    )
    expected = np.hstack([GRID.route(splits, chunk) for chunk in np.hsplit(cells, 260)])
    np.testing.assert_array_equal(GRID.route(splits, cells), expected)


@pytest.mark.parametrize(("limit", "n_bundles"), [(0, 6), (130, 2), (3000, 1)])
def test_bundled_histogram_matches_per_cell_counts(limit, n_bundles):
    cells = GRID.cells(make_random_terms(5000))
    histogram = np.zeros((1, GRID.n_cells))
    for bundle in (bundles := GRID.bundles(cells, limit)):
        bundle.spread(np.bincount(bundle.codes, minlength=bundle.size)[None], histogram)
    assert len(bundles) == n_bundles
    np.testing.assert_array_equal(
        histogram[0], np.bincount(cells.ravel(), minlength=GRID.n_cells)
    )
