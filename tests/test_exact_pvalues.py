"""Test exact Kolmogorov-Smirnov p-values against full enumeration and closed-form formulas."""

import math
from fractions import Fraction
from itertools import accumulate, combinations

import pytest

from shiftguard.functions.lattice_paths import ks_exact_tail_probability


@pytest.mark.parametrize(
    ("n_one", "n_other"), [(1, 1), (1, 6), (4, 4), (3, 7), (9, 6), (2, 12)]
)
def test_every_interleaving_is_counted(n_one, n_other):
    def compute_scaled_ks_statistic(positions):
        steps = (
            n_other if position in positions else -n_one
            for position in range(n_one + n_other)
        )
        return max(map(abs, accumulate(steps)))

    statistics = list(
        map(compute_scaled_ks_statistic, combinations(range(n_one + n_other), n_one))
    )
    for threshold in range(n_one * n_other + 1):
        expected = sum(statistic >= threshold for statistic in statistics) / len(
            statistics
        )
        assert ks_exact_tail_probability(
            n_one, n_other, threshold / (n_one * n_other)
        ) == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize(
    ("size", "lead"), [(50, 50), (3000, 40), (3000, 900), (10_000, 2500)]
)
def test_equal_sample_sizes_match_reflection_formula_including_extreme_tail(size, lead):
    reflection_terms = (
        (-1) ** (k + 1) * math.comb(2 * size, size - k * lead)
        for k in range(1, size // lead + 1)
    )
    expected = Fraction(2 * sum(reflection_terms), math.comb(2 * size, size))
    assert ks_exact_tail_probability(size, size, lead / size) == pytest.approx(
        float(expected), rel=1e-9, abs=0
    )


def test_scales_to_extremely_unbalanced_sample_sizes():
    # When one sample is very large, the p-value converges to the one-sample formula.
    assert ks_exact_tail_probability(10**12, 1, 0.75) == pytest.approx(
        2 * 0.25, rel=1e-9
    )
    assert ks_exact_tail_probability(16, 10**12, 0.95) == pytest.approx(
        2 * 0.05**16, rel=1e-7, abs=0
    )


@pytest.mark.parametrize(("n_one", "n_other"), [(3, 10), (4, 17)])
def test_every_interleaving_is_counted_for_unbalanced_samples(n_one, n_other):
    test_every_interleaving_is_counted(n_one, n_other)
