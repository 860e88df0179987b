"""Tests for fitting multiple logistic regression models in shared passes over the data."""

import numpy as np

from shiftguard.models import newton
from shiftguard.models.recipes import LogisticRecipe, TrainingSet, fit_recipes
from shiftguard.schema import LABEL
from tests import brute_force


def test_all_recipes_converge_in_few_shared_passes(train, monkeypatch):
    original_aggregate = newton._add_up
    fits_per_pass = []
    monkeypatch.setattr(
        newton,
        "_add_up",
        lambda blocks, fits: fits_per_pass.append(len(fits))
        or original_aggregate(blocks, fits),
    )
    monkeypatch.setattr(newton, "_SUMS_COLLECTED_AT_ONCE", 0)
    recipes = {
        "tight": LogisticRecipe(0.25),
        "loose": LogisticRecipe(4.0),
        "unweighted": LogisticRecipe(balanced=False),
    }
    training = TrainingSet.of(train)
    train_pdf = train.toPandas()
    terms = brute_force.build_design_matrix(train_pdf, training.preprocessor)
    labels = train_pdf[LABEL].to_numpy()
    for name, model in fit_recipes(recipes, training, 42).items():
        weights = (
            len(labels) / (2 * np.bincount(labels)[labels])
            if recipes[name].balanced
            else np.ones(len(labels))
        )
        expected = brute_force.fit_logistic_newton(
            terms, labels, weights, 1 / recipes[name].c
        )
        np.testing.assert_allclose(
            [*model.coefficients.values(), model.intercept], expected, atol=1e-9
        )
    assert fits_per_pass[0] == 3 and len(fits_per_pass) <= 10


def test_solver_backtracks_when_step_overshoots():
    terms = np.array([[-1.0, -1, 1, 1], [1, 1, 1, 1]])
    labels = np.array([False, True, False, True])
    state = newton.LogisticFitState(1, 1e6, (1.0, 1.0))
    state.solution[0] = 5
    for _ in range(30):
        state.advance(state.sums(terms, labels))
    assert state.is_done and np.abs(state.solution).max() < 1e-9
