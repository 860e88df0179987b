"""Check that training sets materialize only the data an estimator needs."""

import pytest

from shiftguard.models import recipes
from shiftguard.models.recipes import (
    Boosting,
    ForestRecipe,
    LogisticRecipe,
    TrainingSet,
    fit_recipes,
)


def test_non_forest_recipes_do_not_materialize_training_data(train, monkeypatch):
    monkeypatch.setattr(
        recipes, "materialize", lambda _: pytest.fail("The rows were stored again")
    )
    assert (
        len(
            fit_recipes(
                {"linear": LogisticRecipe(), "boosted": Boosting(1, depth=1)},
                TrainingSet.of(train),
                42,
            )
        )
        == 2
    )


def test_forests_share_materialized_data_and_are_independent_of_partitioning(
    train, monkeypatch
):
    original_materialize = recipes.materialize
    materialized_dfs = []
    training_set = TrainingSet.of(train)
    monkeypatch.setattr(
        recipes,
        "materialize",
        lambda df: materialized_dfs.append(df) or original_materialize(df),
    )
    forest_recipes = {
        "shallow": ForestRecipe(2, 2, max_fit_rows=500),
        "deep": ForestRecipe(2, 3, max_fit_rows=500),
    }
    deep_model = fit_recipes(forest_recipes, training_set, 42)["deep"]
    assert len(materialized_dfs) == 2
    repartitioned_set = TrainingSet(
        train.repartition(5),
        training_set.preprocessor,
        training_set.negatives,
        training_set.positives,
    )
    assert (
        forest_recipes["deep"].fit(repartitioned_set, 42).ensemble.featureImportances
        == deep_model.ensemble.featureImportances
    )
