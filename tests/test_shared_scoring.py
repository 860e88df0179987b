"""Check that candidate models in an experiment share common computation."""

import pytest

from shiftguard.models import lineage, selection
from shiftguard.models.boosted import BoostedModel
from shiftguard.models.recipes import Boosting, PriorRecipe, TrainingSet, fit_recipes
from shiftguard.schema import LABEL, SCORE


@pytest.fixture(scope="module")
def training(train):
    return TrainingSet.of(train)


def test_single_pass_scoring_of_boosted_candidates_matches_individual_scoring(
    training, val, monkeypatch
):
    models = fit_recipes(
        {
            "short": Boosting(1, depth=2),
            "long": Boosting(3, depth=2),
            "prior": PriorRecipe(),
        },
        training,
        42,
    )
    scored_rows = [
        (name, row)
        for name, model in models.items()
        for row in model.score(val).collect()
    ]
    expected = sorted(
        (name, row[SCORE], row[LABEL], 1 - row[LABEL]) for name, row in scored_rows
    )
    monkeypatch.setattr(
        BoostedModel,
        "score",
        lambda *_: pytest.fail("The rows were read for a single model"),
    )
    assert (
        sorted(map(tuple, selection.score_candidates(models, val).collect()))
        == expected
    )
