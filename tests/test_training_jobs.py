"""Tests for the jobs that compare, explain, evaluate, audit and rebuild models, using small grids for speed."""

from dataclasses import replace

import numpy as np
import pytest

from shiftguard import schema
from shiftguard.errors import LeakageError
from shiftguard.models.recipes import Boosting, EarlyStopping, ForestRecipe
from shiftguard.models.scorer import Scorer
from shiftguard.models.selection import (
    EXTENDED_SEARCH_RECIPES,
    build_robustness_table,
    build_search_grid,
    run_extended_search,
)
from shiftguard.operators.leakage import build_fold_manifest
from shiftguard.plans.evaluation import evaluate_holdout
from shiftguard.plans.training import compare_model_families
from shiftguard.queries.run import QueryContext
from shiftguard.schema import ID, LABEL, SCORE
from shiftguard.settings import DEFAULTS
from tests import brute_force
from tests.builders import to_spark_df, make_batch, make_shipments

SMALL_GRID = {
    "logistic_c": [0.01],
    "forest_trees": [3, 6],
    "forest_depths": [3],
    "boosting_trees": [2],
    "boosting_depths": [2],
    "boosting_rates": [0.1],
}
FAST_SETTINGS = DEFAULTS.overridden(
    {"search": SMALL_GRID, "evaluation": {"permutation_repeats": 2}}
)
SMALL_TREE_RECIPES = (ForestRecipe(trees=12, depth=4), Boosting(trees=4, depth=3))


@pytest.fixture(scope="module")
def held_out(spark):
    pdf = make_shipments(500, seed=3, period=3)
    return to_spark_df(
        spark, pdf.assign(route_rarity=pdf[schema.RARITY] / 2), "shipments"
    )


@pytest.fixture(scope="module")
def live(spark):
    return to_spark_df(
        spark, make_batch(make_shipments(300, seed=8), "hub", 1), "monitored_shipments"
    )


def test_default_search_grids():
    grid = build_search_grid()
    assert (len(grid), len(EXTENDED_SEARCH_RECIPES)) == (16, 14)
    assert {
        "prior",
        "C=0.25",
        "C=4",
        "trees=80,depth=12",
        "trees=120,depth=5,rate=0.05",
    } < set(grid)


def test_all_extended_search_candidates_beat_chance_with_few_trees(spark, tables):
    tree_counts = {ForestRecipe: 10, Boosting: 2}
    recipes = {
        name: replace(recipe, trees=tree_counts[type(recipe)])
        for name, recipe in EXTENDED_SEARCH_RECIPES.items()
        if type(recipe) in tree_counts
    }
    early_stopping = EarlyStopping(replace(EarlyStopping.boosting, trees=2))
    train_df, val_df = QueryContext(spark, tables).folds("train", "val")
    rows = build_robustness_table(
        run_extended_search(train_df, val_df, DEFAULTS, recipes, early_stopping)
    ).collect()
    assert len(rows) == 14 and min(row.val_roc_auc for row in rows) >= 0.55


def test_saves_model_family_with_best_validation_pr_auc(train, val, output):
    results_pdf = (
        compare_model_families(train, val, output, FAST_SETTINGS)
        .toPandas()
        .set_index("model_family")
    )
    assert set(results_pdf.index) == {
        "dummy",
        "logreg",
        "random_forest",
        "boosted_trees",
    }
    assert results_pdf.loc["dummy", "val_pr_auc"] == pytest.approx(
        val.toPandas()[LABEL].mean()
    )
    assert results_pdf.loc["dummy", "cv_mean"] == pytest.approx(
        train.toPandas()[LABEL].mean(), abs=1e-3
    )
    assert results_pdf["cv_mean"].idxmin() == "dummy"
    search_pdf = (output / "search").read_table().toPandas()
    assert (
        search_pdf.groupby("model_family")["cv_mean"].max().to_dict()
        == results_pdf["cv_mean"].to_dict()
    )

    best_scorer = Scorer.load(output / "winner")
    assert (
        list(results_pdf.index[results_pdf["selected"]])
        == [results_pdf["val_pr_auc"].idxmax()]
        == [best_scorer.model_version]
    )
    assert results_pdf["threshold"].dropna().to_dict() == {
        best_scorer.model_version: best_scorer.threshold
    }


def test_holdout_evaluation(champion, train, val, held_out, output):
    with pytest.raises(LeakageError):
        evaluate_holdout(
            champion, train, val.union(held_out.limit(1)), held_out, output
        )
    assert not output.exists()

    metrics = evaluate_holdout(champion, train, val, held_out, output).first()
    labels = held_out.toPandas()[LABEL].to_numpy()
    train_scores, holdout_scores = (
        brute_force.linear_scores(df.toPandas(), champion.model)
        for df in (train, held_out)
    )
    flagged = holdout_scores >= champion.threshold
    assert (metrics.n, metrics.true_positives, metrics.false_negatives) == (
        500,
        labels[flagged].sum(),
        labels[~flagged].sum(),
    )
    assert metrics.pr_auc == pytest.approx(
        brute_force.average_precision(labels, holdout_scores)
    )
    assert metrics.score_psi == pytest.approx(
        brute_force.psi(train_scores, holdout_scores)
    )
    assert metrics.n_drifted_features == 1
    assert (output / "misclassified").read_table().count() == (flagged != labels).sum()
    drifted_features = [
        entry
        for entry in (output / "drift_report.json").read_json()["features"]
        if entry["drift_detected"]
    ]
    assert [(entry["feature"], entry["severity"]) for entry in drifted_features] == [
        (schema.RARITY, "critical")
    ]
