"""Tests for histogram boosting: parity with a brute-force reference, pass counts, tree growth and early stopping."""

from dataclasses import replace

import numpy as np
import pytest

from shiftguard import schema
from shiftguard.models import boosting, histograms
from shiftguard.models.boosted import BoostedModel
from shiftguard.models.boosting import BoostingTrainer, best_round, train_models
from shiftguard.models.recipes import (
    Boosting,
    EarlyStopping,
    TrainingSet,
    fit_recipes_on_sets,
)
from tests import brute_force
from tests.builders import to_spark_df, make_shipments

SMALL_BOOSTING = Boosting(trees=6, rate=0.3, depth=3)


@pytest.fixture(scope="module")
def training(train):
    return TrainingSet.of(train)


@pytest.fixture(scope="module")
def examples(training):
    return training.examples()


@pytest.fixture(autouse=True)
def frequent_checkpoints(monkeypatch):
    monkeypatch.setattr(boosting, "_PASSES_PER_CHECKPOINT", 4)


def grown(examples, recipe, warm_start=None):
    trainer = BoostingTrainer(examples, recipe, 42, warm_start)
    train_models([trainer])
    return trainer.trees


def assert_same_trees(actual, expected):
    for name, values in vars(actual).items():
        np.testing.assert_array_equal(values, getattr(expected, name), err_msg=name)


def brute_force_boosting(features, labels, thresholds, recipe):
    """Return the log-odds of the training rows, using an exhaustive split search at every node."""
    weights = np.where(labels, (labels == 0).sum() / labels.sum(), 1)
    margin_history = [np.zeros(len(labels))]
    for tree_index in range(recipe.trees):
        nodes = [np.ones(len(labels), bool)]
        for remaining_depth in reversed(range(recipe.depth)):
            probs = brute_force.sigmoid(
                margin_history[max(tree_index - remaining_depth, 0)]
            )
            grad_hess = weights * np.stack((probs - labels, probs * (1 - probs)))
            nodes = [
                child
                for node in nodes
                for child in find_best_split(
                    node, features, thresholds, grad_hess, recipe
                )
            ]
        leaf_updates = (
            leaf * (grad_hess[0] @ leaf) / (grad_hess[1] @ leaf + recipe.l2)
            for leaf in nodes
        )
        margin_history.append(margin_history[-1] - recipe.rate * sum(leaf_updates))
    return margin_history[-1]


def find_best_split(node, features, thresholds, grad_hess, recipe):
    candidates = (
        [node & (features[:, i] <= threshold), node & (features[:, i] > threshold)]
        for i, threshold in thresholds
    )
    valid_splits = [
        split
        for split in candidates
        if min(grad_hess[1] @ mask for mask in split) >= recipe.leaf_weight
    ]
    return max(
        [[node], *valid_splits],
        key=lambda split: sum(
            (grad_hess[0] @ mask) ** 2 / (grad_hess[1] @ mask + recipe.l2)
            for mask in split
        ),
    )


def test_scores_match_brute_force_split_search(train, training, examples):
    recipe = replace(SMALL_BOOSTING, row_share=1, term_share=1, leaf_weight=60)
    grid = examples.grid
    train_pdf = train.toPandas()
    trees = grown(examples, recipe)
    features = brute_force.build_design_matrix(
        train_pdf, training.preprocessor
    ).to_numpy(float)
    bin_edges = [*grid.cuts, *[[0.5]] * sum(grid.category_sizes)]
    thresholds = [
        (feature_index, edge + 1e-12)
        for feature_index, edges in enumerate(bin_edges)
        for edge in edges
    ]
    expected = brute_force.sigmoid(
        brute_force_boosting(
            features, train_pdf[schema.LABEL].to_numpy(), thresholds, recipe
        )
    )
    scores = (
        BoostedModel(training.preprocessor, grid, trees)
        .score(train)
        .toPandas()[schema.SCORE]
    )
    np.testing.assert_allclose(scores, expected, atol=1e-5)
    assert 0 < (trees.gains == 0).sum() < trees.gains.size / 2


def test_categorical_splits_are_one_vs_rest_with_unseen_categories_in_rest(spark):
    shipments_pdf = make_shipments(200, seed=4)
    shipments_pdf[schema.LABEL] = (shipments_pdf[schema.MODE] == "rail").astype(int)
    model = Boosting(trees=2, depth=1, term_share=1).fit(
        TrainingSet.of(to_spark_df(spark, shipments_pdf, "shipments")), 42
    )
    edge_cases_pdf = shipments_pdf[:4].assign(
        transport_mode=["rail", "air", "sea", "drone"],
        declared_value_eur=[np.inf, np.nan, -1, 1e99],
    )
    rail_score, *other_scores = (
        model.score(to_spark_df(spark, edge_cases_pdf, "shipments"))
        .orderBy(schema.ID)
        .toPandas()[schema.SCORE]
    )
    assert rail_score > 0.5 > other_scores[0] == other_scores[1] == other_scores[2]


def test_model_is_unchanged_by_many_tasks_and_multistage_aggregation(
    examples, monkeypatch
):
    recipe = replace(SMALL_BOOSTING, trees=2)
    baseline_trees = grown(examples, recipe)
    monkeypatch.setattr(histograms, "_MAX_VISITS_PER_TASK", 300)
    monkeypatch.setattr(histograms, "_SUMS_MERGED_AT_ONCE", 2)
    assert_same_trees(grown(examples, recipe), baseline_trees)


def test_additional_recipes_and_training_sets_need_no_extra_passes(
    spark, training, val, monkeypatch
):
    original_ask = histograms.HistogramAggregator.ask
    jobs_per_pass = []

    def ask_and_count_jobs(aggregator, requests):
        spark.sparkContext.setJobGroup(f"pass {len(jobs_per_pass)}", "")
        results = original_ask(aggregator, requests)
        jobs_per_pass.append(
            len(
                spark.sparkContext.statusTracker().getJobIdsForGroup(
                    f"pass {len(jobs_per_pass)}"
                )
            )
        )
        return results

    monkeypatch.setattr(histograms.HistogramAggregator, "ask", ask_and_count_jobs)
    baseline_model = SMALL_BOOSTING.fit(training, 42)
    assert len(jobs_per_pass) == SMALL_BOOSTING.trees + SMALL_BOOSTING.depth - 1
    recipes = {
        "same": SMALL_BOOSTING,
        "short": replace(SMALL_BOOSTING, trees=2),
        "flat": Boosting(5, 0.1, 1),
        "slow": Boosting(6, 0.01, 2),
    }
    train_set_models, val_set_models = fit_recipes_on_sets(
        recipes, [training, TrainingSet.of(val)], 42
    )
    assert (
        len(jobs_per_pass) == 2 * (SMALL_BOOSTING.trees + SMALL_BOOSTING.depth - 1)
        and max(jobs_per_pass) == 1
    )
    assert_same_trees(train_set_models["same"].trees, baseline_model.trees)
    assert [len(model.trees) for model in val_set_models.values()] == [6, 2, 5, 6]


def test_training_stops_early_when_patience_is_exhausted(train):
    result = EarlyStopping(Boosting(trees=400, rate=1.0, depth=1), patience=3).fit(
        train, seed=42
    )
    losses = result.growth.losses
    assert len(result.growth.trees) == len(losses) == len(result.model.trees) + 3 < 40
    assert len(result.model.trees) == best_round(losses, 3) == np.argmin(losses) + 1
    validation_pdf = result.model.score(result.watched).toPandas()
    true_class_probs = validation_pdf[schema.SCORE].where(
        validation_pdf[schema.LABEL] == 1, 1 - validation_pdf[schema.SCORE]
    )
    assert min(losses) == pytest.approx(-np.log(true_class_probs).sum(), abs=1e-3)
