"""Tests for fitting, saving and explaining individual models."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from shiftguard import schema
from shiftguard.errors import InvalidDataError, LeakageError, MissingInputError
from shiftguard.explain import linear
from shiftguard.models.boosting import best_round
from shiftguard.models.calibrated import IsotonicCalibrator
from shiftguard.models.preprocessing import NumericTerm, Preprocessor
from shiftguard.models.recipes import (
    Boosting,
    ForestRecipe,
    LogisticRecipe,
    PriorRecipe,
    TrainingSet,
    fit_recipes,
)
from shiftguard.models.scorer import Scorer, compare_scores
from shiftguard.plans import training as training_jobs
from shiftguard.queries import training as queries
from shiftguard.runtime import create_local_df
from shiftguard.schema import ID, LABEL, SCORE
from shiftguard.sources.tables import read_table
from tests import brute_force
from tests.builders import to_spark_df, make_shipments

RECIPES = {
    "prior": PriorRecipe(),
    "logistic": LogisticRecipe(c=0.25),
    "forest": ForestRecipe(trees=20, depth=4),
    "short forest": ForestRecipe(trees=10, depth=4),
    "boosting": Boosting(trees=6, depth=3),
    "short boosting": Boosting(trees=3, depth=3),
}


@pytest.fixture(scope="module")
def training(train):
    return TrainingSet.of(train)


@pytest.fixture(scope="module")
def models(training):
    return fit_recipes(RECIPES, training, seed=42)


@pytest.fixture(scope="module")
def odd_rows():
    shipments_pdf = make_shipments(6, seed=9)
    shipments_pdf[schema.VALUE] = [np.nan, np.inf, -np.inf, -1.0, -0.5, 1e5]
    shipments_pdf[schema.MODE] = [None, "drone", "Air", "", "air", "sea"]
    return shipments_pdf


def test_logistic_scores_match_exact_optimum(train, val, training, models):
    train_pdf = train.toPandas()
    scored_pdf = models["logistic"].score(val).toPandas()
    labels = train_pdf[LABEL].to_numpy()
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    beta = brute_force.fit_logistic_newton(
        brute_force.build_design_matrix(train_pdf, training.preprocessor),
        labels,
        weights,
        1 / 0.25,
    )
    expected = brute_force.sigmoid(
        brute_force.build_design_matrix(scored_pdf, training.preprocessor) @ beta[:-1]
        + beta[-1]
    )
    np.testing.assert_allclose(scored_pdf[SCORE], expected, rtol=1e-9)


@pytest.mark.parametrize(
    ("query", "options"),
    [
        (queries.logistic_regression_fit, {}),
        (queries.random_forest_scores, {"trees": 20}),
        (queries.boosted_trees_scores, {"trees": 10}),
    ],
)
def test_shipment_models_beat_chance_on_validation_set(
    spark, tables, output, query, options
):
    scored_pdf = query(spark, tables, output=output.path, **options).toPandas()
    assert scored_pdf[ID].is_unique and scored_pdf[SCORE].between(0, 1).all()
    assert brute_force.roc_auc(scored_pdf[LABEL], scored_pdf[SCORE]) >= 0.58
    assert len(Scorer.load(output).metadata["terms"]) == 35


def test_roundtrip_job_reports_no_mismatches(train, val, output):
    assert training_jobs.check_roundtrip(
        LogisticRecipe(), train, val, output
    ).first() == (600, 35, 0, 0, True)


def test_calibration_errors_on_shipment_table(spark, tables):
    errors = dict(
        queries.calibration_comparison(spark, tables)
        .select("variant", "val_ece")
        .collect()
    )
    assert errors.pop("logreg_uncalibrated_weighted") > 0.2
    assert len(errors) == 3 and max(errors.values()) < 0.06


def test_invalid_feature_values_are_imputed_or_ignored(spark, training, odd_rows):
    design_pdf = (
        training.preprocessor.design(to_spark_df(spark, odd_rows, "shipments"), [ID])
        .orderBy(ID)
        .toPandas()
    )
    expected = brute_force.build_design_matrix(odd_rows, training.preprocessor)
    numeric_columns = list(schema.NUMERIC_INPUTS)
    np.testing.assert_allclose(design_pdf[numeric_columns], expected[numeric_columns])
    one_hot = expected.drop(columns=numeric_columns)
    assert list(map(list, design_pdf["active_terms"])) == [
        sorted(one_hot.columns[row == 1]) for row in one_hot.to_numpy()
    ]


def test_preprocessing_handles_constant_all_null_and_tied_features(spark, output):
    shipments_pdf = make_shipments(4, seed=1).assign(
        route_rarity=np.nan,
        documentation_count=[0.1, 0.1, 0.1, np.nan],
        transport_mode=["sea", "air"] * 2,
    )
    training_jobs.fit_preprocessing(
        to_spark_df(spark, shipments_pdf, "shipments"), output
    )
    terms = {term.name: term for term in training_jobs.load_preprocessing(output).terms}
    assert terms[schema.RARITY] == NumericTerm(schema.RARITY, 0, 0, 1)
    assert terms[schema.DOCUMENTS] == NumericTerm(schema.DOCUMENTS, 0.1, 0.1, 1)
    assert (
        terms["transport_mode_air"].is_fill,
        terms["transport_mode_sea"].is_fill,
    ) == (True, False)


def test_invalid_training_input_is_rejected(train):
    with pytest.raises(LeakageError, match=schema.PERIOD):
        Preprocessor.fit(train, [schema.VALUE, schema.PERIOD])
    with pytest.raises(InvalidDataError, match="both classes"):
        TrainingSet.of(train.where(col(LABEL) == 0))


@pytest.mark.parametrize("name", ["logistic", "short forest", "short boosting"])
def test_saved_model_reproduces_scores_and_ranks_held_out_rows(
    models, val, output, name
):
    saved = Scorer(models[name], name, 0.4, metadata={"note": "kept"})
    saved.save(output)
    loaded = Scorer.load(output)
    assert (loaded.model_version, loaded.threshold, loaded.metadata) == (
        name,
        0.4,
        {"note": "kept"},
    )
    assert loaded.identity == saved.identity
    assert compare_scores(models[name], loaded.model, val).first() == (600, 0, 0, True)
    scored_pdf = loaded.score(val).toPandas()
    assert brute_force.roc_auc(scored_pdf[LABEL], scored_pdf[SCORE]) > 0.7


def test_compare_scores_detects_different_models(models, val):
    assert (
        compare_scores(models["forest"], models["short forest"], val)
        .first()
        .n_mismatches
        == 600
    )


def test_truncated_ensemble_matches_shorter_fit_on_repartitioned_rows(
    train, val, models
):
    refitted = RECIPES["short boosting"].fit(
        TrainingSet.of(train.repartition(5, schema.VALUE)), seed=42
    )
    assert compare_scores(models["short boosting"], refitted, val).first().roundtrip_ok


def test_missing_incomplete_or_invalid_model_raises(spark, tables, champion, output):
    with pytest.raises(MissingInputError, match="No saved model"):
        Scorer.load(output)
    champion.save(output)
    model_json = (output.current() / "model.json").read_json()
    del model_json["model"]["coefficients"][schema.VALUE]
    (output.current() / "model.json").write_json(model_json)
    with pytest.raises(MissingInputError, match="incomplete"):
        Scorer.load(output)
    with pytest.raises(MissingInputError, match="champion"):
        Scorer.champion_of(
            read_table(spark, tables, "linear_models").where("NOT is_champion")
        )
    with pytest.raises(InvalidDataError, match="threshold"):
        replace(champion, threshold=1.5)


def test_best_round_respects_early_stopping_patience():
    losses = [5, 4, 4, 4.5, 3, 3.5]
    assert [best_round(losses, patience) for patience in (1, 2, 3)] == [2, 2, 5]


@pytest.mark.parametrize("n_knots", [1, 2, 7, 8])
def test_isotonic_calibrator_interpolates_between_knots(spark, n_knots):
    knots, levels = np.sort(
        np.random.default_rng(n_knots).random((2, n_knots))
    ).tolist()
    values = [-5.0, *knots, *np.linspace(0, 1, 20), 5.0]
    calibrated_df = create_local_df(spark, zip(values), "x double").select(
        IsotonicCalibrator(knots, levels)(col("x"))
    )
    np.testing.assert_allclose(
        [row[0] for row in calibrated_df.collect()], np.interp(values, knots, levels)
    )


def test_max_fit_rows_limits_tree_size(training):
    sample = training.at_most(100, seed=42)
    assert (sample.matrix.count(), sample.positives) == (
        100,
        round(training.positives / 15),
    )
    recipe = ForestRecipe(trees=2, depth=30, leaf_rows=4)
    n_nodes_sampled, n_nodes_full = (
        replace(recipe, max_fit_rows=max_rows).fit(training, 42).ensemble.totalNumNodes
        for max_rows in (100, 1500)
    )
    assert n_nodes_sampled < recipe.trees * 2 * 100 / recipe.leaf_rows < n_nodes_full


def predict_conditional_expectation(tree, terms, known_features):
    if not isinstance(tree, tuple):
        return tree
    split_feature, term, threshold, left_fraction, left, right = tree
    left_weight = (
        float(terms[term] <= threshold)
        if split_feature in known_features
        else left_fraction
    )
    return left_weight * predict_conditional_expectation(
        left, terms, known_features
    ) + (1 - left_weight) * predict_conditional_expectation(
        right, terms, known_features
    )


def test_representative_rows_are_not_duplicated(champion, val):
    for n_rows, expected_names in [(0, []), (1, ["lowest"]), (2, ["lowest", "middle"])]:
        examples_df = linear.select_representative_rows(
            champion.score(val.orderBy(ID).limit(n_rows))
        )
        assert [
            row.example for row in examples_df.orderBy(SCORE).collect()
        ] == expected_names


def test_contributions_must_reconstruct_score(champion, val):
    tampered_df = champion.score(val).withColumn(SCORE, col(SCORE) + 1e-6)
    with pytest.raises(Exception, match="rebuild"):
        linear.with_contributions(tampered_df, champion.model).select("logit").first()
