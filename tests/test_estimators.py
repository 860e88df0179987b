"""Tests for the custom ``pyspark.ml`` stages in Spark ML pipelines and tuners."""

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder

from shiftguard.errors import InvalidDataError
from shiftguard.models.estimators import ReviewClassifier, ReviewEvaluator, TermEncoder
from shiftguard.models.recipes import Boosting, ForestRecipe
from shiftguard.models.scorer import Scorer
from shiftguard.models.selection import cross_validate, build_cv_folds
from shiftguard.operators.splits import stratified_kfold
from shiftguard.runtime import materialize
from shiftguard.schema import FLAG, LABEL, SCORE
from shiftguard.settings import DEFAULTS
from tests import brute_force
from tests.compare import assert_same_rows


def test_cross_validator_matches_grid_search(train, output):
    settings = DEFAULTS.overridden(
        {"search": {"logistic_c": [0.01, 4.0], "cv_folds": 2}}
    )
    classifier = ReviewClassifier()
    cv = CrossValidator(
        estimator=classifier,
        estimatorParamMaps=ParamGridBuilder()
        .addGrid(classifier.c, settings.search.logistic_c)
        .build(),
        evaluator=ReviewEvaluator(),
        numFolds=2,
        foldCol="cv_fold",
        parallelism=2,
    )
    cv_model = cv.fit(materialize(stratified_kfold(train, 2, settings.seed)))
    search_results = (
        cross_validate(build_cv_folds(train, settings), settings, "logreg")
        .orderBy("setting")
        .collect()
    )
    assert cv_model.avgMetrics == pytest.approx(
        [row.cv_mean for row in search_results], abs=1e-9
    )
    assert cv_model.stdMetrics == pytest.approx(
        [row.cv_std for row in search_results], abs=1e-9
    )

    cv_model.save(output.path)
    assert (
        CrossValidatorModel.load(output.path).bestModel.scorer.identity
        == cv_model.bestModel.scorer.identity
    )
    assert (
        Scorer.load(output / "bestModel" / "release").lineage.manifest().count() == 1500
    )


def test_saved_pipeline_reproduces_scores(train, val, output):
    stages = [
        TermEncoder(),
        DecisionTreeClassifier(labelCol=LABEL, maxDepth=3),
        ReviewClassifier(family="boosted_trees", trees=3, depth=2, threshold=0.52),
    ]
    pipeline_model = Pipeline(stages=stages).fit(train)
    pipeline_model.save(output.path)
    scored_df = PipelineModel.load(output.path).transform(val)
    columns = [*val.columns, "prediction", SCORE, FLAG]
    assert_same_rows(
        scored_df.select(columns),
        pipeline_model.transform(val).select(columns),
        tolerance=0,
    )

    pdf = scored_df.select(LABEL, SCORE, FLAG, "probability").toPandas()
    assert pdf[FLAG].equals(pdf[SCORE] >= 0.52)
    assert ReviewEvaluator().evaluate(scored_df) == pytest.approx(
        brute_force.average_precision(pdf[LABEL], pdf[SCORE])
    )
    tree_evaluator = ReviewEvaluator(scoreCol="probability", metricName="brier_score")
    assert tree_evaluator.evaluate(scored_df) == pytest.approx(
        ((pdf["probability"].str[1] - pdf[LABEL]) ** 2).mean()
    )
    assert not tree_evaluator.isLargerBetter()
    with pytest.raises(InvalidDataError, match="both classes"):
        ReviewEvaluator().evaluate(scored_df.where(f"{LABEL} = 0"))


def test_param_grid_can_span_model_families():
    classifier = ReviewClassifier(trees=7, rate=0.3)
    recipes = [
        classifier.copy({classifier.family: recipe_cls.family}).recipe
        for recipe_cls in (ForestRecipe, Boosting)
    ]
    assert recipes == [ForestRecipe(trees=7), Boosting(trees=7, rate=0.3)]
    with pytest.raises(ValueError, match="Unknown model family"):
        assert ReviewClassifier(family="oracle").recipe
