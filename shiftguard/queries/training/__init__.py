"""Queries for training, comparing, evaluating and auditing models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shiftguard.errors import MissingInputError
from shiftguard.models import selection
from shiftguard.models.recipes import (
    Boosting,
    EarlyStopping,
    ForestRecipe,
    LogisticRecipe,
    Recipe,
    with_max_fit_rows,
)
from shiftguard.models.scorer import Scorer, load_saved_models
from shiftguard.operators.confusion import clean_predictions
from shiftguard.operators.labels import has_valid_label
from shiftguard.operators.validation import get_valid_shipments
from shiftguard.plans import releases, training
from shiftguard.plans.evaluation import check_lineage, evaluate_holdout
from shiftguard.plans.retraining import warm_start_on_outcomes, retrain_on_outcomes
from shiftguard.queries.run import Option, QueryContext, fails_when
from shiftguard.runtime import map_concurrently, materialize
from shiftguard.schema import FEATURES, FOLDS, ID, LABEL, SCORE
from shiftguard.sources.location import Location


def _fit_and_score(ctx: QueryContext, recipe: Recipe) -> DataFrame:
    recipe = with_max_fit_rows(recipe, ctx.settings.search.max_fit_rows)
    scorer = training.train_model(
        recipe, ctx.fold("train"), ctx.folder, ctx.settings.seed
    )
    return scorer.score(ctx.lazy_fold("val")).select(ID, LABEL, SCORE)


def _load_or_train_boosted_trees(ctx: QueryContext, trees: int) -> Scorer:
    """The run's saved model, or else new boosted trees that are saved as ``model``."""
    if ctx.model:
        return ctx.champion
    ctx.folder.require_unfrozen()
    return training.train_model(
        Boosting(trees), ctx.fold("train"), ctx.folder / "model", ctx.settings.seed
    )


def _load_manifest_folds(ctx: QueryContext) -> list[DataFrame]:
    """Load valid shipments per ``split_manifest`` fold. A shipment listed in multiple folds appears in each."""
    valid_df = materialize(get_valid_shipments(ctx.table("shipments")))
    manifest_df = ctx.table("split_manifest")
    fold_dfs = (
        valid_df.join(
            manifest_df.filter(col("fold") == fold).distinct(), ID, "left_semi"
        )
        for fold in FOLDS
    )
    return map_concurrently(ctx.spark, materialize, fold_dfs)


def logistic_regression_fit(
    spark: SparkSession, tables: str, *, c: float = 1.0, **options: Option
) -> DataFrame:
    """Train and save the class-balanced logistic model, and score the validation fold."""
    ctx = QueryContext(spark, tables, **options)
    return _fit_and_score(ctx, LogisticRecipe(c))


def random_forest_scores(
    spark: SparkSession, tables: str, *, trees: int = 100, **options: Option
) -> DataFrame:
    """Train and save the class-balanced random forest, and score the validation fold."""
    ctx = QueryContext(spark, tables, **options)
    return _fit_and_score(ctx, ForestRecipe(trees))


def boosted_trees_scores(
    spark: SparkSession, tables: str, *, trees: int = 100, **options: Option
) -> DataFrame:
    """Train and save gradient-boosted trees with positives weighted up, and score the validation fold.

    Given a saved ``model`` of boosted trees, add that many ``trees`` to it instead of starting anew.
    """
    ctx = QueryContext(spark, tables, **options)
    if not ctx.model:
        return _fit_and_score(ctx, Boosting(trees))
    scorer = training.warm_start_model(
        ctx.champion, trees, ctx.fold("train"), ctx.folder, ctx.settings.seed
    )
    return scorer.score(ctx.lazy_fold("val")).select(ID, LABEL, SCORE)


def boosted_early_stopping(
    spark: SparkSession, tables: str, *, balanced_loss: bool = False, **options: Option
) -> DataFrame:
    """Train boosted trees that stop on a slice of the training fold, leaving validation untouched.

    With ``balanced_loss`` the slice's loss has the class weights of training, which notices overfitting much sooner.
    """
    ctx = QueryContext(spark, tables, **options)
    early_stopping = EarlyStopping(balanced=balanced_loss)
    return training.train_with_early_stopping(
        early_stopping, *ctx.folds("train", "val"), ctx.folder, ctx.settings.seed
    )


def boosted_learning_curve(
    spark: SparkSession, tables: str, *, trees: int = 100, **options: Option
) -> DataFrame:
    """Compute training and validation loss and review decisions per boosting iteration, to diagnose overfitting.

    Uses the saved boosted ``model`` if given; otherwise trains a new one with ``trees`` trees.
    """
    ctx = QueryContext(spark, tables, **options)
    return training.write_learning_curve(
        _load_or_train_boosted_trees(ctx, trees),
        ctx.lazy_fold("train"),
        ctx.lazy_fold("val"),
        ctx.folder,
    )


def boosted_growth_on_outcomes(
    spark: SparkSession,
    tables: str,
    *,
    trees: int = 100,
    more_trees: int = 30,
    last_fitting_batch: int = 6,
    **options: Option,
) -> DataFrame:
    """Warm-start a boosted model on reviewed live shipments, and evaluate the improvement on later weeks.

    The champion here is the saved boosted ``model`` if given, otherwise a new one with ``trees`` trees.
    """
    ctx = QueryContext(spark, tables, **options)
    live_df = ctx.table("monitored_shipments")
    outcomes_df = ctx.table("review_outcomes")
    base_model = _load_or_train_boosted_trees(ctx, trees)
    return warm_start_on_outcomes(
        live_df,
        outcomes_df,
        base_model,
        more_trees,
        last_fitting_batch,
        ctx.folder,
        ctx.settings,
    )


def model_roundtrip_check(
    spark: SparkSession, tables: str, **options: Option
) -> DataFrame:
    """Verify that scores are unchanged after saving and reloading the logistic model and its preprocessor."""
    ctx = QueryContext(spark, tables, **options)
    return training.check_roundtrip(
        LogisticRecipe(), ctx.fold("train"), ctx.lazy_fold("val"), ctx.folder
    )


def interaction_probe(spark: SparkSession, tables: str, **options: Option) -> DataFrame:
    """Evaluate whether explicit interaction features improve the logistic model."""
    ctx = QueryContext(spark, tables, **options)
    return selection.evaluate_interactions(
        *ctx.folds("train", "val"), ctx.settings.seed
    )


def calibration_comparison(
    spark: SparkSession, tables: str, **options: Option
) -> DataFrame:
    """Compare the weighted, unweighted, sigmoid-calibrated and isotonic-calibrated logistic models."""
    ctx = QueryContext(spark, tables, **options)
    return training.compare_calibrations(*ctx.folds("train", "val"), ctx.settings)


def grid_search_cv(spark: SparkSession, tables: str, **options: Option) -> DataFrame:
    """Run a cross-validated grid search over the four model families on the training fold."""
    ctx = QueryContext(spark, tables, **options)
    return selection.cross_validate(
        selection.build_cv_folds(ctx.fold("train"), ctx.settings), ctx.settings
    )


def model_comparison(spark: SparkSession, tables: str, **options: Option) -> DataFrame:
    """Refit each family with its best hyperparameters, and save the best model on validation with its threshold."""
    ctx = QueryContext(spark, tables, **options)
    return training.compare_model_families(
        *ctx.folds("train", "val"), ctx.folder, ctx.settings
    )


def robustness_grid(spark: SparkSession, tables: str, **options: Option) -> DataFrame:
    """Test whether tree ensembles from an extended grid search outperform the logistic model on validation."""
    ctx = QueryContext(spark, tables, **options)
    return selection.build_robustness_table(
        selection.run_extended_search(*ctx.folds("train", "val"), ctx.settings)
    )


def retraining_on_outcomes(
    spark: SparkSession, tables: str, *, last_fitting_batch: int = 6, **options: Option
) -> DataFrame:
    """Retrain the logistic model on reviewed live shipments, and evaluate it against the champion on later weeks.

    The result recommends one of the two models. This query never replaces the champion.
    """
    ctx = QueryContext(spark, tables, **options)
    live_df = ctx.table("monitored_shipments")
    outcomes_df = ctx.table("review_outcomes")
    return retrain_on_outcomes(
        live_df, outcomes_df, ctx.champion, last_fitting_batch, ctx.folder, ctx.settings
    )


def holdout_evaluation(
    spark: SparkSession, tables: str, **options: Option
) -> DataFrame:
    """Evaluate the champion once on the test fold, with error analysis and a train-versus-test drift check."""
    ctx = QueryContext(spark, tables, **options)
    return evaluate_holdout(ctx.champion, *ctx.folds(*FOLDS), ctx.folder, ctx.settings)


def holdout_lineage_check(
    spark: SparkSession,
    tables: str,
    *,
    manifest: str | None = None,
    evaluation: str | None = None,
    **options: Option,
) -> DataFrame:
    """Check that the evaluation data does not overlap a model's training and validation folds.

    Fold assignments come from ``manifest``, the saved ``model`` or ``split_manifest``, in that order of precedence.
    Checks the table at ``evaluation`` if given; otherwise checks the test fold, shipments with saved test
    predictions and labelled live shipments.
    """
    ctx = QueryContext(spark, tables, **options)
    if manifest or not ctx.model:
        manifest_df = (
            Location(spark, manifest).read_table()
            if manifest
            else ctx.table("split_manifest")
        )
    elif ctx.champion.lineage:
        manifest_df = ctx.champion.lineage.manifest()
    else:
        raise MissingInputError(
            f"The model at {ctx.model} has no record of its folds; name a manifest"
        )
    if evaluation:
        return check_lineage(
            {evaluation: Location(spark, evaluation).read_table()},
            manifest_df,
            ctx.folder,
        )
    labelled_ids_df = (
        ctx.table("review_outcomes").filter(has_valid_label()).select(ID).distinct()
    )
    evaluation_sets = {
        "stored_test" if ctx.splits else "time_test": ctx.lazy_fold("test", [ID]),
        "saved_test": clean_predictions(
            ctx.table("predictions").filter(col("fold") == "test")
        ),
        "live_labelled": ctx.table("monitored_shipments")
        .select(ID)
        .distinct()
        .join(labelled_ids_df, ID),
    }
    return check_lineage(evaluation_sets, manifest_df, ctx.folder)


def model_release_verification(
    spark: SparkSession, tables: str, **options: Option
) -> DataFrame:
    """Freeze each saved model as a checksummed release, and verify that only unmodified copies can be used to score.

    If ``model`` is given, verify only that release and fail if it is not ready.
    """
    ctx = QueryContext(spark, tables, **options)
    if ctx.model:
        return releases.verify_release(
            Location(spark, ctx.model), ctx.lazy_fold("val", FEATURES)
        )
    return releases.run_release_trials(
        load_saved_models(ctx.table("linear_models")),
        ctx.fold("val", FEATURES),
        ctx.folder,
    )
