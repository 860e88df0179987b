"""Train and save individual models, and compare model families."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, when, zeroifnull

from shiftguard.errors import InvalidDataError
from shiftguard.models import selection
from shiftguard.models.boosted import BoostedModel
from shiftguard.models.calibration import calibration_table, calibration_variants
from shiftguard.models.learning_curve import learning_curve
from shiftguard.models.lineage import CROSS_VALIDATION, FIT, PREPROCESSING, Lineage
from shiftguard.models.preprocessing import Preprocessor
from shiftguard.models.recipes import (
    Boosting,
    EarlyStopping,
    LogisticRecipe,
    Recipe,
    TrainingSet,
    fit_recipes,
    get_fit_subset,
    get_stage_lineage,
)
from shiftguard.models.scorer import Scorer, compare_scores
from shiftguard.operators.confusion import with_outcome_columns
from shiftguard.operators.fingerprint import compute_table_fingerprint
from shiftguard.operators.ranking import ranking_metrics, compute_score_bounds
from shiftguard.runtime import run_concurrently, materialize
from shiftguard.schema import ID
from shiftguard.settings import DEFAULTS, Settings
from shiftguard.sources.location import Location


def fit_preprocessing(train: DataFrame, output: Location) -> DataFrame:
    """Fit the preprocessor on ``train``, save it for :func:`load_preprocessing` and return its ``terms``."""
    preprocessor = Preprocessor.fit(train)
    (output / "preprocessing.json").write_json(asdict(preprocessor))
    return (output / "terms").write_table(preprocessor.table(output.spark))


def load_preprocessing(output: Location) -> Preprocessor:
    """Load the preprocessor saved by :func:`fit_preprocessing`."""
    return Preprocessor.from_document((output / "preprocessing.json").read_json())


def train_model(
    recipe: Recipe, train: DataFrame, output: Location, seed: int = DEFAULTS.seed
) -> Scorer:
    """Fit one model and save it in ``output`` with its preprocessor, term names and training metadata."""
    output.require_unfrozen()
    training, fingerprint = run_concurrently(
        output.spark,
        lambda: TrainingSet.of(train),
        lambda: compute_table_fingerprint(train),
    )
    fit_subset = get_fit_subset(recipe, training, seed)
    metadata = {
        "model_family": recipe.family,
        "hyperparameters": asdict(recipe),
        "seed": seed,
        "n_train": training.size,
        "n_fit_rows": fit_subset.size,
        "n_positives": training.positives,
        "train_fingerprint": fingerprint,
        "terms": [term.name for term in training.preprocessor.terms],
    }
    stage_inputs = {"train": train, PREPROCESSING: training.rows, FIT: fit_subset.rows}
    model, lineage = run_concurrently(
        output.spark,
        lambda: recipe.fit(fit_subset, seed),
        lambda: Lineage.of(stage_inputs),
    )
    scorer = Scorer(model, recipe.family, metadata=metadata, lineage=lineage)
    scorer.save(output)
    return scorer


def warm_start_model(
    base_scorer: Scorer,
    additional_trees: int,
    train: DataFrame,
    output: Location,
    seed: int = DEFAULTS.seed,
) -> Scorer:
    """Add trees that learn from ``train`` to saved boosted trees, and save the longer model in ``output``.

    It keeps the settings, preprocessing and threshold of the saved model, and its lineage covers both fits.
    """
    output.require_unfrozen()
    if (
        not isinstance(base_scorer.model, BoostedModel)
        or "hyperparameters" not in base_scorer.metadata
        or not base_scorer.lineage
    ):
        raise InvalidDataError(
            f"{base_scorer.model_version} isn't a model of boosted trees with a training record"
        )
    recipe = Boosting(
        **{
            **base_scorer.metadata["hyperparameters"],
            "trees": len(base_scorer.model.trees) + additional_trees,
        }
    )
    seed = base_scorer.metadata.get("seed", seed)
    metadata = {
        "hyperparameters": asdict(recipe),
        "seed": seed,
        "grown_from": base_scorer.identity,
    }
    lineage = base_scorer.lineage.extended({"train": train, FIT: train})
    extended_scorer = replace(
        base_scorer,
        model=recipe.grow(base_scorer.model, train, seed),
        metadata=metadata,
        lineage=lineage,
    )
    extended_scorer.save(output)
    return extended_scorer


def write_learning_curve(
    scorer: Scorer, train: DataFrame, val: DataFrame, output: Location
) -> DataFrame:
    """Write and return the ``learning_curve`` of saved boosted trees on both folds, at the model's own threshold."""
    output.require_unfrozen()
    if not isinstance(scorer.model, BoostedModel):
        raise InvalidDataError(f"{scorer.model_version} isn't a model of boosted trees")
    examples = train.withColumn("fold", lit("train")).unionByName(
        val.withColumn("fold", lit("val"))
    )
    return (output / "learning_curve").write_table(
        learning_curve(scorer.model, examples, "fold", scorer.threshold)
    )


def check_roundtrip(
    recipe: Recipe, train: DataFrame, val: DataFrame, output: Location
) -> DataFrame:
    """Train, save and reload a model, and return one row reporting whether it reproduces every score on ``val``."""
    fitted = train_model(recipe, train, output)
    reloaded = Scorer.load(output)
    return compare_scores(fitted.model, reloaded.model, val).select(
        "n_rows",
        lit(len(reloaded.metadata["terms"])).alias("n_terms"),
        "max_abs_difference",
        "n_mismatches",
        "roundtrip_ok",
    )


def train_with_early_stopping(
    early_stopping: EarlyStopping,
    train: DataFrame,
    val: DataFrame,
    output: Location,
    seed: int = DEFAULTS.seed,
) -> DataFrame:
    """Save boosted trees cut at their best round, and return one row on how they do on ``val``."""
    output.require_unfrozen()
    fit = early_stopping.fit(train, seed)
    n_holdout = fit.watched.count()
    metadata = {
        "hyperparameters": asdict(early_stopping.boosting),
        "watched_percent": early_stopping.watched_percent,
        "patience": early_stopping.patience,
        "balanced_loss": early_stopping.balanced,
        "seed": seed,
        "n_fit_rows": fit.training.size,
        "best_round": fit.growth.best_round,
        "rounds_fitted": len(fit.growth.trees),
        "watched_losses": [loss / n_holdout for loss in fit.growth.losses],
    }
    lineage = Lineage.of({"train": train, **fit.stages})
    Scorer(
        fit.model, early_stopping.boosting.family, metadata=metadata, lineage=lineage
    ).save(output)
    outcomes = selection.score_candidates(
        {early_stopping.boosting.family: fit.model}, val
    )
    return ranking_metrics(
        outcomes, [], compute_score_bounds(outcomes, val.count())
    ).select(
        lit(fit.training.size).cast("bigint").alias("n_fit"),
        lit(n_holdout).cast("bigint").alias("n_stop"),
        zeroifnull("n").alias("n_val"),
        lit(fit.growth.best_round).alias("best_round"),
        col("pr_auc").alias("val_pr_auc"),
        col("roc_auc").alias("val_roc_auc"),
    )


def prepare_training_data(
    train: DataFrame, settings: Settings
) -> tuple[TrainingSet, list[selection.CrossValidationFold]]:
    """Build the full training set and the cross-validation folds from ``train``."""
    training, folds = run_concurrently(
        train.sparkSession,
        lambda: TrainingSet.of(train),
        lambda: selection.build_cv_folds(train, settings),
    )
    return training, folds


def build_cv_stage(
    folds: Sequence[selection.CrossValidationFold],
) -> dict[str, DataFrame]:
    """Build the cross-validation lineage stage from the shipment IDs actually used in the folds."""
    cv_ids = reduce(
        DataFrame.union,
        (split.select(ID) for fold in folds for split in (fold.rows, fold.others.rows)),
    )
    return {CROSS_VALIDATION: materialize(cv_ids.distinct())}


def compare_model_families(
    train: DataFrame,
    val: DataFrame,
    output: Location,
    settings: Settings = DEFAULTS,
    only_family: str | None = None,
    test_ids: DataFrame | None = None,
) -> DataFrame:
    """Tune each family (or ``only_family``), refit its best hyperparameters and select by validation average precision.

    Writes ``search``, the returned ``comparison`` and the ``winner`` with its threshold. ``test_ids`` are only
    recorded in the winner's lineage.
    """
    output.require_unfrozen()
    training, folds = prepare_training_data(train, settings)
    cv_results = selection.cross_validate(folds, settings, only_family)
    recipes = selection.select_best_recipes(cv_results, settings)
    seed = settings.seed
    models = fit_recipes(recipes, training, seed)
    comparison = selection.ModelComparison.of(
        models,
        lambda name: get_stage_lineage(recipes[name], training, seed),
        val,
        settings,
    )

    is_selected = col("model_family") == comparison.winner
    results = comparison.results.withColumnRenamed(selection.CANDIDATE, "model_family")
    summary = results.join(
        broadcast(cv_results.filter("is_best")), "model_family"
    ).select(
        "model_family",
        col("setting").alias("best_setting"),
        "n_train",
        "n_val",
        "cv_mean",
        "val_pr_auc",
        "val_roc_auc",
        "val_f1",
        is_selected.alias("selected"),
        when(is_selected, col("threshold")).alias("threshold"),
    )
    saved_summary = output.write_tables(search=cv_results, comparison=summary)[
        "comparison"
    ]
    winner = saved_summary.filter("selected").first()
    input_splits = {"train": train, "val": val} | (
        {} if test_ids is None else {"test": test_ids}
    )
    lineage = Lineage.of(
        {**input_splits, **build_cv_stage(folds), **comparison.winner_stages}
    )
    metadata = {
        **winner.asDict(),
        "hyperparameters": asdict(recipes[comparison.winner]),
    }
    scorer = Scorer(
        models[comparison.winner],
        comparison.winner,
        winner.threshold,
        metadata=metadata,
        lineage=lineage,
    )
    scorer.save(output / "winner")
    return saved_summary


def compare_calibrations(
    train: DataFrame, val: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare ranking and calibration metrics across calibration variants of the default logistic model."""
    training, folds = prepare_training_data(train, settings)
    variants = calibration_variants(LogisticRecipe(), training, folds, settings)
    return calibration_table(
        selection.evaluate_candidates(variants, val, settings), training.size
    )
