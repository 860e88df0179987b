"""Model selection: cross-validation on the training set, then comparison on the validation set.

No function in this module uses the test fold.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    desc,
    lit,
    row_number,
    stddev_pop,
    when,
    zeroifnull,
)

from shiftguard.functions.features import interaction_features, with_model_inputs
from shiftguard.functions.text import translate
from shiftguard.models.boosted import BoostedModel, score_models
from shiftguard.models.lineage import THRESHOLD
from shiftguard.models.recipes import (
    Boosting,
    EarlyStopping,
    ForestRecipe,
    LogisticRecipe,
    PriorRecipe,
    Recipe,
    TrainingSet,
    with_max_fit_rows,
    fit_recipes_on_sets,
    fit_recipes,
    get_stage_lineage,
)
from shiftguard.models.release import Model
from shiftguard.models.trees import ForestModel
from shiftguard.operators.confusion import (
    with_outcome_columns,
    classification_metrics,
    select_threshold,
)
from shiftguard.operators.ranking import ranking_metrics, compute_score_bounds
from shiftguard.operators.reliability import calibration_error
from shiftguard.operators.splits import stratified_kfold
from shiftguard.runtime import run_concurrently, map_concurrently, materialize
from shiftguard.schema import NUMERIC_INPUTS
from shiftguard.settings import DEFAULTS, SearchSettings, Settings

CANDIDATE = "candidate"
EARLY_STOPPED = "boosted_trees_early_stopping"

# Floating-point sums across tasks vary in their last bits; rounding lets models with equal scores tie exactly.
_TIE_DECIMALS = 12

# Extended search: the usual best hyperparameters for each family, then larger forests and more boosting rounds.
# ForestRecipe(trees, depth, min rows per leaf, feature subset strategy);
# Boosting(trees, learning rate, depth, min leaf weight, row sampling rate, feature sampling rate).
EXTENDED_SEARCH_RECIPES: dict[str, Recipe] = {
    "logreg_original_best": LogisticRecipe(c=4.0),
    "random_forest_original_best": ForestRecipe(trees=80, depth=6),
    "boosted_trees_original_best": Boosting(trees=80, rate=0.05, depth=3),
    "random_forest_robust_1": ForestRecipe(200, 8, 2, "sqrt"),
    "random_forest_robust_2": ForestRecipe(200, 16, 8, "sqrt"),
    "random_forest_robust_3": ForestRecipe(300, 30, 4, "sqrt"),
    "random_forest_robust_4": ForestRecipe(400, 12, 2, "0.5"),
    "random_forest_robust_5": ForestRecipe(400, 20, 8, "log2"),
    "random_forest_robust_6": ForestRecipe(300, 8, 1, "sqrt", balanced=False),
    "boosted_trees_robust_1": Boosting(150, 0.05, 3, 5, 0.8, 0.8),
    "boosted_trees_robust_2": Boosting(200, 0.1, 4, 3, 0.9, 0.9),
    "boosted_trees_robust_3": Boosting(300, 0.05, 5, 5, 0.8, 0.7),
    "boosted_trees_robust_4": Boosting(400, 0.03, 4, 7, 0.7, 0.8),
    "boosted_trees_robust_5": Boosting(250, 0.08, 6, 1, 1.0, 1.0),
}


def score_candidates(models: Mapping[str, Model], df: DataFrame) -> DataFrame:
    """Score the labelled ``df`` with every model and return the outcomes, with the model name in ``candidate``.

    Scores are materialized to keep the models out of downstream query plans. Each MLlib forest is large enough to
    get its own job; all other models share one. Boosted models from the same training set also share a single scan
    of the data.
    """

    def score_group(group: Mapping[str, Model]) -> DataFrame:
        name, *others = group
        if others:
            scored_df = score_models(group, df, CANDIDATE)
        else:
            scored_df = group[name].score(df).withColumn(CANDIDATE, lit(name))
        return with_outcome_columns(scored_df).select(
            CANDIDATE, "score", "positives", "negatives"
        )

    def run_scoring_job(names: Sequence[str]) -> DataFrame:
        groups = defaultdict(dict)
        for name in names:
            model = models[name]
            group_key = (
                (model.preprocessor, repr(model.grid))
                if isinstance(model, BoostedModel)
                else name
            )
            groups[group_key][name] = model
        return materialize(reduce(DataFrame.union, map(score_group, groups.values())))

    forests = [name for name, model in models.items() if isinstance(model, ForestModel)]
    jobs = filter(
        None,
        [
            [name for name in models if name not in forests],
            *([name] for name in forests),
        ],
    )
    return reduce(
        DataFrame.union, map_concurrently(df.sparkSession, run_scoring_job, jobs)
    )


def evaluate_candidates(
    models: Mapping[str, Model], val: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per ``candidate`` with its validation metrics, selected threshold and recall at that threshold."""
    group_cols = [CANDIDATE]
    outcomes = score_candidates(models, val)
    metric_dfs = [
        ranking_metrics(
            outcomes,
            group_cols,
            compute_score_bounds(outcomes, len(models) * val.count()),
        ).select(
            CANDIDATE,
            col("n").alias("n_val"),
            F.round("pr_auc", _TIE_DECIMALS).alias("val_pr_auc"),
            col("roc_auc").alias("val_roc_auc"),
            F.round("brier_score", _TIE_DECIMALS).alias("val_brier"),
        ),
        classification_metrics(
            outcomes, group_cols, settings.evaluation.frozen_threshold
        ).select(CANDIDATE, col("recall_positive").alias("recall_frozen")),
        select_threshold(outcomes, group_cols, "val", settings.threshold).select(
            CANDIDATE, "threshold", col("recall_positive").alias("val_recall")
        ),
        classification_metrics(outcomes, group_cols).select(
            CANDIDATE, col("f1_positive").alias("val_f1")
        ),
        *(
            calibration_error(outcomes, group_cols, bins).withColumnRenamed(
                "ece", f"val_ece_{bins}"
            )
            for bins in (8, 10)
        ),
    ]
    return materialize(
        reduce(lambda left, right: left.join(broadcast(right), CANDIDATE), metric_dfs)
    )


def select_best_candidate(results: DataFrame, candidates: Sequence[str]) -> str:
    """Return the candidate with the highest validation average precision, breaking ties by input order."""
    pr_auc_by_name = dict(results.select(CANDIDATE, "val_pr_auc").collect())
    return max(candidates, key=lambda name: pr_auc_by_name.get(name) or 0.0)


@dataclass(frozen=True)
class CrossValidationFold:
    """A held-out fold of the training rows, and a training set built only from the remaining folds."""

    number: int
    rows: DataFrame
    others: TrainingSet


def build_cv_folds(
    train: DataFrame, settings: Settings = DEFAULTS
) -> list[CrossValidationFold]:
    """Split ``train`` into stratified cross-validation folds."""
    folds_df = materialize(
        stratified_kfold(train, settings.search.cv_folds, settings.seed)
    )

    def build_fold(index: int) -> CrossValidationFold:
        is_held_out = col("cv_fold") == index
        return CrossValidationFold(
            index,
            folds_df.filter(is_held_out),
            TrainingSet.of(folds_df.filter(~is_held_out)),
        )

    return map_concurrently(
        train.sparkSession, build_fold, range(settings.search.cv_folds)
    )


def build_search_grid(search: SearchSettings = DEFAULTS.search) -> dict[str, Recipe]:
    """Build the hyperparameter grid for all four families, simplest first, keyed by ``setting``."""
    boosting_params = product(
        search.boosting_trees, search.boosting_rates, search.boosting_depths
    )
    recipes = [
        PriorRecipe(),
        *(LogisticRecipe(c) for c in search.logistic_c),
        *(
            ForestRecipe(trees, depth)
            for trees, depth in product(search.forest_trees, search.forest_depths)
        ),
        *(Boosting(trees, rate, depth) for trees, rate, depth in boosting_params),
    ]
    return {
        recipe.setting: with_max_fit_rows(recipe, search.max_fit_rows)
        for recipe in recipes
    }


def cross_validate(
    folds: Sequence[CrossValidationFold],
    settings: Settings = DEFAULTS,
    family: str | None = None,
) -> DataFrame:
    """Return the mean and standard deviation of held-out average precision for each setting in the grid.

    If ``family`` is given, only that model family is evaluated.
    """
    grid = {
        name: recipe
        for name, recipe in build_search_grid(settings.search).items()
        if family in (None, recipe.family)
    }
    fitted = fit_recipes_on_sets(grid, [fold.others for fold in folds], settings.seed)

    def score_fold(index: int) -> DataFrame:
        return score_candidates(fitted[index], folds[index].rows).withColumn(
            "cv_fold", lit(folds[index].number)
        )

    outcomes = reduce(
        DataFrame.union,
        map_concurrently(folds[0].rows.sparkSession, score_fold, range(len(folds))),
    )
    family_col = translate(
        col(CANDIDATE), {name: recipe.family for name, recipe in grid.items()}
    )
    n_held_out = reduce(DataFrame.union, (fold.rows for fold in folds)).count()
    rank_window = Window.partitionBy("model_family").orderBy(desc("cv_mean"), "setting")
    return materialize(
        ranking_metrics(
            outcomes,
            [CANDIDATE, "cv_fold"],
            compute_score_bounds(outcomes, len(grid) * n_held_out),
        )
        .groupBy(family_col.alias("model_family"), col(CANDIDATE).alias("setting"))
        .agg(
            F.sum("n").alias("n_train"),
            F.round(avg("pr_auc"), _TIE_DECIMALS).alias("cv_mean"),
            stddev_pop("pr_auc").alias("cv_std"),
        )
        .withColumn("is_best", row_number().over(rank_window) == 1)
    )


def select_best_recipes(
    cv_results: DataFrame, settings: Settings = DEFAULTS
) -> dict[str, Recipe]:
    """Return the best recipe per family from the output of :func:`cross_validate`."""
    best_names = {row.setting for row in cv_results.filter("is_best").collect()}
    return {
        recipe.family: recipe
        for name, recipe in build_search_grid(settings.search).items()
        if name in best_names
    }


@dataclass(frozen=True)
class ModelComparison:
    """Fitted candidates, their :func:`evaluate_candidates` results, and the best candidate's name and stage lineage."""

    models: Mapping[str, Model]
    results: DataFrame
    winner: str
    winner_stages: Mapping[str, DataFrame]

    @classmethod
    def of(
        cls,
        models: Mapping[str, Model],
        get_lineage: Callable[[str], Mapping[str, DataFrame]],
        val: DataFrame,
        settings: Settings = DEFAULTS,
    ) -> ModelComparison:
        """Evaluate ``models`` on ``val``. ``get_lineage`` maps a model name to the shipments used in each stage."""
        results = evaluate_candidates(models, val, settings)
        winner = select_best_candidate(results, list(models))
        return cls(models, results, winner, {**get_lineage(winner), THRESHOLD: val})


def run_extended_search(
    train: DataFrame,
    val: DataFrame,
    settings: Settings = DEFAULTS,
    recipes: Mapping[str, Recipe] = EXTENDED_SEARCH_RECIPES,
    early_stopping: EarlyStopping = EarlyStopping(),
) -> ModelComparison:
    """Test whether tree ensembles larger than those in the search grid outperform the logistic model."""
    recipes = {
        name: with_max_fit_rows(recipe, settings.search.max_fit_rows)
        for name, recipe in recipes.items()
    }
    monitored, train_set = run_concurrently(
        train.sparkSession,
        lambda: early_stopping.prepare(train, settings.seed),
        lambda: TrainingSet.of(train),
    )
    models = fit_recipes(
        recipes, train_set, settings.seed, alongside=[monitored.growth]
    )

    def get_lineage(name: str) -> Mapping[str, DataFrame]:
        return (
            monitored.stages
            if name == EARLY_STOPPED
            else get_stage_lineage(recipes[name], train_set, settings.seed)
        )

    return ModelComparison.of(
        {**models, EARLY_STOPPED: monitored.model}, get_lineage, val, settings
    )


def build_robustness_table(comparison: ModelComparison) -> DataFrame:
    """Return one row of validation metrics per candidate from :func:`run_extended_search`."""
    return comparison.results.select(
        CANDIDATE,
        "n_val",
        "val_pr_auc",
        "val_roc_auc",
        "val_brier",
        col("val_ece_8").alias("val_ece"),
        (col(CANDIDATE) == comparison.winner).alias("is_winner"),
    )


def evaluate_interactions(
    train: DataFrame,
    val: DataFrame,
    seed: int = DEFAULTS.seed,
    base_train_set: TrainingSet | None = None,
) -> DataFrame:
    """Return one row with the logistic model's validation average precision with and without interaction features.

    Pass ``base_train_set`` to reuse a training set already built from ``train`` with the default features.
    """
    interactions = interaction_features()
    train, val = (
        with_model_inputs(df).withColumns(interactions) for df in (train, val)
    )
    feature_sets = {
        "base": NUMERIC_INPUTS,
        "interaction": (*NUMERIC_INPUTS, *interactions),
    }
    models = run_concurrently(
        train.sparkSession,
        lambda: LogisticRecipe().fit(
            base_train_set or TrainingSet.of(train, feature_sets["base"]), seed
        ),
        lambda: LogisticRecipe().fit(
            TrainingSet.of(train, feature_sets["interaction"]), seed
        ),
    )
    base_auc, interaction_auc = (
        F.max(when(col(CANDIDATE) == name, col("pr_auc"))) for name in feature_sets
    )
    return ranking_metrics(
        score_candidates(dict(zip(feature_sets, models)), val), [CANDIDATE]
    ).agg(
        lit(train.count()).cast("bigint").alias("n_train"),
        zeroifnull(F.max("n")).alias("n_val"),
        base_auc.alias("base_pr_auc"),
        interaction_auc.alias("interaction_pr_auc"),
        (interaction_auc - base_auc).alias("delta_pr_auc"),
    )
