"""Model families and their hyperparameters, fitted on a shared training set."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from fractions import Fraction
from itertools import chain, product
from typing import Any, ClassVar

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, when, xxhash64

from shiftguard.errors import InvalidDataError
from shiftguard.functions.features import with_model_inputs
from shiftguard.models.boosted import BoostedModel
from shiftguard.models.boosting import BoostingTrainer, TreeSettings, train_models
from shiftguard.models.forest_growth import ForestTrainer, train_forest, terms_per_split
from shiftguard.models.histograms import BoostingDataset
from shiftguard.models.lineage import EARLY_STOPPING, FIT, PREPROCESSING
from shiftguard.models.linear import ConstantModel, LinearModel
from shiftguard.models.newton import LogisticFitState, solve_logistic_fits
from shiftguard.models.packed_forest import PackedForest
from shiftguard.models.preprocessing import Preprocessor
from shiftguard.models.release import Model
from shiftguard.models.split_grid import SplitGrid, fit_split_grid
from shiftguard.models.trees import ForestModel
from shiftguard.operators.splits import stratified_holdout, sample_exact_size
from shiftguard.runtime import run_concurrently, map_concurrently, materialize
from shiftguard.schema import ID, LABEL, NUMERIC_INPUTS
from shiftguard.settings import DEFAULTS

_MIN_ROWS_PER_TASK = 15_000
_MAX_ROWS_PER_TASK = 1_000_000
# Limit on rows * trees * depth. MLlib rescans all rows and resends the trees for every few thousand nodes.
_MAX_MLLIB_VISITS = 100_000_000


def _choose_num_partitions(rows: int) -> int:
    """Choose a partition count for training.

    Fitting makes hundreds of passes, so small tables get few partitions. Partition size grows with the table, up to
    a limit.
    """
    return math.ceil(
        max((rows / _MIN_ROWS_PER_TASK) ** (2 / 3), rows / _MAX_ROWS_PER_TASK)
    )


def _build_feature_matrix(rows: DataFrame, preprocessor: Preprocessor) -> DataFrame:
    return (
        with_model_inputs(rows)
        .select(preprocessor.values, LABEL, xxhash64(ID))
        .toDF("terms", "label", "draw")
    )


def _to_mllib_vectors(rows: DataFrame, size: int) -> DataFrame:
    """Convert a weighted feature matrix to MLlib format. The ``size`` metadata avoids a job to infer vector length."""
    features = array_to_vector(col("terms")).alias(
        "features", metadata={"ml_attr": {"num_attrs": size}}
    )
    return rows.select(features, "label", "weight")


class _ConcurrentCache:
    """A thread-safe cache that computes each value once, even when several fits request it concurrently."""

    def __init__(self) -> None:
        self._locks, self._results = {}, {}

    def get(self, key: Hashable, factory: Callable[[], Any]) -> Any:
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._results:
                self._results[key] = factory()
            return self._results[key]


@dataclass(frozen=True)
class TrainingSet:
    """Training rows as feature arrays, with a preprocessor and class counts derived only from those rows."""

    rows: DataFrame
    preprocessor: Preprocessor
    negatives: int
    positives: int
    _shared: _ConcurrentCache = field(
        default_factory=_ConcurrentCache, init=False, repr=False, compare=False
    )

    @classmethod
    def of(
        cls,
        train: DataFrame,
        numeric: Sequence[str] = NUMERIC_INPUTS,
        preprocessor: Preprocessor | None = None,
    ) -> TrainingSet:
        """Build a training set. ``train`` is read several times, so it should be stored or materialized.

        A supplied ``preprocessor`` is reused without refitting, to continue training an existing model.
        """
        negatives, positives = train.agg(
            *(count_if(col(LABEL) == label) for label in (0, 1))
        ).first()
        if not negatives or not positives:
            raise InvalidDataError("Training needs shipments of both classes")
        return cls(
            train,
            preprocessor or Preprocessor.fit(train, numeric),
            negatives,
            positives,
        )

    @property
    def matrix(self) -> DataFrame:
        """Each row's ``terms``, ``label`` and ``draw``. Not cached, as every learner keeps a more compact form."""
        return _build_feature_matrix(self.rows, self.preprocessor)

    def arranged(self) -> TrainingSet:
        """Repartition and sort by ID for reproducibility, since MLlib samples rows by position within a partition."""
        sorted_df = self.rows.repartition(
            _choose_num_partitions(self.size), ID
        ).sortWithinPartitions(ID)
        return self._shared.get(
            "arranged", lambda: replace(self, rows=materialize(sorted_df))
        )

    def at_most(self, size: int, seed: int) -> TrainingSet:
        """Return this set or, if it exceeds ``size`` rows, a stratified sample with the same preprocessor."""
        return (
            self
            if self.size <= size
            else self._shared.get((size, seed), lambda: self._drawn(size, seed))
        )

    def _drawn(self, size: int, seed: int) -> TrainingSet:
        positives = min(max(round(size * self.positives / self.size), 1), size - 1)
        samples = (
            sample_exact_size(
                self.rows.filter(col(LABEL) == label), n_sample, n_total, seed
            )
            for label, n_sample, n_total in (
                (0, size - positives, self.negatives),
                (1, positives, self.positives),
            )
        )
        return TrainingSet(
            materialize(DataFrame.union(*samples)),
            self.preprocessor,
            size - positives,
            positives,
        )

    @property
    def size(self) -> int:
        """The number of training rows."""
        return self.negatives + self.positives

    @property
    def width(self) -> int:
        """The number of terms (encoded features)."""
        return len(self.preprocessor.terms)

    def weighted(
        self, negative_weight: float = 1.0, positive_weight: float = 1.0
    ) -> DataFrame:
        """Return the feature matrix with a ``weight`` column holding each row's class weight."""
        weight = when(col("label") == 1, positive_weight).otherwise(negative_weight)
        return self.matrix.select("terms", "label", weight.alias("weight"))

    @property
    def balanced_weights(self) -> tuple[float, float]:
        """The (negative, positive) class weights that give each class half of the total weight."""
        return self.size / (2 * self.negatives), self.size / (2 * self.positives)

    def balanced(self) -> DataFrame:
        """Return the feature matrix weighted by :attr:`balanced_weights`."""
        return self.weighted(*self.balanced_weights)

    @property
    def positive_weight(self) -> float:
        """The positive class weight that gives both classes the same total weight."""
        return self.negatives / self.positives

    def split_grid(self) -> SplitGrid:
        """Return the candidate splits at the quantiles of the training rows."""
        return self._shared.get(
            "grid", lambda: fit_split_grid(self.preprocessor, self.matrix)
        )

    def examples(
        self,
        grid: SplitGrid | None = None,
        watched: DataFrame | None = None,
        balanced: bool = False,
    ) -> BoostingDataset:
        """Build a boosting dataset from all rows, binned by ``grid`` or by their own quantiles.

        ``watched`` is an optional holdout set to monitor. Its loss uses the training class weights if ``balanced``
        is set, and is unweighted otherwise.
        """
        df = self.matrix.withColumn("watched", lit(False))
        if watched is not None:
            df = df.union(
                _build_feature_matrix(watched, self.preprocessor).withColumn(
                    "watched", lit(True)
                )
            )
        grid = grid or self.split_grid()
        return BoostingDataset(
            df,
            self.size,
            grid,
            self.positive_weight,
            self.positive_weight if balanced else 1.0,
        )


@dataclass(frozen=True)
class PriorRecipe:
    """A baseline that scores every row with the positive rate of the training set."""

    family: ClassVar[str] = "dummy"
    setting: ClassVar[str] = "prior"

    def fit(self, train_set: TrainingSet, seed: int) -> ConstantModel:
        """Fit on ``train_set``."""
        return ConstantModel(train_set.positives / train_set.size)


@dataclass(frozen=True)
class LogisticRecipe:
    """L2-regularized logistic regression. Minimises the weighted sum of log losses plus ``sum(coef**2) / (2 * c)``."""

    family: ClassVar[str] = "logreg"

    c: float = 1.0
    balanced: bool = True

    @property
    def setting(self) -> str:
        """The tuned hyperparameters as a string."""
        return f"C={self.c:g}"

    def fit(self, train_set: TrainingSet, seed: int) -> LinearModel:
        """Fit on ``train_set``."""
        return _fit_logistic([self], train_set)[0]


def _fit_logistic(
    recipes: Sequence[LogisticRecipe], train_set: TrainingSet
) -> list[LinearModel]:
    """Fit one logistic model per recipe, sharing the passes over ``train_set``."""
    preprocessor = train_set.preprocessor
    weights = {True: train_set.balanced_weights, False: (1.0, 1.0)}
    states = [
        LogisticFitState(train_set.width, recipe.c, weights[recipe.balanced])
        for recipe in recipes
    ]
    solve_logistic_fits(states, train_set.matrix, len(preprocessor.numeric))
    names = [term.name for term in preprocessor.terms]
    solutions = (state.solution.tolist() for state in states)
    return [
        LinearModel(preprocessor, dict(zip(names, coef, strict=True)), intercept)
        for *coef, intercept in solutions
    ]


@dataclass(frozen=True)
class ForestRecipe:
    """A random forest. ``terms_tried`` is the feature subset strategy: "sqrt", "log2" or a fraction such as "0.5"."""

    family: ClassVar[str] = "random_forest"

    trees: int = 100
    depth: int = 8
    leaf_rows: int = 3
    terms_tried: str = "sqrt"
    balanced: bool = True
    max_fit_rows: int = DEFAULTS.search.max_fit_rows

    @property
    def setting(self) -> str:
        """The tuned hyperparameters as a string."""
        return f"trees={self.trees},depth={self.depth}"

    def fit(self, train_set: TrainingSet, seed: int) -> ForestModel | PackedForest:
        """Fit on at most ``max_fit_rows`` rows of ``train_set``, using MLlib or, for large forests, by subtree."""
        train_set = train_set.at_most(self.max_fit_rows, seed).arranged()
        if train_set.size * self.trees * self.depth > _MAX_MLLIB_VISITS:
            grid = train_set.split_grid()
            weights = train_set.balanced_weights if self.balanced else (1.0, 1.0)
            subset_size = terms_per_split(self.terms_tried, train_set.width)
            trainer = ForestTrainer(
                grid, weights, self.depth, self.leaf_rows, subset_size, seed
            )
            return PackedForest(
                train_set.preprocessor,
                grid,
                weights,
                train_forest(trainer, train_set.matrix, self.trees),
            )
        estimator = RandomForestClassifier(
            weightCol="weight",
            numTrees=self.trees,
            maxDepth=self.depth,
            minInstancesPerNode=self.leaf_rows,
            featureSubsetStrategy=self.terms_tried,
            cacheNodeIds=True,
            seed=seed,
        )
        weighted_df = train_set.balanced() if self.balanced else train_set.weighted()
        return ForestModel(
            train_set.preprocessor,
            estimator.fit(_to_mllib_vectors(weighted_df, train_set.width)),
        )


@dataclass(frozen=True)
class Boosting(TreeSettings):
    """Gradient-boosted trees on all training rows, in which the positives weigh as much as the negatives."""

    family: ClassVar[str] = "boosted_trees"

    @property
    def setting(self) -> str:
        """The tuned hyperparameters as a string."""
        return f"trees={self.trees},depth={self.depth},rate={self.rate:g}"

    def fit(self, train_set: TrainingSet, seed: int) -> BoostedModel:
        """Fit on ``train_set``."""
        return fit_recipes({self.family: self}, train_set, seed)[self.family]

    def grow(self, model: BoostedModel, train: DataFrame, seed: int) -> BoostedModel:
        """Continue boosting ``model`` until it has ``trees`` trees. ``train`` may differ from its original data."""
        dataset = TrainingSet.of(train, preprocessor=model.preprocessor).examples(
            model.grid
        )
        trainer = BoostingTrainer(dataset, self, seed, model.trees)
        train_models([trainer])
        return replace(model, trees=trainer.trees)


Recipe = PriorRecipe | LogisticRecipe | ForestRecipe | Boosting


def with_max_fit_rows(recipe: Recipe, max_fit_rows: int) -> Recipe:
    """Apply the ``max_fit_rows`` limit to a forest recipe. Other recipes are returned unchanged."""
    return (
        replace(recipe, max_fit_rows=max_fit_rows)
        if isinstance(recipe, ForestRecipe)
        else recipe
    )


def get_fit_subset(recipe: Recipe, train_set: TrainingSet, seed: int) -> TrainingSet:
    """Return the subset of ``train_set`` that ``recipe`` is fitted on."""
    return train_set.at_most(getattr(recipe, "max_fit_rows", train_set.size), seed)


def get_stage_lineage(
    recipe: Recipe, train_set: TrainingSet, seed: int
) -> dict[str, DataFrame]:
    """Return the shipments used by each stage of fitting ``recipe``."""
    return {
        PREPROCESSING: train_set.rows,
        FIT: get_fit_subset(recipe, train_set, seed).rows,
    }


def _find_largest_ensemble(recipe: Recipe, recipes: Iterable[Recipe]) -> Recipe:
    if not isinstance(recipe, ForestRecipe | Boosting):
        return recipe
    same_family = (other for other in recipes if other.family == recipe.family)
    return max(
        (
            other
            for other in same_family
            if replace(other, trees=recipe.trees) == recipe
        ),
        key=lambda r: r.trees,
    )


def fit_recipes_on_sets(
    recipes: Mapping[str, Recipe],
    train_sets: Sequence[TrainingSet],
    seed: int,
    alongside: Sequence[BoostingTrainer] = (),
) -> list[dict[str, Model]]:
    """Fit every named recipe on every training set concurrently.

    Ensembles that differ only in tree count are truncated from a single fit. All boosted models, across training sets
    and including those in ``alongside``, share their passes over the data. Logistic models share passes within a set.
    """
    spark = train_sets[0].rows.sparkSession
    largest = {
        name: _find_largest_ensemble(recipe, recipes.values())
        for name, recipe in recipes.items()
    }
    jobs = list(product(dict.fromkeys(largest.values()), range(len(train_sets))))
    boosted, logistic = (
        [job for job in jobs if isinstance(job[0], kind)]
        for kind in (Boosting, LogisticRecipe)
    )
    others = [job for job in jobs if not isinstance(job[0], Boosting | LogisticRecipe)]

    def fit_boosted() -> list[BoostedModel]:
        datasets = map_concurrently(
            spark, TrainingSet.examples, train_sets if boosted else ()
        )
        trainers = [
            BoostingTrainer(datasets[set_index], recipe, seed)
            for recipe, set_index in boosted
        ]
        train_models([*trainers, *alongside])
        preprocessors = (train_sets[set_index].preprocessor for _, set_index in boosted)
        return [
            BoostedModel(prep, trainer.examples.grid, trainer.trees)
            for prep, trainer in zip(preprocessors, trainers)
        ]

    def fit_logistic() -> list[LinearModel]:
        unique_recipes = list(dict.fromkeys(recipe for recipe, _ in logistic))
        models = map_concurrently(
            spark,
            lambda ts: _fit_logistic(unique_recipes, ts),
            train_sets if logistic else (),
        )
        return [
            models[set_index][unique_recipes.index(recipe)]
            for recipe, set_index in logistic
        ]

    def fit_others() -> list[Model]:
        return map_concurrently(
            spark, lambda job: job[0].fit(train_sets[job[1]], seed), others
        )

    fitted = dict(
        zip(
            [*boosted, *logistic, *others],
            chain(*run_concurrently(spark, fit_boosted, fit_logistic, fit_others)),
        )
    )

    def get_model(name: str, set_index: int) -> Model:
        model = fitted[largest[name], set_index]
        return (
            model
            if largest[name] == recipes[name]
            else model.first_trees(recipes[name].trees)
        )

    return [
        {name: get_model(name, set_index) for name in recipes}
        for set_index in range(len(train_sets))
    ]


def fit_recipes(
    recipes: Mapping[str, Recipe],
    train_set: TrainingSet,
    seed: int,
    alongside: Sequence[BoostingTrainer] = (),
) -> dict[str, Model]:
    """Run :func:`fit_recipes_on_sets` on a single training set."""
    return fit_recipes_on_sets(recipes, [train_set], seed, alongside)[0]


@dataclass(frozen=True)
class MonitoredFit:
    """A boosting run that fits on part of the training rows and monitors the loss on the ``watched`` holdout."""

    training: TrainingSet
    watched: DataFrame
    growth: BoostingTrainer

    @property
    def model(self) -> BoostedModel:
        """The model truncated at the best boosting round."""
        best_trees = self.growth.trees[: self.growth.best_round]
        return BoostedModel(
            self.training.preprocessor, self.growth.examples.grid, best_trees
        )

    @property
    def stages(self) -> dict[str, DataFrame]:
        """The shipments used by each stage."""
        return {
            PREPROCESSING: self.training.rows,
            FIT: self.training.rows,
            EARLY_STOPPING: self.watched,
        }


@dataclass(frozen=True)
class EarlyStopping:
    """Boosting that monitors the log loss on a holdout from the training rows, so validation data stays unseen.

    The unweighted loss can keep falling while class-weighted trees overfit, because their scores drop towards the
    positive rate. The ``balanced`` loss is the training objective, and it rises as soon as the trees overfit.
    """

    boosting: Boosting = Boosting(
        trees=400, rate=0.05, depth=4, row_share=0.8, term_share=0.8
    )
    watched_percent: int = 15
    patience: int = 30
    balanced: bool = False

    def prepare(self, train: DataFrame, seed: int) -> MonitoredFit:
        """Split ``train`` and set up the trainer without running it, so it can share passes with other models."""
        df = materialize(
            stratified_holdout(
                train, {"watch": Fraction(self.watched_percent, 100)}, "fit", seed
            )
        )
        train_set = TrainingSet.of(df.filter(col("fold") == "fit"))
        holdout_df = df.filter(col("fold") == "watch")
        dataset = train_set.examples(watched=holdout_df, balanced=self.balanced)
        return MonitoredFit(
            train_set,
            holdout_df,
            BoostingTrainer(dataset, self.boosting, seed, patience=self.patience),
        )

    def fit(self, train: DataFrame, seed: int) -> MonitoredFit:
        """Fit on ``train``, stopping after at most ``patience`` rounds without improvement."""
        monitored_fit = self.prepare(train, seed)
        train_models([monitored_fit.growth])
        return monitored_fit
