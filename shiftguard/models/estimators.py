"""The library's preprocessing, models and ranking metrics as ``pyspark.ml`` stages.

They work with ``Pipeline``, ``CrossValidator`` and ``TrainValidationSplit``, and are saved and loaded like any other
stage. A classifier learns its preprocessing and class weights inside ``fit``, so a tuner refits them for each fold.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, fields
from typing import Any, get_args

from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasOutputCol, HasSeed, HasThreshold
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shiftguard.errors import InvalidDataError
from shiftguard.functions.features import with_model_inputs
from shiftguard.models.lineage import Lineage
from shiftguard.models.preprocessing import Preprocessor
from shiftguard.models.recipes import (
    LogisticRecipe,
    Recipe,
    TrainingSet,
    fit_recipes,
    get_stage_lineage,
)
from shiftguard.models.scorer import Scorer
from shiftguard.operators.confusion import with_outcome_columns
from shiftguard.operators.ranking import ranking_metrics
from shiftguard.runtime import map_concurrently, materialize
from shiftguard.schema import FLAG, LABEL, SCORE
from shiftguard.settings import DEFAULTS
from shiftguard.sources.location import Location

_RECIPES_BY_FAMILY = {recipe.family: recipe for recipe in get_args(Recipe)}
_RELEASE_FOLDER = "release"
_HIGHER_IS_BETTER = {"pr_auc": True, "roc_auc": True, "brier_score": False}


def _make_param(name: str, doc: str, converter: Callable[[Any], Any]) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class TermEncoderModel(
    Model, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Adds a vector column with each shipment's imputed, standardised and one-hot encoded features."""

    terms = _make_param("terms", "the learned terms, as JSON", TypeConverters.toString)

    def __init__(self, **params: Any) -> None:
        super().__init__()
        self._set(**params)

    @property
    def preprocessor(self) -> Preprocessor:
        """The fitted preprocessor, with its features in vector order."""
        return Preprocessor.from_document(json.loads(self.getOrDefault(self.terms)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        vector = self.preprocessor.vector().alias(self.getOutputCol())
        return with_model_inputs(dataset).select(
            *dataset.drop(self.getOutputCol()).columns, vector
        )


class TermEncoder(
    Estimator, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits the library's preprocessing, so that any MLlib classifier can follow it in a pipeline."""

    def __init__(self, **params: Any) -> None:
        super().__init__()
        self._setDefault(outputCol="features")._set(**params)

    def _fit(self, dataset: DataFrame) -> TermEncoderModel:
        return TermEncoderModel(
            terms=json.dumps(asdict(Preprocessor.fit(dataset))),
            outputCol=self.getOutputCol(),
        )


class _ReleaseWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.scorer.save(Location(self.sparkSession, path) / _RELEASE_FOLDER)


class _ReleaseReader(DefaultParamsReader):
    def load(self, path: str) -> ReviewModel:
        model = super().load(path)
        model.scorer = Scorer.load(Location(self.sparkSession, path) / _RELEASE_FOLDER)
        return model


class ReviewModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``review_score`` and ``flagged`` to shipments.

    Saving writes a checksummed model and its lineage to a ``release`` folder, which every job accepts as ``--model``.
    """

    def __init__(self, scorer: Scorer | None = None) -> None:
        super().__init__()
        self.scorer = scorer

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.scorer.score(dataset.drop(SCORE, FLAG))

    def write(self) -> _ReleaseWriter:
        """Return the writer used by ``save`` and pipelines."""
        return _ReleaseWriter(self)

    @classmethod
    def read(cls) -> _ReleaseReader:
        """Return the reader used by ``load`` and pipelines. It rejects a model that was modified after saving."""
        return _ReleaseReader(cls)


class ReviewClassifier(
    Estimator, HasSeed, HasThreshold, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits one model ``family`` on labelled shipments.

    Unset hyperparameters use the family's defaults, and those that don't apply to the family are ignored, so a single
    parameter grid can compare families.
    """

    family = _make_param(
        "family", f"one of {', '.join(_RECIPES_BY_FAMILY)}", TypeConverters.toString
    )
    c = _make_param(
        "c", "logreg: the inverse of the penalty's strength", TypeConverters.toFloat
    )
    balanced = _make_param(
        "balanced",
        "logreg, forest: whether both classes weigh the same",
        TypeConverters.toBoolean,
    )
    trees = _make_param(
        "trees", "forest, boosting: the number of trees", TypeConverters.toInt
    )
    depth = _make_param(
        "depth", "forest, boosting: the most levels of splits", TypeConverters.toInt
    )
    leaf_rows = _make_param(
        "leaf_rows", "forest: the fewest rows in a leaf", TypeConverters.toInt
    )
    terms_tried = _make_param(
        "terms_tried",
        "forest: sqrt, log2 or a share of the terms",
        TypeConverters.toString,
    )
    max_fit_rows = _make_param(
        "max_fit_rows", "forest: the most rows to learn from", TypeConverters.toInt
    )
    rate = _make_param("rate", "boosting: the learning rate", TypeConverters.toFloat)
    leaf_weight = _make_param(
        "leaf_weight", "boosting: the least curvature in a leaf", TypeConverters.toFloat
    )
    row_share = _make_param(
        "row_share",
        "boosting: the share of rows that a tree draws",
        TypeConverters.toFloat,
    )
    term_share = _make_param(
        "term_share",
        "boosting: the share of terms that a tree draws",
        TypeConverters.toFloat,
    )
    l2 = _make_param(
        "l2", "boosting: the penalty on squared leaf values", TypeConverters.toFloat
    )

    def __init__(self, **params: Any) -> None:
        super().__init__()
        self._setDefault(family=LogisticRecipe.family, seed=DEFAULTS.seed)._set(
            **params
        )

    @property
    def recipe(self) -> Recipe:
        """The recipe for the configured model family and hyperparameters."""
        if (family := self.getOrDefault(self.family)) not in _RECIPES_BY_FAMILY:
            raise ValueError(
                f"Unknown model family {family!r}; choose from {list(_RECIPES_BY_FAMILY)}"
            )
        names = (field.name for field in fields(_RECIPES_BY_FAMILY[family]))
        return _RECIPES_BY_FAMILY[family](
            **{name: self.getOrDefault(name) for name in names if self.isDefined(name)}
        )

    def _fit(self, dataset: DataFrame) -> ReviewModel:
        return next(self.fitMultiple(dataset, [{}]))[1]

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[Mapping[Param, Any]]
    ) -> Iterator[tuple[int, ReviewModel]]:
        """Fit a whole grid at once: the rows are prepared once, and all boosted trees of a seed share their passes."""
        training = TrainingSet.of(materialize(dataset))
        estimators = [self.copy(extra) for extra in paramMaps]
        models = {}
        for seed in {estimator.getSeed() for estimator in estimators}:
            recipes = {
                str(i): estimator.recipe
                for i, estimator in enumerate(estimators)
                if estimator.getSeed() == seed
            }
            models |= fit_recipes(recipes, training, seed)

        def build_review_model(i: int) -> tuple[int, ReviewModel]:
            recipe = estimators[i].recipe
            seed = estimators[i].getSeed()
            threshold = estimators[i].getThreshold()
            lineage = Lineage.of(
                {"train": training.rows, **get_stage_lineage(recipe, training, seed)}
            )
            metadata = {"hyperparameters": asdict(recipe), "seed": seed}
            return i, ReviewModel(
                Scorer(
                    models[str(i)], recipe.family, threshold, "none", metadata, lineage
                )
            )

        return iter(
            map_concurrently(
                dataset.sparkSession, build_review_model, range(len(estimators))
            )
        )


class ReviewEvaluator(
    Evaluator, HasLabelCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Computes exact step-wise average precision, ROC AUC or Brier score from a score or class probability vector.

    MLlib's area under the precision-recall curve bins the scores and interpolates, which inflates it for tied scores.
    """

    metricName = _make_param(
        "metricName", f"one of {', '.join(_HIGHER_IS_BETTER)}", TypeConverters.toString
    )
    scoreCol = _make_param(
        "scoreCol", "the column with the scores", TypeConverters.toString
    )

    def __init__(self, **params: Any) -> None:
        super().__init__()
        self._setDefault(metricName="pr_auc", scoreCol=SCORE, labelCol=LABEL)._set(
            **params
        )

    def isLargerBetter(self) -> bool:
        """Return whether the metric should be maximised."""
        return _HIGHER_IS_BETTER[self.getOrDefault(self.metricName)]

    def _evaluate(self, dataset: DataFrame) -> float:
        name = self.getOrDefault(self.scoreCol)
        metric = self.getOrDefault(self.metricName)
        score = (
            vector_to_array(col(name))[1]
            if isinstance(dataset.schema[name].dataType, VectorUDT)
            else col(name)
        )
        scored_df = dataset.select(
            score.alias(SCORE), col(self.getLabelCol()).cast("int").alias(LABEL)
        )
        value = ranking_metrics(with_outcome_columns(scored_df), []).first()[metric]
        if value is None:
            raise InvalidDataError(f"{metric} needs rows of both classes")
        return value
