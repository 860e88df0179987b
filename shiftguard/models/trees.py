"""MLlib random forest model with its preprocessing, and the node table schema shared by all tree ensembles."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from typing import Any, ClassVar

from pyspark import SparkContext, __version__
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, struct, when

from shiftguard.errors import ShiftguardError
from shiftguard.functions.features import with_model_inputs
from shiftguard.models.preprocessing import Preprocessor
from shiftguard.schema import SCORE
from shiftguard.sources.location import Location

ENSEMBLE_FOLDER = "ensemble"

# Node 0 is the root of each tree. A row goes left if the feature at index ``term`` is <= the threshold. Only leaves
# have a value, and a row's leaf values sum to its score on the model's ``scale``.
NODE_SCHEMA = "tree int, node int, left int, right int, term int, threshold double, gain double, weight double, value double"

_SUPPORTED_SPARK_VERSION_PREFIX = "4.1."


@dataclass(frozen=True)
class ForestModel:
    """Random forest that scores a row by averaging the positive-class probability across its trees."""

    kind: ClassVar[str] = "trees"
    scale: ClassVar[str] = "score"

    preprocessor: Preprocessor
    ensemble: RandomForestClassificationModel

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``review_score`` column."""
        inputs_df = with_model_inputs(df).select(
            struct(*df.columns), self.preprocessor.vector()
        )
        scored_df = self.ensemble.transform(inputs_df.toDF("row", "features"))
        return scored_df.select(
            "row.*", vector_to_array(scored_df["probability"])[1].alias(SCORE)
        )

    def first_trees(self, num_trees: int) -> ForestModel:
        """Return the forest truncated to its first ``num_trees`` trees.

        PySpark has no API for this, so the JVM model is rebuilt from a slice of its tree array. The
        constructor isn't public, so this is restricted to the Spark version it is known to work with.
        """
        if num_trees >= self.ensemble.getNumTrees:
            return self
        if not __version__.startswith(_SUPPORTED_SPARK_VERSION_PREFIX):
            raise ShiftguardError(
                f"Forests can be cut in Spark {_SUPPORTED_SPARK_VERSION_PREFIX}x, not {__version__}"
            )
        java_model = self.ensemble._java_obj
        java_class = getattr(SparkContext._jvm, java_model.getClass().getName())
        truncated = java_class(
            java_model.uid(),
            java_model.trees()[:num_trees],
            java_model.numFeatures(),
            java_model.numClasses(),
        )
        truncated.set(truncated.numTrees(), num_trees)
        return replace(
            self, ensemble=RandomForestClassificationModel._from_java(truncated)
        )

    def nodes(self, model_location: Location) -> DataFrame:
        """Return one row per node of the saved forest. ``gain`` is the decrease in weighted Gini impurity."""
        nodes_df = (
            (model_location.current() / ENSEMBLE_FOLDER / "data")
            .read_table()
            .select("treeID", "nodeData.*")
        )
        is_split = col("leftChild") >= 0
        positives = col("impurityStats")[1]
        weight = col("impurityStats")[0] + positives
        split_cols = {
            "left": col("leftChild"),
            "right": col("rightChild"),
            "term": col("split.featureIndex"),
            "threshold": get("split.leftCategoriesOrThreshold", 0),
            "gain": col("gain") * weight,
        }
        return nodes_df.select(
            col("treeID").alias("tree"),
            col("id").alias("node"),
            *(when(is_split, expr).alias(name) for name, expr in split_cols.items()),
            weight.alias("weight"),
            when(~is_split, positives / weight / self.ensemble.getNumTrees).alias(
                "value"
            ),
        )

    def document(self) -> dict[str, Any]:
        """Return the metadata that identifies this fit and that :meth:`restore` needs alongside the saved trees."""
        fit_metadata = {"fit_id": self.ensemble.uid, "trees": self.ensemble.getNumTrees}
        return {"preprocessor": asdict(self.preprocessor), **fit_metadata}

    def save_trees(self, folder: Location) -> None:
        """Write the trees in MLlib's native format."""
        self.ensemble.save((folder / ENSEMBLE_FOLDER).path)

    @classmethod
    def restore(cls, metadata: Mapping[str, Any], folder: Location) -> ForestModel:
        """Load a model from the output of :meth:`document` and :meth:`save_trees`."""
        ensemble = RandomForestClassificationModel.load(
            (folder / ENSEMBLE_FOLDER).require("saved trees").path
        )
        return cls(Preprocessor.from_document(metadata["preprocessor"]), ensemble)
