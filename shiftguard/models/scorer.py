"""Scoring with a fitted model, its decision threshold and its version metadata."""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from shiftguard.errors import InvalidDataError, MissingInputError
from shiftguard.models.release import Model, Release
from shiftguard.runtime import collect_bounded
from shiftguard.schema import FLAG, SCORE

MAX_SAVED_MODELS = 100
ROUNDTRIP_ABSOLUTE_TOLERANCE = 1e-10
ROUNDTRIP_RELATIVE_TOLERANCE = 1e-7


@dataclass(frozen=True)
class Scorer(Release):
    """Scores shipments and flags those at or above the threshold."""

    def __post_init__(self) -> None:
        if not 0 <= self.threshold <= 1:
            raise InvalidDataError(
                f"The threshold {self.threshold} of {self.model_version} isn't between 0 and 1"
            )

    @classmethod
    def champion_of(cls, linear_models: DataFrame) -> Scorer:
        """Load the single champion model from a ``linear_models`` table."""
        rows = collect_bounded(linear_models.filter("is_champion"), 1, "champion")
        if not rows:
            raise MissingInputError("No model is marked as the champion")
        return cls.from_row(rows[0])

    @property
    def identity(self) -> dict[str, Any]:
        """Metadata identifying this scorer in reports. Includes a digest, as a retrained model may keep its version."""
        return {
            "model_version": self.model_version,
            "model_digest": hashlib.sha256(
                json.dumps(self.model.document()).encode()
            ).hexdigest(),
            "threshold": self.threshold,
            "calibration_status": self.calibration_status,
        }

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``review_score`` and ``flagged`` columns. Invalid inputs are imputed, so no rows are rejected."""
        return self.model.score(df).withColumn(FLAG, col(SCORE) >= self.threshold)


def load_saved_models(linear_models: DataFrame) -> list[Release]:
    """Load all models from a ``linear_models`` table, ordered by version."""
    rows = collect_bounded(
        linear_models.orderBy("model_version"), MAX_SAVED_MODELS, "saved models"
    )
    return [Release.from_row(row) for row in rows]


def compare_scores(original: Model, reloaded: Model, df: DataFrame) -> DataFrame:
    """Return a one-row summary of whether the original and reloaded scores on ``df`` match within tolerance."""
    scored_df = reloaded.score(
        original.score(df).withColumnRenamed(SCORE, "original_score")
    )
    abs_diff = F.abs(col(SCORE) - col("original_score"))
    tolerance = ROUNDTRIP_ABSOLUTE_TOLERANCE + ROUNDTRIP_RELATIVE_TOLERANCE * col(
        "original_score"
    )
    mismatches = count_if(~(abs_diff <= tolerance).eqNullSafe(True))
    return scored_df.agg(
        count("*").alias("n_rows"),
        F.max(abs_diff).alias("max_abs_difference"),
        mismatches.alias("n_mismatches"),
        (mismatches == 0).alias("roundtrip_ok"),
    )
