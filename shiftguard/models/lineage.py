"""Training data lineage: tracks which shipments were used to build a model."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shiftguard.errors import InvalidDataError
from shiftguard.operators.fingerprint import compute_table_fingerprint
from shiftguard.operators.leakage import build_fold_manifest
from shiftguard.runtime import materialize
from shiftguard.schema import FOLDS, ID

STAGES = ("cross_validation", "preprocessing", "fit", "early_stopping", "threshold")
CROSS_VALIDATION, PREPROCESSING, FIT, EARLY_STOPPING, THRESHOLD = STAGES
LINEAGE_SCHEMA = f"role string, {ID} string"


@dataclass(frozen=True)
class Lineage:
    """Shipment IDs by ``role``: either an input fold of the run or one of the :data:`STAGES` that actually used them."""

    rows: DataFrame
    fingerprint: str

    @classmethod
    def of(cls, shipments_by_role: Mapping[str, DataFrame]) -> Lineage:
        """Build a lineage from the shipment IDs in stored or materialized tables."""
        lineage_df = build_fold_manifest(shipments_by_role).toDF("role", ID)
        return cls(lineage_df, compute_table_fingerprint(lineage_df))

    def extended(self, shipments_by_role: Mapping[str, DataFrame]) -> Lineage:
        """Return a new, deduplicated lineage that also includes the shipment IDs of another fit."""
        lineage_df = materialize(
            self.verified().union(build_fold_manifest(shipments_by_role)).distinct()
        )
        return Lineage(lineage_df, compute_table_fingerprint(lineage_df))

    def verified(self) -> DataFrame:
        """Return the lineage rows, raising ``InvalidDataError`` if they no longer match the recorded fingerprint."""
        if compute_table_fingerprint(self.rows) != self.fingerprint:
            raise InvalidDataError(
                "The list of the shipments that the model was built from has been changed"
            )
        return self.rows

    def manifest(self) -> DataFrame:
        """Return the (fold, shipment_id) rows of the split used to train the model."""
        return self.verified().filter(col("role").isin(*FOLDS)).toDF("fold", ID)
