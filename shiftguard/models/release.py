"""Model persistence and load-time validation.

A release consists of three data-only documents that can't execute code: the model with its preprocessing, a *run
record* of how it was trained, and a *serving record* with the version, threshold and checksum required for scoring.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any, Self, get_args

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Row
from pyspark.sql.functions import sha2

from shiftguard.errors import MissingInputError, ModelRejectedError
from shiftguard.models.boosted import BoostedModel
from shiftguard.models.calibrated import CalibratedModel
from shiftguard.models.lineage import LINEAGE_SCHEMA, Lineage
from shiftguard.models.linear import ConstantModel, LinearModel
from shiftguard.models.packed_forest import PackedForest
from shiftguard.models.trees import ENSEMBLE_FOLDER, ForestModel
from shiftguard.sources.location import Location

Model = (
    ConstantModel
    | LinearModel
    | ForestModel
    | PackedForest
    | BoostedModel
    | CalibratedModel
)

MODEL, RUN_RECORD, SERVING_RECORD = DOCUMENTS = (
    "model.json",
    "run.json",
    "serving.json",
)

_LINEAGE = "lineage"
_THRESHOLD_TOLERANCE = 1e-9
_MODEL_KINDS = {model_class.kind: model_class for model_class in get_args(Model)}


def _compute_checksum(document: Mapping[str, Any], folder: Location) -> str:
    """Compute a SHA-256 digest of the model document and, for forests, the tree files."""
    parts = [json.dumps(document, sort_keys=True)]
    if document["kind"] in (ForestModel.kind, PackedForest.kind):
        files_df = folder.spark.read.load(
            (folder / ENSEMBLE_FOLDER).path, "binaryFile", recursiveFileLookup=True
        )
        parts += sorted(
            row[0] for row in files_df.select(sha2("content", 256)).collect()
        )
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()


@dataclass(frozen=True)
class Release:
    """A model with its version, threshold and, if it was trained by this package, its training data lineage."""

    model: Model
    model_version: str
    threshold: float = 0.5
    calibration_status: str | None = "none"
    metadata: Mapping[str, Any] = field(default_factory=dict)
    lineage: Lineage | None = None

    @classmethod
    def from_row(cls, row: Row) -> Self:
        """Build a release from a row of the ``linear_models`` table."""
        return cls(
            LinearModel.from_row(row),
            row.model_version,
            row.threshold,
            row.calibration_status,
        )

    def save(self, folder: Location) -> None:
        """Write all artifacts in a single commit. Fails if ``folder`` is frozen."""
        folder.require_unfrozen()
        model_doc = {"kind": self.model.kind, "model": self.model.document()}
        fingerprint = self.lineage and self.lineage.fingerprint
        run = {
            "threshold": self.threshold,
            "metadata": self.metadata,
            "lineage": fingerprint,
        }
        serving = {
            name: getattr(self, name)
            for name in ("model_version", "threshold", "calibration_status")
        }
        with folder.commit() as target:
            if isinstance(self.model, ForestModel | PackedForest):
                self.model.save_trees(target)
            if self.lineage:
                (target / _LINEAGE).write_table(self.lineage.rows)
            for name, doc in zip(
                DOCUMENTS,
                (
                    model_doc,
                    run,
                    {**serving, "checksum": _compute_checksum(model_doc, target)},
                ),
            ):
                (target / name).write_json(doc)

    @classmethod
    def load(cls, folder: Location) -> Self:
        """Load and validate the release in ``folder``.

        The release must be complete, match its checksum and have a valid threshold that agrees with the run record.
        """
        folder = folder.current()
        (folder / MODEL).require("saved model")
        try:
            model_doc, run, serving = (
                (folder / name).read_json() for name in DOCUMENTS
            )
            model = _MODEL_KINDS[model_doc["kind"]].restore(model_doc["model"], folder)
            version = serving["model_version"]
            threshold = float(serving["threshold"])
            lineage = run["lineage"] and Lineage(
                (folder / _LINEAGE).read_table(LINEAGE_SCHEMA), run["lineage"]
            )
            init_args = (
                model,
                version,
                threshold,
                serving["calibration_status"],
                run["metadata"],
                lineage,
            )
            checks = {
                "bad_threshold": 0 < threshold < 1,
                "checksum_mismatch": _compute_checksum(model_doc, folder)
                == serving["checksum"],
                "threshold_mismatch": abs(threshold - run["threshold"])
                <= _THRESHOLD_TOLERANCE,
            }
        except (
            KeyError,
            TypeError,
            ValueError,
            Py4JJavaError,
            PySparkException,
        ) as error:
            raise MissingInputError(
                f"The model saved at {folder.path} is incomplete: {error!r}"
            ) from error
        for reason, passed in checks.items():
            if not passed:
                raise ModelRejectedError(reason, folder.path)
        return cls(*init_args)
