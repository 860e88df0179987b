"""An ensemble that calibrates the logits of several linear models and averages the resulting probabilities."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    from_json,
    get,
    greatest,
    lit,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from shiftguard.functions.features import with_model_inputs
from shiftguard.functions.numeric import sigmoid, total
from shiftguard.models.linear import LinearModel
from shiftguard.schema import SCORE
from shiftguard.sources.location import Location


@dataclass(frozen=True)
class SigmoidCalibrator:
    """Platt scaling: maps a logit to a probability with a fitted sigmoid."""

    slope: float
    offset: float

    def __call__(self, logit: Column) -> Column:
        return sigmoid(self.slope * logit + self.offset)


@dataclass(frozen=True)
class IsotonicCalibrator:
    """A non-decreasing piecewise linear function of the logit, constant outside the fitted range."""

    logits: Sequence[float]
    levels: Sequence[float]

    def __call__(self, logit: Column) -> Column:
        logits, levels = (
            from_json(lit(json.dumps(seq)), "array<double>")
            for seq in (self.logits, self.levels)
        )
        steps = lit(
            [1 << bit for bit in reversed(range(len(self.logits).bit_length()))]
        )

        def calibrate(value: Column) -> Column:
            def bisect(knot: Column, step: Column) -> Column:
                return when(get(logits, knot + step) <= value, knot + step).otherwise(
                    knot
                )

            def interpolate(knot: Column) -> Column:
                slope = try_divide(
                    get(levels, knot + 1) - levels[knot],
                    get(logits, knot + 1) - logits[knot],
                )
                return levels[knot] + zeroifnull(
                    slope * greatest(value - logits[knot], lit(0.0))
                )

            return aggregate(steps, lit(0), bisect, interpolate)

        # Wrap the logit in a single-element array so it is evaluated once, not at every binary search step.
        return transform(array(logit), calibrate)[0]


_CALIBRATORS = {"sigmoid": SigmoidCalibrator, "isotonic": IsotonicCalibrator}


@dataclass(frozen=True)
class CalibratedModel:
    """A cross-validated ensemble: each member is fitted with one fold held out and calibrated on that fold."""

    kind: ClassVar[str] = "calibrated"

    method: str
    members: Sequence[LinearModel]
    calibrators: Sequence[SigmoidCalibrator | IsotonicCalibrator]

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``review_score``, the mean of the members' calibrated probabilities."""
        scores = [
            calibrate(member.logit)
            for member, calibrate in zip(self.members, self.calibrators, strict=True)
        ]
        return with_model_inputs(df).select(
            *df.columns, (total(scores) / len(scores)).alias(SCORE)
        )

    def document(self) -> dict[str, Any]:
        """Serialise the model to a dict that :meth:`restore` can load."""
        return asdict(self)

    @classmethod
    def restore(cls, document: Mapping[str, Any], folder: Location) -> CalibratedModel:
        """Rebuild a model from the output of :meth:`document`."""
        return cls(
            document["method"],
            [LinearModel.restore(member, folder) for member in document["members"]],
            [
                _CALIBRATORS[document["method"]](**calibrator)
                for calibrator in document["calibrators"]
            ],
        )
