"""Score calibration metadata. A class-weighted score ranks shipments, but it isn't a probability."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lower, when

from shiftguard.functions.text import strip

# Status values indicating that a model's scores are calibrated.
CALIBRATED_STATUSES = ("sigmoid", "isotonic", "platt", "calibrated")


def calibration_method(status: Column) -> Column:
    """Return the normalized status if it is in ``CALIBRATED_STATUSES``, otherwise null."""
    normalized = lower(strip(status))
    return when(normalized.isin(*CALIBRATED_STATUSES), normalized)


def score_semantics(status: str | None) -> dict[str, str | bool | None]:
    """Return metadata fields describing how to interpret the scores of a model with this calibration status."""
    normalized = (status or "").strip().lower()
    is_calibrated = normalized in CALIBRATED_STATUSES
    return {
        "score_is_calibrated": is_calibrated,
        "calibration_method": normalized if is_calibrated else None,
        "score_semantics": (
            "calibrated to the review rate of the training data"
            if is_calibrated
            else "uncalibrated: use it only to rank shipments and to compare with the threshold"
        ),
    }
