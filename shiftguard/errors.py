"""Exceptions that callers can handle."""


class ShiftguardError(Exception):
    """Base class for all errors raised explicitly by the library."""


class MissingInputError(ShiftguardError):
    """Raised when a table, batch, model or document is missing or incomplete."""


class InvalidDataError(ShiftguardError):
    """Raised when the data is invalid for the requested operation."""


class ModelRejectedError(InvalidDataError):
    """Raised when a saved model fails the validation check named by ``verdict`` and must not be used for scoring."""

    def __init__(self, verdict: str, path: str) -> None:
        super().__init__(f"The model saved at {path} is refused: {verdict}")
        self.verdict = verdict


class LeakageError(ShiftguardError):
    """Raised when labels, identifiers or test results would leak into a step that must not use them."""


class FrozenOutputError(ShiftguardError):
    """Raised when a job would overwrite frozen results or data it doesn't own."""
