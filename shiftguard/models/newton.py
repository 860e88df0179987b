"""Penalised logistic regression by Newton's method, which reaches the exact optimum in about six passes.

The rows are stored once as compact blocks. A pass adds up loss, gradient and curvature of all models that are still
moving, so more settings mean no more jobs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftguard.models.boosted import sigmoid
from shiftguard.runtime import materialize

_MAX_PASSES = 50
_STEP_TOLERANCE = 1e-6
_LOSS_TOLERANCE = 1e-12
_SUMS_COLLECTED_AT_ONCE = 64


class LogisticFitState:
    """One model in training. ``solution`` is its coefficients, and lastly its intercept, which isn't penalised."""

    def __init__(
        self, n_terms: int, c: float, class_weights: tuple[float, float]
    ) -> None:
        if not c > 0:
            raise ValueError(f"C must be positive, not {c}")
        self.solution = np.zeros(n_terms + 1)
        self.is_done = False
        self._class_weights = class_weights
        self._penalty = np.append(np.full(n_terms, 1 / c), 0)
        self._step = np.zeros(n_terms + 1)
        self._lowest_loss = math.inf

    def sums(self, terms: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """The loss, gradient and curvature of a (terms, rows) block, in one array."""
        log_odds = self.solution @ terms
        weights = np.take(self._class_weights, labels)
        chances = sigmoid(log_odds)
        loss = weights @ np.logaddexp(0, np.where(labels, -log_odds, log_odds))
        scaled = terms * np.sqrt(weights * chances * (1 - chances))
        return np.concatenate(
            [
                [loss],
                terms @ (weights * (chances - labels)),
                (scaled @ scaled.T).ravel(),
            ]
        )

    def advance(self, sums: np.ndarray) -> None:
        """Take a step with the :meth:`sums` of all rows, or go half-way back if the last one raised the loss."""
        (loss,), gradient, curvature = np.split(sums, [1, len(self.solution) + 1])
        loss += self._penalty @ self.solution**2 / 2
        if loss > self._lowest_loss * (1 + _LOSS_TOLERANCE):
            self._step /= 2
            self.solution -= self._step
            return
        curvature = curvature.reshape(len(gradient), -1) + np.diag(self._penalty)
        self._step, self._lowest_loss = (
            -np.linalg.lstsq(curvature, gradient + self._penalty * self.solution)[0],
            loss,
        )
        self.solution += self._step
        self.is_done = np.abs(self._step).max() < _STEP_TOLERANCE


def _blocks(matrix: DataFrame, n_numeric: int) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            terms = batch["terms"].flatten().to_numpy().reshape(len(batch), -1).T
            arrays = (
                terms[:n_numeric],
                terms[n_numeric:] == 1,
                np.asarray(batch["label"]) == 1,
            )
            yield pa.record_batch(
                [[array.tobytes()] for array in arrays], ["numbers", "marks", "labels"]
            )

    return materialize(
        matrix.select("terms", "label").mapInArrow(
            pack, "numbers binary, marks binary, labels binary"
        )
    )


def _add_up(blocks: DataFrame, fits: Sequence[LogisticFitState]) -> np.ndarray:
    """One pass: per fit, the sums of all blocks."""

    def add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = 0.0
        for block in (row for batch in batches for row in zip(*batch.columns)):
            numbers, marks, labels = map(
                np.frombuffer, (cell.as_buffer() for cell in block), (float, bool, bool)
            )
            terms = np.concatenate([numbers, marks, np.ones(len(labels))]).reshape(
                -1, len(labels)
            )
            totals += np.concatenate([fit.sums(terms, labels) for fit in fits])
        if np.ndim(totals):
            yield pa.record_batch({"place": np.arange(len(totals)), "total": totals})

    partial = blocks.mapInArrow(add_blocks, "place long, total double")
    if blocks.rdd.getNumPartitions() > _SUMS_COLLECTED_AT_ONCE:
        partial = partial.groupBy("place").agg(F.sum("total").alias("total"))
    return np.bincount(
        *(column.to_numpy() for column in partial.toArrow().columns)
    ).reshape(len(fits), -1)


def solve_logistic_fits(
    fits: Sequence[LogisticFitState], matrix: DataFrame, n_numeric: int
) -> None:
    """Finish ``fits`` on the ``terms`` and ``label`` of ``matrix``. After ``n_numeric`` terms, all are 0 or 1."""
    blocks = _blocks(matrix, n_numeric)
    for _ in range(_MAX_PASSES):
        if not (moving := [fit for fit in fits if not fit.is_done]):
            return
        for fit, sums in zip(moving, _add_up(blocks, moving), strict=True):
            fit.advance(sums)
