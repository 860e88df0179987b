"""Maintain the latest label for each shipment from late-arriving and revised review outcomes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from shiftguard.operators.labels import LABEL_SCHEMA, get_latest_labels, has_valid_label
from shiftguard.runtime import run_concurrently, materialize
from shiftguard.schema import ID, TABLE_SCHEMAS
from shiftguard.sources.commit_log import CommitLog, KeyedTable
from shiftguard.sources.location import Location


def _write_if_not_empty(write_fn: Callable[[DataFrame], object], df: DataFrame) -> None:
    changes_df = materialize(df)
    if not changes_df.isEmpty():
        write_fn(changes_df)


@dataclass(frozen=True)
class LabelStore:
    """Store of current labels. Merges are idempotent and independent of batching and arrival order."""

    root: Location

    @property
    def _labels(self) -> KeyedTable:
        return KeyedTable(self.root / "labels", LABEL_SCHEMA, [ID])

    @property
    def _quarantine(self) -> CommitLog:
        return CommitLog(self.root / "quarantine", TABLE_SCHEMAS["review_outcomes"])

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert the latest label for each shipment and quarantine outcomes without a valid label."""
        incoming_df = get_latest_labels(batch_df).alias("new")
        existing_df = self._labels.read().alias("old")
        is_superseded = expr(
            f"new.{ID} = old.{ID} AND (new.reviewed_at, new.outcome_id) <= (old.reviewed_at, old.outcome_id)"
        )
        invalid_df = (
            batch_df.filter(~has_valid_label())
            .distinct()
            .join(self.quarantined(), "outcome_id", "left_anti")
        )
        run_concurrently(
            self.root.spark,
            lambda: _write_if_not_empty(
                self._labels.upsert,
                incoming_df.join(existing_df, is_superseded, "left_anti"),
            ),
            lambda: _write_if_not_empty(self._quarantine.append, invalid_df),
        )

    def backfill(self, outcomes_df: DataFrame, n_batches: int) -> None:
        """Merge historical outcomes in arrival order over ``n_batches``, so an interruption loses at most one batch."""
        min_id, max_id = outcomes_df.agg(
            F.min("outcome_id"), F.max("outcome_id")
        ).first()
        if min_id is None:
            return
        step = (max_id - min_id) // n_batches + 1
        for start in range(min_id, max_id + 1, step):
            self.merge(
                outcomes_df.filter(
                    col("outcome_id").between(start, min(start + step - 1, max_id))
                )
            )

    def labels(self) -> DataFrame:
        """Return each shipment's current label and its source outcome."""
        return self._labels.read()

    def quarantined(self) -> DataFrame:
        """Return the deduplicated outcomes whose label is not 0 or 1."""
        return self._quarantine.read()
