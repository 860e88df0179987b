"""Confusion matrix counts per feed, from a shipment stream and a stream of delayed review outcomes."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, collect_list, inline, struct, when

from shiftguard.functions.numeric import sum_if
from shiftguard.models.scorer import Scorer
from shiftguard.operators.confusion import CONFUSION_COUNT_COLUMNS, confusion_counts
from shiftguard.operators.labels import has_valid_label
from shiftguard.operators.reshape import record, stack_records
from shiftguard.schema import FLAG, ID, LABEL
from shiftguard.sources.commit_log import KeyedTable
from shiftguard.sources.location import Location
from shiftguard.streaming.combining import deduplicate_within_chunks
from shiftguard.streaming.job import StreamJob

_TOTAL_COLUMNS = ("n_rows", "n_waiting", *CONFUSION_COUNT_COLUMNS)
_OUTCOME_ORDER = ("reviewed_at", "outcome_id")


def _state_as_of(epoch: Column, sign: int) -> Column:
    """Return a signed snapshot of a shipment's rows and latest label as of micro-batch ``epoch``."""
    rows, outcomes = (
        F.filter(name, lambda event: event["epoch"] <= epoch)
        for name in ("rows", "verdicts")
    )
    return record(sign=sign, label=array_max(outcomes)[LABEL], rows=rows)


class LabelledPerformance(StreamJob):
    """Incrementally maintains each feed's confusion matrix counts in ``totals``.

    An outcome may arrive before its shipment or revise a label at any later time, and a watermarked stream-stream join
    can't retract its output. Instead, the state store holds each shipment's row counts and outcomes, at most one per
    feed, flag and task chunk. For each shipment in a micro-batch, its previous contribution is subtracted and its
    current one is added; no other shipments are read.
    """

    def __init__(self, output: Location, champion: Scorer) -> None:
        super().__init__(output)
        self.champion = champion
        counts_schema = ", ".join(f"{name} bigint" for name in _TOTAL_COLUMNS)
        self.totals = KeyedTable(
            output / "totals", f"feed string, {counts_schema}", ["feed"]
        )

    def premises(self) -> dict[str, Any]:
        """Identify the champion that produced the flags held in state."""
        return {"champion": self.champion.identity}

    def prepare(self, shipments: DataFrame, review_outcomes: DataFrame) -> DataFrame:
        """Emit the event history of each shipment that receives a new row or a valid outcome."""
        flags_df = self.champion.score(shipments).select(ID, "feed", FLAG)
        events_df = flags_df.unionByName(
            review_outcomes.filter(has_valid_label()), allowMissingColumns=True
        )
        is_outcome = col(LABEL).isNotNull()
        return (
            deduplicate_within_chunks(events_df, [ID, "feed", FLAG], _OUTCOME_ORDER)
            .groupBy(ID)
            .agg(
                collect_list(
                    when(~is_outcome, struct("feed", FLAG, "copies", "epoch"))
                ).alias("rows"),
                collect_list(
                    when(is_outcome, struct(*_OUTCOME_ORDER, LABEL, "epoch"))
                ).alias("verdicts"),
                F.max("epoch").alias("last_epoch"),
            )
        )

    def condense(self, batch_df: DataFrame) -> DataFrame:
        """Compute the count deltas for each feed."""
        snapshots_df = stack_records(
            batch_df,
            [],
            [
                _state_as_of(col("last_epoch") - 1, -1),
                _state_as_of(col("last_epoch"), 1),
            ],
        )
        signed_count = col("sign") * col("copies")
        label = col("label")
        return (
            snapshots_df.select("sign", label, inline("rows"))
            .withColumns(
                {
                    "positives": signed_count * label,
                    "negatives": signed_count * (1 - label),
                }
            )
            .groupBy("feed")
            .agg(
                F.sum(signed_count).alias("n_rows"),
                sum_if(label.isNull(), signed_count).alias("n_waiting"),
                *confusion_counts(col(FLAG)),
            )
        )

    def update(self, changes_df: DataFrame, epoch: int) -> None:
        """Add the deltas to the affected feeds' totals and upsert the result."""
        combined_df = (
            self.totals.read()
            .join(changes_df, "feed", "left_semi")
            .unionByName(changes_df)
        )
        self.totals.upsert(
            combined_df.groupBy("feed").agg(
                *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
            ),
            epoch,
        )

    def result(self) -> DataFrame:
        """Return the current counts for each feed."""
        return self.totals.read()
