"""Streaming validation and scoring of incoming requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from shiftguard.models.scorer import Scorer
from shiftguard.operators.requests import (
    ACCEPTED,
    EXPLAIN_ENDPOINT,
    validate_requests,
    refused_requests,
)
from shiftguard.plans.serving import RECORD_SCORE_SCHEMA, score_records
from shiftguard.runtime import run_concurrently
from shiftguard.schema import LABEL, SCORE
from shiftguard.sources.commit_log import CommitLog
from shiftguard.sources.location import Location
from shiftguard.streaming.combining import deduplicate_within_chunks
from shiftguard.streaming.job import StreamJob


class RequestScoring(StreamJob):
    """Appends each accepted record to ``scores`` and each rejected request to ``quarantine`` exactly once.

    The state store holds only the request IDs seen so far. No watermark is set, as duplicates can be arbitrarily late.
    """

    def __init__(self, output: Location, champion: Scorer) -> None:
        super().__init__(output)
        self.champion = champion
        self.scores = CommitLog(output / "scores", RECORD_SCORE_SCHEMA)
        self.quarantine = CommitLog(
            output / "quarantine",
            "request_id bigint, endpoint string, verdict string, bad_fields array<string>, body string",
        )

    def prepare(self, requests: DataFrame) -> DataFrame:
        """Filter out explain requests and deduplicate by ``request_id``, keeping the first delivery."""
        filtered_df = requests.filter(col("endpoint") != EXPLAIN_ENDPOINT).select(
            "request_id", "endpoint", "body"
        )
        return deduplicate_within_chunks(filtered_df, ["request_id"]).dropDuplicates(
            ["request_id"]
        )

    def condense(self, batch_df: DataFrame) -> DataFrame:
        """Validate the requests."""
        return validate_requests(batch_df)

    def update(self, changes_df: DataFrame, epoch: int) -> None:
        """Score the accepted requests and quarantine the rejected ones."""
        run_concurrently(
            self.output.spark,
            lambda: self.scores.append(score_records(changes_df, self.champion), epoch),
            lambda: self.quarantine.append(refused_requests(changes_df), epoch),
        )

    def result(self) -> DataFrame:
        """Return one row per request with its validation result and a summary of its scores."""
        accepted_df = (
            self.scores.read()
            .groupBy("request_id")
            .agg(
                lit(ACCEPTED).alias("verdict"),
                count("*").cast("int").alias("n_scored"),
                F.sum(LABEL).cast("int").alias("n_flagged"),
                F.max(SCORE).alias("max_review_score"),
            )
        )
        return accepted_df.union(
            self.quarantine.read().select(
                "request_id", "verdict", lit(0), lit(0), lit(None)
            )
        )
