"""Batch scoring and explanations with a saved champion model. Inference only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, posexplode

from shiftguard.explain import linear
from shiftguard.functions.semantics import score_semantics
from shiftguard.models.scorer import Scorer
from shiftguard.operators.requests import (
    EXPLAIN_ENDPOINT,
    explode_accepted_records,
    validate_requests,
    refused_requests,
)
from shiftguard.operators.reshape import record, stack_records
from shiftguard.runtime import materialize
from shiftguard.schema import BATCH_KEY, FLAG, ID, LABEL, SCORE
from shiftguard.sources.batch_table import BatchTable
from shiftguard.sources.location import Location

BATCH_SCORE_SCHEMA = "shipment_id string, feed string, batch_no int, review_score double, requires_review int, model_version string"
RECORD_SCORE_SCHEMA = (
    "request_id bigint, record_no int, review_score double, decision_threshold double, requires_review int, "
    "model_version string, score_is_calibrated boolean"
)
REASONS_PER_DIRECTION = 8


def _with_decision_columns(df: DataFrame, champion: Scorer) -> DataFrame:
    """Add the score, review decision, threshold, model version and calibration flag."""
    return champion.score(df).withColumns(
        {
            "decision_threshold": lit(champion.threshold),
            LABEL: col(FLAG).cast("int"),
            "model_version": lit(champion.model_version),
            "score_is_calibrated": lit(
                score_semantics(champion.calibration_status)["score_is_calibrated"]
            ),
        }
    )


def batch_scores(output: Location) -> BatchTable:
    """Return the table that :func:`score_batches` writes to."""
    return BatchTable(output / "batch_scores", BATCH_SCORE_SCHEMA)


def score_batches(batches: DataFrame, champion: Scorer, output: Location) -> DataFrame:
    """Write and return the scores of live shipments. Rescoring a batch overwrites its rows."""
    scores = _with_decision_columns(batches, champion).select(
        ID, *BATCH_KEY, SCORE, LABEL, "model_version"
    )
    return batch_scores(output).replace_batches(scores)


def score_records(validated_requests: DataFrame, champion: Scorer) -> DataFrame:
    """Return one scored row per record in the accepted requests."""
    return _with_decision_columns(
        explode_accepted_records(validated_requests), champion
    ).select(
        "request_id",
        "record_no",
        SCORE,
        "decision_threshold",
        LABEL,
        "model_version",
        "score_is_calibrated",
    )


def score_requests(
    requests: DataFrame, champion: Scorer, output: Location
) -> DataFrame:
    """Write and return the ``scores`` of all scoring requests. Rejected requests go to ``refused_requests``."""
    validated_requests = materialize(
        validate_requests(
            requests.filter(col("endpoint") != EXPLAIN_ENDPOINT)
        ).distinct()
    )
    tables = output.write_tables(
        scores=score_records(validated_requests, champion),
        refused_requests=refused_requests(validated_requests),
    )
    return tables["scores"]


def explain_requests(
    requests: DataFrame, champion: Scorer, output: Location
) -> DataFrame:
    """Return the top positive and negative feature contributions for each explanation request.

    Writes ``explanations``, with the input values and all contributions, and ``refused_explanations``.
    """
    validated_requests = materialize(
        validate_requests(
            requests.filter(col("endpoint") == EXPLAIN_ENDPOINT)
        ).distinct()
    )
    scored = _with_decision_columns(
        explode_accepted_records(validated_requests), champion
    ).drop("record_no", FLAG)
    explanations = output.write_tables(
        explanations=linear.with_contributions(
            scored, linear.get_linear_model(champion)
        ),
        refused_explanations=refused_requests(validated_requests),
    )["explanations"]
    directions = [
        record(
            direction=name,
            reasons=linear.top_contributions(REASONS_PER_DIRECTION, increasing),
        )
        for name, increasing in (("increasing", True), ("decreasing", False))
    ]
    prediction_columns = ("logit", SCORE, LABEL)
    rank = (col("index") + 1).alias("place")
    return (
        stack_records(explanations, ["request_id", *prediction_columns], directions)
        .select("*", posexplode("reasons").alias("index", "reason"))
        .select(
            "request_id",
            "direction",
            rank,
            "reason.term",
            "reason.contribution",
            *prediction_columns,
        )
    )
