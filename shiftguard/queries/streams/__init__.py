"""Streaming jobs. Each processes the available data and stops, or keeps running if ``interval`` is set.

Rerunning a job with the same ``output`` resumes from its checkpoint and reuses the reference saved on the first
run. A stream whose state contains a champion's scores cannot be resumed with a different model.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shiftguard.operators.drift import DriftReference
from shiftguard.queries.run import Option, QueryContext
from shiftguard.schema import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from shiftguard.sources.location import Location
from shiftguard.streaming.alerts import AlertPersistence
from shiftguard.streaming.drift import (
    CategoryDrift,
    NumericDrift,
    ScoreDrift,
    WindowStatus,
)
from shiftguard.streaming.job import has_started
from shiftguard.streaming.performance import LabelledPerformance
from shiftguard.streaming.scoring import RequestScoring


def stream_request_scoring(
    spark: SparkSession, tables: str, *, interval: str | None = None, **options: Option
) -> DataFrame:
    """Score each incoming request exactly once and quarantine invalid requests."""
    ctx = QueryContext(spark, tables, **options)
    return RequestScoring(ctx.folder, ctx.champion).run(
        ctx.stream("score_requests"), interval=interval
    )


def stream_alert_persistence(
    spark: SparkSession, tables: str, *, interval: str | None = None, **options: Option
) -> DataFrame:
    """Evaluate incoming drift reports and escalate low-severity warnings that persist."""
    ctx = QueryContext(spark, tables, **options)
    return AlertPersistence(ctx.folder, ctx.settings.alerts).run(
        ctx.stream("drift_reports"), interval=interval
    )


def stream_labelled_performance(
    spark: SparkSession, tables: str, *, interval: str | None = None, **options: Option
) -> DataFrame:
    """Join live scores with late-arriving review outcomes and update each feed's confusion matrix."""
    ctx = QueryContext(spark, tables, **options)
    job = LabelledPerformance(ctx.folder, ctx.champion)
    return job.run(
        ctx.stream("monitored_shipments"),
        ctx.stream("review_outcomes"),
        interval=interval,
    )
