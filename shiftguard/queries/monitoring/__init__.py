"""Recurring monitoring jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftguard.operators.alerts import MONITORING_ERROR
from shiftguard.plans.labels import LabelStore
from shiftguard.queries.run import Option, QueryContext, fails_when
from shiftguard.runtime import run_concurrently
from shiftguard.schema import FEATURES
from shiftguard.sources.location import Location


def review_outcome_upsert(
    spark: SparkSession, tables: str, *, deliveries: int = 3, **options: Option
) -> DataFrame:
    """Incrementally upsert late-arriving and revised review outcomes, keeping one label per shipment."""
    ctx = QueryContext(spark, tables, **options)
    store = LabelStore(ctx.folder)
    store.backfill(ctx.table("review_outcomes"), deliveries)
    return store.labels()
