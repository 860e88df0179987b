"""Queries for scoring live shipments and captured requests with the champion model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftguard.models.scorer import load_saved_models
from shiftguard.operators.requests import validate_requests
from shiftguard.plans import serving
from shiftguard.plans.shadow import run_shadow_scoring
from shiftguard.queries.run import Option, QueryContext


def request_validation(
    spark: SparkSession, tables: str, **options: Option
) -> DataFrame:
    """Accept or reject each request using the record validation rules, and list any invalid fields."""
    ctx = QueryContext(spark, tables, **options)
    validated_df = validate_requests(ctx.text_table("score_requests"))
    return validated_df.select(
        "request_id", "verdict", "n_records", "bad_fields"
    ).distinct()


def request_scoring(spark: SparkSession, tables: str, **options: Option) -> DataFrame:
    """Score the records in valid requests and quarantine invalid requests."""
    ctx = QueryContext(spark, tables, **options)
    return serving.score_requests(
        ctx.text_table("score_requests"), ctx.champion, ctx.folder
    )


def request_explanations(
    spark: SparkSession, tables: str, **options: Option
) -> DataFrame:
    """Return the top feature contributions for and against review per explanation request."""
    ctx = QueryContext(spark, tables, **options)
    return serving.explain_requests(
        ctx.text_table("score_requests"), ctx.champion, ctx.folder
    )


def champion_batch_scoring(
    spark: SparkSession, tables: str, **options: Option
) -> DataFrame:
    """Score all live shipments, flag those that need manual review and write the scores by batch."""
    ctx = QueryContext(spark, tables, **options)
    return serving.score_batches(
        ctx.table("monitored_shipments"), ctx.champion, ctx.folder
    )


def challenger_shadow_run(
    spark: SparkSession, tables: str, **options: Option
) -> DataFrame:
    """Run the challenger models in shadow mode and compare them with the champion per feed.

    If ``model`` overrides the champion, every model in ``linear_models`` is a challenger.
    """
    ctx = QueryContext(spark, tables, **options)
    models_df = ctx.table("linear_models")
    challengers = load_saved_models(
        models_df if ctx.model else models_df.filter("NOT is_champion")
    )
    live_df = ctx.table("monitored_shipments")
    outcomes_df = ctx.table("review_outcomes")
    return run_shadow_scoring(
        live_df, outcomes_df, ctx.champion, challengers, ctx.folder
    )
