"""Evaluation queries over the saved predictions of multiple models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shiftguard.operators import confusion, ranking
from shiftguard.queries.run import Option, QueryContext
from shiftguard.runtime import run_concurrently, materialize
from shiftguard.schema import ID

MODEL_KEY = ("model_name",)
MODEL_FOLD_KEY = ("model_name", "fold")


def _load_outcomes(ctx: QueryContext, fold: str | None = None) -> DataFrame:
    outcomes_df = confusion.clean_predictions(ctx.table("predictions"))
    return outcomes_df if fold is None else outcomes_df.filter(col("fold") == fold)


def classification_metrics(
    spark: SparkSession, tables: str, *, threshold: float = 0.5, **options: Option
) -> DataFrame:
    """Compute the confusion matrix and classification metrics at ``threshold`` per model and fold."""
    ctx = QueryContext(spark, tables, **options)
    return confusion.classification_metrics(
        _load_outcomes(ctx), MODEL_FOLD_KEY, threshold
    )


def class_report(
    spark: SparkSession, tables: str, *, threshold: float = 0.5, **options: Option
) -> DataFrame:
    """Report precision, recall and F1 per class, with macro and weighted averages."""
    ctx = QueryContext(spark, tables, **options)
    return confusion.classification_report(
        _load_outcomes(ctx), MODEL_FOLD_KEY, threshold
    )


def ranking_metrics(spark: SparkSession, tables: str, **options: Option) -> DataFrame:
    """Compute exact average precision, ROC AUC and Brier score per model and fold."""
    ctx = QueryContext(spark, tables, **options)
    return ranking.ranking_metrics(_load_outcomes(ctx), MODEL_FOLD_KEY)


def ranking_metrics_approx(
    spark: SparkSession, tables: str, **options: Option
) -> DataFrame:
    """Estimate average precision within 0.01 and ROC AUC within 0.002, without ranking every score."""
    ctx = QueryContext(spark, tables, **options)
    return ranking.approximate_ranking_metrics(_load_outcomes(ctx), MODEL_FOLD_KEY)


def roc_pr_curves(spark: SparkSession, tables: str, **options: Option) -> DataFrame:
    """Return all ROC and precision-recall curve points per model and fold."""
    ctx = QueryContext(spark, tables, **options)
    return ranking.curve_points(
        ranking.rank_scores(_load_outcomes(ctx), MODEL_FOLD_KEY), MODEL_FOLD_KEY
    )


def threshold_sweep(spark: SparkSession, tables: str, **options: Option) -> DataFrame:
    """Compute validation precision, recall and F2 at each threshold in the grid."""
    ctx = QueryContext(spark, tables, **options)
    return confusion.threshold_sweep(
        _load_outcomes(ctx, "val"), MODEL_KEY, ctx.settings.threshold
    )


def threshold_selection(
    spark: SparkSession, tables: str, *, fold: str = "val", **options: Option
) -> DataFrame:
    """Select each model's threshold by best F2, subject to a minimum precision. Rejects a test ``fold``."""
    ctx = QueryContext(spark, tables, **options)
    return confusion.select_threshold(
        _load_outcomes(ctx, fold), MODEL_KEY, fold, ctx.settings.threshold
    )


def operating_points(spark: SparkSession, tables: str, **options: Option) -> DataFrame:
    """Compute review workload and false negatives per 1,000 shipments at each operating threshold."""
    ctx = QueryContext(spark, tables, **options)
    eval_settings = ctx.settings.evaluation
    return confusion.operating_points(
        _load_outcomes(ctx),
        MODEL_FOLD_KEY,
        eval_settings.operating_thresholds,
        eval_settings.frozen_threshold,
    )
