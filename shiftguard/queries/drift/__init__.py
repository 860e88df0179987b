"""Drift metrics for each live batch, using the training set as the baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce

from shiftguard.operators import category_drift, drift, numeric_drift
from shiftguard.operators.quantiles import value_counts
from shiftguard.operators.reshape import (
    count_numeric_values,
    unpivot_numeric,
    slot_to_feature_name,
)
from shiftguard.plans.evaluation import check_fold_drift
from shiftguard.queries.run import Option, QueryContext
from shiftguard.runtime import run_concurrently, map_concurrently, materialize
from shiftguard.schema import (
    BATCH_KEY,
    CATEGORICAL_FEATURES,
    FLAG,
    NUMERIC_FEATURES,
    SCORE,
)

LIVE_TABLE = "monitored_shipments"


def drift_psi(spark: SparkSession, tables: str, **options: Option) -> DataFrame:
    """Compute the population stability index (PSI) per numeric feature and batch."""
    ctx = QueryContext(spark, tables, **options)
    drift_df = drift.compute_binned_feature_drift(
        ctx.table(LIVE_TABLE), BATCH_KEY, ctx.feature_reference(NUMERIC_FEATURES)
    )
    return drift_df.select(*BATCH_KEY, "feature", "n_current", "n_out_of_range", "psi")


def drift_mean_missing(
    spark: SparkSession, tables: str, **options: Option
) -> DataFrame:
    """Compute the standardised mean shift and missing-rate change per numeric feature and batch."""
    ctx = QueryContext(spark, tables, **options)
    train_df = unpivot_numeric(
        ctx.lazy_fold("train", NUMERIC_FEATURES), [], NUMERIC_FEATURES
    )
    live_df = unpivot_numeric(ctx.table(LIVE_TABLE), BATCH_KEY, NUMERIC_FEATURES)
    drift_df = numeric_drift.compute_mean_and_missing_drift(
        numeric_drift.moments(live_df, BATCH_KEY),
        numeric_drift.moments(train_df, []),
        BATCH_KEY,
    )
    return drift_df.withColumn(
        "slot", slot_to_feature_name(NUMERIC_FEATURES)
    ).withColumnRenamed("slot", "feature")


def drift_categories(spark: SparkSession, tables: str, **options: Option) -> DataFrame:
    """Compute distribution drift and list unseen categories per categorical feature and batch."""
    ctx = QueryContext(spark, tables, **options)
    train_frequencies = category_drift.collect_category_frequencies(
        ctx.lazy_fold("train", CATEGORICAL_FEATURES), CATEGORICAL_FEATURES
    )
    counts_df = materialize(
        category_drift.count_categories(
            ctx.table(LIVE_TABLE), BATCH_KEY, CATEGORICAL_FEATURES
        )
    )
    return (
        category_drift.compute_category_drift(counts_df, BATCH_KEY, train_frequencies)
        .join(
            category_drift.unseen_categories(counts_df, BATCH_KEY, train_frequencies),
            [*BATCH_KEY, "feature"],
            "left",
        )
        .select(
            *BATCH_KEY,
            "feature",
            "jensen_shannon_divergence",
            "total_variation_distance",
            "unseen_category_rate",
            coalesce("unseen_categories", array()).alias("unseen_categories"),
            "missing_rate_change",
        )
    )


def drift_review_score(
    spark: SparkSession, tables: str, **options: Option
) -> DataFrame:
    """Compute drift in the champion's scores and review rate per batch."""
    ctx = QueryContext(spark, tables, **options)
    scored_df = ctx.champion.score(ctx.table(LIVE_TABLE)).select(
        *BATCH_KEY, SCORE, FLAG
    )
    scored_df, reference = run_concurrently(
        spark, lambda: materialize(scored_df), ctx.score_reference
    )
    return drift.score_drift(scored_df, BATCH_KEY, reference, ctx.settings.alerts)


def drift_feature_severity(
    spark: SparkSession, tables: str, **options: Option
) -> DataFrame:
    """Return all drift metrics and a severity level per feature and batch."""
    ctx = QueryContext(spark, tables, **options)
    n_bins = ctx.settings.monitoring.psi_bins
    drift_df = drift.compute_drift_from_baseline(
        ctx.training_features(), ctx.live_batches(), BATCH_KEY, n_bins
    )
    return drift.classify_feature_severity(drift_df, BATCH_KEY, ctx.settings.alerts)


def drift_train_test_summary(
    spark: SparkSession, tables: str, **options: Option
) -> DataFrame:
    """Flag features whose distribution differs between the training and test folds."""
    ctx = QueryContext(spark, tables, **options)
    return check_fold_drift(*ctx.folds("train", "test"), ctx.folder, ctx.settings)
