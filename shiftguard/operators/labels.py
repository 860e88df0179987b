"""Late-arriving and revised review labels, and the live model performance computed from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when, zeroifnull

from shiftguard.operators.confusion import POSITIVE_RATE_COLUMNS, with_outcome_columns
from shiftguard.operators.joins import salted_join
from shiftguard.operators.ranking import compute_performance_metrics, rank_scores
from shiftguard.schema import ID, LABEL, SCORE

LABEL_SCHEMA = (
    "shipment_id string, outcome_id bigint, reviewed_at timestamp, requires_review int"
)


def has_valid_label() -> Column:
    """Check whether a review outcome's label is 0 or 1."""
    return col(LABEL).isin(0, 1).eqNullSafe(True)


def get_latest_labels(review_outcomes_df: DataFrame) -> DataFrame:
    """Return the latest valid label for each shipment, breaking ``reviewed_at`` ties by highest ``outcome_id``."""
    latest_outcome = F.max(struct("reviewed_at", "outcome_id", LABEL)).alias("newest")
    labels_df = (
        review_outcomes_df.filter(has_valid_label()).groupBy(ID).agg(latest_outcome)
    )
    return labels_df.select(
        ID, "newest.outcome_id", "newest.reviewed_at", f"newest.{LABEL}"
    )


def compute_labelled_performance(
    scored_df: DataFrame,
    labels_df: DataFrame,
    by: Sequence[str],
    threshold: float,
    min_batch_size: int,
) -> DataFrame:
    """Compute performance metrics on each batch's labelled rows. They are null for batches below ``min_batch_size``."""
    batch_sizes_df = scored_df.groupBy(*by).agg(count("*").alias("batch_size"))
    outcomes_df = with_outcome_columns(
        salted_join(scored_df.select(*by, ID, SCORE), labels_df.select(ID, LABEL), [ID])
    )
    metrics_df = compute_performance_metrics(
        rank_scores(outcomes_df, by), by, threshold
    ).withColumn("review_workload_per_1000", 1000 * col("review_rate"))
    metric_cols = (
        "positive_rate",
        "review_workload_per_1000",
        *POSITIVE_RATE_COLUMNS,
        "pr_auc",
        "roc_auc",
        "brier_score",
    )
    return batch_sizes_df.join(metrics_df, list(by), "left").select(
        *by,
        "batch_size",
        zeroifnull("n").alias("n_labelled"),
        *(
            when(col("batch_size") >= min_batch_size, col(name)).alias(name)
            for name in metric_cols
        ),
    )
