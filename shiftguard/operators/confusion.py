"""Confusion matrix counts and derived results: rates, classification reports, workload and threshold selection.

The evaluation operators work on *outcomes*: rows with a ``score`` and the counts of ``positives``
and ``negatives`` at that score. A single prediction is an outcome with weight one, and outcomes with
equal scores can be pre-aggregated at any stage without changing the results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, posexplode, struct

from shiftguard.errors import LeakageError
from shiftguard.functions.numeric import bucket_index, safe_divide, sum_if
from shiftguard.operators.reshape import record, stack_records
from shiftguard.schema import LABEL, SCORE
from shiftguard.settings import DEFAULTS, ThresholdSettings

CONFUSION_COUNT_COLUMNS = (
    "true_positives",
    "false_positives",
    "false_negatives",
    "true_negatives",
)
POSITIVE_RATE_COLUMNS = ("precision_positive", "recall_positive", "f1_positive")
ERROR_RATE_COLUMNS = ("false_positive_rate", "false_negative_rate")


def with_outcome_columns(
    scored_df: DataFrame, label: str = LABEL, score: str = SCORE
) -> DataFrame:
    """Add the outcome columns to rows that have a 0/1 label and a score."""
    y_true = col(label).cast("bigint")
    return scored_df.withColumns(
        {"score": col(score), "positives": y_true, "negatives": 1 - y_true}
    )


def clean_predictions(predictions_df: DataFrame) -> DataFrame:
    """Keep saved predictions with a 0/1 label and a score in [0, 1], deduplicate them and convert them to outcomes."""
    valid_df = predictions_df.filter(
        col("y_true").isin(0, 1) & col("y_prob").between(0, 1)
    )
    return with_outcome_columns(valid_df.distinct(), "y_true", "y_prob")


def outcome_row_count() -> Column:
    """Return the number of rows that an outcome represents."""
    return col("positives") + col("negatives")


def aggregate_outcomes(
    outcomes_df: DataFrame, keys: Sequence[str | Column], *extra_aggs: Column
) -> DataFrame:
    """Sum the positives and negatives per key."""
    sums = (F.sum(name).alias(name) for name in ("positives", "negatives"))
    return outcomes_df.groupBy(*keys).agg(*sums, *extra_aggs)


def confusion_counts(is_flagged: Column) -> list[Column]:
    """Return aggregate expressions for the four confusion counts. ``is_flagged`` marks the predicted positives."""
    positives = col("positives")
    negatives = col("negatives")
    cells = [
        (is_flagged, positives),
        (is_flagged, negatives),
        (~is_flagged, positives),
        (~is_flagged, negatives),
    ]
    return [
        sum_if(condition, count).alias(name)
        for name, (condition, count) in zip(CONFUSION_COUNT_COLUMNS, cells)
    ]


def with_rates(confusion_df: DataFrame) -> DataFrame:
    """Add ``n`` and the standard classification rates to confusion counts. A rate with a zero denominator is 0."""
    tp, fp, fn, tn = map(col, CONFUSION_COUNT_COLUMNS)
    n = tp + fp + fn + tn
    return confusion_df.withColumns(
        {
            "n": n,
            "positive_rate": safe_divide(tp + fn, n),
            "review_rate": safe_divide(tp + fp, n),
            "accuracy": safe_divide(tp + tn, n),
            "precision_positive": safe_divide(tp, tp + fp),
            "recall_positive": safe_divide(tp, tp + fn),
            "f1_positive": safe_divide(2 * tp, 2 * tp + fp + fn),
            "false_positive_rate": safe_divide(fp, fp + tn),
            "false_negative_rate": safe_divide(fn, fn + tp),
        }
    )


def classification_metrics(
    outcomes_df: DataFrame, by: Sequence[str], threshold: float = 0.5
) -> DataFrame:
    """Compute confusion counts and rates per group. A score equal to the threshold is flagged."""
    confusion_df = outcomes_df.groupBy(*by).agg(
        *confusion_counts(col("score") >= threshold)
    )
    return with_rates(confusion_df).select(
        *by,
        "n",
        *CONFUSION_COUNT_COLUMNS,
        "positive_rate",
        "accuracy",
        *POSITIVE_RATE_COLUMNS,
        *ERROR_RATE_COLUMNS,
    )


def classification_report(
    outcomes_df: DataFrame, by: Sequence[str], threshold: float = 0.5
) -> DataFrame:
    """Compute per-class precision, recall and F1, plus their macro and support-weighted averages."""
    tp, fp, fn, tn = map(col, CONFUSION_COUNT_COLUMNS)

    def compute_class_metrics(
        class_tp: Column, class_fp: Column, class_fn: Column
    ) -> Column:
        return record(
            support=class_tp + class_fn,
            class_precision=safe_divide(class_tp, class_tp + class_fp),
            class_recall=safe_divide(class_tp, class_tp + class_fn),
            class_f1=safe_divide(2 * class_tp, 2 * class_tp + class_fp + class_fn),
        )

    def average_class_metrics(
        negative_weight: Column, positive_weight: Column
    ) -> Column:
        averages = {
            name: safe_divide(
                col(f"negative.{name}") * negative_weight
                + col(f"positive.{name}") * positive_weight,
                negative_weight + positive_weight,
            )
            for name in ("class_precision", "class_recall", "class_f1")
        }
        return record(support=tp + fp + fn + tn, **averages)

    class_metrics_df = (
        outcomes_df.groupBy(*by)
        .agg(*confusion_counts(col("score") >= threshold))
        .withColumns(
            {
                "negative": compute_class_metrics(tn, fn, fp),
                "positive": compute_class_metrics(tp, fp, fn),
            }
        )
    )
    entries = [
        record(entry="0", figures=col("negative")),
        record(entry="1", figures=col("positive")),
        record(entry="macro", figures=average_class_metrics(lit(1), lit(1))),
        record(entry="weighted", figures=average_class_metrics(tn + fp, tp + fn)),
    ]
    return stack_records(class_metrics_df, by, entries).select(
        *by, "entry", "figures.*"
    )


def confusion_by_threshold(
    outcomes_df: DataFrame, by: Sequence[str], thresholds: Sequence[float]
) -> DataFrame:
    """Compute confusion counts and rates at each threshold, indexed in ascending order by ``grid_step``.

    The input is scanned once and aggregated into score buckets bounded by consecutive thresholds.
    """
    grid = sorted(map(float, thresholds))
    buckets_df = aggregate_outcomes(
        outcomes_df, [*by, bucket_index("score", grid).alias("band")]
    )
    return with_rates(
        buckets_df.select("*", posexplode(lit(grid)).alias("grid_step", "threshold"))
        .groupBy(*by, "grid_step", "threshold")
        .agg(*confusion_counts(col("band") > col("grid_step")))
    )


def operating_points(
    outcomes_df: DataFrame,
    by: Sequence[str],
    thresholds: Sequence[float],
    selected_threshold: float,
) -> DataFrame:
    """Compute review workload and missed cases per 1,000 shipments at ``thresholds`` and ``selected_threshold``."""
    tp, fp, fn, tn = map(col, CONFUSION_COUNT_COLUMNS)
    workload = {
        "reviews": tp + fp,
        "true_positives": tp,
        "false_positives": fp,
        "missed_positives": fn,
        "true_negatives": tn,
    }
    return confusion_by_threshold(
        outcomes_df, by, list({*thresholds, selected_threshold})
    ).select(
        *by,
        "threshold",
        (col("threshold") == selected_threshold).alias("is_selected"),
        "n",
        *(
            (count * 1000.0 / col("n")).alias(f"{name}_per_1000")
            for name, count in workload.items()
        ),
        "precision_positive",
        "recall_positive",
    )


def threshold_sweep(
    outcomes_df: DataFrame,
    by: Sequence[str],
    settings: ThresholdSettings = DEFAULTS.threshold,
) -> DataFrame:
    """Compute precision, recall and F-beta at each grid threshold, and whether it meets the minimum precision."""
    tp, fp, fn, _ = map(col, CONFUSION_COUNT_COLUMNS)
    beta_squared = settings.beta**2
    return confusion_by_threshold(outcomes_df, by, settings.grid).select(
        *by,
        "grid_step",
        "threshold",
        (tp + fp).alias("n_flagged"),
        "precision_positive",
        "recall_positive",
        safe_divide(
            (1 + beta_squared) * tp, (1 + beta_squared) * tp + beta_squared * fn + fp
        ).alias("fbeta"),
        (col("precision_positive") >= settings.min_precision).alias("feasible"),
    )


def select_threshold(
    outcomes_df: DataFrame,
    by: Sequence[str],
    fold: str,
    settings: ThresholdSettings = DEFAULTS.threshold,
) -> DataFrame:
    """Select the best threshold per group from the outcomes of ``fold``, which must not be a test fold.

    Prefer thresholds that meet the minimum precision, then higher F-beta, higher recall and the lower threshold.
    """
    if "test" in fold.lower():
        raise LeakageError(f"A threshold must not be chosen on the fold {fold!r}")
    sort_key = struct("feasible", "fbeta", "recall_positive", -col("threshold"))
    candidate = struct(
        "threshold",
        "precision_positive",
        "recall_positive",
        "fbeta",
        col("feasible").alias("used_precision_constraint"),
    )
    best_df = (
        threshold_sweep(outcomes_df, by, settings)
        .groupBy(*by)
        .agg(max_by(candidate, sort_key).alias("best"))
    )
    return best_df.select(*by, "best.*")
