"""Ranking metrics, which depend on score order rather than on a threshold."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, try_divide, when

from shiftguard.functions.arrow_tables import iter_table_chunks, group_row_indices
from shiftguard.operators.confusion import (
    confusion_counts,
    aggregate_outcomes,
    outcome_row_count,
    with_rates,
)
from shiftguard.operators.joins import lookup_join
from shiftguard.operators.ordering import (
    MAX_TASK_ROWS,
    sample_range_bounds,
    running_totals,
    small_group_running_totals,
)
from shiftguard.operators.sorted_runs import RUN_SCHEMA, SortedRun
from shiftguard.runtime import materialize, build_schema

_CLASS_COUNT_COLUMNS = ("positives", "negatives")
_SORT_CHUNK_ROWS = 1_000_000


def rank_scores(outcomes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate outcomes by group and score, and add running totals in descending score order."""
    return running_totals(
        aggregate_outcomes(outcomes, [*by, "score"]),
        by,
        "score",
        _CLASS_COUNT_COLUMNS,
        descending=True,
    )


def _precision() -> Column:
    return col("positives_through") / (
        col("positives_through") + col("negatives_through")
    )


def _pr_auc() -> Column:
    return try_divide(F.sum(col("positives") * _precision()), F.sum("positives")).alias(
        "pr_auc"
    )


def curve_points(ranked_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return all ROC and precision-recall curve points from :func:`rank_scores` output."""
    return ranked_df.select(
        *by,
        col("score").alias("threshold"),
        col("positives_through").alias("true_positives"),
        col("negatives_through").alias("false_positives"),
        _precision().alias("precision_positive"),
        try_divide("positives_through", "positives_total").alias("recall_positive"),
        try_divide("negatives_through", "negatives_total").alias("false_positive_rate"),
    )


def auc_aggregates() -> list[Column]:
    """Return ``pr_auc`` and ``roc_auc`` aggregates over :func:`rank_scores` output, null where undefined.

    ``pr_auc`` is step-wise average precision. MLlib's ``areaUnderPR`` interpolates between points,
    which overestimates performance when scores are tied.
    """
    positives, negatives = map(col, _CLASS_COUNT_COLUMNS)
    concordant_pairs = F.sum(negatives * (col("positives_through") - positives / 2))
    return [
        _pr_auc(),
        try_divide(
            concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("roc_auc"),
    ]


def brier_score() -> Column:
    """Return an aggregate over outcomes for the mean squared error between score and label."""
    score = col("score")
    squared_errors = (
        col("positives") * (1 - score) * (1 - score) + col("negatives") * score * score
    )
    return (F.sum(squared_errors) / F.sum(outcome_row_count())).alias("brier_score")


def compute_score_bounds(outcomes: DataFrame, size: int) -> list[float]:
    """Return bounds for :func:`ranking_metrics` that split ``size`` outcomes into task-sized score ranges."""
    return sample_range_bounds(outcomes, "score", size, math.ceil(size / MAX_TASK_ROWS))


def _compute_range_sums(positives: SortedRun, negatives: SortedRun) -> dict[str, float]:
    """Compute the partial sums that one score range contributes to its group's metrics."""
    true_positives, false_positives = (
        run.count_from(positives.values) for run in (positives, negatives)
    )
    positives_above = (
        positives.count_from(negatives.values)
        + positives.count_from(negatives.values, inclusive=False)
    ) / 2
    squared_errors = (
        np.sum(run.counts * (label - run.values) ** 2, where=run.values != math.inf)
        for label, run in enumerate((negatives, positives))
    )
    return {
        "positives": positives.counts.sum(),
        "negatives": negatives.counts.sum(),
        "precisions": np.sum(
            positives.counts * (true_positives / (true_positives + false_positives))
        ),
        "won_pairs": np.sum(negatives.counts * positives_above),
        "squared_errors": sum(squared_errors),
    }


def _metrics_from_sorted_runs(
    outcomes: DataFrame, by: Sequence[str], bounds: Sequence[float]
) -> DataFrame:
    def build_run_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_table_chunks(batches, _SORT_CHUNK_ROWS):
            # Null scores rank first, as in rank_scores, and do not contribute to the squared error.
            scores, (row_indices, group_starts) = chunk["score"].fill_null(
                math.inf
            ).to_numpy(), group_row_indices(chunk, by)
            counts = {
                name: chunk[name].fill_null(0).to_numpy()
                for name in _CLASS_COUNT_COLUMNS
            }
            for group_indices in np.split(row_indices, group_starts[1:]):
                segments = pa.Table.from_pylist(
                    [
                        {"_class": name, "_range": range_id, **segment.record()}
                        for name in _CLASS_COUNT_COLUMNS
                        for range_id, segment in enumerate(
                            SortedRun.of(
                                scores[group_indices], counts[name][group_indices]
                            ).pieces(bounds)
                        )
                    ]
                )
                for col_index, name in enumerate(by):
                    segments = segments.add_column(
                        col_index,
                        name,
                        pa.repeat(chunk[name][group_indices[0]], len(segments)),
                    )
                yield from segments.to_batches()

    def aggregate_range(segments: pa.Table) -> pa.Table:
        records = segments.to_pylist()
        sums = _compute_range_sums(
            *(
                SortedRun.merged(
                    [record for record in records if record["_class"] == name]
                )
                for name in _CLASS_COUNT_COLUMNS
            )
        )
        return pa.table(
            {name: segments[name][:1] for name in by}
            | {name: [value] for name, value in sums.items()}
        )

    scores_df = outcomes.select(*by, col("score").cast("double"), *_CLASS_COUNT_COLUMNS)
    sums_schema = "positives bigint, negatives bigint, precisions double, won_pairs double, squared_errors double"
    positives, negatives = map(F.sum, _CLASS_COUNT_COLUMNS)
    return (
        scores_df.mapInArrow(
            build_run_segments,
            build_schema(scores_df, by, f"_class string, _range bigint, {RUN_SCHEMA}"),
        )
        .groupBy(*by, "_range")
        .applyInArrow(aggregate_range, build_schema(scores_df, by, sums_schema))
        .groupBy(*by)
        .agg(
            (positives + negatives).alias("n"),
            try_divide(F.sum("precisions"), positives).alias("pr_auc"),
            try_divide(F.sum("won_pairs"), positives.cast("double") * negatives).alias(
                "roc_auc"
            ),
            try_divide(F.sum("squared_errors"), positives + negatives).alias(
                "brier_score"
            ),
        )
    )


def ranking_metrics(
    outcomes: DataFrame, by: Sequence[str], bounds: Sequence[float] | None = None
) -> DataFrame:
    """Compute exact average precision, ROC AUC and Brier score per group.

    For a few large groups, pass ``bounds`` from :func:`compute_score_bounds` on these or similar outcomes. This is much
    cheaper, as the outcomes are read once and shuffled as sorted arrays. The bounds do not affect the results.
    """
    if bounds is not None:
        return _metrics_from_sorted_runs(outcomes, by, bounds)
    groups = rank_scores(outcomes, by).groupBy(*by)
    return groups.agg(
        F.sum(outcome_row_count()).alias("n"), *auc_aggregates(), brier_score()
    )


def average_precision(
    outcomes: DataFrame,
    by: Sequence[str],
    max_group_size: int,
    bounds: Sequence[float] | None = None,
) -> DataFrame:
    """Compute only ``pr_auc`` per group, in one shuffle if ``bounds`` is given or every group fits in a task."""
    if bounds is not None or max_group_size > MAX_TASK_ROWS:
        return ranking_metrics(outcomes, by, bounds).select(*by, "pr_auc")
    score_window = Window.partitionBy(*by).orderBy(desc("score"))
    ranked_df = outcomes.withColumns(
        {
            f"{name}_through": F.sum(name).over(score_window)
            for name in _CLASS_COUNT_COLUMNS
        }
    )
    return ranked_df.groupBy(*by).agg(_pr_auc())


def compute_performance_metrics(
    ranked_df: DataFrame, by: Sequence[str], threshold: float
) -> DataFrame:
    """Compute ranking metrics, plus confusion counts and rates at ``threshold``, per :func:`rank_scores` group."""
    counts = confusion_counts(col("score") >= threshold)
    return with_rates(
        ranked_df.groupBy(*by).agg(*counts, *auc_aggregates(), brier_score())
    )


def _binning_error_bounds() -> list[Column]:
    """Return aggregates that bound the PR AUC and ROC AUC error from treating all scores in a bin as tied."""
    positives, negatives = map(col, _CLASS_COUNT_COLUMNS)
    true_positives = col("positives_through")
    false_positives = col("negatives_through")
    has_ambiguous_order = col("has_several_scores") & (positives > 0)
    best_precision = true_positives / (true_positives + false_positives - negatives)
    worst_precision = (true_positives - positives + 1) / (
        true_positives - positives + 1 + false_positives
    )
    max_precision_error = F.sum(
        when(has_ambiguous_order, positives * (best_precision - worst_precision))
    )
    max_pair_error = F.sum(when(has_ambiguous_order, positives * (negatives / 2)))
    return [
        try_divide(max_precision_error, F.sum(positives)).alias("pr_error"),
        try_divide(
            max_pair_error, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("roc_error"),
    ]


def approximate_ranking_metrics(
    outcomes: DataFrame,
    by: Sequence[str],
    bins: int = 8192,
    pr_tolerance: float = 0.01,
    roc_tolerance: float = 0.002,
) -> DataFrame:
    """Estimate average precision and ROC AUC within the given tolerances, using a histogram instead of a sort.

    The histogram also provides error bounds. A group falls back to exact ranking if its scores are
    so concentrated that a bound exceeds its tolerance.
    """
    score = col("score")
    histogram = aggregate_outcomes(
        outcomes,
        [*by, floor(score * bins).alias("bin")],
        (F.min(score) < F.max(score)).alias("has_several_scores"),
    )
    metrics = [
        F.sum(outcome_row_count()).alias("n"),
        F.sum("positives").alias("n_positive"),
        *auc_aggregates(),
    ]
    estimates = materialize(
        small_group_running_totals(histogram, by, [desc("bin")], _CLASS_COUNT_COLUMNS)
        .groupBy(*by)
        .agg(*metrics, *_binning_error_bounds())
    )
    exceeds_tolerance = (
        (col("pr_error") > pr_tolerance) | (col("roc_error") > roc_tolerance)
    ).eqNullSafe(True)
    accepted_estimates = estimates.filter(~exceeds_tolerance).drop(
        "pr_error", "roc_error"
    )
    fallback_groups = estimates.filter(exceeds_tolerance).select(*by)
    if fallback_groups.isEmpty():
        return accepted_estimates
    fallback_outcomes = (
        lookup_join(outcomes, fallback_groups, by, "left_semi") if by else outcomes
    )
    return accepted_estimates.unionByName(
        rank_scores(fallback_outcomes, by).groupBy(*by).agg(*metrics)
    )
