"""Drift detection for groups of rows, such as batches or weekly windows, against a fixed reference."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
)

from shiftguard import schema
from shiftguard.functions.numeric import finite
from shiftguard.operators import numeric_drift
from shiftguard.operators.alerts import severity
from shiftguard.operators.category_drift import (
    Frequencies,
    count_categories,
    compute_category_drift,
    collect_category_frequencies,
)
from shiftguard.operators.kolmogorov import ks_distance
from shiftguard.operators.quantiles import summarize_column
from shiftguard.operators.reshape import (
    count_numeric_values,
    unpivot_numeric,
    slot_to_feature_name,
)
from shiftguard.runtime import run_concurrently, create_local_df, materialize
from shiftguard.schema import FEATURE_DRIFT_METRICS, FLAG, SCORE
from shiftguard.settings import DEFAULTS, AlertPolicy, AlertThresholds, Settings


@dataclass(frozen=True)
class DriftReference:
    """Baseline statistics that drift is measured against.

    A numeric column's slot is its index in ``numeric``. The model's score and flag, if present, are
    treated as additional numeric columns. ``quantiles`` and ``moments`` have one row per slot, while
    ``value_counts`` can be arbitrarily large.
    """

    numeric: tuple[str, ...]
    bins: int
    value_counts: DataFrame
    quantiles: DataFrame
    moments: DataFrame
    categories: Frequencies

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        bins: int = DEFAULTS.monitoring.psi_bins,
        counts_df: DataFrame | None = None,
    ) -> DriftReference:
        """Build a reference from the feature, score and flag columns present in ``rows``.

        The input is scanned once for categorical columns, and once for numeric columns unless ``counts_df`` is given.
        """
        numeric_cols = _get_numeric_columns(rows)
        categorical_cols = [
            name for name in schema.CATEGORICAL_FEATURES if name in rows.columns
        ]

        def compute_numeric_stats() -> tuple[DataFrame, DataFrame, DataFrame]:
            all_counts_df = (
                materialize(count_numeric_values(rows, [], numeric_cols))
                if counts_df is None
                else counts_df
            )
            finite_counts_df = _finite_value_counts(all_counts_df)
            quantiles_df = _to_literal_df(
                numeric_drift.compute_reference_quantiles(finite_counts_df, bins)
            )
            return (
                finite_counts_df,
                quantiles_df,
                _to_literal_df(
                    numeric_drift.compute_binned_moments(
                        all_counts_df, [], quantiles_df, bins
                    )
                ),
            )

        numeric_stats, categories = run_concurrently(
            rows.sparkSession,
            compute_numeric_stats,
            lambda: collect_category_frequencies(rows, categorical_cols),
        )
        return cls(numeric_cols, bins, *numeric_stats, categories)

    def figures(self, name: str) -> dict[str, float | None]:
        """Return the quantiles and moments of a numeric column, or an empty dict if the reference has no rows."""
        slot_filter = col("slot") == self.numeric.index(name)
        rows = (
            row
            for stats_df in (self.quantiles, self.moments)
            for row in stats_df.filter(slot_filter).collect()
        )
        return {key: value for row in rows for key, value in row.asDict().items()}


def _get_numeric_columns(rows: DataFrame) -> tuple[str, ...]:
    return tuple(
        name for name in (*schema.NUMERIC_FEATURES, SCORE, FLAG) if name in rows.columns
    )


def _finite_value_counts(counts_df: DataFrame) -> DataFrame:
    """Return the counts of finite values per slot from an ungrouped ``counts_df``."""
    return counts_df.filter(finite("value").isNotNull()).select(
        "slot", "value", col("copies").alias("n")
    )


def _to_literal_df(per_slot_df: DataFrame) -> DataFrame:
    """Collect a one-row-per-slot DataFrame into literal rows, so later query plans can use it without running a job."""
    return create_local_df(
        per_slot_df.sparkSession, per_slot_df.collect(), per_slot_df.schema
    )


def _compute_binned_drift(
    values_df: DataFrame, by: Sequence[str], reference: DriftReference
) -> DataFrame:
    moments_df = numeric_drift.compute_binned_moments(
        values_df, by, reference.quantiles, reference.bins
    )
    drift_df = numeric_drift.compute_binned_drift(moments_df, reference.moments, by)
    return drift_df.withColumn("feature", slot_to_feature_name(reference.numeric))


def compute_binned_feature_drift(
    rows: DataFrame, by: Sequence[str], reference: DriftReference
) -> DataFrame:
    """Compute PSI, mean shift and missingness per group and numeric ``feature``. Supports streaming input."""
    return _compute_binned_drift(
        unpivot_numeric(rows, by, reference.numeric), by, reference
    )


def compute_drift_metrics(
    rows: DataFrame, by: Sequence[str], reference: DriftReference
) -> DataFrame:
    """Compute all drift metrics per group and ``feature`` present in both ``rows`` and the reference.

    Inapplicable metrics are null. ``rows`` is scanned once for numeric columns and once for categorical columns.
    """
    spark = rows.sparkSession

    def compute_numeric_metrics() -> list[DataFrame]:
        counts_df = materialize(count_numeric_values(rows, by, reference.numeric))
        return run_concurrently(
            spark,
            lambda: _compute_ks_distances(counts_df, by, reference.value_counts),
            lambda: materialize(_compute_binned_drift(counts_df, by, reference)),
        )

    numeric_dfs, categorical_df = run_concurrently(
        spark,
        compute_numeric_metrics,
        lambda: _compute_category_metrics(rows, by, reference),
    )
    return _combine_drift_metrics(by, *numeric_dfs, categorical_df)


def compute_drift_from_baseline(
    usual: DataFrame, rows: DataFrame, by: Sequence[str], bins: int
) -> DataFrame:
    """Compute the same metrics as :func:`compute_drift_metrics`, building the reference from the baseline ``usual``.

    Both inputs are counted concurrently. Exact KS distances need only the counts, so they don't wait for binning.
    """
    spark = rows.sparkSession
    numeric_cols = _get_numeric_columns(usual)

    def count_baseline_values() -> tuple[DataFrame, DataFrame]:
        baseline_df = materialize(usual)
        return baseline_df, materialize(
            count_numeric_values(baseline_df, [], numeric_cols)
        )

    counts_df, (baseline_df, baseline_counts_df) = run_concurrently(
        spark,
        lambda: materialize(count_numeric_values(rows, by, numeric_cols)),
        count_baseline_values,
    )

    def compute_binned_and_category_metrics() -> list[DataFrame | None]:
        reference = DriftReference.of(baseline_df, bins, baseline_counts_df)
        return run_concurrently(
            spark,
            lambda: materialize(_compute_binned_drift(counts_df, by, reference)),
            lambda: _compute_category_metrics(rows, by, reference),
        )

    ks_df, other_metric_dfs = run_concurrently(
        spark,
        lambda: _compute_ks_distances(
            counts_df, by, _finite_value_counts(baseline_counts_df)
        ),
        compute_binned_and_category_metrics,
    )
    return _combine_drift_metrics(by, ks_df, *other_metric_dfs)


def _compute_ks_distances(
    counts_df: DataFrame, by: Sequence[str], reference_counts_df: DataFrame
) -> DataFrame:
    return materialize(
        ks_distance(counts_df, by, reference_counts_df).select(
            *by, "slot", "ks_statistic"
        )
    )


def _compute_category_metrics(
    rows: DataFrame, by: Sequence[str], reference: DriftReference
) -> DataFrame | None:
    features = [name for name in reference.categories if name in rows.columns]
    return (
        materialize(
            compute_category_drift(
                count_categories(rows, by, features), by, reference.categories
            )
        )
        if features
        else None
    )


def _combine_drift_metrics(
    by: Sequence[str],
    ks_df: DataFrame,
    binned_df: DataFrame,
    categorical_df: DataFrame | None,
) -> DataFrame:
    """Combine the KS, binned and categorical metrics. Each input has one row per group and feature."""
    metrics_df = binned_df.join(ks_df.hint("merge"), [*by, "slot"], "left")
    if categorical_df is not None:
        metrics_df = metrics_df.unionByName(categorical_df, allowMissingColumns=True)
    missing_cols = [
        name for name in FEATURE_DRIFT_METRICS if name not in metrics_df.columns
    ]
    return metrics_df.withColumns(dict.fromkeys(missing_cols, lit(None).cast("double")))


def classify_feature_severity(
    measures: DataFrame, by: Sequence[str], policy: AlertPolicy = DEFAULTS.alerts
) -> DataFrame:
    """Return the feature rows from :func:`compute_drift_metrics`, with their ``kind`` and ``severity``."""
    feature = col("feature")
    kind = when(feature.isin(*schema.CATEGORICAL_FEATURES), "categorical").otherwise(
        "numeric"
    )
    return measures.filter(~feature.isin(SCORE, FLAG)).select(
        *by,
        feature,
        kind.alias("kind"),
        *FEATURE_DRIFT_METRICS,
        severity(policy.feature_limits).alias("severity"),
    )


def get_feature_metric(name: str, column: str) -> Column:
    """Return an aggregate expression that extracts one feature's metric from :func:`compute_drift_metrics` output."""
    return F.max(when(col("feature") == name, col(column)))


def _score_drift_metrics() -> list[Column]:
    return [
        get_feature_metric(SCORE, "psi").alias("psi"),
        get_feature_metric(SCORE, "ks_statistic").alias("ks_statistic"),
        get_feature_metric(FLAG, "mean_shift").alias("predicted_review_rate_change"),
    ]


def build_drift_reports(measures: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate the output of :func:`compute_drift_metrics` into one report per group.

    Reports have ``batch_size``, ``feature_metrics`` and ``score_drift``, the format used for storage and alerting.
    """
    feature = col("feature")
    feature_entry = when(
        ~feature.isin(SCORE, FLAG), struct(feature, *FEATURE_DRIFT_METRICS)
    )
    return measures.groupBy(*by).agg(
        F.max("n_rows").alias("batch_size"),
        sort_array(collect_list(feature_entry)).alias("feature_metrics"),
        struct(*_score_drift_metrics()).alias("score_drift"),
    )


def drift_reports(
    rows: DataFrame, by: Sequence[str], reference: DriftReference
) -> DataFrame:
    """Run :func:`compute_drift_metrics` on ``rows`` and aggregate the result with :func:`build_drift_reports`."""
    return build_drift_reports(compute_drift_metrics(rows, by, reference), by)


def score_drift(
    scored_df: DataFrame,
    by: Sequence[str],
    reference: DriftReference,
    policy: AlertPolicy = DEFAULTS.alerts,
) -> DataFrame:
    """Compare each group's score distribution, mean, quantiles and review rate with the reference."""
    scores_df = scored_df.select(*by, SCORE, FLAG)
    levels = numeric_drift.PROFILE_QUANTILES
    metrics_df, quantiles_df = run_concurrently(
        scored_df.sparkSession,
        lambda: compute_drift_metrics(scores_df, by, reference),
        lambda: summarize_column(scores_df, by, SCORE, levels),
    )
    reference_stats = reference.figures(SCORE)
    shifts = [
        (col(name) - reference_stats.get(name)).alias(f"{name}_shift")
        for name in levels
    ]
    psi, ks_statistic, rate_change = _score_drift_metrics()
    return (
        metrics_df.groupBy(*by)
        .agg(
            psi,
            ks_statistic,
            get_feature_metric(FLAG, "reference_mean").alias("reference_review_rate"),
            get_feature_metric(FLAG, "mean").alias("current_review_rate"),
            rate_change,
            get_feature_metric(SCORE, "mean_shift").alias("mean_shift"),
        )
        .join(quantiles_df.select(*by, *shifts), list(by))
        .withColumn("severity", severity(policy.score_limits))
    )


def summarize_fold_drift(
    measures: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag drift between two folds per feature from :func:`compute_drift_metrics`, using a single PSI threshold."""
    psi_thresholds = AlertThresholds(
        settings.monitoring.fold_psi_limit, settings.monitoring.fold_psi_limit
    )
    policy = replace(
        settings.alerts,
        feature_limits={**settings.alerts.feature_limits, "psi": psi_thresholds},
    )
    return classify_feature_severity(measures, [], policy).select(
        "feature",
        "kind",
        coalesce("psi", "jensen_shannon_divergence").alias("drift_score"),
        "severity",
        (col("severity") != "none").alias("drift_detected"),
    )
