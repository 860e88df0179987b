"""Alert policy: derive alert reasons from drift metrics, and a status from those reasons.

A *report* is a row with ``batch_size``, ``feature_metrics`` and ``score_drift``, either newly computed or
stored. Its *findings* depend only on that row; only the persistence check uses the previous report.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_remove,
    coalesce,
    col,
    concat,
    flatten,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from shiftguard.functions.numeric import finite, nan_to_null
from shiftguard.functions.text import translate
from shiftguard.operators.ordering import with_previous_value
from shiftguard.operators.reshape import record
from shiftguard.schema import SCORE
from shiftguard.settings import DEFAULTS, AlertPolicy, AlertThresholds

NO_DRIFT = "no_material_drift"
WARNING = "warning"
CRITICAL = "critical"
INSUFFICIENT_DATA = "insufficient_data"
MONITORING_ERROR = "monitoring_error"

LEGACY_POLICY_VERSION = "1.0.0"
SIGNED_MEASURES = ("missing_rate_change", "predicted_review_rate_change")
IMMEDIATE_MEASURES = ("unseen_category_rate", *SIGNED_MEASURES)

FINDINGS_SCHEMA = (
    "standalone_status string, legacy_status string, score_severity string, n_warning_features int, "
    "n_critical_features int, warning_feature_names array<string>, "
    "reasons array<struct<name string, metric string, observed_value double, warning_threshold double, "
    "critical_threshold double, severity string, immediate_critical boolean>>"
)

RECOMMENDED_ACTIONS = {
    NO_DRIFT: "Carry on with routine monitoring.",
    WARNING: "Investigate the feed's source and any recent operational change.",
    CRITICAL: "Investigate the feed before relying on its scores.",
    INSUFFICIENT_DATA: "Collect more data before judging this feed.",
    MONITORING_ERROR: "Repair the monitoring job and run it again; the feed's health is unknown.",
}

METRIC_DESCRIPTIONS = {
    "psi": "Rows moved between the reference's quantile bins.",
    "ks_statistic": "The cumulative distribution moved away from the reference's.",
    "standardized_mean_difference": "The mean moved, relative to the usual spread.",
    "jensen_shannon_divergence": "The mix of categories changed.",
    "total_variation_distance": "A large share of rows changed category.",
    "unseen_category_rate": "Rows hold categories that the model never saw.",
    "missing_rate_change": "Values are missing more or less often than usual.",
    "predicted_review_rate_change": "The share of shipments sent to review changed.",
}


def metric_magnitude(metric: str, value: Column) -> Column:
    """Return a metric's magnitude, taking the absolute value of signed metrics so that both directions count."""
    return F.abs(value) if metric in SIGNED_MEASURES else value


def severity(thresholds: Mapping[str, AlertThresholds]) -> Column:
    """Return the highest severity across the metric columns in ``thresholds``, ignoring non-finite values."""
    checks = [
        (metric_magnitude(metric, finite(metric)), threshold)
        for metric, threshold in thresholds.items()
    ]
    is_critical = reduce(
        operator.or_,
        (magnitude >= threshold.critical for magnitude, threshold in checks),
    )
    is_warning = reduce(
        operator.or_,
        (magnitude >= threshold.warning for magnitude, threshold in checks),
    )
    return when(is_critical, CRITICAL).when(is_warning, WARNING).otherwise("none")


def _incomplete_status(policy: AlertPolicy) -> Column:
    too_small = ~(col("batch_size") >= policy.min_batch_size).eqNullSafe(True)
    return when(too_small, INSUFFICIENT_DATA).when(
        col("feature_metrics").isNull(), MONITORING_ERROR
    )


def is_complete(policy: AlertPolicy = DEFAULTS.alerts) -> Column:
    """Check whether a report has metrics and meets the minimum batch size."""
    return _incomplete_status(policy).isNull()


def build_metrics_array(policy: AlertPolicy = DEFAULTS.alerts) -> Column:
    """Build an array of all of a report's metrics, each with its name, value, magnitude and thresholds."""

    def build_entries(
        name: Column | str, metrics: Column, thresholds: Mapping[str, AlertThresholds]
    ) -> Column:
        return array(
            *(
                record(
                    name=name,
                    metric=metric,
                    observed_value=metrics[metric],
                    warning_threshold=float(threshold.warning),
                    critical_threshold=float(threshold.critical),
                    size=nan_to_null(metric_magnitude(metric, metrics[metric])),
                )
                for metric, threshold in thresholds.items()
            )
        )

    feature_entries = transform(
        "feature_metrics",
        lambda row: build_entries(row["feature"], row, policy.feature_limits),
    )
    return concat(
        flatten(feature_entries),
        build_entries(SCORE, col("score_drift"), policy.score_limits),
    )


def _to_alert_reason(measure: Column) -> Column:
    is_critical = measure["size"] >= measure["critical_threshold"]
    return (
        measure.withField("severity", when(is_critical, CRITICAL).otherwise(WARNING))
        .withField(
            "immediate_critical",
            is_critical & measure["metric"].isin(*IMMEDIATE_MEASURES),
        )
        .dropFields("size")
    )


def _exclude_score(names: Column) -> Column:
    return array_remove(names, SCORE)


def findings(reports_df: DataFrame, policy: AlertPolicy = DEFAULTS.alerts) -> DataFrame:
    """Add the columns of :data:`FINDINGS_SCHEMA`; ``standalone_status`` ignores earlier reports.

    ``reasons`` lists every metric at or above its warning threshold, but infinite values don't raise the severity.
    ``legacy_status`` follows the legacy policy, where a single feature is enough to trigger a warning.
    """
    breaches = F.filter(
        build_metrics_array(policy),
        lambda measure: measure["size"] >= measure["warning_threshold"],
    )
    reasons = when(
        is_complete(policy), sort_array(transform(breaches, _to_alert_reason))
    ).otherwise(array())

    finite_reasons = F.filter(
        "reasons", lambda reason: F.abs(reason["observed_value"]) < math.inf
    )
    alerting_names = array_distinct(finite_reasons["name"])
    critical_names = array_distinct(
        F.filter(finite_reasons, lambda reason: reason["severity"] == CRITICAL)["name"]
    )
    warning_names = array_except(alerting_names, critical_names)
    has_score_warning = array_contains(warning_names, SCORE)
    has_unseen = array_contains(col("reasons.metric"), "unseen_category_rate")

    def compute_status(min_warning_features: int) -> Column:
        is_warning = (
            has_score_warning
            | has_unseen
            | (size(_exclude_score(warning_names)) >= min_warning_features)
        )
        drift_status = (
            when(size(critical_names) > 0, CRITICAL)
            .when(is_warning, WARNING)
            .otherwise(NO_DRIFT)
        )
        return coalesce(_incomplete_status(policy), drift_status)

    score_severity = when(array_contains(critical_names, SCORE), CRITICAL).when(
        has_score_warning, WARNING
    )
    return reports_df.withColumn("reasons", reasons).withColumns(
        {
            "standalone_status": compute_status(policy.min_warning_features),
            "legacy_status": compute_status(1),
            "score_severity": score_severity.when(is_complete(policy), "none"),
            "n_warning_features": size(_exclude_score(warning_names)),
            "n_critical_features": size(critical_names),
            "warning_feature_names": _exclude_score(alerting_names),
        }
    )


def with_persistence(
    findings_df: DataFrame, previous_warning_names: Column
) -> DataFrame:
    """Add ``persistent_features`` (those that also alerted in the previous report) and the final ``status``."""
    persistent = coalesce(
        array_intersect("warning_feature_names", previous_warning_names), array()
    )
    has_no_drift = col("standalone_status") == NO_DRIFT
    status = when(has_no_drift & (size(persistent) > 0), WARNING).otherwise(
        col("standalone_status")
    )
    return findings_df.withColumns(
        {"persistent_features": persistent, "status": status}
    )


def _with_final_status(
    findings_df: DataFrame, previous_warning_names: Column
) -> DataFrame:
    has_score_reason = array_contains(col("reasons.name"), SCORE)
    is_isolated = (
        (col("status") == NO_DRIFT)
        & (col("n_warning_features") == 1)
        & ~has_score_reason
    )
    return with_persistence(findings_df, previous_warning_names).withColumn(
        "isolated_weak_warning", is_isolated
    )


def evaluate_standalone_alerts(findings_df: DataFrame) -> DataFrame:
    """Add the final ``status`` to :func:`findings` that have no previous report."""
    return _with_final_status(findings_df, array())


def evaluate_sequential_alerts(
    findings_df: DataFrame, order_cols: Sequence[str]
) -> DataFrame:
    """Add the final ``status``, escalating a weak warning if the feed's previous report flagged the same feature.

    ``previous`` holds that report's ``order_cols`` values.
    """
    lagged_df = with_previous_value(
        findings_df, ["feed"], order_cols, struct(*order_cols, "warning_feature_names")
    )
    return _with_final_status(lagged_df, col("previous.warning_feature_names"))


def annotate_reasons() -> Column:
    """Annotate each of an evaluated report's ``reasons`` with its ``meaning`` and its ``role`` in the status."""

    def annotate_reason(reason: Column) -> Column:
        is_isolated = col("isolated_weak_warning") & array_contains(
            "warning_feature_names", reason["name"]
        )
        role = when(is_isolated, "isolated_weak_warning").when(
            reason["immediate_critical"], "immediate_critical"
        )
        annotated = reason.withField(
            "meaning", translate(reason["metric"], METRIC_DESCRIPTIONS)
        )
        return annotated.withField("role", role.otherwise("contributing"))

    return transform("reasons", annotate_reason)


def recommended_action() -> Column:
    """Map ``status`` to its recommended action."""
    return translate(col("status"), RECOMMENDED_ACTIONS)


def latest_status(
    alerts_df: DataFrame,
    order_cols: Sequence[str],
    expected_feeds_df: DataFrame | None = None,
) -> DataFrame:
    """Return the latest status of each reported or expected feed. ``available`` is false without a complete report."""
    output_cols = [*order_cols, "batch_size", "status", "warning_feature_names"]
    reports_df = alerts_df.select("feed", *output_cols)
    if expected_feeds_df is not None:
        reports_df = reports_df.unionByName(
            expected_feeds_df.select("feed").distinct(), allowMissingColumns=True
        )
    latest_df = reports_df.groupBy("feed").agg(
        max_by(struct(*output_cols), struct(*order_cols)).alias("latest")
    )
    status = coalesce("status", lit(INSUFFICIENT_DATA))
    overall_severity = when(status == NO_DRIFT, "none").when(
        status.isin(WARNING, CRITICAL), status
    )
    return latest_df.select("feed", "latest.*").select(
        "feed",
        *order_cols,
        "batch_size",
        status.alias("status"),
        overall_severity.alias("overall_severity"),
        overall_severity.isNotNull().alias("available"),
        coalesce("warning_feature_names", array()).alias("warning_feature_names"),
    )
