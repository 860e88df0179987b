"""Tests for the alert policy and report export, using hand-written drift reports."""

import datetime
import math

import pytest

from shiftguard.operators import alerts
from shiftguard.plans.reports import export_reports
from shiftguard.runtime import create_local_df
from shiftguard.schema import MODE, RARITY, TABLE_SCHEMAS, VALUE

WEAK_DRIFT = {VALUE: {"psi": 0.10}}

# Reports for one feed in chronological order: batch size, feature metrics, score metrics, and both statuses.
REPORT_HISTORY = [
    (
        50,
        {VALUE: {"psi": 0.0999, "ks_statistic": math.nan}},
        None,
        "no_material_drift",
        "no_material_drift",
    ),
    (50, WEAK_DRIFT, None, "no_material_drift", "warning"),
    (50, WEAK_DRIFT, None, "warning", "warning"),
    (49, WEAK_DRIFT, None, "insufficient_data", "insufficient_data"),
    (50, WEAK_DRIFT, None, "no_material_drift", "warning"),
    (50, None, {"psi": 9.0}, "monitoring_error", "monitoring_error"),
    (None, None, None, "insufficient_data", "insufficient_data"),
    (
        50,
        WEAK_DRIFT | {RARITY: {"missing_rate_change": -0.05}},
        None,
        "warning",
        "warning",
    ),
    (50, {MODE: {"unseen_category_rate": 0.01}}, None, "warning", "warning"),
    (50, {}, {"ks_statistic": 0.1}, "warning", "warning"),
    (50, WEAK_DRIFT, {"predicted_review_rate_change": -0.08}, "critical", "critical"),
    (
        50,
        {VALUE: {"standardized_mean_difference": math.inf}},
        None,
        "no_material_drift",
        "no_material_drift",
    ),
]


@pytest.fixture(scope="module")
def reports(spark):
    shared_timestamp = datetime.datetime(2025, 5, 5, tzinfo=datetime.UTC)
    rows = []
    for report_id, (batch_size, feature_metrics, score_metrics, *_) in enumerate(
        REPORT_HISTORY
    ):
        entries = (
            None
            if feature_metrics is None
            else [
                {"feature": name, **metrics}
                for name, metrics in feature_metrics.items()
            ]
        )
        rows.append(
            (report_id, "hub", shared_timestamp, batch_size, entries, score_metrics)
        )
    return create_local_df(spark, rows[::-1] + rows[:3], TABLE_SCHEMAS["drift_reports"])


def test_export_includes_reason_roles_and_is_idempotent(spark, reports, output):
    for _ in range(2):
        rows = sorted(export_reports(reports, output).collect())
    assert [rows[report_id].reasons_text for report_id in (0, 1, 10, 11)] == [
        "",
        f"{VALUE}:psi:warning:isolated_weak_warning",
        f"{VALUE}:psi:warning:contributing|review_score:predicted_review_rate_change:critical:immediate_critical",
        f"{VALUE}:standardized_mean_difference:critical:contributing",
    ]
    assert {
        row.status: row.recommended_action for row in rows
    } == alerts.RECOMMENDED_ACTIONS
    assert spark.read.text((output / "json").path).count() == len(REPORT_HISTORY)
    assert spark.read.csv((output / "csv").path, header=True).count() == 10
    lines = [row.value for row in spark.read.text((output / "text").path).collect()]
    assert {
        "## Report 9 on feed hub",
        "Score drift: ks_statistic=0.1000",
        f"- {VALUE}: psi=0.1000",
    } <= set(lines)
    for name in ("latest_report", "latest_status"):
        assert (output / name).read_table().select("report_id").collect() == [(11,)]
