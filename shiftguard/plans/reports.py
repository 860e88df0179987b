"""Publish drift reports in machine-readable and human-readable formats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, format_string, inline, lit, size

from shiftguard.operators import alerts
from shiftguard.operators.alert_history import REPORT_ORDER, reasons_text, report_text
from shiftguard.operators.drift import classify_feature_severity
from shiftguard.operators.ordering import top_n_per_group
from shiftguard.runtime import run_concurrently, materialize
from shiftguard.settings import DEFAULTS, AlertPolicy
from shiftguard.sources.location import Location


def publish_reports(
    evaluated_reports: DataFrame,
    order_by: Sequence[str],
    output: Location,
    policy: AlertPolicy,
) -> DataFrame:
    """Publish evaluated reports, keyed by the last ``order_by`` column, and return one summary row per report.

    Writes the full reports as ``json``, all feature rows as ``csv``, Markdown as ``text``, and each
    feed's ``latest_report`` and ``latest_status``. A rerun overwrites them.
    """
    annotation_columns = {
        "reasons": alerts.annotate_reasons(),
        "recommended_action": alerts.recommended_action(),
        "policy_version": lit(policy.version),
    }
    reports = materialize(
        evaluated_reports.withColumns(annotation_columns).drop(
            "previous", "standalone_status"
        )
    )
    key_columns = [order_by[-1], "feed"]
    features = classify_feature_severity(
        reports.select(*key_columns, inline("feature_metrics")), key_columns, policy
    )
    text = reports.select(
        report_text(format_string("Report %s on feed %s", *key_columns))
    )
    run_concurrently(
        output.spark,
        lambda: (output / "json").export(
            reports.write.format("json").option("ignoreNullFields", False)
        ),
        lambda: (output / "csv").export(
            features.write.format("csv").options(header=True, escape='"')
        ),
        lambda: (output / "text").export(text.write.format("text")),
        lambda: output.write_tables(
            latest_report=top_n_per_group(
                reports, ["feed"], list(map(desc, order_by)), 1
            ).drop("place"),
            latest_status=alerts.latest_status(reports, order_by),
        ),
    )
    return reports.select(
        *key_columns,
        "status",
        size("reasons").alias("n_alert_reasons"),
        reasons_text().alias("reasons_text"),
        "recommended_action",
    )


def export_reports(
    reports: DataFrame, output: Location, policy: AlertPolicy = DEFAULTS.alerts
) -> DataFrame:
    """Deduplicate ``drift_reports`` by report ID, apply the alert policy, and call :func:`publish_reports`."""
    findings = alerts.findings(reports.dropDuplicates(["report_id"]), policy)
    return publish_reports(
        alerts.evaluate_sequential_alerts(findings, REPORT_ORDER),
        REPORT_ORDER,
        output,
        policy,
    )
