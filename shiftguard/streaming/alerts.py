"""Compute alert statuses for a stream of drift reports, which may arrive out of order."""

from __future__ import annotations

from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shiftguard.operators import alerts
from shiftguard.operators.alert_history import REPORT_ORDER
from shiftguard.settings import DEFAULTS, AlertPolicy
from shiftguard.sources.commit_log import KeyedTable
from shiftguard.sources.location import Location
from shiftguard.streaming.job import StreamJob
from shiftguard.streaming.sequence import link_to_previous


class AlertPersistence(StreamJob):
    """Escalates a weak warning when the same feature triggers a warning in consecutive reports of a feed.

    The state store holds each report's warnings by feed and time. Each micro-batch emits statuses for its own
    reports, and a corrected status for any report that now directly follows a late-arriving one.
    """

    def __init__(self, output: Location, policy: AlertPolicy = DEFAULTS.alerts) -> None:
        super().__init__(output)
        self.policy = policy
        self.statuses = KeyedTable(
            output / "status",
            "report_id bigint, feed string, previous_report_id bigint, status string, "
            "persistent_features array<string>",
            ["report_id"],
        )

    def premises(self) -> dict[str, Any]:
        """Return the alert policy that the warnings in the state store depend on."""
        return {"policy": asdict(self.policy)}

    def prepare(self, reports: DataFrame) -> DataFrame:
        """Compute the status of every report that is new or has a new predecessor."""
        findings_df = alerts.findings(reports, self.policy)
        warnings_df = findings_df.select(
            "feed", *REPORT_ORDER, "standalone_status", "warning_feature_names"
        )
        with_previous_df = link_to_previous(warnings_df, "feed", REPORT_ORDER)
        status_df = alerts.with_persistence(
            with_previous_df, col("previous.warning_feature_names")
        )
        previous_id = col("previous.report_id").alias("previous_report_id")
        return status_df.select(
            "report_id", "feed", previous_id, "status", "persistent_features"
        )

    def update(self, changes: DataFrame, epoch_id: int) -> None:
        """Upsert the new and corrected statuses."""
        self.statuses.upsert(changes, epoch_id)

    def result(self) -> DataFrame:
        """Return the current status of each report."""
        return self.statuses.read()
