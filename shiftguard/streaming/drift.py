"""Streaming weekly drift monitoring per feed, against a fixed reference.

A *window* is one feed's rows in one calendar week of ``event_time``, starting Monday 00:00 UTC. No
watermark is set: whether a row is included depends on its stored timestamps, never on processing time.
"""

from __future__ import annotations

from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    date_add,
    lag,
    lit,
    nvl2,
    when,
)

from shiftguard.functions.dates import utc_midnight, utc_week_start
from shiftguard.models.scorer import Scorer
from shiftguard.operators import alerts
from shiftguard.operators.drift import (
    DriftReference,
    build_drift_reports,
    compute_binned_feature_drift,
    get_feature_metric,
)
from shiftguard.plans.reference import ReferenceStore
from shiftguard.runtime import run_concurrently, create_local_df
from shiftguard.schema import FLAG, SCORE, TABLE_SCHEMAS
from shiftguard.settings import DEFAULTS, AlertPolicy, Settings
from shiftguard.sources.commit_log import CommitLog, KeyedTable
from shiftguard.sources.location import Location
from shiftguard.streaming.job import StreamJob
from shiftguard.streaming.tallies import RunningDrift

WINDOW_KEY = ("feed", "week_start")
GRACE_DAYS = 2

_WINDOW_SCHEMA = "feed string, week_start date"
_FEATURE_SCHEMA = f"{_WINDOW_SCHEMA}, feature string, n_rows bigint"


def _add_week_start(df: DataFrame) -> DataFrame:
    return df.withColumn("week_start", utc_week_start(col("event_time")))


def _drop_null_weeks(df: DataFrame) -> DataFrame:
    return df.filter(col("week_start").isNotNull())


class NumericDrift(StreamJob):
    """Tracks PSI, mean shift and missing rate change per window and numeric feature.

    The state store holds a fixed number of sums per window and feature. Only updated aggregates are emitted.
    """

    def __init__(self, output: Location, reference: DriftReference) -> None:
        super().__init__(output)
        self.reference = reference
        metrics_schema = "psi double, standardized_mean_difference double, missing_rate_change double"
        self.measures = KeyedTable(
            output / "measures",
            f"{_FEATURE_SCHEMA}, {metrics_schema}",
            [*WINDOW_KEY, "feature"],
        )

    def prepare(self, shipments: DataFrame) -> DataFrame:
        """Apply the batch drift aggregation to the stream."""
        return compute_binned_feature_drift(
            _drop_null_weeks(_add_week_start(shipments)), WINDOW_KEY, self.reference
        )

    def update(self, changes_df: DataFrame, epoch: int) -> None:
        """Upsert the metrics that changed."""
        self.measures.upsert(changes_df, epoch)

    def result(self) -> DataFrame:
        """Return the latest metrics for each window and feature."""
        return self.measures.read()


class ScoreDrift(StreamJob):
    """Compares the champion's scores and review rate in each window with a saved reference.

    The state store holds a fixed number of sums per window, so a micro-batch's cost depends only on its new rows.
    Until a reference exists, rows are counted separately under ``without_reference`` and every window is marked as
    having insufficient data. The main stream catches up once the reference is available.
    """

    def __init__(
        self,
        output: Location,
        champion: Scorer,
        reference_store: ReferenceStore,
        policy: AlertPolicy = DEFAULTS.alerts,
    ) -> None:
        self.champion = champion
        self.policy = policy
        self.fingerprint = reference_store.fingerprint()
        super().__init__(output if self.fingerprint else output / "without_reference")
        empty_df = create_local_df(output.spark, [], f"{SCORE} double, {FLAG} boolean")
        self.reference = (
            reference_store.load(champion)
            if self.fingerprint
            else DriftReference.of(empty_df)
        )
        self.reference_rows = self.reference.figures(SCORE).get("n_rows", 0)
        self.windows = KeyedTable(
            self.output / "windows",
            f"{_WINDOW_SCHEMA}, n_rows bigint, model_version string, reference_rows bigint, insufficient_data boolean, "
            "score_psi double, mean_shift double, current_review_rate double, predicted_review_rate_change double",
            WINDOW_KEY,
        )

    def premises(self) -> dict[str, Any]:
        """Identify the champion and reference, since the state depends on their scores and bins."""
        return {"champion": self.champion.identity, "reference": self.fingerprint}

    def prepare(self, shipments: DataFrame) -> DataFrame:
        """Compute running drift metrics for each window's score and flag."""
        scored_df = self.champion.score(
            _drop_null_weeks(_add_week_start(shipments))
        ).select(*WINDOW_KEY, SCORE, FLAG)
        return compute_binned_feature_drift(scored_df, WINDOW_KEY, self.reference)

    def condense(self, batch_df: DataFrame) -> DataFrame:
        """Aggregate to one row per window. A window's score and flag metrics are always updated together."""
        n_rows = F.max("n_rows")
        is_insufficient = (n_rows < self.policy.min_batch_size) | (
            self.reference_rows == 0
        )
        metrics = {
            "score_psi": get_feature_metric(SCORE, "psi"),
            "mean_shift": get_feature_metric(SCORE, "mean_shift"),
            "current_review_rate": get_feature_metric(FLAG, "mean"),
            "predicted_review_rate_change": get_feature_metric(FLAG, "mean_shift"),
        }
        return batch_df.groupBy(*WINDOW_KEY).agg(
            n_rows.alias("n_rows"),
            lit(self.fingerprint and self.champion.model_version)
            .cast("string")
            .alias("model_version"),
            lit(self.reference_rows).alias("reference_rows"),
            is_insufficient.alias("insufficient_data"),
            *(
                when(~is_insufficient, metric).alias(name)
                for name, metric in metrics.items()
            ),
        )

    def update(self, changes_df: DataFrame, epoch: int) -> None:
        """Upsert the windows that received new rows."""
        self.windows.upsert(changes_df, epoch)

    def result(self) -> DataFrame:
        """Return the latest metrics for each window."""
        return self.windows.read()


class CategoryDrift(StreamJob):
    """Tracks distribution drift and unseen categories per window and categorical feature.

    The state store holds each window's category counts. Only windows that received new rows are emitted.
    """

    def __init__(
        self, output: Location, reference: DriftReference, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(output)
        self.drift = RunningDrift(
            WINDOW_KEY, replace(reference, numeric=()), settings.monitoring.state_shards
        )
        metrics_schema = "jensen_shannon_divergence double, total_variation_distance double, unseen_category_rate double"
        self.measures = KeyedTable(
            output / "measures",
            f"{_FEATURE_SCHEMA}, {metrics_schema}",
            [*WINDOW_KEY, "feature"],
        )

    def premises(self) -> dict[str, Any]:
        """Return the features and state layout that the stored counts depend on."""
        return {"features": list(self.drift.reference.categories), **self.drift.layout}

    def prepare(self, shipments: DataFrame) -> DataFrame:
        """Compute running category counts for each window."""
        return self.drift.summaries(_drop_null_weeks(_add_week_start(shipments)))

    def update(self, changes_df: DataFrame, epoch: int) -> None:
        """Compute and upsert metrics for the windows that received new rows."""
        self.measures.upsert(self.drift.category_measures(changes_df), epoch)

    def result(self) -> DataFrame:
        """Return the latest metrics for each window and feature."""
        return self.measures.read()


class WindowStatus(StreamJob):
    """Maintains an alert status per window, using the same exact metrics and policy as batch monitoring.

    The state store holds each window's sums and its counts by category and by reference rank; scored rows are not
    stored. Rows that arrive two or more days after their window ends, and rows without an event time, are quarantined
    in ``set_aside``.
    """

    def __init__(
        self,
        output: Location,
        champion: Scorer,
        reference_store: ReferenceStore,
        settings: Settings = DEFAULTS,
    ) -> None:
        super().__init__(output)
        self.champion = champion
        self.policy = settings.alerts
        self.fingerprint = reference_store.fingerprint()
        self.drift = RunningDrift(
            WINDOW_KEY, reference_store.load(champion), settings.monitoring.state_shards
        )
        counts_schema = f"{_WINDOW_SCHEMA}, n_rows bigint, n_late bigint"
        quarantine_schema = (
            f"{TABLE_SCHEMAS['monitored_shipments']}, week_start date, timing string"
        )
        self.set_aside = CommitLog(output / "set_aside", quarantine_schema)
        self.findings = KeyedTable(
            output / "findings",
            f"{counts_schema}, {alerts.FINDINGS_SCHEMA}",
            WINDOW_KEY,
        )
        self.statuses = KeyedTable(
            output / "status",
            f"{counts_schema}, status string, warning_feature_names array<string>",
            WINDOW_KEY,
        )

    def premises(self) -> dict[str, Any]:
        """Identify the champion, reference and state layout that the stored counts depend on."""
        return {
            "champion": self.champion.identity,
            "reference": self.fingerprint,
            **self.drift.layout,
        }

    def prepare(self, shipments: DataFrame) -> DataFrame:
        """Union each window's running summaries with the rows whose ``timing`` is late or undated."""
        df = _add_week_start(shipments)
        is_on_time = (
            col("arrived_at") < utc_midnight(date_add("week_start", 7 + GRACE_DAYS))
        ).eqNullSafe(True)
        quarantine_df = df.filter(~is_on_time).withColumn(
            "timing", nvl2("week_start", lit("late"), lit("undated"))
        )
        summaries_df = self.drift.summaries(
            self.champion.score(_drop_null_weeks(df)), is_on_time
        )
        return summaries_df.unionByName(quarantine_df, allowMissingColumns=True)

    def _judge(self, summaries_df: DataFrame, epoch: int) -> None:
        reports_df = build_drift_reports(
            self.drift.measures(summaries_df), [*WINDOW_KEY, "n_skipped"]
        )
        findings_df = alerts.findings(reports_df, self.policy)
        self.findings.upsert(
            findings_df.withColumnsRenamed(
                {"batch_size": "n_rows", "n_skipped": "n_late"}
            ),
            epoch,
        )

        # Each feed has only one row per calendar week here, so the window partitions stay small.
        feed_window = Window.partitionBy("feed").orderBy("week_start")
        changed_weeks_df = summaries_df.groupBy("feed").agg(
            collect_set("week_start").alias("changed")
        )
        findings_df = self.findings.read().join(changed_weeks_df, "feed")
        is_changed = array_contains("changed", col("week_start"))
        lagged_df = findings_df.withColumns(
            {
                "earlier": lag("warning_feature_names").over(feed_window),
                "affected": is_changed | lag(is_changed).over(feed_window),
            }
        )
        self.statuses.upsert(
            alerts.with_persistence(lagged_df.filter("affected"), col("earlier")), epoch
        )

    def update(self, changes_df: DataFrame, epoch: int) -> None:
        """Evaluate alerts for each updated window and its successor, and quarantine late or undated rows."""
        run_concurrently(
            self.output.spark,
            lambda: self._judge(changes_df.filter("timing IS NULL"), epoch),
            lambda: self.set_aside.append(
                changes_df.filter("timing IS NOT NULL"), epoch
            ),
        )

    def result(self) -> DataFrame:
        """Return the current status of each window."""
        return self.statuses.read()
