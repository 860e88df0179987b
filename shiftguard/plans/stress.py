"""Stress-test the alert policy on batches generated from training rows. These jobs never use the test fold.

All batches of a test are compared in one pass, as groups of a single table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    inline,
    lit,
    size,
    timestamp_seconds,
    unix_seconds,
)

from shiftguard.functions.dates import utc_midnight
from shiftguard.functions.draws import KeyedRandom
from shiftguard.models.scorer import Scorer
from shiftguard.operators import alerts, scenarios
from shiftguard.operators.alert_history import alert_rates, measure_summary
from shiftguard.operators.confusion import POSITIVE_RATE_COLUMNS, with_outcome_columns
from shiftguard.operators.drift import DriftReference, drift_reports
from shiftguard.operators.fingerprint import fingerprint
from shiftguard.operators.ranking import compute_performance_metrics, rank_scores
from shiftguard.operators.reshape import record
from shiftguard.operators.rule_score import rule_score_terms, sample_labels
from shiftguard.operators.splits import resample
from shiftguard.plans.reference import ReferenceStore
from shiftguard.runtime import (
    run_concurrently,
    create_local_df,
    map_concurrently,
    materialize,
    compute_num_partitions,
)
from shiftguard.schema import FEATURES, ID, SCORE
from shiftguard.settings import DEFAULTS, Settings
from shiftguard.sources.location import Location

# A Monday long before any real traffic, so synthetic batches never share a week with real data.
SCENARIO_WEEK = date(2001, 1, 1)

# A value-count task holds all its distinct values in memory, and a compressed input split can have millions of rows.
_MAX_ROWS_COUNTED_PER_TASK = 250_000

NULL_REPLICATIONS = 150
NULL_FIRST_SEED = 92001

# Detection trial seeds per scenario, disjoint from the seeds used to study the alert thresholds.
DETECTION_SEEDS = {
    "none": (93001, 93002, 93003, 93004, 93005),
    "subtle": (93101,),
    "moderate": (93102,),
    "major": (93103,),
    "missingness": (93104,),
    "unseen_category": (93105,),
}


def _judge(
    scored: DataFrame,
    group_by: Sequence[str],
    reference: DriftReference,
    settings: Settings,
) -> DataFrame:
    """Build a full drift report per batch and evaluate its alerts independently of earlier batches."""
    evaluated_reports = alerts.evaluate_standalone_alerts(
        alerts.findings(drift_reports(scored, group_by, reference), settings.alerts)
    )
    return evaluated_reports.withColumns(
        {
            "reasons": alerts.annotate_reasons(),
            "n_alert_reasons": size("reasons"),
            "score_psi": col("score_drift.psi"),
            "predicted_review_rate_change": col(
                "score_drift.predicted_review_rate_change"
            ),
        }
    )


def _evaluate_drift_against_train(
    batches: DataFrame,
    group_by: Sequence[str],
    train: DataFrame,
    champion: Scorer,
    settings: Settings,
) -> DataFrame:
    reference, scored = run_concurrently(
        train.sparkSession,
        lambda: DriftReference.of(champion.score(train), settings.monitoring.psi_bins),
        lambda: materialize(champion.score(batches.select(*group_by, *FEATURES))),
    )
    return _judge(scored, group_by, reference, settings)


def _write_summary(
    output: Location, champion: Scorer, settings: Settings, results: DataFrame
) -> None:
    summary: dict[str, Any] = {
        "policy_version": settings.alerts.version,
        "champion": champion.identity,
    }
    summary["results"] = [row.asDict(recursive=True) for row in results.collect()]
    (output / "summary.json").write_json(summary)


def _to_live_schema(batches: DataFrame, seed: int) -> DataFrame:
    """Convert scenario batches to the live schema, with one feed per scenario and IDs that can't match real outcomes."""
    offset_seconds = floor(
        KeyedRandom(col(ID), seed).uniform("declaration time") * 7 * 86_400
    )
    event_time = timestamp_seconds(
        unix_seconds(utc_midnight(lit(SCENARIO_WEEK))) + offset_seconds
    )
    feed = concat(lit("scenario-"), "scenario")
    timestamp_columns = dict.fromkeys(("event_time", "arrived_at"), event_time)
    return batches.withColumns(
        {
            ID: concat_ws("-", feed, ID),
            "feed": feed,
            "batch_no": lit(1),
            **timestamp_columns,
        }
    )


def sweep_scenarios(
    train: DataFrame,
    champion: Scorer,
    output: Location,
    settings: Settings = DEFAULTS,
    scenario_names: Sequence[str] = tuple(scenarios.SCENARIOS),
) -> DataFrame:
    """Evaluate drift on a perturbed copy of ``train`` for each scenario, and return one row per scenario.

    Writes the ``reference``, the ``batches`` with their ``batch_metadata``, ``reports`` and ``summary.json``.
    The batches can replace ``monitored_shipments`` as input to any other job.
    """
    scenarios.require_known_scenarios(scenario_names)
    reference_store = ReferenceStore(output / "reference")
    reference_store.build(train, champion, settings)
    perturbed = scenarios.build_scenario_batches(
        train.select(ID, *FEATURES), scenario_names, KeyedRandom(col(ID), settings.seed)
    )
    batches = (output / "batches").write_table(
        _to_live_schema(perturbed, settings.seed), partition_by=["scenario"]
    )
    metadata = batches.groupBy("scenario").agg(
        lit(settings.seed).alias("seed"),
        count("*").alias("batch_size"),
        fingerprint(batches, FEATURES).alias("fingerprint"),
    )
    num_partitions = compute_num_partitions(
        output.spark, batches.count(), _MAX_ROWS_COUNTED_PER_TASK
    )
    partitioned = (
        batches
        if batches.rdd.getNumPartitions() >= num_partitions
        else batches.repartition(num_partitions, ID)
    )
    reports = output.write_tables(
        batch_metadata=metadata,
        reports=_judge(
            champion.score(partitioned),
            ["scenario"],
            reference_store.load(champion),
            settings,
        ),
    )["reports"]
    summary_columns = (
        "scenario",
        "batch_size",
        "status",
        "n_alert_reasons",
        "score_psi",
        "predicted_review_rate_change",
    )
    _write_summary(
        output, champion, settings, reports.select(*summary_columns, "reasons")
    )
    return reports.select(*summary_columns)


def audit_false_alarms(
    train: DataFrame,
    champion: Scorer,
    seeds: range,
    output: Location,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Evaluate drift on one batch per seed, resampled from ``train``, and return each policy's false alarm rate.

    Writes the ``replications`` with their current and legacy statuses, the alert rate per feature as
    ``feature_rates``, each measure's distribution and alert rate as ``measures``, and ``union_rate``.
    """
    n_replications = len(seeds)
    batch_size = settings.monitoring.trial_batch_size
    batches = resample(
        train,
        output.spark.range(seeds.start, seeds.stop, seeds.step).toDF("seed"),
        batch_size,
    )
    evaluated_reports = _evaluate_drift_against_train(
        batches, ["seed"], train, champion, settings
    )
    replications = (output / "replications").write_table(evaluated_reports)
    reference_rows = lit(train.count()).cast("bigint")

    def build_policy_rates(version: str, status_column: str) -> Column:
        statuses = {
            "warning": alerts.WARNING,
            "critical": alerts.CRITICAL,
            "no_drift": alerts.NO_DRIFT,
        }
        return record(
            policy_version=version,
            n_replications=count("*").cast("int"),
            batch_size=batch_size,
            reference_rows=reference_rows,
            **{
                f"{name}_rate": count_if(col(status_column) == value) / n_replications
                for name, value in statuses.items()
            },
            any_reason_rate=count_if(col("n_alert_reasons") > 0) / n_replications,
        )

    policies = [
        build_policy_rates(settings.alerts.version, "status"),
        build_policy_rates(alerts.LEGACY_POLICY_VERSION, "legacy_status"),
    ]
    alerting_names = replications.select(
        explode(array_distinct("reasons.name")).alias("name")
    )
    return output.write_tables(
        policy_rates=replications.agg(array(*policies).alias("policies")).select(
            inline("policies")
        ),
        feature_rates=alerting_names.groupBy("name").agg(
            (count("*") / n_replications).alias("alert_rate")
        ),
        measures=measure_summary(replications, settings.alerts),
        union_rate=alert_rates(replications, []),
    )["policy_rates"]


def validate_detection(
    train: DataFrame,
    champion: Scorer,
    output: Location,
    settings: Settings = DEFAULTS,
    seeds: Mapping[str, Sequence[int]] = DETECTION_SEEDS,
) -> DataFrame:
    """Monitor a freshly drawn and altered batch per scenario and seed; writes ``reports`` and ``summary.json``."""
    scenarios.require_known_scenarios(list(seeds))
    trials = [
        (name, seed)
        for name, scenario_seeds in seeds.items()
        for seed in scenario_seeds
    ]
    resampled = resample(
        train,
        create_local_df(output.spark, trials, "scenario string, seed int"),
        settings.monitoring.trial_batch_size,
    )
    batches = scenarios.apply_scenarios(
        resampled, list(seeds), KeyedRandom(col("draw_no"), col("seed"))
    )
    reports = (output / "reports").write_table(
        _evaluate_drift_against_train(
            batches, ["scenario", "seed"], train, champion, settings
        )
    )
    results = reports.select(
        "scenario",
        "seed",
        col("batch_size").cast("int"),
        "status",
        "warning_feature_names",
        "score_psi",
        "predicted_review_rate_change",
        "reasons",
    )
    _write_summary(output, champion, settings, results)
    return results.drop("reasons")


def simulate_labelled_monitoring(
    train: DataFrame, champion: Scorer, scenario_names: Sequence[str], seed: int
) -> DataFrame:
    """Return the champion's performance per scenario, using synthetic labels sampled for the perturbed rows."""
    rng = KeyedRandom(col(ID), seed)

    def build_labelled_batch(name: str) -> DataFrame:
        batch = champion.score(
            scenarios.build_scenario_batches(train.select(ID, *FEATURES), [name], rng)
        )
        scores = rule_score_terms(materialize(batch)).select(
            "scenario", ID, SCORE, "rule_score"
        )
        return sample_labels(scores, rng)

    labelled = reduce(
        DataFrame.union,
        map_concurrently(train.sparkSession, build_labelled_batch, scenario_names),
    )
    ranked = rank_scores(
        with_outcome_columns(labelled, label="sampled_label"), ["scenario"]
    )
    return compute_performance_metrics(ranked, ["scenario"], champion.threshold).select(
        "scenario",
        col("n").alias("batch_size"),
        "positive_rate",
        (1000 * col("review_rate")).alias("review_workload_per_1000"),
        *POSITIVE_RATE_COLUMNS,
        "pr_auc",
        "roc_auc",
        "brier_score",
    )
