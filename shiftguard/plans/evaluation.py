"""One-time holdout evaluation on the test fold, run after the model and threshold are finalized."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from shiftguard.errors import LeakageError
from shiftguard.models.scorer import Scorer
from shiftguard.operators import confusion, error_analysis, ranking, reliability
from shiftguard.operators.drift import (
    DriftReference,
    compute_drift_metrics,
    summarize_fold_drift,
)
from shiftguard.operators.fingerprint import compute_table_fingerprint
from shiftguard.operators.leakage import build_fold_manifest, compute_manifest_overlap
from shiftguard.runtime import run_concurrently, materialize
from shiftguard.schema import FLAG, ID, LABEL, SCORE
from shiftguard.settings import DEFAULTS, Settings
from shiftguard.sources.location import Location

_DRIFT_REPORT_FILENAME = "drift_report.json"


def check_fold_drift(
    train: DataFrame, test: DataFrame, output: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Say for each feature whether it differs between two folds, and write ``drift_report.json``.

    If both folds are scored, the report describes the change of the scores too.
    """
    metrics_df = materialize(
        compute_drift_metrics(
            test, [], DriftReference.of(train, settings.monitoring.psi_bins)
        )
    )
    summary_df = summarize_fold_drift(metrics_df, settings)
    feature_rows, score_rows = run_concurrently(
        output.spark,
        summary_df.collect,
        metrics_df.filter(col("feature").isin(SCORE, FLAG)).collect,
    )
    report = {
        "n_checked_features": len(feature_rows),
        "n_drifted_features": sum(row.drift_detected for row in feature_rows),
        "features": [row.asDict() for row in sorted(feature_rows)],
    }
    for row in score_rows:
        if row.feature == SCORE:
            report |= {
                "score_psi": row.psi,
                "score_ks_statistic": row.ks_statistic,
                "score_mean_shift": row.mean_shift,
            }
        else:
            report["predicted_review_rate_change"] = row.mean_shift
    (output / _DRIFT_REPORT_FILENAME).write_json(report)
    return summary_df


def check_lineage(
    evaluation_sets: Mapping[str, DataFrame], manifest: DataFrame, output: Location
) -> DataFrame:
    """Check which sets are held out according to ``manifest``, and write ``lineage_verdicts`` with its fingerprint."""
    manifest = manifest.select("fold", ID)
    overlap_df, fingerprint = run_concurrently(
        output.spark,
        lambda: compute_manifest_overlap(evaluation_sets, manifest),
        lambda: compute_table_fingerprint(manifest),
    )
    stored_df = (output / "lineage_verdicts").write_table(
        overlap_df.withColumn("manifest_fingerprint", lit(fingerprint))
    )
    return stored_df.select(*overlap_df.columns)


def require_held_out(
    champion: Scorer, train: DataFrame, val: DataFrame, test: DataFrame
) -> None:
    """Raise ``LeakageError`` if ``test`` overlaps ``train``, ``val``, or those folds of the champion's own split."""
    manifest = build_fold_manifest({"train": train, "val": val})
    if champion.lineage:
        manifest = manifest.union(champion.lineage.manifest())
    overlap = compute_manifest_overlap({"test": test}, manifest).first()
    if not overlap.held_out:
        raise LeakageError(
            f"{overlap.n_seen} test shipments were already used, such as {overlap.examples}"
        )


def write_evaluation(
    scored_df: DataFrame,
    threshold: float,
    output: Location,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the metrics, curves and error analysis for scored, labelled rows, and return the metrics row."""
    outcomes_df = confusion.with_outcome_columns(scored_df)
    ranked_df = materialize(ranking.rank_scores(outcomes_df, []))
    misclassified_df = error_analysis.misclassified(outcomes_df, threshold).drop(
        "score", "positives", "negatives"
    )
    tables = output.write_tables(
        metrics=ranking.compute_performance_metrics(ranked_df, [], threshold),
        class_report=confusion.classification_report(ranked_df, [], threshold),
        curve_points=ranking.curve_points(ranked_df, []),
        calibration_bins=reliability.calibration_bins(ranked_df, []),
        calibration_summary=reliability.calibration_summary(ranked_df, []),
        predictions=scored_df.select(ID, LABEL, SCORE, FLAG),
        misclassified=misclassified_df,
        top_errors=misclassified_df.orderBy(desc("confidence"), ID).limit(
            settings.evaluation.top_errors
        ),
        error_groups=error_analysis.error_groups(outcomes_df, [], threshold),
        error_summary=error_analysis.error_summary(ranked_df, [], threshold),
    )
    return tables["metrics"]


def evaluate_holdout(
    champion: Scorer,
    train: DataFrame,
    val: DataFrame,
    test: DataFrame,
    output: Location,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Evaluate the champion on ``test`` at its stored threshold, and return one summary row.

    Writes the tables from :func:`write_evaluation` and the report from :func:`check_fold_drift`.
    """
    output.require_unfrozen()
    require_held_out(champion, train, val, test)
    scored_train, scored_test = run_concurrently(
        output.spark,
        lambda: materialize(champion.score(train)),
        lambda: materialize(champion.score(test)),
    )
    metrics_df, _ = run_concurrently(
        output.spark,
        lambda: write_evaluation(scored_test, champion.threshold, output, settings),
        lambda: check_fold_drift(scored_train, scored_test, output, settings),
    )
    drift_report = (output / _DRIFT_REPORT_FILENAME).read_json()
    return metrics_df.select(
        lit(champion.model_version).alias("model_version"),
        lit(champion.threshold).alias("threshold"),
        "n",
        *confusion.CONFUSION_COUNT_COLUMNS,
        *confusion.POSITIVE_RATE_COLUMNS,
        "pr_auc",
        "roc_auc",
        "brier_score",
        lit(drift_report["n_drifted_features"]).alias("n_drifted_features"),
        lit(drift_report.get("score_psi")).cast("double").alias("score_psi"),
    )
