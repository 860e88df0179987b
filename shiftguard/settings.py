"""Configurable thresholds and policies, with their defaults. A JSON config can override any of them."""

from __future__ import annotations

import dataclasses
import hashlib
import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any


@dataclass(frozen=True)
class ValidationSettings:
    """Table-level data quality expectations. Rate checks apply only once a table reaches the minimum row count."""

    positive_rate: tuple[float, float] = (0.08, 0.15)
    positive_rate_min_rows: int = 2000
    missing_rate: tuple[float, float] = (0.005, 0.08)
    missing_rate_min_rows: int = 500
    leakage_correlation: float = 0.98
    leakage_min_pairs: int = 20


@dataclass(frozen=True)
class SplitSettings:
    """Fold sizes for a stratified split, fold periods for a temporal split, and the size of each period."""

    val_percent: int = 10
    test_percent: int = 20
    fold_periods: Mapping[str, tuple[int, ...]] = field(
        default_factory=lambda: {"train": (0, 1), "val": (2,), "test": (3,)}
    )
    period_percents: tuple[int, ...] = (45, 20, 20, 15)


@dataclass(frozen=True)
class ThresholdSettings:
    """Grid search settings for the decision threshold: maximize F-beta subject to a minimum precision."""

    grid: tuple[float, ...] = tuple(step / 40 for step in range(2, 39))
    beta: float = 2.0
    min_precision: float = 0.20


@dataclass(frozen=True)
class EvaluationSettings:
    """Settings for model evaluation reports."""

    frozen_threshold: float = 0.525
    operating_thresholds: tuple[float, ...] = (0.40, 0.525, 0.70)
    bootstrap_resamples: int = 2000
    permutation_repeats: int = 10
    subgroup_min_rows: int = 50
    top_errors: int = 20
    top_terms: int = 15


@dataclass(frozen=True)
class SearchSettings:
    """Hyperparameter grids and minimum sample sizes for isotonic calibration.

    A random forest is fitted on a stratified sample of at most ``max_fit_rows`` rows, because model size grows with
    the row count. Its preprocessing and evaluation still use every row, as do all other models.
    """

    cv_folds: int = 3
    max_fit_rows: int = 100_000
    logistic_c: tuple[float, ...] = (0.25, 1.0, 4.0)
    forest_trees: tuple[int, ...] = (80, 120)
    forest_depths: tuple[int, ...] = (6, 12)
    boosting_trees: tuple[int, ...] = (80, 120)
    boosting_depths: tuple[int, ...] = (3, 5)
    boosting_rates: tuple[float, ...] = (0.05, 0.1)
    isotonic_min_rows: int = 1000
    isotonic_min_positives: int = 50


@dataclass(frozen=True)
class ChampionPolicy:
    """Champion eligibility criteria, and the PR AUC margin within which a simpler model family is preferred."""

    version: str = "1.0.0"
    min_recall: float = 0.40
    min_pr_auc: float = 0.15
    max_latency_p99_ms: float = 100.0
    pr_auc_margin: float = 0.005
    simplicity_order: tuple[str, ...] = (
        "dummy",
        "logreg",
        "logreg_uncalibrated_weighted",
        "logreg_unweighted",
        "logreg_sigmoid",
        "logreg_isotonic",
        "random_forest",
        "boosted_trees",
    )


@dataclass(frozen=True)
class AlertThresholds:
    """Warning and critical thresholds for a drift metric."""

    warning: float
    critical: float


@dataclass(frozen=True)
class AlertPolicy:
    """Effect-size thresholds per drift metric. P-values never trigger an alert."""

    version: str = "1.1.0"
    min_batch_size: int = 50
    min_warning_features: int = 2
    feature_limits: Mapping[str, AlertThresholds] = field(
        default_factory=lambda: {
            "psi": AlertThresholds(0.10, 0.25),
            "ks_statistic": AlertThresholds(0.10, 0.20),
            "standardized_mean_difference": AlertThresholds(0.20, 0.50),
            "jensen_shannon_divergence": AlertThresholds(0.05, 0.15),
            "total_variation_distance": AlertThresholds(0.10, 0.25),
            "unseen_category_rate": AlertThresholds(0.01, 0.05),
            "missing_rate_change": AlertThresholds(0.05, 0.15),
        }
    )
    score_limits: Mapping[str, AlertThresholds] = field(
        default_factory=lambda: {
            "psi": AlertThresholds(0.10, 0.25),
            "ks_statistic": AlertThresholds(0.10, 0.20),
            "predicted_review_rate_change": AlertThresholds(0.05, 0.08),
        }
    )


@dataclass(frozen=True)
class MonitoringSettings:
    """Settings for building the drift reference and stress-testing the alert policy.

    Streaming counts for each weekly window are sharded across ``state_shards`` keys, fixed when the query first starts.
    """

    psi_bins: int = 10
    fold_psi_limit: float = 0.15
    reference_sample_size: int = 5000
    trial_batch_size: int = 1200
    state_shards: int = 4


@dataclass(frozen=True)
class Settings:
    """All configuration that affects a job's output."""

    seed: int = 42
    validation: ValidationSettings = field(default_factory=ValidationSettings)
    split: SplitSettings = field(default_factory=SplitSettings)
    threshold: ThresholdSettings = field(default_factory=ThresholdSettings)
    evaluation: EvaluationSettings = field(default_factory=EvaluationSettings)
    search: SearchSettings = field(default_factory=SearchSettings)
    champion: ChampionPolicy = field(default_factory=ChampionPolicy)
    alerts: AlertPolicy = field(default_factory=AlertPolicy)
    monitoring: MonitoringSettings = field(default_factory=MonitoringSettings)

    def overridden(self, overrides: Mapping[str, Any]) -> Settings:
        """Return a copy with the nested ``overrides`` applied. Unknown keys raise ``ValueError``."""
        return _merge_overrides(self, overrides, "settings")

    def fingerprint(self) -> str:
        """Return a SHA-256 hash of all settings."""
        return hashlib.sha256(
            json.dumps(dataclasses.asdict(self), sort_keys=True).encode()
        ).hexdigest()


def _merge_overrides(current: Any, override: Any, path: str) -> Any:
    is_section = dataclasses.is_dataclass(current)
    if not is_section and not isinstance(current, Mapping):
        return tuple(override) if isinstance(current, tuple) else override
    if not isinstance(override, Mapping):
        raise ValueError(f"{path} must be a mapping")
    values = dict(vars(current) if is_section else current)
    for name, value in override.items():
        if name not in values:
            raise ValueError(f"Unknown setting {path}.{name}")
        values[name] = _merge_overrides(values[name], value, f"{path}.{name}")
    return type(current)(**values) if is_section else values


DEFAULTS = Settings()
