"""Shipment column names, validation rules and input table schemas."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass


@dataclass(frozen=True)
class ColumnRule:
    """Data type and validation constraints for a column. Bounds are inclusive."""

    name: str
    dtype: str
    bounds: tuple[float, float] | None = None
    vocabulary: tuple[str, ...] = ()
    optional: bool = False
    whole: bool = False
    is_date: bool = False


ID = "shipment_id"
DATE = "event_date"
PERIOD = "generation_period"
LABEL = "requires_review"
SCORE = "review_score"
FLAG = "flagged"

VALUE = "declared_value_eur"
WEIGHT = "shipment_weight_kg"
RATIO = "value_to_weight_ratio"
MODE = "transport_mode"
ORIGIN = "origin_region"
DESTINATION = "destination_region"
COMMODITY = "commodity_category"
COMPLETENESS = "declaration_completeness_score"
DOCUMENTS = "documentation_count"
DISCREPANCIES = "previous_discrepancies"
HISTORY = "sender_history_length"
RARITY = "route_rarity"
DEVIATION = "declared_vs_estimated_value_deviation"
HOUR = "submission_hour"
EXPEDITED = "expedited_shipment"
LOG_VALUE = "log_declared_value"
OFF_HOURS = "is_off_hours"

# The allowed values of the four categorical features.
TRANSPORT_MODES = ("road", "sea", "air", "rail")
ORIGIN_REGIONS = (
    "Northern Europe",
    "Central Europe",
    "Southern Europe",
    "Asia",
    "Americas",
    "Africa",
)
DESTINATION_REGIONS = (
    "Northern Europe",
    "Central Europe",
    "Southern Europe",
    "UK & Ireland",
)
COMMODITIES = (
    "electronics",
    "textiles",
    "machinery",
    "foodstuffs",
    "chemicals",
    "pharmaceuticals",
    "automotive",
    "other",
)

# The 19 columns of a labelled shipment in schema order, with their allowed ranges.
RULES = {
    rule.name: rule
    for rule in (
        ColumnRule(ID, "string"),
        ColumnRule(DATE, "string", is_date=True),
        ColumnRule(PERIOD, "int", (0, 20), whole=True),
        ColumnRule(VALUE, "double", (1, 5_000_000)),
        ColumnRule(WEIGHT, "double", (0.05, 80_000)),
        ColumnRule(RATIO, "double", (0, 1_000_000)),
        ColumnRule(MODE, "string", vocabulary=TRANSPORT_MODES),
        ColumnRule(ORIGIN, "string", vocabulary=ORIGIN_REGIONS),
        ColumnRule(DESTINATION, "string", vocabulary=DESTINATION_REGIONS),
        ColumnRule(COMMODITY, "string", vocabulary=COMMODITIES),
        ColumnRule(COMPLETENESS, "double", (0, 1), optional=True),
        ColumnRule(DOCUMENTS, "double", (0, 40), optional=True, whole=True),
        ColumnRule(DISCREPANCIES, "int", (0, 50), whole=True),
        ColumnRule(HISTORY, "double", (0, 240), optional=True, whole=True),
        ColumnRule(RARITY, "double", (0, 1), optional=True),
        ColumnRule(DEVIATION, "double", (-2, 8), optional=True),
        ColumnRule(HOUR, "int", (0, 23), whole=True),
        ColumnRule(EXPEDITED, "int", (0, 1), whole=True),
        ColumnRule(LABEL, "int", (0, 1), whole=True),
    )
}

SHIPMENT_COLUMNS = tuple(RULES)
EXCLUDED_COLUMNS = (ID, DATE, PERIOD, LABEL)
FEATURES = tuple(name for name in RULES if name not in EXCLUDED_COLUMNS)
CATEGORICAL_FEATURES = tuple(name for name in FEATURES if RULES[name].vocabulary)
NUMERIC_FEATURES = tuple(name for name in FEATURES if not RULES[name].vocabulary)
OPTIONAL_FEATURES = tuple(name for name in FEATURES if RULES[name].optional)
NUMERIC_INPUTS = (*NUMERIC_FEATURES, LOG_VALUE, OFF_HOURS)
MODEL_INPUTS = (*NUMERIC_INPUTS, *CATEGORICAL_FEATURES)
RECORD_FIELDS = tuple(name for name in FEATURES if name != RATIO)

FOLDS = ("train", "val", "test")
BATCH_KEY = ("feed", "batch_no")

# Columns that leak the label or contain personally identifiable information (PII).
FORBIDDEN_COLUMNS = (
    "review_probability_latent",
    "latent_score",
    "logit",
    "true_risk",
    "inspector_decision",
    "gender",
    "age",
    "nationality",
    "ethnicity",
    "race",
    "religion",
    "disability",
    "name",
    "email",
    "phone",
    "person_id",
)

# Column name fragments that suggest a protected attribute.
PROTECTED_FRAGMENTS = (
    "gender",
    "sex",
    "age",
    "nationality",
    "ethnicity",
    "race",
    "religion",
    "disability",
    "passport",
    "ssn",
)

NUMERIC_DRIFT_METRICS = ("psi", "ks_statistic", "standardized_mean_difference")
CATEGORICAL_DRIFT_METRICS = (
    "jensen_shannon_divergence",
    "total_variation_distance",
    "unseen_category_rate",
)
FEATURE_DRIFT_METRICS = (
    *NUMERIC_DRIFT_METRICS,
    *CATEGORICAL_DRIFT_METRICS,
    "missing_rate_change",
)
SCORE_DRIFT_METRICS = ("psi", "ks_statistic", "predicted_review_rate_change")
RUN_METRICS = ("val_pr_auc", "val_roc_auc", "val_recall", "val_brier", "latency_p99_ms")


def _build_columns_ddl(names: Iterable[str]) -> str:
    return ", ".join(f"{name} {RULES[name].dtype}" for name in names)


def _build_double_columns_ddl(names: Iterable[str]) -> str:
    return ", ".join(f"{name} double" for name in names)


FEATURE_METRICS_TYPE = (
    f"array<struct<feature string, {_build_double_columns_ddl(FEATURE_DRIFT_METRICS)}>>"
)
SCORE_DRIFT_TYPE = f"struct<{_build_double_columns_ddl(SCORE_DRIFT_METRICS)}>"

TABLE_SCHEMAS = {
    "shipments": _build_columns_ddl(SHIPMENT_COLUMNS),
    "shipment_csv": "file_name string, line_no bigint, line_text string",
    "split_manifest": "fold string, shipment_id string",
    "predictions": "shipment_id string, model_name string, fold string, y_true int, y_prob double",
    "monitored_shipments": (
        "shipment_id string, feed string, batch_no int, event_time timestamp, arrived_at timestamp, "
        + _build_columns_ddl(FEATURES)
    ),
    "review_outcomes": "outcome_id bigint, shipment_id string, reviewed_at timestamp, requires_review int",
    "score_requests": (
        "request_id bigint, received_at timestamp, endpoint string, body string, latency_ms double"
    ),
    "linear_models": (
        "model_version string, is_champion boolean, calibration_status string, threshold double, "
        "intercept double, numeric_terms array<struct<feature string, fill_value double, center double, "
        "spread double, coefficient double>>, "
        "category_terms array<struct<feature string, category string, is_fill boolean, coefficient double>>"
    ),
    "experiment_runs": (
        "run_id string, experiment_id bigint, started_at timestamp, model_family string, "
        "calibration_status string, eval_split string, threshold double, roundtrip_ok boolean, "
        f"hyperparameters string, metrics struct<{_build_double_columns_ddl(RUN_METRICS)}, test_pr_auc double>"
    ),
    "drift_reports": (
        "report_id bigint, feed string, reported_at timestamp, batch_size int, "
        f"feature_metrics {FEATURE_METRICS_TYPE}, score_drift {SCORE_DRIFT_TYPE}"
    ),
}
