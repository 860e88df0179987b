"""Small hand-computed test cases with boundary values for bins, bands and thresholds."""

import datetime
import math

import pytest
from pyspark.sql.functions import col
from pytest import approx

from shiftguard import schema
from shiftguard.explain import linear
from shiftguard.models.linear import LinearModel
from shiftguard.models.preprocessing import CategoryTerm, NumericTerm, Preprocessor
from shiftguard.models.scorer import Scorer
from shiftguard.operators import drift, leakage, splits
from shiftguard.operators.validation import find_vocabulary_violations
from shiftguard.runtime import create_local_df, materialize
from tests.builders import to_spark_df, make_shipments

# At threshold 0.5: a and c are true positives, b and d false positives, e a false negative and f a true negative.
PREDICTION_ROWS = [
    ("a", 1, 1.0, 0.0, 0),
    ("b", 0, 0.9, 0.6, 1),
    ("c", 1, 0.5, 0.6001, 2),
    ("d", 0, 0.5, 0.8, 100),
    ("e", 1, 0.1, 1.01, 101),
    ("f", 0, 0.0, float("nan"), -1),
]
PREDICTIONS_SCHEMA = f"{schema.ID} string, {schema.LABEL} int, {schema.SCORE} double, {schema.COMPLETENESS} double"


def test_period_sizes_round_down_and_periods_determine_folds(spark):
    shipments_df = to_spark_df(spark, make_shipments(9, seed=1)[::-1], "shipments")
    periods_df = splits.assign_periods(shipments_df).withColumn(
        schema.PERIOD, col("assigned_period")
    )
    rows = sorted(
        splits.time_split(periods_df)
        .select(schema.ID, "row_index", schema.PERIOD, "fold")
        .collect()
    )
    assert [row.row_index for row in rows] == list(range(9))
    assert [row[2:] for row in rows] == [(0, "train")] * 4 + [
        (1, "train"),
        (2, "val"),
    ] + [(3, "test")] * 3


def test_split_overlap_and_vocabulary_violations_count_distinct_shipments(spark):
    manifest = [
        (fold, shipment_id)
        for fold in ("train", "val")
        for shipment_id in ("b", "b", "B", None)
    ]
    overlap = leakage.compute_split_overlap(
        create_local_df(spark, manifest, schema.TABLE_SCHEMAS["split_manifest"])
    ).collect()
    assert sorted(overlap) == [
        ("train", "test", 0, []),
        ("train", "val", 2, ["B", "b"]),
        ("val", "test", 0, []),
    ]
    shipments_pdf = (
        make_shipments(4, seed=1)
        .assign(transport_mode=["Air", "", None, "air"])
        .iloc[[0, 0, 1, 2, 3]]
    )
    violations = find_vocabulary_violations(
        to_spark_df(spark, shipments_pdf, "shipments")
    ).collect()
    assert sorted(violations) == [(schema.MODE, "", 1, 1), (schema.MODE, "Air", 2, 1)]


def test_coefficients_importance_and_contributions_for_three_term_model(spark):
    mode_terms = (
        CategoryTerm(schema.MODE, "air", False),
        CategoryTerm(schema.MODE, "sea", True),
    )
    coefficients = {
        schema.WEIGHT: 4.0,
        "transport_mode_air": 3.0,
        "transport_mode_sea": -4.0,
    }
    model = LinearModel(
        Preprocessor((NumericTerm(schema.WEIGHT, 30, 10, 20),), mode_terms),
        coefficients,
        0.5,
    )
    model_df = linear.build_model_table(spark, Scorer(model, "small"))
    coefficients_df = linear.coefficient_table(model_df).select(
        "place", "display_name", "coefficient_original_unit"
    )
    assert sorted(coefficients_df.collect()) == [
        (1, schema.WEIGHT, 0.2),
        (2, "transport_mode = sea", None),
        (3, "transport_mode = air", None),
    ]
    assert sorted(row[1:] for row in linear.grouped_importance(model_df).collect()) == [
        (schema.WEIGHT, 1, 4, 4),
        (schema.MODE, 2, 5, -1),
    ]
    shipments_pdf = make_shipments(2, seed=1).assign(
        shipment_weight_kg=[math.inf, 0.0], transport_mode=["Air", None]
    )
    contributions = linear.input_contributions(
        to_spark_df(spark, shipments_pdf, "shipments"), model, [schema.ID]
    ).collect()
    assert [
        row[2:]
        for row in sorted(contributions)
        if row.feature in (schema.WEIGHT, schema.MODE)
    ] == [
        (4, True, False),
        (0, False, True),
        (-2, False, False),
        (-4, True, False),
    ]


def test_score_drift_detects_uniform_upward_shift(spark):
    def create_scores_df(*scores):
        rows = [("hub", score, score >= 0.5) for score in scores]
        return create_local_df(
            spark, rows, "feed string, review_score double, flagged boolean"
        )

    reference = drift.DriftReference.of(create_scores_df(0.0, 0.25, 0.5, 0.75), bins=2)
    row = drift.score_drift(
        create_scores_df(0.25, 0.5, 0.75, 1.0), ["feed"], reference
    ).first()
    # The score 1.0 is outside the reference range, so the current proportions in the two bins are 1/3 and 2/3.
    assert (
        row[1:-1] == approx((math.log(2) / 6, 0.25, 0.5, 0.75, *[0.25] * 7))
        and row.severity == "critical"
    )
