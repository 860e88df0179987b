"""Tests for retraining on review outcomes and for scoring latency in run records."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Row
from pyspark.sql.functions import col, java_method, length, lit

from shiftguard import schema
from shiftguard.errors import InvalidDataError
from shiftguard.models.recipes import Boosting
from shiftguard.models.scorer import Scorer
from shiftguard.plans.retraining import warm_start_on_outcomes, recommend_model_role
from shiftguard.plans.training import train_model
from shiftguard.runtime import create_local_df
from shiftguard.schema import ID, LABEL, SCORE
from shiftguard.settings import DEFAULTS
from tests.builders import to_spark_df, make_batch, make_shipments

EARLY = make_shipments(500, seed=11)
LATE = make_shipments(300, seed=12)


def make_outcomes_df(spark, *shipment_pdfs):
    labels_pdf = pd.concat(shipment_pdfs)
    rows = [
        (index, shipment_id, None, label)
        for index, (shipment_id, label) in enumerate(
            zip(labels_pdf[ID], labels_pdf[LABEL])
        )
    ]
    return create_local_df(spark, rows, schema.TABLE_SCHEMAS["review_outcomes"])


def test_warm_start_learns_pattern_present_only_in_live_data(spark, train, output):
    early_pdf, late_pdf = (
        pdf.assign(requires_review=(pdf[schema.MODE] == "air").astype(int))
        for pdf in (EARLY, LATE)
    )
    live_df = to_spark_df(
        spark,
        pd.concat([make_batch(early_pdf, "hub", 6), make_batch(late_pdf, "hub", 7)]),
        "monitored_shipments",
    )
    outcomes_df = make_outcomes_df(spark, early_pdf, late_pdf)
    base_scorer = train_model(
        Boosting(trees=1, rate=1.0, depth=1, term_share=1), train, output / "first"
    )
    results = {
        row.model_role: row
        for row in warm_start_on_outcomes(
            live_df, outcomes_df, base_scorer, 2, 6, output
        ).collect()
    }
    assert results["champion"].pr_auc < 0.4 and results[
        "candidate"
    ].pr_auc == pytest.approx(1)
    assert results["candidate"].recommended and results["candidate"][1:3] == (500, 300)

    retrained_scorer = Scorer.load(output / "grown")
    assert (
        len(retrained_scorer.model.trees) == 3
        and retrained_scorer.model.first_trees(1).document()
        == base_scorer.model.document()
    )
    with pytest.raises(InvalidDataError, match="has seen shipments"):
        warm_start_on_outcomes(
            live_df.withColumn("batch_no", 13 - col("batch_no")),
            outcomes_df,
            retrained_scorer,
            1,
            6,
            output / "again",
        )


@pytest.mark.parametrize(
    ("champion_figures", "candidate_figures", "role"),
    [
        ((0.3, 0.4), (0.304, 0.9), "champion"),
        ((0.3, 0.4), (0.306, 0.4), "candidate"),
        ((0.9, 0.39), (0.15, 0.4), "candidate"),
        ((0.15, 0.4), (0.9, 0.39), "champion"),
        ((0.14, 0.9), (0.9, 0.39), None),
    ],
)
def test_promotion_requires_eligible_and_clearly_better_candidate(
    champion_figures, candidate_figures, role
):
    metrics_row = Row("pr_auc", "recall_positive")
    assert (
        recommend_model_role(
            metrics_row(*champion_figures),
            metrics_row(*candidate_figures),
            DEFAULTS.champion,
        )
        == role
    )


class SlowExpeditedScorer:
    def score(self, df):
        sleep_expr = java_method(
            lit("java.lang.Thread"),
            lit("sleep"),
            10 * col(schema.EXPEDITED).cast("long"),
        )
        return df.withColumn(SCORE, length(sleep_expr).cast("double"))
