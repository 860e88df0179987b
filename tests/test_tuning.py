"""Check boosting round search, learning curves and tuned pipelines against individually fitted models."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, nullif, when

from shiftguard.errors import InvalidDataError
from shiftguard.models import histograms
from shiftguard.models.learning_curve import learning_curve
from shiftguard.models.recipes import Boosting
from shiftguard.plans.training import prepare_training_data, write_learning_curve
from shiftguard.schema import LABEL, MODE, SCORE
from shiftguard.settings import DEFAULTS
from tests import brute_force

SEARCH_GRID = {
    "cv_folds": 2,
    "boosting_depths": [1, 3],
    "boosting_rates": [1.0],
    "logistic_c": [0.01, 4.0],
}
SETTINGS = DEFAULTS.overridden({"search": SEARCH_GRID})


@pytest.fixture(scope="module")
def prepared(train):
    return prepare_training_data(train, SETTINGS)


def score_with_first_trees(model, num_trees, pdf):
    design_matrix = brute_force.build_design_matrix(pdf, model.preprocessor).to_numpy(
        float
    )
    # Subtract an epsilon so values on a split threshold go left regardless of floating-point rounding.
    is_numeric = np.arange(design_matrix.shape[1]) < len(model.grid.cuts)
    return model.trees[:num_trees].scores(
        model.grid, design_matrix - 1e-12 * is_numeric
    )


def log_losses(labels, scores):
    return -np.log(np.where(labels, scores, 1 - scores))


def test_learning_curve_matches_scoring_with_truncated_models(
    val, prepared, champion, output
):
    model = Boosting(trees=4, rate=1.0, depth=2).fit(prepared[0], 42)
    label_expr = (
        when(col(MODE) == "sea", 0).when(col(MODE) == "rail", 2).otherwise(col(LABEL))
    )
    shipments_df = val.withColumns(
        {LABEL: label_expr, "part": nullif(col(MODE), lit("road"))}
    )
    curve = learning_curve(model, shipments_df, "part", 0.4).collect()
    shipments_pdf = shipments_df.toPandas()
    assert {row[:2] for row in curve} == {
        (group, num_trees)
        for group in ("air", "sea", None)
        for num_trees in range(1, 5)
    }
    for row in curve:
        group_pdf = shipments_pdf[
            shipments_pdf[MODE] == (row.part or "road")
        ].reset_index()
        labels = group_pdf[LABEL].to_numpy() == 1
        scores = score_with_first_trees(model, row.trees, group_pdf)
        losses = log_losses(labels, scores)
        flagged = scores >= 0.4
        balanced_loss = (
            (losses[labels].mean() + losses[~labels].mean()) / 2
            if labels.any()
            else None
        )
        threshold_metrics = [
            flagged.mean(),
            labels[flagged].mean(),
            flagged[labels].mean() if labels.any() else None,
        ]
        brier = ((scores - labels) ** 2).mean()
        assert list(row[2:-1]) == pytest.approx(
            [len(group_pdf), losses.mean(), balanced_loss, brier, *threshold_metrics]
        )
        group_losses = (
            other.balanced_log_loss for other in curve if other.part == row.part
        )
        assert row.is_best == (
            balanced_loss is not None and row.balanced_log_loss == min(group_losses)
        )
    assert learning_curve(model, shipments_df.where("false"), "part").collect() == []
    with pytest.raises(InvalidDataError, match="boosted trees"):
        write_learning_curve(champion, val, val, output)
