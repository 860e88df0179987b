"""Tests for ranking metrics and threshold selection."""

import numpy as np
import pytest

from shiftguard.errors import LeakageError
from shiftguard.operators import confusion, ranking
from shiftguard.queries import evaluation
from shiftguard.runtime import create_local_df, materialize
from tests import brute_force


def make_outcomes_df(spark, **models):
    rows = [
        (name, int(y), float(p))
        for name, (labels, scores) in models.items()
        for y, p in zip(labels, scores)
    ]
    return materialize(
        confusion.with_outcome_columns(
            create_local_df(spark, rows, "model string, y int, p double"), "y", "p"
        )
    )


def make_noisy_scores(n_rows, seed):
    rng = np.random.default_rng(seed)
    scores = rng.random(n_rows)
    return (rng.random(n_rows) < scores**3).astype(int), scores


def test_ranking_metrics_with_ties_and_single_classes(spark, many_tasks):
    labels, scores = make_noisy_scores(400, seed=1)
    tied_scores = scores.round(1)
    outcomes_df = make_outcomes_df(
        spark,
        tied=(labels, tied_scores),
        constant=(labels, [0.3] * 400),
        negatives=([0, 0], [0, 1]),
        positives=([1, 1], [0, 1]),
    )
    metrics = ranking.ranking_metrics(outcomes_df, ["model"]).collect()
    assert {row.model: (row.pr_auc, row.roc_auc) for row in metrics} == {
        "tied": pytest.approx(
            (
                brute_force.average_precision(labels, tied_scores),
                brute_force.roc_auc(labels, tied_scores),
            )
        ),
        "constant": pytest.approx((labels.mean(), 0.5)),
        "negatives": (None, None),
        "positives": (1.0, None),
    }
    for max_group_size in (400, 10**9):
        precisions = dict(
            ranking.average_precision(outcomes_df, ["model"], max_group_size).collect()
        )
        assert precisions == {row.model: pytest.approx(row.pr_auc) for row in metrics}


def test_approximate_metrics_within_tolerance_even_if_all_scores_share_a_bin(spark):
    labels, scores = make_noisy_scores(3000, seed=2)
    outcomes_df = make_outcomes_df(
        spark,
        spread=(labels, scores),
        narrow=(labels, 0.5 + scores / 1e7),
        empty=([0], [0.1]),
    )
    rows = {
        row.model: row
        for row in ranking.approximate_ranking_metrics(outcomes_df, ["model"]).collect()
    }
    assert rows.pop("empty")[1:] == (1, 0, None, None)
    for row in (rows["spread"], rows["narrow"]):
        assert (row.n, row.n_positive) == (3000, labels.sum())
        assert row.pr_auc == pytest.approx(
            brute_force.average_precision(labels, scores), abs=0.01
        )
        assert row.roc_auc == pytest.approx(
            brute_force.roc_auc(labels, scores), abs=0.002
        )


def test_select_threshold_falls_back_when_precision_constraint_is_unmet(spark):
    outcomes_df = make_outcomes_df(
        spark, sharp=([0, 1], [0.3, 0.525]), blunt=([1] + [0] * 9, [0.5] * 10)
    )
    selected = confusion.select_threshold(outcomes_df, ["model"], "val").collect()
    assert {
        row.model: (row.threshold, row.used_precision_constraint) for row in selected
    } == {
        "sharp": (0.325, True),
        "blunt": (0.05, False),
    }
    with pytest.raises(LeakageError):
        confusion.select_threshold(outcomes_df, ["model"], "Final_TEST")
