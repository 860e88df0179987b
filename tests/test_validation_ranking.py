"""Check that candidate metrics computed from sorted arrays match row-level ranking."""

import pytest

from shiftguard.models import selection
from shiftguard.operators import ranking
from shiftguard.operators.confusion import with_outcome_columns
from shiftguard.settings import DEFAULTS


def test_candidate_evaluation_avoids_row_level_shuffle(champion, val, monkeypatch):
    ranked_df = ranking.rank_scores(with_outcome_columns(champion.score(val)), [])
    metrics_df = ranking.compute_performance_metrics(
        ranked_df, [], DEFAULTS.evaluation.frozen_threshold
    )
    expected = metrics_df.select(
        "n", "pr_auc", "roc_auc", "brier_score", "recall_positive"
    ).first()
    monkeypatch.setattr(ranking, "MAX_TASK_ROWS", 100)
    monkeypatch.setattr(
        ranking,
        "running_totals",
        lambda *_, **__: pytest.fail("A row was shuffled for each score"),
    )
    results_df = selection.evaluate_candidates({"champion": champion.model}, val)
    actual = results_df.select(
        "n_val", "val_pr_auc", "val_roc_auc", "val_brier", "recall_frozen"
    ).first()
    assert list(actual) == pytest.approx(list(expected), abs=1e-11)
