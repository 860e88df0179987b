"""Tests for the pairwise quality ranker, using synthetic low-quality text."""

import numpy as np
import pytest

from shiftguard.llm.quality import (
    FEATURES,
    PASS_SCORE,
    fit_bradley_terry,
    fit_quality_model,
    score_quality,
    text_features,
)
from shiftguard.runtime import create_local_df
from tests.llm.corpus import make_documents_df, generate_text

LABELS_SCHEMA = "doc_id long, quality int"
CORRUPTION_FUNCTIONS = (
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: text[:9] * 70,
)


def generate_labelled_texts(count):
    for seed in range(count):
        text = generate_text(seed, 30 + seed)
        is_clean = seed % 4 > 0
        yield seed, text if is_clean else CORRUPTION_FUNCTIONS[seed % 3](text), int(
            is_clean
        )


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(1)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(20_000, 3))
    first_preferred = rng.logistic(size=len(differences)) < differences @ true_weights
    fitted_weights = fit_bradley_terry(
        np.where(first_preferred[:, None], differences, -differences)
    )
    np.testing.assert_allclose(fitted_weights, true_weights, atol=0.08)


def test_text_features_are_independent_of_adjacent_rows(spark):
    text = "go go | ÉÉ\ngo go | ÉÉ"
    docs_df = make_documents_df(
        spark, [(1, text), (2, text), (3, None), (4, "")]
    ).coalesce(1)
    first, second, *empty_features = (
        row[0] for row in docs_df.select(text_features("text")).collect()
    )
    word_counts = {
        "letterless_words": 2,
        "symbol_ended_words": 2,
        "short_words": 4,
        "repeated_words": 5,
        "top_word": 3,
    }
    expected = {
        name: count / 12
        for name, count in (
            word_counts | {"doubled_words": 2, "repeated_trigrams": 2}
        ).items()
    }
    expected |= {"capital_runs": 2 / 49, "symbols": 2 / 49, "repeated_lines": 1 / 3}
    assert (
        first == second == pytest.approx([expected.get(name, 0) for name in FEATURES])
    )
    assert empty_features == [[0.0] * len(FEATURES)] * 2


def test_classifies_unlabelled_documents_correctly(spark):
    examples = list(generate_labelled_texts(160))
    labels = [(doc_id, label) for doc_id, _, label in examples[:100]] * 2 + [
        (None, 0),
        (101, None),
        (102, 7),
        (999, 0),
    ]
    examples += [
        (
            200,
            generate_text(1, 300) + CORRUPTION_FUNCTIONS[0](generate_text(2, 20_000)),
            0,
        ),
        (None, generate_text(3, 80), 1),
    ]
    docs_df = make_documents_df(
        spark, [*(row[:2] for row in examples), (300, None), (301, "")]
    )
    *rows, null_row, empty_row = score_quality(
        docs_df,
        fit_quality_model(docs_df, create_local_df(spark, labels, LABELS_SCHEMA)),
    ).collect()
    assert [row.predicted for row in rows] == [label for *_, label in examples]
    assert (
        all(0 <= row.score <= 1 for row in (*rows, null_row))
        and null_row.score == empty_row.score
    )


def test_threshold_is_requested_quantile_of_all_labelled_documents(spark):
    examples = list(generate_labelled_texts(80))
    docs_df = make_documents_df(spark, [row[:2] for row in examples])
    labels_df = create_local_df(spark, [row[::2] for row in examples], LABELS_SCHEMA)
    model = fit_quality_model(docs_df, labels_df, reject_share=0.5, max_examples=10)
    assert score_quality(docs_df, model).filter("predicted = 0").count() == 40


def test_all_documents_pass_without_preference_pairs(spark):
    docs_df = make_documents_df(spark, [(1, "fine"), (2, "!!!")])
    scored_df = score_quality(
        docs_df,
        fit_quality_model(docs_df, create_local_df(spark, [(1, 1)], LABELS_SCHEMA)),
    )
    assert [(row.score, row.predicted) for row in scored_df.collect()] == [
        (PASS_SCORE, 1)
    ] * 2
