"""Tests for language identification with a conditional random field (CRF). All three languages are synthetic."""

import tracemalloc
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from shiftguard.llm import chain, language
from shiftguard.llm.chain import scores_to_factors, compute_marginals
from shiftguard.llm.language import fit_language_crf, identify_languages
from shiftguard.llm.sampling import sample_per_label
from tests.llm.corpus import make_documents_df, generate_text

SYLLABLES = {
    "aa": "th er on an re he in",
    "bb": "sch ü ung en ge an in",
    "cc": "ко на ли ст ра",
}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def field(spark):
    rows = [
        (seed, generate_text(seed, 90, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(25)
    ]
    return fit_language_crf(
        make_documents_df(
            spark, [*rows, (1, None, "dd"), (None, "text", None)], LABELLED_SCHEMA
        )
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 1, 5])
    factors = scores_to_factors(rng.normal(size=(9, 3)))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((9, 3))
    transition_counts = np.zeros((3, 3))
    for positions in (np.arange(3), np.arange(3, 4), np.arange(4, 9)):
        paths = np.array(list(product(range(3), repeat=len(positions))))
        weights = factors[positions, paths].prod(axis=1) * np.exp(
            transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    for actual, expected in zip(
        compute_marginals(factors, lengths, transitions), (marginals, transition_counts)
    ):
        np.testing.assert_allclose(actual, expected, rtol=1e-4)


def naive_forward_backward(factors, transitions):
    forward = factors.astype(float)
    backward = np.ones(factors.shape)
    transition_factors = np.exp(transitions)
    for step in range(1, len(factors)):
        forward[step] *= (
            forward[step - 1] @ transition_factors / forward[step - 1].sum()
        )
        backward[-1 - step] = (
            transition_factors
            @ (factors[-step] * backward[-step])
            / backward[-step].sum()
        )
    return forward * backward / (forward * backward).sum(axis=1, keepdims=True)


@pytest.mark.parametrize("stickiness", [0, 12])
def test_segmented_and_chunked_beliefs_match_naive_forward_backward(
    monkeypatch, stickiness
):
    rng = np.random.default_rng(stickiness)
    factors = scores_to_factors(rng.normal(size=(300, 3)) / 4)
    transitions = rng.normal(size=(3, 3)) + stickiness * np.eye(3)
    monkeypatch.setattr(chain, "_SEGMENT_ITEMS", 7)
    expected = np.vstack(
        [
            naive_forward_backward(sequence, transitions)
            for sequence in np.split(factors, [140, 141])
        ]
    )
    np.testing.assert_allclose(
        chain.compute_beliefs(factors, np.array([140, 0, 1, 159]), transitions),
        expected,
        rtol=1e-3,
    )
    chunks = np.split(factors, [0, 1, 2, 90, 90, 300])
    chunked_beliefs = np.vstack(
        list(chain.iter_chunked_beliefs(chunks.__getitem__, len(chunks), transitions))
    )
    np.testing.assert_allclose(
        chunked_beliefs, naive_forward_backward(factors, transitions), rtol=1e-3
    )


def test_chunked_labelling_matches_unchunked_with_less_memory(field, monkeypatch):
    parts = [
        generate_text(seed, 6000, syllables)
        for seed, syllables in enumerate(SYLLABLES.values())
    ]
    text = f"🙂 {parts[0]}。{parts[2]} {'1 ' * 9000} {parts[1]} {'an' * 2100}"
    peak_bytes = []
    labels = []
    monkeypatch.setattr(language, "BLOCK_BYTES", 16_000)
    for texts in ([text], [text, ""]):
        tracemalloc.start()
        labels.append(field.label(pa.array(texts))[0].as_py())
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert labels[0] == {**labels[1], "score": pytest.approx(labels[1]["score"])}
    assert len(labels[0]["spans"]) >= 3 and peak_bytes[0] < peak_bytes[1] / 2


def test_splits_code_switched_text_into_language_spans(spark, field):
    # "an" and "in" occur in both Latin-script languages, so only context can disambiguate them.
    parts = [
        generate_text(50, 12, SYLLABLES["cc"]),
        "schung geü an in ungen üsch",
        "thereon heth an in rethhe ther",
    ]
    text = f"🙂 {parts[0]}! {parts[1]}. {parts[2]}"
    row = identify_languages(make_documents_df(spark, [(1, text)]), field).first()
    assert [(span.lang, text[span.start : span.end]) for span in row.spans] == list(
        zip(["cc", "bb", "aa"], parts)
    )
    byte_counts = [len(part.replace(" ", "").encode()) for part in parts]
    assert (row.lang_pred, row.score) == (
        "cc",
        pytest.approx(byte_counts[0] / sum(byte_counts), abs=0.02),
    )
    assert (field.transitions.argmax(axis=1) == np.arange(3)).all()


def test_uses_full_text_and_marks_text_without_letters_undetermined(spark, field):
    long_text = f"{generate_text(60, 2000, SYLLABLES['aa'])} {generate_text(61, 20_000, SYLLABLES['bb'])}"
    cases = [
        (None, "und"),
        ("", "und"),
        ("12 ?! ́", "und"),
        (long_text, "bb"),
        ("СТРАНА", "cc"),
        ("СТРАНА", "cc"),
    ]
    rows = identify_languages(
        make_documents_df(spark, [(None, text) for text, _ in cases]), field
    ).collect()
    assert [(row.text, row.lang_pred) for row in rows] == cases
    for row in rows:
        assert (row.score == 0) == (row.spans == []) == (
            row.lang_pred == "und"
        ) and row.result == "extra"


def test_trains_on_full_text_and_breaks_ties_by_first_language(spark):
    sections = [
        f"{generate_text(seed, 3).replace(' ', '')}q " * 100 for seed in range(12)
    ]
    rows = [(1, "".join(sections[:6]), "bb"), (2, "".join(sections[6:]), "aa")]
    model = fit_language_crf(make_documents_df(spark, rows, LABELLED_SCHEMA))
    assert set(model.lexicon.to_pylist()) == set("".join(sections).split())
    uniform_model = replace(
        model, weights=0 * model.weights, transitions=0 * model.transitions
    )
    assert identify_languages(
        make_documents_df(spark, [(1, "word")]), uniform_model
    ).first()[-3:-1] == ("aa", 0.5)


def test_predicts_undetermined_without_training_data(spark):
    empty_model = fit_language_crf(make_documents_df(spark, [], LABELLED_SCHEMA))
    row = identify_languages(
        make_documents_df(spark, [(1, "some words")]), empty_model
    ).first()
    assert (row.lang_pred, row.score) == ("und", 0)
    assert identify_languages(make_documents_df(spark, []), empty_model).collect() == []


def test_training_sample_is_bounded_and_keeps_rare_labels(spark):
    examples_df = spark.range(5000).selectExpr(
        "IF(id < 3, 'rare', 'common') AS label", "least(id, 3000) AS value"
    )
    assert dict(
        sample_per_label(examples_df, 40, 0).groupBy("label").count().collect()
    ) == {"rare": 3, "common": 20}
