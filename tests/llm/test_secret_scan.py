"""Tests for secret scanning. All credentials are synthetic and grant no access."""

import math
import random
import string

import pytest

from shiftguard.llm.automata import infer_automaton
from shiftguard.llm.secret_scan import (
    find_secrets,
    extract_labelled_tokens,
    learn_formats,
)
from shiftguard.runtime import create_local_df
from tests.llm.corpus import make_documents_df, generate_text


def made_up_key(seed):
    return "demo_" + "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=24)
    )


def spans(spark, texts, formats=None):
    rows = (
        make_documents_df(spark, [(None, text) for text in texts])
        .select(find_secrets("text", formats))
        .collect()
    )
    return [[(span.kind, span.start, span.end) for span in row[0]] for row in rows]


def test_detects_fixed_patterns(spark):
    cases = {
        None: [],
        "": [],
        '🙂 PassWD\' : "12345678"': [("assign", 13, 21)],
        "token=1234567 AKIA" + "X" * 11 + " " + "a" * 31: [],
        "toKen=12345678 token\t=12345678": [],
        # The first match is discarded as too short, but it has already consumed the second keyword.
        "token=secret: 12345678": [],
        "apikey=" + "0" * 32: [("assign", 7, 39), ("hex", 7, 39)],
        "secret=AKIA" + "X" * 12: [("assign", 7, 23), ("access", 7, 23)],
        "xAKIA" + "1" * 32: [("access", 1, 37), ("hex", 5, 37)],
        " " * 300_000 + "f" * 32: [("hex", 300_000, 300_032)],
    }
    assert spans(spark, [*cases, *cases]) == [*cases.values()] * 2


def test_state_merging_shrinks_prefix_tree_and_preserves_format():
    automaton = infer_automaton(map(made_up_key, range(300)))
    assert len(automaton.steps) < 20
    for transitions, end_log_prob in zip(automaton.steps, automaton.endings):
        assert math.exp(end_log_prob) + sum(
            math.exp(log_prob) for log_prob, _ in transitions.values()
        ) == pytest.approx(1)
    unseen_key = made_up_key(1000)
    assert (
        automaton.log_likelihood(unseen_key)
        > automaton.log_likelihood(unseen_key[::-1]) + 20
    )


def test_learned_format_detects_standalone_keys(spark):
    rows = [
        (seed, f"{generate_text(seed, 20)} token = {made_up_key(seed)}")
        for seed in range(80)
    ]
    rows += [
        (
            None,
            " ".join(
                generate_text(seed + offset, 3).replace(" ", "") for offset in range(9)
            ),
        )
        for seed in range(0, 400, 9)
    ]
    formats = learn_formats(
        extract_labelled_tokens(make_documents_df(spark, [*rows, (1, None)]))
    )
    key_texts = [f"é use {made_up_key(seed)}." for seed in range(1000, 1020)]
    clean_texts = [
        generate_text(7, 12).replace(" ", ""),
        "4" * 30,
        "docs/chapter_one/section_two/index.html",
        "-" * 40,
    ]
    actual = spans(
        spark, [*key_texts, *clean_texts, f"token={made_up_key(2000)}"], formats
    )
    assert actual == [[("learned", 6, 35)]] * len(key_texts) + [[]] * len(
        clean_texts
    ) + [[("assign", 6, 35)]]


def test_learns_short_long_and_rare_formats_together(spark):
    rng = random.Random(3)
    alphanumeric = string.ascii_letters + string.digits
    upper_alphanumeric = string.ascii_uppercase + string.digits
    key_specs = {
        "long": ("sig.", alphanumeric, 156, 200),
        "huge": ("blob-", alphanumeric, 595, 50),
        "short": ("K_", upper_alphanumeric, 7, 60),
    }
    key_specs["rare"] = ("RK/", string.digits, 30, 2)

    def generate_keys(kind, count):
        prefix, alphabet, length, _ = key_specs[kind]
        return [prefix + "".join(rng.choices(alphabet, k=length)) for _ in range(count)]

    examples = [
        (kind, key)
        for kind, spec in key_specs.items()
        for key in generate_keys(kind, spec[3])
    ]
    examples += [
        (None, "unlabelled"),
        ("long", None),
        ("long", ""),
        ("dump", "0a" * 100_000),
    ]
    clean_texts = [generate_text(seed, 400) for seed in range(20)]
    negatives_df = extract_labelled_tokens(
        make_documents_df(
            spark, [(None, " " * 400 + text) for text in clean_texts[:10]]
        )
    )
    formats = learn_formats(
        create_local_df(spark, examples, "label string, token string").union(
            negatives_df
        )
    )
    unseen_keys = [key for kind in key_specs for key in generate_keys(kind, 50)]
    actual = spans(
        spark, [*(f"use {key}." for key in unseen_keys), *clean_texts], formats
    )
    hits = [
        key_spans == [("learned", 4, 4 + len(key))]
        for key, key_spans in zip(unseen_keys, actual)
    ]
    hit_counts = {
        kind: sum(hits[50 * i : 50 * i + 50]) for i, kind in enumerate(key_specs)
    }
    assert (
        hit_counts["long"] == hit_counts["huge"] == 50
        and hit_counts["short"] >= 48
        and hit_counts["rare"] >= 40
    )
    assert not any(actual[len(unseen_keys) :])


def test_learns_no_formats_from_empty_table(spark):
    formats = learn_formats(extract_labelled_tokens(make_documents_df(spark, [])))
    assert spans(spark, [made_up_key(1) * 9, "a" * 32], formats) == [
        [],
        [("hex", 0, 32)],
    ]
    assert spans(spark, [], formats) == []
