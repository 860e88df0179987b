"""Tests for benchmark overlap detection using spaced seeds."""

import random
import re
from itertools import combinations

import pytest

from shiftguard.llm import decontamination
from shiftguard.llm.decontamination import (
    OverlapRule,
    find_benchmark_overlaps,
    mark_contaminated,
    find_unmatchable_items,
)
from shiftguard.runtime import create_local_df
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    replace_words,
    sorted_rows,
)

BENCHMARK_ITEMS = [
    (0, generate_text(1, 16)),
    (1, generate_text(2, 40)),
    (2, generate_text(3, 9)),
    (3, "far too short"),
    (4, None),
    (5, ""),
]
BENCHMARK_SCHEMA = "item_id long, text string"


def find_best_alignment(doc_text, item_text):
    doc_words, item_words = (
        re.findall(r"[^\W_]+", (text or "").lower()) for text in (doc_text, item_text)
    )
    best_score = 0
    for shift in range(-len(item_words), len(doc_words)):
        matches = [
            0 <= shift + pos < len(doc_words) and doc_words[shift + pos] == word
            for pos, word in enumerate(item_words)
        ]
        best_score = max(
            [
                best_score,
                *(sum(matches[start : start + 16]) for start in range(len(matches))),
            ]
        )
    min_matches = {9: 8, 10: 9, 11: 9, 12: 10, 13: 11, 14: 12}.get(
        len(item_words), min(13, len(item_words))
    )
    return (
        best_score
        if best_score >= min_matches
        and (len(item_words) >= 4 or doc_words == item_words)
        else None
    )


@pytest.mark.parametrize(
    "common_seed_uses", [16, 0], ids=["plain seeds", "extended seeds"]
)
def test_overlaps_match_brute_force_alignment(spark, monkeypatch, common_seed_uses):
    monkeypatch.setattr(decontamination, "_COMMON_SEED_USES", common_seed_uses)
    rng = random.Random(1)
    rows = []
    items = [
        *BENCHMARK_ITEMS[:4],
        *((size, generate_text(size, size)) for size in (7, 11, 14)),
    ]
    for doc_id in range(280):
        item = items[doc_id % 7][1]
        mutated = replace_words(
            item, {pos for pos in range(40) if rng.random() < doc_id % 5 / 12}
        )
        rows.append(
            (
                doc_id,
                f"{generate_text(100 + doc_id, doc_id % 3 * 7)} {mutated} {generate_text(500 + doc_id, doc_id % 2 * 9)}",
            )
        )
    scored_pairs = (
        (doc_id, item_id, find_best_alignment(text, item))
        for doc_id, text in rows
        for item_id, item in items
    )
    expected = [overlap for overlap in scored_pairs if overlap[2]]
    overlaps_df = find_benchmark_overlaps(
        make_documents_df(spark, rows),
        create_local_df(spark, items + BENCHMARK_ITEMS[4:], BENCHMARK_SCHEMA),
    )
    assert sorted_rows(overlaps_df.drop("word").collect()) == sorted_rows(expected)
    assert {matches for *_, matches in expected} == {3, *range(7, 17)}


@pytest.mark.parametrize("n_words", range(1, 16))
def test_short_item_masks_tolerate_all_allowed_substitutions(n_words):
    rule = OverlapRule()
    shifted_masks = [
        int(mask, 2) << shift
        for mask in rule.masks_for(n_words)
        for shift in range(n_words - len(mask) + 1)
    ]
    for replaced_bits in combinations(
        [1 << pos for pos in range(n_words)], n_words - rule.matches_needed(n_words)
    ):
        assert not all(mask & sum(replaced_bits) for mask in shifted_masks)


def test_finds_first_occurrence_of_short_and_cjk_items(spark):
    cjk_text = "".join(map(chr, range(0x4E00, 0x4E37)))
    question = "Which made-up river is the longest?"
    benchmark_df = create_local_df(
        spark, enumerate([cjk_text, question, "Yes", "?!", None]), BENCHMARK_SCHEMA
    )
    texts = [
        f"前言：{cjk_text}。",
        f"So: {question} {question}",
        "yes.",
        "yes, and more",
        cjk_text[::2],
    ]
    overlaps_df = find_benchmark_overlaps(
        make_documents_df(spark, list(enumerate(texts))), benchmark_df
    )
    assert sorted(overlaps_df.collect()) == [(0, 0, 16, 2), (1, 1, 7, 1), (2, 2, 1, 0)]
    assert [row.item_id for row in find_unmatchable_items(benchmark_df).collect()] == [
        3,
        4,
    ]


def test_shared_question_prefix_does_not_cause_join_explosion(spark):
    def make_questions(seeds):
        return [
            (
                seed,
                f"which of the following is the best answer {generate_text(seed, 14)}",
            )
            for seed in seeds
        ]

    docs = make_documents_df(spark, make_questions(range(500, 2500)))
    benchmark_df = create_local_df(spark, make_questions(range(500)), BENCHMARK_SCHEMA)
    assert (
        decontamination.find_seed_hits(
            docs, benchmark_df, OverlapRule(), "doc_id", "text"
        ).count()
        < 20_000
    )


def test_marks_each_row_independently_using_its_full_text(spark):
    leaked_text = BENCHMARK_ITEMS[0][1]
    words = BENCHMARK_ITEMS[0][1].split()
    cases = [
        (1, f"{generate_text(9, 30_000)} {leaked_text}", 1),
        (2, f"“{leaked_text.upper().replace(' ', ', ')}”—{BENCHMARK_ITEMS[1][1]}", 2),
        *[
            (3, leaked_text, 1),
            (3, leaked_text, 1),
            (3, "clean", 0),
            (None, leaked_text, 1),
            (None, None, 0),
            (4, "", 0),
        ],
        *[(5, " ".join(words[:8]), 0), (6, " ".join(words[8:]), 0)],
    ]
    docs = make_documents_df(spark, [case[:2] for case in cases])
    marked_df = mark_contaminated(
        docs, create_local_df(spark, BENCHMARK_ITEMS * 2, BENCHMARK_SCHEMA)
    )
    actual = marked_df.select(
        "doc_id", "text", "n_items", "contaminated", "key"
    ).collect()
    assert sorted_rows(actual) == sorted_rows(
        (*case, case[2] > 0, "extra") for case in cases
    )


def test_empty_benchmark_marks_no_rows_contaminated(spark):
    marked_df = mark_contaminated(
        make_documents_df(spark, [(1, generate_text(1, 30))]),
        create_local_df(spark, [], BENCHMARK_SCHEMA),
    )
    assert [row.contaminated for row in marked_df.collect()] == [False]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        OverlapRule(masks=("111111",))
