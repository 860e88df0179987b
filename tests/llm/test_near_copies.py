"""Tests for near-duplicate detection: the Jaccard similarity join and connected components."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from shiftguard.llm import near_copies
from shiftguard.llm.components import connected_components
from shiftguard.llm.crowds import build_skew_tiles
from shiftguard.llm.incidence import build_incidence_matrix
from shiftguard.llm.near_copies import near_duplicate_components
from shiftguard.llm.texts import select_id_and_bytes
from shiftguard.runtime import create_local_df, materialize
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    replace_words,
    sorted_rows,
)


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_near_duplicates(rows, width, threshold_pct):
    bit_index = {}
    bitsets = [
        (
            doc_id,
            sum(
                1 << bit_index.setdefault(shingle, len(bit_index))
                for shingle in shingles(text, width)
            ),
        )
        for doc_id, text in rows
    ]
    components = {doc_id: {doc_id} for doc_id, _ in rows}
    for (left_id, left_bits), (right_id, right_bits) in combinations(bitsets, 2):
        is_similar = (
            100 * (left_bits & right_bits).bit_count()
            >= threshold_pct * (left_bits | right_bits).bit_count()
        )
        if None not in (left_id, right_id) and left_bits and is_similar:
            merged = components[left_id] | components[right_id]
            components |= dict.fromkeys(merged, merged)
    return sorted_rows(
        (doc_id, bits.bit_count(), min(components[doc_id])) for doc_id, bits in bitsets
    )


def test_handles_edge_cases_and_threshold_boundary(spark):
    words = generate_text(1, 60).split()
    long_text = generate_text(2, 30_000)
    rows = [
        *enumerate(
            [
                None,
                "",
                " \t",
                "",
                "One two",
                "oNE\n\x0btwo",
                "É x",
                "é x",
                "é\xa0x",
                "a " * 9,
                "a " * 5,
            ],
            20,
        ),
        # 40 of 50 shingles is exactly the threshold; 31 of 40 and 50 of 63 are just below it.
        *((size, " ".join(words[: size + 4])) for size in (31, 40, 50)),
        (63, " ".join(words[:54] + generate_text(3, 13).split())),
        *[
            (-1, long_text),
            (7, replace_words(long_text, {5, 20_000})),
            (7, "one two"),
            (None, long_text),
            (8, "twice"),
            (8, "twice"),
        ],
    ]
    actual = sorted_rows(
        near_duplicate_components(make_documents_df(spark, rows)).collect()
    )
    assert actual == brute_force_near_duplicates(rows, 5, 80)
    assert {(31, 31, 31), (50, 50, 40), (63, 63, 63), (24, 1, -1), (23, 0, 23)} <= set(
        actual
    )


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 65)])
def test_finds_large_clusters_and_chains_across_small_blocks(spark, width, percent):
    rng = random.Random(width)
    base_text = generate_text(1, 100)
    chain_words = generate_text(2, 700).split()
    footer = generate_text(3, 16)
    edits = (
        rng.sample(range(100), rng.choice([0, 1, 1, 2, 3, 12])) for _ in range(150)
    )
    texts = [
        replace_words(base_text, positions, f"w{n}")
        for n, positions in enumerate(edits)
    ]
    texts += [
        " ".join(chain_words[start : start + 80])
        for start in range(0, 600, 6)
        if start % 120
    ]
    texts += [
        f"{generate_text(100 + n, rng.choice([1, 2, 3, 40]))} {footer}"
        for n in range(80)
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    options = {
        "shingle_words": width,
        "threshold": percent / 100,
        "block_rows": 16,
        "chunk_bytes": 8000,
    }
    components_df = near_duplicate_components(
        make_documents_df(spark, rng.sample(rows, len(rows))), **options
    )
    assert sorted_rows(components_df.collect()) == brute_force_near_duplicates(
        rows, width, percent
    )


def make_templated_documents(n_docs, n_values, seed=1):
    """Fill a 200-word template's ten slots per document. Every tenth differs from the previous in at most six slots."""
    rng = random.Random(seed)
    words = generate_text(1, 200).split()
    texts = []
    for i in range(n_docs):
        for slot in rng.sample(range(10), rng.randrange(7) if i % 10 == 9 else 10):
            words[10 + 20 * slot] = f"value{rng.randrange(n_values)}"
        texts.append(" ".join(words))
    return texts


def test_templated_documents_match_brute_force_with_few_comparisons(spark, monkeypatch):
    pages = make_templated_documents(1200, 30)
    texts = [
        *pages,
        *[pages[0]] * 40,
        *(f"{page} {generate_text(n, n)}" for n, page in enumerate(pages[:60])),
    ]
    rows = list(enumerate(texts))
    original_multiply = near_copies._multiply
    pair_counts = []

    def multiply_spy(tiles, threshold):
        tiles = materialize(tiles)
        pair_counts.append(
            tiles.selectExpr("sum(size(left) * size(right))").first()[0] or 0
        )
        return original_multiply(tiles, threshold)

    monkeypatch.setattr(near_copies, "_multiply", multiply_spy)
    components_df = near_duplicate_components(
        make_documents_df(spark, rows), block_rows=6
    )
    assert sorted_rows(components_df.collect()) == brute_force_near_duplicates(
        rows, 5, 80
    )
    assert sum(pair_counts) < len(rows) ** 2 / 10


def test_skew_tiles_cover_every_similar_pair(spark):
    pages = make_templated_documents(300, 6)
    texts = [
        *pages,
        *[pages[0]] * 8,
        *(page.rsplit(" ", n_trimmed)[0] for n_trimmed, page in enumerate(pages[:45])),
    ]
    docs = select_id_and_bytes(
        make_documents_df(spark, list(enumerate(texts))), "doc_id", "text"
    )
    tiles = build_skew_tiles(
        materialize(build_incidence_matrix(docs, 5, Fraction(4, 5), 100_000)),
        Fraction(4, 5),
        block_rows=2,
    )
    tile_doc_ids = tiles.select("left.doc_id", "right.doc_id").collect()
    candidate_pairs = {
        frozenset((i, j))
        for left_ids, right_ids in tile_doc_ids
        for i in left_ids
        for j in right_ids
    }
    all_pairs = combinations(enumerate(shingles(text, 5) for text in texts), 2)
    similar_pairs = {
        frozenset((i, j))
        for (i, a), (j, b) in all_pairs
        if 5 * len(a & b) >= 4 * len(a | b)
    }
    assert len(similar_pairs) > 100 and similar_pairs <= candidate_pairs


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 140)),
        (900, 900),
    ]
    roots = dict(
        connected_components(create_local_df(spark, edges, "a long, b long")).collect()
    )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 140), 500], 100
    )
