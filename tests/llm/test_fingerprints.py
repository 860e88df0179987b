"""Tests for MinHash fingerprints against exact Jaccard similarity and a reference densification."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from shiftguard.llm.fingerprints import MinHasher, fingerprint_to_hex, with_fingerprints
from shiftguard.runtime import create_local_df
from tests.llm.corpus import make_documents_df, jaccard_similarity, generate_text


def estimate_similarities(spark, pairs, hasher=MinHasher()):
    pairs_df = create_local_df(spark, pairs, "one string, other string").coalesce(1)
    fingerprints_df = pairs_df.select(
        *(hasher.fingerprint(name).alias(name) for name in pairs_df.columns)
    )
    return np.array(
        [
            row[0]
            for row in fingerprints_df.select(hasher.likeness("one", "other")).collect()
        ]
    )


@pytest.mark.parametrize(
    "hasher",
    [MinHasher(), MinHasher(1024, 1), MinHasher(512, 2, seed=7), MinHasher(256, 8)],
)
def test_estimates_are_unbiased_for_short_and_long_texts(spark, hasher):
    sizes = [(8, 2), (30, 10), (300, 200), (3000, 300)] * 60
    pairs = [
        tuple(
            f"{generate_text(seed, n_shared)} {generate_text(f'{side}{seed}', n_unique)}"
            for side in "ab"
        )
        for seed, (n_shared, n_unique) in enumerate(sizes)
    ]
    errors = (
        estimate_similarities(spark, pairs, hasher)
        - [jaccard_similarity(*pair) for pair in pairs]
    ).reshape(60, 4)
    assert np.abs(errors.mean(axis=0)).max() < 0.02 and errors.std(axis=0).max() < 0.05


def test_unrelated_single_shingle_texts_have_low_similarity(spark):
    assert (
        estimate_similarities(
            spark, [(f"left {i}", f"right {i}") for i in range(500)]
        ).max()
        < 0.1
    )


def test_densification_uses_first_filled_bin_in_probe_order():
    hasher = MinHasher(64)
    rng = np.random.default_rng(0)
    filled = np.array(
        [rng.permutation(64) < count for count in (1, 2, 8, 9, 30, 63, 64)]
    )
    expected = [
        [
            next(probe for probe in (i, *hasher.probe_orders[i]) if row[probe])
            for i in range(64)
        ]
        for row in filled
    ]
    assert hasher.donors(filled).tolist() == expected


def test_cjk_text_uses_character_shingles(spark):
    text = "".join(map(chr, range(0x4E00, 0x4E00 + 400)))
    assert estimate_similarities(spark, [(text, text[:300])])[0] == pytest.approx(
        296 / 396, abs=0.1
    )


def test_long_text_is_not_truncated(spark):
    prefix = "the same start " * 400_000
    assert (
        estimate_similarities(
            spark, [(prefix + generate_text(1, 500), prefix + generate_text(2, 500))]
        )[0]
        < 0.1
    )


def test_fingerprints_handle_edge_cases_independently_of_other_rows(spark):
    text = generate_text(1, 40)
    texts = [
        None,
        "",
        " \t\n",
        text,
        text,
        text.upper().replace(" ", "\n "),
        "é",
        "É",
        "😀",
    ]
    docs = make_documents_df(spark, [(None, text) for text in texts]).withColumn(
        "fingerprint", lit("extra")
    )
    result_df = with_fingerprints(docs)
    assert result_df.columns == docs.columns
    rows = result_df.select("fingerprint", fingerprint_to_hex("fingerprint")).collect()
    expected = [
        MinHasher().fingerprint_texts(pa.array([text], pa.string()))[0].as_py()
        for text in texts
    ]
    assert [row[0] for row in rows] == expected
    assert [expected.index(fingerprint) for fingerprint in expected] == [
        0,
        0,
        0,
        3,
        3,
        3,
        6,
        7,
        8,
    ]
    assert [row[1] for row in rows] == [
        np.array(fingerprint, ">i8").tobytes().hex() for fingerprint in expected
    ]
    assert with_fingerprints(docs.limit(0)).collect() == []


def test_rejects_fingerprint_size_that_is_not_word_aligned():
    with pytest.raises(ValueError, match="whole"):
        MinHasher(bins=10)
