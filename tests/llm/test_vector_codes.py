"""Tests for cover trees and product quantization against brute-force nearest-centroid search."""

import hashlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shiftguard.errors import InvalidDataError
from shiftguard.llm.cover_tree import CoverTree
from shiftguard.llm.queries import compressed_vectors
from shiftguard.llm.vector_codes import VectorForest
from tests.llm.corpus import make_documents_df, sorted_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, tag int"


def pairwise_squared_distances(points, centroids):
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def brute_force_compress(rows):
    rows = [
        row
        for row in rows
        if row[1] is not None and all(x is not None and np.isfinite(x) for x in row[1])
    ]
    rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    padded_dim = -(-max(len(row[1]) for row in rows) // 8) * 8
    vectors = np.floor(
        4096 * np.array([row[1] + [0] * (padded_dim - len(row[1])) for row in rows])
    ).astype(np.int64)
    codes, errors, components = [], 0, []
    for subvectors in np.split(vectors, 8, axis=1):
        centroids = subvectors[:16].copy()
        for _ in range(6):
            nearest = pairwise_squared_distances(subvectors, centroids).argmin(axis=1)
            for cluster_id in set(nearest):
                centroids[cluster_id] = (
                    subvectors[nearest == cluster_id].sum(axis=0)
                    // (nearest == cluster_id).sum()
                )
        codes.append(pairwise_squared_distances(subvectors, centroids).argmin(axis=1))
        errors += pairwise_squared_distances(subvectors, centroids).min(axis=1)
        components += centroids.ravel().tolist()
    digest = hashlib.sha256(",".join(map(str, components)).encode()).hexdigest()
    error_by_label = Counter()
    for row, error in zip(rows, errors.tolist()):
        error_by_label[row[2]] += error
    codes = [bytes(code).hex() for code in np.transpose(codes).tolist()]
    return [
        (row[0], code, error, error_by_label[row[2]], digest)
        for row, code, error in zip(rows, codes, errors.tolist())
    ]


def assert_compression_matches_brute_force(spark, tables_dir):
    embeddings = pq.read_table(
        f"{tables_dir}/embeddings.parquet", columns=["vec_id", "embedding", "label"]
    )
    expected = brute_force_compress(
        [tuple(row.values()) for row in embeddings.to_pylist()]
    )
    assert sorted_rows(
        compressed_vectors(spark, str(tables_dir)).collect()
    ) == sorted_rows(expected)


def store(spark, rows, tables_dir):
    embeddings_df = (
        make_documents_df(spark, rows, EMBEDDINGS_SCHEMA)
        .drop("label")
        .withColumnRenamed("tag", "label")
    )
    pq.write_table(
        embeddings_df.selectExpr("*", "1 AS code", "2 AS error").toArrow(),
        tables_dir / "embeddings.parquet",
    )


@settings(max_examples=60, deadline=None)
@given(
    st.integers(1, 400),
    st.sampled_from([1, 2, 8, 60]),
    st.sampled_from([1, 3, 1000, 10**8]),
    st.integers(1, 20),
)
def test_cover_tree_finds_nearest_centroid_with_lowest_index(
    n_points, n_dims, spread, n_centroids
):
    rng = np.random.default_rng(n_points)
    points, centroids = (
        rng.integers(-spread, spread, (size, n_dims))
        for size in (n_points, n_centroids)
    )
    tree = CoverTree.build(points)
    distances = pairwise_squared_distances(points, centroids)
    nearest, errors = tree.nearest(centroids)
    assert (nearest == distances.argmin(axis=1)).all() and (
        errors == distances.min(axis=1)
    ).all()
    clusters = [points[nearest == cluster_id] for cluster_id in range(n_centroids)]
    assert tree.entry_totals(centroids).tolist() == [
        [len(cluster), *cluster.sum(axis=0)] for cluster in clusters
    ]


def test_clusters_and_duplicates_are_assigned_as_whole_subtrees():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-5000, 5000, (16, 8))
    points = centroids[rng.integers(0, 16, 6000)] + rng.integers(-100, 100, (6000, 8))
    points[:2000] = points[0]
    tree = CoverTree.build(points)
    nodes, _ = tree.assign_subtrees(centroids)
    assert tree.sizes[nodes].sum() == 6000 and len(nodes) < 100
    assert tree.sizes[tree.squared_radii == 0].max() == 2000


def test_compressed_vectors_match_naive_lloyd_algorithm(spark, tables):
    assert_compression_matches_brute_force(spark, tables)


def test_handles_invalid_tied_duplicate_and_ragged_vectors(spark, tmp_path, many_tasks):
    vectors = np.random.default_rng(1).integers(-2, 3, (80, 16)) / 3000
    rows = [
        (vec_id, vector, vec_id % 3 or None)
        for vec_id, vector in enumerate(vectors.tolist())
    ]
    rows += [
        (-1, None, 1),
        (-2, [None] * 16, 1),
        (-3, [float("nan")] * 16, 1),
        (-4, [-float("inf")] * 16, 1),
    ]
    rows += [
        rows[0],
        rows[0],
        (None, [0.5] * 16, 7),
        (1, [0.25], 7),
        (90, [], 7),
        (91, [-0.0] * 17, None),
    ]
    store(spark, rows, tmp_path)
    assert_compression_matches_brute_force(spark, tmp_path)


@pytest.mark.parametrize(
    "rows", [[], [(1, None, 1)], [(1, [], 1)], [(1, [0.5] * 8, 1), (2, [1.0] * 8, 1)]]
)
def test_handles_empty_and_small_tables(spark, tmp_path, rows):
    store(spark, rows, tmp_path)
    actual = [
        row[:4] for row in sorted(compressed_vectors(spark, str(tmp_path)).collect())
    ]
    assert actual == [
        (vec_id, f"0{vec_id - 1}" * 8, 0, 0)
        for vec_id, vector, _ in rows
        if vector is not None
    ]


def test_reported_error_matches_reconstruction_error_on_held_out_vectors(spark):
    vectors = (np.random.default_rng(2).integers(-4096, 4096, (300, 8)) / 4096).tolist()
    embeddings_df = make_documents_df(
        spark,
        [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)],
        EMBEDDINGS_SCHEMA,
    )
    codebooks = VectorForest.build(embeddings_df.filter("vec_id < 250"), n_parts=4).fit(
        n_entries=200, rounds=1
    )
    codes_df = VectorForest.build(
        embeddings_df.filter("vec_id >= 250"), ["row"], n_parts=4
    ).encode(codebooks)
    assert codes_df.columns == ["vec_id", "row", "code", "error"]
    for vec_id, decoded, error in codes_df.select(
        "vec_id", codebooks.decode("code"), "error"
    ).collect():
        assert ((4096 * (np.array(decoded) - vectors[vec_id])) ** 2).sum() == error
    with pytest.raises(InvalidDataError, match="another length"):
        VectorForest.build(embeddings_df).encode(codebooks)


def test_rejects_components_that_would_overflow(spark):
    with pytest.raises(InvalidDataError, match="smaller scale"):
        VectorForest.build(
            make_documents_df(spark, [(1, [1e30] * 8, 0)], EMBEDDINGS_SCHEMA)
        )
